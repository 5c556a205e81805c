"""Comparison and repair of stored clean rows, and releases without ids."""

import os

import pytest
from pyspark.sql import functions as F

from paysift.operators.cleaning import clean_transactions
from paysift.operators.pseudonyms import pseudonymize
from paysift.plans.reconcile import reconcile_clean_dataset
from tests.conftest import write_lines_table


def payments(first: int) -> list[str]:
    """Made-up record lines, the last one repeated."""
    lines = [f"{first + i},2022-01-01 00:00:{i:02},{10 + i % 3},{5 + i % 2},{20 + i},60,0,0,0" for i in range(20)]
    return lines + lines[10:11]


@pytest.fixture()
def lines(spark, workdir):
    files = {f"{name}.txt": payments(100 * i) for i, name in enumerate(["good", "half", "twice", "lost", "gone"])}
    return spark.read.parquet(write_lines_table(spark, os.path.join(workdir, "lines"), files | {"empty.txt": ["no record"]}))


def test_reconcile_repairs_only_what_differs(spark, workdir, lines):
    names = ["good.txt", "half.txt", "twice.txt", "lost.txt", "empty.txt"]
    listing = spark.createDataFrame([(n, n, 1, None, False) for n in names], "path string, file_name string, length long, modification_time timestamp_ntz, is_dir boolean")
    clean, store = clean_transactions(lines), os.path.join(workdir, "store")
    name = F.col("source_file")
    damaged = clean.where(((name != "half.txt") | (F.col("transaction_id") % 2 == 0)) & (name != "lost.txt")).unionByName(clean.where(name == "twice.txt"))
    damaged.write.partitionBy("source_file").parquet(store)
    good = sorted(os.listdir(f"{store}/source_file=good.txt"))

    n = clean.where(name == "good.txt").count()
    even = damaged.where(name == "half.txt").count()
    first = {r.source_file: tuple(r)[1:] for r in reconcile_clean_dataset(spark, listing, lines, store).collect()}
    assert first == {
        "good.txt": (n, n, 0, 0), "half.txt": (n, even, n - even, 0), "twice.txt": (n, 2 * n, 0, n), "lost.txt": (n, 0, n, 0),
        "gone.txt": (0, n, 0, n), "empty.txt": (0, 0, 0, 0),
    }
    assert sorted(os.listdir(f"{store}/source_file=good.txt")) == good
    second = reconcile_clean_dataset(spark, listing, lines, store).collect()
    assert {r.source_file: r.stored_rows for r in second} == {f: n if f not in ("gone.txt", "empty.txt") else 0 for f in names}
    assert all(r.missing_rows == r.surplus_rows == 0 for r in second)


def test_codes_in_place_of_ids(spark):
    rows = [(1, 1, 5.0), (1, 2, 5.0), (2, 1, None), (None, None, 1.0), (-1, 3, 1.0)]
    table = spark.createDataFrame(rows, "customer_id int, terminal_id int, tx_amount double")
    kinds = {"customer_id": "customer", "terminal_id": "terminal"}
    coded = pseudonymize(table, "made-up secret", kinds)
    assert coded.columns == ["customer_code", "terminal_code", "tx_amount"]
    found = coded.collect()
    codes = {("c", a): r.customer_code for (a, _, _), r in zip(rows, found)} | {("t", b): r.terminal_code for (_, b, _), r in zip(rows, found)}
    assert codes.pop(("c", None)) is None and codes.pop(("t", None)) is None
    assert len(set(codes.values())) == len(codes) == 6
    assert [r.tx_amount for r in found] == [a for _, _, a in rows]
    assert pseudonymize(table.limit(1), "made-up secret", kinds).first() == found[0]
    assert pseudonymize(table.limit(1), "another made-up secret", kinds).first().customer_code != found[0].customer_code
    assert "made-up" not in coded._jdf.queryExecution().toString()
    with pytest.raises(ValueError):
        pseudonymize(table, "", kinds)
