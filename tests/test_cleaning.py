"""Cleaning rules on hand-made files: order of rules, per-file bounds, laws."""

import os
from collections import Counter

import pytest

from paysift.operators import cleaning, raw
from paysift.sources.tables import read_lines
from tests.conftest import write_lines_table

# Made-up lines covering every rule and typing edge case.
EDGE_LINES = [
    "# header without commas",
    "id,dt,customer,terminal,amount,secs,days,fraud,scenario",
    "1,2019-09-21 10:00:00,10,5,50.00,2628000,30,0,0",
    "1,2019-09-21 10:00:00,10,5,50.00,2628000,30,0,0",
    "2,2019-09-21 10:00:00,-999999,5,60.00,2628000,30,0,0",
    "3,2019-09-21 10:00:00,-5,5,40.00,2628000,30,0,0",
    "4,2019-09-21 10:00:00,,5,40.00,2628000,30,0,0",
    "5,2019-09-21 10:00:00,10,,9000.00,2628000,30,0,0",
    "6,2019-09-21 10:00:00,10,bad,45.00,2628000,30,0,0",
    "7,2019-09-21 24:00:00,10,5,45.00,2678400,30,0,0",
    "8,2019-09-21 10:00:00,0,5,0.00,2628000,30,0,0",
    "9,2019-09-21 10:00:00,10,5,100.50,2628000,30,0,0",
    "10,2019-09-21 10:00:00,10,5,999.92,2628000,30,1,1",
    "11,2019-09-21 10:00:00,10,5,1200.00,2628000,30,1,3",
    "12,2019-09-21 10:00:00,10,5,abc,2628000,30,0,0",
    "13,2019-09-21 10:00:00,10,5,NaN,2628000,30,0,0",
    "14,2019-09-21 10:00:00,10",
    "15,2019-09-21 10:00:00,10,5,55.00",
    "16,2019-09-21 10:00:00,10,5,55.00,2628000,30,0,0,extra",
    "17,2019-09-21 10:00:00,12.7,5,55.00,2628000,30,0,0",
    "2147483648,2019-09-21 10:00:00,10,5,55.00,2628000,30,0,0",
]


def ok_line(i, amount, customer="10", terminal="5"):
    return f"{i},2019-09-21 10:00:00,{customer},{terminal},{amount:.2f},2628000,30,0,0"


@pytest.fixture()
def edge_lines(spark, workdir):
    path = write_lines_table(spark, os.path.join(workdir, "tx_lines.parquet"), {"edge.txt": EDGE_LINES})
    return spark.read.parquet(path)


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_edge_file(spark, edge_lines, ansi):
    assert raw.parse_raw_lines(edge_lines).count() == 20
    clean = cleaning.clean_transactions(edge_lines)
    kept = sorted(r.transaction_id or -1 for r in clean.collect())
    assert kept == sorted([1, 1, 3, 6, 7, 8, 9, 10, 11, 15, 16, 17, -1])
    bounds = cleaning.amount_trim_bounds(raw.parse_raw_lines(edge_lines)).collect()[0]
    assert (bounds.lower, bounds.upper) == (0.0, 1200.0)
    rows = {r.transaction_id: r for r in clean.collect()}
    assert rows[6].terminal_id is None
    assert rows[7].tx_datetime is None
    assert rows[15].tx_time_seconds is None and rows[15].tx_fraud_scenario is None
    assert rows[17].customer_id == 12
    assert cleaning.clean_transactions_legacy_trim(edge_lines).count() == 13


def test_edge_file_reasons(spark, edge_lines, ansi):
    reasons = Counter(r.reason for r in cleaning.quarantine_rejected_lines(edge_lines).collect())
    assert reasons == {"non_record": 1, "bad_customer": 3, "blank_terminal": 2, "null_amount": 2}
    audit = cleaning.cleaning_audit(edge_lines).collect()[0]
    assert audit.lines == 21 and audit.raw_rows == 20 and audit.clean_rows == 13
    assert audit.lines == audit.non_record + audit.blank_terminal + audit.bad_customer + audit.null_amount + audit.outside_bounds + audit.clean_rows


TRIM_CASES = [
    # (files, exact kept, kept at relative error 0.2)
    ({"a.txt": [ok_line(i, i) for i in range(1, 101)]}, 91, 100),
    ({"a.txt": [ok_line(i, i) for i in range(1, 101)], "b.txt": [ok_line(i, 1000 + i) for i in range(1, 101)]}, 182, 200),
    ({"a.txt": [ok_line(i, i, customer="-999999" if i <= 20 else "10") for i in range(1, 101)]}, 75, 80),
    ({"a.txt": [ok_line(i, i, terminal="" if i <= 20 else "5") for i in range(1, 101)]}, 73, 80),
]


@pytest.mark.parametrize("files,exact,legacy", TRIM_CASES)
def test_trim_bounds_per_file(spark, workdir, files, exact, legacy):
    lines = spark.read.parquet(write_lines_table(spark, os.path.join(workdir, "t.parquet"), files))
    assert cleaning.clean_transactions(lines).count() == exact
    assert cleaning.clean_transactions_legacy_trim(lines).count() == legacy


def test_bounds_rank_uses_exact_arithmetic(spark, workdir):
    # 60 amounts: 5% is rank 3 exactly, 95% is rank 57.
    lines = spark.read.parquet(write_lines_table(spark, os.path.join(workdir, "t.parquet"), {"a.txt": [ok_line(i, i) for i in range(1, 61)]}))
    b = cleaning.amount_trim_bounds(raw.parse_raw_lines(lines)).collect()[0]
    assert (b.n, b.lower, b.upper) == (60, 3.0, 57.0)


def test_file_without_amounts_gives_no_rows(spark, workdir):
    files = {"a.txt": ["header only"], "b.txt": [ok_line(1, 5).replace("5.00", "n/a")]}
    lines = spark.read.parquet(write_lines_table(spark, os.path.join(workdir, "t.parquet"), files))
    assert cleaning.clean_transactions(lines).count() == 0
    bounds = {r.source_file: r for r in cleaning.amount_trim_bounds(raw.parse_raw_lines(lines)).collect()}
    assert list(bounds) == ["b.txt"] and bounds["b.txt"].n == 0 and bounds["b.txt"].lower is None


def test_cleaning_files_together_equals_one_by_one(spark, data_root):
    lines = read_lines(spark, os.path.join(data_root, "sf0.001"))
    together = Counter(tuple(r) for r in cleaning.clean_transactions(lines).collect())
    names = [r.source_file for r in lines.select("source_file").distinct().collect()][:4]
    for name in names:
        alone = Counter(tuple(r) for r in cleaning.clean_transactions(lines.where(lines.source_file == name)).collect())
        assert alone == Counter({k: v for k, v in together.items() if k[-1] == name})


def test_legacy_trim_keeps_rows_of_allowed_bounds(spark, data_root):
    """Brute force: some bounds within 0.2*n ranks of the exact ranks explain each file's rows."""
    lines = read_lines(spark, os.path.join(data_root, "sf0.001"))
    classified = cleaning.classify_lines(lines, relative_error=0.0).where("is_record").collect()
    legacy = Counter((r.source_file, r.transaction_id, r.tx_amount) for r in cleaning.clean_transactions_legacy_trim(lines).collect())
    by_file = {}
    for r in classified:
        by_file.setdefault(r.source_file, []).append(r)
    for name, rows in by_file.items():
        amounts = sorted(r.tx_amount for r in rows if not r.blank_terminal and r.tx_amount is not None)
        n = len(amounts)
        if n == 0:
            continue
        eligible = [r for r in rows if not r.blank_terminal and r.customer_id is not None and r.customer_id != -999999 and r.tx_amount is not None]
        kept = Counter((r.source_file, r.transaction_id, r.tx_amount) for r in eligible)
        got = Counter({k: v for k, v in legacy.items() if k[0] == name})
        lo_rank, hi_rank = -(-5 * n // 100), -(-95 * n // 100)
        lows = {amounts[k - 1] for k in range(1, n + 1) if abs(k - lo_rank) <= 0.2 * n}
        highs = {amounts[k - 1] for k in range(1, n + 1) if abs(k - hi_rank) <= 0.2 * n}
        assert any(
            got == Counter({k: v for k, v in kept.items() if lo <= k[2] <= hi}) for lo in lows for hi in highs
        ), name


def test_cleaning_reads_the_lines_twice(spark, workdir):
    path = write_lines_table(spark, f"{workdir}/lines", {f: [f"{i},2021-03-02 00:00:01,3,4,{i}.5,6,0,0,0" for i in range(40)] for f in ("a", "b")})
    clean = cleaning.clean_transactions(spark.read.parquet(path))
    assert len(clean.collect()) == 74
    ran = clean._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert ran.count("FileScan") == 2  # for the trim bounds and for the rows
