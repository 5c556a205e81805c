"""Every query with a DuckDB statement returns the same rows as DuckDB."""

import os

import pytest

from paysift.plans import cleaning, inventory, profiling, reports, writing
from tests.frames import duckdb_rows, duckdb_tables, same_rows, spark_rows

SQL_DIR = os.path.join(os.path.dirname(cleaning.__file__), "sql")
MODULES = [cleaning, inventory, profiling, reports, writing]


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None and fn.__module__ == module.__name__:
            return fn
    return None


STATEMENTS = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and job(f[:-4]) is not None)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_equals_statement(spark, data_root, scale, name):
    tables = os.path.join(data_root, scale)
    df = job(name)(spark, tables)
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        expected = duckdb_rows(duckdb_tables(tables), fh.read(), df.columns)
    ok, message = same_rows(spark_rows(df), expected)
    assert ok, message


def test_every_statement_has_a_job():
    names = [f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql")]
    assert sorted(names) == STATEMENTS
