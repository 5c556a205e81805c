"""Lenient typing of raw fields, with ANSI mode on and off."""

import datetime

import pytest
from pyspark.sql import functions as F

from paysift.functions.parsing import lenient_double, lenient_int, strict_datetime
from paysift.operators.common import floor_days

INT_CASES = [
    ("12", 12),
    (" 12\r", 12),
    ("+12", 12),
    ("-0", 0),
    ("12.7", 12),
    ("-12.7", -12),
    ("123.0", 123),
    ("12.", 12),
    (".5", None),
    ("", None),
    ("NA", None),
    ("1e3", None),
    ("2147483647", 2147483647),
    ("2147483648", None),
    ("1 2", None),
    (None, None),
]

DOUBLE_CASES = [
    ("44.65", 44.65),
    (" 98.84", 98.84),
    ("0.00", 0.0),
    ("-0.00", 0.0),
    (".5", 0.5),
    ("7.", 7.0),
    ("NaN", None),
    ("n/a", None),
    ("", None),
    ("Infinity", None),
    ("1e5", None),
    ("12,5", None),
    (None, None),
]

DATETIME_CASES = [
    ("2021-03-01 10:00:00", datetime.datetime(2021, 3, 1, 10, 0, 0)),
    ("2021-03-01 10:00:00\r", datetime.datetime(2021, 3, 1, 10, 0, 0)),
    ("2021-03-01 23:59:59", datetime.datetime(2021, 3, 1, 23, 59, 59)),
    ("2021-03-01 24:00:00", None),
    ("2021-02-30 10:00:00", None),
    ("2021-3-01 10:00:00", None),
    ("2021-03-01T10:00:00", None),
    ("", None),
    (None, None),
]


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


def _typed(spark, cases, expr):
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_lenient_int(spark, ansi):
    assert _typed(spark, INT_CASES, lambda c: lenient_int(c, "int")) == [v for _, v in INT_CASES]


def test_lenient_int_widths(spark, ansi):
    cases = [("40000",), ("2147483648",)]
    df = spark.createDataFrame(cases, "s string")
    row = df.select(lenient_int("s", "smallint").alias("a"), lenient_int("s", "bigint").alias("b")).collect()
    assert [r.a for r in row] == [None, None]
    assert [r.b for r in row] == [40000, 2147483648]


def test_lenient_double(spark, ansi):
    assert _typed(spark, DOUBLE_CASES, lenient_double) == [v for _, v in DOUBLE_CASES]


def test_strict_datetime(spark, ansi):
    assert _typed(spark, DATETIME_CASES, strict_datetime) == [v for _, v in DATETIME_CASES]


def test_extreme_offsets_and_leap_seconds(spark):
    values = [-(2**63), 2**63 - 1, -1, 0, 86399, 86400, -86400, -86401, None]
    rows = spark.createDataFrame([(v,) for v in values], "s bigint").select("s", floor_days(F.col("s")).alias("d")).collect()
    assert [r.d for r in rows] == [v if v is None else v // 86400 for v in values]
    times = spark.createDataFrame([("2021-03-01 23:59:60",), ("2021-03-01 23:59:59",)], "t string")
    assert [r[0] is None for r in times.select(strict_datetime("t")).collect()] == [True, False]
