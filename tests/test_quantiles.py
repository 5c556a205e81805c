"""Exact and sketch quantiles against brute force."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from paysift.operators.quantiles import _range, exact_quantiles, long_quantiles


def brute(values, p):
    ordered = sorted(v for v in values if v is not None)
    if not ordered:
        return None
    rank = max(1, math.ceil(round(p * len(ordered), 9)))
    return ordered[rank - 1]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(-50, 50).map(float))), min_size=1, max_size=80))
def test_exact_quantiles_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_quantiles(df, "g", "v", [0.05, 0.5, 0.95], ["q05", "q50", "q95"]).collect()}
    for g in {g for g, _ in rows}:
        values = [v for k, v in rows if k == g]
        assert got[g].n == sum(v is not None for v in values)
        assert got[g].q05 == brute(values, 0.05)
        assert got[g].q50 == brute(values, 0.5)
        assert got[g].q95 == brute(values, 0.95)


def test_no_task_ranks_all_values_of_a_group(spark):
    """A hundred thousand different values of one group: the ranked rows are those of a few ranges only."""
    df = spark.range(100_000).selectExpr("'f' as g", "pow(1.0001, id) - 5 as v")
    points = exact_quantiles(df, "g", "v", [0.05, 0.95], ["low", "high"])
    row = points.first()
    assert (row.n, row.low, row.high) == (100_000, *(df.where(f"id = {i}").first().v for i in (4999, 94_999)))

    ranges = spark.range(100_000).selectExpr("pow(1.0001, id) - 5 as v").groupBy(_range("v").alias("r")).count()
    assert ranges.agg({"count": "max"}).first()[0] < 2000


def test_groups_of_nulls_and_null_groups(spark):
    rows = [("a", None), ("a", None), (None, 2.0), (None, 1.0), ("b", float("inf")), ("b", -0.0), ("b", -1e300)]
    found = exact_quantiles(spark.createDataFrame(rows, "g string, v double"), "g", "v", [0.1, 0.6], ["x", "y"]).collect()
    assert {tuple(r) for r in found} == {("a", 0, None, None), (None, 2, 1.0, 2.0), ("b", 3, -1e300, 0.0)}


def test_sketch_quantiles_within_rank_error(spark):
    values = [float(i % 997) + (i % 7) / 10 for i in range(20000)]
    df = spark.createDataFrame([("f", v) for v in values], "g string, v double")
    ordered = sorted(values)
    n = len(ordered)
    for row in long_quantiles(df, "g", "v", [0.05, 0.25, 0.5, 0.75, 0.95], 0.0001).collect():
        target = math.ceil(row.p * n)
        ranks = [i + 1 for i, v in enumerate(ordered) if v == row.value]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.0001 * n
