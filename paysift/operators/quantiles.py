"""Per-group quantiles of a numeric column, exact or approximate.

Exact points follow the "smallest value with at least p of the values at or
below it" rule, so they are values that occur in the group and never
interpolated.  They are computed from per-(group, value) counts: the count
aggregation is combined map-side, so what is shuffled and sorted is one row
per distinct value of each group, not one row per input row.  The rank
ceil(p * n) is computed in decimal arithmetic, so 5% of 60 is rank 3, not 4.

Approximate points use Spark's mergeable percentile sketch in one pass, with
memory bounded by the requested accuracy whatever the group size.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.parsing import read_once


def _rank(p: float, n: Column) -> Column:
    """1-based rank ceil(p * n), at least 1, in exact decimal arithmetic."""
    return F.greatest(F.ceil(F.lit(Decimal(str(p))) * n), F.lit(1))


#: Ranges of values within which a number grows by the factor e.
RANGES = 256


def _range(value: str) -> Column:
    """Number of the coarse range that a value lies in; never falls as the value grows."""
    return F.floor(F.signum(F.col(value)) * F.log1p(F.abs(F.col(value))) * RANGES)


def exact_quantiles(df: DataFrame, group: str, value: str, probabilities: list[float], names: list[str]) -> DataFrame:
    """One row per group of ``df``: group, n (non-null values) and one column per probability.

    Rows whose value is NULL still give their group a row (n = 0, points NULL).
    NaN must already be NULL.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_count"))
    # A null value has no range and counts for nothing.
    counts = counts.select(F.col(group).alias("_group"), F.col(value).alias("_value"), _range(value).alias("_range"), F.when(F.col(value).isNotNull(), F.col("_count")).otherwise(0).alias("_count"))

    ranges = counts.groupBy("_group", "_range").agg(F.sum("_count").alias("_in"))
    earlier = Window.partitionBy("_group").orderBy(F.col("_range").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        "_group", "_range", "_in", F.coalesce(F.sum("_in").over(earlier), F.lit(0)).alias("_before"), F.sum("_in").over(Window.partitionBy("_group")).alias("_n")
    )
    ranks = F.array(*[F.struct(F.lit(i).alias("_point"), (_rank(p, F.col("_n")) - F.col("_before")).alias("_rank")) for i, p in enumerate(probabilities)])
    # Null-safe comparisons keep the counts as they are, so that Spark computes them once for both uses.
    # A group of nulls has one range, null, and no point in it.
    held = F.filter(ranks, lambda r: (r["_rank"] > 0) & (r["_rank"] <= F.col("_in")))
    held = ranges.where((F.size(held) > 0) | (F.col("_n") == 0)).select(F.col("_group").alias("_g"), F.col("_range").alias("_held"), "_n", F.explode_outer(held).alias("_r"))
    same = F.col("_group").eqNullSafe(F.col("_g")) & F.col("_range").eqNullSafe(F.col("_held"))

    upto = F.sum("_count").over(Window.partitionBy("_group", "_r._point").orderBy("_value").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    few = counts.join(held, same).repartition("_group")  # one shuffle serves the window and the aggregate
    ranked = few.select("_group", "_n", "_value", F.col("_r._point").alias("_point"), (upto >= F.col("_r._rank")).alias("_reached"))
    points = [F.min(F.when((F.col("_point") == i) & F.col("_reached"), F.col("_value"))).alias(name) for i, name in enumerate(names)]
    # A filter on the group, which a join with the points implies, would reach one use of the counts only: both would then be computed.
    return read_once(ranked.groupBy(F.col("_group").alias(group)).agg(F.max("_n").cast("bigint").alias("n"), *points))


def approx_quantiles(
    df: DataFrame, group: str, value: str, probabilities: list[float], names: list[str], relative_error: float
) -> DataFrame:
    """As :func:`exact_quantiles`, from a sketch with the given relative rank error."""
    accuracy = max(1, int(round(1.0 / relative_error)))
    sketch = F.percentile_approx(F.col(value), [float(p) for p in probabilities], accuracy)
    agg = df.groupBy(group).agg(F.count(value).alias("n"), sketch.alias("_points"))
    return agg.select(
        group,
        "n",
        *[F.when(F.col("n") > 0, F.get(F.col("_points"), i)).alias(name) for i, name in enumerate(names)],
    )


def group_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    probabilities: list[float],
    names: list[str],
    relative_error: float = 0.0,
) -> DataFrame:
    """Exact points when ``relative_error`` is 0, else sketch points."""
    if relative_error and relative_error > 0:
        return approx_quantiles(df, group, value, probabilities, names, relative_error)
    return exact_quantiles(df, group, value, probabilities, names)


def long_quantiles(
    df: DataFrame, group: str, value: str, probabilities: list[float], relative_error: float
) -> DataFrame:
    """Quantiles as rows: group, p, value; groups without values give no rows."""
    names = [f"_q{i}" for i in range(len(probabilities))]
    # The sketch is asked for half the error, since its own bound can be missed by a few ranks.
    wide = group_quantiles(df, group, value, probabilities, names, relative_error / 2).where(F.col("n") > 0)
    pairs = F.array(*[F.struct(F.lit(float(p)).alias("p"), F.col(n).alias("value")) for p, n in zip(probabilities, names)])
    return wide.select(group, F.inline(pairs))
