"""Small expression helpers shared by the report operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def integer_floor_div(numerator: Column, denominator: Column) -> Column:
    """floor(numerator / denominator) for integers, NULL when the denominator is 0 or NULL.

    The remainder is taken first, so the division that follows is exact.
    """
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    return F.when(d != 0, ((n - F.pmod(n, d)) / d).cast("bigint"))


def percent_half_up(matches: Column, rows: Column, decimals: int = 4) -> Column:
    """100 * matches / rows rounded half up to ``decimals`` places, NULL when rows is 0.

    Computed as floor((2 * 10^(d+2) * matches + rows) / (2 * rows)) in integer
    arithmetic, so no binary rounding error can move a half up or down.
    """
    scale = 10 ** (decimals + 2)
    numerator = F.lit(2 * scale) * matches.cast("decimal(38,0)") + rows
    scaled = integer_floor_div(numerator, F.lit(2) * rows)
    return F.when(rows > 0, scaled.cast("double") / F.lit(float(10**decimals)))


def floor_days(seconds: Column, day: int = 86400) -> Column:
    """Whole days in an offset in seconds, rounding toward minus infinity.

    Beyond 2**53 a double cannot hold the offset and the subtraction may
    overflow, so those rare values are divided as decimals.
    """
    exact = F.floor(seconds.cast("decimal(20,0)") / F.lit(day)).cast("bigint")
    quick = ((seconds - F.pmod(seconds, F.lit(day))) / F.lit(day)).cast("bigint")
    return F.when(seconds.between(-(2**53), 2**53), quick).otherwise(exact)


def with_overall(per_group: DataFrame, overall: DataFrame, group: str) -> DataFrame:
    """Append the all-groups row (``group`` NULL) to a per-group table."""
    return per_group.unionByName(overall.select(F.lit(None).cast("string").alias(group), *overall.columns))


def unpivot_structs(df: DataFrame, keep: list[str], entries: list[Column]) -> DataFrame:
    """Turn a list of struct expressions per row into one row per struct."""
    return df.select(*keep, F.inline(F.array(*entries)))
