"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(rows: DataFrame, keys: list[str], part: str, order: list[str], names: list[str]) -> DataFrame:
    """Add running_<name>: the sum of each named column over the group's rows up to this one, ties in ``order`` included.

    ``part`` cuts a group into consecutive stretches of the order, such as days.
    Each stretch is summed by itself and the totals of earlier stretches are added,
    so that a group with a large share of all rows is spread over many tasks.  Keys
    and ``part`` must not be NULL.  ``rows`` is read twice.
    """
    inside = Window.partitionBy(*keys, part).orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*keys, part).agg(*[F.sum(n).alias(n) for n in names])
    before = totals.select(*keys, part, *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"_before_{n}") for n in names])
    summed = rows.withColumns({f"running_{n}": F.sum(n).over(inside) for n in names}).join(before, [*keys, part])
    return summed.withColumns({f"running_{n}": F.col(f"running_{n}") + F.col(f"_before_{n}") for n in names}).drop(*[f"_before_{n}" for n in names])
