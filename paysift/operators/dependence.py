"""How far one column of a table determines another."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.schema import RAW_FIELDS
from paysift.session import drop_finished_shuffles, fresh_location

#: Repeated values of a column that are few enough to be sent to every task (about 50 MB).
FEW_VALUES = 1_000_000


def _value_figures(table: DataFrame, column: str, others: list[str]) -> tuple[dict[str, tuple[int, int, int]], DataFrame]:
    """Figures of one column per other column, and the rows that can hold a repeated pair of values with it.

    The figures are rows with both values, distinct values of ``column`` in them, and rows
    of the most frequent one.  Where few values repeat, as in an id, only their rows are
    kept for counting pairs.
    """
    held = [F.count(F.col(name)).alias(f"_{i}") for i, name in enumerate(others)]
    values = table.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_n"), *held)
    n = F.col("_n")
    figures = [F.count_if(n > 1), F.coalesce(F.sum(F.when(n > 1, n)), F.lit(0)), F.coalesce(F.sum(n), F.lit(0))]
    for i in range(len(others)):
        n = F.col(f"_{i}")
        figures += [F.coalesce(F.sum(n), F.lit(0)), F.count_if(n > 0), F.coalesce(F.max(n), F.lit(0))]
    repeated, in_repeated, rows, *found = values.agg(*[figure.alias(f"f{i}") for i, figure in enumerate(figures)]).first()
    if repeated <= FEW_VALUES and 4 * in_repeated < rows:
        place = fresh_location(table.sparkSession, "repeated-values")
        table.join(F.broadcast(values.where("_n > 1")), F.col(column) == F.col("_value"), "left_semi").write.parquet(place)
        table = table.sparkSession.read.parquet(place)
    return {name: tuple(found[3 * i : 3 * i + 3]) for i, name in enumerate(others)}, table


def _repeats(table: DataFrame, a: str, b: str) -> tuple[int, int]:
    """Rows beyond the first of the most frequent partner, summed over the values of ``a`` and over those of ``b``.

    Only pairs of values on several rows count, so all others end where they are counted.
    """
    both = table.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    pairs = both.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    best = pairs.groupingSets([["a"], ["b"]], "a", "b").agg(F.grouping("a").alias("side"), F.max("n").alias("n"))
    found = dict(best.groupBy("side").agg(F.sum(F.col("n") - 1)).collect())
    return found.get(0, 0), found.get(1, 0)


def redundant_columns(table: DataFrame, columns: list[str] = RAW_FIELDS) -> DataFrame:
    """One row per ordered pair of columns: what knowing the first tells about the second.

    rows have both values; determined counts those that hold the target value most
    frequent for their known value: one row for each known value, and more where a pair
    of values repeats.  ``table`` is read once for each column and each pair, so it should
    be a stored one.  Pairs are counted one after the other, which needs disk for one pair
    at a time, and counts are summed before they are shuffled, so that a value that
    fills a column costs no task more than others.
    """
    with drop_finished_shuffles(table.sparkSession):
        figures, rows_of = {}, {}
        for c in columns:
            figures[c], rows_of[c] = _value_figures(table, c, [o for o in columns if o != c])
        repeats = {}
        for a, b in combinations(columns, 2):
            fewer = rows_of[a] if rows_of[a] is not table else rows_of[b]
            repeats[a, b], repeats[b, a] = _repeats(fewer, a, b)
    found = []
    for (known, target), more in repeats.items():
        rows, values, _ = figures[known][target]
        determined, most = values + more, figures[target][known][2]
        found.append((known, target, rows, values, determined, determined / rows if rows else None, most / rows if rows else None))
    schema = "known_column string, target_column string, rows bigint, known_values bigint, determined bigint, determined_share double, guess_share double"
    return table.sparkSession.createDataFrame(found, schema)
