"""How much deliveries differ from one another, and what trimming costs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.operators.cleaning import LOWER_P, line_bounds, typed_lines
from paysift.operators.running import running_totals
from paysift.schema import UNKNOWN_CUSTOMER

DRIFT_COLUMNS = ["customer_id", "terminal_id", "tx_amount", "tx_fraud_scenario"]
UPPER_PERCENTS = range(90, 101)


def value_counts_by_file(analysis: DataFrame, columns: list[str] = DRIFT_COLUMNS) -> DataFrame:
    """source_file, column, value, whole and rows of every non-null number.

    ``whole`` is the value of an integer column, and tells apart ids that are equal as doubles.
    """
    integers = {f.name for f in analysis.schema.fields if isinstance(f.dataType, T.IntegralType)}
    whole = {c: F.col(c).cast("bigint") if c in integers else F.lit(None).cast("bigint") for c in columns}
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"), whole[c].alias("whole")) for c in columns])
    cells = analysis.select("source_file", F.inline(cells)).where("value is not null")
    return cells.groupBy("source_file", "column", "value", "whole").agg(F.count(F.lit(1)).alias("rows"))


def _magnitude(value: Column) -> Column:
    """A whole number that never falls as the value rises, with about 1% of the value's size to each."""
    return F.floor(F.signum(value) * F.log2(F.abs(value) + 1) * 64)


def delivery_drift(counts: DataFrame) -> DataFrame:
    """Largest gap between the cumulative shares of each file and of the one before it in its folder, per column.

    ``counts`` comes from :func:`value_counts_by_file` and is read several times.
    Files without a value in a column are passed over for that column.
    """
    folder = F.regexp_extract("source_file", r"(?s)^(.*)/[^/]*$", 1)
    order = Window.partitionBy("column", "folder").orderBy("source_file")
    files = counts.groupBy("column", "source_file").agg(F.sum("rows").alias("n")).withColumn("folder", folder)
    files = files.select(
        "column", "source_file", "n", F.lag("source_file").over(order).alias("previous_file"), F.lag("n").over(order).alias("previous_n"),
        F.lead("source_file").over(order).alias("next_file"),
    )
    none = F.lit(0).cast("bigint")
    sides = F.array(
        F.struct(F.col("source_file").alias("file"), F.col("rows").alias("own"), none.alias("previous")),
        F.struct(F.col("next_file").alias("file"), none.alias("own"), F.col("rows").alias("previous")),
    )
    both = counts.join(files.select("column", "source_file", "next_file"), ["column", "source_file"]).select("column", "value", "whole", F.inline(sides))
    both = both.where("file is not null").withColumn("part", _magnitude(F.col("value")))
    summed = running_totals(both, ["column", "file"], "part", ["value", "whole"], ["own", "previous"]).withColumnRenamed("file", "source_file")
    compared = summed.join(files.where("previous_file is not null"), ["column", "source_file"])
    gap = F.abs(F.col("running_own") / F.col("n") - F.col("running_previous") / F.col("previous_n"))
    return compared.groupBy("source_file", "column", "previous_file", "n").agg(F.max(gap).alias("drift"))


def trim_point_tradeoff(lines: DataFrame, percents=UPPER_PERCENTS, broadcast_bounds: bool = True) -> DataFrame:
    """Rows that cleaning keeps of each fraud scenario, for each upper trim point.

    One pass finds all trim points of a file and a second one counts each payment
    at the lowest upper point that keeps it.
    """
    names = [f"upper_{p}" for p in percents]
    bounds = line_bounds(lines, points={"lower": LOWER_P} | {name: p / 100 for name, p in zip(names, percents)}).drop("n")
    rows = typed_lines(lines).where(
        F.col("is_record") & ~F.col("blank_terminal") & (F.col("customer_id") != UNKNOWN_CUSTOMER) & F.col("tx_amount").isNotNull()
    )
    rows = rows.select("source_file", "tx_fraud_scenario", "tx_amount").join(F.broadcast(bounds) if broadcast_bounds else bounds, "source_file")
    amount = F.col("tx_amount")
    kept_from = F.coalesce(*[F.when(amount.between(F.col("lower"), F.col(name)), F.lit(p)) for name, p in zip(names, percents)])
    counts = rows.groupBy("tx_fraud_scenario", kept_from.alias("kept_from")).agg(F.count(F.lit(1)).alias("rows"))
    kept = F.sum(F.when(F.col("kept_from") <= F.col("upper_percent"), F.col("rows")).otherwise(F.lit(0)))
    table = counts.withColumn("upper_percent", F.explode(F.lit(list(percents)))).groupBy("upper_percent", "tx_fraud_scenario")
    return table.agg(F.sum("rows").alias("rows"), kept.alias("kept")).withColumn("kept_share", F.col("kept") / F.col("rows"))
