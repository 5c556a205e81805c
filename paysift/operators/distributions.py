"""Distributions by fraud scenario: histograms, 2-D densities, entity profiles.

Histogram edges are shared by all scenarios: the minimum and maximum of each
measured column over the rows with a scenario.  They are scalar subqueries,
which Spark merges into one aggregation and evaluates once before the
binning pass, so the plan has no join and nothing is collected by hand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEASURED = ["tx_amount", "tx_time_seconds", "tx_time_days"]
PAIRS = [("tx_amount", "tx_time_seconds"), ("tx_amount", "tx_time_days"), ("tx_time_seconds", "tx_time_days")]
BINS = 20


def _with_scenario(analysis: DataFrame) -> DataFrame:
    return analysis.where(F.col("tx_fraud_scenario").isNotNull())


def _bin(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based equal-width bin; the maximum goes to the last bin, one value to bin 1."""
    raw = F.floor(F.lit(bins) * (value - lo) / (hi - lo)) + 1
    return F.when(value.isNull(), None).when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(bins))).cast("int")


def _binned(analysis: DataFrame, columns: list[str], bins: int) -> DataFrame:
    rows = _with_scenario(analysis).select("tx_fraud_scenario", *[F.col(c).cast("double").alias(c) for c in columns])
    edges = rows.select(*[F.min(c).alias(f"{c}__lo") for c in columns], *[F.max(c).alias(f"{c}__hi") for c in columns])
    out = [F.col("tx_fraud_scenario")]
    for c in columns:
        lo = edges.select(f"{c}__lo").scalar()
        hi = edges.select(f"{c}__hi").scalar()
        out.append(_bin(F.col(c), lo, hi, bins).alias(c))
    return rows.select(*out)


def class_histograms(analysis: DataFrame, columns: list[str] = MEASURED, bins: int = BINS) -> DataFrame:
    """Counts per (column, scenario, bin) on edges shared by all scenarios."""
    binned = _binned(analysis, columns, bins)
    entries = [F.struct(F.lit(c).alias("column"), F.col(c).alias("bin")) for c in columns]
    long = binned.select("tx_fraud_scenario", F.inline(F.array(*entries))).where(F.col("bin").isNotNull())
    return long.groupBy("column", "tx_fraud_scenario", "bin").agg(F.count(F.lit(1)).alias("count"))


def pairwise_density(analysis: DataFrame, pairs: list[tuple[str, str]] = PAIRS, bins: int = BINS) -> DataFrame:
    """Counts per (pair, scenario, x bin, y bin) for rows with both values."""
    columns = sorted({c for pair in pairs for c in pair}, key=MEASURED.index)
    binned = _binned(analysis, columns, bins)
    entries = [
        F.struct(F.lit(x).alias("x_column"), F.lit(y).alias("y_column"), F.col(x).alias("x_bin"), F.col(y).alias("y_bin"))
        for x, y in pairs
    ]
    long = binned.select("tx_fraud_scenario", F.inline(F.array(*entries))).where(
        F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull()
    )
    return long.groupBy("x_column", "y_column", "tx_fraud_scenario", "x_bin", "y_bin").agg(
        F.count(F.lit(1)).alias("count")
    )


def entity_fraud_profile(analysis: DataFrame, key: str = "terminal_id") -> DataFrame:
    """Per (entity, scenario): rows, amount min/mean/max and share of the entity's rows.

    The share window runs over the aggregated table, at most one row per
    scenario for each entity, so a hot entity costs nothing extra.
    """
    grouped = (
        analysis.where(F.col(key).isNotNull() & F.col("tx_fraud_scenario").isNotNull())
        .groupBy(key, "tx_fraud_scenario")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("tx_amount").alias("amount_min"),
            F.avg("tx_amount").alias("amount_mean"),
            F.max("tx_amount").alias("amount_max"),
        )
    )
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy(key))
    return grouped.select(key, "tx_fraud_scenario", "rows", "amount_min", "amount_mean", "amount_max", share.alias("share"))


def top_fraud_terminals(analysis: DataFrame, k: int = 20) -> DataFrame:
    """The k terminals with the most fraud rows, ranked, with their fraud share."""
    per_terminal = (
        analysis.where(F.col("terminal_id").isNotNull() & (F.col("terminal_id") >= 0))
        .groupBy("terminal_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("tx_fraud_scenario") > 0).alias("fraud_rows"),
        )
        .where(F.col("fraud_rows") > 0)
    )
    order = [F.desc("fraud_rows"), F.asc("terminal_id")]
    top = per_terminal.orderBy(*order).limit(k)
    # At most k rows reach this window.
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(
        rank.cast("int").alias("rank"),
        "terminal_id",
        "rows",
        "fraud_rows",
        (F.col("fraud_rows") / F.col("rows")).alias("fraud_share"),
    )
