"""Fraud reports over clean data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_fraud_summary(clean: DataFrame) -> DataFrame:
    """Per calendar day: transactions, fraud transactions and their amounts."""
    fraud = F.col("tx_fraud_scenario") > 0
    return (
        clean.where(F.col("tx_datetime").isNotNull())
        .groupBy(F.to_date("tx_datetime").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_if(fraud).alias("fraud_transactions"),
            F.sum("tx_amount").alias("amount_total"),
            F.coalesce(F.sum(F.when(fraud, F.col("tx_amount"))), F.lit(0.0)).alias("fraud_amount_total"),
        )
    )


def fraud_rate_by_file(clean: DataFrame) -> DataFrame:
    """Per cleaned file: rows, fraud rows and rate, rows per scenario, fraud amount."""
    scenario = F.col("tx_fraud_scenario")
    fraud = scenario > 0
    agg = clean.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(fraud).alias("fraud_rows"),
        *[F.count_if(scenario == s).alias(f"scenario_{s}") for s in (1, 2, 3)],
        F.coalesce(F.sum(F.when(fraud, F.col("tx_amount"))), F.lit(0.0)).alias("fraud_amount"),
    )
    return agg.select(
        "source_file",
        "rows",
        "fraud_rows",
        (F.col("fraud_rows") / F.col("rows")).alias("fraud_rate"),
        "scenario_1",
        "scenario_2",
        "scenario_3",
        "fraud_amount",
    )


def terminal_daily_fraud(clean: DataFrame, days: int = 7) -> DataFrame:
    """Per terminal and day: transactions, fraud rows, and fraud rows over the trailing ``days`` days.

    A compromised terminal shows as a run of days with fraud.  Rows are first
    aggregated per (terminal, day), combined map-side, so the trailing window
    runs over at most one row per day for each terminal, even for a shared
    gateway terminal that carries a large share of all rows.
    """
    fraud = F.col("tx_fraud_scenario") > 0
    daily = (
        clean.where(F.col("terminal_id").isNotNull() & F.col("tx_datetime").isNotNull())
        .groupBy("terminal_id", F.to_date("tx_datetime").alias("day"))
        .agg(F.count(F.lit(1)).alias("transactions"), F.count_if(fraud).alias("fraud_rows"))
    )
    trailing = (
        Window.partitionBy("terminal_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-(days - 1), Window.currentRow)
    )
    return daily.select(
        "terminal_id",
        "day",
        "transactions",
        "fraud_rows",
        F.sum("fraud_rows").over(trailing).cast("bigint").alias("fraud_rows_trailing"),
        F.sum("transactions").over(trailing).cast("bigint").alias("transactions_trailing"),
    )
