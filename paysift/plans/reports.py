"""Reports over clean and deduplicated data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import cleaning, dedup, reports
from paysift.sources.tables import read_lines


def deduplicate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean row per transaction id."""
    return dedup.deduplicate_transactions(cleaning.clean_rows_with_lines(read_lines(spark, tables_dir)))


def daily_fraud_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar day, from deduplicated clean rows."""
    return reports.daily_fraud_summary(deduplicate_transactions(spark, tables_dir))


def fraud_rate_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cleaned file fraud counts and amounts."""
    return reports.fraud_rate_by_file(cleaning.clean_transactions(read_lines(spark, tables_dir)))


def terminal_daily_fraud(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per terminal and day fraud counts with a trailing 7-day sum, from deduplicated clean rows."""
    return reports.terminal_daily_fraud(deduplicate_transactions(spark, tables_dir))
