"""Cleaning jobs: raw table, trim bounds, clean rows, audit and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import cleaning, drift, raw
from paysift.operators.quantiles import long_quantiles
from paysift.session import fresh_location
from paysift.sources.tables import read_lines, read_listing

# Bounds (one row per file) are broadcast up to this many delivered files.
MAX_BROADCAST_FILES = 200_000


def bounds_fit_broadcast(spark: SparkSession, tables_dir: str) -> bool:
    """True when the per-file bounds table is small enough to broadcast.

    It has at most one row per delivered file, so the storage listing (a
    metadata table) bounds its size without reading any lines.
    """
    return read_listing(spark, tables_dir).where("NOT is_dir").count() <= MAX_BROADCAST_FILES

# Probabilities and rank error of the one-pass amount quantile report.
APPROX_PROBABILITIES = [0.05, 0.25, 0.5, 0.75, 0.95]
APPROX_RELATIVE_ERROR = 0.0001


def parse_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw transaction table of nine positional string fields."""
    return raw.parse_raw_lines(read_lines(spark, tables_dir))


def fill_blank_terminal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw table with empty terminal fields replaced by -1."""
    return raw.fill_blank_terminal(parse_raw_lines(spark, tables_dir))


def analysis_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row typed for analysis."""
    return raw.analysis_view(parse_raw_lines(spark, tables_dir))


def amount_trim_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact per-file 5% and 95% amount points used as trim bounds."""
    return cleaning.amount_trim_bounds(parse_raw_lines(spark, tables_dir))


def amount_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-pass sketch quantiles of each file's amounts: source_file, p, value."""
    typed = cleaning.type_clean_fields(parse_raw_lines(spark, tables_dir))
    amounts = typed.where(~typed.blank_terminal).select("source_file", "tx_amount")
    return long_quantiles(amounts, "source_file", "tx_amount", APPROX_PROBABILITIES, APPROX_RELATIVE_ERROR)


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows of all files, each trimmed by its exact bounds."""
    return cleaning.clean_transactions(read_lines(spark, tables_dir), broadcast_bounds=bounds_fit_broadcast(spark, tables_dir))


def clean_transactions_legacy_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows with bounds asked at relative error 0.2."""
    return cleaning.clean_transactions_legacy_trim(read_lines(spark, tables_dir), broadcast_bounds=bounds_fit_broadcast(spark, tables_dir))


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file counts of lines removed by each cleaning rule."""
    return cleaning.cleaning_audit(read_lines(spark, tables_dir), broadcast_bounds=bounds_fit_broadcast(spark, tables_dir))


def trim_point_tradeoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments of each fraud scenario that cleaning keeps, for upper trim points from 90% to 100%."""
    return drift.trim_point_tradeoff(read_lines(spark, tables_dir), broadcast_bounds=bounds_fit_broadcast(spark, tables_dir))


def quarantine_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected line with the first rule that rejected it, written as a quarantine table."""
    place = fresh_location(spark, "quarantine")
    rejected = cleaning.quarantine_rejected_lines(read_lines(spark, tables_dir), broadcast_bounds=bounds_fit_broadcast(spark, tables_dir))
    rejected.write.parquet(place)
    return spark.read.parquet(place)
