"""Read the Parquet tables a cleaning job receives.

A table directory holds one Parquet dataset per table:

    tx_lines       one row per line of a delivered text file
    tx_files       storage listing of the delivery folders
    file_manifest  the hand-kept list of requested files
    run_log        one row per file handled by an earlier cleaning run

Only the columns a job selects are read; Spark prunes the rest at the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = ("tx_lines", "tx_files", "file_manifest", "run_log")


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a table directory."""
    return spark.read.parquet(table_path(tables_dir, name))


# Consecutive lines spread together when a coarse scan is spread over the cores.
SPREAD_BLOCK_LINES = 8192
SPREAD_CONF = "spark.paysift.spreadLines"


def spread_lines(df: DataFrame) -> DataFrame:
    """Hash-spread blocks of consecutive lines over the cluster.

    Typing lines is CPU-bound, and a line table written as a few huge row groups
    scans in a few tasks.  Rows are dealt out by (source_file, line_no div 8192):
    a hot file is split over many tasks, while writes partitioned by file stay
    compact.  The key is deterministic, so retried tasks see the same rows.
    """
    return df.repartition(2 * df.sparkSession.sparkContext.defaultParallelism, "source_file", F.floor(F.col("line_no") / F.lit(SPREAD_BLOCK_LINES)))


def read_lines(spark: SparkSession, tables_dir: str, spread: bool | None = None) -> DataFrame:
    """Lines of delivered files: source_file, line_no, value.

    ``spread`` adds the shuffle of :func:`spread_lines`; unless given, the session
    setting ``spark.paysift.spreadLines`` decides, which is off when missing.  The
    plan never depends on the size of the table.
    """
    lines = read_table(spark, tables_dir, "tx_lines").select("source_file", "line_no", "value")
    if spread is None:
        spread = (spark.conf.get(SPREAD_CONF, None) or "false").lower() == "true"
    return spread_lines(lines) if spread else lines


def read_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage listing: path, file_name, length, modification_time, is_dir."""
    return read_table(spark, tables_dir, "tx_files")


def read_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested files: source_file, feed, file_date."""
    return read_table(spark, tables_dir, "file_manifest")


def read_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier cleaning runs: run_id, source_file, status, started_at, finished_at, message."""
    return read_table(spark, tables_dir, "run_log")
