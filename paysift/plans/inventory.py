"""Jobs over the storage listing, the manifest and the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import inventory
from paysift.sources.tables import read_lines, read_listing, read_manifest, read_run_log


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files under raw/ with sizes and times."""
    return inventory.file_inventory(read_listing(spark, tables_dir))


def corpus_file_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested against delivered files."""
    return inventory.corpus_file_status(
        read_manifest(spark, tables_dir), read_listing(spark, tables_dir), read_lines(spark, tables_dir)
    )


def finished_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of each file in the run log."""
    return inventory.finished_batches(read_run_log(spark, tables_dir))


def pending_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files the next incremental run must clean."""
    return inventory.pending_batches(read_listing(spark, tables_dir), read_run_log(spark, tables_dir))
