"""Storage listings, requested files and the cleaning run log.

These tables hold one row per file or per file and run: metadata, not
transactions.  Joins between them are small; the only join with the line
table goes through a per-file aggregate of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.operators.cleaning import type_for_cleaning
from paysift.operators.raw import is_record, split_fields

FINISHING_STATUSES = ["ok", "empty"]


def file_inventory(listing: DataFrame, prefix: str = "raw/") -> DataFrame:
    """Every non-directory entry whose path starts with ``prefix`` (literally)."""
    return listing.where(~F.col("is_dir") & F.col("path").startswith(prefix)).select(
        "path", "file_name", "length", "modification_time"
    )


def is_data_file() -> Column:
    return ~F.col("is_dir") & F.col("file_name").endswith(".txt")


def data_files(listing: DataFrame) -> DataFrame:
    """Delivered data files: non-directory entries named *.txt."""
    return listing.where(is_data_file()).select(
        F.col("path").alias("source_file"), "length", "modification_time"
    )


def line_profile(lines: DataFrame) -> DataFrame:
    """Per file: lines, raw rows and usable amounts (non-null after dropping blank terminals)."""
    split = lines.select("source_file", is_record("value").alias("rec"), *split_fields("value"))
    typed = type_for_cleaning(split, ["source_file", "rec"])
    usable = F.col("rec") & ~F.col("blank_terminal") & F.col("tx_amount").isNotNull()
    return typed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("rec")).alias("raw_rows"),
        F.count_if(usable).alias("usable_amounts"),
    )


def corpus_file_status(manifest: DataFrame, listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Requested against delivered files: missing, empty, unrequested or ok."""
    requested = manifest.select("source_file").distinct().withColumn("requested", F.lit(True))
    delivered = listing.where(~F.col("is_dir")).select(
        F.col("path").alias("source_file"), "length", F.col("file_name").endswith(".txt").alias("is_data")
    ).withColumn("delivered", F.lit(True))
    paths = requested.join(delivered, "source_file", "full").where(
        F.col("requested").isNotNull() | F.col("is_data")
    )
    profile = line_profile(lines)
    joined = paths.join(profile, "source_file", "left")
    req = F.coalesce(F.col("requested"), F.lit(False))
    dlv = F.coalesce(F.col("delivered"), F.lit(False))
    status = (
        F.when(req & ~dlv, F.lit("missing"))
        .when(F.coalesce(F.col("usable_amounts"), F.lit(0)) == 0, F.lit("empty"))
        .when(~req, F.lit("unrequested"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "source_file",
        req.alias("requested"),
        dlv.alias("delivered"),
        "length",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint").alias("raw_rows"),
        status.alias("status"),
    )


def last_success(run_log: DataFrame) -> DataFrame:
    """Per file, the latest finish of an 'ok' or 'empty' entry."""
    done = F.col("status").isin(FINISHING_STATUSES) & F.col("finished_at").isNotNull()
    return run_log.groupBy("source_file").agg(F.max(F.when(done, F.col("finished_at"))).alias("last_success_at"))


def finished_batches(run_log: DataFrame) -> DataFrame:
    """Current state per file: distinct runs, last status and last successful finish.

    The last status belongs to the entry with the latest start; ties go to an
    entry that finished, then the later finish, then the status sorting
    first.  Identical repeated entries count once.
    """
    entries = run_log.select("run_id", "source_file", "status", "started_at", "finished_at").distinct()
    order = Window.partitionBy("source_file").orderBy(
        F.desc("started_at"), F.col("finished_at").isNull().asc(), F.desc_nulls_last("finished_at"), F.asc("status")
    )
    latest = entries.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == 1).select(
        "source_file", F.col("status").alias("last_status")
    )
    runs = entries.groupBy("source_file").agg(F.count_distinct("run_id").alias("runs"))
    return runs.join(latest, "source_file").join(last_success(entries), "source_file").select(
        "source_file", "runs", "last_status", "last_success_at"
    )


def pending_batches(listing: DataFrame, run_log: DataFrame) -> DataFrame:
    """Data files the next incremental run must clean: 'new' or 'changed' since last success."""
    files = data_files(listing)
    joined = files.join(last_success(run_log), "source_file", "left")
    reason = F.when(F.col("last_success_at").isNull(), F.lit("new")).when(
        F.col("last_success_at") < F.col("modification_time"), F.lit("changed")
    )
    return joined.select("source_file", "modification_time", "last_success_at", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
