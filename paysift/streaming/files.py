"""Clean files and report on them as they land in the feed folders.

The file source hands each micro-batch whole files, oldest modification time
first, and records them in the checkpoint.  Each batch is cleaned file by
file (bounds from that file only) and written with dynamic partition
overwrite by source_file.  If the query stops after a write but before the
batch is committed, the restarted query replays the same files and rewrites
the same partitions, so every file's rows are present exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators.cleaning import clean_transactions
from paysift.operators.quality import corpus_quality_report
from paysift.schema import CLEAN_SCHEMA
from paysift.sources.storage import qualify
from paysift.sources.text import relative_source

DATA_GLOB = "*/*.txt"

REPORT_COLUMNS = [
    "source_file",
    "lines",
    "raw_rows",
    "distinct_ids",
    "unknown_customers",
    "blank_terminals",
    "null_amounts",
    "zero_amounts",
    "small_amounts",
    "high_amounts",
    "day_mismatches",
    "fraud_rows",
    "label_conflicts",
    "late_rows",
]


# Spark skips files older than this against the newest one seen; its default is a week.
MAX_FILE_AGE = "36500d"


def landed_lines(spark: SparkSession, landing_root: str, pattern: str = DATA_GLOB, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming line table of the data files under ``landing_root``.

    Yields source_file (relative to the root), line_no (NULL: not needed by
    the per-file jobs) and value.  Files are read whatever their age: a copy
    that keeps an old modification time may land after newer files.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(f"{landing_root.rstrip('/')}/{pattern}")
    root_uri = qualify(spark, landing_root)
    return stream.select(
        relative_source(F.col("_metadata.file_path"), root_uri).alias("source_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        "value",
    )


def _write_per_file(frame: DataFrame, location: str) -> None:
    (
        frame.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source_file")
        .parquet(location)
    )


def _run(stream: DataFrame, handler, checkpoint_location: str, available_now: bool, max_batches: int | None):
    """Run the stream: to the end of the available files, or for ``max_batches`` batches.

    With ``max_batches`` the query stops after that many batches, or earlier
    when no file is left; a later run resumes from the checkpoint.
    """
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_location)
    if available_now and not max_batches:
        query.trigger(availableNow=True).start().awaitTermination()
        return
    started = query.trigger(processingTime="0 seconds").start()
    try:
        if not max_batches:
            started.processAllAvailable()
            return
        while started.isActive:
            progress = started.lastProgress
            if progress is not None and progress["batchId"] + 1 >= max_batches:
                break
            status = started.status
            if progress is not None and not status["isDataAvailable"] and not status["isTriggerActive"]:
                break
            started.awaitTermination(0.2)
    finally:
        started.stop()


def clean_file_stream(
    spark: SparkSession,
    landing_root: str,
    output_root: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    max_batches: int | None = None,
    relative_error: float = 0.0,
    pattern: str = DATA_GLOB,
) -> None:
    """Append each arriving file's clean rows to ``output_root`` (partitioned by file).

    With ``available_now`` the query processes every file present and stops;
    ``max_batches`` stops it early after that many batches (a restart then
    resumes from the checkpoint).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_per_file(clean_transactions(batch, relative_error), output_root)

    _run(landed_lines(spark, landing_root, pattern, max_files_per_trigger), handle, checkpoint_location, available_now, max_batches)


def file_quality_stream(
    spark: SparkSession,
    landing_root: str,
    report_root: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    max_batches: int | None = None,
    pattern: str = DATA_GLOB,
) -> None:
    """Write each arriving file's quality row to ``report_root`` (partitioned by file)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_per_file(corpus_quality_report(batch), report_root)

    _run(landed_lines(spark, landing_root, pattern, max_files_per_trigger), handle, checkpoint_location, available_now, max_batches)


def read_clean_output(spark: SparkSession, output_root: str) -> DataFrame:
    """The clean table written by :func:`clean_file_stream`."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(output_root).select(*[f.name for f in CLEAN_SCHEMA.fields])


def read_report_output(spark: SparkSession, report_root: str) -> DataFrame:
    """The report table written by :func:`file_quality_stream`."""
    return spark.read.parquet(report_root).select(*REPORT_COLUMNS)
