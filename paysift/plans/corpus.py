"""Corpus jobs: clean requested files into a partitioned dataset and keep it current.

All files of a run are cleaned by one Spark job: the bounds aggregation and
the write each read the line table once.  Bounds (one row per file) are
checkpointed to the shared working folder, so the status report and the
write use the same bounds without recomputing them and survive executor
loss.  If a combined job fails, its files are halved until the bad ones stand
alone, so that they do not block the rest.
"""

from __future__ import annotations

import datetime
import logging
import os
import urllib.parse
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.functions.parsing import ntz_literal
from paysift.operators.cleaning import clean_transactions, line_bounds
from paysift.operators.inventory import data_files, pending_batches
from paysift.plans.cleaning import MAX_BROADCAST_FILES
from paysift.schema import CLEAN_SCHEMA
from paysift.session import shared_work_dir
from paysift.sources import storage
from paysift.sources.text import read_text_lines

log = logging.getLogger(__name__)

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_written", T.LongType()),
    ]
)

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("message", T.StringType()),
    ]
)


def run_stamp(now: datetime.datetime | None = None) -> str:
    """Run stamp in UTC without spaces or colons, fine enough to tell quick runs apart, e.g. 2024-05-17T05-00-00-000000."""
    return (now or _utc_now()).strftime("%Y-%m-%dT%H-%M-%S-%f")


def _utc_now() -> datetime.datetime:
    """The present as a zone-less UTC time, like the modification times of a listing."""
    return datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)


def _clean_schema_with(*extra: T.StructField) -> T.StructType:
    return T.StructType(list(CLEAN_SCHEMA.fields) + list(extra))


def write_clean(clean: DataFrame, output_root: str, partition_cols: list[str]) -> None:
    (
        clean.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(output_root)
    )


def in_halves(files: DataFrame, work: Callable[[list[str] | None], None]) -> dict[str, str]:
    """Do the work for all files at once (None) or, where that fails, for halves of them; returns the error of each file that fails alone.

    One bad file among n costs about 2 log2(n) more jobs over ever fewer files.  Names
    only pass through Python after a failure.
    """
    try:
        work(None)
        return {}
    except Exception as error:
        log.warning("combined job failed, trying halves of its files: %s", error)
    failed: dict[str, str] = {}
    names = [r["source_file"] for r in files.select("source_file").distinct().orderBy("source_file").toLocalIterator()]
    groups = [names[: len(names) // 2], names[len(names) // 2 :]]
    while groups:
        group = groups.pop()
        if not group:
            continue
        try:
            work(group)
        except Exception as error:
            if len(group) == 1:
                failed[group[0]] = str(error)[:1000]
            else:
                groups += [group[: len(group) // 2], group[len(group) // 2 :]]
    return failed


def of_files(lines: DataFrame) -> Callable[[list[str] | None], DataFrame]:
    """A line table as a function from file names to their lines; None gives all.

    Names are a filter, not a join, so that it reaches the scan and no line of another file is evaluated.
    """
    return lambda names: lines if names is None else lines.where(F.col("source_file").isin(names))


def held_output(spark: SparkSession, output_root: str, run_id: str | None, names: list[str]) -> DataFrame:
    """Clean rows written under a run stamp or, without one, for the named files; no other partition is read."""
    schema = _clean_schema_with(*([T.StructField("run_id", T.StringType())] if run_id else []))
    if not storage.exists(spark, output_root):
        return spark.createDataFrame([], schema).withColumn("part", F.lit(None).cast("string"))
    held = spark.read.schema(schema).parquet(output_root).withColumn("part", F.col("_metadata.file_path"))
    return held.where(F.col("run_id") == run_id if run_id else F.col("source_file").isin(names))


def empty_outputs(spark: SparkSession, left: DataFrame, failed: dict[str, str]) -> None:
    """Replace with no rows what an earlier run wrote for files that have no clean rows now.

    A partitioned write cannot replace a partition by nothing, so parts (source_file,
    part) that were there before the write and still are belong to such files, or to
    failed ones, which keep their earlier output.
    """
    nothing = spark.createDataFrame([], T.StructType([f for f in CLEAN_SCHEMA.fields if f.name != "source_file"]))
    folders = {(r["source_file"], r["part"].rsplit("/", 1)[0]) for r in left.toLocalIterator()}
    for name, folder in sorted(folders):
        if name not in failed:
            nothing.write.mode("overwrite").parquet(urllib.parse.unquote(folder))


def clean_files(
    spark: SparkSession,
    lines: DataFrame | Callable[[list[str] | None], DataFrame],
    files: DataFrame,
    output_root: str,
    run_id: str | None = None,
    relative_error: float = 0.0,
) -> DataFrame:
    """Clean the delivered files listed in ``files`` (column source_file) and write them.

    ``lines`` is a line table, or a function that gives the lines of a list of files.
    Output is Parquet under ``output_root`` partitioned by source_file, and
    by run_id first when ``run_id`` is given; only the partitions written are
    replaced, and no other file's output is read.  Without a run_id, ``files`` should
    be a group whose names fit in a filter.  Returns source_file, status ('ok', 'empty'
    or 'failed'), rows_written and message for every listed file.
    """
    shared_work_dir(spark)
    wanted = files.select("source_file").distinct().checkpoint()
    few = wanted.count() <= MAX_BROADCAST_FILES
    lines_of = lines if callable(lines) else of_files(lines.join(F.broadcast(wanted) if few else wanted, "source_file", "left_semi"))
    names = [] if run_id else [r["source_file"] for r in wanted.toLocalIterator()]

    parts: list[DataFrame] = []
    failed = in_halves(wanted, lambda group: parts.append(line_bounds(lines_of(group), relative_error).checkpoint()))
    bounds = spark.createDataFrame([], "source_file string, n bigint, lower double, upper double")
    for part in parts:
        bounds = bounds.unionByName(part)
    bounds = bounds.checkpoint() if len(parts) > 1 else bounds
    usable = bounds.where(F.col("n") > 0)

    def write(group: list[str] | None) -> None:
        if group is None and failed:
            group = [r["source_file"] for r in usable.select("source_file").toLocalIterator()]
        if group == []:
            return
        clean = clean_transactions(lines_of(group), relative_error, few, bounds=usable)
        clean = clean.withColumn("run_id", F.lit(run_id)) if run_id else clean
        write_clean(clean, output_root, (["run_id"] if run_id else []) + ["source_file"])

    before = None if run_id else held_output(spark, output_root, None, names).select("source_file", "part").distinct().checkpoint()
    failed |= in_halves(usable, write)
    if before is not None:
        now = held_output(spark, output_root, None, names).select("source_file", "part").distinct()
        empty_outputs(spark, now.join(before, ["source_file", "part"], "left_semi"), failed)

    written = held_output(spark, output_root, run_id, names)
    counts = written.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    failed_df = spark.createDataFrame(list(failed.items()), "source_file string, message string")
    status = (
        wanted.join(bounds.select("source_file", "n"), "source_file", "left")
        .join(counts, "source_file", "left")
        .join(failed_df, "source_file", "left")
        .select(
            "source_file",
            F.when(F.col("message").isNotNull(), F.lit("failed"))
            .when(F.coalesce(F.col("n"), F.lit(0)) == 0, F.lit("empty"))
            .otherwise(F.lit("ok"))
            .alias("status"),
            "rows",
            "message",
        )
    )
    rows_written = F.when(F.col("status") == "ok", F.coalesce(F.col("rows"), F.lit(0))).when(
        F.col("status") == "empty", F.lit(0)
    )
    return status.select("source_file", "status", rows_written.cast("bigint").alias("rows_written"), "message").checkpoint()


def clean_corpus(
    spark: SparkSession,
    manifest: DataFrame,
    listing: DataFrame,
    lines: DataFrame,
    output_root: str,
    run_id: str | None = None,
    relative_error: float = 0.0,
) -> DataFrame:
    """Clean every requested file as its own batch under one run stamp.

    Requested names are checked against the listing before anything is read:
    a name without a delivered file is 'missing'.  Clean rows go to
    ``output_root/run_id=<stamp>/source_file=<file>``; earlier runs stay.
    """
    run_id = run_id or run_stamp()
    requested = manifest.select("source_file").distinct()
    delivered = listing.where(~F.col("is_dir")).select(F.col("path").alias("source_file"))
    present = requested.join(delivered, "source_file", "left_semi")
    missing = requested.join(delivered, "source_file", "left_anti")
    cleaned = clean_files(spark, lines, present, output_root, run_id, relative_error)
    return cleaned.select("source_file", "status", "rows_written").unionByName(
        missing.select("source_file", F.lit("missing").alias("status"), F.lit(None).cast("bigint").alias("rows_written"))
    )


def refresh_clean_corpus(
    spark: SparkSession,
    listing: DataFrame,
    lines: DataFrame,
    run_log_location: str,
    output_root: str,
    full: bool = False,
    run_id: str | None = None,
    relative_error: float = 0.0,
    files_per_commit: int = 200,
) -> DataFrame:
    """Incremental cleaning: only data files not cleaned since their last change.

    The run log at ``run_log_location`` (Parquet, appended to) decides what
    is pending.  Files are cleaned in groups of about ``files_per_commit``: a
    'running' entry is appended for each file before its group starts and an
    'ok' or 'empty' entry after its output is written, so a stopped run is
    resumed by the next one without redoing finished groups.  Times are in UTC.
    Output is ``output_root/source_file=<file>``, replaced per file only.
    ``full`` cleans every data file again.
    """
    run_id = run_id or run_stamp()
    shared_work_dir(spark)
    run_log = spark.read.schema(RUN_LOG_SCHEMA).parquet(run_log_location)
    candidates = data_files(listing) if full else pending_batches(listing, run_log)
    pending = candidates.select("source_file").distinct().checkpoint()
    groups = -(-pending.count() // files_per_commit)
    result = spark.createDataFrame([], STATUS_SCHEMA)
    for group in range(groups):
        part = pending.where(F.pmod(F.xxhash64("source_file"), F.lit(groups)) == group)
        result = result.unionByName(_refresh_group(spark, lines, part, run_log_location, output_root, run_id, relative_error))
    return result


def refresh_from_text(
    spark: SparkSession,
    landing: str,
    run_log_location: str,
    output_root: str,
    full: bool = False,
    run_id: str | None = None,
    relative_error: float = 0.0,
    files_per_commit: int = 200,
) -> DataFrame:
    """As :func:`refresh_clean_corpus`, reading the delivered text files under ``landing`` themselves.

    A run log is started if there is none.  Only pending files are read, each with
    its own group; the list of their names is all that passes through Python.

    A file that cannot be read, that vanishes or that changes while it is cleaned is
    'failed', which does not finish it: the next run takes it again.  The same holds for
    names that begin with _ or a dot, which Spark never reads.  Other files are not affected.
    """
    run_id = run_id or run_stamp()
    shared_work_dir(spark)
    if not storage.exists(spark, run_log_location):
        spark.createDataFrame([], RUN_LOG_SCHEMA).write.parquet(run_log_location)
    listing = storage.list_storage(spark, landing)
    run_log = spark.read.schema(RUN_LOG_SCHEMA).parquet(run_log_location)
    candidates = data_files(listing) if full else pending_batches(listing, run_log)
    names = [r["source_file"] for r in candidates.select("source_file").distinct().orderBy("source_file").toLocalIterator()]
    result = spark.createDataFrame([], STATUS_SCHEMA)
    for start in range(0, len(names), files_per_commit):
        group = names[start : start + files_per_commit]
        result = result.unionByName(_refresh_group(spark, _Landed(spark, landing, group), None, run_log_location, output_root, run_id, relative_error))
    return result


class _Landed:
    """A group of delivered text files, with their state when the work on them began."""

    def __init__(self, spark: SparkSession, landing: str, names: list[str]):
        self.spark, self.landing, self.names = spark, landing, names
        self.state = storage.file_states(spark, {name: os.path.join(landing, name) for name in names})

    def lines(self, names: list[str] | None) -> DataFrame:
        there = [name for name in (self.names if names is None else names) if self.state[name]]
        if not there:
            raise FileNotFoundError(f"no longer there: {names}")
        return read_text_lines(self.spark, [os.path.join(self.landing, name) for name in there], self.landing)

    def doubts(self, status: DataFrame) -> dict[str, str]:
        """Why files that seem finished are not: gone or changed since, or with content of which no line was read."""
        now = storage.file_states(self.spark, {name: os.path.join(self.landing, name) for name in self.names})
        found = {name: "it was no longer there" for name in self.names if not self.state[name]}
        found |= {name: "it changed while it was cleaned" for name in self.names if now[name] and now[name] != self.state[name] and name not in found}
        silent = [r["source_file"] for r in status.where("status = 'empty'").toLocalIterator()]
        silent = [name for name in silent if name not in found and self.state[name][1] > 0]
        if silent:
            read: set[str] = set()
            unread = in_halves(
                self.spark.createDataFrame([(name,) for name in silent], "source_file string"),
                lambda names: read.update(r["source_file"] for r in self.lines(names or silent).select("source_file").distinct().toLocalIterator()),
            )
            found |= {name: unread.get(name, "no line of it was read") for name in silent if name not in read}
        return found


def _refresh_group(
    spark: SparkSession, lines: DataFrame | _Landed, files: DataFrame | None, run_log_location: str, output_root: str, run_id: str, relative_error: float
) -> DataFrame:
    """Clean the given files and log them before and after."""
    started = _utc_now()

    def entries(status: DataFrame, finished: datetime.datetime | None) -> DataFrame:
        end = ntz_literal(finished) if finished else F.lit(None).cast("timestamp_ntz")
        return status.select(
            F.lit(run_id).alias("run_id"),
            "source_file",
            "status",
            ntz_literal(started).alias("started_at"),
            F.when(F.col("status") != "failed", end).alias("finished_at"),
            "message",
        )

    landed = lines if isinstance(lines, _Landed) else None
    files = spark.createDataFrame([(name,) for name in landed.names], "source_file string") if landed else files
    running = files.select("source_file", F.lit("running").alias("status"), F.lit(None).cast("string").alias("message"))
    entries(running, None).write.mode("append").parquet(run_log_location)
    status = clean_files(spark, landed.lines if landed else lines, files, output_root, None, relative_error)
    finished = _utc_now()  # before the second look at the files: a later change is newer than this
    doubts = landed.doubts(status) if landed else {}
    if doubts:
        doubtful = spark.createDataFrame(list(doubts.items()), "source_file string, doubt string")
        sure = F.col("doubt").isNull()
        status = status.join(doubtful, "source_file", "left").select(
            "source_file", F.when(sure, F.col("status")).otherwise("failed").alias("status"), F.when(sure, F.col("rows_written")).alias("rows_written"),
            F.coalesce("message", "doubt").alias("message"),
        )
    entries(status, finished).write.mode("append").parquet(run_log_location)
    return status.select("source_file", "status", "rows_written")


def _output_name(source_file: str, names: set[str]) -> str:
    """a.txt gives a.parquet, unless a file called a is delivered too; then it is a.txt.parquet."""
    stem = source_file[:-4] if source_file.endswith(".txt") and source_file[:-4] not in names else source_file
    return f"{stem}.parquet"


def write_by_batch(spark: SparkSession, lines: DataFrame, target_root: str, relative_error: float = 0.0) -> DataFrame:
    """Write each file's clean rows to its own Parquet output, never overwriting one.

    The output of ``raw/feed/2021-03-01.txt`` is
    ``<target_root>/raw/feed/2021-03-01.parquet``.  Files whose output exists
    are left untouched ('exists'); the rest are written by one job into a
    staging folder, partitioned by file, and each partition is then renamed
    into place ('written').  rows is the row count held by the file's output.
    """
    shared_work_dir(spark)
    # File names come from one dictionary-encoded column, not from the clean rows.
    names = [r["source_file"] for r in lines.select("source_file").distinct().toLocalIterator()]
    outputs = {name: os.path.join(target_root, _output_name(name, set(names))) for name in names}
    existing = {name for name, path in outputs.items() if storage.exists(spark, path)}

    staging = os.path.join(target_root, f"_staging-{uuid.uuid4().hex[:12]}")
    todo = [n for n in names if n not in existing]
    outcome: list[tuple[str, str, str]] = []
    if todo:
        new_files = spark.createDataFrame([(n,) for n in todo], "source_file string")
        if len(todo) <= MAX_BROADCAST_FILES:
            new_files = F.broadcast(new_files)
        fresh = clean_transactions(lines.join(new_files, "source_file", "left_semi"), relative_error)
        fresh.write.partitionBy("source_file").parquet(staging)
        for entry in storage.list_storage(spark, staging).where("is_dir").collect():
            part = entry["file_name"]
            if not part.startswith("source_file="):
                continue
            name = urllib.parse.unquote(part[len("source_file="):])
            storage.rename(spark, os.path.join(staging, part), outputs[name])
            outcome.append((name, "written", outputs[name]))
        storage.remove_own(spark, staging)
    outcome += [(name, "exists", outputs[name]) for name in existing]
    if not outcome:
        return spark.createDataFrame([], "source_file string, outcome string, rows bigint")

    schema = T.StructType([f for f in CLEAN_SCHEMA.fields if f.name != "source_file"])
    held = spark.read.schema(schema).parquet(*[path for _, _, path in outcome])
    folder = F.regexp_extract(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))), r"^(.*)/[^/]+$", 1)
    per_output = held.groupBy(folder.alias("output")).agg(F.count(F.lit(1)).alias("rows"))
    mapping = spark.createDataFrame(
        [(name, result, storage.qualify(spark, path)) for name, result, path in outcome],
        "source_file string, outcome string, output string",
    )
    return mapping.join(per_output, "output", "left").select(
        "source_file", "outcome", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )
