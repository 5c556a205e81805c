"""Copies between storage areas: staging raw lines, publishing clean data.

Both are plain Spark reads and partitioned writes, so the copy scales with
the cluster and keeps every row; nothing passes through the driver.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators.inventory import data_files
from paysift.plans.corpus import run_stamp
from paysift.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, LINES_SCHEMA
from paysift.sources import storage


def stage_raw_corpus(lines: DataFrame, listing: DataFrame, target: str) -> DataFrame:
    """Copy the lines of delivered data files to ``target``, partitioned by file.

    Marker files, checksum files and directories are not data files and are
    not copied; zero-byte files have no lines.  The listing is metadata (one
    row per entry), so the semi-join broadcasts it.  Returns the copy as
    read back from ``target``.
    """
    files = data_files(listing).select("source_file")
    copy = lines.join(F.broadcast(files), "source_file", "left_semi")
    copy.write.mode("errorifexists").partitionBy("source_file").parquet(target)
    spark = lines.sparkSession
    return spark.read.schema(LINES_SCHEMA).parquet(target).select("source_file", "line_no", "value")


#: Folder of the markers that name the published versions.
MARKERS = "_published"


def published_version(spark: SparkSession, destination: str) -> str | None:
    """Name of the version that readers of ``destination`` should see: the one published last."""
    names = storage.file_names(spark, os.path.join(destination, MARKERS))
    return max(names, default=None)


def read_published(spark: SparkSession, destination: str) -> DataFrame:
    """The clean rows published last to ``destination``."""
    version = published_version(spark, destination)
    if version is None:
        raise FileNotFoundError(f"nothing is published at {destination}")
    return spark.read.schema(CLEAN_SCHEMA).parquet(os.path.join(destination, version)).select(*CLEAN_COLUMNS)


def publish_clean_dataset(clean: DataFrame, destination: str) -> DataFrame:
    """Publish clean rows to ``destination`` as a new version, partitioned by file, all or nothing.

    The rows are written to a folder of their own, and an empty marker with its name
    is created once the write has committed.  Creating one empty file is atomic on every
    store, so a copy that stops at any moment leaves the version before it in place, and
    no folder is renamed.  Earlier versions stay until they are deleted; see
    :func:`read_published`.  Returns the published rows read back.
    """
    spark = clean.sparkSession
    version = f"{run_stamp()}-{uuid.uuid4().hex[:6]}"
    place = os.path.join(destination, version)
    try:
        clean.write.mode("errorifexists").partitionBy("source_file").parquet(place)
    except Exception:
        storage.remove_own(spark, place)
        raise
    storage.create_empty(spark, os.path.join(destination, MARKERS, version))
    return spark.read.schema(CLEAN_SCHEMA).parquet(place).select(*CLEAN_COLUMNS)
