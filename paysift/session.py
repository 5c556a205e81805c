"""Session construction and the shared working folder.

Jobs that write intermediate or published tables need a folder every executor
can reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``;
the library reads it from the session and never falls back to a machine-local
folder unless the session itself runs in local mode.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Settings the jobs are tuned for: adaptive execution re-plans joins and
# coalesces or splits shuffle partitions from runtime sizes; skewed join
# partitions (a hot terminal or file) are split.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "paysift", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession) -> str:
    """Folder for tables the jobs write, read from ``spark.checkpoint.dir``.

    When the setting is missing and the session runs in local mode, a fresh
    folder is made and recorded in the session, so later calls agree.  On a
    cluster a missing setting is an error: a machine-local folder would not be
    visible to other executors.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if value:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(value)
        return value.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    value = tempfile.mkdtemp(prefix="paysift-work-")
    spark.conf.set(CHECKPOINT_CONF, value)
    spark.sparkContext.setCheckpointDir(value)
    return value


def fresh_location(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared working folder."""
    return os.path.join(shared_work_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


@contextmanager
def drop_finished_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within it, each query gives back the disk of its shuffles as soon as it ends.

    For jobs that run many queries in a row; Spark otherwise keeps those files until the
    driver collects garbage.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
