"""Storage operations through Hadoop's FileSystem API.

Works for every URI scheme the cluster's Hadoop configuration knows (hdfs,
s3a, file), so existence checks, listings and renames happen where the data
lives instead of through the Python process.  Only metadata passes through
the driver here, never file contents.
"""

from __future__ import annotations

import datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("is_dir", T.BooleanType()),
    ]
)


def _path(spark: SparkSession, location: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)


def _fs(spark: SparkSession, location: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, location).getFileSystem(conf)


def qualify(spark: SparkSession, location: str) -> str:
    """Fully qualified URI of a location, as Spark reports file paths."""
    return _fs(spark, location).makeQualified(_path(spark, location)).toString()


def exists(spark: SparkSession, location: str) -> bool:
    return bool(_fs(spark, location).exists(_path(spark, location)))


def file_states(spark: SparkSession, locations: dict[str, str]) -> dict[str, tuple[int, int] | None]:
    """Modification time in milliseconds and length of each named file, or None where there is none."""
    found: dict[str, tuple[int, int] | None] = {}
    for name, location in locations.items():
        try:
            status = _fs(spark, location).getFileStatus(_path(spark, location))
            found[name] = (status.getModificationTime(), status.getLen())
        except Py4JJavaError as error:
            if "FileNotFoundException" not in error.java_exception.toString():
                raise
            found[name] = None
    return found


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files right in a folder; none if there is no such folder."""
    fs, path = _fs(spark, folder), _path(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(path) if s.isFile()] if fs.exists(path) else []


def create_empty(spark: SparkSession, location: str) -> None:
    """Create an empty file; it is an error if there is one."""
    _fs(spark, location).create(_path(spark, location), False).close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``; the target's parent is created first."""
    fs = _fs(spark, source)
    target_path = _path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_path(spark, source), target_path):
        raise OSError(f"could not rename {source} to {target}")


def remove_own(spark: SparkSession, location: str) -> None:
    """Delete a folder this process created in the same run (staging output)."""
    fs = _fs(spark, location)
    path = _path(spark, location)
    if fs.exists(path):
        fs.delete(path, True)


def list_storage(spark: SparkSession, root: str, relative_to: str | None = None) -> DataFrame:
    """Recursive listing under ``root`` as a DataFrame with the listing schema.

    Paths are given relative to ``relative_to`` when set (for example the
    bucket or landing root), so they compare with ``source_file`` values.
    Directory entries are kept with is_dir true and length 0.
    """
    fs = _fs(spark, root)
    base = fs.makeQualified(_path(spark, relative_to or root)).toString().rstrip("/") + "/"
    rows = []
    pending = [fs.makeQualified(_path(spark, root))]
    while pending:
        for status in fs.listStatus(pending.pop()):
            qualified = status.getPath().toString()
            rel = qualified[len(base):] if qualified.startswith(base) else qualified
            stamp = datetime.datetime.fromtimestamp(status.getModificationTime() / 1000.0, datetime.timezone.utc).replace(tzinfo=None)
            rows.append((rel, status.getPath().getName(), 0 if status.isDirectory() else status.getLen(), stamp, status.isDirectory()))
            if status.isDirectory():
                pending.append(status.getPath())
    return spark.createDataFrame(rows, LISTING_SCHEMA)
