"""Delivered text files as a line table: source_file, line_no, value.

Lines are split on ``\\n`` only, so a carriage return at the end of a CRLF
export stays in the value, as do long lines.  Hadoop's line reader drops a
UTF-8 byte-order mark at the very start of a file; in the delivered feeds it
only precedes comma-free header lines, which are not records.  Line
numbers are exact without reading a file in one task: each scan split knows
its byte offset in the file; lines are counted per split, the counts are
cumulated per file over the (small) table of splits, and each line's number
is its split's offset plus its position in the split.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def relative_source(file_path: Column, root_uri: str) -> Column:
    """Path of a scanned file relative to ``root_uri`` (a qualified URI), URL-decoded."""
    # URIs leave '+' as is, while URL decoding would read it as a space.
    decoded = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    prefix = root_uri.rstrip("/") + "/"
    return F.when(decoded.startswith(prefix), F.substring(decoded, len(prefix) + 1, 1 << 30)).otherwise(decoded)


def literal_path(path: str) -> str:
    """The path with those characters escaped that Spark reads as a pattern."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def scan_lines(spark: SparkSession, paths: list[str] | str, root: str, patterns: bool = False) -> DataFrame:
    """Text lines of the files at ``paths``, with source_file relative to ``root``.

    Paths are taken literally, unless ``patterns`` says that they are patterns like
    ``raw/*/*.txt``; :func:`literal_path` escapes a part of a pattern.
    Returns source_file, value and the scan-split columns used for numbering.
    """
    from paysift.sources.storage import qualify

    paths = [paths] if isinstance(paths, str) else list(paths)
    root_uri = qualify(spark, root)
    scan = spark.read.option("lineSep", "\n").text(paths if patterns else [literal_path(path) for path in paths])
    return scan.select(
        relative_source(F.col("_metadata.file_path"), root_uri).alias("source_file"),
        "value",
        F.input_file_block_start().alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
    )


def number_lines(scanned: DataFrame) -> DataFrame:
    """Add 1-based line numbers to the output of :func:`scan_lines`.

    The split table has one row per scan split (about one per 128 MB of
    text), so the offset join is broadcast.
    """
    splits = scanned.groupBy("source_file", "_split").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_row").alias("_first")
    )
    before = Window.partitionBy("source_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "source_file", "_split", "_first", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_offset")
    )
    joined = scanned.join(F.broadcast(offsets), ["source_file", "_split"])
    line_no = F.col("_offset") + (F.col("_row") - F.col("_first")) + 1
    return joined.select("source_file", line_no.cast("bigint").alias("line_no"), "value")


def read_text_lines(spark: SparkSession, paths: list[str] | str, root: str, patterns: bool = False) -> DataFrame:
    """Line table of delivered text files: source_file (relative to root), line_no, value."""
    return number_lines(scan_lines(spark, paths, root, patterns))
