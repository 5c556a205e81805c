"""Limits, previews and repeatable samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.hashing import md5_prefix_below
from paysift.operators.raw import analysis_view, is_record, parse_raw_lines


def first_files(lines: DataFrame, n: int) -> list[str]:
    """The first files, by name, that hold n raw rows between them; all files if there are fewer rows.

    File names are read without the lines.  Twice as many files are looked into each time,
    and each look stops at n rows, so the cost is that of the files needed.
    """
    names: list[str] = []
    files, records = lines.select("source_file").distinct().orderBy("source_file"), lines.where(is_record("value"))
    while True:
        wanted = max(1, 2 * len(names))
        found = [r["source_file"] for r in files.limit(wanted).collect()]
        if len(found) < wanted or records.where(F.col("source_file").isin(found)).limit(n).count() >= n:
            return found
        names = found


def first_rows(lines: DataFrame, n: int, columns: list[str] | None = None) -> DataFrame:
    """The first n raw rows of a line table by (source_file, line_no).

    Only the first files are read, found by :func:`first_files`: a filter on their names
    reaches the scan, which skips the partitions and row groups of all others.
    """
    needed = lines.where(F.col("source_file").isin(first_files(lines, n)))
    ordered = parse_raw_lines(needed).orderBy("source_file", "line_no").limit(n)
    return ordered.select(*columns) if columns else ordered


def limit_rows(lines: DataFrame, n: int = 100000) -> DataFrame:
    """First n raw rows with their raw customer id, in a repeatable order."""
    return first_rows(lines, n, ["source_file", "line_no", "customer_id"])


def preview_rows(lines: DataFrame, n: int = 20) -> DataFrame:
    """First n raw rows with all fields."""
    return first_rows(lines, n)


def keyed_sample(raw: DataFrame, fraction: float = 0.01, seed: int = 0, key: str = "tranaction_id") -> DataFrame:
    """Raw rows whose key draws below ``fraction``: md5('<seed>:<key>') prefix test.

    Independent of partitioning and order; all rows of one key are drawn together.
    """
    threshold = int(fraction * 65536)
    text = F.concat(F.lit(f"{seed}:"), F.col(key))
    return raw.where(md5_prefix_below(text, threshold))


def sample_rows(raw: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Repeatable sample of analysis rows, keyed on the id as written."""
    return analysis_view(keyed_sample(raw, fraction, seed))


def bernoulli_sample(df: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Spark's Bernoulli sample; the draw depends on the partitioning."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
