"""From delivered lines to the raw and analysis tables.

The split is positional, not CSV: no quoting, escaping or trimming.  Empty
fields stay empty strings, missing fields are NULL, pieces past the ninth are
ignored, and a trailing carriage return stays in the last piece.  Every line
without a comma (comment headers, blobs, empty lines) is not a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions.parsing import typed_fields
from paysift.schema import ANALYSIS_INT_FIELDS, RAW_FIELDS


def is_record(value: Column | str = "value") -> Column:
    """A line is a record candidate when it holds at least one comma."""
    v = F.col(value) if isinstance(value, str) else value
    return v.contains(",")


def split_fields(value: Column | str = "value") -> list[Column]:
    """The nine positional fields of a line, NULL where the line is short."""
    v = F.col(value) if isinstance(value, str) else value
    parts = F.split(v, ",", -1)
    return [F.get(parts, i).alias(name) for i, name in enumerate(RAW_FIELDS)]


def parse_raw_lines(lines: DataFrame) -> DataFrame:
    """Raw transaction table: one row per line holding a comma, nine string fields.

    Input columns: source_file, line_no, value.  Repeated lines give repeated
    rows and comma-separated header lines are kept; later typing turns their
    fields into NULL.
    """
    return lines.where(is_record("value")).select("source_file", "line_no", *split_fields("value"))


def fill_blank_terminal(raw: DataFrame, fill: str = "-1") -> DataFrame:
    """Replace an empty terminal field with ``fill``; NULL and other text stay."""
    return raw.withColumn(
        "terminal_id", F.when(F.col("terminal_id") == "", F.lit(fill)).otherwise(F.col("terminal_id"))
    )


def analysis_view(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type every raw row for analysis, dropping none.

    Blank terminals become -1 first; integers are 64-bit, the amount a double,
    and the datetime stays text.  Both labels and the day count are kept, and so are
    further columns named in ``keep``.
    """
    filled = fill_blank_terminal(raw).withColumnRenamed("tx_datetime", "_tx_datetime")
    spec = {name: (name, "bigint") for name in ANALYSIS_INT_FIELDS}
    spec["tx_amount"] = ("tx_amount", "double")
    typed = typed_fields(filled, ["source_file", "line_no", "_tx_datetime", *keep], spec)
    return typed.select(
        "source_file", "line_no", *[F.col("_tx_datetime").alias(n) if n == "tx_datetime" else F.col(n) for n in RAW_FIELDS], *keep
    )
