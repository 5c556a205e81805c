"""File-by-file cleaning of raw transactions.

Rules, in order; a removed line is attributed to the first rule that applies:

    non_record      the line holds no comma
    blank_terminal  the terminal field is empty or NULL (checked before typing)
    bad_customer    customer id NULL or the unknown marker -999999 after typing
    null_amount     amount NULL after typing (NaN and text included)
    outside_bounds  amount below the file's lower or above its upper trim bound

Trim bounds are per file: the 5% and 95% points of the file's non-null amounts
after the blank-terminal rule and before the customer rule.  They are computed
exactly by default; ``relative_error`` > 0 uses a sketch instead, and 0.2
is the legacy setting in which the bounds fall back to the
file's minimum and maximum, so no amount is trimmed.

Everything is lazy.  The corpus is read twice: once for the bounds (an
aggregation to one row per file) and once to classify each line against
them.  The bounds table has exactly one row per source file, so it is
broadcast; callers that cannot bound the number of files pass
``broadcast_bounds=False`` and get a shuffle join instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.parsing import typed_fields
from paysift.operators.quantiles import group_quantiles
from paysift.operators.raw import is_record, split_fields
from paysift.schema import CLEAN_COLUMNS, UNKNOWN_CUSTOMER

LOWER_P = 0.05
UPPER_P = 0.95
# Relative error of the legacy trim.  It is at least the 5% tail, so the sketch
# answers with the file's minimum and maximum and no amount is trimmed.
LEGACY_RELATIVE_ERROR = 0.2

REASONS = ["non_record", "blank_terminal", "bad_customer", "null_amount", "outside_bounds"]


# Typed fields of the clean table: output name -> (raw field, type).
CLEAN_TYPES = {
    "tx_datetime": ("tx_datetime", "datetime"),
    "customer_id": ("customer_id", "int"),
    "terminal_id": ("terminal_id", "int"),
    "tx_amount": ("tx_amount", "double"),
    "tx_time_seconds": ("tx_time_seconds", "int"),
    "tx_fraud_scenario": ("tx_fraud_scenario", "smallint"),
    "transaction_id": ("tranaction_id", "int"),
}


def type_for_cleaning(df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns, the blank-terminal flag and the typed clean fields.

    The flag is taken from the raw terminal field before typing: an empty or
    NULL terminal is blank, while unreadable text survives as NULL.
    """
    blank = (F.col("terminal_id").isNull() | (F.col("terminal_id") == "")).alias("blank_terminal")
    flagged = df.select(*keep, blank, *sorted({source for source, _ in CLEAN_TYPES.values()}))
    return typed_fields(flagged, keep + ["blank_terminal"], CLEAN_TYPES)


def type_clean_fields(raw: DataFrame) -> DataFrame:
    """Type the raw fields the clean table keeps; a bad value becomes NULL.

    Adds ``blank_terminal`` (terminal field empty or NULL) and keeps
    source_file and line_no.  Does not filter.
    """
    return type_for_cleaning(raw, ["source_file", "line_no"])


def trim_bounds(
    typed: DataFrame,
    relative_error: float = 0.0,
    points: dict[str, float] | None = None,
) -> DataFrame:
    """Per-file bounds: source_file, n, lower, upper, or the named points (name: probability) instead.

    ``typed`` has source_file, blank_terminal and tx_amount.  Every file with
    a row gets a bounds row; amounts of blank-terminal rows are left out, and
    n counts the non-null amounts that remain.
    """
    amounts = typed.select(
        "source_file", F.when(~F.col("blank_terminal"), F.col("tx_amount")).alias("amount")
    )
    points = points or {"lower": LOWER_P, "upper": UPPER_P}
    return group_quantiles(amounts, "source_file", "amount", list(points.values()), list(points), relative_error)


def amount_trim_bounds(raw: DataFrame, relative_error: float = 0.0) -> DataFrame:
    """Trim bounds of every file that has raw rows: source_file, n, lower, upper."""
    return trim_bounds(type_clean_fields(raw), relative_error)


def _join_bounds(rows: DataFrame, bounds: DataFrame, broadcast_bounds: bool) -> DataFrame:
    side = bounds.select("source_file", "lower", "upper")
    side = F.broadcast(side) if broadcast_bounds else side
    return rows.join(side, "source_file", "left")


def typed_lines(lines: DataFrame) -> DataFrame:
    """Every line with its record flag and typed fields (NULL on non-records)."""
    split = lines.select(
        "source_file", "line_no", "value", is_record("value").alias("is_record"), *split_fields("value")
    )
    return type_for_cleaning(split, ["source_file", "line_no", "value", "is_record"])


def line_bounds(lines: DataFrame, relative_error: float = 0.0, points: dict[str, float] | None = None) -> DataFrame:
    """Trim bounds of every file with record lines, as :func:`trim_bounds` gives them."""
    return trim_bounds(typed_lines(lines).where(F.col("is_record")), relative_error, points)


def classify_lines(
    lines: DataFrame,
    relative_error: float = 0.0,
    broadcast_bounds: bool = True,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Every delivered line with its typed fields, its file's bounds and ``reason``.

    ``reason`` is NULL for a line that becomes a clean row, else the first
    rule that removes it (see module doc).  Input: source_file, line_no, value.
    ``bounds`` may be given when already computed (see :func:`line_bounds`).
    """
    typed = typed_lines(lines)
    if bounds is None:
        bounds = trim_bounds(typed.where(F.col("is_record")), relative_error)
    joined = _join_bounds(typed, bounds, broadcast_bounds)
    amount = F.col("tx_amount")
    reason = (
        F.when(~F.col("is_record"), F.lit("non_record"))
        .when(F.col("blank_terminal"), F.lit("blank_terminal"))
        .when(F.col("customer_id").isNull() | (F.col("customer_id") == UNKNOWN_CUSTOMER), F.lit("bad_customer"))
        .when(amount.isNull(), F.lit("null_amount"))
        .when(~amount.between(F.col("lower"), F.col("upper")), F.lit("outside_bounds"))
    )
    return joined.withColumn("reason", reason)


def clean_rows_with_lines(
    lines: DataFrame,
    relative_error: float = 0.0,
    broadcast_bounds: bool = True,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Clean rows keeping ``line_no`` (for ordering and deduplication)."""
    classified = classify_lines(lines, relative_error, broadcast_bounds, bounds)
    return classified.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS, "line_no")


def clean_transactions(
    lines: DataFrame,
    relative_error: float = 0.0,
    broadcast_bounds: bool = True,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Clean rows of every file, each file trimmed by its own bounds.

    Columns: tx_datetime, customer_id, terminal_id, tx_amount,
    tx_time_seconds, tx_fraud_scenario, transaction_id, source_file.  Other
    negative customers, NULL datetimes and repeated rows stay.  A file
    without non-null amounts gives no rows.
    """
    return clean_rows_with_lines(lines, relative_error, broadcast_bounds, bounds).select(*CLEAN_COLUMNS)


def clean_transactions_legacy_trim(lines: DataFrame, broadcast_bounds: bool = True) -> DataFrame:
    """Cleaning with bounds asked at relative error 0.2: in effect the file's minimum and maximum."""
    return clean_transactions(lines, LEGACY_RELATIVE_ERROR, broadcast_bounds)


def cleaning_audit(lines: DataFrame, relative_error: float = 0.0, broadcast_bounds: bool = True) -> DataFrame:
    """Per file: lines, rows removed by each rule, clean rows and the bounds used.

    lines = non_record + blank_terminal + bad_customer + null_amount
    + outside_bounds + clean_rows holds for every file.
    """
    classified = classify_lines(lines, relative_error, broadcast_bounds)
    counts = [F.count_if(F.col("reason") == r).alias(r) for r in REASONS]
    agg = classified.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        *counts,
        F.count_if(F.col("reason").isNull()).alias("clean_rows"),
        F.max("lower").alias("lower"),
        F.max("upper").alias("upper"),
    )
    return agg.select(
        "source_file",
        "lines",
        "non_record",
        (F.col("lines") - F.col("non_record")).alias("raw_rows"),
        "blank_terminal",
        "bad_customer",
        "null_amount",
        "outside_bounds",
        "clean_rows",
        "lower",
        "upper",
    )


def quarantine_rejected_lines(lines: DataFrame, relative_error: float = 0.0, broadcast_bounds: bool = True) -> DataFrame:
    """Every line that does not become a clean row, unchanged, with its reason."""
    return classify_lines(lines, relative_error, broadcast_bounds).where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "value", "reason"
    )
