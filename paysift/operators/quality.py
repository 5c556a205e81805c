"""Data-quality checks: markers, repeats, day counts, labels, late rows.

Per-file reports are one aggregation over the rows.  Where a report also has
an all-files row, it is derived from the per-file aggregate (additive counts)
or from a mergeable sketch, so the raw rows are not read a second time.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions.parsing import lenient_double, lenient_int, ntz_literal, strict_datetime, typed_fields
from paysift.operators.common import floor_days, integer_floor_div, percent_half_up, with_overall
from paysift.operators.raw import is_record, split_fields
from paysift.schema import RAW_FIELDS

# Start of the offsets in tx_time_seconds.
DEFAULT_ORIGIN = datetime.datetime(2021, 3, 1, 0, 0, 0)
# Length of the window a delivered file covers, from the date in its name.
WINDOW_DAYS = 30
# Precision of the distinct-id sketch: 2^14 registers, about 0.8% standard error.
HLL_LG_K = 14


# -- rates ---------------------------------------------------------------------


def marker_rate(df: DataFrame, predicate: Column, with_one_in: bool = True) -> DataFrame:
    """Rows matching ``predicate`` per file and overall: rows, matches, percent, one_in."""
    per_file = df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(predicate).alias("matches")
    )
    overall = per_file.agg(F.sum("rows").cast("bigint").alias("rows"), F.sum("matches").cast("bigint").alias("matches"))
    both = with_overall(per_file, overall, "source_file")
    cols = ["source_file", "rows", "matches", percent_half_up(F.col("matches"), F.col("rows")).alias("percent")]
    if with_one_in:
        cols.append(F.when(F.col("matches") > 0, integer_floor_div(F.col("rows"), F.col("matches"))).alias("one_in"))
    return both.select(*cols)


def unknown_customer_rate(analysis: DataFrame) -> DataFrame:
    """Share of analysis rows with a negative customer id, per file and overall."""
    return marker_rate(analysis, F.col("customer_id") < 0)


def blank_terminal_rate(raw: DataFrame) -> DataFrame:
    """Share of raw rows whose terminal field is exactly empty, per file and overall."""
    return marker_rate(raw, F.col("terminal_id") == "")


def high_amount_share(analysis: DataFrame, threshold: float = 100.0) -> DataFrame:
    """Share of analysis rows with amount above ``threshold``, compared as numbers."""
    return marker_rate(analysis, F.col("tx_amount") > F.lit(float(threshold)), with_one_in=False)


# -- key checks ----------------------------------------------------------------


def key_uniqueness(raw: DataFrame, key: str = "tranaction_id") -> DataFrame:
    """Distinct ids against rows, per file and overall; a NULL id counts as one value."""
    pairs = raw.groupBy("source_file", key).agg(F.count(F.lit(1)).alias("n"))
    per_file = pairs.groupBy("source_file").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_ids")
    )
    overall_ids = pairs.groupBy(key).agg(F.sum("n").alias("n"))
    overall = overall_ids.agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_ids"))
    both = with_overall(per_file, overall, "source_file")
    return both.select("source_file", "rows", "distinct_ids", (F.col("distinct_ids") == F.col("rows")).alias("unique"))


def approx_key_uniqueness(raw: DataFrame, key: str = "tranaction_id", lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct ids per file and overall, from mergeable HyperLogLog sketches.

    One pass: a sketch per file, and the overall estimate from the union of
    the file sketches, so no exact distinct (and no shuffle of ids) is needed.
    """
    per_file = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg(F.col(key), lg_k).alias("sketch")
    )
    overall = per_file.agg(F.sum("rows").cast("bigint").alias("rows"), F.hll_union_agg("sketch").alias("sketch"))
    both = with_overall(per_file, overall, "source_file")
    return both.select("source_file", "rows", F.hll_sketch_estimate("sketch").alias("approx_distinct_ids"))


def duplicate_transaction_ids(lines: DataFrame) -> DataFrame:
    """Ids on two or more raw rows: rows, files and distinct line versions.

    A version is the line without one trailing carriage return.  Rows are
    first reduced to (id, file, version) counts, so what reaches the final
    grouping is at most one row per distinct line.
    """
    value = F.col("value")
    version = F.when(value.endswith("\r"), F.expr("left(value, length(value) - 1)")).otherwise(value)
    records = lines.where(is_record(value)).select(
        F.get(F.split(value, ",", -1), 0).alias("tranaction_id"), "source_file", version.alias("version")
    )
    counted = records.groupBy("tranaction_id", "source_file", "version").agg(F.count(F.lit(1)).alias("n"))
    return (
        counted.groupBy("tranaction_id")
        .agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.count_distinct("source_file").alias("files"),
            F.count_distinct("version").alias("versions"),
        )
        .where(F.col("rows") >= 2)
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Lines repeated verbatim within one file: copies and first line number."""
    return (
        lines.groupBy("source_file", "value")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line_no"))
        .where(F.col("copies") >= 2)
    )


# -- day counts ----------------------------------------------------------------


def derive_day_index(analysis: DataFrame) -> DataFrame:
    """Whole days in each row's offset in seconds (floor, NULL when unknown)."""
    return analysis.select(
        "source_file",
        "line_no",
        "tx_time_seconds",
        "tx_time_days",
        floor_days(F.col("tx_time_seconds")).alias("days_in_seconds"),
    )


def flag_day_consistency(analysis: DataFrame) -> DataFrame:
    """derive_day_index plus ``equality`` of stored and derived days."""
    return derive_day_index(analysis).withColumn("equality", F.col("tx_time_days") == F.col("days_in_seconds"))


def day_mismatches(analysis: DataFrame) -> DataFrame:
    """Rows whose stored day count disagrees with their offset."""
    return flag_day_consistency(analysis).where(~F.col("equality"))


def day_consistency_counts(analysis: DataFrame) -> DataFrame:
    """Rows per value of the day-consistency flag, NULL its own group."""
    return flag_day_consistency(analysis).groupBy("equality").agg(F.count(F.lit(1)).alias("count"))


def repair_day_index(analysis: DataFrame) -> DataFrame:
    """Stored day count next to the one derived from the offset, and whether it changed."""
    derived = floor_days(F.col("tx_time_seconds"))
    fixed = F.coalesce(derived, F.col("tx_time_days"))
    return analysis.select(
        "source_file",
        "line_no",
        "tx_time_seconds",
        "tx_time_days",
        fixed.alias("tx_time_days_fixed"),
        F.coalesce(F.col("tx_time_days") != fixed, F.lit(False)).alias("changed"),
    )


# -- labels and times ----------------------------------------------------------


def label_conflict(fraud: Column, scenario: Column) -> Column:
    """True when the flag disagrees with the scenario (scenario > 0 means fraud)."""
    expected = F.when(scenario > 0, F.lit(1)).otherwise(F.lit(0))
    return fraud.isNotNull() & scenario.isNotNull() & (fraud != expected)


def fraud_label_conflicts(analysis: DataFrame) -> DataFrame:
    """Analysis rows whose fraud flag disagrees with their scenario."""
    return analysis.where(label_conflict(F.col("tx_fraud"), F.col("tx_fraud_scenario"))).select(
        "source_file", "line_no", "tranaction_id", "tx_fraud", "tx_fraud_scenario"
    )


def add_seconds(origin: datetime.datetime, seconds: Column) -> Column:
    """origin + seconds as a zone-less timestamp; NULL beyond about 3,000 years."""
    return F.when(seconds.between(1 - 10**11, 10**11 - 1), F.timestamp_add("SECOND", seconds, ntz_literal(origin)))


def datetime_offset_consistency(raw: DataFrame, origin: datetime.datetime = DEFAULT_ORIGIN) -> DataFrame:
    """Per file: rows whose datetime equals origin + offset, differs, or cannot be read."""
    dt = strict_datetime("tx_datetime")
    secs = lenient_int("tx_time_seconds", "bigint")
    typed = raw.select("source_file", dt.alias("dt"), secs.alias("secs"))
    has = F.col("secs").isNotNull()
    expected = add_seconds(origin, F.col("secs"))
    same = has & F.col("dt").isNotNull() & F.coalesce(F.col("dt") == expected, F.lit(False))
    return typed.groupBy("source_file").agg(
        F.count_if(has).alias("with_offset"),
        F.count_if(same).alias("consistent"),
        F.count_if(has & F.col("dt").isNotNull() & ~same).alias("inconsistent"),
        F.count_if(has & F.col("dt").isNull()).alias("unreadable_datetime"),
    )


def window_start(source_file: Column) -> Column:
    """Start of a file's window: midnight of the yyyy-MM-dd in its name, else NULL."""
    name = F.substring_index(source_file, "/", -1)

    def part(start: int, length: int) -> Column:
        return F.substring(name, start, length).cast("int")

    midnight = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), F.lit(0), F.lit(0), F.lit(0))
    return F.when(name.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\.txt$"), midnight)


def late_position(dt: Column, start: Column, days: int = WINDOW_DAYS) -> tuple[Column, Column]:
    """('before' | 'after' | NULL, whole hours outside) for a time and a window start."""
    end = F.timestamp_add("DAY", F.lit(days), start)
    position = F.when(dt < start, F.lit("before")).when(dt >= end, F.lit("after"))
    hours = F.when(dt < start, F.timestamp_diff("HOUR", dt, start)).when(dt >= end, F.timestamp_diff("HOUR", end, dt))
    return position, hours


def late_transactions(raw: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Rows whose time lies outside the 30-day window named by their file.

    Times are read inside ``inline``, so that the filters below use the values instead
    of reading them from the text again, once for every mention.
    """
    times = F.struct(strict_datetime("tx_datetime").alias("tx_datetime"), window_start(F.col("source_file")).alias("window_start"))
    typed = raw.select("source_file", "line_no", F.inline(F.array(times))).where(F.col("tx_datetime").isNotNull() & F.col("window_start").isNotNull())
    position, hours = late_position(F.col("tx_datetime"), F.col("window_start"), days)
    return typed.select(
        "source_file",
        "line_no",
        "tx_datetime",
        "window_start",
        position.alias("position"),
        hours.cast("bigint").alias("hours_outside"),
    ).where(F.col("position").isNotNull())


# -- field parsing ---------------------------------------------------------------


def field_typers() -> dict[str, Column]:
    """Typed value of each raw field by the cleaning rules."""
    int_type = {
        "tranaction_id": "int",
        "customer_id": "int",
        "terminal_id": "int",
        "tx_time_seconds": "int",
        "tx_time_days": "int",
        "tx_fraud": "int",
        "tx_fraud_scenario": "smallint",
    }
    typed = {name: lenient_int(name, t) for name, t in int_type.items()}
    typed["tx_datetime"] = strict_datetime("tx_datetime")
    typed["tx_amount"] = lenient_double("tx_amount")
    return typed


def field_parse_failures(raw: DataFrame) -> DataFrame:
    """Per file and field: missing, empty and unparsable values."""
    typed = field_typers()
    aggs = []
    for name in RAW_FIELDS:
        c = F.col(name)
        aggs += [
            F.count_if(c.isNull()).alias(f"{name}__missing"),
            F.count_if(c == "").alias(f"{name}__empty"),
            F.count_if((c != "") & typed[name].isNull()).alias(f"{name}__unparsable"),
        ]
    stats = raw.groupBy("source_file").agg(*aggs)
    entries = [
        F.struct(
            F.lit(name).alias("field"),
            F.col(f"{name}__missing").alias("missing"),
            F.col(f"{name}__empty").alias("empty"),
            F.col(f"{name}__unparsable").alias("unparsable"),
        )
        for name in RAW_FIELDS
    ]
    return stats.select("source_file", F.inline(F.array(*entries)))


# -- per-file report -------------------------------------------------------------


def corpus_quality_report(lines: DataFrame, high_threshold: float = 100.0) -> DataFrame:
    """One quality row per delivered file with lines, in a single pass over the lines.

    The distinct-id count is the only distinct aggregate, so Spark plans it
    without expanding rows: partial counts per (file, id) then per file.
    """
    value = F.col("value")
    split = lines.select("source_file", is_record(value).alias("rec"), *split_fields(value))
    spec = {
        "cust": ("customer_id", "bigint"),
        "amount": ("tx_amount", "double"),
        "secs": ("tx_time_seconds", "bigint"),
        "days": ("tx_time_days", "bigint"),
        "fraud": ("tx_fraud", "bigint"),
        "scenario": ("tx_fraud_scenario", "bigint"),
        "dt": ("tx_datetime", "datetime"),
    }
    typed = typed_fields(split, ["source_file", "rec", "tranaction_id", "terminal_id"], spec)
    cust, amount, secs, days = F.col("cust"), F.col("amount"), F.col("secs"), F.col("days")
    fraud, scenario, dt, term = F.col("fraud"), F.col("scenario"), F.col("dt"), F.col("terminal_id")
    start = window_start(F.col("source_file"))
    position, _ = late_position(dt, start)
    r = F.col("rec")
    return typed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(r).alias("raw_rows"),
        # Record lines always have field 0, so the id is never NULL here.
        F.count_distinct(F.when(r, F.col("tranaction_id"))).alias("distinct_ids"),
        F.count_if(r & (cust < 0)).alias("unknown_customers"),
        F.count_if(r & (term == "")).alias("blank_terminals"),
        F.count_if(r & amount.isNull()).alias("null_amounts"),
        F.count_if(r & (amount == 0)).alias("zero_amounts"),
        F.count_if(r & (amount < 1)).alias("small_amounts"),
        F.count_if(r & (amount > F.lit(float(high_threshold)))).alias("high_amounts"),
        F.count_if(r & (days != floor_days(secs))).alias("day_mismatches"),
        F.count_if(r & (fraud == 1)).alias("fraud_rows"),
        F.count_if(r & label_conflict(fraud, scenario)).alias("label_conflicts"),
        F.count_if(r & dt.isNotNull() & position.isNotNull()).alias("late_rows"),
    )


def resent_records(lines: DataFrame) -> DataFrame:
    """Records delivered again in a later file with the same text (one trailing CR ignored).

    One row per (id, text) delivered by two or more files: first_file (code
    point order), files and copies.  Lines are reduced to (id, text, file)
    counts before the final grouping.
    """
    value = F.col("value")
    version = F.when(value.endswith("\r"), F.expr("left(value, length(value) - 1)")).otherwise(value)
    records = lines.where(is_record(value)).select(
        F.get(F.split(value, ",", -1), 0).alias("tranaction_id"), version.alias("version"), "source_file"
    )
    per_file = records.groupBy("tranaction_id", "version", "source_file").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.groupBy("tranaction_id", "version")
        .agg(
            F.min("source_file").alias("first_file"),
            F.count(F.lit(1)).alias("files"),
            F.sum("n").cast("bigint").alias("copies"),
        )
        .where(F.col("files") >= 2)
        .withColumnRenamed("version", "value")
    )
