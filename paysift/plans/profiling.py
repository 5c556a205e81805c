"""Profiling and quality jobs over the line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import dependence, distributions, drift, profiling, quality, raw, sampling
from paysift.schema import RAW_FIELDS
from paysift.session import fresh_location
from paysift.sources.tables import read_lines


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw.parse_raw_lines(read_lines(spark, tables_dir))


def _analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw.analysis_view(_raw(spark, tables_dir))


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw row count and the nine fields with their types."""
    return profiling.table_shape(_raw(spark, tables_dir))


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric statistics of the analysis columns."""
    return profiling.describe_columns(_analysis(spark, tables_dir))


def describe_raw_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of the raw text fields with text min and max."""
    return profiling.describe_raw_strings(_raw(spark, tables_dir))


def summarize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric statistics plus approximate quartiles."""
    return profiling.summarize_columns(_analysis(spark, tables_dir))


def key_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct ids against rows, per file and overall."""
    return quality.key_uniqueness(_raw(spark, tables_dir))


def approx_key_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-estimated distinct ids, per file and overall."""
    return quality.approx_key_uniqueness(_raw(spark, tables_dir))


def derive_day_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole days contained in each row's offset in seconds."""
    return quality.derive_day_index(_analysis(spark, tables_dir))


def flag_day_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored day count against the day count derived from the offset."""
    return quality.flag_day_consistency(_analysis(spark, tables_dir))


def day_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose stored day count disagrees with their offset in seconds."""
    return quality.day_mismatches(_analysis(spark, tables_dir))


def day_consistency_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per value of the day-consistency flag."""
    return quality.day_consistency_counts(_analysis(spark, tables_dir))


def repair_day_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored day count next to the one derived from the offset, and whether it changed."""
    return quality.repair_day_index(_analysis(spark, tables_dir))


def flag_positive_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each row's customer id is a positive number."""
    return profiling.flag_positive_customer(_analysis(spark, tables_dir))


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of the positive-customer flag."""
    return profiling.value_counts(profiling.flag_positive_customer(_analysis(spark, tables_dir)), "greater_0")


def unknown_customer_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysis rows with a negative customer id, with their scenario."""
    return profiling.unknown_customer_rows(_analysis(spark, tables_dir))


def unknown_customer_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scenario distribution among rows with a negative customer id."""
    return profiling.unknown_customer_scenarios(_analysis(spark, tables_dir))


def unknown_customer_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysis rows with a negative customer id, per file and overall."""
    return quality.unknown_customer_rate(_analysis(spark, tables_dir))


def blank_terminal_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with an exactly empty terminal field, per file and overall."""
    return quality.blank_terminal_rate(_raw(spark, tables_dir))


def high_amount_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysis rows with amount above 100, compared as numbers, per file and overall."""
    return quality.high_amount_share(_analysis(spark, tables_dir))


def zero_amount_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysis rows whose amount is exactly zero."""
    return profiling.zero_amount_rows(_analysis(spark, tables_dir))


def small_amount_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysis rows with amount below one, zeros and negatives included."""
    return profiling.small_amount_rows(_analysis(spark, tables_dir))


def label_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null counts of every column per (scenario, fraud flag) pair."""
    return profiling.label_crosstab(_analysis(spark, tables_dir))


def fraud_label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysis rows whose fraud flag disagrees with their scenario."""
    return quality.fraud_label_conflicts(_analysis(spark, tables_dir))


def datetime_offset_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: datetimes equal to, differing from, or unreadable against origin plus offset."""
    return quality.datetime_offset_consistency(_raw(spark, tables_dir))


def late_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose time lies outside the 30-day window named by their file."""
    return quality.late_transactions(_raw(spark, tables_dir))


def field_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and raw field: missing, empty and unparsable values."""
    return quality.field_parse_failures(_raw(spark, tables_dir))


def duplicate_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids on two or more raw rows: rows, files and distinct line versions."""
    return quality.duplicate_transaction_ids(read_lines(spark, tables_dir))


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines repeated verbatim within one file, with copies and first line number."""
    return quality.duplicate_lines(read_lines(spark, tables_dir))


def corpus_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One data-quality row per delivered file, in one pass over its lines."""
    return quality.corpus_quality_report(read_lines(spark, tables_dir))


def class_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20-bin histograms of amount, seconds and days per fraud scenario on shared edges."""
    return distributions.class_histograms(_analysis(spark, tables_dir))


def pairwise_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2-D bin counts of each pair of amount, seconds and days per scenario."""
    return distributions.pairwise_density(_analysis(spark, tables_dir))


def entity_fraud_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per terminal and scenario: rows, amount range and mean, share of the terminal's rows."""
    return distributions.entity_fraud_profile(_analysis(spark, tables_dir), "terminal_id")


def customer_fraud_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer and scenario: rows, amount range and mean, share of the customer's rows."""
    return distributions.entity_fraud_profile(_analysis(spark, tables_dir), "customer_id")


def top_fraud_terminals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 terminals with the most fraud rows, ranked, with their fraud share."""
    return distributions.top_fraud_terminals(_analysis(spark, tables_dir))


def limit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 100,000 raw rows by file and line, with their raw customer id."""
    return sampling.limit_rows(read_lines(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 20 raw rows by file and line, all fields."""
    return sampling.preview_rows(read_lines(spark, tables_dir))


def sample_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable 1% sample of analysis rows keyed on the id as written."""
    return sampling.sample_rows(_raw(spark, tables_dir))


def profile_raw_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole exploratory profile of the raw rows in one aggregation."""
    return profiling.profile_raw_file(_raw(spark, tables_dir))


def redundant_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each pair of analysis columns, how far one determines the other."""
    place = fresh_location(spark, "analysis-rows")
    _analysis(spark, tables_dir).select(*RAW_FIELDS).write.parquet(place)
    return dependence.redundant_columns(spark.read.parquet(place))


def resent_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records delivered again by a later file with the same text."""
    return quality.resent_records(read_lines(spark, tables_dir))


def delivery_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each file's customers, terminals, amounts and scenarios are from those of the file before it."""
    place = fresh_location(spark, "value-counts")
    drift.value_counts_by_file(_analysis(spark, tables_dir)).write.parquet(place)
    return drift.delivery_drift(spark.read.parquet(place))
