"""Exploratory profile of raw transactions: shape, statistics, flags, label relations.

Statistics are computed in one aggregation over all columns at once and then
reshaped to one row per column, so each report is a single pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.parsing import typed_fields
from paysift.operators.distributions import MEASURED
from paysift.schema import ANALYSIS_NUMERIC_FIELDS, RAW_FIELDS

# Rank error of the quartiles in summarize_columns.
QUARTILE_RELATIVE_ERROR = 0.0001
# Bars of each histogram in profile_raw_file.
HISTOGRAM_BARS = 20


def table_shape(raw: DataFrame) -> DataFrame:
    """Row count of the raw table and its nine fields with their types."""
    fields = [f for f in raw.schema.fields if f.name in RAW_FIELDS]
    return raw.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows",
        F.lit(len(fields)).cast("int").alias("columns"),
        F.array(*[F.lit(f.name) for f in fields]).alias("column_names"),
        F.array(*[F.lit(f.dataType.simpleString()) for f in fields]).alias("column_types"),
    )


def _numeric_stats(df: DataFrame, columns: list[str], extra=None) -> DataFrame:
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__count"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__stddev"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
        if extra:
            aggs += extra(c, v)
    return df.agg(*aggs)


def describe_columns(analysis: DataFrame, columns: list[str] = ANALYSIS_NUMERIC_FIELDS) -> DataFrame:
    """Count, mean, sample deviation, min and max of each numeric column, as numbers."""
    stats = _numeric_stats(analysis, columns)
    entries = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"{c}__count").alias("count"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__stddev").alias("stddev"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in columns
    ]
    return stats.select(F.inline(F.array(*entries)))


def summarize_columns(
    analysis: DataFrame,
    columns: list[str] = ANALYSIS_NUMERIC_FIELDS,
    relative_error: float = QUARTILE_RELATIVE_ERROR,
) -> DataFrame:
    """describe_columns plus approximate quartiles from a mergeable sketch."""
    accuracy = max(1, int(round(1.0 / relative_error)))

    def quartiles(c, v):
        return [F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q")]

    stats = _numeric_stats(analysis, columns, quartiles)
    entries = []
    for c in columns:
        q = F.col(f"{c}__q")
        present = F.col(f"{c}__count") > 0
        entries.append(
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"{c}__count").alias("count"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__stddev").alias("stddev"),
                F.col(f"{c}__min").alias("min"),
                F.when(present, F.get(q, 0)).alias("p25"),
                F.when(present, F.get(q, 1)).alias("p50"),
                F.when(present, F.get(q, 2)).alias("p75"),
                F.col(f"{c}__max").alias("max"),
            )
        )
    return stats.select(F.inline(F.array(*entries)))


def describe_raw_strings(raw: DataFrame, columns: list[str] = RAW_FIELDS) -> DataFrame:
    """Statistics on the raw text fields: numeric mean and deviation, text min and max.

    count includes empty strings; mean and stddev use the values that read as
    a decimal number; min and max compare strings by code point, so the empty
    string is a minimum and '999.92' beats '1200.00'.
    """
    numbers = typed_fields(raw, list(columns), {f"_n_{c}": (c, "double") for c in columns})
    aggs = []
    for c in columns:
        s = F.col(c)
        n = F.col(f"_n_{c}")
        aggs += [
            F.count(s).alias(f"{c}__count"),
            F.avg(n).alias(f"{c}__mean"),
            F.stddev_samp(n).alias(f"{c}__stddev"),
            F.min(s).alias(f"{c}__min"),
            F.max(s).alias(f"{c}__max"),
        ]
    stats = numbers.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"{c}__count").alias("count"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__stddev").alias("stddev"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in columns
    ]
    return stats.select(F.inline(F.array(*entries)))


def flag_positive_customer(analysis: DataFrame) -> DataFrame:
    """customer_id and greater_0 (true above 0, false at 0 or below, NULL when unknown)."""
    return analysis.select("source_file", "line_no", "customer_id", (F.col("customer_id") > 0).alias("greater_0"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each non-null value, most frequent first, ties by value."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("value"))
    )


def label_crosstab(analysis: DataFrame) -> DataFrame:
    """Non-null counts of every column per (scenario, fraud flag) pair."""
    counted = ["tranaction_id", "tx_datetime", "customer_id", "terminal_id", "tx_amount", "tx_time_seconds", "tx_time_days"]
    return (
        analysis.where(F.col("tx_fraud_scenario").isNotNull() & F.col("tx_fraud").isNotNull())
        .groupBy("tx_fraud_scenario", "tx_fraud")
        .agg(F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(c) for c in counted])
    )


def unknown_customer_rows(analysis: DataFrame) -> DataFrame:
    """Rows whose customer id is negative (any negative value), with their scenario."""
    return analysis.where(F.col("customer_id") < 0).select("source_file", "line_no", "customer_id", "tx_fraud_scenario")


def unknown_customer_scenarios(analysis: DataFrame) -> DataFrame:
    """Scenario distribution among unknown customers: scenario, count, share."""
    counts = unknown_customer_rows(analysis).groupBy("tx_fraud_scenario").agg(F.count(F.lit(1)).alias("count"))
    # One row per scenario value: the window below sees a handful of rows.
    total = F.sum("count").over(Window.partitionBy())
    return counts.select("tx_fraud_scenario", "count", (F.col("count") / total).alias("share"))


def zero_amount_rows(analysis: DataFrame) -> DataFrame:
    """Analysis rows whose amount is exactly zero."""
    return analysis.where(F.col("tx_amount") == 0)


def small_amount_rows(analysis: DataFrame, limit: float = 1.0) -> DataFrame:
    """Analysis rows whose amount is below ``limit``, zeros and negatives included."""
    return analysis.where(F.col("tx_amount") < limit)


def profile_raw_file(raw: DataFrame, high_threshold: float = 100.0) -> DataFrame:
    """The exploratory profile of raw rows in one pass, as (section, metric, value) rows.

    Sections: shape, per-column statistics of the typed fields, id
    uniqueness (sketch estimate), missing-value markers, day-count checks,
    label relations and the scenario distribution.  The statistics include an
    approximate histogram of the amount, the offset and the day count: the centre
    and the rows of each bar.  Every figure comes from a single aggregation over
    the rows, so the profile costs one scan however many figures it reports.
    """
    from paysift.operators.quality import floor_days, label_conflict
    from paysift.operators.raw import analysis_view

    # The analysis view turns a blank terminal into -1, which a terminal may also be written as.
    a = analysis_view(raw.withColumn("blank_terminal", F.col("terminal_id") == ""), ("blank_terminal",))
    metrics: list[tuple[str, str, object]] = [("shape", "rows", F.count(F.lit(1)))]
    metrics.append(("shape", "columns", F.lit(len(RAW_FIELDS))))
    for c in ANALYSIS_NUMERIC_FIELDS:
        v = F.col(c).cast("double")
        metrics += [
            ("statistics", f"{c}.count", F.count(v)),
            ("statistics", f"{c}.mean", F.avg(v)),
            ("statistics", f"{c}.stddev", F.stddev_samp(v)),
            ("statistics", f"{c}.min", F.min(v)),
            ("statistics", f"{c}.max", F.max(v)),
        ]
    amount_points = [0.05, 0.25, 0.5, 0.75, 0.95]
    sketch = F.percentile_approx(F.col("tx_amount"), amount_points, int(round(1.0 / QUARTILE_RELATIVE_ERROR)))
    for i, p in enumerate(amount_points):
        metrics.append(("statistics", f"tx_amount.p{int(p * 100):02d}", F.get(sketch, i)))
    metrics.append(("keys", "approx_distinct_ids", F.approx_count_distinct("tranaction_id", 0.01)))
    metrics.append(("markers", "unknown_customers", F.count_if(F.col("customer_id") < 0)))
    metrics.append(("markers", "blank_terminals", F.count_if("blank_terminal")))
    metrics.append(("markers", "null_amounts", F.count_if(F.col("tx_amount").isNull())))
    metrics.append(("markers", "zero_amounts", F.count_if(F.col("tx_amount") == 0)))
    metrics.append(("markers", "small_amounts", F.count_if(F.col("tx_amount") < 1)))
    metrics.append(("markers", "high_amounts", F.count_if(F.col("tx_amount") > F.lit(float(high_threshold)))))
    days = floor_days(F.col("tx_time_seconds"))
    metrics.append(("days", "consistent", F.count_if(F.col("tx_time_days") == days)))
    metrics.append(("days", "mismatched", F.count_if(F.col("tx_time_days") != days)))
    metrics.append(("days", "unknown", F.count_if(F.col("tx_time_days").isNull() | days.isNull())))
    metrics.append(("labels", "fraud_rows", F.count_if(F.col("tx_fraud") == 1)))
    metrics.append(("labels", "label_conflicts", F.count_if(label_conflict(F.col("tx_fraud"), F.col("tx_fraud_scenario")))))
    scenario = F.col("tx_fraud_scenario")
    scenarios = {str(s): scenario == s for s in range(4)} | {"other": ~scenario.between(0, 3), "unknown": scenario.isNull()}
    for name, holds in scenarios.items():
        metrics.append(("labels", f"scenario_{name}", F.count_if(holds)))
        metrics.append(("labels", f"unknown_customer_scenario_{name}", F.count_if((F.col("customer_id") < 0) & holds)))
    bars = {c: F.histogram_numeric(F.col(c).cast("double"), F.lit(HISTOGRAM_BARS)) for c in MEASURED}
    aggregated = a.agg(
        *[expr.cast("double").alias(f"m{i}") for i, (_, _, expr) in enumerate(metrics)], *[h.alias(f"bars_{c}") for c, h in bars.items()]
    )
    entries = [
        F.struct(F.lit(section).alias("section"), F.lit(name).alias("metric"), F.col(f"m{i}").alias("value"))
        for i, (section, name, _) in enumerate(metrics)
    ]

    def histogram(column: str) -> Column:
        def bar(found: Column, i: Column) -> Column:
            name = F.concat(F.lit(f"{column}.bar_"), F.lpad((i + 1).cast("string"), 2, "0"))
            parts = {"centre": found["x"], "rows": found["y"]}
            return F.array(*[F.struct(F.lit("statistics").alias("section"), F.concat(name, F.lit(f".{k}")).alias("metric"), v.alias("value")) for k, v in parts.items()])

        return F.flatten(F.transform(F.coalesce(f"bars_{column}", F.array()), bar))

    return aggregated.select(F.inline(F.concat(F.array(*entries), *[histogram(c) for c in MEASURED])))
