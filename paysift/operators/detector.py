"""A fraud model on single payments and their history, and how it ages.

The model sees a payment's amount against what its customer usually spends, and how
much of the terminal's recent traffic was fraud.  Histories end before the payment's
own second, so a score never depends on later payments.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.operators.alerts import DAY, with_history
from paysift.operators.modeling import logistic_pipeline, scores, threshold_report, with_class_weight

SIGNALS = ["log_amount", "log_ratio", "has_history", "terminal_share", "log_terminal_frauds"]
#: Seconds at which models are trained: 300, 600 and 900 days into the feed.
CUTOFFS = (25_920_000, 51_840_000, 77_760_000)
PERIOD_DAYS = 30
MAX_FALSE_ALARM_RATE = 0.05


def with_signals(payments: DataFrame) -> DataFrame:
    """Payments with their label and the model's inputs; unknown customers and terminals have no history."""
    amount, mean = (F.greatest(F.coalesce(c, F.lit(0.0)), F.lit(0.0)) for c in ("tx_amount", "customer_mean"))
    frauds = F.col("terminal_frauds")
    return with_history(payments).select(
        "tranaction_id", "tx_time_seconds", "tx_amount", F.col("fraud").cast("int").alias("label"),
        F.log1p(amount).alias("log_amount"),
        F.when(mean > 0, F.log1p(amount) - F.log1p(mean)).otherwise(0.0).alias("log_ratio"),
        (mean > 0).cast("double").alias("has_history"),
        # One payment more than there were, so that a single fraud at a quiet terminal says less than many.
        (frauds / (F.col("terminal_payments") + 1)).alias("terminal_share"),
        F.log1p(frauds).alias("log_terminal_frauds"),
    )


def fit_detector(earlier: DataFrame, max_false_alarm_rate: float = MAX_FALSE_ALARM_RATE) -> tuple[PipelineModel, float] | None:
    """A model and its alert threshold, both from the given payments; None if these are all fraud or all not.

    The threshold catches most while at most the given share of the payments that are not fraud is alerted.
    """
    frauds, others = earlier.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    if not frauds or not others:
        return None
    model = logistic_pipeline(features=SIGNALS).fit(with_class_weight(earlier))
    chosen = threshold_report(scores(model, earlier), max_false_alarm_rate).where("chosen").first()
    # Where even the highest score has too many false alarms, nothing is alerted.
    return model, chosen["threshold_permille"] / 1000.0 if chosen else 2.0


def ageing(signals: DataFrame, cutoff: int) -> DataFrame:
    """Per 30 days since the cutoff: payments, frauds, and what a detector fitted before the cutoff catches of them."""
    later = signals.where(F.col("tx_time_seconds") >= cutoff)
    later = later.withColumn("age", F.expr(f"(tx_time_seconds - {cutoff}L) div {PERIOD_DAYS * DAY}L").try_cast("int"))
    detector = fit_detector(signals.where(F.col("tx_time_seconds") < cutoff))
    if detector:
        model, threshold = detector
        later = scores(model, later).withColumn("alert", F.col("score") >= threshold)
    else:
        later = later.withColumn("alert", F.lit(None).cast("boolean"))
    fraud, judged = F.col("label") == 1, F.count("alert") > 0
    found = later.groupBy("age").agg(
        F.count(F.lit(1)).alias("payments"), F.count_if(fraud).alias("frauds"),
        F.when(judged, F.count_if(fraud & F.col("alert"))).alias("caught"), F.when(judged, F.count_if(~fraud & F.col("alert"))).alias("false_alarms"),
    )
    return found.select(
        F.lit(cutoff).cast("bigint").alias("cutoff"), "*",
        F.try_divide("caught", "frauds").alias("recall"), F.try_divide(F.col("false_alarms"), F.col("payments") - F.col("frauds")).alias("false_alarm_rate"),
    )
