"""Fraud alerts from simple rules and from jumps in a terminal's fraud rate."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import alerts, detector
from paysift.plans.cleaning import analysis_view
from paysift.plans.reports import deduplicate_transactions
from paysift.session import fresh_location


def payment_rule_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment with the alerts of two simple rules; how good the rules are is written beside the result."""
    work = fresh_location(spark, "rule-alerts")
    found = os.path.join(work, "alerts")
    alerts.payment_rule_alerts(alerts.first_payments(analysis_view(spark, tables_dir))).write.parquet(found)
    result = spark.read.parquet(found)
    alerts.alert_quality(result).write.parquet(os.path.join(work, "quality"))
    return result


def terminal_compromise_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a terminal's fraud rate jumps, from deduplicated clean rows."""
    place = fresh_location(spark, "deduplicated")
    deduplicate_transactions(spark, tables_dir).write.parquet(place)
    return alerts.terminal_compromise_windows(spark.read.parquet(place))


def compromise_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terminals where customers paid in the 30 days before their data was misused, with how far each stands out."""
    work = fresh_location(spark, "compromise-sources")
    place = {name: os.path.join(work, name) for name in ("payments", "customers", "terminals")}
    alerts.first_payments(analysis_view(spark, tables_dir)).write.parquet(place["payments"])
    payments = spark.read.parquet(place["payments"])
    alerts.compromised_customers(payments).write.parquet(place["customers"])
    alerts.terminals_before_compromise(payments, spark.read.parquet(place["customers"])).write.parquet(place["terminals"])
    return alerts.compromise_sources(spark.read.parquet(place["terminals"]))


def model_ageing_report(spark: SparkSession, tables_dir: str, cutoffs: tuple[int, ...] = detector.CUTOFFS) -> DataFrame:
    """What a model trained on the payments before each cutoff still catches, per 30 days of its age."""
    work = fresh_location(spark, "model-ageing")
    signals, report = (os.path.join(work, name) for name in ("signals", "report"))
    detector.with_signals(alerts.first_payments(analysis_view(spark, tables_dir))).write.parquet(signals)
    for cutoff in cutoffs:
        detector.ageing(spark.read.parquet(signals), cutoff).write.mode("append").parquet(report)
    return spark.read.parquet(report)
