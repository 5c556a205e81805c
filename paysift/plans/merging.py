"""Merge the outputs of many cleaning runs into one dataset."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paysift.schema import CLEAN_SCHEMA


def current_outputs(run_log: DataFrame) -> DataFrame:
    """The finished outputs a run log names: source_file, run_id, status and whether it is the file's newest.

    Of outputs finished at the same time the run that sorts last is newest, then one with rows.
    """
    finished = run_log.where("finished_at is not null and status in ('ok', 'empty')")
    age = F.struct("finished_at", "run_id", (F.col("status") == "ok").alias("has_rows"))
    newest = finished.groupBy("source_file").agg(F.max(age).alias("newest"))
    marked = finished.join(newest, "source_file").withColumn("current", age == F.col("newest"))
    return marked.groupBy("source_file", "run_id", "status").agg(F.max("current").alias("current"))


def merge_run_outputs(spark: SparkSession, store: str, run_log: DataFrame, output_root: str) -> DataFrame:
    """Write each file's newest output under ``output_root``/merged and return it; list the others under /superseded.

    ``store`` holds clean rows partitioned by run_id and source_file, as cleaning
    under a run stamp writes them, and is only read.  A file whose newest output is
    empty has no rows.
    """
    outputs = os.path.join(output_root, "outputs")
    current_outputs(run_log).write.parquet(outputs)
    outputs = spark.read.parquet(outputs)
    outputs.where("not current").select("source_file", "run_id", "status").write.parquet(os.path.join(output_root, "superseded"))
    stored = spark.read.schema(StructType([*CLEAN_SCHEMA.fields, StructField("run_id", StringType())])).parquet(store)
    merged = os.path.join(output_root, "merged")
    stored.join(outputs.where("current and status = 'ok'").select("source_file", "run_id"), ["source_file", "run_id"], "left_semi").write.parquet(merged)
    return spark.read.parquet(merged)
