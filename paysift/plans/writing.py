"""Writing jobs over a table directory; output goes under the shared working folder."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from paysift.operators.cleaning import clean_transactions as clean_rows
from paysift.operators.pseudonyms import pseudonymize
from paysift.plans import corpus, transfer
from paysift.plans.cleaning import bounds_fit_broadcast
from paysift.session import fresh_location
from paysift.sources.tables import read_lines, read_listing, read_manifest, read_run_log

#: Environment variable with the secret of pseudonymized releases.
SECRET_VARIABLE = "PAYSIFT_RELEASE_SECRET"


def clean_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every requested file under a new run stamp; status per requested file."""
    output = fresh_location(spark, "clean-corpus")
    return corpus.clean_corpus(
        spark, read_manifest(spark, tables_dir), read_listing(spark, tables_dir), read_lines(spark, tables_dir), output
    )


def refresh_clean_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental run against a working copy of the run log; status per pending file."""
    work = fresh_location(spark, "refresh")
    run_log = os.path.join(work, "run_log")
    read_run_log(spark, tables_dir).write.parquet(run_log)
    return corpus.refresh_clean_corpus(
        spark, read_listing(spark, tables_dir), read_lines(spark, tables_dir), run_log, os.path.join(work, "clean")
    )


def write_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One Parquet output per file in an empty target; outcome per file."""
    return corpus.write_by_batch(spark, read_lines(spark, tables_dir), fresh_location(spark, "by-batch"))


def stage_raw_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of delivered data files, copied to working storage and read back."""
    return transfer.stage_raw_corpus(
        read_lines(spark, tables_dir), read_listing(spark, tables_dir), fresh_location(spark, "staged-raw")
    )


def publish_clean_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows published to a new location and read back."""
    return transfer.publish_clean_dataset(
        clean_rows(read_lines(spark, tables_dir), broadcast_bounds=bounds_fit_broadcast(spark, tables_dir)), fresh_location(spark, "published")
    )


def pseudonymized_release(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Clean rows with codes in place of customer and terminal ids, written as a release and read back.

    Without a secret, here or in the environment, a random one is used and forgotten:
    the codes then fit no other release.
    """
    secret = secret or os.environ.get(SECRET_VARIABLE) or secrets.token_hex(32)
    place = fresh_location(spark, "release")
    rows = clean_rows(read_lines(spark, tables_dir), broadcast_bounds=bounds_fit_broadcast(spark, tables_dir))
    pseudonymize(rows, secret, {"customer_id": "customer", "terminal_id": "terminal"}).write.parquet(place)
    return spark.read.parquet(place)
