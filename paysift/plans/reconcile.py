"""Compare stored clean data with the delivered files, row by row, and repair what differs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators.cleaning import clean_transactions
from paysift.operators.inventory import data_files
from paysift.plans.cleaning import MAX_BROADCAST_FILES
from paysift.plans.corpus import empty_outputs, held_output, write_clean
from paysift.schema import CLEAN_COLUMNS, CLEAN_SCHEMA
from paysift.session import fresh_location


def compare_rows(files: DataFrame, expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Per file: expected_rows, stored_rows, and the fewest rows to add to and take from the store.

    Rows are equal if all columns are, NULL included, and each copy counts.  ``files``
    (source_file) lists those to report even without a row on either side.
    """
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    sides = expected.select(*CLEAN_COLUMNS, one.alias("due"), none.alias("held")).unionByName(
        stored.select(*CLEAN_COLUMNS, none.alias("due"), one.alias("held"))
    )
    rows = sides.groupBy(*CLEAN_COLUMNS).agg(F.sum("due").alias("due"), F.sum("held").alias("held"))
    figures = {
        "expected_rows": F.col("due"),
        "stored_rows": F.col("held"),
        "missing_rows": F.greatest(F.col("due") - F.col("held"), none),
        "surplus_rows": F.greatest(F.col("held") - F.col("due"), none),
    }
    per_file = rows.groupBy("source_file").agg(*[F.sum(value).alias(name) for name, value in figures.items()])
    return files.distinct().join(per_file, "source_file", "full").select("source_file", *[F.coalesce(n, none).alias(n) for n in figures])


def _differs() -> Column:
    return F.col("missing_rows") + F.col("surplus_rows") > 0


def reconcile_clean_dataset(spark: SparkSession, listing: DataFrame, lines: DataFrame, store: str) -> DataFrame:
    """Find files whose stored clean rows are not those of the delivered file, and repair them.

    ``store`` holds clean rows partitioned by source_file.  The rows themselves are
    compared, whatever any log says.  Files that differ are cleaned again and replaced;
    rows of files that are not delivered data files are taken out.  The output of other
    files is not touched.  Returns the comparison made before the repair; a repair that
    stops half-way is completed by the next run.
    """
    files = data_files(listing).select("source_file").distinct()
    few = files.count() <= MAX_BROADCAST_FILES
    delivered = lines.join(files, "source_file", "left_semi")
    place = fresh_location(spark, "reconciled")
    stored = spark.read.schema(CLEAN_SCHEMA).parquet(store)
    compare_rows(files, clean_transactions(delivered, broadcast_bounds=few), stored).write.parquet(place)
    report = spark.read.parquet(place)

    wrong = report.where(_differs() & (F.col("expected_rows") > 0)).select("source_file")
    if not wrong.isEmpty():
        write_clean(clean_transactions(delivered.join(wrong, "source_file", "left_semi"), broadcast_bounds=few), store, ["source_file"])
    strays = [r["source_file"] for r in report.where(_differs() & (F.col("expected_rows") == 0)).select("source_file").toLocalIterator()]
    if strays:
        empty_outputs(spark, held_output(spark, store, None, strays).select("source_file", "part").distinct(), {})
    return report
