"""Exact duplicates: frequent texts are settled map-side, the rest by one shuffle.

A text that makes up a large share of the corpus would send all its copies to one
task.  A Misra-Gries summary, merged over all tasks, names every digest frequent
enough for that; their exact counts and winners are then computed with map-side
combining and broadcast, so their copies are never shuffled.  Every other digest
is rarer than a known share of the rows and is grouped as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.session import fresh_location

#: Digests the summary tracks.  A digest on more than 1/TRACKED of all rows cannot escape it.
TRACKED = 4096
#: Largest number of digests whose winners are broadcast: at most 1024 rows of about 100 bytes.
HEAVY = 1024


def normalised_digest(text):
    """SHA-256, as lowercase hex, of a text with each run of ASCII white space read as one space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept, text_sha256.

    Rows are equal when their texts are identical after replacing runs of ASCII
    white space by one space; a null text counts as empty.  Of equal rows the one
    with the smallest id stays (a null id sorts last); among rows that repeat that
    id exactly one stays.  Other columns of the input are ignored.
    """
    spark = docs.sparkSession
    place = fresh_location(spark, "digests")
    docs.select(
        F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), normalised_digest(F.col(text_col)).alias("digest")
    ).write.parquet(place)
    digests = spark.read.parquet(place)
    order = F.struct(F.col("id").isNull(), "id", "row")

    frequent = digests.agg(F.expr(f"approx_top_k(digest, {HEAVY}, {TRACKED})").alias("top"))
    frequent = frequent.select(F.explode("top").alias("t")).where("t.count > 1").select(F.col("t.item").alias("digest"))
    heavy = (
        digests.join(F.broadcast(frequent), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("group_size"))
    )
    marked = digests.join(F.broadcast(heavy), "digest", "left")
    group = Window.partitionBy("digest")
    rest = (
        marked.where("group_size is null")
        .withColumn("best", F.min(order).over(group))
        .withColumn("group_size", F.count(F.lit(1)).over(group))
    )
    return marked.where("group_size is not null").unionByName(rest).select(
        F.col("id").alias(id_col),
        F.col("best.id").alias("keep_id"),
        "group_size",
        (F.col("best.row") == F.col("row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
