"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.session import fresh_location


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The rows read back from the shared folder, which cuts the lineage.

    An aggregate joined on its own keys keeps its partitioning, and a key with a large
    share of the other side's rows then stays in one task.  Written first, it is
    shuffled or broadcast like any table, and adaptive execution can split that key.
    """
    place = fresh_location(df.sparkSession, purpose)
    df.write.parquet(place)
    return df.sparkSession.read.parquet(place)


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: node, component (its smallest node).

    ``links`` has two bigint columns, one row per undirected link.  Each round
    first hangs the larger neighbours of a node on its smallest neighbour, then the
    smaller ones; the links become stars in a number of rounds that grows with the
    logarithm of the longest path.  Rounds are written to the shared folder.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(lowest.select("a", F.col("low").alias("b")))
        links = written(small.where("a <> b").distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
