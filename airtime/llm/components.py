"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest member (``root``) of the component of every ``node`` that has a link.

    ``links`` has the columns a and b.  In each round every node tells its
    larger, then its smaller neighbours the smallest node it knows, which
    flattens chains into stars in about log(length) rounds.  Minima are
    aggregated before they are joined, so a node may have any number of links.
    """
    now = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = now.union(now.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.col("b").alias("x"), "m").where("x != m").toDF("a", "b")
                 .union(least.select("a", "m")).distinct())
        now = stored(small, "links")
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b")).distinct()
        before = state
