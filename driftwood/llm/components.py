"""Connected components of a graph that is given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.llm.tables import kept


def components(links: DataFrame, job: str = "components") -> DataFrame:
    """(node, root) for every id in the columns ``a`` and ``b`` of ``links``; root is the component's lowest id.

    Each round points the higher neighbours of a node, then its lower ones, at its lowest neighbour, so that
    components shrink to stars in a number of rounds that grows with the logarithm of their size.  A round holds
    at most as many links as the one before, and each is written out.  Only a count and a checksum reach the driver.
    """
    def lowest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("low"))

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first())

    low, high = F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a")
    stars = kept(links.where("a != b").select(high, low).distinct(), job)
    before, now = None, state(stars)
    while now != before:
        both = stars.select("a", "b").unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = lowest(both).select("a", F.least("a", "low").alias("low"))
        up = both.join(near, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = up.distinct()
        under = lowest(down)
        stars = kept(down.join(under, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                     .unionByName(under.select("a", F.col("low").alias("b"))).distinct(), job)
        before, now = now, state(stars)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
