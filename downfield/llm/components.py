"""Connected components of a graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downfield.session import stored


def components(links: DataFrame) -> DataFrame:
    """Label every node of links (a, b) with the smallest node it is connected to: ``id``, ``component``.

    Each round hangs a node's larger neighbours below its smallest neighbour, then
    its smaller ones; trees end up as stars after a few rounds (about the logarithm
    of the longest path). Neighbours are only ever aggregated, never gathered, so a
    node may have any number of them. Links of a node to itself are ignored.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
        links = stored(small.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct(), "links")
