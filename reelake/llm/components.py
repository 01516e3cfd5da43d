"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelake.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b): the smallest node that it reaches.

    Links are turned in rounds until each points at its component's smallest node: first every
    node passes its smallest neighbour on to its larger neighbours, then to its smaller ones
    and itself. The number of rounds grows with the logarithm of the graph's size, and no
    round gathers a node's neighbours in one place: minima are aggregated and joined back.
    """
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = links.select(F.col("b").alias("n"), F.col("a").alias("m"))
        out = larger.join(lowest.withColumnRenamed("a", "n"), "n").select(F.col("m").alias("a"), F.col("low").alias("b"))
        out = written(out.where("a <> b").distinct(), "links")
        lowest = out.groupBy("a").agg(F.min("b").alias("low"))
        down = out.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = written(down.unionByName(lowest.select("a", F.col("low").alias("b"))).where("a <> b").distinct(), "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
