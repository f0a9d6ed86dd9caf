"""Groups of linked items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.store import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for all linked nodes but those smallest ones.

    ``links`` has the columns ``a`` and ``b``. Each round links all larger
    neighbours of a node to its smallest neighbour, then all smaller ones, until
    every group is a star around its smallest node. The rounds needed grow with
    the logarithm of the longest chain.
    """
    edges = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct(), "links"
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.withColumnRenamed("to", "component")
        before = state
        both = edges.union(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        larger = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        larger = stored(larger.distinct(), "links")
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        edges = stored(smaller.union(least.select("node", "least")).where("node != to").distinct(), "links")
