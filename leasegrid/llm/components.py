"""Connected components of a table of links, by alternating large and small stars.

Each step moves links towards the smallest neighbour; after about log(n) rounds
every member hangs on its component's smallest id. A node with very many links
is a key of a join, which Spark splits, never one task's list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasegrid.llm.store import saved


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every linked node.

    ``links`` has the id columns ``a`` and ``b`` in either order, repeats and
    links of a node with itself allowed. Nodes without links are not returned,
    nor are smallest ids themselves.
    """
    links = saved(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = saved(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                      .where("a <> b").distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = saved(moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        if (now := _state(links)) == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = now
