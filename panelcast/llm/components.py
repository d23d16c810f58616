"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.runtime import written


def large_star(links: DataFrame) -> DataFrame:
    """Links every node's higher neighbours to the lowest node around it."""
    both = links.union(links.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()


def small_star(links: DataFrame) -> DataFrame:
    """Links every node's lower neighbours, and the node, to the lowest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("a", F.col("low").alias("b"))).where("a <> b").distinct()


def lowest_reachable(links: DataFrame) -> DataFrame:
    """For every node ``a`` with a path to a lower one, the lowest node ``b`` it reaches.

    ``links`` has two long columns ``a`` and ``b``. Stars are rebuilt around lower and lower nodes until none
    changes, in a number of steps that grows with the logarithm of the longest path. Every step is written to the
    shared folder, so no step is computed twice and none depends on one executor.
    """
    links = written(links.where("a <> b").select("a", "b").distinct(), "links")
    mark = None
    while True:
        links = written(small_star(large_star(links)), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return links
        mark = now
