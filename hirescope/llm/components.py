"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node that it can reach.

    ``links`` has two long columns, a and b; direction, repeats and self-links do not matter.  Returns
    (node, component) for nodes with a link to another node.  Each round first hangs the larger
    neighbours of a node on its smallest neighbour, then the smaller ones, until every node hangs on the
    smallest of its component.  Rounds grow with the logarithm of the longest chain, links never
    multiply, and each round is checkpointed, so lost executors cost one round at most.
    """
    checkpoint_root(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links, state = links.checkpoint(), None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        links = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("least", "a").alias("b"))
                 .distinct())
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = (links.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                                                 F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
                                               .alias("link"))
                 .select("link.*").where("a != b").distinct().checkpoint())
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
