"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.storage import stored


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (node, root) but the roots; a root is its component's smallest node.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to its smallest neighbour, then its smaller ones.  Chains shorten
    by half each time, and no step gathers a node's neighbours in one place.
    Each round is stored, so a lost executor costs one round at most.
    """
    edges = stored(edges.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))
                   .where("node != root").distinct(), "components")
    before = _checksum(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = (both.join(least, "node").where("root > node")
                  .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = stored(smaller.where("node != root").unionByName(least.withColumnRenamed("least", "root")).distinct(), "components")
        after = _checksum(edges)
        if after == before:
            break
        before = after
    return edges
