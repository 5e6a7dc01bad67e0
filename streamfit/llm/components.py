"""Connected components of a graph given as links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(arcs: DataFrame, keep_larger: bool) -> DataFrame:
    """Link the neighbours ``v`` of each ``u`` to the smallest of them and ``u``."""
    least = arcs.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    joined = arcs.join(least, "u")
    if keep_larger:
        return joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
    own = least.select("u", F.col("m").alias("v"))
    return joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(own).where("u != v").distinct()


def components(links: DataFrame) -> DataFrame:
    """Columns node, component (smallest node reachable) for every node of ``links`` (u, v: long).

    Each pass links the larger neighbours of a node to its smallest neighbour, then the smaller
    ones, until every component is a star around its smallest node. Passes grow with the logarithm
    of the longest chain; each starts from a checkpoint.
    """
    edges = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v").distinct()
    edges, before = edges.checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = _to_smallest(_to_smallest(both, True), False).checkpoint()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())
