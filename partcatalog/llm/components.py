"""Connected components of large graphs by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partcatalog.session import checkpoint_dir


def _state(edges: DataFrame) -> tuple:
    checksum = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), checksum).first())


def _link_to_smallest(pairs: DataFrame, with_self: bool) -> DataFrame:
    """For rows (u, v): link each v to the smallest value among u and its v's.
    The minimum is pre-aggregated and joined back, so no group is collected."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    linked = pairs.join(least, "u")
    out = linked.where(F.col("v") > F.col("u")) if not with_self else linked
    out = out.select(F.col("v").alias("u"), F.col("m").alias("v"))
    if with_self:
        out = out.unionByName(least.select("u", F.col("m").alias("v")))
    return out.where(F.col("u") != F.col("v"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``links`` (a, b):
    the smallest node reachable, itself included.

    Each round hangs larger neighbours, then smaller ones, under the smallest
    neighbour, until every component is a star around its smallest node.
    Rounds are cut off from their lineage in the shared checkpoint folder.
    Self-links and null ends are ignored, so such nodes get no row.
    """
    checkpoint_dir(links.sparkSession)
    edges = (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
        .checkpoint()
    )
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _link_to_smallest(both, with_self=False)
        down = larger.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
        edges = _link_to_smallest(down, with_self=True).distinct().checkpoint()
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
