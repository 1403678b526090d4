"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.session import materialize


def _smallest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, or itself if that is smaller."""
    return links.groupBy("u").agg(F.min(F.least("u", "v")).alias("low"))


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every node with a link: ``id`` and ``component_id``, the smallest node reachable.

    ``links`` has two columns of node numbers. Nodes are linked to ever
    smaller neighbours by alternating star steps until nothing changes, which
    takes a number of steps that grows with the logarithm of the graph's size.
    Each step's links are written to the shared checkpoint folder.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = materialize(edges.where("u > v").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (
            both.join(_smallest(both), "u")
            .where("v > u")
            .select(F.col("v").alias("u"), F.col("low").alias("v"))
            .distinct()
        )
        low = _smallest(large)
        small = (
            large.join(low, "u")
            .select(F.col("v").alias("u"), F.col("low").alias("v"))
            .unionByName(low.select("u", F.col("low").alias("v")))
            .where("u > v")
            .distinct()
        )
        edges = materialize(small, "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(roots)
