"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geogrid.tables import materialize


def _pointed(arcs: DataFrame) -> DataFrame:
    """Each (u, v) of ``arcs`` with the least node that u is linked to, itself included."""
    least = arcs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return arcs.join(least, "u")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the least node it is connected to.

    Each round hangs the larger neighbours of every node, then its smaller ones, under the least
    of them, until every link points at the root of its component. Minima are combined before
    the shuffle, so a node with very many links isn't gathered in one task. Links between equal
    nodes keep the node; an empty table gives an empty one.
    """
    arcs = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    nodes = arcs.select(F.col("u").alias("node")).union(arcs.select("v")).distinct()
    arcs = arcs.where("u != v")
    state = None
    while True:
        both = arcs.unionAll(arcs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _pointed(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        pointed = _pointed(large)
        small = pointed.select(F.col("v").alias("u"), F.col("m").alias("v")).unionAll(
            pointed.select("u", F.col("m").alias("v"))).where("u != v").distinct()
        arcs = materialize(small)
        now = arcs.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first()
        if now == state:
            break
        state = now
    return nodes.join(arcs.select(F.col("u").alias("node"), "v"), "node", "left").select(
        "node", F.coalesce("v", "node").alias("component"))
