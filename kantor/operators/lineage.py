"""Connected components of an undirected graph held as an edge table.

Alternates two steps (the large-star and small-star scheme of Kiveris et al., 2014)
until the edges stop changing: every node first points its larger neighbours, then
its smaller ones, at the smallest node it knows.  Each step is a grouped minimum and
a join, so no node's neighbours are ever gathered in one place, and the number of
steps grows with the logarithm of the graph's diameter.  The edges of each step are
checkpointed to the shared folder: lineage stays short and a lost executor costs at
most one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kantor.session import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component label (smallest node id in its component) for every node.

    ``nodes`` has a column ``node`` of any orderable type; ``edges`` (undirected) has
    ``src`` and ``dst``.  Edges with a null end and loops are ignored; repeated edges
    and nodes count once; a node without edges is its own component.  Output is
    (node, component), one row per distinct node.
    """
    ends = edges.where(F.col("src") != F.col("dst"))
    links = materialize(ends.select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")).distinct())
    before, now = None, _fingerprint(links)
    while now != before:
        links = materialize(_small_star(_large_star(links)))
        before, now = now, _fingerprint(links)
    roots = links.select(F.col("high").alias("node"), F.col("low").alias("_root"))
    return (
        nodes.select("node").distinct().join(roots, "node", "left")
        .select("node", F.coalesce("_root", "node").alias("component"))
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node among the node and its neighbours."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("_least"))
    root = F.least("node", "_least")
    return (
        both.where(F.col("other") > F.col("node")).join(least, "node")
        .select(F.col("other").alias("high"), root.alias("low")).distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("_least"))
    moved = links.join(least, "high").select(F.col("low").alias("high"), F.col("_least").alias("low"))
    return moved.where(F.col("high") != F.col("low")).unionByName(least.withColumnRenamed("_least", "low")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """Count and order-free hash of an edge set, equal when the set has not changed."""
    edge = F.xxhash64("high", "low")
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(edge), F.bit_xor(F.xxhash64(edge, F.lit(1)))).first())
