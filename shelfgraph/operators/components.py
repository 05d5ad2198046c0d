"""Connected components by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph.storage import cut_lineage


def _nearest_minimum(pairs: DataFrame) -> DataFrame:
    """Each pair ``(node, other)`` with the smallest id among the node and its others."""
    lowest = pairs.groupBy("node").agg(F.min("other").alias("lowest"))
    return pairs.join(lowest, "node").withColumn("lowest", F.least("node", "lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (
        _nearest_minimum(both)
        .where("other > node")
        .select(F.col("other").alias("node"), F.col("lowest").alias("other"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    stars = _nearest_minimum(links)
    return (
        stars.select("node", F.col("lowest").alias("other"))
        .unionByName(stars.select(F.col("other").alias("node"), F.col("lowest").alias("other")))
        .where("node > other")
        .distinct()
    )


def _only_stars(links: DataFrame) -> bool:
    """Whether every node has one link, to a node without a link of its own."""
    ends = links.select(F.explode(F.array("node", "other")).alias("id"), "node").groupBy("id")
    ups = F.count_if(F.col("id") == F.col("node"))
    downs = F.count_if(F.col("id") != F.col("node"))
    return ends.agg(ups.alias("ups"), downs.alias("downs")).where(
        "ups > 1 OR (ups = 1 AND downs > 0)"
    ).isEmpty()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """The component of every node that has an edge to another node.

    ``left`` and ``right`` name the columns with the edge's ends, of one ordered type;
    direction, repeats, self-loops and edges with a null end don't count. Returns
    ``node`` and ``component``, the smallest node of the component.

    Every round rewires links towards smaller nodes until only stars are left, in a
    number of rounds that grows with the logarithm of the longest chain. Links are
    never gathered by node, so a node may have any number of them.
    """
    links = cut_lineage(
        edges.where(F.col(left).isNotNull() & F.col(right).isNotNull())
        .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("other"))
        .where("node > other")
        .distinct()
    )
    while not _only_stars(links):
        links = cut_lineage(_small_star(_large_star(links)))
    return links.withColumnRenamed("other", "component")
