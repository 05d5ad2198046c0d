"""Graph projections: typed edge tables to undirected weighted adjacency.

A projection keeps the nodes of chosen labels and the edges of chosen types,
makes every edge undirected (both directions present) and collapses parallel
edges, such as one purchase edge per day, into an integer ``weight``. A
self-loop appears once as ``(u, u)`` with twice its multiplicity, so it adds 2
to its node's degree. Rows are unique per ``(src, dst)``; isolated nodes have no
rows but stay nodes of the projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELED = ["src_label", "src_id", "dst_label", "dst_id"]


def project(parts: Sequence[tuple[DataFrame, str, str, str, str]]) -> DataFrame:
    """Undirected weighted projection of several typed edge tables.

    ``parts`` holds ``(edges, src_label, src_col, dst_label, dst_col)`` tuples.
    Returns ``(src_label, src_id, dst_label, dst_id, weight)``. Parallel edges are counted in
    one direction, partially before the shuffle, and get their other direction after it.
    """
    pairs = None
    for edges, src_label, src_col, dst_label, dst_col in parts:
        src = F.struct(F.lit(src_label).alias("label"), F.col(src_col).alias("id"))
        dst = F.struct(F.lit(dst_label).alias("label"), F.col(dst_col).alias("id"))
        ends = edges.select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b"))
        part = ends.select(*[F.col(end).alias(name) for end, name in zip(("a.label", "a.id", "b.label", "b.id"), LABELED)])
        pairs = part if pairs is None else pairs.unionByName(part)
    counted = pairs.groupBy(*LABELED).agg(F.count("*").alias("weight"))
    loop = F.col("src_label").eqNullSafe(F.col("dst_label")) & F.col("src_id").eqNullSafe(F.col("dst_id"))
    back = [F.col(c).alias(name) for c, name in zip((*LABELED[2:], *LABELED[:2]), LABELED)]
    twice = F.struct(*LABELED, (2 * F.col("weight")).alias("weight"))
    both = F.array(F.struct(*LABELED, "weight"), F.struct(*back, "weight"))
    return counted.select(F.explode(F.when(loop, F.array(twice)).otherwise(both)).alias("edge")).select("edge.*")


def project_purchase_graph(purchased: DataFrame) -> DataFrame:
    """Customer-product projection of PURCHASED edges, weight = purchase days."""
    return project([(purchased, "Customer", "customer_id", "Product", "product_id")])


def project_resale_graph(sold_to: DataFrame) -> DataFrame:
    """Customer-customer projection of SOLD_TO edges: (src_id, dst_id, weight)."""
    return project([(sold_to, "Customer", "selling_customer_id", "Customer", "buying_customer_id")]).select(
        "src_id", "dst_id", "weight"
    )


def node_degrees(nodes: DataFrame, projection: DataFrame) -> DataFrame:
    """Distinct neighbours and summed weight of every ``(label, id)`` node, 0 if isolated."""
    deg = projection.groupBy(F.col("src_label").alias("label"), F.col("src_id").alias("id")).agg(
        F.count("*").alias("degree"), F.sum("weight").alias("weighted_degree")
    )
    return nodes.select("label", "id").join(deg, ["label", "id"], "left").select(
        "label",
        "id",
        F.coalesce("degree", F.lit(0)).cast("long").alias("degree"),
        F.coalesce("weighted_degree", F.lit(0)).cast("long").alias("weighted_degree"),
    )


def labeled_nodes(df: DataFrame, label: str, id_col: str) -> DataFrame:
    """``(label, id)`` rows for one node table."""
    return df.select(F.lit(label).alias("label"), F.col(id_col).alias("id"))
