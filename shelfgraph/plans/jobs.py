"""Whole jobs: ingest, second load, round trip, market basket, batch runs.

Each job writes its tables below a fresh folder of the shared root named by
``spark.checkpoint.dir`` (see :mod:`shelfgraph.storage`) and returns a small
report DataFrame. A graph is never written over the folder it was read from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfgraph.operators import basket, profile
from shelfgraph.operators.changes import table_changes
from shelfgraph.plans import analyses, load
from shelfgraph.plans.erasure import without_customers
from shelfgraph.plans.graph import EDGE_ENDS, EDGE_TYPES, NODE_KEYS, NODE_LABELS, RetailGraph, load_graph
from shelfgraph.sources.parquet import read_tables, write_tables
from shelfgraph.storage import new_output_dir

GRAPH_TABLES = (*NODE_LABELS, "PURCHASED", "CONSUMED", "SOLD_TO", "LOCATED_AT")


class LoadVerificationError(RuntimeError):
    """A written graph table failed its post-write check."""


def _report(spark: SparkSession, counts: dict[str, int], name_col: str = "table_name") -> DataFrame:
    return spark.createDataFrame(list(counts.items()), f"{name_col} string, row_count bigint")


def graph_tables(g: RetailGraph) -> dict[str, DataFrame]:
    """The eight node and edge tables of the built graph, by label or edge type."""
    return {**g.node_tables(), **g.edge_tables()}


def _identity(name: str) -> list[str]:
    if name in NODE_KEYS:
        return [NODE_KEYS[name]]
    return {
        "PURCHASED": ["customer_id", "product_id", "purchase_date"],
        "CONSUMED": ["product_id", "transaction_id"],
        "SOLD_TO": ["selling_customer_id", "buying_customer_id", "selling_date"],
        "LOCATED_AT": ["customer_id", "location_id"],
        "BOUGHT_TOGETHER": ["product_id_1", "product_id_2", "customer_id", "purchase_date"],
    }[name]


def verify_graph(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Check written tables: unique keys, and every edge endpoint a node. Returns row counts."""
    counts = {}
    for name, df in tables.items():
        key = _identity(name)
        rows, hashes = df.agg(F.count("*"), F.count_distinct(F.xxhash64(*key))).first()
        # As many hashes as rows prove that no key repeats. With fewer, the long keys themselves are compared.
        keys = rows if hashes == rows else df.select(*key).distinct().count()
        if rows != keys:
            raise LoadVerificationError(f"{name}: {rows} rows but {keys} distinct keys")
        counts[name] = int(rows)
    for etype in ("PURCHASED", "CONSUMED", "SOLD_TO", "LOCATED_AT"):
        if etype not in tables:
            continue
        src_label, src_col, dst_label, dst_col = EDGE_ENDS[etype]
        for label, col in ((src_label, src_col), (dst_label, dst_col)):
            nodes = tables[label].select(F.col(NODE_KEYS[label]).alias(col))
            if not tables[etype].select(col).distinct().join(nodes, col, "left_anti").isEmpty():
                raise LoadVerificationError(f"{etype}: an edge has no {label} node at {col}")
    return counts


def write_graph(spark: SparkSession, tables: dict[str, DataFrame], rejects: DataFrame, out_dir: str) -> dict[str, int]:
    """Write node, edge and reject tables, read them back and verify them.

    Rows are counted while they are written; the tables read back must hold as many.
    """
    outputs = {**tables, "rejected": rejects}
    seen = {name: Observation() for name in outputs}
    rows = F.count(F.lit(1)).alias("rows")
    paths = write_tables({name: df.observe(seen[name], rows) for name, df in outputs.items()}, out_dir)
    back = read_tables(spark, paths, {name: df.schema for name, df in outputs.items()})
    counts = verify_graph({n: back[n] for n in tables})
    counts["rejected"] = back["rejected"].count()
    for name, count in counts.items():
        if count != seen[name].get["rows"]:
            raise LoadVerificationError(f"{name}: {seen[name].get['rows']} rows written, {count} read back")
    return counts


def rejected_rows(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every rejected input row with its target and reason; count the written rows."""
    rejects = load.graph_rejects(load_graph(spark, base_dir))
    paths = write_tables({"rejected": rejects}, out_dir or new_output_dir(spark, "rejects"))
    return load.rejected_counts(spark.read.parquet(paths["rejected"]))


def read_graph(spark: SparkSession, out_dir: str, names=(*GRAPH_TABLES, "rejected")) -> dict[str, DataFrame]:
    """Tables of a graph written by :func:`write_graph`."""
    return {n: spark.read.parquet(f"{out_dir}/{n}") for n in names}


def build_property_graph(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest job: validate inputs, build, quarantine, write and verify the graph.

    Inputs are conformed to their declared schemas before anything is written
    (a missing column or incompatible type fails the job). Returns
    ``(table_name, row_count)`` per written table, rejects included.
    """
    g = load_graph(spark, base_dir)
    out_dir = out_dir or new_output_dir(spark, "graph")
    counts = write_graph(spark, graph_tables(g), load.graph_rejects(g), out_dir)
    return _report(spark, counts)


def apply_batch(
    spark: SparkSession, stored_dir: str, batch: RetailGraph, source: str, out_dir: str
) -> dict[str, int]:
    """Merge a batch graph into the graph stored at ``stored_dir``; write to ``out_dir``."""
    if stored_dir.rstrip("/") == out_dir.rstrip("/"):
        raise ValueError("the merged graph must go to a new folder, not over the stored one")
    stored = read_graph(spark, stored_dir)
    merged = load.merge_batch(stored, batch)
    rejects = load.merge_rejects(stored["rejected"], batch, source, merged["Customer"])
    return write_graph(spark, merged, rejects, out_dir)


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    if [(f.name, f.dataType) for f in a.schema] != [(f.name, f.dataType) for f in b.schema]:
        return False
    sides = a.withColumn("_side", F.lit(1)).union(b.withColumn("_side", F.lit(-1)))
    return sides.groupBy(*a.columns).agg(F.sum("_side").alias("_more")).filter("_more <> 0").isEmpty()


def apply_purchase_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Second-load job: merge the corrections batch into the graph built from purchases.

    The stored graph is written first; the merge goes to a new folder; applying
    the same batch to the merged graph again must change no row, which is
    checked. Returns ``(table_name, row_count)`` of the merged graph.
    """
    stored_dir = new_output_dir(spark, "graph")
    build_property_graph(spark, base_dir, stored_dir).collect()
    batch = load_graph(spark, base_dir, purchases_table="purchase_corrections")
    merged_dir = new_output_dir(spark, "graph-merged")
    counts = apply_batch(spark, stored_dir, batch, "purchase_corrections", merged_dir)
    again_dir = new_output_dir(spark, "graph-merged-again")
    apply_batch(spark, merged_dir, batch, "purchase_corrections", again_dir)
    first, second = read_graph(spark, merged_dir), read_graph(spark, again_dir)
    for name in first:
        if not _same_rows(first[name], second[name]):
            raise LoadVerificationError(f"applying the batch twice changed table {name}")
    return _report(spark, counts)


def write_changes(spark: SparkSession, before_dir: str, after_dir: str, out_dir: str) -> DataFrame:
    """Write and return the change log between two written versions of a graph.

    One row for each node or edge that was added, removed or changed: ``table_name``,
    ``key``, ``change`` and ``changed_columns``.
    """
    before, after = (read_graph(spark, d, GRAPH_TABLES) for d in (before_dir, after_dir))
    log = None
    for name in GRAPH_TABLES:
        part = table_changes(before[name], after[name], _identity(name)).select(
            F.lit(name).alias("table_name"), "key", "change", "changed_columns"
        )
        log = part if log is None else log.unionByName(part)
    paths = write_tables({"changes": log}, out_dir)
    return spark.read.parquet(paths["changes"])


def erase_customers(spark: SparkSession, base_dir: str, customer_ids: Sequence[str] = ("232", "233")) -> DataFrame:
    """Erasure job: the stored graph without some customers, written to a new folder and verified.

    Returns ``(table_name, removed, row_count)`` for each node and edge table.
    """
    stored_dir, erased_dir = (new_output_dir(spark, name) for name in ("graph", "graph-erased"))
    before = dict(build_property_graph(spark, base_dir, stored_dir).collect())
    customers = spark.createDataFrame([(i,) for i in customer_ids], "customer_id string")
    left = without_customers(read_graph(spark, stored_dir), customers)
    rejects = left.pop("rejected")
    counts = write_graph(spark, left, rejects, erased_dir)
    rows = [(name, before[name] - counts[name], counts[name]) for name in GRAPH_TABLES]
    return spark.createDataFrame(rows, "table_name string, removed bigint, row_count bigint")


def graph_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change log of the second load: what the corrections batch added or changed."""
    stored_dir, merged_dir = (new_output_dir(spark, name) for name in ("graph", "graph-merged"))
    build_property_graph(spark, base_dir, stored_dir).collect()
    batch = load_graph(spark, base_dir, purchases_table="purchase_corrections")
    apply_batch(spark, stored_dir, batch, "purchase_corrections", merged_dir)
    return write_changes(spark, stored_dir, merged_dir, new_output_dir(spark, "graph-changes"))


def graph_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every node and edge table to Parquet, read back with the written schema, compare.

    Returns ``(table_name, row_count, identical)``; identical means equal as a
    multiset of rows with the same column names and types.
    """
    g = load_graph(spark, base_dir)
    tables = {name: df.persist() for name, df in graph_tables(g).items()}
    out_dir = new_output_dir(spark, "roundtrip")
    paths = write_tables(tables, out_dir)
    back = read_tables(spark, paths, {n: df.schema for n, df in tables.items()})
    rows = []
    for name, df in tables.items():
        rows.append((name, back[name].count(), _same_rows(df, back[name])))
        df.unpersist()
    return spark.createDataFrame(rows, "table_name string, row_count bigint, identical boolean")


# ---------------------------------------------------------------- market basket


def _write_purchase_graph(g: RetailGraph, graph_dir: str) -> None:
    """Write customers, products and purchases, the part of the graph that baskets touch."""
    tables = {"Customer": g.customers, "Product": g.products, "PURCHASED": g.purchased}
    write_tables(tables, graph_dir)


def add_bought_together(spark: SparkSession, g: RetailGraph, graph_dir: str) -> DataFrame:
    """Add the BOUGHT_TOGETHER edges to the graph written at ``graph_dir``; return them read back.

    Both ends of every edge must be products of that graph, and a graph that has
    such edges already is left as it is and fails the job.
    """
    paths = write_tables({"BOUGHT_TOGETHER": g.bought_together}, graph_dir)
    edges = spark.read.parquet(paths["BOUGHT_TOGETHER"])
    products = spark.read.parquet(f"{graph_dir}/Product")
    for end in ("product_id_1", "product_id_2"):
        if not edges.join(products, edges[end] == products["product_id"], "left_anti").isEmpty():
            raise LoadVerificationError(f"BOUGHT_TOGETHER: an edge has no Product node at {end}")
    return edges


def bought_together_edges(spark: SparkSession, base_dir: str, graph_dir: str | None = None) -> DataFrame:
    """Add the BOUGHT_TOGETHER edges to a written graph, by default one written first."""
    g = load_graph(spark, base_dir)
    if graph_dir is None:
        graph_dir = new_output_dir(spark, "graph")
        _write_purchase_graph(g, graph_dir)
    return add_bought_together(spark, g, graph_dir)


def market_basket_run(spark: SparkSession, base_dir: str, graph_dir: str | None = None) -> DataFrame:
    """Market-basket job: pair, count, top five, write occurrences and edges, report.

    Writes the top pairs, their occurrences and the BOUGHT_TOGETHER edges beside the
    other tables of the graph at ``graph_dir`` (by default one written first), checks
    them, and returns the same-category pairs among the written edges.
    """
    g = load_graph(spark, base_dir)
    if graph_dir is None:
        graph_dir = new_output_dir(spark, "graph")
        _write_purchase_graph(g, graph_dir)
    top = g.top_pairs
    paths = write_tables(
        {"top_pairs": top, "top_pair_details": basket.top_pair_details(g.basket_items, top)}, graph_dir
    )
    edges = add_bought_together(spark, g, graph_dir)
    written_top = spark.read.parquet(paths["top_pairs"])
    details = spark.read.parquet(paths["top_pair_details"])
    expected = details.groupBy("product_id_1", "product_id_2").agg(F.count("*").alias("count"))
    if not _same_rows(expected.select("product_id_1", "product_id_2", "count"), written_top):
        raise LoadVerificationError("top pair occurrences do not add up to the top pair counts")
    return basket.same_category_pairs(edges, spark.read.parquet(f"{graph_dir}/Product"))


# ---------------------------------------------------------------- batch runs


STORED_OUTPUTS = {
    "customer_nodes": "Customer",
    "product_nodes": "Product",
    "transaction_nodes": "Transaction",
    "location_nodes": "Location",
    "purchased_edges": "PURCHASED",
    "consumed_edges": "CONSUMED",
    "sold_to_edges": "SOLD_TO",
    "located_at_edges": "LOCATED_AT",
}

ANALYSES = {
    "shortest_path": analyses.shortest_path,
    "pagerank": analyses.pagerank_top_products,
    "louvain": analyses.louvain,
    "node_similarity": analyses.node_similarity,
    "adamic_adar": analyses.adamic_adar,
    "nearest_customers": analyses.nearest_customers,
}


def stored_graph(spark: SparkSession, graph_dir: str, base_dir: str) -> RetailGraph:
    """A :class:`RetailGraph` whose node and edge tables come from a written graph."""
    return load_graph(spark, base_dir).with_tables(read_graph(spark, graph_dir, GRAPH_TABLES))


def _write_analyses(g: RetailGraph, out_dir: str) -> dict[str, DataFrame]:
    """Run the analyses one after another and write each; any failure fails the job."""
    spark = g.purchases.sparkSession
    written = {}
    for name, analyse in ANALYSES.items():
        paths = write_tables({name: analyse(g)}, out_dir)
        written[name] = spark.read.parquet(paths[name])
    return written


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole batch run: build, analyse, profile; write every output; count rows.

    The graph is derived from the purchases once. Everything after it reads the written
    nodes, edges and top pairs. Returns ``(output, row_count)`` of the written tables.
    """
    graph_dir, out_dir = new_output_dir(spark, "graph"), new_output_dir(spark, "run")
    stored = dict(build_property_graph(spark, base_dir, graph_dir).collect())
    g = stored_graph(spark, graph_dir, base_dir)
    paths = write_tables({"top_pairs": g.top_pairs}, out_dir)
    top = spark.read.parquet(paths["top_pairs"])
    bought_together = add_bought_together(spark, g.with_tables({"top_pairs": top}), graph_dir)
    g.with_tables({"BOUGHT_TOGETHER": bought_together})
    edges = g.edge_tables(with_bought_together=True)
    reports = {
        "rejected_rows": load.rejected_counts(read_graph(spark, graph_dir, ["rejected"])["rejected"]),
        "edge_counts": profile.edge_counts(spark, edges, EDGE_TYPES),
        "same_category_pairs": basket.same_category_pairs(bought_together, g.products),
        "schema_graph": profile.schema_graph(edges, EDGE_ENDS),
        "node_properties": profile.node_properties(g.node_tables()),
    }
    paths = write_tables(reports, out_dir)
    written = {
        "bought_together_edges": bought_together,
        "top_pairs": top,
        **{name: spark.read.parquet(path) for name, path in paths.items()},
        **_write_analyses(g, out_dir),
    }
    counts = {name: stored[table] for name, table in STORED_OUTPUTS.items()}
    return _report(spark, counts | {name: df.count() for name, df in written.items()}, "output")


def analytics_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The analytics job over the stored graph, one report row per analysis.

    Builds and writes the graph, then runs shortest path, PageRank, Louvain,
    node similarity, link prediction and nearest customers on the written
    tables. Returns ``(analysis, row_count, headline)``, where the headline
    is the first result row as text. Any failing analysis fails the job.
    """
    graph_dir = new_output_dir(spark, "graph")
    build_property_graph(spark, base_dir, graph_dir).collect()
    g = stored_graph(spark, graph_dir, base_dir)
    rows = []
    for name, written in _write_analyses(g, new_output_dir(spark, "analytics")).items():
        first = written.first()
        rows.append((name, written.count(), None if first is None else str(first.asDict())))
    return spark.createDataFrame(
        rows,
        T.StructType(
            [
                T.StructField("analysis", T.StringType()),
                T.StructField("row_count", T.LongType()),
                T.StructField("headline", T.StringType()),
            ]
        ),
    )
