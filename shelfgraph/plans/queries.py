"""Named queries over a folder of input tables.

Every function takes ``(spark, base_dir)``, where ``base_dir`` holds
``purchases.parquet``, ``purchase_corrections.parquet``,
``customer_locations.parquet`` and ``locations.parquet``, and returns a lazy
DataFrame. They are thin: each names which graph table or analysis answers the
question; the work lives in :mod:`shelfgraph.plans` and
:mod:`shelfgraph.operators`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfgraph.operators import basket, projection
from shelfgraph.operators.recall import trace_recall as trace_recalled_goods
from shelfgraph.plans import analyses, jobs, load, reports, retail
from shelfgraph.plans.graph import EDGE_ENDS, EDGE_TYPES, load_graph
from shelfgraph.sources.parquet import read_input

# ---------------------------------------------------------------- scan and extract


def scan_parquet(spark: SparkSession, base_dir: str) -> DataFrame:
    """The purchases input with its declared 15-column schema, unchanged."""
    return read_input(spark, base_dir, "purchases")


def extract_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return retail.extract_customers(read_input(spark, base_dir, "purchases"))


def extract_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return retail.extract_products(read_input(spark, base_dir, "purchases"))


def extract_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return retail.extract_transactions(read_input(spark, base_dir, "purchases"))


def extract_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return retail.extract_purchases(read_input(spark, base_dir, "purchases"))


def extract_consumption(spark: SparkSession, base_dir: str) -> DataFrame:
    return retail.extract_consumption(read_input(spark, base_dir, "purchases"))


def extract_resales(spark: SparkSession, base_dir: str) -> DataFrame:
    return retail.extract_resales(read_input(spark, base_dir, "purchases"))


def customer_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return retail.customer_locations(
        read_input(spark, base_dir, "customer_locations"), read_input(spark, base_dir, "locations")
    )


def product_price_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return retail.product_price_conflicts(read_input(spark, base_dir, "purchases"))


# ---------------------------------------------------------------- nodes and edges


def customer_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return retail.customer_nodes(read_input(spark, base_dir, "purchases"))


def product_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return retail.product_nodes(read_input(spark, base_dir, "purchases"))


def transaction_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return retail.transaction_nodes(read_input(spark, base_dir, "purchases"))


def location_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return retail.location_nodes(read_input(spark, base_dir, "locations"))


def purchased_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return retail.purchased_edges(read_input(spark, base_dir, "purchases"))


def consumed_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return retail.consumed_edges(read_input(spark, base_dir, "purchases"))


def sold_to_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return retail.sold_to_edges(read_input(spark, base_dir, "purchases"))


def located_at_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_graph(spark, base_dir).located_at


def located_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.located_customers(load_graph(spark, base_dir))


def bought_together_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.bought_together_edges(spark, base_dir)


# ---------------------------------------------------------------- market basket


def basket_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return basket.basket_pairs(read_input(spark, base_dir, "purchases"))


def pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_graph(spark, base_dir).pair_counts


def pair_basket_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return basket.pair_basket_counts(load_graph(spark, base_dir).basket_items)


def basket_pair_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    return basket.pair_lift(load_graph(spark, base_dir).basket_items)


def resale_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.resale_components(load_graph(spark, base_dir))


def top_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_graph(spark, base_dir).top_pairs


def top_pair_details(spark: SparkSession, base_dir: str) -> DataFrame:
    g = load_graph(spark, base_dir)
    return basket.top_pair_details(g.basket_items, g.top_pairs)


def same_category_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    g = load_graph(spark, base_dir)
    return basket.same_category_pairs(g.bought_together, g.products)


def same_category_pairs_all(spark: SparkSession, base_dir: str) -> DataFrame:
    g = load_graph(spark, base_dir)
    return basket.same_category_pairs_all(g.basket_items, g.products)


# ---------------------------------------------------------------- projections


def project_purchase_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_graph(spark, base_dir).purchase_projection


def project_resale_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_graph(spark, base_dir).resale_projection


def node_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    g = load_graph(spark, base_dir)
    return projection.node_degrees(g.purchase_nodes, g.purchase_projection)


# ---------------------------------------------------------------- PageRank and similarity


def pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.pagerank_top_products(load_graph(spark, base_dir))


def pagerank_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.pagerank_scores(load_graph(spark, base_dir))


def pagerank_fixed_point(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.pagerank_fixed_point(load_graph(spark, base_dir))


def pagerank_top_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.pagerank_top_per_category(load_graph(spark, base_dir))


def pagerank_personalized(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.pagerank_personalized(load_graph(spark, base_dir))


def node_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.node_similarity(load_graph(spark, base_dir))


def similar_nodes_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.similar_nodes_top10(load_graph(spark, base_dir))


def similar_nodes_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.similar_nodes_threshold(load_graph(spark, base_dir))


def recommend_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.recommend_products(load_graph(spark, base_dir))


def resale_link_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.resale_link_backtest(load_graph(spark, base_dir))


def adamic_adar(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.adamic_adar(load_graph(spark, base_dir))


def adamic_adar_per_node(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.adamic_adar_per_node(load_graph(spark, base_dir))


# ---------------------------------------------------------------- proximity


def nearest_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.nearest_customers(load_graph(spark, base_dir))


def nearest_customers_nested(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.nearest_customers_nested(load_graph(spark, base_dir))


def leftover_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.leftover_offers(load_graph(spark, base_dir))


# ---------------------------------------------------------------- paths


def shortest_path(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.shortest_path(load_graph(spark, base_dir))


def hop_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.hop_distances(load_graph(spark, base_dir))


def resale_path(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.resale_path(load_graph(spark, base_dir))


# ---------------------------------------------------------------- communities


def louvain(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.louvain(load_graph(spark, base_dir))


def louvain_purchase_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.louvain_purchase_communities(load_graph(spark, base_dir))


# ---------------------------------------------------------------- shop reports


def waste_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value consumed, resold and wasted of all goods that expired before the end of 2024."""
    return reports.waste_report(read_input(spark, base_dir, "purchases"))


def product_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every price of every product with its period, corrected lines at their corrected price."""
    return reports.price_history(upsert_purchased_edges(spark, base_dir))


def trace_recall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers that goods bought in the first week of 2024 may have reached by any resales."""
    purchases = read_input(spark, base_dir, "purchases")
    return trace_recalled_goods(purchases, dt.date(2024, 1, 1), dt.date(2024, 1, 7))


# ---------------------------------------------------------------- load, profile and jobs


def rejected_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.rejected_rows(spark, base_dir)


def _corrections(spark: SparkSession, base_dir: str):
    return load_graph(spark, base_dir, purchases_table="purchase_corrections")


def upsert_customer_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    g = load_graph(spark, base_dir)
    return load.merge_customers(g.customers, _corrections(spark, base_dir).purchases)


def upsert_product_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    g, batch = load_graph(spark, base_dir), _corrections(spark, base_dir)
    return load.merge_batch({**g.node_tables(), **g.edge_tables()}, batch)["Product"]


def upsert_purchased_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    g, batch = load_graph(spark, base_dir), _corrections(spark, base_dir)
    return load.merge_batch({**g.node_tables(), **g.edge_tables()}, batch)["PURCHASED"]


def build_property_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.build_property_graph(spark, base_dir)


def apply_purchase_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.apply_purchase_corrections(spark, base_dir)


def graph_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.graph_changes(spark, base_dir)


def erase_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.erase_customers(spark, base_dir)


def graph_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.graph_roundtrip(spark, base_dir)


def market_basket_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.market_basket_run(spark, base_dir)


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.run_summary(spark, base_dir)


def analytics_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.analytics_run(spark, base_dir)
