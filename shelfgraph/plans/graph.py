"""The retail property graph: inputs, node tables and edge tables in one holder.

Tables are lazy DataFrames built on first use and shared by every analysis
that needs them, so a job that asks for several outputs plans each table once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from shelfgraph.operators import basket, projection
from shelfgraph.plans import retail
from shelfgraph.sources.parquet import read_input

NODE_LABELS = ("Customer", "Product", "Transaction", "Location")
EDGE_TYPES = ("PURCHASED", "CONSUMED", "SOLD_TO", "LOCATED_AT", "BOUGHT_TOGETHER")

# Edge type -> (source label, source column, target label, target column).
EDGE_ENDS = {
    "PURCHASED": ("Customer", "customer_id", "Product", "product_id"),
    "CONSUMED": ("Product", "product_id", "Transaction", "transaction_id"),
    "SOLD_TO": ("Customer", "selling_customer_id", "Customer", "buying_customer_id"),
    "LOCATED_AT": ("Customer", "customer_id", "Location", "location_id"),
    "BOUGHT_TOGETHER": ("Product", "product_id_1", "Product", "product_id_2"),
}

# Node label -> key column.
NODE_KEYS = {
    "Customer": "customer_id",
    "Product": "product_id",
    "Transaction": "transaction_id",
    "Location": "location_id",
}


@dataclass
class RetailGraph:
    """Property graph derived from purchases, customer links and locations."""

    purchases: DataFrame
    links: DataFrame
    locations: DataFrame
    _cache: dict = field(default_factory=dict, repr=False)

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    # nodes
    @property
    def customers(self) -> DataFrame:
        return self._memo("Customer", lambda: retail.customer_nodes(self.purchases))

    @property
    def products(self) -> DataFrame:
        return self._memo("Product", lambda: retail.product_nodes(self.purchases))

    @property
    def transactions(self) -> DataFrame:
        return self._memo("Transaction", lambda: retail.transaction_nodes(self.purchases))

    @property
    def location_nodes(self) -> DataFrame:
        return self._memo("Location", lambda: retail.location_nodes(self.locations))

    # edges
    @property
    def purchased(self) -> DataFrame:
        return self._memo("PURCHASED", lambda: retail.purchased_edges(self.purchases))

    @property
    def consumed(self) -> DataFrame:
        return self._memo("CONSUMED", lambda: retail.consumed_edges(self.purchases))

    @property
    def sold_to(self) -> DataFrame:
        return self._memo("SOLD_TO", lambda: retail.sold_to_edges(self.purchases))

    @property
    def located_at(self) -> DataFrame:
        return self._memo(
            "LOCATED_AT", lambda: retail.located_at_edges(self.links, self.locations, self.customers)
        )

    @property
    def basket_items(self) -> DataFrame:
        return self._memo("basket_items", lambda: basket.basket_items(self.purchases))

    @property
    def pair_counts(self) -> DataFrame:
        return self._memo("pair_counts", lambda: basket.pair_counts(self.basket_items))

    @property
    def top_pairs(self) -> DataFrame:
        return self._memo("top_pairs", lambda: basket.top_pairs(self.pair_counts))

    @property
    def bought_together(self) -> DataFrame:
        return self._memo(
            "BOUGHT_TOGETHER", lambda: basket.bought_together_edges(self.basket_items, self.top_pairs)
        )

    # projections
    @property
    def purchase_projection(self) -> DataFrame:
        return self._memo("purchase_projection", lambda: projection.project_purchase_graph(self.purchased))

    @property
    def resale_projection(self) -> DataFrame:
        return self._memo("resale_projection", lambda: projection.project_resale_graph(self.sold_to))

    @property
    def purchase_nodes(self) -> DataFrame:
        """``(label, id)`` of every customer and product node."""
        return self._memo(
            "purchase_nodes",
            lambda: projection.labeled_nodes(self.customers, "Customer", "customer_id").unionByName(
                projection.labeled_nodes(self.products, "Product", "product_id")
            ),
        )

    def with_tables(self, tables: dict[str, DataFrame]) -> "RetailGraph":
        """Use already built tables (by label or edge type) instead of deriving them."""
        self._cache.update(tables)
        return self

    def node_tables(self) -> dict[str, DataFrame]:
        return {
            "Customer": self.customers,
            "Product": self.products,
            "Transaction": self.transactions,
            "Location": self.location_nodes,
        }

    def edge_tables(self, with_bought_together: bool = False) -> dict[str, DataFrame]:
        tables = {
            "PURCHASED": self.purchased,
            "CONSUMED": self.consumed,
            "SOLD_TO": self.sold_to,
            "LOCATED_AT": self.located_at,
        }
        if with_bought_together:
            tables["BOUGHT_TOGETHER"] = self.bought_together
        return tables


def load_graph(spark: SparkSession, base_dir: str, purchases_table: str = "purchases") -> RetailGraph:
    """Read the three inputs from ``base_dir`` (validated) and wrap them as a graph."""
    return RetailGraph(
        purchases=read_input(spark, base_dir, purchases_table),
        links=read_input(spark, base_dir, "customer_locations"),
        locations=read_input(spark, base_dir, "locations"),
    )
