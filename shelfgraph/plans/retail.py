"""Retail facts to property-graph tables.

Extractors reshape the purchase facts into entity and relation rows exactly as
delivered (no key merge). Node and edge builders then keep one row per key with
a deterministic winner (see :mod:`shelfgraph.operators.upsert`).

Graph schema:

* ``Customer(customer_id; customer_name, email_id)``
* ``Product(product_id; unit_price, category, avg_expiry_days)``
* ``Transaction(transaction_id; purchase_date, expected_expiry_date, expiry_date, expected_price)``
* ``Location(location_id; country_code, postal_code, place_name, latitude, longitude, accuracy)``
* ``PURCHASED`` Customer -> Product per purchase date, ``CONSUMED`` Product -> Transaction,
  ``SOLD_TO`` Customer -> Customer per selling date, ``LOCATED_AT`` Customer -> Location,
  ``BOUGHT_TOGETHER`` Product -> Product per basket (see :mod:`shelfgraph.operators.basket`).

Ids compare exactly as stored: case, spaces and Unicode are never normalised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph.functions.keys import transaction_key
from shelfgraph.operators.upsert import keep_winner

# ---------------------------------------------------------------- extractors


def extract_customers(purchases: DataFrame) -> DataFrame:
    """Distinct (customer_id, customer_name, email_id) combinations, nulls kept."""
    return purchases.select("customer_id", "customer_name", "email_id").distinct()


def extract_products(purchases: DataFrame) -> DataFrame:
    """Distinct product rows, renamed to ``product_id`` and ``category``."""
    return purchases.select(
        F.col("product_name").alias("product_id"),
        "unit_price",
        F.col("product_in_avg_expiry_file").alias("category"),
        "avg_expiry_days",
    ).distinct()


def extract_transactions(purchases: DataFrame) -> DataFrame:
    """Distinct transaction rows with the derived ``customer_product_date`` key."""
    return purchases.select(
        transaction_key().alias("transaction_id"),
        "purchase_date",
        "expected_expiry_date",
        "expiry_date",
        "expected_price",
    ).distinct()


def extract_purchases(purchases: DataFrame) -> DataFrame:
    """Every purchase line as (customer, product, date, quantity, price)."""
    return purchases.select(
        "customer_id", F.col("product_name").alias("product_id"), "purchase_date", "quantity", "unit_price"
    )


def extract_consumption(purchases: DataFrame) -> DataFrame:
    """Every purchase line as (product, transaction key, percentage consumed)."""
    return purchases.select(
        F.col("product_name").alias("product_id"), transaction_key().alias("transaction_id"), "percentage_consumed"
    )


def extract_resales(purchases: DataFrame) -> DataFrame:
    """Lines passed on to another customer: seller, buyer and date all present."""
    return purchases.filter(
        F.col("customer_id").isNotNull() & F.col("buying_customer_id").isNotNull() & F.col("selling_date").isNotNull()
    ).select(F.col("customer_id").alias("selling_customer_id"), "buying_customer_id", "selling_date")


def customer_locations(links: DataFrame, locations: DataFrame) -> DataFrame:
    """Links joined to their location records (customer_id + 13 columns), distinct.

    An inner equi-join on ``location_id``; links to unknown or null locations
    vanish. The location table is a gazetteer that does not grow with the
    facts, so the planner may broadcast it when its measured size allows.
    """
    return links.select("customer_id", "location_id").join(locations, "location_id").select(
        "customer_id", *locations.columns
    ).distinct()


# ---------------------------------------------------------------- node tables

CUSTOMER_COLUMNS = ["customer_id", "customer_name", "email_id"]
PRODUCT_COLUMNS = ["product_id", "unit_price", "category", "avg_expiry_days"]
TRANSACTION_COLUMNS = ["transaction_id", "purchase_date", "expected_expiry_date", "expiry_date", "expected_price"]
LOCATION_COLUMNS = ["location_id", "country_code", "postal_code", "place_name", "latitude", "longitude", "accuracy"]


def named_customers(purchases: DataFrame) -> DataFrame:
    """One row per non-null customer id; name and email from one winning line."""
    rows = purchases.filter(F.col("customer_id").isNotNull())
    return keep_winner(rows, ["customer_id"], ["customer_name", "email_id"], ["customer_name", "email_id"])


def buyer_only_customers(purchases: DataFrame, named: DataFrame | None = None) -> DataFrame:
    """Resale buyers that never occur as a purchasing customer, without properties."""
    if named is None:
        named = named_customers(purchases)
    buyers = extract_resales(purchases).select(F.col("buying_customer_id").alias("customer_id")).distinct()
    return buyers.join(named.select("customer_id"), "customer_id", "left_anti").select(
        "customer_id", F.lit(None).cast("string").alias("customer_name"), F.lit(None).cast("string").alias("email_id")
    )


def customer_nodes(purchases: DataFrame) -> DataFrame:
    """Customer nodes: purchasing customers plus property-less resale buyers."""
    named = named_customers(purchases)
    return named.unionByName(buyer_only_customers(purchases, named))


def product_nodes(purchases: DataFrame) -> DataFrame:
    """Product nodes: the highest price wins, then category, then expiry days."""
    rows = purchases.filter(F.col("product_name").isNotNull()).select(
        F.col("product_name").alias("product_id"),
        "unit_price",
        F.col("product_in_avg_expiry_file").alias("category"),
        "avg_expiry_days",
    )
    return keep_winner(rows, ["product_id"], ["unit_price", "category", "avg_expiry_days"])


def transaction_nodes(purchases: DataFrame) -> DataFrame:
    """Transaction nodes: one per derived key, latest dates and price winning."""
    rows = purchases.select(transaction_key().alias("transaction_id"), *TRANSACTION_COLUMNS[1:]).filter(
        F.col("transaction_id").isNotNull()
    )
    return keep_winner(rows, ["transaction_id"], TRANSACTION_COLUMNS[1:])


def location_nodes(locations: DataFrame) -> DataFrame:
    """Location nodes from the whole gazetteer, administrative columns dropped."""
    rows = locations.filter(F.col("location_id").isNotNull())
    return keep_winner(rows, ["location_id"], LOCATION_COLUMNS[1:], LOCATION_COLUMNS[1:])


# ---------------------------------------------------------------- edge tables


def purchased_edges(purchases: DataFrame) -> DataFrame:
    """PURCHASED: one per customer, product and day; the largest quantity wins.

    Repeated lines are not summed: the edge carries the winning line's values.
    """
    rows = extract_purchases(purchases).filter(
        F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & F.col("purchase_date").isNotNull()
    )
    return keep_winner(rows, ["customer_id", "product_id", "purchase_date"], ["quantity", "unit_price"])


def consumed_edges(purchases: DataFrame) -> DataFrame:
    """CONSUMED: one per product and transaction, with the greatest percentage."""
    rows = extract_consumption(purchases).filter(
        F.col("product_id").isNotNull() & F.col("transaction_id").isNotNull()
    )
    return rows.groupBy("product_id", "transaction_id").agg(F.max("percentage_consumed").alias("percentage_consumed"))


def sold_to_edges(purchases: DataFrame) -> DataFrame:
    """SOLD_TO: one per seller, buyer and selling date; self-sales are loops."""
    return extract_resales(purchases).distinct()


def located_at_edges(links: DataFrame, locations: DataFrame, customers: DataFrame) -> DataFrame:
    """LOCATED_AT: links to known locations whose customer is a customer node."""
    return (
        customer_locations(links, locations)
        .select("customer_id", "location_id")
        .distinct()
        .join(customers.select("customer_id"), "customer_id", "left_semi")
    )


def located_customers(located_at: DataFrame, customers: DataFrame, locations_nodes: DataFrame) -> DataFrame:
    """LOCATED_AT edges with the customer's name and the location's coordinates."""
    return (
        located_at.join(customers.select("customer_id", "customer_name"), "customer_id", "left")
        .join(locations_nodes.select("location_id", "latitude", "longitude"), "location_id", "left")
        .select("customer_id", "customer_name", "location_id", "latitude", "longitude")
    )


def product_price_conflicts(purchases: DataFrame) -> DataFrame:
    """Products sold at two or more distinct unit prices, with the price range."""
    prices = (
        purchases.filter(F.col("product_name").isNotNull() & F.col("unit_price").isNotNull())
        .select(F.col("product_name").alias("product_id"), "unit_price")
        .distinct()
    )
    return (
        prices.groupBy("product_id")
        .agg(
            F.count("*").alias("prices"),
            F.min("unit_price").alias("min_price"),
            F.max("unit_price").alias("max_price"),
        )
        .filter(F.col("prices") >= 2)
    )
