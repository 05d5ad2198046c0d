"""Loading the graph: quarantine of bad rows and keyed merges of later batches.

A rejected row is kept with its target table, the reason and the row itself
as JSON, so a load never silently loses input and nothing aborts on a bad key:

* ``null_key``: the row lacks its key or a part of its edge identity;
* ``missing_endpoint``: a LOCATED_AT link whose customer is not a customer node.

Links to unknown locations vanish in the location join, and resale rows
without seller, buyer or date are not resales; neither is a reject.

A later batch (such as a corrections delivery) is merged per key with
:func:`merge_batch`: a key present in the batch takes its whole row from the
batch winner, nulls included; other keys keep the stored row. The merge is
idempotent: merging the same batch again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph.operators.upsert import keep_winner, null_key, upsert
from shelfgraph.plans import retail
from shelfgraph.plans.graph import RetailGraph

REJECT_COLUMNS = ["source", "target", "reason", "row"]


def _rejects(df: DataFrame, source: str, target: str, reason: str, cond) -> DataFrame:
    return df.filter(cond).select(
        F.lit(source).alias("source"),
        F.lit(target).alias("target"),
        F.lit(reason).alias("reason"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"),
    )


def fact_rejects(purchases: DataFrame, locations: DataFrame | None, source: str) -> DataFrame:
    """Rejected rows of the purchase facts (and of the gazetteer, when given)."""
    parts = [
        _rejects(retail.extract_customers(purchases), source, "Customer", "null_key", null_key(["customer_id"])),
        _rejects(retail.extract_products(purchases), source, "Product", "null_key", null_key(["product_id"])),
        _rejects(retail.extract_transactions(purchases), source, "Transaction", "null_key", null_key(["transaction_id"])),
        _rejects(
            retail.extract_purchases(purchases), source, "PURCHASED", "null_key",
            null_key(["customer_id", "product_id", "purchase_date"]),
        ),
        _rejects(
            retail.extract_consumption(purchases), source, "CONSUMED", "null_key", null_key(["product_id", "transaction_id"])
        ),
    ]
    if locations is not None:
        parts.append(location_rejects(locations))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def location_rejects(locations: DataFrame) -> DataFrame:
    """Gazetteer rows without a location id."""
    return _rejects(locations, "locations", "Location", "null_key", null_key(["location_id"]))


def link_rejects(links: DataFrame, locations: DataFrame, customers: DataFrame) -> DataFrame:
    """Rejected LOCATED_AT rows: null ids, or a customer that is not a customer node."""
    joined = retail.customer_locations(links, locations)
    bad_key = _rejects(joined, "customer_locations", "LOCATED_AT", "null_key", null_key(["customer_id", "location_id"]))
    complete = joined.filter(~null_key(["customer_id", "location_id"]))
    missing = complete.join(customers.select("customer_id"), "customer_id", "left_anti")
    orphan = _rejects(missing.select(*joined.columns), "customer_locations", "LOCATED_AT", "missing_endpoint", F.lit(True))
    return bad_key.unionByName(orphan)


def graph_rejects(g: RetailGraph, source: str = "purchases") -> DataFrame:
    """Every rejected input row of a graph built from one purchases table."""
    return fact_rejects(g.purchases, g.locations, source).unionByName(link_rejects(g.links, g.locations, g.customers))


def rejected_counts(rejects: DataFrame) -> DataFrame:
    """``(target, reason, rejected)`` for every target and reason with rejects."""
    return rejects.groupBy("target", "reason").agg(F.count("*").alias("rejected"))


# ---------------------------------------------------------------- merging a batch


def _customer_rank(named_rank: int):
    # A row with a name or e-mail outranks a property-less buyer row.
    return F.when(F.col("customer_name").isNotNull() | F.col("email_id").isNotNull(), F.lit(named_rank)).otherwise(
        F.lit(1)
    )


def merge_customers(stored: DataFrame, batch_purchases: DataFrame) -> DataFrame:
    """Customer nodes after a batch.

    A customer row of the batch wins whole, nulls included; a stored customer
    row beats a batch id known only as a resale buyer; buyer-only ids new to
    the graph enter without properties.
    """
    named = retail.named_customers(batch_purchases)
    buyers = retail.buyer_only_customers(batch_purchases, named)
    cols = retail.CUSTOMER_COLUMNS
    ranked = (
        stored.select(*cols, _customer_rank(2).alias("_rank"))
        .unionByName(named.select(*cols, F.lit(3).alias("_rank")))
        .unionByName(buyers.select(*cols, F.lit(1).alias("_rank")))
    )
    return keep_winner(ranked, ["customer_id"], ["_rank", "customer_name", "email_id"], cols[1:])


def merge_batch(stored: dict[str, DataFrame], batch: RetailGraph) -> dict[str, DataFrame]:
    """Node and edge tables after merging the batch graph into the stored ones.

    ``stored`` maps table names (labels, edge types) to stored tables; ``batch``
    is the graph of the batch alone. SOLD_TO is the union of identities and
    LOCATED_AT is recomputed against the merged customers.
    """
    merged = {
        "Customer": merge_customers(stored["Customer"], batch.purchases),
        "Product": upsert(stored["Product"], batch.products, ["product_id"], ["unit_price", "category", "avg_expiry_days"]),
        "Transaction": upsert(
            stored["Transaction"], batch.transactions, ["transaction_id"], retail.TRANSACTION_COLUMNS[1:]
        ),
        "Location": stored["Location"],
        "PURCHASED": upsert(
            stored["PURCHASED"], batch.purchased, ["customer_id", "product_id", "purchase_date"], ["quantity", "unit_price"]
        ),
        "CONSUMED": upsert(
            stored["CONSUMED"], batch.consumed, ["product_id", "transaction_id"], ["percentage_consumed"]
        ),
        "SOLD_TO": stored["SOLD_TO"].unionByName(batch.sold_to).distinct(),
    }
    merged["LOCATED_AT"] = retail.located_at_edges(batch.links, batch.locations, merged["Customer"])
    return merged


def merge_rejects(stored: DataFrame, batch: RetailGraph, source: str, customers: DataFrame) -> DataFrame:
    """Rejects after a batch: the batch's own rejects replace any earlier ones of
    the same source, and LOCATED_AT rejects follow the merged customers."""
    kept = stored.filter((F.col("source") != source) & (F.col("target") != "LOCATED_AT"))
    return (
        kept.unionByName(fact_rejects(batch.purchases, None, source))
        .unionByName(link_rejects(batch.links, batch.locations, customers))
    )
