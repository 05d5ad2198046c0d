"""Removing customers, and everything recorded about them, from graph tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph.functions.keys import transaction_key


def without_customers(tables: dict[str, DataFrame], customers: DataFrame) -> dict[str, DataFrame]:
    """Graph tables and rejected rows without the given ``customer_id`` values.

    Gone are the customers' nodes, every edge at either end of which they stand, the
    transactions of their purchases with the edges to them, and rejected rows that hold their
    id. Products, places and other customers stay, even if no edge is left at them. Ids are
    compared exactly; unknown ones remove nothing. A transaction id that two customers share
    goes with either of them.
    """
    ids = customers.select("customer_id").distinct()
    theirs = tables["PURCHASED"].join(ids, "customer_id", "left_semi")
    transactions = theirs.select(transaction_key(product="product_id").alias("transaction_id")).distinct()
    kept = dict(tables)
    for table, column, gone in [
        ("Customer", "customer_id", ids),
        ("PURCHASED", "customer_id", ids),
        ("LOCATED_AT", "customer_id", ids),
        ("SOLD_TO", "selling_customer_id", ids),
        ("SOLD_TO", "buying_customer_id", ids),
        ("Transaction", "transaction_id", transactions),
        ("CONSUMED", "transaction_id", transactions),
    ]:
        columns = kept[table].columns
        kept[table] = kept[table].join(gone.toDF(column), column, "left_anti").select(columns)
    named = F.get_json_object("row", "$.customer_id")
    rejected = tables["rejected"].withColumn("customer_id", named)
    kept["rejected"] = rejected.join(ids, "customer_id", "left_anti").drop("customer_id")
    return kept
