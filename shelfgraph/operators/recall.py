"""Product recall: which customers may hold goods that were bought on certain days.

Goods move on by resale, and a resale can only pass on what its seller had by then. The
search keeps, for each product and customer, the earliest day on which recalled goods may
have arrived. In each round, customers whose day became earlier pass the goods on through
their later resales. Customers whose day didn't change have passed them on before.

The state is keyed by product and customer, so a staple is spread over its customers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph.storage import cut_lineage

HOLDER = ["product_id", "customer_id"]


def trace_recall(purchases: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Customers that goods bought from ``first_day`` to ``last_day`` may have reached.

    Returns ``(product_id, customer_id, exposed_from, resales)``: the earliest day of arrival
    over all chains of resales, and the fewest resales in any chain, which may be another one.
    Units can't be told apart, so any resale of the product by an exposed customer counts,
    whenever the sold line was bought. Lines without a product, customer or day match nothing.
    """
    lines = purchases.withColumnRenamed("product_name", "product_id")
    exposed = cut_lineage(
        lines.filter(F.col("purchase_date").between(F.lit(first_day), F.lit(last_day)))
        .dropna(subset=HOLDER)
        .groupBy(*HOLDER)
        .agg(F.min("purchase_date").alias("exposed_from"))
        .select(*HOLDER, "exposed_from", F.lit(0).alias("resales"), F.lit(True).alias("earlier"))
    )
    resales = cut_lineage(
        lines.filter((F.col("selling_date") >= F.lit(first_day)) & (F.col("customer_id") != F.col("buying_customer_id")))
        .select(*HOLDER, "buying_customer_id", "selling_date")
        .distinct()
        .join(exposed.select("product_id").distinct(), "product_id", "left_semi")
    )
    steps = 0
    while not exposed.filter("earlier").isEmpty():
        steps += 1
        passed_on = (
            exposed.filter("earlier")
            .join(resales, HOLDER)
            .filter("selling_date >= exposed_from")
            .groupBy("product_id", F.col("buying_customer_id").alias("customer_id"))
            .agg(F.min("selling_date").alias("exposed_from"))
            .select(*HOLDER, "exposed_from", F.lit(steps).alias("resales"), F.lit(None).cast("date").alias("known"))
        )
        exposed = cut_lineage(
            exposed.select(*HOLDER, "exposed_from", "resales", F.col("exposed_from").alias("known"))
            .unionByName(passed_on)
            .groupBy(*HOLDER)
            .agg(F.min("exposed_from").alias("exposed_from"), F.min("resales").alias("resales"), F.min("known").alias("known"))
            .select(
                *HOLDER, "exposed_from", "resales",
                (F.col("known").isNull() | (F.col("exposed_from") < F.col("known"))).alias("earlier"),
            )
        )
    return exposed.drop("earlier")
