"""Reports for the people who run the shop: what was wasted, and how prices moved."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WASTE_DAY = dt.date(2024, 12, 31)
VALUES = ["bought_value", "consumed_value", "resold_value", "wasted_value"]


def _number(name: str):
    """The column with NaN as null."""
    return F.when(~F.isnan(name), F.col(name))


def waste_report(purchases: DataFrame, day: dt.date = WASTE_DAY) -> DataFrame:
    """What became of goods that expired before ``day``, by category and purchase month.

    A line is worth its price times its quantity. The share that the buyer consumed counts
    as consumed; the rest was resold if the line names a buyer, and wasted if not. Repeated
    lines count once. Lines without a price, a positive quantity, a purchase day or a consumed
    share don't count. Goods without a category form one of their own.

    Besides ``category_month`` rows there are subtotals per ``category``, per ``month`` and in
    ``total``. They are added up from the category and month sums, not from the lines.
    """
    value = F.col("price") * F.col("quantity")
    rest = value * (1 - F.col("share"))
    resold = F.col("buying_customer_id").isNotNull()
    lines = (
        purchases.filter((F.col("expiry_date") < F.lit(day)) & (F.col("quantity") > 0))
        .distinct()
        .select(
            F.col("product_in_avg_expiry_file").alias("category"),
            F.trunc("purchase_date", "month").alias("month"),
            _number("unit_price").alias("price"),
            "quantity",
            F.greatest(F.lit(0.0), F.least(F.lit(1.0), _number("percentage_consumed") / 100)).alias("share"),
            "buying_customer_id",
            "percentage_consumed",
        )
        .filter(F.col("month").isNotNull() & F.col("price").isNotNull() & _number("percentage_consumed").isNotNull())
    )
    sums = lines.groupBy("category", "month").agg(
        F.sum(value).alias("bought_value"),
        F.sum(value * F.col("share")).alias("consumed_value"),
        F.sum(F.when(resold, rest).otherwise(0.0)).alias("resold_value"),
        F.sum(F.when(resold, 0.0).otherwise(rest)).alias("wasted_value"),
    )
    level = (
        F.when(F.grouping("category") + F.grouping("month") == 2, "total")
        .when(F.grouping("category") == 1, "month")
        .when(F.grouping("month") == 1, "category")
        .otherwise("category_month")
    )
    totals = sums.cube("category", "month").agg(
        level.alias("level"), F.count("*").alias("groups"), *[F.sum(v).alias(v) for v in VALUES]
    )
    return totals.filter("groups > 0").select("level", "category", "month", *VALUES)


def price_history(purchased: DataFrame) -> DataFrame:
    """Every price of a product with the days on which it held, from PURCHASED edges.

    The price of a day is the highest one paid on it. A price holds until the day before the
    next different price; the last one has no end. A price that returns starts a new row.

    The windows run over one row per product and day, so even a product that is on a third
    of all lines brings no more rows to a task than the calendar has days.
    """
    by_day = Window.partitionBy("product_id").orderBy("purchase_date")
    by_start = Window.partitionBy("product_id").orderBy("valid_from")
    daily = (
        purchased.filter(_number("unit_price").isNotNull())
        .groupBy("product_id", "purchase_date")
        .agg(F.max("unit_price").alias("unit_price"))
    )
    starts = (
        daily.withColumn("before", F.lag("unit_price").over(by_day))
        .filter(F.col("before").isNull() | (F.col("before") != F.col("unit_price")))
        .withColumnRenamed("purchase_date", "valid_from")
    )
    return starts.select(
        "product_id", "valid_from", F.date_sub(F.lead("valid_from").over(by_start), 1).alias("valid_to"), "unit_price"
    )
