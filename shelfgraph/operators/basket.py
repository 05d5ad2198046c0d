"""Market-basket analysis: which products are bought together.

A basket is all lines of one customer on one day. Pairs are formed inside a
basket with the smaller product name first (binary order), and every pair of
lines counts, so ``m`` lines of one product and ``n`` of another give ``m * n``.

Lines are first collapsed to ``(basket, product) -> lines``, a map-side
combinable aggregate. The self-join then runs on distinct products per basket
and carries ``m * n`` as a number, so repeated lines never multiply join rows,
and pair counts are sums of products. Only :func:`basket_pairs`, whose output is
defined as one row per line pair, expands the products back into rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASKET = ("customer_id", "purchase_date")
ITEM = "product_name"
P1, P2 = "product_id_1", "product_id_2"


def basket_items(
    lines: DataFrame, basket: Sequence[str] = BASKET, item: str = ITEM
) -> DataFrame:
    """Distinct (basket, product) with the number of lines, keys non-null."""
    keys = [*basket, item]
    cond = F.lit(True)
    for c in keys:
        cond = cond & F.col(c).isNotNull()
    return lines.filter(cond).groupBy(*keys).agg(F.count("*").alias("lines"))


def item_pairs(items: DataFrame, basket: Sequence[str] = BASKET, item: str = ITEM) -> DataFrame:
    """One row per basket and product pair, with ``weight`` = line pairs (m * n).

    An equi-join on the basket keys with a residual ``<`` on the product name.
    """
    basket = list(basket)
    left = items.select(*basket, F.col(item).alias(P1), F.col("lines").alias("_m"))
    right = items.select(*basket, F.col(item).alias(P2), F.col("lines").alias("_n"))
    return left.join(right, basket).filter(F.col(P1) < F.col(P2)).select(
        *basket, P1, P2, (F.col("_m") * F.col("_n")).alias("weight")
    )


def basket_pairs(lines: DataFrame, basket: Sequence[str] = BASKET, item: str = ITEM) -> DataFrame:
    """One row per pair of lines in a basket: (product_id_1, product_id_2, date, customer)."""
    pairs = item_pairs(basket_items(lines, basket, item), basket, item)
    return pairs.select(P1, P2, *reversed(list(basket)), F.explode(F.sequence(F.lit(1), "weight")).alias("_k")).drop(
        "_k"
    )


def pair_counts(items: DataFrame, basket: Sequence[str] = BASKET, item: str = ITEM) -> DataFrame:
    """Line-pair frequency of every co-purchased pair: (product_id_1, product_id_2, count)."""
    return item_pairs(items, basket, item).groupBy(P1, P2).agg(F.sum("weight").alias("count"))


def pair_basket_counts(items: DataFrame, basket: Sequence[str] = BASKET, item: str = ITEM) -> DataFrame:
    """Per pair, line pairs (``lines``) and distinct baskets holding both (``baskets``)."""
    return (
        item_pairs(items, basket, item)
        .groupBy(P1, P2)
        .agg(F.sum("weight").alias("lines"), F.count("*").alias("baskets"))
    )


def pair_lift(items: DataFrame, basket: Sequence[str] = BASKET, item: str = ITEM) -> DataFrame:
    """Support, confidence in both directions and lift of every pair sharing a basket."""
    held = items.select(*basket, item).distinct()
    total = held.select(*basket).distinct().count()
    sizes = held.groupBy(item).agg(F.count("*").alias("n"))
    first = sizes.select(F.col(item).alias(P1), F.col("n").alias("n1"))
    second = sizes.select(F.col(item).alias(P2), F.col("n").alias("n2"))
    pairs = pair_basket_counts(items, basket, item).join(first, P1).join(second, P2)
    both = F.col("baskets")
    return pairs.select(
        P1,
        P2,
        "baskets",
        (both / F.lit(total)).alias("support"),
        (both / F.col("n1")).alias("confidence_1_to_2"),
        (both / F.col("n2")).alias("confidence_2_to_1"),
        (both * F.lit(float(total)) / (F.col("n1") * F.col("n2"))).alias("lift"),
    )


def top_pairs(counts: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most frequent pairs, ties by product_id_1 then product_id_2."""
    return counts.orderBy(F.desc("count"), F.asc(P1), F.asc(P2)).limit(n)


def _top_item_pairs(items: DataFrame, top: DataFrame, basket: Sequence[str], item: str) -> DataFrame:
    # ``top`` holds at most n rows (a limit), so broadcasting it is bounded.
    top = F.broadcast(top.select(P1, P2))
    products = F.broadcast(
        top.select(F.col(P1).alias(item)).unionByName(top.select(F.col(P2).alias(item))).distinct()
    )
    wanted = items.join(products, item, "left_semi")
    return item_pairs(wanted, basket, item).join(top, [P1, P2], "left_semi")


def top_pair_details(
    items: DataFrame, top: DataFrame, basket: Sequence[str] = BASKET, item: str = ITEM
) -> DataFrame:
    """Every line pair of the top pairs, repeats kept: (customer, p1, p2, date).

    Items are first cut to the few products of the top pairs, so this second
    pass over the baskets joins only those products.
    """
    pairs = _top_item_pairs(items, top, basket, item)
    return pairs.select(
        "customer_id", P1, P2, "purchase_date", F.explode(F.sequence(F.lit(1), "weight")).alias("_k")
    ).drop("_k")


def bought_together_edges(
    items: DataFrame, top: DataFrame, basket: Sequence[str] = BASKET, item: str = ITEM
) -> DataFrame:
    """BOUGHT_TOGETHER edges: one per top pair and basket, smaller name first."""
    return _top_item_pairs(items, top, basket, item).select(P1, P2, "customer_id", "purchase_date")


def same_category_pairs(edges: DataFrame, products: DataFrame, n: int | None = 5) -> DataFrame:
    """Bought-together edges whose products share a non-null category, counted by baskets.

    ``n`` keeps the top rows by count, ties by product1 then product2; ``None``
    keeps every pair.
    """
    cat = products.select("product_id", "category")
    joined = (
        edges.join(cat.withColumnRenamed("product_id", P1).withColumnRenamed("category", "_c1"), P1)
        .join(cat.withColumnRenamed("product_id", P2).withColumnRenamed("category", "_c2"), P2)
        .filter(F.col("_c1") == F.col("_c2"))
    )
    out = joined.groupBy(
        F.col(P1).alias("product1"), F.col(P2).alias("product2"), F.col("_c1").alias("category")
    ).agg(F.count("*").alias("bought_together_count"))
    if n is None:
        return out
    return out.orderBy(F.desc("bought_together_count"), "product1", "product2").limit(n)


def same_category_pairs_all(
    items: DataFrame, products: DataFrame, basket: Sequence[str] = BASKET, item: str = ITEM
) -> DataFrame:
    """Every co-purchased pair sharing a non-null category, with its basket count.

    The category joins the basket key before pairing, so products of different
    categories are never paired at all.
    """
    basket = list(basket)
    cat = products.filter(F.col("category").isNotNull()).select(F.col("product_id").alias(item), "category")
    typed = items.join(cat, item)
    pairs = item_pairs(typed.withColumn("_basket", F.struct(*basket)), ["_basket", "category"], item)
    return pairs.groupBy(
        F.col(P1).alias("product1"), F.col(P2).alias("product2"), "category"
    ).agg(F.count("*").alias("bought_together_count"))
