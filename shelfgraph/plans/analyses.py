"""Graph analyses of the retail graph, shaped as report tables.

The customer-product purchase projection feeds PageRank, similarity and link
prediction; the customer-customer resale projection feeds community detection;
the whole typed graph feeds path search; customer locations feed the proximity
search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfgraph.operators import louvain as lv
from shelfgraph.operators import nearest as geo_nearest
from shelfgraph.operators import pagerank as pr
from shelfgraph.operators import paths
from shelfgraph.operators import shared_neighbours as sn
from shelfgraph.operators import similarity as sim
from shelfgraph.operators.components import connected_components
from shelfgraph.plans import retail
from shelfgraph.plans.graph import EDGE_ENDS, NODE_KEYS, RetailGraph
from shelfgraph.storage import cut_lineage

# ---------------------------------------------------------------- PageRank


def pagerank_scores(g: RetailGraph, iterations: int = 20, damping: float = 0.85) -> DataFrame:
    """Weighted PageRank of every customer and product node, rounded to 6 places."""
    scores = pr.pagerank(g.purchase_nodes, g.purchase_projection, damping=damping, iterations=iterations)
    return scores.select("label", "id", F.round("score", 6).alias("score"))


def pagerank_fixed_point(g: RetailGraph, tolerance: float = 1e-7, damping: float = 0.85) -> DataFrame:
    """PageRank iterated to its fixed point instead of a fixed number of rounds."""
    return pr.pagerank(g.purchase_nodes, g.purchase_projection, damping=damping, tolerance=tolerance)


def pagerank_top_products(g: RetailGraph, k: int = 10) -> DataFrame:
    """The ``k`` most central products, ties by product id."""
    return (
        pagerank_scores(g)
        .filter(F.col("label") == "Product")
        .select(F.col("id").alias("product"), "score")
        .orderBy(F.desc("score"), F.asc("product"))
        .limit(k)
    )


def pagerank_top_per_category(g: RetailGraph, k: int = 10) -> DataFrame:
    """The ``k`` most central products of each non-null category."""
    scores = pagerank_scores(g).filter(F.col("label") == "Product").select(F.col("id").alias("product_id"), "score")
    ranked = scores.join(g.products.filter(F.col("category").isNotNull()).select("product_id", "category"), "product_id")
    w = Window.partitionBy("category").orderBy(F.desc("score"), F.asc("product_id"))
    return (
        ranked.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("category", "rank", "product_id", "score")
    )


def pagerank_personalized(g: RetailGraph, source: str = "232", damping: float = 0.85) -> DataFrame:
    """Every product's PageRank restarted at one customer, and whether they bought it.

    The products not bought, best score first, are recommendations. Without such a customer
    there are no rows.
    """
    scores = pr.pagerank(g.purchase_nodes, g.purchase_projection, damping=damping, restart=("Customer", source))
    bought = (
        g.purchased.filter(F.col("customer_id") == source)
        .select(F.col("product_id").alias("id"), F.lit(True).alias("purchased"))
        .distinct()
    )
    known = g.customers.filter(F.col("customer_id") == source).select(F.lit("Product").alias("label")).limit(1)
    return (
        scores.join(F.broadcast(known), "label", "left_semi")
        .join(bought, "id", "left")
        .select(F.col("id").alias("product"), "score", F.coalesce("purchased", F.lit(False)).alias("purchased"))
    )


# ---------------------------------------------------------------- similarity


def _customer_names(g: RetailGraph, label_col: str, id_col: str, out: str) -> DataFrame:
    return g.customers.select(
        F.lit("Customer").alias(label_col), F.col("customer_id").alias(id_col), F.col("customer_name").alias(out)
    )


def _neighbourhoods(g: RetailGraph, label: str | None = None) -> sn.Neighbourhoods:
    links = sim.adjacency(g.purchase_projection)
    return sn.neighbourhoods(links if label is None else links.filter(F.col("label") == label))


def node_similarity(g: RetailGraph, k: int = 10) -> DataFrame:
    """The ``k`` most similar ordered node pairs by Jaccard similarity.

    Customers are displayed by name, products by id; labels and ids identify
    the nodes. The name lookup joins only the ``k`` result rows.
    """
    top = sim.top_jaccard(sim.adjacency(g.purchase_projection), k)
    shown = top.join(_customer_names(g, "label1", "id1", "_name1"), ["label1", "id1"], "left").join(
        _customer_names(g, "label2", "id2", "_name2"), ["label2", "id2"], "left"
    )
    return shown.select(
        F.when(F.col("label1") == "Customer", F.col("_name1")).otherwise(F.col("id1")).alias("Node1"),
        F.when(F.col("label2") == "Customer", F.col("_name2")).otherwise(F.col("id2")).alias("Node2"),
        "similarity",
        "label1",
        "id1",
        "label2",
        "id2",
    )


def similar_nodes_top10(g: RetailGraph, k: int = 10, sets: sn.Neighbourhoods | None = None) -> DataFrame:
    """For every node, or every one in ``sets``, its ``k`` most similar same-label nodes."""
    return sn.top_partners(sets or _neighbourhoods(g), sn.jaccard(), k).select(
        "label1", "id1", F.col("rank").cast("int").alias("rank"), "label2", "id2", F.col("score").alias("similarity")
    )


def similar_nodes_threshold(g: RetailGraph, threshold: str = "0.2") -> DataFrame:
    """Every pair of customers and of products whose Jaccard similarity reaches ``threshold``."""
    return sn.similar_pairs(_neighbourhoods(g), threshold)


def recommend_products(g: RetailGraph, k: int = 10) -> DataFrame:
    """For each customer, the ``k`` unbought products most similar to those they have.

    A product scores the similarities that the customer's products list for it among their
    own ten most similar ones. These have six decimals and are added as whole millionths, so
    equal scores are equal whatever the order of the sum.

    Products go by numbers in the order of their ids. A purchase moves to its customer with the
    whole list of its product, so no row for each candidate is shuffled.
    """
    sets = _neighbourhoods(g, "Product")
    numbers = sets.nodes.select(F.col("id").alias("product_id"), "node")
    lists = (
        similar_nodes_top10(g, sets=sets)
        .join(numbers.select(F.col("product_id").alias("id2"), F.col("node").alias("other")), "id2")
        .groupBy(F.col("id1").alias("product_id"))
        .agg(F.collect_list(F.struct("other", F.round(F.col("similarity") * 1_000_000).cast("int").alias("points"))).alias("list"))
        .select("product_id", F.col("list.other").alias("others"), F.col("list.points").alias("points"))
    )
    # The product itself ends its list, without points, to mark what a customer has already.
    own = numbers.join(lists, "product_id", "left").select(
        "product_id",
        F.concat(F.coalesce("others", F.array().cast("array<int>")), F.array("node")).alias("others"),
        F.concat(F.coalesce("points", F.array().cast("array<int>")), F.array(F.lit(None).cast("int"))).alias("points"),
    )
    scored = (
        g.purchased.select("customer_id", "product_id")
        .distinct()
        .join(own, "product_id")
        .select("customer_id", "others", "points")
        .repartition("customer_id")
        .select("customer_id", F.explode(F.arrays_zip("others", "points")).alias("candidate"))
        .groupBy("customer_id", F.col("candidate.others").alias("node"))
        .agg(F.sum("candidate.points").alias("score"), F.bool_or(F.col("candidate.points").isNull()).alias("bought"))
        .filter(~F.col("bought"))
    )
    best_first = Window.partitionBy("customer_id").orderBy(F.desc("score"), "node")
    return (
        scored.withColumn("rank", F.row_number().over(best_first))
        .filter(F.col("rank") <= k)
        .join(numbers, "node")
        .select("customer_id", "rank", "product_id", (F.col("score") / 1_000_000).alias("score"))
    )


def resale_link_backtest(g: RetailGraph, cut_off: str = "2024-07-01", k: int = 10) -> DataFrame:
    """Predict each customer's next resale partners, and check them against later resales.

    The ``k`` predictions are the best Adamic-Adar candidates among the resales before
    ``cut_off``. ``came_true`` tells whether the two traded from that day on, in either
    direction. Self-sales don't count.
    """
    label = F.lit("Customer")
    ends = g.sold_to.filter("selling_customer_id <> buying_customer_id")
    seller, buyer = F.col("selling_customer_id"), F.col("buying_customer_id")
    both = ends.select(seller.alias("a"), buyer.alias("b"), "selling_date").unionByName(
        ends.select(buyer.alias("a"), seller.alias("b"), "selling_date")
    )
    earlier = F.col("selling_date") < F.lit(cut_off).cast("date")
    partners = cut_lineage(
        both.groupBy("a", "b").agg(F.bool_or(earlier).alias("past"), F.bool_or(~earlier).alias("later"))
    )
    past = partners.filter("past").select(
        label.alias("src_label"), F.col("a").alias("src_id"), label.alias("dst_label"), F.col("b").alias("dst_id")
    )
    candidates = sim.mirror(sim.adamic_adar_pairs(sim.adjacency(past), past), "score")
    best = sim.top_per_node(candidates, "score", k).select(
        F.col("id1").alias("a"), F.col("id2").alias("b"), F.col("rank").cast("int").alias("rank"), "score"
    )
    return best.join(partners.filter("later").select("a", "b", "later"), ["a", "b"], "left").select(
        F.col("a").alias("customer_id"),
        "rank",
        F.col("b").alias("partner_id"),
        "score",
        F.coalesce("later", F.lit(False)).alias("came_true"),
    )


def adamic_adar(g: RetailGraph, k: int = 10) -> DataFrame:
    """The ``k`` best Adamic-Adar link predictions between unlinked nodes."""
    top = sim.top_adamic_adar(sim.adjacency(g.purchase_projection), g.purchase_projection, k)
    return top.select("label1", F.col("id1").alias("Node1"), "label2", F.col("id2").alias("Node2"), "score")


def adamic_adar_per_node(g: RetailGraph, k: int = 10) -> DataFrame:
    """For every node, its ``k`` best Adamic-Adar link candidates."""
    sets = _neighbourhoods(g)
    return sn.top_partners(sets, sn.adamic_adar(sets.hub_weights), k).select(
        F.col("label1").alias("label"),
        F.col("id1").alias("id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("label2").alias("other_label"),
        F.col("id2").alias("other_id"),
        "score",
    )


# ---------------------------------------------------------------- proximity

NEIGHBOUR_RECORD = ["customer_id", "location_id", "latitude", "longitude", "distance", "reason"]


def located_customers(g: RetailGraph) -> DataFrame:
    """LOCATED_AT edges with customer names and location coordinates."""
    return retail.located_customers(g.located_at, g.customers, g.location_nodes)


def nearest_customers(g: RetailGraph, k: int = 5) -> DataFrame:
    """For each located customer and location, the ``k`` nearest other customers, one row each."""
    points = located_customers(g)
    near = geo_nearest.nearest(points, k=k)
    who = points.select("customer_id", "location_id", "customer_name", "latitude", "longitude")
    return near.join(who, ["customer_id", "location_id"]).select(
        "customer_id",
        "customer_name",
        "location_id",
        F.col("latitude").alias("c_latitude"),
        F.col("longitude").alias("c_longitude"),
        "rank",
        "neighbor_id",
        "neighbor_location_id",
        "neighbor_latitude",
        "neighbor_longitude",
        "distance",
        F.lit("proximity").alias("reason"),
    )


def nearest_customers_nested(g: RetailGraph, k: int = 5) -> DataFrame:
    """Nearest customers as one row per customer and location with an ordered list."""
    flat = nearest_customers(g, k)
    record = F.struct(
        F.col("rank").alias("_rank"),
        F.col("neighbor_id").alias("customer_id"),
        F.col("neighbor_location_id").alias("location_id"),
        F.col("neighbor_latitude").alias("latitude"),
        F.col("neighbor_longitude").alias("longitude"),
        "distance",
        "reason",
    )
    grouped = flat.groupBy("customer_id", "customer_name", "location_id", "c_latitude", "c_longitude").agg(
        F.array_sort(F.collect_list(record)).alias("_list")
    )
    return grouped.select(
        "customer_id",
        "customer_name",
        "location_id",
        "c_latitude",
        "c_longitude",
        F.transform("_list", lambda r: F.struct(*[r[c].alias(c) for c in NEIGHBOUR_RECORD])).alias(
            "nearest_customers"
        ),
    )


def leftover_offers(g: RetailGraph, day: str = "2024-12-31", k: int = 5) -> DataFrame:
    """Who could take what is left over on ``day``: the ``k`` nearest buyers of the product.

    A leftover was bought by that day, hasn't expired, isn't used up and wasn't resold.
    """
    on = F.lit(day).cast("date")
    leftovers = cut_lineage(
        g.purchases.filter((F.col("purchase_date") <= on) & (F.col("expiry_date") >= on))
        .filter((F.col("percentage_consumed") < 100) & F.col("buying_customer_id").isNull())
        .select("customer_id", F.col("product_name").alias("product_id"), "purchase_date")
        .dropna()
        .distinct()
    )
    offered = g.purchased.join(leftovers.select("product_id").distinct(), "product_id", "left_semi")
    near = geo_nearest.nearest_in_group(
        located_customers(g), leftovers, offered.select("customer_id", "product_id"), "product_id", k
    )
    return leftovers.join(near, ["customer_id", "product_id"]).select(
        "customer_id", "product_id", "purchase_date", "rank", "neighbor_id", "distance"
    )


# ---------------------------------------------------------------- paths

PATH_EDGE_TYPES = ("PURCHASED", "CONSUMED", "SOLD_TO", "LOCATED_AT")


def typed_graph(g: RetailGraph, edge_types=PATH_EDGE_TYPES) -> tuple[DataFrame, DataFrame]:
    """``(label, id)`` of all nodes and both directions of the chosen edge types."""
    nodes = None
    for label, df in g.node_tables().items():
        part = df.select(F.lit(label).alias("label"), F.col(NODE_KEYS[label]).alias("id"))
        nodes = part if nodes is None else nodes.unionByName(part)
    tables = g.edge_tables(with_bought_together="BOUGHT_TOGETHER" in edge_types)
    edges = paths.undirected_edges([(tables[t], t, *EDGE_ENDS[t]) for t in edge_types])
    return nodes, edges


def shortest_path(g: RetailGraph, source: str = "232", target: str = "233") -> DataFrame:
    """Smallest fewest-edge path between two customers over all edge types."""
    nodes, edges = typed_graph(g)
    return paths.shortest_path(nodes, edges, ("Customer", source), ("Customer", target))


def hop_distances(g: RetailGraph, source: str = "232") -> DataFrame:
    """Hop distance from one customer to every node connected to it."""
    nodes, edges = typed_graph(g)
    return paths.hop_distances(nodes, edges, ("Customer", source))


def resale_path(g: RetailGraph, source: str = "232", target: str = "233") -> DataFrame:
    """Smallest shortest chain of resales between two customers, ignoring direction."""
    nodes, edges = typed_graph(g, ("SOLD_TO",))
    nodes = nodes.filter(F.col("label") == "Customer")
    return paths.shortest_path(nodes, edges, ("Customer", source), ("Customer", target)).select(
        "step", "id", "via_type"
    )


# ---------------------------------------------------------------- communities


def louvain(g: RetailGraph, **options) -> DataFrame:
    """Communities of all customers over the undirected resale graph."""
    label = F.lit("Customer")
    nodes = g.customers.select(label.alias("label"), F.col("customer_id").alias("id"))
    edges = g.resale_projection.withColumns({"src_label": label, "dst_label": label})
    members, q = lv.louvain(nodes, edges, **options)
    return members.select(
        F.col("id").alias("customer_id"),
        F.col("community.id").alias("community_id"),
        F.col("size").cast("long").alias("community_size"),
        F.lit(q).cast("double").alias("modularity"),
    )


def resale_components(g: RetailGraph) -> DataFrame:
    """The customers linked by any chain of resales, named by their smallest id."""
    linked = connected_components(g.sold_to, *EDGE_ENDS["SOLD_TO"][1::2])
    members = g.customers.join(linked, F.col("customer_id") == F.col("node"), "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("component_id")
    )
    sizes = members.groupBy("component_id").agg(F.count("*").alias("component_size"))
    return members.join(sizes, "component_id").select(
        "customer_id", "component_id", "component_size"
    )


def louvain_purchase_communities(g: RetailGraph, **options) -> DataFrame:
    """Communities of customers and products over the purchase graph."""
    members, q = lv.louvain(g.purchase_nodes, g.purchase_projection, **options)
    return members.select(
        "label",
        "id",
        F.col("community.label").alias("community_label"),
        F.col("community.id").alias("community_id"),
        F.lit(q).cast("double").alias("modularity"),
    )
