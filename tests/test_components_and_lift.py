from shelfgraph.operators.basket import pair_lift
from shelfgraph.operators.components import connected_components
from shelfgraph.plans import queries
from tests.support import scale_dir


def test_components_of_a_chain_a_star_and_odd_edges(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(9, i) for i in range(10, 20)]
    edges += [(50, 50), (None, 3), (3, None), (12, 9)]
    frame = spark.createDataFrame(edges, "a long, b long")
    got = {r.node: r.component for r in connected_components(frame, "a", "b").collect()}
    assert got == {i: 100 for i in range(101, 141)} | {i: 9 for i in range(10, 20)}
    assert connected_components(frame.limit(0), "a", "b").count() == 0


def test_resale_components_match_union_find(spark):
    folder = scale_dir("sf0.001")
    group = {r.customer_id: r.customer_id for r in queries.customer_nodes(spark, folder).collect()}

    def root(node):
        while group[node] != node:
            node = group[node]
        return node

    for edge in queries.sold_to_edges(spark, folder).collect():
        low, high = sorted((root(edge[0]), root(edge[1])))
        group[high] = low
    got = {r.customer_id: r for r in queries.resale_components(spark, folder).collect()}
    assert {c: r.component_id for c, r in got.items()} == {c: root(c) for c in group}
    members = [r.component_id for r in got.values()]
    assert all(r.component_size == members.count(r.component_id) for r in got.values())


def test_pair_lift_by_hand(spark):
    # made-up baskets: milk and bread together twice, milk alone once, tea alone once
    lines = [("c", 1, "milk"), ("c", 1, "bread"), ("c", 2, "milk"), ("c", 2, "bread")]
    lines += [("c", 3, "milk"), ("d", 1, "tea")]
    rows = [(*line, 1) for line in lines]
    items = spark.createDataFrame(
        rows, "customer_id string, purchase_date int, product_name string, lines long"
    )
    (row,) = pair_lift(items).collect()
    assert tuple(row) == ("bread", "milk", 2, 0.5, 1.0, 2 / 3, 2 * 4 / (2 * 3))
