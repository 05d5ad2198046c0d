"""Known answers on the small hand-made data set of tests/fixture.py."""

import pytest

from shelfgraph.operators import basket
from shelfgraph.plans import analyses, load
from tests import fixture


@pytest.fixture(scope="module")
def g(spark):
    return fixture.graph(spark)


def test_node_counts(g):
    assert g.customers.count() == 7
    assert g.customers.filter("customer_id = '9'").first()["customer_name"] is None
    assert g.products.count() == 5
    assert g.transactions.count() == 12
    assert g.location_nodes.count() == 5


def test_repeated_purchase_keeps_the_larger_quantity(g):
    row = g.purchased.filter("customer_id = '1' AND product_id = 'apple'").first()
    assert row["quantity"] == 4


def test_link_join_and_rejects(g):
    from shelfgraph.plans import retail

    assert retail.customer_locations(g.links, g.locations).count() == 8
    rejected = {(r["target"], r["reason"]): r["rejected"] for r in load.rejected_counts(load.graph_rejects(g)).collect()}
    assert rejected == {("LOCATED_AT", "missing_endpoint"): 1}


def test_pair_counts(g):
    counts = {(r[0], r[1]): r[2] for r in g.pair_counts.collect()}
    assert counts == {("apple", "bread"): 3, ("apple", "milk"): 2, ("bread", "milk"): 2, ("milk", "tea"): 1}


def test_same_category_pairs(g):
    rows = [tuple(r) for r in basket.same_category_pairs(g.bought_together, g.products).collect()]
    assert rows == [("bread", "milk", "fresh", 2)]


def test_shortest_path_prefers_smaller_sequence(g):
    rows = [(r["label"], r["id"]) for r in analyses.shortest_path(g, "1", "5").orderBy("step").collect()]
    assert rows == [("Customer", "1"), ("Customer", "3"), ("Customer", "4"), ("Customer", "5")]
    assert analyses.shortest_path(g, "1", "6").count() == 0
    assert [tuple(r) for r in analyses.shortest_path(g, "2", "2").collect()] == [(0, "Customer", "2", None)]


def test_pagerank(g):
    scores = {(r["label"], r["id"]): r["score"] for r in analyses.pagerank_scores(g).collect()}
    expected = {"milk": 1.169216, "bread": 1.072326, "tea": 1.035155, "apple": 1.033171, "salt": 0.967054}
    for product, score in expected.items():
        assert scores[("Product", product)] == pytest.approx(score, abs=1e-6)
    assert scores[("Customer", "9")] == pytest.approx(0.15)


def test_louvain_finds_the_optimum(g):
    rows = analyses.louvain(g).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r["community_id"], set()).add(r["customer_id"])
    assert sorted(map(sorted, groups.values())) == [["1", "2", "3"], ["4", "5", "9"], ["6"]]
    assert rows[0]["modularity"] == pytest.approx(0.357143, abs=1e-6)


def test_nearest_customers(g):
    rows = analyses.nearest_customers(g).filter("customer_id = '1'").orderBy("rank").collect()
    got = [(r["neighbor_id"], r["neighbor_location_id"], r["distance"]) for r in rows]
    assert got == [
        ("2", "A", 0.0),
        ("3", "B", 111319.543),
        ("9", "B", 111319.543),
        ("9", "E", 111319.543),
        ("4", "C", 19981857.996),
    ]
    first = analyses.nearest_customers(g).filter("customer_id = '4' AND rank = 1").first()
    assert (first["neighbor_id"], first["distance"]) == ("5", 111319.543)


def test_hop_distances_reach_only_what_is_connected(g):
    rows = [tuple(r)[:3] for r in analyses.hop_distances(g, "6").collect()]
    found = {(r[0], r[1]): r[2] for r in rows}
    others = {k: v for k, v in found.items() if k != ("Customer", "6")}
    assert others == {("Product", "salt"): 1, ("Transaction", "6_salt_2024-01-04"): 2}


def test_resale_path_takes_the_fewest_resales(g):
    steps = sorted((r.step, r.id) for r in analyses.resale_path(g, "1", "9").collect())
    assert [i for _, i in steps] == ["1", "3", "4", "9"]
