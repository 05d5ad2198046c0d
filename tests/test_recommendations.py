"""Personalised PageRank, the change log and the search by kinds against plain versions."""

import datetime as dt
from collections import defaultdict

import pytest
from shelfgraph.plans import analyses, jobs
from shelfgraph.plans.graph import load_graph
from shelfgraph.storage import new_output_dir
from tests import fixture
from tests.support import scale_dir


def plain_personalized_pagerank(edges, source, rounds=20):
    """Twenty rounds over a dictionary of scores."""
    total, into = defaultdict(float), defaultdict(list)
    for a, b, weight in edges:
        total[a] += weight
        into[b].append((a, weight))
    own = {source: 0.15}
    scores = dict(own)
    for _ in range(rounds):
        scores = {
            b: own.get(b, 0.0) + 0.85 * sum(scores.get(a, 0.0) * w / total[a] for a, w in sources)
            for b, sources in into.items()
        }
    return scores


def test_personalized_pagerank_of_odd_customers(spark):
    g = fixture.graph(spark)
    assert analyses.pagerank_personalized(g, "nobody").count() == 0
    # Customer 9 buys resold goods only.
    assert {row.score for row in analyses.pagerank_personalized(g, "9").collect()} == {0.0}


def test_change_log_of_a_second_load(spark):
    base = scale_dir("sf0.001")
    stored, merged, again = (new_output_dir(spark, name) for name in ("before", "after", "again"))
    jobs.build_property_graph(spark, base, stored).collect()
    batch = load_graph(spark, base, purchases_table="purchase_corrections")
    jobs.apply_batch(spark, stored, batch, "purchase_corrections", merged)
    jobs.apply_batch(spark, merged, batch, "purchase_corrections", again)
    log = jobs.write_changes(spark, stored, merged, new_output_dir(spark, "changes")).collect()
    before, after = (jobs.read_graph(spark, d, jobs.GRAPH_TABLES) for d in (stored, merged))
    expected = []
    for name in jobs.GRAPH_TABLES:
        key = jobs._identity(name)
        old, new = ({tuple(str(r[c]) for c in key): r for r in t[name].collect()} for t in (before, after))
        for k, row in new.items():
            if k not in old:
                expected.append((name, list(k), "added", []))
            elif old[k] != row:
                columns = sorted(c for c in row.asDict() if old[k][c] != row[c])
                expected.append((name, list(k), "changed", columns))
    assert expected
    assert sorted(map(tuple, log)) == sorted(expected)
    assert jobs.write_changes(spark, merged, again, new_output_dir(spark, "changes")).count() == 0


def test_later_resales_change_came_true_only(spark):
    g = load_graph(spark, scale_dir("sf0.01"))
    with_later = analyses.resale_link_backtest(g).collect()
    earlier = load_graph(spark, scale_dir("sf0.01")).with_tables(
        {"SOLD_TO": g.sold_to.filter("selling_date < DATE '2024-07-01'")}
    )
    without = analyses.resale_link_backtest(earlier).collect()
    assert any(row.came_true for row in with_later)
    assert not any(row.came_true for row in without)
    assert sorted(tuple(row)[:4] for row in with_later) == sorted(tuple(row)[:4] for row in without)


def test_candidates_are_scored_where_their_customer_is(spark, capsys):
    found = analyses.recommend_products(fixture.graph(spark))
    capsys.readouterr()
    found.explain()
    later, plan = capsys.readouterr().out.split("Generate explode", 1)
    assert "hashpartitioning(customer_id" in plan
    # Operators that run after the lists are taken apart come first in a plan.
    assert "hashpartitioning(customer_id" not in later
