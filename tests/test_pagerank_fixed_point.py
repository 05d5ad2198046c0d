"""Converged PageRank against a dense solve of the fixed-point equation."""

import numpy as np
import pytest
from shelfgraph.plans import analyses
from shelfgraph.plans.graph import load_graph
from tests.support import scale_dir


def test_fixed_point_within_a_tenth_of_a_percent(spark):
    g = load_graph(spark, scale_dir("sf0.001"))
    nodes = [(r[0], r[1]) for r in g.purchase_nodes.collect()]
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    weights = np.zeros((n, n))
    for r in g.purchase_projection.collect():
        weights[index[(r[0], r[1])], index[(r[2], r[3])]] += r[4]
    out = weights.sum(axis=1)
    share = np.divide(weights, out[:, None], out=np.zeros_like(weights), where=out[:, None] > 0)
    # r = 0.15 + 0.85 * share^T r  <=>  (I - 0.85 share^T) r = 0.15
    exact = np.linalg.solve(np.eye(n) - 0.85 * share.T, np.full(n, 0.15))
    got = {(r["label"], r["id"]): r["score"] for r in analyses.pagerank_fixed_point(g).collect()}
    assert len(got) == n
    for node, i in index.items():
        assert got[node] == pytest.approx(exact[i], rel=1e-3)
