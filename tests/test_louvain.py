"""Louvain quality against a plain sequential multi-level Louvain written for the test."""

from collections import defaultdict

import pytest
from shelfgraph.plans import analyses
from shelfgraph.plans.graph import load_graph
from tests.support import scale_dir


def _sequential_louvain(nodes, edges, levels=10, sweeps=10, tol=1e-4):
    """Reference Louvain: node-by-node moves, then contraction; returns Q."""
    member = {n: n for n in nodes}
    level_nodes, level_edges = list(nodes), list(edges)
    two_m = sum(w for _, _, w in edges)

    def q_of(assign):
        inside = sum(w for u, v, w in edges if assign[u] == assign[v])
        deg = defaultdict(float)
        for u, _, w in edges:
            deg[assign[u]] += w
        return inside / two_m - sum((x / two_m) ** 2 for x in deg.values())

    best_q = q_of(member)
    for _ in range(levels):
        adj = defaultdict(lambda: defaultdict(float))
        for u, v, w in level_edges:
            adj[u][v] += w
        k = {n: sum(adj[n].values()) for n in level_nodes}
        comm = {n: n for n in level_nodes}
        tot = defaultdict(float)
        for n in level_nodes:
            tot[n] += k[n]
        for _ in range(sweeps):
            moved = False
            for v in level_nodes:
                a = comm[v]
                tot[a] -= k[v]
                links = defaultdict(float)
                for u, w in adj[v].items():
                    if u != v:
                        links[comm[u]] += w
                best, gain = a, two_m * links.get(a, 0.0) - k[v] * tot[a]
                for c, kc in sorted(links.items()):
                    g = two_m * kc - k[v] * tot[c]
                    if g > gain + 1e-9:
                        best, gain = c, g
                comm[v] = best
                tot[best] += k[v]
                moved |= best != a
            if not moved:
                break
        new_member = {n: comm[member[n]] for n in nodes}
        q = q_of(new_member)
        if q - best_q < tol:
            break
        member, best_q = new_member, q
        agg = defaultdict(float)
        for u, v, w in level_edges:
            agg[(comm[u], comm[v])] += w
        level_edges = [(u, v, w) for (u, v), w in agg.items()]
        level_nodes = sorted(set(comm.values()))
    return best_q


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_purchase_communities_reach_louvain_quality(spark, scale):
    g = load_graph(spark, scale_dir(scale))
    nodes = [tuple(r) for r in g.purchase_nodes.select("label", "id").collect()]
    ends = g.purchase_projection.select("src_label", "src_id", "dst_label", "dst_id", "weight").collect()
    reference = _sequential_louvain(nodes, [((r[0], r[1]), (r[2], r[3]), r[4]) for r in ends])
    rows = analyses.louvain_purchase_communities(g).collect()
    assert sorted((r["label"], r["id"]) for r in rows) == sorted(nodes)
    assert rows[0]["modularity"] >= reference - 0.02
