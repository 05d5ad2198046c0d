import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfgraph.llm import vector_blocks
from shelfgraph.llm.bit_sliced_search import SlicedBlock, top_by_inner_product
from shelfgraph.llm.hard_negatives import ThresholdIndex, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, rank string"


def rows_with_ties(n, dims=6):
    """Made-up vectors on a coarse grid, so that many scores are equal."""
    rng = random.Random(n)
    grid = [-0.5, -0.25, 0.0, 0.25, 0.5]
    return [(i, rng.choices(grid, k=dims), rng.randrange(3), "x", "y") for i in range(n)]


ODD_ROWS = [
    (9001, None, 1, "x", "y"),
    (9002, [0.5, None, 0.5, 0.5, 0.5, 0.5], 1, "x", "y"),
    (9003, [float("nan")] * 6, 1, "x", "y"),
    (9004, [float("inf")] * 6, 1, "x", "y"),
    (None, [0.5] * 6, 1, "x", "y"),
    (9006, [0.5, 0.5], 1, "x", "y"),
]


def whole(rows, scale):
    """Vectors that take part, padded to six components, by id."""
    out = {}
    for vec_id, vector, label, *_ in rows:
        if vec_id is None or vector is None or any(v is None or not np.isfinite(v) for v in vector):
            continue
        padded = [int(np.floor(scale * v)) for v in vector] + [0] * (6 - len(vector))
        out[vec_id] = (label, np.array(padded))
    return out


def ranked(query, others, n):
    scored = sorted((-int(query @ vector), vec_id) for vec_id, vector in others)
    return [(vec_id, -score) for score, vec_id in scored[:n]]


@pytest.mark.parametrize("block", [64, 8192])
def test_top_search_equals_sorting_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr("shelfgraph.llm.bit_sliced_search.ROWS_PER_BLOCK", block)
    rows = rows_with_ties(300) + ODD_ROWS
    table = spark.createDataFrame(rows + rows[:40], SCHEMA)
    found = top_by_inner_product(table, table.where("vec_id % 20 = 0"), n=7).collect()
    vectors = {i: vector for i, (_, vector) in whole(rows, 64).items()}
    expected = [
        (query, rank, vec_id, score)
        for query in vectors
        if query % 20 == 0
        for rank, (vec_id, score) in enumerate(
            ranked(vectors[query], [x for x in vectors.items() if x[0] != query], 7), 1
        )
    ]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_top_search_of_few_or_no_rows(spark):
    table = spark.createDataFrame(rows_with_ties(3), SCHEMA)
    assert top_by_inner_product(table, table).count() == 3 * 2
    assert top_by_inner_product(table.where("false"), table).count() == 0
    assert top_by_inner_product(table, table.where("false")).count() == 0


@pytest.mark.parametrize("largest", [3, 40, 5000, 10**8])
def test_bit_slices_lose_no_row(largest):
    rng = np.random.default_rng(largest)
    values = rng.integers(-largest, largest + 1, (500, 9))
    queries = rng.integers(-largest, largest + 1, (16, 9))
    masks = SlicedBlock(values).candidates(queries, 5, np.full(16, vector_blocks.LOWEST))
    scores = queries @ values.T
    for mask, score in zip(masks, scores):
        assert set(np.flatnonzero(score >= np.sort(score)[-5])) <= set(np.flatnonzero(mask))


@pytest.mark.parametrize("share", [-0.5, 0.0, 0.2, 0.6])
def test_threshold_join_equals_all_scores(share):
    rng = np.random.default_rng(5)
    values = rng.integers(-99, 100, (400, 40)) * rng.integers(0, 9, (400, 1))
    queries = rng.integers(-99, 100, (8, 40))
    scores = queries @ values.T
    least = (share * scores.max(axis=1)).astype(np.int64)
    query, row, score = ThresholdIndex(values).reaching(queries, least)
    found = set(zip(query.tolist(), row.tolist(), score.tolist()))
    expected = zip(*np.nonzero(scores >= least[:, None]))
    assert found == {(int(q), int(r), int(scores[q, r])) for q, r in expected}


@pytest.mark.parametrize("block", [64, 8192])
def test_hard_negatives_equal_the_definition(spark, monkeypatch, block):
    monkeypatch.setattr("shelfgraph.llm.hard_negatives.ROWS_PER_BLOCK", block)
    rows = rows_with_ties(300) + ODD_ROWS + [(9007, [0.5] * 6, None, "x", "y")]
    table = spark.createDataFrame(rows + rows[:40], SCHEMA)
    found = mine_hard_negatives(table, F.col("vec_id") % 30 == 0).collect()
    known = {i: x for i, x in whole(rows, 256).items() if x[0] is not None}
    expected = []
    for anchor, (label, vector) in known.items():
        if anchor % 30:
            continue
        same = [(i, v) for i, (lab, v) in known.items() if lab == label and i != anchor]
        other = [(i, v) for i, (lab, v) in known.items() if lab != label]
        for positive, best in ranked(vector, same, 5):
            fits = [
                (i, score)
                for i, score in ranked(vector, other, len(other))
                if 30 * best <= 100 * score <= 90 * best
            ]
            for rank, (negative, score) in enumerate(fits[:10], 1):
                expected.append((anchor, positive, rank, negative, best, score))
    assert expected
    assert sorted(map(tuple, found)) == sorted(expected)


def test_hard_negatives_of_an_empty_table(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(table, F.col("vec_id") % 30 == 0).count() == 0
