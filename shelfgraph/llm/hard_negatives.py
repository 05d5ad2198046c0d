"""Hard-negative mining by threshold joins with norm bounds.

For every anchor and each of its positives, the rows with another label that score best
below a share of the positive's score are its hard negatives. Both searches, for positives
and for negatives, are windows over scores: so many best rows between two bounds.

A window starts with a high threshold and joins the rows that reach it. Dimensions are
indexed in groups. The first groups of a row are left out of the index as long as their norm
is too small for any query to reach its threshold through them alone. Partial scores add up
from the last group to the first, and a pair is dropped once the norms of what remains can't
lift it to the threshold. Windows that stay unfilled get a lower threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph.llm.vector_blocks import (
    HIGHEST,
    LOWEST,
    ROWS_PER_BLOCK,
    best_of_all_rows,
    matrix,
    pack,
    search_blocks,
    whole_vectors,
)
from shelfgraph.storage import cut_lineage

#: Dimensions that are indexed together.
GROUP = 16
#: First threshold as a share of the highest possible score, the factor that lowers it, and
#: the share from which on all rows are taken.
FIRST, LOWER, LAST = 0.7, 0.5, 0.05
#: Windows searched at a time; their partial scores should stay in the CPU's cache.
WINDOWS_AT_ONCE = 32
#: From this share of pairs on, scores are computed for all of them at once.
DENSE = 1 / 16
#: Whole numbers up to here are exact as doubles.
EXACT = 2**53
#: Partial scores are single floats; this share of the norms covers their rounding.
ROUNDING = 1e-5


def head_norms(values: np.ndarray) -> np.ndarray:
    """Norms of each row's first 0, 1, 2 ... groups of dimensions, rounded up."""
    squares = np.square(values.astype(np.float64))
    starts = np.arange(0, values.shape[1], GROUP)
    norms = np.zeros((len(values), len(starts) + 1))
    if len(starts):
        norms[:, 1:] = np.sqrt(np.add.reduceat(squares, starts, axis=1).cumsum(axis=1))
    return norms * (1 + 1e-9)


class ThresholdIndex:
    """A block of vectors that finds the rows scoring at least a threshold."""

    def __init__(self, values: np.ndarray):
        self.values, self.heads = values, head_norms(values).astype(np.float32)
        self.largest = int(np.abs(values).max(initial=0))
        self.short, self.doubles = values.astype(np.float32), values.astype(np.float64)

    def _scores(self, queries: np.ndarray) -> np.ndarray:
        """All scores, exact: by way of doubles only while these hold every partial sum."""
        most = self.largest * int(np.abs(queries).max(initial=0)) * max(1, queries.shape[1])
        if most < EXACT:
            return (queries.astype(np.float64) @ self.doubles.T).astype(np.int64)
        return queries @ self.values.T

    def reaching(
        self, queries: np.ndarray, least: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, row and score of all pairs that score ``least`` of the query or more."""
        heads, short = head_norms(queries), queries.astype(np.float32)
        partial = np.zeros((len(queries), len(self.values)), dtype=np.float32)
        wanted = least - ROUNDING * heads[:, -1] * self.heads[:, -1].max(initial=0)
        with np.errstate(divide="ignore", invalid="ignore"):
            needed = np.where(wanted[:, None] > 0, wanted[:, None] / heads, 0).min(axis=0)
        heads, wanted = heads.astype(np.float32), wanted.astype(np.float32)[:, None]
        alive = np.ones(partial.shape, dtype=bool)
        # How many groups of each row aren't added yet; those outside the index never are.
        rest = np.full(len(self.values), heads.shape[1] - 1)
        for group in reversed(range(heads.shape[1] - 1)):
            rows = np.flatnonzero(self.heads[:, group + 1] >= needed[group + 1])
            if not len(rows):
                break
            dims = slice(group * GROUP, (group + 1) * GROUP)
            if len(rows) < len(self.values):
                partial[:, rows] += short[:, dims] @ self.short[rows, dims].T
                rest[rows] = group
                lift = heads[:, rest] * self.heads[np.arange(len(rest)), rest]
            else:
                partial += short[:, dims] @ self.short[:, dims].T
                rest[:] = group
                lift = heads[:, group, None] * self.heads[:, group]
            lift += partial
            np.greater_equal(lift, wanted, out=alive)
            if np.count_nonzero(alive) < DENSE * alive.size:
                break
        if np.count_nonzero(alive) >= DENSE * alive.size:
            scores = self._scores(queries)
            query, row = np.nonzero(scores >= least[:, None])
            return query, row, scores[query, row]
        query, row = np.nonzero(alive)
        score = np.concatenate(
            [np.zeros(0, dtype=np.int64)]
            + [
                np.einsum("ij,ij->i", queries[query[i : i + 65536]], self.values[row[i : i + 65536]])
                for i in range(0, len(query), 65536)
            ]
        )
        good = score >= least[query]
        return query[good], row[good], score[good]


def _index(n: int, same_label: bool):
    def index(rows: pa.StructArray):
        ids, labels = rows.field("vec_id").to_numpy(), rows.field("label").to_numpy()
        values = matrix(rows.field("vector"))
        block = ThresholdIndex(values)
        norm = float(block.heads[:, -1].max(initial=0))

        def fill(windows: dict[str, np.ndarray], vectors: np.ndarray) -> tuple:
            """The ``n`` best rows of each window, as window, row and score."""
            low, high = windows["low"], windows["high"]
            reach = np.minimum(head_norms(vectors)[:, -1] * norm + 1, high)
            share, found = np.full(len(low), FIRST), []
            left = np.arange(len(low))
            while len(left):
                lowered = np.ceil(np.maximum(reach[left], 0) * share[left]).astype(np.int64)
                # A window that would end soon after this threshold is searched to its end.
                whole = (share[left] <= LAST) | (low[left] >= LOWER * lowered)
                least = np.where(whole, low[left], lowered)
                at, row, score = block.reaching(vectors[left], least)
                fits = (labels[row] == windows["label"][left][at]) == same_label
                fits &= (score <= high[left][at]) & (ids[row] != windows["anchor_id"][left][at])
                at, row, score = at[fits], row[fits], score[fits]
                count = np.bincount(at, minlength=len(left))
                done = (count >= n) | (least <= low[left])
                order = np.lexsort([ids[row], -score, at])
                at, row, score = at[order], row[order], score[order]
                place = np.arange(len(at)) - np.searchsorted(at, at)
                keep = done[at] & (place < n)
                found.append((left[at[keep]], row[keep], score[keep]))
                left = left[~done]
                share[left] *= LOWER
            return tuple(np.concatenate(x) for x in zip(*found))

        def search(windows: pa.StructArray) -> dict:
            width = values.shape[1]
            vectors = matrix(windows.field("vector"), width)[:, :width]
            columns = {
                name: windows.field(name).to_numpy()
                for name in ("anchor_id", "positive_id", "label", "low", "high")
            }
            hits = {name: [] for name in ("anchor_id", "positive_id", "vec_id", "score")}
            for at in range(0, len(vectors), WINDOWS_AT_ONCE):
                some = slice(at, at + WINDOWS_AT_ONCE)
                part = {name: column[some] for name, column in columns.items()}
                window, row, score = fill(part, vectors[some])
                hits["anchor_id"].append(part["anchor_id"][window])
                hits["positive_id"].append(part["positive_id"][window])
                hits["vec_id"].append(ids[row])
                hits["score"].append(score)
            return {name: np.concatenate(parts) for name, parts in hits.items()}

        return search

    return index


def _best_in_windows(
    blocks: DataFrame, windows: DataFrame, n: int, same_label: bool
) -> DataFrame:
    def find(rows: DataFrame, packed: DataFrame) -> DataFrame:
        schema = "anchor_id long, positive_id long, vec_id long, score long"
        return search_blocks(rows, packed, _index(n, same_label), schema)

    return best_of_all_rows(blocks, windows, ["anchor_id", "positive_id"], n, find)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    scale: int = 256,
) -> DataFrame:
    """Hard negatives of every anchor, for each of its positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; the anchors are the rows for
    which ``is_anchor``, a condition on ``vec_id``, holds. Components become
    ``floor(scale * x)`` and scores are inner products with the anchor. The positives of an
    anchor are its best other rows of the same label. The negatives for a positive are the
    best rows of other labels whose score lies between the two percentages of the positive's
    score, ends included. Ties go to the smaller id, and where there are fewer rows than
    asked for, all are taken. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, or with a null or non-finite component, take no
    part. If an id occurs more than once, its smallest label and vector count. Components
    that a vector lacks count as zero. Other columns are ignored.
    """
    rows = whole_vectors(vectors, scale).where(F.col("label").isNotNull())
    blocks = pack(rows, "vec_id", ROWS_PER_BLOCK, "rows")
    anchors = rows.where(is_anchor).groupBy(F.col("vec_id").alias("anchor_id"))
    anchors = cut_lineage(
        anchors.agg(F.min(F.struct("label", "vector")).alias("row")).select("anchor_id", "row.*")
    )
    everything = anchors.select(
        "*",
        F.lit(0).cast("long").alias("positive_id"),
        F.lit(LOWEST).alias("low"),
        F.lit(HIGHEST).alias("high"),
    )
    found = _best_in_windows(blocks, everything, positives, same_label=True)
    # A negative score has no window below it.
    pairs = found.where("score >= 0").select(
        "anchor_id",
        F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"),
        F.expr(f"({low_percent} * score + 99) div 100").alias("low"),
        F.expr(f"{high_percent} * score div 100").alias("high"),
    )
    windows = cut_lineage(pairs.join(anchors, "anchor_id"))
    hits = _best_in_windows(blocks, windows.drop("positive_score"), negatives, same_label=False)
    scores = windows.select("anchor_id", "positive_id", "positive_score")
    return hits.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id",
        "positive_id",
        F.col("rank").cast("int").alias("rank"),
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
