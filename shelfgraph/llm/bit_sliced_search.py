"""Exact top-k search by inner product over bit-sliced vectors.

Each dimension of a block of rows is an attribute of a bit-sliced index: its value, cut to
64 steps, is stored as six bitmaps with one bit a row. A query's score for all rows of the
block is then a sum of multiples of attributes, which bitmap adders compute for 64 rows an
operation. The best rows are selected from the most significant slice of the sums downward.
As the steps are coarse, a sum stands for a range of scores. All rows whose range reaches
that of the last selected one are resolved by their exact inner product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph.llm.vector_blocks import (
    LOWEST,
    ROWS_PER_BLOCK,
    best_of_all_rows,
    matrix,
    pack,
    search_blocks,
    whole_vectors,
)
from shelfgraph.storage import cut_lineage

#: Slices of an attribute, and the largest multiple of it that a query can ask for.
BITS = 6
MOST = 2**BITS - 1
#: Queries whose sums are computed together; their bitmaps should stay in the CPU's cache.
QUERIES_AT_ONCE = 16


def to_slices(values: np.ndarray, bits: int) -> np.ndarray:
    """Bitmaps of the numbers in the last axis: one for each bit, lowest first."""
    padded = np.zeros((*values.shape[:-1], -(-values.shape[-1] // 64) * 64), dtype=np.uint8)
    out = []
    for bit in range(bits):
        padded[..., : values.shape[-1]] = (values >> bit) & 1
        out.append(np.packbits(padded, axis=-1, bitorder="little").view(np.uint64))
    return np.stack(out, axis=-2)


def add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sums of two bit-sliced numbers of the same width; the last carry must be zero."""
    out, carry = np.empty_like(a), np.zeros_like(a[..., 0, :])
    for bit in range(a.shape[-2]):
        x, y = a[..., bit, :], b[..., bit, :]
        either = x ^ y
        out[..., bit, :] = either ^ carry
        carry = (x & y) | (either & carry)
    return out


def nth_largest(slices: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """For each number list, the ``n``-th largest of the ``rows``, or 0 if these are fewer."""
    inside = np.broadcast_to(rows, (len(slices), rows.shape[-1]))
    need, value = np.full(len(slices), n), np.zeros(len(slices), dtype=np.int64)
    for bit in reversed(range(slices.shape[-2])):
        high = inside & slices[:, bit]
        count = np.bitwise_count(high).sum(axis=-1, dtype=np.int64)
        enough = count >= need
        inside = np.where(enough[:, None], high, inside & ~slices[:, bit])
        need = np.where(enough, need, need - count)
        value |= enough.astype(np.int64) << bit
    return value


def at_least(slices: np.ndarray, rows: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Bitmaps of the ``rows`` whose number reaches ``least``, one for each number list."""
    width = slices.shape[-2]
    equal = np.where((least < 2**width)[:, None], rows, np.uint64(0))
    least, greater = np.maximum(least, 0), np.zeros_like(equal)
    for bit in reversed(range(width)):
        wanted = ((least >> bit) & 1 == 1)[:, None]
        greater |= np.where(wanted, np.uint64(0), equal & slices[:, bit])
        equal &= np.where(wanted, slices[:, bit], ~slices[:, bit])
    return greater | equal


class SlicedBlock:
    """A bit-sliced index of one block of vectors."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.low = values.min(axis=0)
        self.step = int((values.max(axis=0) - self.low).max(initial=0)) // (MOST + 1) + 1
        units = ((values - self.low) // self.step).T
        self.top = units.max(axis=1, initial=0)
        self.rows = to_slices(np.ones(len(values), dtype=np.int64), 1)[0]
        # A negative weight counts the distance from the top instead.
        self.multiples = {}
        for sign, counted in ((1, units), (-1, self.top[:, None] - units)):
            one = to_slices(counted, 2 * BITS)
            self.multiples[sign] = [np.zeros_like(one), one]

    def _multiple(self, sign: int, times: int) -> np.ndarray:
        known = self.multiples[sign]
        while len(known) <= times:
            known.append(add(known[-1], known[1]))
        return known[times]

    def _sums(self, sign: np.ndarray, times: np.ndarray, width: int) -> np.ndarray:
        """Bit-sliced sums of each query's multiples, by carry-save addition."""
        shape = (len(times), width, self.rows.shape[-1])
        total, carry = np.zeros(shape, dtype=np.uint64), np.zeros(shape, dtype=np.uint64)
        part = np.zeros(shape, dtype=np.uint64)
        used = min(width, 2 * BITS)
        for d in range(times.shape[1]):
            for i, (s, t) in enumerate(zip(sign[:, d].tolist(), times[:, d].tolist())):
                part[i, :used] = self._multiple(s, t)[d, :used]
            either = total ^ carry
            carry &= total
            carry |= either & part
            total = either ^ part
            carry[:, 1:] = carry[:, :-1].copy()
            carry[:, 0] = 0
        return add(total, carry)

    def candidates(self, queries: np.ndarray, n: int, low: np.ndarray) -> np.ndarray:
        """For each query, which rows can be among its ``n`` best with a score from ``low``."""
        sign, size = np.where(queries < 0, -1, 1), np.abs(queries)
        coarse = int(size.max(initial=0)) // (MOST + 1) + 1
        times = size // coarse
        unit = self.step * coarse
        width = max(1, int((times * self.top).sum(axis=1).max(initial=0)).bit_length())
        base = (queries * np.where(queries < 0, self.low + self.step * self.top, self.low)).sum(1)
        under = (self.step - 1) * np.where(queries < 0, size, 0).sum(axis=1)
        over = (self.step - 1) * np.where(queries > 0, size, 0).sum(axis=1)
        over += self.step * (size % coarse * self.top).sum(axis=1)
        sums = self._sums(sign, times, width)
        last = base + unit * nth_largest(sums, self.rows, n) - under
        enough = len(self.values) >= n
        least = np.maximum(last, low) if enough else low
        reached = at_least(sums, self.rows, -((base + over - least) // unit))
        return np.unpackbits(reached.view(np.uint8), axis=-1, bitorder="little").view(bool)


def _index(n: int):
    def index(rows: pa.StructArray):
        ids = rows.field("vec_id").to_numpy()
        values = matrix(rows.field("vector"))
        block = SlicedBlock(values)

        def search(queries: pa.StructArray) -> dict:
            query_ids = queries.field("query_id").to_numpy()
            width = values.shape[1]
            vectors = matrix(queries.field("vector"), width)[:, :width]
            low = queries.field("low").to_numpy()
            hits = {"query_id": [], "vec_id": [], "score": []}
            for at in range(0, len(query_ids), QUERIES_AT_ONCE):
                some = slice(at, at + QUERIES_AT_ONCE)
                # One more than asked for, as the query itself may be among them.
                found = block.candidates(vectors[some], n + 1, low[some])
                for query, vector, mask in zip(query_ids[some], vectors[some], found):
                    row = np.flatnonzero(mask)
                    row = row[ids[row] != query]
                    score = values[row] @ vector
                    order = np.lexsort([ids[row], -score])[:n]
                    hits["query_id"].append(np.full(len(order), query))
                    hits["vec_id"].append(ids[row[order]])
                    hits["score"].append(score[order])
            return {name: np.concatenate(parts) for name, parts in hits.items()}

        return search

    return index


def top_by_inner_product(
    vectors: DataFrame, queries: DataFrame, n: int = 20, scale: int = 64
) -> DataFrame:
    """The ``n`` rows of ``vectors`` with the largest inner product for each of ``queries``.

    Both have ``vec_id`` and ``embedding``; each component becomes ``floor(scale * x)``, so
    scores are whole numbers. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``;
    ties go to the smaller id. A row is no hit of the query with its own id.

    Rows with a null id or vector, or with a null or non-finite component, take no part. If
    an id occurs more than once, its smallest vector counts. Components that a vector lacks
    count as zero. Other columns are ignored, and without rows or queries there are no hits.
    """
    blocks = pack(
        whole_vectors(vectors, scale).drop("label"), "vec_id", ROWS_PER_BLOCK, "rows"
    )
    asked = whole_vectors(queries, scale).groupBy(F.col("vec_id").alias("query_id"))
    asked = cut_lineage(asked.agg(F.min("vector").alias("vector"), F.lit(LOWEST).alias("low")))

    def find(rows: DataFrame, packed: DataFrame) -> DataFrame:
        return search_blocks(rows, packed, _index(n), "query_id long, vec_id long, score long")

    return best_of_all_rows(blocks, asked, ["query_id"], n, find).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"
    )
