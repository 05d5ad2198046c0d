"""Vectors of whole numbers in blocks, so that searches compare block with block.

A search of all rows has to compare every query with every row. Both sides are packed into
blocks of bounded size first; a task then gets one block of each and works on whole arrays.
Nothing passes through the driver, and a lost block is packed again from its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfgraph.storage import cut_lineage

ROWS_PER_BLOCK, QUERIES_PER_BLOCK = 8192, 1024
#: One of so many row blocks is searched first, to learn scores that a hit must reach.
PROBE = 16
#: Bounds of a search without bounds.
LOWEST, HIGHEST = -(2**62), 2**62


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and the whole-number ``vector`` ``floor(scale * x)`` of each row.

    Rows with a null id, a null vector, or a null or non-finite component are left out. The
    label is null if the rows have none. Scores must fit 64 bits.
    """
    label = F.col("label").cast("long") if "label" in rows.columns else F.lit(None).cast("long")
    x = F.col("embedding").cast("array<double>")
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & x.isNotNull() & ~odd)
    vector = F.transform(x, lambda v: F.floor(v * scale).cast("long"))
    return usable.select("vec_id", label.alias("label"), vector.alias("vector"))


def pack(rows: DataFrame, by: str, size: int, name: str) -> DataFrame:
    """Blocks of about ``size`` rows: ``<name>_block`` and the array ``<name>``, written out.

    Rows with the same ``by`` share a block, and the array is sorted by all columns.
    """
    n = max(1, -(-rows.count() // size))
    block = F.pmod(F.xxhash64(by), F.lit(n)).alias(f"{name}_block")
    packed = (
        rows.select(block, F.struct(by, *(c for c in rows.columns if c != by)).alias("row"))
        .repartition(4 * n, f"{name}_block")
        .groupBy(f"{name}_block")
        .agg(F.array_sort(F.collect_list("row")).alias(name))
    )
    return cut_lineage(packed)


def matrix(vectors: pa.ListArray, width: int = 0) -> np.ndarray:
    """One row for each vector, filled up with zeros to the longest or to ``width``."""
    lengths = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy()
    width = max(width, lengths.max(initial=0))
    if (lengths == width).all():
        return flat.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width), dtype=flat.dtype)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def first_of_each(rows: pa.StructArray, key: str) -> pa.StructArray:
    """The first of the rows with equal ``key``, which must stand together."""
    ids = rows.field(key).to_numpy()
    new = np.ones(len(ids), dtype=bool)
    new[1:] = ids[1:] != ids[:-1]
    return rows if new.all() else rows.filter(pa.array(new))


def search_blocks(
    rows: DataFrame,
    queries: DataFrame,
    index: Callable[[pa.StructArray], Callable[[pa.StructArray], dict]],
    schema: str,
) -> DataFrame:
    """Search every packed block of ``rows`` for every packed block of ``queries``.

    ``index`` prepares a block of rows and returns the function that searches it, which
    gives columns of hits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, search = None, None
        for batch in batches:
            blocks = batch.column(0).to_numpy()
            for i in np.argsort(blocks, kind="stable"):
                if search is None or blocks[i] != at:
                    at = blocks[i]
                    search = index(first_of_each(batch.column(1)[i].values, "vec_id"))
                yield pa.RecordBatch.from_pydict(search(batch.column(2)[i].values))

    # Every block meets every block: this is the search of all rows itself.
    return rows.crossJoin(queries).select("rows_block", "rows", "queries").mapInArrow(run, schema)


def best(hits: DataFrame, per: list[str], n: int) -> DataFrame:
    """The ``n`` highest scores for each ``per``, ties to the smaller id, with their ``rank``."""
    order = Window.partitionBy(*per).orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def best_of_all_rows(
    rows: DataFrame,
    queries: DataFrame,
    per: list[str],
    n: int,
    find: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """The ``n`` best hits of each query among all packed ``rows``.

    ``find`` gives at least the ``n`` best hits of each pair of blocks with a score from
    ``low`` on, a column of ``queries``. A first search of some blocks finds ``n`` hits for
    most queries; the search of all blocks then leaves out whatever scores below these.
    """
    by = per[0]
    probe = find(
        rows.where(F.col("rows_block") % PROBE == 0),
        pack(queries, by, QUERIES_PER_BLOCK, "queries"),
    )
    floors = best(probe, per, n).where(F.col("rank") == n).select(*per, "score")
    raised = queries.join(floors, per, "left").withColumn(
        "low", F.greatest("low", F.coalesce("score", "low"))
    )
    raised = pack(raised.drop("score"), by, QUERIES_PER_BLOCK, "queries")
    return best(find(rows, raised), per, n)
