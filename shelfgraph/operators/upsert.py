"""Keyed winners, upserts and quarantine of rows with null keys.

A node or edge table holds one row per key. When several input rows share a
key, one whole row wins: the greatest by a list of columns compared left to
right, with nulls losing to any value. Values are never mixed across rows.

The winner is taken with ``max`` over a struct, which Spark aggregates partially
on the map side. A key that holds a third of all rows is therefore reduced in
every task before the shuffle, instead of landing whole in one window partition.
``max`` is associative, commutative and idempotent, so merging a batch twice, or
in any split into micro-batches, gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WIN = "_winner"
_SOURCE = "_source_rank"


def keep_winner(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` values, nulls last.

    ``order`` lists column names (or named expressions) compared left to right,
    each descending. ``columns`` are the output columns besides the key, taken
    from the winning row; they default to every other column of ``df``. Ties on
    ``order`` are broken by the remaining columns, so the result is deterministic.
    """
    key = list(key)
    if columns is None:
        columns = [c for c in df.columns if c not in key]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    order_names = [o if isinstance(o, str) else None for o in order]
    rest = [c for c in columns if c not in order_names]
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order_cols)] + [F.col(c).alias(c) for c in rest]
    named = {n: f"_o{i}" for i, n in enumerate(order_names) if n is not None}
    agg = df.groupBy(*key).agg(F.max(F.struct(*fields)).alias(_WIN))
    return agg.select(*key, *[F.col(f"{_WIN}.{named.get(c, c)}").alias(c) for c in columns])


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column],
    stored_rank: Column | int = 0,
    batch_rank: Column | int = 1,
) -> DataFrame:
    """Merge ``batch`` into ``stored``: per key the higher-ranked source wins whole.

    Within one source the winner follows ``order`` as in :func:`keep_winner`.
    A batch row replaces the stored row even when its values are lower or null.
    Ranks may be expressions, which lets property-less rows lose to stored ones.
    """
    columns = [c for c in stored.columns if c not in key]
    both = stored.select(*stored.columns, _as_column(stored_rank).alias(_SOURCE)).unionByName(
        batch.select(*stored.columns, _as_column(batch_rank).alias(_SOURCE))
    )
    return keep_winner(both, key, [_SOURCE, *order], columns)


def _as_column(value: Column | int) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def null_key(columns: Sequence[str]) -> Column:
    """True when any of ``columns`` is null."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def split_null_keys(df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose key is complete, and the rows quarantined for a null key part."""
    bad = null_key(key)
    return df.filter(~bad), df.filter(bad)
