"""Remove passages that repeat an earlier document, whatever their position.

A window is a run of ``window`` consecutive words. Every word covered by a window
that also starts in a document with a smaller id is removed.

Shuffling a hash of every window would cost several times the corpus, so a
count-min sketch comes first. Each window is counted under its anchor, the
smallest hash among the shorter runs inside it; neighbouring windows share
anchors, so a document has about one anchor for every thirteen words. Equal windows
have equal anchors, hence the count of an anchor, and the sketch's estimate of it,
never lies below the number of documents that hold the window. Partition sketches
are merged, and only windows estimated to repeat go on to the exact grouping. No
repeated window is lost; a wrong estimate costs time, not correctness.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph.llm.arrow import byte_texts
from shelfgraph.llm.words import (
    sliding_min,
    window_checks,
    window_hashes,
    word_hashes,
    word_spans,
)

#: Words in the runs whose smallest hash is a window's anchor.
ANCHOR_WORDS = 25

SKETCH_ROWS = 3
#: Cells in one block of the sketch; blocks are merged independently.
BLOCK_CELLS = 1 << 20
#: The merged sketch keeps one bit a cell: at most 3 * 128 MB reach the executors.
MAX_CELL_BITS = 30
#: Partition sketches merged by one task in the first of two steps.
MERGED_AT_ONCE = 64

_ROW_FACTORS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64
)


def _cells(anchors: np.ndarray, row: int, cell_bits: int) -> np.ndarray:
    return (anchors * _ROW_FACTORS[row]) >> np.uint64(64 - cell_bits)


def _anchors(words: np.ndarray, window: int) -> np.ndarray:
    """The anchor of every window, by start position."""
    size = min(ANCHOR_WORDS, window)
    return sliding_min(window_hashes(words, size), window - size + 1)


def _cell_bits(docs: DataFrame) -> int:
    """Sketch width for about two cells an anchor, from the bytes of text."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(MAX_CELL_BITS, max(20, int(size // 40).bit_length()))


def _merge_counts(cells: list[np.ndarray], repeated: list[np.ndarray]):
    """Cells seen once and cells seen more often, from partial lists of both."""
    found, counts = np.unique(np.concatenate([*cells, *repeated, *repeated]), return_counts=True)
    return found[counts == 1], found[counts > 1]


_SKETCH_SCHEMA = "block long, part long, once binary, more binary"


def _partition_sketch(window: int, cell_bits: int):
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = []
        for batch in batches:
            for data in byte_texts(batch.column("text")):
                words = word_hashes(data, *word_spans(data))
                if len(words) >= window:
                    seen.append(np.unique(_anchors(words, window)))
        if not seen:
            return
        anchors = np.concatenate(seen)
        part = TaskContext.get().partitionId() // MERGED_AT_ONCE
        for row in range(SKETCH_ROWS):
            cells = _cells(anchors, row, cell_bits) + np.uint64(row << cell_bits)
            once, more = _merge_counts([cells], [])
            blocks = np.arange(row << cell_bits, (row + 1) << cell_bits, BLOCK_CELLS)
            cuts = [np.searchsorted(x, blocks.astype(np.uint64)) for x in (once, more)]
            ones, mores = (
                np.split((x % np.uint64(BLOCK_CELLS)).astype("<u4"), cut[1:])
                for x, cut in zip((once, more), cuts)
            )
            yield pa.RecordBatch.from_pydict(
                {
                    "block": pa.array(blocks // BLOCK_CELLS, pa.int64()),
                    "part": pa.array([part] * len(blocks), pa.int64()),
                    "once": pa.array([x.tobytes() for x in ones], pa.binary()),
                    "more": pa.array([x.tobytes() for x in mores], pa.binary()),
                }
            )

    return sketch


def _merge_sketches(table: pa.Table) -> pa.Table:
    lists = [
        [np.frombuffer(x, dtype="<u4") for x in table.column(name).to_pylist()]
        for name in ("once", "more")
    ]
    once, more = _merge_counts(*lists)
    return pa.table(
        {
            "block": table.column("block")[:1],
            "part": table.column("part")[:1],
            "once": pa.array([once.tobytes()], pa.binary()),
            "more": pa.array([more.tobytes()], pa.binary()),
        }
    )


def _pack(table: pa.Table) -> pa.Table:
    """The block's repeated cells as a bit map."""
    bits = np.zeros(BLOCK_CELLS, dtype=bool)
    bits[np.frombuffer(_merge_sketches(table).column("more")[0].as_py(), dtype="<u4")] = True
    return pa.table(
        {
            "block": table.column("block")[:1],
            "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary()),
        }
    )


def repeated_cells(docs: DataFrame, window: int, cell_bits: int) -> np.ndarray:
    """The merged sketch: a bit for each cell that counted more than one document."""
    sketches = docs.select("text").mapInArrow(_partition_sketch(window, cell_bits), _SKETCH_SCHEMA)
    merged = (
        sketches.groupBy("block", "part")
        .applyInArrow(_merge_sketches, _SKETCH_SCHEMA)
        .groupBy("block")
        .applyInArrow(_pack, "block long, bits binary")
    )
    bits = np.zeros((SKETCH_ROWS << cell_bits) // 8, dtype=np.uint8)
    size = BLOCK_CELLS // 8
    for block, packed in merged.collect():
        bits[block * size : (block + 1) * size] = np.frombuffer(packed, dtype=np.uint8)
    return bits


def _estimated_to_repeat(anchors: np.ndarray, bits: np.ndarray, cell_bits: int) -> np.ndarray:
    keep = np.ones(len(anchors), dtype=bool)
    for row in range(SKETCH_ROWS):
        cells = _cells(anchors, row, cell_bits) + np.uint64(row << cell_bits)
        keep &= (bits[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return keep


def _candidate_windows(docs: DataFrame, window: int) -> DataFrame:
    """One row for each window estimated to occur in more than one document."""
    cell_bits = _cell_bits(docs)
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, window, cell_bits))

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys, checks, starts = [], [], [], []
            for row, data in enumerate(byte_texts(batch.column("text"))):
                words = word_hashes(data, *word_spans(data))
                if len(words) < window:
                    continue
                anchors = _anchors(words, window)
                runs = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
                keep = _estimated_to_repeat(anchors[runs], sketch.value, cell_bits)
                if keep.any():
                    at = np.flatnonzero(np.repeat(keep, np.diff(np.r_[runs, len(anchors)])))
                    rows.append(np.full(len(at), row))
                    keys.append(window_hashes(words, window)[at])
                    checks.append(window_checks(words, window)[at])
                    starts.append(at)
            if rows:
                rows = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_pydict(
                    {
                        "key": pa.array(np.concatenate(keys).view(np.int64)),
                        "check": pa.array(np.concatenate(checks)),
                        "doc_id": batch.column("doc_id").take(rows),
                        "version": batch.column("version").take(rows),
                        "start": pa.array(np.concatenate(starts).astype(np.int32)),
                    }
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "version", "text").mapInArrow(
        windows, f"key long, check int, doc_id {id_type}, version int, start int"
    )


def _without(window: int):
    """Drop the words that the listed windows cover."""

    def strip(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, totals, removed = [], [], []
            texts = byte_texts(batch.column("text"))
            for data, starts in zip(texts, batch.column("starts")):
                if not starts.is_valid:
                    words = [x for x in data.translate(_TO_SPACE).split(b" ") if x]
                    total = left = len(words)
                else:
                    first, last = word_spans(data)
                    change = np.zeros(len(first) + 1, dtype=np.int32)
                    at = np.unique(starts.values.to_numpy())
                    change[at] += 1
                    change[at + window] -= 1
                    keep = np.flatnonzero(np.cumsum(change[:-1]) == 0)
                    total, left = len(first), len(keep)
                    words = [data[a:b] for a, b in zip(first[keep].tolist(), last[keep].tolist())]
                kept.append(b" ".join(words))
                totals.append(total)
                removed.append(total - left)
            others = [n for n in batch.schema.names if n not in ("text", "starts")]
            yield pa.RecordBatch.from_pydict(
                {n: batch.column(n) for n in others}
                | {
                    "text": pa.array(kept, pa.binary()).cast(pa.string()),
                    "n_words": pa.array(totals, pa.int64()),
                    "n_removed": pa.array(removed, pa.int64()),
                }
            )

    return strip


_TO_SPACE = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Documents without the words of passages that an earlier document holds too.

    ``docs`` needs ``doc_id`` (any ordered type) and ``text``. Words are separated by
    ASCII white space. Windows are judged on the texts as given, not on what is left
    of them. Returns one row for each input row: ``doc_id``, the ``carry`` columns,
    ``text`` (the kept words, joined by one space), ``n_words`` and ``n_removed``.

    A null or empty text has no words and gives an empty text. A passage repeated
    only inside one document, or only among rows with the same id, stays. A row with
    a null id loses nothing and removes nothing. Other columns of ``docs`` are ignored.
    """
    # rows that share an id but not a text must not mix their window positions
    docs = docs.select("doc_id", "text", *carry, F.hash("text").alias("version"))
    windows = _candidate_windows(docs.where(F.col("doc_id").isNotNull()), window)
    owners = (
        windows.groupBy("key", "check")
        .agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
        .where("owner < last")
        .select("key", "check", "owner")
    )
    starts = (
        windows.join(owners, ["key", "check"])
        .where("doc_id > owner")
        .groupBy("doc_id", "version")
        .agg(F.collect_list("start").alias("starts"))
    )
    fields = [docs.schema[name] for name in ("doc_id", *carry)]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return (
        docs.join(starts, ["doc_id", "version"], "left")
        .select("doc_id", *carry, "text", "starts")
        .mapInArrow(_without(window), f"{schema}, text string, n_words long, n_removed long")
    )
