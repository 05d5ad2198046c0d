"""Find stretches of words that repeat in place, and collapse each to its first period.

A run with period ``q`` that holds three periods or more contains a block of ``size``
words, aligned to a multiple of ``size``, that occurs again ``q`` words later, where
``size`` is the largest power of two up to ``q``. So every aligned block of every such
size asks where it occurs in the next window of its own length. The answers come from a
suffix array whose positions stand in a wavelet tree: a range successor query gives the
first occurrence behind a given word. The occurrences in one window form an arithmetic
progression, whose ends and difference yield the candidate periods. Each candidate is
then extended as far as it holds.

Only places whose next eight words recur in the same document enter the suffix array,
since no other place can lie in a run. All arithmetic is on exact word numbers, not on
hashes. Texts are handled independently of each other, many at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfgraph.llm.arrow import byte_texts

#: The shortest run, in words, and in periods.
MIN_WORDS, MIN_PERIODS = 24, 3
#: Log of the shortest block. Periods below eight words use it too, as runs have 24 words.
BASE = 3
#: Texts are taken together until they have this many words.
WORDS_AT_ONCE = 200_000

SCHEMA = "runs array<struct<start:bigint,length:bigint,period:bigint>>, strongest int"


class WaveletTree:
    """Order statistics of any range of a sequence of numbers below ``2**bits``."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            high = (values >> bit) & 1 == 1
            ones = np.zeros(len(values) + 1, dtype=np.int64)
            np.cumsum(high, out=ones[1:])
            values = np.concatenate([values[~high], values[high]])
            self.levels.append((bit, ones, len(high) - ones[-1]))

    def smaller(self, left: np.ndarray, right: np.ndarray, than: np.ndarray) -> np.ndarray:
        """How many values of each range are smaller than ``than``."""
        found = np.zeros(len(left), dtype=np.int64)
        for bit, ones, zeros in self.levels:
            high = (than >> bit) & 1 == 1
            l1, r1 = ones[left], ones[right]
            found += np.where(high, (right - r1) - (left - l1), 0)
            left = np.where(high, zeros + l1, left - l1)
            right = np.where(high, zeros + r1, right - r1)
        return found

    def nth(self, left: np.ndarray, right: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The value with ``n`` smaller ones in each range."""
        value = np.zeros(len(left), dtype=np.int64)
        for bit, ones, zeros in self.levels:
            l1, r1 = ones[left], ones[right]
            low = (right - r1) - (left - l1)
            high = n >= low
            n = np.where(high, n - low, n)
            value |= high.astype(np.int64) << bit
            left = np.where(high, zeros + l1, left - l1)
            right = np.where(high, zeros + r1, right - r1)
        return value


def factor_names(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each power of two, a number for the so many words that follow each place.

    Equal stretches of words have equal numbers, in an order that longer stretches refine.
    Stretches that occur once have -1, as has one place behind the end.
    """
    n = len(words)
    names = [np.full(n + 1, -1, dtype=np.int64)]
    often = np.bincount(words)[words] > 1
    names[0][:-1][often] = words[often]
    size = 1
    while 2 * size <= max(longest, 2**BASE):
        last, name = names[-1], np.full(n + 1, -1, dtype=np.int64)
        at = np.flatnonzero(last[: max(0, n - size)] >= 0)
        at = at[last[at + size] >= 0]
        if len(at):
            pairs = last[at] * (n + 1) + last[at + size]
            _, number, count = np.unique(pairs, return_inverse=True, return_counts=True)
            again = count[number] > 1
            name[at[again]] = number[again]
        names.append(name)
        size *= 2
    return names


def common_length(
    names: list[np.ndarray], i: np.ndarray, j: np.ndarray, back: bool = False
) -> np.ndarray:
    """How many words from ``i`` on equal those from ``j`` on; ``back`` counts before them."""
    total = np.zeros(len(i), dtype=np.int64)
    end = len(names[0]) - 1
    for level in reversed(range(len(names))):
        name, size = names[level], 1 << level
        while True:
            a, b = (i - total - size, j - total - size) if back else (i + total, j + total)
            a, b = np.clip(a, -1, end), np.clip(b, -1, end)
            same = (name[a] >= 0) & (name[a] == name[b])
            total += size * same
            if level < len(names) - 1 or not same.any():
                break
    return total


def _candidates(names: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances at which a run may repeat; every run has at least one."""
    places = np.flatnonzero(names[BASE] >= 0)
    order = places[np.lexsort([name[places] for name in reversed(names[BASE:])])]
    rank = np.empty(len(names[0]), dtype=np.int64)
    rank[order] = np.arange(len(order))
    blocks = []
    for level in range(BASE, len(names)):
        size = 1 << level
        block = np.arange(0, len(names[0]), size)
        block = block[names[level][block] >= 0]
        in_order = names[level][order]
        edges = np.flatnonzero(np.diff(in_order, prepend=-2, append=-2))
        group = np.searchsorted(edges, rank[block], side="right")
        left, right = edges[group - 1], edges[group]
        for nearest in (1, size) if level == BASE else (size,):
            furthest = size if nearest == 1 else 2 * size
            blocks.append((block, left, right, block + nearest, block + furthest))
    block, left, right, first, end = (np.concatenate(x) for x in zip(*blocks))
    tree = WaveletTree(order, int(2 * len(names[0])).bit_length())
    before = tree.smaller(left, right, first)
    count = tree.smaller(left, right, end) - before
    hit = count > 0
    block, left, right, before, count = (x[hit] for x in (block, left, right, before, count))
    first = tree.nth(left, right, before)
    last = tree.nth(left, right, before + count - 1)
    found = [(block, first - block), (block, last - block)]
    many = count > 2
    if many.any():
        # The block itself has a short period. Both it and its occurrences lie in stretches
        # of that period, and a run carries the ends of one stretch to those of the other.
        block, first = block[many], first[many]
        second = tree.nth(left[many], right[many], before[many] + 1)
        step = second - first
        for back in (False, True):
            here = common_length(names, block, block + step, back)
            there = common_length(names, first, first + step, back)
            found.append((block, first - block + (here - there if back else there - here)))
    at, period = (np.concatenate(x) for x in zip(*found))
    return at[period > 0], period[period > 0]


def find_runs(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, by start and then period.

    ``words`` numbers the words of one or more texts of up to ``longest`` words that share
    no number.
    """
    names = factor_names(words, longest // MIN_PERIODS)
    none = np.zeros(0, dtype=np.int64)
    if not (names[BASE] >= 0).any():
        return none, none, none
    at, period = _candidates(names)
    inside = at + period < len(words)
    at, period = at[inside], period[inside]
    start = at - common_length(names, at, at + period, back=True)
    length = at + period + common_length(names, at, at + period) - start
    run = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    start, length, period = start[run], length[run], period[run]
    # A run is also found at multiples of its period.
    order = np.lexsort([period, length, start])
    start, length, period = start[order], length[order], period[order]
    new = (np.diff(start, prepend=-1) != 0) | (np.diff(length, prepend=-1) != 0)
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort([period, start])
    return start[order], length[order], period[order]


def _strongest(runs: list[tuple[int, int, int]]) -> int | None:
    """Index of the run with the most periods; the first of equals."""
    best = None
    for i, (_, length, period) in enumerate(runs):
        if best is None or length * runs[best][2] > runs[best][1] * period:
            best = i
    return best


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that lie in no run behind its first period."""
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


def _runs_of(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text."""
    numbers, starts, seen, total = [], [], 0, 0
    for words in texts:
        known: dict[bytes, int] = {}
        numbers += [known.setdefault(word, seen + len(known)) for word in words]
        seen += len(known)
        starts.append(total)
        total += len(words)
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    start, length, period = find_runs(np.array(numbers, dtype=np.int64), max(map(len, texts)))
    owner = np.searchsorted(starts, start, side="right") - 1
    for i, s, n, q in zip(owner.tolist(), start.tolist(), length.tolist(), period.tolist()):
        out[i].append((s - starts[i], n, q))
    return out


def _chunks(texts: list[bytes]) -> Iterator[list[list[bytes]]]:
    chunk, total = [], 0
    for text in texts:
        words = text.split()
        if chunk and total + len(words) > WORDS_AT_ONCE:
            yield chunk
            chunk, total = [], 0
        chunk.append(words)
        total += len(words)
    if chunk:
        yield chunk


def collapse_periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of each document, and its text with each run cut to its first period.

    Words are separated by ASCII white space. A run is a stretch of at least 24 words and
    three periods, as long as it can be, in which words one period apart are equal; its
    period is the smallest such distance. Returns one row for each input row: ``doc_id``,
    ``text`` (the kept words joined by one space), ``runs`` by start and then period, and
    ``strongest``, the index of the run with the most periods, the first of equals.

    A null text counts as empty. Documents without runs have an empty list and a null
    ``strongest``. Repeated rows and null ids are kept as they are; other columns are
    ignored.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for chunk in _chunks(byte_texts(batch.column(1))):
                # Texts too short for a run take no part in the search.
                long = [i for i, words in enumerate(chunk) if len(words) >= MIN_WORDS]
                found = dict(zip(long, _runs_of([chunk[i] for i in long]))) if long else {}
                runs = [found.get(i, []) for i in range(len(chunk))]
                kept = [_collapse(w, r) if r else w for w, r in zip(chunk, runs)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(done, len(chunk)),
                        pa.array([b" ".join(x) for x in kept], pa.binary()).cast(pa.string()),
                        pa.array(
                            [[dict(zip(fields, run)) for run in x] for x in runs], pa.list_(kind)
                        ),
                        pa.array([_strongest(x) for x in runs], pa.int32()),
                    ],
                    names=["doc_id", "text", "runs", "strongest"],
                )
                done += len(chunk)

    fields = ("start", "length", "period")
    kind = pa.struct([(name, pa.int64()) for name in fields])
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        collapse, f"doc_id {id_type}, text string, {SCHEMA}"
    )
