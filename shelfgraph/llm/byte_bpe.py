"""Byte-level BPE encoding and decoding.

The distinct words of each batch of documents are encoded together. Their bytes form
one array of token ids, and every step of a fold merges, in each word, the adjacent
pair with the lowest rank, until no word has a pair with a rank. Ranks come from a
perfect hash table over pairs of ids that is sent to each executor once. Decoding
concatenates the binary pieces of the ids.

Documents stay where they were read: nothing is shuffled, and no task holds more words
than one batch has.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, StructField, StructType

from shelfgraph.llm.arrow import byte_texts

#: How texts are split before merging; no token crosses the border of a match.
SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Longer words are merged one at a time, with a queue of pairs.
LONG_WORD = 256
#: Bytes of text whose distinct words are encoded together.
BATCH_BYTES = 16 << 20

_NO_RANK = np.int64(1) << 40
_BUCKETS, _SPREAD = 65521, 8191


@dataclass
class Vocabulary:
    """Tokens by id, and the rank of each pair of ids that merges."""

    pieces: list[bytes]
    bytes_to_ids: np.ndarray
    shifts: np.ndarray
    slots: np.ndarray

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a rank file: lines with a base64 token and its rank, which is its id."""
        with open(path, "rb") as lines:
            ids = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
        pieces = sorted(ids, key=ids.__getitem__)
        pairs = {}
        for token, rank in ids.items():
            for cut in range(1, len(token)):
                left, right = ids.get(token[:cut]), ids.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * len(pieces) + right] = rank
        single = np.array([ids[bytes([b])] for b in range(256)], dtype=np.int64)
        return cls(pieces, single, *_perfect_hash(pairs))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or a value above all ranks."""
        key = left * len(self.pieces) + right
        entry = self.slots[_slot(key, self.shifts[key % _BUCKETS], len(self.slots))]
        return np.where(entry >> 20 == key, entry & 0xFFFFF, _NO_RANK)


def _slot(key, shift, size):
    return (key + shift * (1 + key % _SPREAD)) % size


def _perfect_hash(pairs: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Shifts by bucket and a table of keys with their ranks, such that no keys collide."""
    size = 4 * len(pairs) + 1
    buckets: dict[int, list[int]] = {}
    for key in pairs:
        buckets.setdefault(key % _BUCKETS, []).append(key)
    shifts, table = np.zeros(_BUCKETS, dtype=np.int64), [-1] * size
    for bucket, keys in sorted(buckets.items(), key=lambda x: -len(x[1])):
        shift = 0
        while True:
            slots = {_slot(key, shift, size) for key in keys}
            if len(slots) == len(keys) and all(table[s] < 0 for s in slots):
                break
            shift += 1
        shifts[bucket] = shift
        for key in keys:
            table[_slot(key, shift, size)] = key << 20 | pairs[key]
    return shifts, np.array(table, dtype=np.int64)


def _merge_long(ids: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Merge one word's pairs by rank, leftmost first, from a queue."""
    ids, size = ids.copy(), len(ids)
    after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
    queue = [(int(r), i) for i, r in enumerate(vocabulary.ranks(ids[:-1], ids[1:])) if r < _NO_RANK]
    heapq.heapify(queue)
    rank_of = lambda i, j: int(vocabulary.ranks(ids[i : i + 1], ids[j : j + 1])[0])
    while queue:
        rank, i = heapq.heappop(queue)
        j = int(after[i])
        # pairs whose parts have merged meanwhile are out of date
        if ids[i] < 0 or j >= size or rank_of(i, j) != rank:
            continue
        ids[i], ids[j] = rank, -1
        after[i] = after[j]
        if after[j] < size:
            before[after[j]] = i
            if (new := rank_of(i, int(after[j]))) < _NO_RANK:
                heapq.heappush(queue, (new, i))
        if before[i] >= 0 and (new := rank_of(int(before[i]), i)) < _NO_RANK:
            heapq.heappush(queue, (new, int(before[i])))
    return ids[ids >= 0]


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words in a row, and the number of ids of each word."""
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    ids = vocabulary.bytes_to_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
    owner = np.repeat(np.arange(len(words)), lengths)
    done = []
    for i in np.flatnonzero(lengths > LONG_WORD):
        merged = _merge_long(ids[owner == i], vocabulary)
        done.append((np.full(len(merged), i), merged))
    short = (lengths <= LONG_WORD)[owner]
    ids, owner = ids[short], owner[short]
    while len(ids):
        ranks = np.full(len(ids), _NO_RANK)
        same = np.flatnonzero(owner[1:] == owner[:-1])
        ranks[same] = vocabulary.ranks(ids[same], ids[same + 1])
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.r_[starts, len(ids)]))
        final = best == _NO_RANK
        done.append((owner[final], ids[final]))
        lowest = np.flatnonzero((ranks == best) & ~final)
        lowest = lowest[np.r_[True, owner[lowest[1:]] != owner[lowest[:-1]]][: len(lowest)]]
        ids[lowest] = ranks[lowest]
        final[lowest + 1] = True
        ids, owner = ids[~final], owner[~final]
    if not done:
        return ids, lengths
    owner, ids = (np.concatenate(x) for x in zip(*done))
    order = np.argsort(owner, kind="stable")
    return ids[order].astype(np.int32), np.bincount(owner, minlength=len(words))


def _encode_texts(texts: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and the number of ids of each text."""
    numbers: dict[str, int] = {}
    counts, places = [], []
    for data in texts:
        words = SPLIT.findall(data.decode())
        counts.append(len(words))
        places.extend([numbers.setdefault(w, len(numbers)) for w in words])
    if not places:
        return np.zeros(0, dtype=np.int32), np.zeros(len(texts), dtype=np.int64)
    ids, sizes = merge_words([w.encode() for w in numbers], vocabulary)
    places = np.array(places)
    ends = np.cumsum(sizes)
    lengths = sizes[places]
    total = np.r_[0, np.cumsum(lengths)]
    index = np.arange(total[-1]) + np.repeat((ends - sizes)[places] - total[:-1], lengths)
    borders = total[np.r_[0, np.cumsum(counts)]]
    return ids[index], np.diff(borders)


def _with_field(frame: DataFrame, name: str, kind: DataType) -> StructType:
    return StructType([*frame.schema.fields, StructField(name, kind)])


def encode(docs: DataFrame, ranks_path: str, column: str = "ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` in ``column``, an array of int.

    The ids are those of the ranks alone: no special tokens, whatever the text holds. A
    null or empty text has no ids. Rows are encoded one by one, repeats included; all
    other columns pass through, except that one named like ``column`` is replaced.
    """
    docs = docs.drop(column)
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(ranks_path))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(x) for x in byte_texts(batch.column("text"))], dtype=np.int64)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // BATCH_BYTES)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(sizes)]):
                part = batch.slice(start, end - start)
                ids, counts = _encode_texts(byte_texts(part.column("text")), vocabulary.value)
                offsets = pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32))
                lists = pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, lists], names=[*part.schema.names, column]
                )

    return docs.mapInArrow(run, _with_field(docs, column, ArrayType(IntegerType())))


def decode(tokens: DataFrame, ranks_path: str, column: str = "decoded") -> DataFrame:
    """``tokens`` with the bytes that its ``ids`` stand for in ``column``; null ids give none."""
    tokens = tokens.drop(column)
    vocabulary = tokens.sparkSession.sparkContext.broadcast(Vocabulary.read(ranks_path).pieces)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = vocabulary.value.__getitem__
        for batch in batches:
            texts = [
                b"".join(map(piece, ids.values.to_numpy().tolist())) if ids.is_valid else b""
                for ids in batch.column("ids")
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.binary())],
                names=[*batch.schema.names, column],
            )

    return tokens.mapInArrow(run, _with_field(tokens, column, BinaryType()))
