"""Store token ids of a corpus in document order, compressed with a canonical Huffman code.

The archive is a Parquet folder with one row a block. A block holds the ids of
consecutive documents as one run of code bits, with the bit offset of every 256th id,
so blocks decode independently and the stretches between offsets decode side by side,
each step reading one table. Code lengths come from the counts of ids in the whole
corpus and are limited to 16 bits; they are all that a decoder needs to know.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfgraph.llm.arrow import byte_texts
from shelfgraph.storage import cut_lineage

MAX_BITS = 16
#: Ids between two stored bit offsets.
STRIDE = 256
#: Ids in a block, unless a single document has more.
BLOCK_IDS = 1 << 19
#: Words whose ids a task remembers; then it starts afresh.
REMEMBERED_WORDS = 200_000
#: Bytes of text whose words are encoded together, unless one text has more.
BYTES_AT_ONCE = 1 << 22


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves, the other bytes for the letters from
    256 on in their order.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(byte) for byte in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder:
    """Ids of single words, remembered while they fit.

    The library takes most of its time to find the parts of a word: letters, single digits
    and other marks. For lower-case Latin letters and printable ASCII these are plain, so
    such parts go straight to the library's merge model. All other words go through the
    whole library.
    """

    _PARTS = re.compile(r"[a-z]+|[0-9]|[^a-z0-9]+")
    #: Contractions and special tokens have rules of their own.
    _PLAIN = re.compile(rb"[!-~]+")
    _OWN_RULES = re.compile(rb"['<]")
    #: The first letter behind the Latin ones.
    _LATIN_END = "\u0250"

    def __init__(self, definition: str, code: str):
        self.code = code
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.known: dict[bytes, bytes] = {}
        self.known_parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        ids = self.known_parts.get(part)
        if ids is None:
            ids = array(self.code, [token.id for token in self.model.tokenize(part)]).tobytes()
            self.known_parts[part] = ids
        return ids

    def _parts(self, word: bytes) -> list[str] | None:
        """The parts of a plain word as the merge model reads them."""
        if self._PLAIN.fullmatch(word):
            return None if self._OWN_RULES.search(word) else self._PARTS.findall(word.decode().lower())
        text = word.decode()
        plain = text.isalpha() and text == text.lower() and max(text) < self._LATIN_END
        return ["".join(map(self.letters.__getitem__, word))] if plain else None

    def __call__(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, in the array type ``code``."""
        if len(self.known) + len(self.known_parts) > REMEMBERED_WORDS:
            self.known, self.known_parts = {}, {}
        known, rest = self.known, []
        for word in words:
            if word not in known:
                parts = self._parts(word)
                if parts is None:
                    rest.append(word)
                else:
                    known[word] = b"".join(map(self._part, parts))
        found = self.tokenizer.encode_batch_fast([w.decode() for w in rest], add_special_tokens=False)
        known.update((word, array(self.code, x.ids).tobytes()) for word, x in zip(rest, found))
        return [known[word] for word in words]


def _encode_texts(texts: pa.Array, encoder: WordEncoder, end_id: int) -> pa.Array:
    """The ids of each text with ``end_id`` behind them, put together from those of its words."""
    end = array(encoder.code, [end_id])
    words = pc.ascii_split_whitespace(texts.fill_null(""))
    ends = words.offsets.to_numpy()[1:] - words.offsets[0].as_py()
    coded = words.flatten().dictionary_encode()
    pieces = encoder(coded.dictionary.cast(pa.binary()).to_pylist()) + [end.tobytes()]
    sizes = np.array([len(piece) // end.itemsize for piece in pieces])
    starts = np.cumsum(sizes) - sizes
    ids = np.frombuffer(b"".join(pieces), dtype=encoder.code)
    order = np.insert(coded.indices.to_numpy(), ends, len(pieces) - 1)
    length = sizes[order]
    total = np.concatenate([[0], np.cumsum(length)])
    place = np.repeat(starts[order] - total[:-1], length) + np.arange(total[-1])
    offsets = np.concatenate([[0], total[ends + np.arange(1, len(ends) + 1)]]) * end.itemsize
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ids[place])]
    return pa.Array.from_buffers(pa.large_binary(), len(texts), buffers).cast(pa.binary())


def encode_ids(docs: DataFrame, tokenizer_path: str, end_id: int, code: str = "I") -> DataFrame:
    """``doc_id`` and the ids of ``text`` with ``end_id`` behind them.

    Ids take 32 bits each, or 16 with ``code`` ``"H"``.

    For byte-level tokenizers that drop white space and end words with a mark: texts are cut
    at white space and each distinct word is encoded once. Null texts count as empty.
    """
    definition = Tokenizer.from_file(tokenizer_path).to_str()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(definition, code)
        for batch in batches:
            texts = batch.column("text")
            sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
            cuts = np.flatnonzero(np.diff(sizes // BYTES_AT_ONCE, prepend=0, append=np.inf))
            for first, last in zip(np.r_[0, cuts], cuts):
                if first < last:
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("doc_id").slice(first, last - first),
                            _encode_texts(texts.slice(first, last - first), encoder, end_id),
                        ],
                        names=["doc_id", "ids"],
                    )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, ids binary")


def count_ids(tokens: DataFrame, code: str = "I") -> np.ndarray:
    """How often each id occurs; only one row for each id of the vocabulary is collected."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(byte_texts(batch.column("ids"))), dtype=code)
            new = np.bincount(ids, minlength=len(total))
            new[: len(total)] += total
            total = new
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": found, "n": total[found]})

    rows = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n"))
    counts = np.zeros(0, dtype=np.int64)
    found = rows.collect()
    if found:
        counts = np.zeros(max(r[0] for r in found) + 1, dtype=np.int64)
        for number, n in found:
            counts[number] = n
    return counts


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits (package-merge); 0 for unused ids."""
    lengths = np.zeros(len(counts), dtype=np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} different ids don't fit codes of {limit} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    coins = counts[used]
    levels, packages = [], coins[:0]
    for _ in range(limit):
        row = np.concatenate([coins, packages])
        order = np.argsort(row, kind="stable")
        levels.append(order < len(coins))
        row = row[order]
        packages = row[: len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(coins) - 2
    for is_coin in reversed(levels):
        cheapest = int(is_coin[:take].sum())
        lengths[used[:cheapest]] += 1
        take = 2 * (take - cheapest)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Code words in order of length, then id, aligned to the right."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = np.uint64(1) << (MAX_BITS - lengths[order].astype(np.uint64))
    codes = np.zeros(len(lengths), dtype=np.uint64)
    codes[order] = (np.cumsum(spans) - spans) >> (MAX_BITS - lengths[order].astype(np.uint64))
    return codes


def pack(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The code bits of ``ids`` and the bit offset of every ``STRIDE``-th one."""
    sizes = lengths[ids].astype(np.int64)
    ends = np.cumsum(sizes)
    at = ends - sizes
    shifted = codes[ids] << (64 - (at & 31) - sizes).astype(np.uint64)
    word = at >> 5
    first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
    joined = np.bitwise_or.reduceat(shifted, first)
    words = np.zeros(int(ends[-1] >> 5) + 3, dtype=np.uint64)
    words[word[first]] |= joined >> np.uint64(32)
    words[word[first] + 1] |= joined & np.uint64(0xFFFFFFFF)
    return words.astype(">u4").tobytes(), at[::STRIDE]


def unpack(bits: bytes, offsets: np.ndarray, count: int, lengths: np.ndarray) -> np.ndarray:
    """The ids of a block, all stretches between offsets in step."""
    symbols = np.lexsort((np.arange(len(lengths)), lengths))
    symbols = symbols[lengths[symbols] > 0]
    sizes = lengths[symbols].astype(np.int64)
    table = np.zeros(1 << MAX_BITS, dtype=np.int64)
    entries = np.repeat(symbols << 8 | sizes, 1 << (MAX_BITS - sizes))
    table[: len(entries)] = entries
    words = np.frombuffer(bits, dtype=">u4").astype(np.uint64)
    pairs = words[:-1] << np.uint64(32) | words[1:]
    at = offsets.astype(np.int64)
    out = np.zeros((STRIDE, len(at)), dtype="<u4")
    for step in range(min(STRIDE, count)):
        place = np.minimum(at >> 5, len(pairs) - 1)
        shift = (64 - MAX_BITS - (at & 31)).astype(np.uint64)
        entry = table[(pairs[place] >> shift) & np.uint64((1 << MAX_BITS) - 1)]
        out[step] = entry >> 8
        at = at + (entry & 0xFF)
    return out.T.reshape(-1)[:count]


def write_archive(tokens: DataFrame, path: str, code: str = "I") -> None:
    """Write ``doc_id`` and ``ids``, as :func:`encode_ids` gives them, in order of ``doc_id``.

    ``path`` must not exist; it gets the folders ``blocks`` and ``code``. Documents are
    dealt to tasks by ranges of their id, so only neighbours meet in a task.
    """
    lengths = code_lengths(count_ids(tokens, code))
    codes, width = canonical_codes(lengths), np.dtype(code).itemsize
    spark = tokens.sparkSession
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").write.parquet(f"{path}/code")
    id_type = tokens.schema["doc_id"].dataType.simpleString()

    def block(doc_ids: list[pa.Array], texts: list[bytes], start: int) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(texts), dtype=code)
        bits, offsets = pack(ids, lengths, codes) if len(ids) else (b"", np.zeros(0))
        one = lambda values, kind: pa.array([values], pa.list_(kind))
        docs = pa.concat_arrays(doc_ids)
        return pa.RecordBatch.from_pydict(
            {
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "start": pa.array([start], pa.int64()),
                "doc_ids": pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs),
                "counts": one([len(t) // width for t in texts], pa.int64()),
                "offsets": one(offsets.astype(np.int64), pa.int64()),
                "bits": pa.array([bits], pa.binary()),
            }
        )

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, texts, size, start = [], [], 0, 0
        for batch in batches:
            for row, data in enumerate(byte_texts(batch.column("ids"))):
                doc_ids.append(batch.column("doc_id").slice(row, 1))
                texts.append(data)
                size += len(data) // width
                if size >= BLOCK_IDS:
                    yield block(doc_ids, texts, start)
                    doc_ids, texts, size, start = [], [], 0, start + size
        if texts:
            yield block(doc_ids, texts, start)

    tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        blocks,
        f"part int, start long, doc_ids array<{id_type}>, counts array<long>,"
        " offsets array<long>, bits binary",
    ).write.option("compression", "none").parquet(f"{path}/blocks")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before) and ``ids`` of each document."""
    blocks = spark.read.parquet(f"{path}/blocks")
    packed = spark.read.parquet(f"{path}/code").first()
    lengths = np.frombuffer(packed[0], dtype=np.uint8)
    # one number for each file: the ids in all files before it
    block_size = F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)
    sizes = blocks.groupBy("part").agg(F.sum(block_size))
    before, total = {}, 0
    for part, size in sorted(sizes.collect()):
        before[part] = total
        total += size

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i] for n in batch.schema.names}
                counts = row["counts"].values.to_numpy()
                ends = np.cumsum(counts)
                offsets = row["offsets"].values.to_numpy()
                ids = unpack(row["bits"].as_py(), offsets, int(ends[-1]), lengths).tobytes()
                starts = ends - counts
                texts = [ids[4 * a : 4 * b] for a, b in zip(starts, ends)]
                first = before[row["part"].as_py()] + row["start"].as_py()
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": row["doc_ids"].values,
                        "start": pa.array(first + starts),
                        "ids": pa.array(texts, pa.binary()),
                    }
                )

    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.mapInArrow(decode, f"doc_id {id_type}, start long, ids binary")


def archive_corpus(docs: DataFrame, tokenizer_path: str, end_id: int, path: str) -> DataFrame:
    """Encode the documents, write the archive to ``path`` and read it back.

    Rows with a null id come first; rows that share an id are all kept, in any order.
    An empty table gives an empty archive.
    """
    # Ids are stored once and shuffled once before they are compressed, in 16 bits if they fit.
    largest = max(end_id, Tokenizer.from_file(tokenizer_path).get_vocab_size() - 1)
    code = "H" if largest < 1 << 16 else "I"
    write_archive(cut_lineage(encode_ids(docs, tokenizer_path, end_id, code)), path, code)
    return read_archive(docs.sparkSession, path)
