"""Token counts at every prefix of a text, by dynamic programming.

In byte-level BPE a sequence of tokens is what the encoder gives exactly if each
neighbouring pair of tokens is. So the last token of a prefix follows from the shorter
prefixes: it is the one token that ends there and fits behind the last token of the
prefix before it. One pass over a word gives the number of tokens of all its prefixes.

The counts are kept with the text, one signed byte for each byte of text: the change
from the prefix before. Their running sum answers how many tokens a truncated text has,
or how much text fits a budget, without encoding anything again.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from shelfgraph.llm.arrow import byte_texts
from shelfgraph.llm.byte_bpe import SPLIT

#: Words whose prefix counts a Python worker remembers; then it starts afresh.
REMEMBERED_WORDS = 400_000


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in vocabulary files, with their bytes.

    Visible Latin-1 characters stand for themselves; the others take the letters from
    code point 256 on, in order.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PrefixCounter:
    """Prefix counts under the vocabulary of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = _byte_letters()
        added = [t["content"] for t in content["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.ids = {
            bytes(letters[c] for c in token): number
            for token, number in content["model"]["vocab"].items()
            if token not in added
        }
        self.pieces = {number: token for token, number in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.merges = {}
        for rank, merge in enumerate(content["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b = (bytes(letters[c] for c in part) for part in (left, right))
            self.merges[self.ids[a], self.ids[b]] = (rank, self.ids[a + b])
        self.known: dict[str, bytes] = {}
        self.fits = lru_cache(1 << 20)(self._fits)

    def _fits(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their bytes are encoded together."""
        ids = [self.ids[bytes([b])] for b in self.pieces[left] + self.pieces[right]]
        while len(ids) > 1:
            found = [(*self.merges[p], i) for i, p in enumerate(zip(ids, ids[1:])) if p in self.merges]
            if not found:
                break
            _, merged, i = min(found, key=lambda x: (x[0], x[2]))
            ids[i : i + 2] = [merged]
        return ids == [left, right]

    def word_steps(self, word: bytes) -> bytes:
        """Changes in the number of tokens from each prefix of a word to the next."""
        last, counts = [-1], [0]
        steps = array("b")
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                token = self.ids.get(word[start:end])
                if token is not None and (not start or self.fits(last[start], token)):
                    break
            last.append(token)
            counts.append(counts[start] + 1)
            steps.append(counts[end] - counts[end - 1])
        return steps.tobytes()

    def _part_steps(self, text: str) -> bytes:
        words = SPLIT.findall(text)
        known = self.known
        for word in words:
            if word not in known:
                if len(known) >= REMEMBERED_WORDS:
                    self.known = known = {w: known[w] for w in words if w in known}
                known[word] = self.word_steps(word.encode())
        return b"".join(map(known.__getitem__, words))

    def text_steps(self, data: bytes) -> bytes:
        """The same for a whole text; a special token's string is one token."""
        text = data.decode()
        if self.special is None or not self.special.search(text):
            return self._part_steps(text)
        out, start = [], 0
        for match in self.special.finditer(text):
            out.append(self._part_steps(text[start : match.start()]))
            out.append(b"\x01" + bytes(len(match[0].encode()) - 1))
            start = match.end()
        return b"".join([*out, self._part_steps(text[start:])])


@lru_cache(2)
def _counter(path: str) -> PrefixCounter:
    """One counter for each tokenizer and Python worker, kept from task to task."""
    return PrefixCounter(path)


def prefix_token_counts(docs: DataFrame, tokenizer_path: str, budget: int) -> DataFrame:
    """Token counts of all prefixes of each text, and what a token budget leaves of it.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row
    for each input row with ``doc_id``, ``n_bytes``, ``n_tokens``, ``bytes_in_budget``
    (the longest prefix of at most ``budget`` tokens) and ``steps``: the sum of its
    first n signed bytes is the number of tokens in the first n bytes of text. A prefix
    is counted with the word borders of the whole text. Null texts count as empty.
    The tokenizer file must have the same path on every machine.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_path)
        for batch in batches:
            steps = [counter.text_steps(data) for data in byte_texts(batch.column("text"))]
            totals, fitting = [], []
            for step in steps:
                counts = np.cumsum(np.frombuffer(step, dtype=np.int8), dtype=np.int32)
                total = int(counts[-1]) if len(counts) else 0
                totals.append(total)
                within = np.flatnonzero(counts <= budget) if total > budget else [len(counts) - 1]
                fitting.append(int(within[-1]) + 1 if len(within) else 0)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_bytes": pa.array([len(s) for s in steps], pa.int64()),
                    "n_tokens": pa.array(totals, pa.int64()),
                    "bytes_in_budget": pa.array(fitting, pa.int64()),
                    "steps": pa.array(steps, pa.binary()),
                }
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count,
        f"doc_id {id_type}, n_bytes long, n_tokens long, bytes_in_budget long, steps binary",
    )
