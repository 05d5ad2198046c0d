"""Language identification by a small convolutional network over bytes.

A text is cut into windows of fixed length. Filters of several widths slide over the
bytes of a window, each keeps its strongest response, and a softmax layer turns these
into language probabilities; a text gets the mean over all its windows. The network
is trained with numpy on a bounded sample of labelled texts and sent to the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph.llm.arrow import byte_texts

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
#: Windows scored together, to keep the arrays in the processor's cache.
WINDOWS_AT_ONCE = 64
#: Expected number of labelled texts of each language in the training sample.
SAMPLE_TEXTS = 300
#: Training windows from each sampled text, drawn from all of it.
SAMPLE_WINDOWS = 4
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")


def windows_of(data: bytes) -> np.ndarray:
    """All of a text in rows of ``WINDOW`` bytes; the last one is filled with zeros."""
    out = np.zeros((-(-len(data) // WINDOW), WINDOW), dtype=np.uint8)
    out.reshape(-1)[: len(data)] = np.frombuffer(data, dtype=np.uint8)
    return out


@dataclass
class ByteNetwork:
    """Filter weights by width, place and byte; the output layer; the languages."""

    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    languages: list[str]

    def _pool(self, windows: np.ndarray, where: bool = False):
        """The strongest response of each filter, and the place of it if asked for."""
        strongest, places = [], []
        for weights in self.filters:
            span = WINDOW - len(weights) + 1
            response = weights[0][windows[:, :span]]
            for shift in range(1, len(weights)):
                response += weights[shift][windows[:, shift : shift + span]]
            strongest.append(response.max(axis=1))
            if where:
                places.append(response.argmax(axis=1))
        return np.maximum(np.hstack(strongest) + self.bias, 0), places

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.hstack([pooled, np.ones((len(pooled), 1), np.float32)]) @ self.output
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of each window."""
        parts = [
            self._softmax(self._pool(windows[i : i + WINDOWS_AT_ONCE])[0])
            for i in range(0, len(windows), WINDOWS_AT_ONCE)
        ]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)))

    def _learn(self, windows: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One step down the gradient of the cross entropy."""
        pooled, places = self._pool(windows, where=True)
        error = self._softmax(pooled)
        error[np.arange(len(labels)), labels] -= 1
        error *= rate / len(labels)
        back = (error @ self.output[:-1].T) * (pooled > 0)
        self.output -= np.hstack([pooled, np.ones((len(pooled), 1), np.float32)]).T @ error
        self.bias -= back.sum(axis=0)
        rows, columns = np.arange(len(windows))[:, None], np.arange(FILTERS)
        for i, weights in enumerate(self.filters):
            part = back[:, i * FILTERS : (i + 1) * FILTERS]
            for shift in range(len(weights)):
                seen = windows[rows, places[i] + shift]
                np.subtract.at(weights[shift], (seen, columns), part)

    @classmethod
    def train(cls, texts: list[bytes], labels: list[str], epochs: int = 12) -> ByteNetwork:
        """Fit a network to labelled texts; the same input gives the same network."""
        random = np.random.default_rng(7)
        languages = sorted(set(labels))
        normal = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
        network = cls(
            [normal(width, 256, FILTERS) for width in WIDTHS],
            np.zeros(FILTERS * len(WIDTHS), np.float32),
            normal(FILTERS * len(WIDTHS) + 1, len(languages)) * 0.3,
            languages,
        )
        windows, answers = [], []
        for text, label in zip(texts, labels):
            rows = windows_of(text)
            chosen = random.permutation(len(rows))[:SAMPLE_WINDOWS]
            windows.append(rows[chosen])
            answers += [languages.index(label)] * len(chosen)
        if answers and len(languages) > 1:
            windows, answers = np.concatenate(windows), np.array(answers)
            for epoch in range(epochs):
                order = random.permutation(len(answers))
                for start in range(0, len(order), 32):
                    at = order[start : start + 32]
                    network._learn(windows[at], answers[at], 0.3 / (1 + epoch / 4))
        return network


def train_languages(labelled: DataFrame) -> ByteNetwork:
    """Train on a sample of ``text`` and ``lang`` with about 300 texts a language.

    Texts are chosen by their hash, so a rerun draws the same sample. Copies of a text in
    a language count once. Rows without a text or a language teach nothing.
    """
    usable = labelled.where("text <> '' AND lang IS NOT NULL").select("text", "lang")
    # hashes are enough to count with; only the texts drawn are compared themselves
    counts = usable.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = usable.join(counts, "lang").where(draw < SAMPLE_TEXTS / F.col("n"))
    distinct = sample.select("lang", F.col("text").cast("binary").alias("text")).distinct()
    rows = distinct.collect()
    rows = sorted((bytes(r.text), r.lang) for r in rows)
    return ByteNetwork.train([text for text, _ in rows], [lang for _, lang in rows])


def identify_language(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for each row, from ``text`` alone.

    The score is the probability of the predicted language, averaged over the windows
    of the whole text. Texts that are null or have no letter get ``und`` and 0, as does
    everything if the network knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            languages, scores = [], []
            for data in byte_texts(batch.column("text")):
                if not model.languages or not _LETTER.search(data.decode()):
                    languages.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                mean = model.probabilities(windows_of(data)).mean(axis=0)
                languages.append(model.languages[int(mean.argmax())])
                scores.append(min(float(mean.max()), 1.0))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "lang_pred": pa.array(languages, pa.string()),
                    "score": pa.array(scores, pa.float64()),
                }
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {id_type}, lang_pred string, score double"
    )
