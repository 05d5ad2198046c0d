"""Find benchmark text in documents with a prefix-filtered join.

A benchmark item is cut into windows of 13 words, and a window occurs in a document
only if each of its words does. So it is enough to join on one word per window, the
one that is rarest in the corpus, and to compare whole windows only where that word
stands. Position and length bounds discard places where the window would stick out
of the document.

Everything runs in Spark's own functions. The benchmark side is broadcast in blocks
of a fixed number of windows; a larger benchmark takes more passes over the corpus.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph.storage import cut_lineage

#: Words are runs of digits, letters and characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 13
#: Windows broadcast at a time, about 30 MB.
WINDOWS_AT_ONCE = 100_000
#: A document is contaminated from this share of its words on: one in twenty.
WORDS_PER_HIT = 20


def _lower(text: Column | str) -> Column:
    """Lower-case A to Z only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _words(text: Column | str) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def _key(word: Column | str) -> Column:
    """Equal for words that differ in case only; exact comparison follows."""
    return F.xxhash64(F.lower(word))


def benchmark_windows(items: DataFrame) -> DataFrame:
    """Each distinct window of the benchmark with the ids of its items.

    An item of fewer than 13 words is one window; an item without words has none.
    """
    words = items.select(F.col("item_id").cast("string"), _words(_lower("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(1)))
    return (
        words.where(F.size("words") > 0)
        .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, WINDOW))))
        .groupBy(F.col("col").alias("window"))
        .agg(F.collect_set("item_id").alias("items"))
    )


def _with_rarest_word(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the hash and the offset of each window's rarest word in the corpus."""
    spread = windows.select("window", F.posexplode("window").alias("offset", "word")).select(
        "window", "offset", _key("word").alias("key")
    )
    counts = (
        texts.select(F.explode_outer("words").alias("word"))
        .select(_key("word").alias("key"))
        .join(F.broadcast(spread.select("key").distinct()), "key", "left_semi")
        .groupBy("key")
        .agg(F.count("*").alias("n"))
    )
    rarest = (
        spread.join(counts, "key", "left")
        .groupBy("window")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "key", "offset")).alias("rarest"))
    )
    return windows.join(rarest, "window").select(
        "window", "items", F.col("rarest.key").alias("key"), F.col("rarest.offset").alias("offset")
    )


def _occurrences(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """One row for each place where a window stands in a document."""
    ranked = cut_lineage(_with_rarest_word(windows, texts))
    places = texts.select(
        "doc_id", "version", "words", F.posexplode_outer("words").alias("at", "word")
    ).withColumn("place", _key("word"))
    start, length = F.col("at") - F.col("offset"), F.size("window")
    fits = (start >= 0) & (start + length <= F.size("words"))
    same = [
        (length <= k) | (_lower(F.get("words", start + k)) == F.get("window", F.lit(k)))
        for k in range(WINDOW)
    ]
    return places.join(
        F.broadcast(ranked), reduce(Column.__and__, same, (F.col("place") == F.col("key")) & fits)
    ).select("doc_id", "version", start.alias("start"), length.alias("length"), "items")


def _covered(spans: str) -> Column:
    """Positions inside any of the sorted (start, length) spans."""
    return F.aggregate(
        spans,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda acc, s: F.struct(
            F.greatest(acc["end"], s["start"] + s["length"]).alias("end"),
            (
                acc["total"]
                + F.greatest(
                    s["start"] + s["length"] - F.greatest(s["start"], acc["end"]), F.lit(0)
                )
            ).alias("total"),
        ),
    )["total"]


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Which benchmark items occur in each document, and how much of it they cover.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``.
    Returns one row for each row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside an occurring window), ``items`` (ids as sorted strings, empty if none) and
    ``contaminated``. Null and empty texts have no words. Items without an id mark
    words but are not listed. Repeated rows and ids are judged row by row.
    """
    # the version keeps apart the places of rows that share an id but not a text
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), _words("text").alias("words"))
    windows = cut_lineage(benchmark_windows(items))
    blocks = -(-windows.count() // WINDOWS_AT_ONCE) or 1
    found = reduce(
        DataFrame.unionByName,
        (
            _occurrences(texts, windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block))
            for block in range(blocks)
        ),
    )
    hits = (
        found.groupBy(F.col("doc_id").alias("id"), F.col("version").alias("hit_version"))
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
        .select("id", "hit_version", "items", _covered("spans").cast("long").alias("n_hit"))
    )
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (
        texts.select("doc_id", "version", F.size("words").cast("long").alias("n_words"))
        .join(
            hits,
            F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("hit_version")),
            "left",
        )
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            ((n_hit > 0) & (WORDS_PER_HIT * n_hit >= F.col("n_words"))).alias("contaminated"),
        )
    )
