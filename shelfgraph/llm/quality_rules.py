"""Quality rules whose cutoffs follow the data of each language and source.

Every document gets a few rates of trouble: symbols, repeated lines, repeated
phrases, words said again at once, overlong words. Quantile sketches of these rates are built for each language and source
and merged to one sketch a language. The quantiles of both, weighted by the size of the
source, give upper fences. A document above any fence of its group is rejected. Nothing here
leaves Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph.storage import cut_lineage

WORD = r"[^\x20\x09-\x0D]"
SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
#: Words in the phrases whose repetition counts (runs of 1, 2 and 4 words are doubled).
PHRASE = 8

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: Rate -> the least spread between quartiles that a fence assumes. Most documents
#: have no symbols or repeats at all, and a spread of zero would reject every other.
RATES = {
    "symbol_rate": 0.01,
    "line_repeat_rate": 0.1,
    "phrase_repeat_rate": 0.06,
    "word_repeat_rate": 0.05,
    "word_length": 0.5,
}
#: A fence stands this many quartile spreads above the upper quartile.
FENCE_SPREADS = 5.0
#: A source with so many documents in a language counts as much as the whole language;
#: its weight grows smoothly with its size.
EVEN_GROUP = 200
#: Accuracy of the sketches: about 0.7 percent of rank.
SKETCH_K = 400


def _joined(hashes: str, shift: int) -> Column:
    """Hash each item together with the one ``shift`` places on: runs of twice the length."""
    return F.transform(hashes, lambda x, i: F.xxhash64(x, F.get(hashes, i + shift)))


def _repeated_words(order: Column) -> Column:
    """Words inside phrases that the text holds twice or more, from sorted phrase hashes."""
    twin = lambda item, at: item["phrase"] == F.get(order, at)["phrase"]
    starts = F.sort_array(
        F.transform(
            F.filter(order, lambda item, i: twin(item, i - 1) | twin(item, i + 1)),
            lambda item: item["start"],
        )
    )
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda acc, start: F.struct(
            (start + PHRASE).alias("end"),
            (acc["total"] + start + PHRASE - F.greatest(start, acc["end"])).alias("total"),
        ),
    )
    return F.coalesce(covered["total"], F.lit(0))


def quality_signals(docs: DataFrame) -> DataFrame:
    """Counts for each document: words, characters in words, symbols, repeats.

    Returns ``doc_id``, ``lang``, ``source`` and the counts ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_lines`` (lines holding a word),
    ``n_dup_lines`` (those equal to an earlier line), ``n_twin_words`` (words equal to the
    word before) and ``n_repeat_words`` (words in eight-word phrases that occur twice or
    more). A null text counts as empty.
    """
    line_has_word = lambda line: line.rlike(WORD)
    texts = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
    split = texts.select(
        "doc_id",
        "lang",
        "source",
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), line_has_word).alias("lines"),
        F.array_remove(F.split("text", SPACE), "").alias("words"),
    )
    counted = split.select(
        "doc_id",
        "lang",
        "source",
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size(F.filter("words", lambda word, i: word == F.get("words", i - 1)))
        .cast("long")
        .alias("n_twin_words"),
        _joined("words", 1).alias("pairs"),
    )
    # a phrase that repeats holds a run of four words that repeats; most texts have none
    fours = counted.withColumn("fours", _joined("pairs", 2)).drop("pairs")
    repeats = F.size(F.array_distinct("fours")) < F.size("fours")
    hashed = fours.withColumn(
        "phrases",
        F.when(
            repeats & (F.col("n_words") >= PHRASE),
            F.slice(_joined("fours", 4), 1, F.size("fours") - PHRASE + 1),
        ),
    ).drop("fours")
    # sorting is only for the few texts that repeat a phrase
    ordered = hashed.withColumn(
        "order",
        F.when(
            F.size(F.array_distinct("phrases")) < F.size("phrases"),
            F.sort_array(
                F.transform(
                    "phrases", lambda x, i: F.struct(x.alias("phrase"), i.alias("start"))
                )
            ),
        ),
    )
    return ordered.withColumn(
        "n_repeat_words",
        _repeated_words(F.col("order")).cast("long"),
    ).drop("phrases", "order")


def _with_rates(signals: DataFrame) -> DataFrame:
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return signals.withColumns(
        {
            "symbol_rate": share("n_symbols", "word_chars"),
            "line_repeat_rate": share("n_dup_lines", "n_lines"),
            "phrase_repeat_rate": share("n_repeat_words", "n_words"),
            "word_repeat_rate": share("n_twin_words", "n_words"),
            "word_length": share("word_chars", "n_words"),
        }
    )


def adaptive_fences(rates: DataFrame) -> DataFrame:
    """The highest rates that pass, for each ``lang`` and ``source``.

    Sketches are aggregated before any shuffle and merged, so the work of a hot
    source is spread over all tasks that read it.
    """
    sketches = rates.groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *[F.kll_sketch_agg_double(r, F.lit(SKETCH_K)).alias(r) for r in RATES],
    )
    languages = sketches.groupBy("lang").agg(
        *[F.kll_merge_agg_double(r, F.lit(SKETCH_K)).alias(f"all_{r}") for r in RATES]
    )
    own = F.col("n") / (F.col("n") + EVEN_GROUP)

    def quantile(rate: str, rank: float) -> Column:
        of_source, of_language = (
            F.kll_sketch_get_quantile_double(sketch, F.lit(rank)) for sketch in (rate, f"all_{rate}")
        )
        return own * of_source + (1 - own) * of_language

    def fence(rate: str) -> Column:
        low, high = quantile(rate, 0.25), quantile(rate, 0.75)
        return high + FENCE_SPREADS * F.greatest(high - low, F.lit(RATES[rate]))

    return sketches.join(
        languages.withColumnRenamed("lang", "language"), F.col("lang").eqNullSafe(F.col("language"))
    ).select("lang", "source", *[fence(r).alias(f"max_{r}") for r in RATES])


def judge_quality(docs: DataFrame) -> DataFrame:
    """The quality signals of each document and whether it stays.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns are
    ignored. ``base_failed`` marks texts of fewer than 20 words or with more than 30
    percent of their words in repeated phrases. ``kept`` is false for these and for
    documents above a fence of their language and source; null languages and sources
    form groups of their own. Rows that repeat an id are judged one by one.
    """
    rates = _with_rates(cut_lineage(quality_signals(docs)))
    fences = adaptive_fences(rates.where(F.col("n_words") >= MIN_WORDS)).select(
        F.col("lang").alias("fence_lang"),
        F.col("source").alias("fence_source"),
        *[f"max_{r}" for r in RATES],
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    passes = F.lit(True)
    for rate in RATES:
        passes = passes & (F.col(rate) <= F.col(f"max_{rate}"))
    return (
        rates.join(
            fences,
            F.col("lang").eqNullSafe(F.col("fence_lang"))
            & F.col("source").eqNullSafe(F.col("fence_source")),
            "left",
        )
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & passes)
        .drop("fence_lang", "fence_source")
    )
