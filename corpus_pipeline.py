"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes the session, the documents that the stage before kept, and the folder
of the input tables. All but the last return documents again, with the columns
``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgraph.llm.byte_bpe import decode, encode
from shelfgraph.llm.decontamination import find_contamination
from shelfgraph.llm.near_duplicates import near_duplicate_classes
from shelfgraph.llm.quality_rules import judge_quality
from shelfgraph.llm.substring_dedup import remove_repeated_passages
from shelfgraph.storage import cut_lineage

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _with_key(docs: DataFrame) -> DataFrame:
    """Documents with a ``key`` of their own, even where ids are missing or shared.

    The key is the id. Rows without an id and rows that share one get a negative hash of
    their content instead, and ``shared`` is true for them. Rows that are equal in all columns
    have equal keys.
    """
    shared = cut_lineage(
        docs.groupBy("doc_id")
        .agg(F.count("*").alias("n"))
        .where("n > 1 OR doc_id IS NULL")
        .select(F.col("doc_id").alias("shared_id"), F.lit(True).alias("shared"))
    )
    content = -1 - F.pmod(F.xxhash64(*COLUMNS), F.lit(2**62))
    return (
        docs.select(*COLUMNS)
        .join(shared, F.col("doc_id").eqNullSafe(F.col("shared_id")), "left")
        .withColumn("key", F.when(F.col("shared"), content).otherwise(F.col("doc_id")))
        .drop("shared_id")
    )


def _by_key(keyed: DataFrame) -> DataFrame:
    """The documents as the operators take them, with the key as their id."""
    return keyed.drop("doc_id", "shared").withColumnRenamed("key", "doc_id")


def _without(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    keys = dropped.select(F.col("doc_id").alias("key"))
    return keyed.join(keys, "key", "left_anti").select(*COLUMNS)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules of their language and source.

    Every row is judged by its own text, also where ids are missing or shared. Null and
    empty texts are too short to pass.
    """
    keyed = _with_key(docs)
    return _without(keyed, judge_quality(_by_key(keyed)).where("NOT kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Rows without an id, or with one that others have too, come before all others. Of rows
    that are equal in all columns one stays. Texts without words are in no group and stay.
    """
    keyed = _with_key(docs)
    repeated = keyed.where("shared").dropDuplicates(["key"])
    keyed = keyed.where("shared IS NULL").unionByName(repeated)
    classes = near_duplicate_classes(_by_key(keyed))
    return _without(keyed, classes.where("doc_id <> class_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document holds too.

    Documents of which nothing is left go. Documents come in the order of their ids; rows
    without an id, or with one that others have too, come first.
    """
    keyed = _by_key(_with_key(docs).withColumn("own_id", F.col("doc_id")))
    kept = remove_repeated_passages(keyed, carry=("own_id", "lang", "source"))
    texts = kept.where("text <> ''").withColumn("n_chars", F.length("text").cast("long"))
    return texts.withColumn("doc_id", F.col("own_id")).select(*COLUMNS)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text.

    Every row is judged by its own text, also where ids are missing or shared.
    """
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    keyed = _with_key(docs)
    return _without(keyed, find_contamination(_by_key(keyed), items).where("contaminated"))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text, and whether decoding them gives the text back."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = decode(encode(docs.select("doc_id", "text"), ranks), ranks)
    whole = F.coalesce("text", F.lit("")).cast("binary") == F.col("decoded")
    return tokens.select("doc_id", F.size("ids").alias("n_tokens"), "ids", whole.alias("whole"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_text),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
