"""Corpus reports: each function takes a session and the folder of the input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgraph.llm.bit_sliced_search import top_by_inner_product
from shelfgraph.llm.byte_bpe import decode, encode
from shelfgraph.llm.decontamination import find_contamination
from shelfgraph.llm.hard_negatives import mine_hard_negatives
from shelfgraph.llm.language_id import identify_language, train_languages
from shelfgraph.llm.license_scan import scan_licenses
from shelfgraph.llm.near_duplicates import near_duplicate_classes
from shelfgraph.llm.periodic_runs import collapse_periodic_runs
from shelfgraph.llm.prefix_tokens import prefix_token_counts
from shelfgraph.llm.quality_rules import judge_quality
from shelfgraph.llm.substring_dedup import remove_repeated_passages
from shelfgraph.llm.token_archive import archive_corpus
from shelfgraph.llm.web_archive import archive_pages
from shelfgraph.storage import new_output_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats 50-word windows of earlier ones, and what stays."""
    return remove_repeated_passages(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of each document and the verdict of its group's rules."""
    return judge_quality(_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in each document and the words that they cover."""
    found = find_contamination(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document, named by its smallest id."""
    return near_duplicate_classes(_table(spark, folder, "documents"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the text decoded from them."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return decode(encode(docs, ranks).drop("text"), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether it exceeds a context of 512."""
    limit = 512
    counts = prefix_token_counts(
        _table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), limit
    )
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids to a compressed archive and report what it gives back."""
    archive = archive_corpus(
        _table(spark, folder, "documents"),
        _tokenizer("word_bpe_49k.json"),
        end_id=1,
        path=new_output_dir(spark, "token-archive"),
    )
    return archive.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in each document, and where their phrases stand."""
    return scan_licenses(_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size("phrase_starts").cast("long").alias("n_base"),
        F.array_min("phrase_starts").alias("first_word"),
        F.array_max("phrase_starts").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document; a quarter of them is held out of training."""
    docs = _table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    network = train_languages(docs.where(~held_out))
    return identify_language(docs, network).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and list the captures that these hold.

    The pages come without a capture time, so they count as captured a second apart.
    """
    pages = _table(spark, folder, "pages").withColumn(
        "captured_at", F.timestamp_seconds(F.col("page_id").cast("long") + 1_700_000_000)
    )
    return archive_pages(pages, new_output_dir(spark, "web-archive")).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "captured_at",
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Each document's strongest periodic run, and digests of its runs and collapsed text."""
    top = F.get("runs", F.col("strongest"))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    listed = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    return collapse_periodic_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        top.start.alias("start"),
        top.length.alias("length"),
        top.period.alias("period"),
        F.floor(1000 * top.length / top.period).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def closest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches by inner product of every twentieth vector, among all vectors."""
    vectors = _table(spark, folder, "embeddings")
    return top_by_inner_product(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def hard_negative_report(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth vector for its five best positives."""
    return mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)
