import os

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfgraph.llm.byte_bpe import SPLIT, Vocabulary, decode, encode
from shelfgraph.llm.prefix_tokens import PrefixCounter, prefix_token_counts
from shelfgraph.llm.token_archive import archive_corpus, code_lengths
from shelfgraph.storage import new_output_dir
from tests.llm.support import ODD_TEXTS, documents, prose

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [prose(1, 300), "It's 12  o'clock.\n\n== <|endoftext|> ==", *ODD_TEXTS]


def test_bpe_ids_equal_the_reference_encoder_and_decode(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    pieces = Vocabulary.read(path).pieces
    ranks = {piece: i for i, piece in enumerate(pieces)}
    encoder = tiktoken.Encoding(
        "test", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    for row in decode(encode(documents(spark, TEXTS), path), path).collect():
        assert row.ids == encoder.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")


def test_prefix_counts_equal_encoding_each_prefix(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    size = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    steps = np.frombuffer(PrefixCounter(path).word_steps(b"unbelievableness"), dtype=np.int8)
    assert np.cumsum(steps).tolist() == [size("unbelievableness"[: n + 1]) for n in range(16)]
    for row in prefix_token_counts(documents(spark, TEXTS), path, budget=9).collect():
        text = (TEXTS[row.doc_id] or "").encode()
        assert (row.n_bytes, row.n_tokens) == (len(text), size(text.decode()))
        assert sum(np.frombuffer(row.steps, dtype=np.int8)[: row.bytes_in_budget]) <= 9


def test_token_archive_gives_back_all_ids_in_order(spark):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = documents(spark, TEXTS).orderBy(F.desc("doc_id"))
    rows = archive_corpus(docs, path, 1, new_output_dir(spark, "test-archive")).collect()
    start = 0
    for row in sorted(rows):
        ids = tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids + [1]
        assert (row.start, np.frombuffer(row.ids, dtype="<u4").tolist()) == (start, ids)
        start += len(ids)
    assert len(rows) == len(TEXTS)


def test_code_lengths_are_complete_and_limited():
    lengths = code_lengths(2 ** np.arange(40))
    assert lengths.max() == 16 and sum(2.0 ** -lengths.astype(float)) == 1
