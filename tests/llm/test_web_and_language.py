import base64
import hashlib

from shelfgraph.llm.language_id import ByteNetwork, identify_language, train_languages
from shelfgraph.llm.web_archive import archive_pages
from shelfgraph.storage import new_output_dir
from tests.llm.support import ODD_TEXTS, documents


def test_archived_pages_come_back_in_index_order(spark):
    payloads = ["<p>é</p>\r\n\r\nWARC/1.1\r\n", "", None, "same", "same", "same"]
    rows = [(i, f"http://www.b{i % 2}.example/x?{i}", p) for i, p in enumerate(payloads)]
    rows.append((9, None, "no url"))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr(
        "*", "timestamp_seconds(100 - page_id) captured_at"
    )
    got = archive_pages(pages, new_output_dir(spark, "test-warc")).collect()
    assert [r.url_key for r in got] == sorted(r.url_key for r in got)
    by_id = {r.page_id: r for r in got}
    for page, _, html in rows:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (by_id[page].payload_bytes, by_id[page].payload_digest) == (len(payload), digest)
    assert {i: r.refers_to for i, r in by_id.items()} == {
        0: None, 1: 2, 2: None, 3: 5, 4: 5, 5: None, 9: None
    }


def test_languages_are_told_apart_on_unseen_texts(spark):
    # made-up words with the letters typical of two languages
    english = [f"the thing with that other {i} weather they think" * 3 for i in range(40)]
    german = [f"der schnelle zug nach {i} und zwischen schon auch" * 3 for i in range(40)]
    train = documents(spark, english, "en").union(documents(spark, german, "de"))
    network = train_languages(train)
    texts = ["they gather with the others then", "schreiben und machen zwei auch", *ODD_TEXTS, "12 !"]
    got = {r.doc_id: r for r in identify_language(documents(spark, texts), network).collect()}
    assert (got[0].lang_pred, got[1].lang_pred) == ("en", "de")
    assert [got[i].lang_pred for i in (2, 3, 4, 9)] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in got.values())


def test_copies_of_a_text_enter_the_training_sample_once(spark, monkeypatch):
    monkeypatch.setattr(ByteNetwork, "train", lambda texts, labels: texts)
    texts = [f"text {i}" for i in range(200)]
    drawn = train_languages(documents(spark, texts + ["text 7"] * 2000))
    assert drawn == sorted(text.encode() for text in texts)
