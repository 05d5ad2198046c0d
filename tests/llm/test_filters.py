from shelfgraph.llm.decontamination import find_contamination
from shelfgraph.llm.license_scan import NOTICES, scan_licenses
from shelfgraph.llm.quality_rules import RATES, adaptive_fences, judge_quality
from tests.llm.support import ODD_TEXTS, documents, prose


def test_quality_signals_and_verdicts(spark):
    phrase = prose(9, 8)
    texts = [prose(i, 60) for i in range(40)] + [
        f"{phrase} x {phrase} {prose(77, 100)}",
        " ".join(["### buy $$$ now %%%"] * 2 + [prose(78, 30)]),
        *ODD_TEXTS,
    ]
    got = {r.doc_id: r for r in judge_quality(documents(spark, texts)).collect()}
    assert len(got) == len(texts) and all(got[i].kept for i in range(40))
    assert (got[40].n_words, got[40].n_repeat_words, got[40].kept) == (117, 16, True)
    assert (got[41].n_symbols, got[41].base_failed, got[41].kept) == (18, False, False)
    assert [got[42 + i].n_words for i in range(7)] == [0, 0, 0, 1, 2, 1, 400]
    assert got[48].base_failed and got[48].n_repeat_words == 400


def test_words_repeated_in_place_are_rejected(spark):
    # made-up junk: each word six times, so that no phrase of eight words occurs twice
    junk = " ".join(word for word in prose(5, 12).split() for _ in range(6))
    texts = [prose(i, 60) for i in range(40)] + [junk]
    got = {r.doc_id: r for r in judge_quality(documents(spark, texts)).collect()}
    assert all(got[i].kept for i in range(40))
    assert (got[40].n_repeat_words, got[40].base_failed, got[40].kept) == (0, False, False)
    assert got[40].n_twin_words >= 60


def test_small_sources_move_their_fences_by_their_size(spark):
    lengths = [("a", 5.0)] * 300 + [("b", 8.0)] * 50
    rows = [("en", source, *[x if r == "word_length" else 0.0 for r in RATES]) for source, x in lengths]
    rates = spark.createDataFrame(rows, ["lang", "source", *RATES])
    got = {r.source: r.max_word_length for r in adaptive_fences(rates).collect()}
    # 50 documents weigh a fifth: 5 + 3 / 5, and five spreads of 0.5
    assert abs(got["b"] - 8.1) < 1e-9 and abs(got["a"] - 7.5) < 1e-9


def test_benchmark_windows_are_found_whatever_their_case(spark):
    item = prose(1, 20)
    words = item.split()
    texts = [
        f"{prose(2, 50)} {item.upper().replace('É', 'é')} end",
        f"{prose(3, 500)} {' '.join(words[3:16])}",
        " ".join(words[:12]),
        "Tiny, ITEM here",
        *ODD_TEXTS,
    ]
    rows = [("7", item), ("b", "tiny item"), ("n", None), (None, ""), ("7", item)]
    items = spark.createDataFrame(rows, "item_id string, text string")
    got = {r.doc_id: r for r in find_contamination(documents(spark, texts), items).collect()}
    assert (got[1].n_hit, got[1].items, got[1].contaminated) == (13, ["7"], False)
    assert (got[2].n_hit, got[2].contaminated) == (0, False)
    assert (got[3].n_hit, got[3].items, got[3].contaminated) == (2, ["b"], True)
    assert all(got[4 + i].n_hit == 0 for i in range(7)) and len(got) == len(texts)


def test_licence_phrases_and_notices(spark):
    notice = NOTICES["bsd"].replace("source and", "source or")
    texts = ["Under the MIT License, cc-by-NC! under the mit license", f"x {notice} y", *ODD_TEXTS]
    got = {r.doc_id: r for r in scan_licenses(documents(spark, texts)).collect()}
    assert got[0].phrase_starts == [0, 4, 7] and got[0].labels == ["cc-by-nc", "mit"]
    assert got[1].phrase_starts == [] and got[1].labels == ["bsd"] and got[1].score > 0.6
    assert all(got[2 + i].labels == [] for i in range(7))


def test_short_grants_label_a_document_without_counting_as_phrases(spark):
    texts = [
        "This work is licensed under the GNU General Public License, version 3.",
        "Released under the BSD 3-Clause License",
        "Read the GNU General Public License or the GNU Lesser General Public License",
    ]
    got = {r.doc_id: r for r in scan_licenses(documents(spark, texts)).collect()}
    assert [got[i].labels for i in range(3)] == [["gpl"], ["bsd"], []]
    assert [got[i].score for i in range(2)] == [1.0, 1.0] and got[2].score < 0.6
    assert all(r.phrase_starts == [] and r.phrase_labels == [] for r in got.values())


def test_licence_phrases_of_one_or_two_words_are_found(spark):
    docs = documents(spark, ["some cc0 text", "it is public domain now"])
    found = scan_licenses(docs, phrases={"CC0": "cc0", "public domain": "public-domain"})
    got = {r.doc_id: (r.phrase_starts, r.labels) for r in found.collect()}
    assert got == {0: ([1], ["cc0"]), 1: ([2], ["public-domain"])}


def test_notices_and_grants_have_places(spark):
    size = len(NOTICES["bsd"].split())
    texts = [f"one two {NOTICES['bsd']} and more, under the GPL", None]
    got = {r.doc_id: r.spans for r in scan_licenses(documents(spark, texts)).collect()}
    assert [tuple(span) for span in got[0]] == [
        ("bsd", 2, 2 + size, 1.0),
        ("gpl", size + 4, size + 7, 1.0),
    ]
    assert got[1] == []
