from collections import defaultdict

from shelfgraph.llm import near_duplicates
from shelfgraph.llm.near_duplicates import bag, bag_minhash, near_duplicate_classes, similarity
from shelfgraph.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import ODD_TEXTS, documents, prose


def test_repeated_windows_match_brute_force(spark):
    shared = prose(1, 70)
    texts = [f"{prose(i, 30)} {shared}\n{prose(100 + i, 20)}" for i in range(4)]
    texts += [texts[1], *ODD_TEXTS, *ODD_TEXTS]
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    split = [[w.decode() for w in (t or "").encode().split()] for t in texts]
    first = {}
    for i, words in enumerate(split):
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k : k + 50]), i)
    for i, words in enumerate(split):
        gone = set()
        for k in range(len(words) - 49):
            if first[tuple(words[k : k + 50])] < i:
                gone.update(range(k, k + 50))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[i].text, got[i].n_words, got[i].n_removed) == (kept, len(words), len(gone))
    assert len(got) == len(texts)


def test_null_and_repeated_ids_keep_their_rows(spark):
    text = prose(5, 80)
    docs = documents(spark, [text, text]).selectExpr("if(doc_id = 0, null, 7L) doc_id", "text")
    rows = remove_repeated_passages(docs.union(docs)).collect()
    assert len(rows) == 4 and all(r.n_removed == 0 for r in rows)
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_signatures_estimate_weighted_similarity():
    a = bag((prose(1, 400) + " so it goes on and on" * 9).encode())
    b = bag((prose(1, 400) + " so it goes on and on" * 3).encode())
    x, y = bag_minhash([a, b], 4000)
    assert abs((x == y).mean() - similarity(a, b)) < 0.03


def test_near_duplicate_classes_match_all_pairs(spark):
    base = prose(3, 200).split()
    texts = []
    for i in range(30):
        copy = list(base)
        for k in range(i % 6):
            copy[(17 * i + 31 * k) % 200] = f"changed{i}x{k}"
        texts.append(" ".join(copy))
    texts += [prose(50 + i, 90) for i in range(5)] + [texts[0]] * 3 + ODD_TEXTS + ["word"]
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(spark, texts)).collect()}
    bags = [bag((t or "").encode()) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(bags):
        for j in range(i):
            if similarity(a, bags[j]) >= 0.8 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert got == dict(enumerate(group))
    sizes = defaultdict(int)
    for g in group:
        sizes[g] += 1
    assert max(sizes.values()) > 10


def test_no_documents_have_no_classes(spark):
    assert near_duplicate_classes(documents(spark, ["a"]).limit(0)).count() == 0


def test_blocks_link_the_groups_that_all_pairs_link(spark, monkeypatch):
    """Made-up copies that each lack another passage, so few are close to the typical text."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 50)
    words = prose(1, 200).split()
    texts = [" ".join(words[:at] + words[at + 36 :]) for at in range(164)]
    bags = [near_duplicates.bag(text.encode()) for text in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and near_duplicates.similarity(bags[i], bags[j]) >= 0.8:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    members = [(0, i, int(n.sum()), i) for i, (_, n) in enumerate(bags)]
    found = near_duplicates._links_by_block(
        spark.createDataFrame(members, "bucket long, doc_id long, size long, class_id long"),
        documents(spark, texts).select("doc_id", "text"),
    ).collect()
    linked = list(range(len(texts)))
    for a, b in found:
        low, high = sorted((linked[a], linked[b]))
        linked = [low if g == high else g for g in linked]
    assert linked == group
