import random

import pytest

from shelfgraph.llm.periodic_runs import collapse_periodic_runs
from tests.llm.support import ODD_TEXTS, documents, prose


def runs_by_definition(words):
    """Every run, found by comparing the text with itself at every distance."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            if i > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            i += i == start or words[i : i + 1] != words[i + period : i + period + 1]
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up_text(seed):
    """Random words with stretches that repeat, some of them repeated within themselves."""
    rng = random.Random(seed)
    alphabet = "abcdefghijklmnopqrstuvwxyz"[: rng.choice([1, 2, 3, 26])]
    words = rng.choices(alphabet, k=rng.randint(0, 150))
    for _ in range(rng.randint(0, 3)):
        period = rng.choices(alphabet, k=rng.randint(1, 40))
        if rng.random() < 0.5:
            period = period[:2] * rng.randint(1, 9) + period[2:5]
        at = rng.randint(0, len(words))
        words[at:at] = (period * 9)[: rng.randint(1, 5 * len(period) + 20)]
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    return [made_up_text(seed) for seed in range(400)]


def test_runs_equal_those_of_a_plain_search(spark, texts):
    found = collapse_periodic_runs(documents(spark, texts)).collect()
    assert len(found) == len(texts)
    assert sum(len(row.runs) > 0 for row in found) > 100
    for row in found:
        words = texts[row.doc_id].split()
        runs = runs_by_definition(words)
        assert [tuple(run) for run in row.runs] == runs
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in dropped)
        if runs:
            most = max(n / q for _, n, q in runs)
            best = runs[row.strongest]
            assert best[1] / best[2] == most
            assert all(n / q < most for _, n, q in runs[: row.strongest])


def test_odd_texts(spark):
    rows = collapse_periodic_runs(documents(spark, ODD_TEXTS)).collect()
    found = {row.doc_id: (row.text, [tuple(run) for run in row.runs]) for row in rows}
    assert [found[i][0] for i in range(4)] == ["", "", "", "word"]
    assert all(not found[i][1] for i in range(6))
    assert found[6] == ("so", [(0, 400, 1)])


def test_long_text_with_a_long_period(spark):
    passage, frame = prose(1, 9000), prose(2, 50)
    row = collapse_periodic_runs(documents(spark, [f"{frame} {passage} {passage} {passage}"])).first()
    assert [tuple(run) for run in row.runs] == [(50, 27000, 9000)]
    assert row.text == f"{frame} {passage}"


def test_empty_table(spark):
    assert collapse_periodic_runs(documents(spark, ["a"]).where("false")).count() == 0
