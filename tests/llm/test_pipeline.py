"""Every stage of the corpus pipeline, and the whole of it, over small made-up documents."""

import pytest

import corpus_pipeline as pipeline
from tests.llm.support import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
BENCHMARK = prose(900, 40)


def row(doc_id, text, source="a"):
    return (doc_id, text, "en", source, len(text or ""))


def stage(name):
    return dict(pipeline.STAGES)[name]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    items = spark.createDataFrame([("item-1", BENCHMARK)], "item_id string, text string")
    items.write.parquet(f"{path}/benchmark.parquet")
    return path


def texts_after(spark, folder, name, rows):
    result = stage(name)(spark, spark.createDataFrame(rows, SCHEMA), folder)
    assert result.columns == list(pipeline.COLUMNS)
    return sorted(((r.doc_id, r.text) for r in result.collect()), key=repr)


def expected(rows):
    return sorted(((r[0], r[1]) for r in rows), key=repr)


JUNK = "buy now " * 60


def test_quality_judges_rows_not_ids(spark, folder):
    good = [row(i, prose(i, 120)) for i in range(30)] + [row(None, prose(50, 120)), row(7, prose(51, 120))]
    bad = [row(None, JUNK), row(7, JUNK), row(99, JUNK), row(100, None), row(101, "")]
    assert texts_after(spark, folder, "quality rules", good + bad) == expected(good)


def test_one_row_of_each_group_stays(spark, folder):
    text = prose(1, 200)
    near = text.replace(text.split()[90], "changed", 1)
    single = [row(1, text), row(5, prose(5, 80)), row(6, prose(6, 80)), row(None, prose(7, 80)), row(8, None)]
    rows = [*single, row(2, text), row(3, near), row(5, near), row(6, prose(6, 80))]
    kept = texts_after(spark, folder, "near-duplicates", rows)
    # The row that shares its id with another one comes first and stands for the group.
    assert kept == expected([row(5, near), *single[1:]])


def test_passages_are_cut_from_later_documents(spark, folder):
    passage = prose(1, 60)
    rows = [row(1, f"{prose(2, 30)} {passage}"), row(2, f"{passage} {prose(3, 30)}"), row(3, passage), row(4, "")]
    kept = texts_after(spark, folder, "repeated passages", rows)
    assert kept == expected([rows[0], row(2, prose(3, 30))])


def test_benchmark_text_goes_by_row(spark, folder):
    clean = [row(1, prose(1, 100)), row(2, prose(2, 100)), row(None, prose(3, 100)), row(4, None)]
    bad = [row(2, f"{prose(4, 100)} {BENCHMARK}"), row(None, BENCHMARK), row(5, BENCHMARK)]
    assert texts_after(spark, folder, "benchmark decontamination", clean + bad) == expected(clean)


@pytest.mark.parametrize("name", [name for name, _ in pipeline.STAGES])
def test_empty_table(spark, folder, name):
    assert stage(name)(spark, spark.createDataFrame([], SCHEMA), folder).count() == 0


def test_whole_pipeline(spark, tmp_path):
    items = spark.createDataFrame([("item-1", BENCHMARK)], "item_id string, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    good = [row(i, prose(i, 120)) for i in range(20)]
    rows = [*good, row(30, good[3][1]), row(31, JUNK), row(32, f"{prose(60, 60)} {BENCHMARK}"), row(33, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    result = pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in result) == list(range(20))
    assert all(r.whole and r.n_tokens == len(r.ids) > 100 for r in result)
