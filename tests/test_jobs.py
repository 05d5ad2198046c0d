"""Jobs that write tables, run on the small data set of tests/fixture.py and read back."""

import datetime as dt
import json

import pytest

from shelfgraph.plans import jobs, queries
from shelfgraph.plans.erasure import without_customers
from tests import fixture


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("retail"))
    purchases = fixture.purchases(spark)
    purchases.write.parquet(f"{path}/purchases.parquet")
    # made-up correction: customer 6 bought three bags of salt, not one
    salt = purchases.where("customer_id = '6'").withColumn("quantity", purchases.quantity + 2)
    salt.write.parquet(f"{path}/purchase_corrections.parquet")
    fixture.links(spark).write.parquet(f"{path}/customer_locations.parquet")
    fixture.locations(spark).write.parquet(f"{path}/locations.parquet")
    return path


@pytest.fixture(scope="module")
def graph(spark, folder, tmp_path_factory):
    """The folder of a written graph and the report of the job that wrote it."""
    path = str(tmp_path_factory.mktemp("graph"))
    return path, dict(jobs.build_property_graph(spark, folder, path).collect())


COUNTS = {
    "Customer": 7,
    "Product": 5,
    "Transaction": 12,
    "Location": 5,
    "PURCHASED": 12,
    "CONSUMED": 12,
    "SOLD_TO": 7,
    "LOCATED_AT": 7,
    "rejected": 1,
}

EDGES = {
    ("apple", "bread", "1", 1),
    ("apple", "bread", "2", 1),
    ("apple", "milk", "1", 1),
    ("bread", "milk", "1", 1),
    ("bread", "milk", "3", 2),
    ("milk", "tea", "4", 3),
}


def _edges(df):
    return sorted((r.product_id_1, r.product_id_2, r.customer_id, r.purchase_date) for r in df.collect())


def _expected_edges():
    return sorted((a, b, c, dt.date(2024, 1, day)) for a, b, c, day in EDGES)


def test_graph_is_written_with_all_rows(spark, graph):
    path, report = graph
    assert report == COUNTS
    assert {n: spark.read.parquet(f"{path}/{n}").count() for n in COUNTS} == COUNTS


def test_rejected_rows_are_written_with_target_and_reason(spark, folder, tmp_path):
    report = jobs.rejected_rows(spark, folder, str(tmp_path)).collect()
    assert [tuple(r) for r in report] == [("LOCATED_AT", "missing_endpoint", 1)]
    (row,) = spark.read.parquet(f"{tmp_path}/rejected").collect()
    assert (row.target, row.reason) == ("LOCATED_AT", "missing_endpoint")
    assert json.loads(row.row)["customer_id"] == "8"


def test_bought_together_edges_join_the_written_graph(spark, folder, graph):
    path, _ = graph
    assert _edges(jobs.bought_together_edges(spark, folder, path)) == _expected_edges()
    assert _edges(spark.read.parquet(f"{path}/BOUGHT_TOGETHER")) == _expected_edges()
    assert spark.read.parquet(f"{path}/PURCHASED").count() == COUNTS["PURCHASED"]


def test_market_basket_run_writes_pairs_and_edges(spark, folder, tmp_path):
    path = str(tmp_path / "graph")
    jobs.build_property_graph(spark, folder, path)
    result = jobs.market_basket_run(spark, folder, path).collect()
    assert [tuple(r) for r in result] == [("bread", "milk", "fresh", 2)]
    assert _edges(spark.read.parquet(f"{path}/BOUGHT_TOGETHER")) == _expected_edges()
    top = {(r[0], r[1]) for r in spark.read.parquet(f"{path}/top_pairs").collect()}
    assert top == {(a, b) for a, b, _, _ in EDGES}


def test_corrections_keep_one_row_for_each_purchase(spark, folder):
    assert dict(jobs.apply_purchase_corrections(spark, folder).collect()).items() >= {
        name: n for name, n in COUNTS.items() if name != "rejected"
    }.items()


def test_graph_reads_back_as_written(spark, folder):
    report = {r.table_name: (r.row_count, r.identical) for r in jobs.graph_roundtrip(spark, folder).collect()}
    assert report == {name: (n, True) for name, n in COUNTS.items() if name != "rejected"}


def test_an_empty_graph_is_written_and_verified(spark, folder, tmp_path):
    empty = str(tmp_path / "empty")
    for name in ("purchases", "customer_locations", "locations"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    report = jobs.build_property_graph(spark, empty, str(tmp_path / "graph")).collect()
    assert {r.row_count for r in report} == {0}


def test_erased_customers_leave_nothing_behind(spark, folder):
    # Customer 4 bought two products, passed both on, took bread from customer 3 and lives in one place.
    report = {r.table_name: (r.removed, r.row_count) for r in jobs.erase_customers(spark, folder, ["4", "nobody"]).collect()}
    removed = {"Customer": 1, "Transaction": 2, "PURCHASED": 2, "CONSUMED": 2, "SOLD_TO": 3, "LOCATED_AT": 1}
    assert report == {
        name: (removed.get(name, 0), n - removed.get(name, 0)) for name, n in COUNTS.items() if name != "rejected"
    }


def test_rejected_rows_of_erased_customers_go_too(spark, graph):
    path, _ = graph
    tables = jobs.read_graph(spark, path)
    left = without_customers(tables, spark.createDataFrame([("8",)], "customer_id string"))
    assert tables["rejected"].count() == 1 and left["rejected"].count() == 0
    assert left["rejected"].columns == tables["rejected"].columns
