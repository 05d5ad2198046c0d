"""Undirected projections: both directions, loops, and parallel edges counted once."""

from shelfgraph.operators.projection import project_resale_graph
from shelfgraph.plans.jobs import _same_rows


def test_resales_are_counted_in_one_direction(spark, capsys):
    sales = spark.createDataFrame(
        [("2", "1"), ("1", "2"), ("1", "2"), ("3", "3"), ("3", "10")], "selling_customer_id string, buying_customer_id string"
    )
    projected = project_resale_graph(sales)
    assert sorted(map(tuple, projected.collect())) == [("1", "2", 3), ("10", "3", 1), ("2", "1", 3), ("3", "10", 1), ("3", "3", 2)]
    projected.explain()
    assert "Union" not in capsys.readouterr().out


def test_tables_are_compared_with_their_repeats(spark):
    table = lambda *rows: spark.createDataFrame(list(rows), "id string, x double")
    rows = [("a", 1.0), ("a", 1.0), (None, float("nan")), ("b", None)]
    assert _same_rows(table(*rows), table(*reversed(rows)))
    assert not _same_rows(table(*rows), table(*rows[1:]))
    assert not _same_rows(table(*rows), table(*rows[1:], ("b", None)))
