"""Each query that has reference SQL returns the same rows as that SQL."""

import pytest

from shelfgraph.plans import queries
from shelfgraph.plans.reference_sql import available, reference_sql
from tests.support import assert_same_rows, duckdb_rows, scale_dir

SCALES = ["sf0.001", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, name, scale):
    base = scale_dir(scale)
    actual = getattr(queries, name)(spark, base).collect()
    expected = duckdb_rows(reference_sql(name), base)
    assert_same_rows(actual, expected)
