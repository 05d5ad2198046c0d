"""Physical plans: no cartesian products, no Python evaluation, filters at the scan."""

import pytest

from shelfgraph.plans import queries
from tests.support import scale_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["basket_pairs", "pair_counts", "nearest_customers", "node_similarity", "customer_nodes"])
def test_no_cartesian_product_or_python(spark, name):
    plan = _plan(getattr(queries, name)(spark, scale_dir("sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_resale_filter_reaches_the_scan(spark):
    plan = _plan(queries.extract_resales(spark, scale_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(buying_customer_id), IsNotNull(selling_date)]" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(queries.sold_to_edges(spark, scale_dir("sf0.001")))
    assert "ReadSchema: struct<customer_id:string,buying_customer_id:string,selling_date:date>" in plan
