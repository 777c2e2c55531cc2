"""Physical plans: columns pruned at the scan, no Python in the hot path, no pairwise joins."""

import os

import pytest

from starloom import jobs
from starloom.plans.staging import stage_lines
from starloom.sources.tables import read_order_lines


def plan_text(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("name", [
    "mart_delivery_performance", "mart_monthly_revenue", "segment_revenue_star", "fanout_diagnosis",
    "fact_constraint_validation", "ingest_feed_csv", "feed_quarantine", "customer_segment_history",
    "duplicate_item_ids", "geography_coordinate_fanout", "order_status_profile",
])
def test_no_python_and_no_pairwise_join(spark, folder, name):
    text = plan_text(getattr(jobs, name)(spark, folder))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def test_dedup_limits_rows_before_the_shuffle(spark, folder):
    text = plan_text(stage_lines(read_order_lines(spark, folder)))
    assert "WindowGroupLimit" in text and "Partial" in text
    partial_at = text.index("Partial")
    assert "Exchange" in text[:partial_at]  # the partial limit sits below (after, in text) the exchange


def test_flat_report_reads_only_needed_columns(spark, folder):
    text = plan_text(jobs.segment_revenue_flat(spark, folder))
    schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    for unused in ("customer_street", "product_image", "customer_email", "product_description"):
        assert unused not in schema
    for used in ("order_item_id", "sales", "market", "source_file"):
        assert used in schema
