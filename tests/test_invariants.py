"""Results do not depend on the partition count, and the marts reconcile with the fact."""

import os

import pytest
from pyspark.sql import functions as F

from starloom import jobs
from tests.oracle import normalized


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("name", ["build_dim_customer", "load_fact_orders", "mart_monthly_revenue", "customer_segment_history"])
def test_same_result_for_any_partition_count(spark, folder, name):
    results = []
    for partitions in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            results.append(normalized([tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_product_mart_covers_every_fact(spark, folder):
    fact = jobs.load_fact_orders(spark, folder)
    mart = jobs.mart_product_profitability(spark, folder)
    totals = mart.agg(F.sum("total_orders"), F.sum("total_revenue"), F.sum("total_units_sold")).first()
    facts = fact.agg(F.count(F.lit(1)), F.sum("sales"), F.sum("quantity")).first()
    assert tuple(totals) == tuple(facts)


def test_fact_is_staged_lines_with_both_keys(spark, folder):
    staged = jobs.stage_order_lines(spark, folder)
    fact = jobs.load_fact_orders(spark, folder)
    expected = staged.filter("customer_id IS NOT NULL AND product_card_id IS NOT NULL").select("order_item_id")
    assert expected.exceptAll(fact.select("order_item_id")).count() == 0
    assert fact.select("order_item_id").exceptAll(expected).count() == 0
