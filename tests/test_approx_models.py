"""Sketch estimates stay within their stated error; the risk models beat chance on held-out lines."""

import os

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from starloom import jobs
from starloom.plans.models import FRAUD_CATEGORIES, FRAUD_NUMBERS, _pipeline, held_out_auc, late_delivery_risk_model, suspected_fraud_scoring
from starloom.plans.staging import stage_lines
from starloom.sources.tables import read_order_lines


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_customers_within_five_percent(spark, folder):
    staged = stage_lines(read_order_lines(spark, folder)).filter(
        "customer_id IS NOT NULL AND order_date_dateorders IS NOT NULL")
    exact = {(r.market, r.year): r.n for r in staged.groupBy(
        "market", F.year("order_date_dateorders").alias("year")).agg(F.count_distinct("customer_id").alias("n")).collect()}
    got = jobs.approx_distinct_customers_by_market(spark, folder).collect()
    assert {(r.market, r.year) for r in got} == set(exact)
    for r in got:
        assert abs(r.approx_customers - exact[(r.market, r.year)]) <= 0.05 * exact[(r.market, r.year)]


def test_monthly_orders_within_five_percent_and_same_groups(spark, folder):
    mart = {(r.year, r.month, r.market): r for r in jobs.mart_monthly_revenue(spark, folder).collect()}
    got = jobs.approx_monthly_distinct_orders(spark, folder).collect()
    assert {(r.year, r.month, r.market) for r in got} == set(mart)
    for r in got:
        m = mart[(r.year, r.month, r.market)]
        assert r.exact_lines == m.total_line_items
        assert abs(r.approx_orders - m.total_orders) <= 0.05 * m.total_orders


def test_delay_quantiles_rank_within_one_percent(spark, folder):
    from starloom.plans.warehouse import Warehouse

    wh = Warehouse.from_export(spark, folder)
    delays = wh.fact.join(wh.dim_shipping, "shipping_id").filter("delay_days IS NOT NULL")
    by_mode = {}
    for r in delays.select("shipping_mode", "delay_days").collect():
        by_mode.setdefault(r.shipping_mode, []).append(r.delay_days)
    for r in jobs.approx_delay_quantiles_by_mode(spark, folder).collect():
        values = sorted(by_mode[r.shipping_mode])
        n = len(values)
        assert r.lines == n
        for q, got in ((0.5, r.p50_delay), (0.9, r.p90_delay)):
            below = sum(v < got for v in values)
            at_or_below = sum(v <= got for v in values)
            target = q * n
            assert below - 0.01 * n - 1 <= target <= at_or_below + 0.01 * n + 1


def test_models_score_every_line_and_beat_chance(spark, folder):
    staged = stage_lines(read_order_lines(spark, folder))
    late = late_delivery_risk_model(staged)
    assert late.scores.count() == staged.count()
    assert late.scores.filter((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
    assert held_out_auc(late) > 0.6
    fraud = suspected_fraud_scoring(staged)
    assert fraud.scores.filter(F.col("risk").isNull()).count() == 0
    assert held_out_auc(fraud) > 0.5


def test_values_of_all_attributes_are_counted_in_one_pass():
    stages = _pipeline(FRAUD_CATEGORIES, FRAUD_NUMBERS, "is_fraud").getStages()
    assert [s.getInputCols() for s in stages if isinstance(s, StringIndexer)] == [FRAUD_CATEGORIES]
