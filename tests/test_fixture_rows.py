"""Hand-worked results on the small edge-case table."""

import datetime as dt
from decimal import Decimal as D

import pytest

from starloom.plans import quality, reports
from starloom.plans.staging import stage_lines
from starloom.plans.warehouse import Warehouse
from tests.fixture_rows import fixture_lines


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse.from_staged(stage_lines(fixture_lines(spark)))


def test_staging_keeps_last_copy_and_nulls_bad_time(wh):
    rows = {r.order_item_id: r for r in wh.staged.collect()}
    assert len(rows) == 7
    assert rows[1].sales == 10.0
    assert [i for i, r in rows.items() if r.order_date_dateorders is None] == [6]


def test_calendar_is_gapless(wh):
    days = wh.dim_date.orderBy("date_id").collect()
    assert [d.date_id for d in days] == [20161230, 20161231, 20170101, 20170102]
    jan1 = days[2]
    assert (jan1.month_name, jan1.day_name, jan1.day_of_week, jan1.quarter) == ("January", "Sunday", 0, 1)
    assert jan1.full_date == dt.date(2017, 1, 1)


def test_geography_minimum_state_and_mean_coordinates(wh):
    got = [(r.geography_id, r.order_city, r.order_state, r.latitude) for r in wh.dim_geography.orderBy("geography_id").collect()]
    assert got == [(1, "São Paulo", "SP", D("2.0000")), (2, "Lima", "Callao", D("1.0003"))]


def test_shipping_keeps_null_combinations(wh):
    rows = wh.dim_shipping.collect()
    assert len(rows) == 6
    assert sum(r.shipping_mode is None for r in rows) == 1
    assert sorted(r.shipping_id for r in rows) == list(range(1, 7))


def test_customer_latest_line_wins_with_null_time_latest(wh):
    got = {r.customer_id: (r.customer_name, r.segment, r.zipcode) for r in wh.dim_customer.collect()}
    assert got == {1: ("Ann Lee", "Corporate", None), 2: (None, "Consumer", "725"), 3: ("Cy Fox", "Consumer", "10001")}


def test_product_latest_price(wh):
    got = {r.product_id: r.product_price for r in wh.dim_product.collect()}
    assert got == {100: D("12.00"), 200: D("25.00")}


def test_fact_links_and_rounding(wh):
    facts = {r.order_item_id: r for r in wh.fact.collect()}
    assert sorted(facts) == [1, 2, 3, 4, 5, 6]
    assert facts[1].profit == D("1.01")
    assert facts[5].geography_id is None
    assert facts[6].date_id is None and facts[6].shipping_id is None


def test_delivery_mart(wh):
    rows = {(r.shipping_mode, r.delivery_status): r for r in wh.mart_delivery_performance.collect()}
    late = rows[("Standard Class", "Late delivery")]
    assert (late.total_orders, late.late_orders, late.late_rate_pct, late.avg_delay_days, late.min_delay_days,
            late.max_delay_days) == (3, 3, D("100.0"), D("1.67"), 1, 2)
    early = rows[("Standard Class", "Advance shipping")]
    assert (early.total_orders, early.late_orders, early.late_rate_pct, early.avg_delay_days) == (1, 0, D("0.0"), D("-2.00"))


def test_product_mart(wh):
    rows = {r.category_name: tuple(r)[2:] for r in wh.mart_product_profitability.collect()}
    assert rows["Fishing"] == (3, 3, D("34.00"), D("6.01"), D("2.00"), D("17.3"), D("1.7"))
    assert rows["Cardio"] == (3, 4, D("85.00"), D("1.00"), D("0.33"), D("5.0"), D("3.3"))


def test_monthly_mart_counts_orders_and_lines(wh):
    rows = {(r.year, r.month): tuple(r)[5:] for r in wh.mart_monthly_revenue.collect()}
    assert rows[(2016, 12)] == (1, 2, D("50.00"), D("-2.99"), D("0.0"), D("5.0"), 2)
    assert rows[(2017, 1)] == (2, 2, D("32.00"), D("8.00"), D("25.0"), D("2.5"), 1)


def test_yearly_totals(wh):
    got = [tuple(r) for r in reports.yearly_totals(wh.fact, wh.dim_date).collect()]
    assert got == [(2016, 2, D("50"), D("-3")), (2017, 3, D("44"), D("10"))]


def test_lateness_by_mode_is_unweighted(wh):
    got = {r.shipping_mode: tuple(r)[1:] for r in reports.lateness_by_mode(wh.mart_delivery_performance).collect()}
    assert got["Standard Class"] == (4, 3, D("50.0"), D("-0.17"))


def test_segment_revenue_flat_and_star_differ(wh):
    flat = {(r.year, r.customer_segment): r.revenue for r in reports.segment_revenue_flat(wh.staged).collect()}
    assert flat == {(2016, "Consumer"): D("50.00"), (2017, "Consumer"): D("32.00"), (2017, "Corporate"): D("12.00"),
                    (2017, "Home Office"): D("12.00")}
    star = reports.segment_revenue_star(wh.fact, wh.dim_date, wh.dim_geography, wh.dim_customer).collect()
    assert {(r.year, r.customer_segment): r.revenue for r in star} == {
        (2016, "Corporate"): D("50.00"), (2017, "Consumer"): D("20.00"), (2017, "Corporate"): D("12.00")}
    gaps = reports.segment_revenue_flat_vs_star(reports.segment_revenue_flat(wh.staged),
                                                reports.segment_revenue_star(wh.fact, wh.dim_date, wh.dim_geography,
                                                                             wh.dim_customer)).collect()
    assert {(r.year, r.customer_segment): r.revenue_gap for r in gaps} == {
        (2016, "Consumer"): D("50.00"), (2016, "Corporate"): D("-50.00"), (2017, "Consumer"): D("12.00"),
        (2017, "Home Office"): D("12.00")}


def test_orphan_check_misses_dropped_line(wh):
    assert quality.orphan_fact_count(wh.fact).first().orphaned_rows == 0
    rec = quality.staged_vs_fact_reconciliation(wh.staged, wh.fact).first()
    assert (rec.staged_rows, rec.dropped_no_customer, rec.fact_rows) == (7, 1, 6)
    assert rec.staged_rows == rec.dropped_no_customer + rec.dropped_no_product + rec.fact_rows


def test_report_orders(wh):
    ranked = [r.late_rate_pct for r in reports.late_rate_ranking(wh.mart_delivery_performance).collect()]
    assert ranked == sorted(ranked, reverse=True)
    trend = [(r.year, r.month) for r in reports.monthly_trend_report(wh.mart_monthly_revenue).collect()]
    assert trend == sorted(trend)
    listing = [r.shipping_mode for r in reports.shipping_listing(wh.dim_shipping).collect()]
    assert listing[-1] is None and listing[:-1] == sorted(listing[:-1])


def test_city_state_dependency_lists_lima(wh):
    got = [(r.order_city, r.state_count) for r in quality.city_state_dependency(wh.staged).collect()]
    assert got == [("Lima", 2)]


def _lines_with(spark, **changes):
    from pyspark.sql import functions as F

    lines = fixture_lines(spark)
    for column, expr in changes.items():
        lines = lines.withColumn(column, expr(F))
    return lines


def test_measure_that_does_not_fit_fails_the_load(spark):
    from pyspark.errors import PySparkException

    # Made-up fault for the test: a discount rate given as a percentage far beyond decimal(6,4).
    lines = _lines_with(spark, order_item_discount_rate=lambda F: F.when(F.col("order_item_id") == 4, 100.0)
                        .otherwise(F.col("order_item_discount_rate")))
    wh = Warehouse.from_staged(stage_lines(lines))
    with pytest.raises(PySparkException):
        wh.fact.collect()


def test_calendar_of_undated_lines_is_empty(spark):
    lines = _lines_with(spark, order_date_dateorders=lambda F: F.lit(None).cast("string"))
    assert Warehouse.from_staged(stage_lines(lines)).dim_date.count() == 0


def test_line_without_product_is_dropped(spark):
    lines = _lines_with(spark, product_card_id=lambda F: F.when(F.col("order_item_id") == 2, None)
                        .otherwise(F.col("product_card_id")))
    facts = Warehouse.from_staged(stage_lines(lines)).fact
    assert sorted(r.order_item_id for r in facts.collect()) == [1, 3, 4, 5, 6]


def test_state_and_market_minimums_are_independent(spark):
    from starloom.plans.dimensions import build_dim_geography

    rows = spark.createDataFrame(
        [("X", "A", "C", "R", "USCA", 1.0, 1.0), ("X", "B", "C", "R", "LATAM", 3.0, 1.0)],
        "order_city string, order_state string, order_country string, order_region string, market string, "
        "latitude double, longitude double",
    )
    got = build_dim_geography(rows).collect()
    assert [(r.order_state, r.market, r.latitude) for r in got] == [("A", "LATAM", D("2.0000"))]


def test_dedup_audit_and_null_census(spark):
    from starloom.plans.staging import dedup_audit, timestamp_null_census

    lines = fixture_lines(spark)
    assert tuple(dedup_audit(lines).first()) == (8, 7, 1)
    assert timestamp_null_census(lines).first().order_date_nulls == 1
