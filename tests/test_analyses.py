"""Analyses compared with a plain reading of the same rules over the staged lines."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from starloom.plans import analyses
from starloom.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark, sf_small):
    return Warehouse.from_export(spark, sf_small)


@pytest.fixture(scope="module")
def sold(wh):
    return wh.staged.where("customer_id is not null and product_card_id is not null")


def cents(value):
    return Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP) if value is not None else Decimal(0)


def revenue_by_month(lines):
    sums = defaultdict(Decimal)
    for r in lines:
        if r.order_date_dateorders and r.market is not None:
            sums[r.order_date_dateorders.year, r.order_date_dateorders.month, r.market] += cents(r.sales)
    return sums


def test_forecast_beats_repeating_the_last_month(wh):
    found = analyses.product_demand_forecast(wh.fact, wh.dim_product).collect()
    products = {r.product_sk: r.product_id for r in wh.dim_product.collect()}
    units = Counter()
    for r in wh.fact.where("date_id is not null").collect():
        units[products[r.product_sk], r.date_id // 10000 * 12 + r.date_id // 100 % 100 - 1] += r.quantity or 0
    last = max(m for _, m in units)
    number = lambda r: r.month.year * 12 + r.month.month - 1
    assert sorted((r.product_id, number(r)) for r in found) == sorted((p, m) for p in products.values() for m in range(last - 2, last + 4))
    tested = [r for r in found if number(r) <= last]
    assert all(r.actual_units == units[r.product_id, number(r)] for r in tested)
    assert all(r.actual_units is None for r in found if number(r) > last) and all(r.forecast_units >= 0 for r in found)
    error = sum(abs(r.forecast_units - r.actual_units) for r in tested)
    assert error <= sum(abs(units[r.product_id, last - 3] - r.actual_units) for r in tested)
    total = sum(r.actual_units for r in tested)
    assert total / 2 <= sum(r.forecast_units for r in tested) <= 2 * total


def test_lines_in_transit_equal_a_count_day_by_day(spark, wh, sold):
    some = sold.where("order_item_id % 7 = 0").withColumn("market", F.when(F.col("market") != "Africa", F.col("market")))
    days = wh.dim_date.where("year = 2020")
    some = some.where("year(order_date_dateorders) = 2020")
    found = {(r.full_date, r.market): tuple(r[2:]) for r in analyses.lines_in_transit_by_day(some, days).collect()}
    lines = [r for r in some.collect() if r.order_date_dateorders and r.shipping_date_dateorders]
    expected = {(d.full_date, m): [0, 0, Decimal(0)] for d in days.collect() for m in {r.market for r in lines}}
    for r in lines:
        day, end = r.order_date_dateorders.date(), r.shipping_date_dateorders.date()
        start = day
        while day < end:
            if (day, r.market) in expected:
                cell = expected[day, r.market]
                cell[0] += 1
                cell[1] += r.days_for_shipment_scheduled is not None and (day - start).days >= r.days_for_shipment_scheduled
                cell[2] += cents(r.sales)
            day += dt.timedelta(1)
    assert found == {k: tuple(v) for k, v in expected.items()}


def test_subtotals_count_orders_anew_on_each_level(spark, wh):
    unmarked = wh.dim_geography.withColumn("market", F.when(F.col("market") != "Africa", F.col("market")))
    found = analyses.revenue_subtotals(wh.fact, wh.dim_date, unmarked).collect()
    days = {r.date_id: (r.year, r.month) for r in wh.dim_date.collect()}
    places = {r.geography_id: (r.market, r.order_region) for r in unmarked.collect()}
    groups = defaultdict(list)
    for r in wh.fact.collect():
        if r.date_id in days and r.geography_id in places:
            (year, month), (market, region) = days[r.date_id], places[r.geography_id]
            for time in (("all", None, None), ("year", year, None), ("month", year, month)):
                for place in (("all", None, None), ("market", market, None), ("region", market, region)):
                    groups[time[0], place[0], *time[1:], *place[1:]].append(r)
    expected = {k: (len({r.order_id for r in v}), len({r.customer_sk for r in v}), len(v), sum(r.sales or 0 for r in v), sum(r.profit or 0 for r in v)) for k, v in groups.items()}
    assert {tuple(r[:6]): tuple(r[6:]) for r in found} == expected and len(found) == len(expected)


def test_sessions_end_after_a_long_pause(spark, sold):
    rows = [(1, "2020-01-01 00:00", 1, 5.0), (1, "2020-01-31 00:00", 2, None), (1, "2020-03-01 00:01", 3, 1.005), (1, "2020-03-01 00:01", 3, 1.0), (2, None, 4, 1.0), (2, "2020-01-01 10:00", 5, 2.0)]
    table = spark.createDataFrame(rows, f"customer_id bigint, {analyses.TIME} string, order_id bigint, sales double").withColumn(analyses.TIME, F.to_timestamp_ntz(analyses.TIME))
    found = sorted(tuple(r) for r in analyses.customer_purchase_sessions(table).collect())
    at = lambda text: dt.datetime.fromisoformat(text)
    assert found == [
        (1, 1, at("2020-01-01"), at("2020-01-31"), 2, 2, Decimal("5.00")),
        (1, 2, at("2020-03-01 00:01"), at("2020-03-01 00:01"), 1, 2, Decimal("2.01")),
        (2, 1, at("2020-01-01 10:00"), at("2020-01-01 10:00"), 1, 1, Decimal("2.00")),
    ]
    whole = analyses.customer_purchase_sessions(sold).agg(F.sum("lines")).first()[0]
    assert whole == sold.where(f"{analyses.TIME} is not null").count()


def test_pairs_of_products_equal_a_count_order_by_order(spark, sold):
    found = {tuple(r[:2]): tuple(r[2:]) for r in analyses.products_bought_together(sold).collect()}
    baskets = defaultdict(set)
    for r in sold.select("order_id", "product_card_id").collect():
        baskets[r[0]].add(r[1])
    alone = Counter(p for b in baskets.values() for p in b)
    pairs = Counter((a, b) for basket in baskets.values() for a in basket for b in basket if a < b)
    assert pairs
    assert found == {(a, b): (n, alone[a], alone[b], pytest.approx(n * len(baskets) / (alone[a] * alone[b]))) for (a, b), n in pairs.items()}


def test_customers_who_return_by_month_of_their_first_order(spark, sold):
    rows = [(1, "2020-11-30 23:59", 5.0), (1, "2021-01-01 00:00", 1.005), (2, "2020-11-01 00:00", None), (3, "2020-11-05 00:00", 1.0), (4, "2021-02-01 00:00", 2.0), (5, None, 9.0)]
    table = spark.createDataFrame(rows, f"customer_id bigint, {analyses.TIME} string, sales double").withColumn(analyses.TIME, F.to_timestamp_ntz(analyses.TIME))
    found = sorted(tuple(r) for r in analyses.customer_retention_cohorts(table).collect())
    day = lambda y, m: dt.date(y, m, 1)
    assert found == [
        (day(2020, 11), 0, 3, 3, Decimal("100.0"), Decimal("6.00")), (day(2020, 11), 1, 3, 0, Decimal("0.0"), Decimal("0.00")),
        (day(2020, 11), 2, 3, 1, Decimal("33.3"), Decimal("1.01")), (day(2020, 11), 3, 3, 0, Decimal("0.0"), Decimal("0.00")),
        (day(2021, 2), 0, 1, 1, Decimal("100.0"), Decimal("2.00")),
    ]
    dated = [r for r in sold.collect() if r.order_date_dateorders]
    whole = analyses.customer_retention_cohorts(sold).collect()
    assert sum(r.revenue for r in whole) == sum(cents(r.sales) for r in dated)
    assert sum(r.cohort_customers for r in whole if r.months_since == 0) == len({r.customer_id for r in dated})
    assert analyses.customer_retention_cohorts(table.where("false")).isEmpty()


def test_subtotals_do_not_repeat_lines_for_their_levels(wh):
    found = analyses.revenue_subtotals(wh.fact, wh.dim_date, wh.dim_geography)
    assert "Expand" not in found._jdf.queryExecution().toString()
