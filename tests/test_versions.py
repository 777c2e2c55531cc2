"""Customer versions and facts pointing at them, against a plain reading of the same rules."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from starloom.operators.history import fill_gaps
from starloom.plans.dimensions import customer_values
from starloom.plans.versions import CUSTOMER_COLUMNS, TIME, customer_versions, load_fact_with_versions
from starloom.plans.warehouse import Warehouse


def plain_versions(lines):
    """{customer: [(values, valid_from, valid_to)]} from (customer, time, id, values with the zip code last)."""
    found = {}
    for customer in {r[0] for r in lines}:
        mine = [r for r in lines if r[0] == customer]
        mine = sorted([r for r in mine if r[1]] or mine, key=lambda r: (r[1] or dt.datetime.min, r[2]))
        zips = [r[3][-1] for r in mine]
        filled = [next((z for z in [*zips[i::-1], *zips[i:]] if z is not None), None) for i in range(len(zips))]
        latest = {r[1]: (*r[3][:-1], z) for r, z in zip(mine, filled)}
        runs = []
        for time, values in latest.items():
            if not runs or runs[-1][0] != values:
                runs.append((values, time))
        ends = [r[1] for r in runs[1:]] + [None]
        found[customer] = [(*r, end) for r, end in zip(runs, ends)]
    return found


@pytest.mark.parametrize("threads", ["8", "2"])
def test_versions_and_facts_follow_the_rules(spark, sf_small, threads):
    wh = Warehouse.from_export(spark, sf_small)
    # One busy customer with a third of all lines, zip codes that change, and customers without any order time.
    busy = wh.staged.withColumn("customer_id", F.when(F.col("order_item_id") % 3 == 0, 1).otherwise(F.col("customer_id")))
    busy = busy.withColumn("customer_zipcode", F.when(F.col("order_item_id") % 50 == 0, F.col("order_item_id") % 7).otherwise(F.col("customer_zipcode")))
    busy = busy.withColumn(TIME, F.when(F.col("customer_id") % 40 != 2, F.col(TIME)))
    spark.conf.set("spark.sql.shuffle.partitions", threads)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        staged = Warehouse.from_staged(busy).staged
        versions = customer_versions(staged).cache()
        rows = versions.collect()
        facts = load_fact_with_versions(staged, versions, wh.dim_product, wh.dim_geography, wh.dim_shipping)
        facts = {r.order_item_id: r for r in facts.collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", "8")

    given = staged.where("customer_id is not null").select("customer_id", TIME, "order_item_id", F.struct(*customer_values()), "product_card_id").collect()
    expected = plain_versions([(r[0], r[1], r[2], tuple(r[3])) for r in given])
    found = {}
    for r in sorted(rows, key=lambda r: (r.customer_id, r.valid_from or dt.datetime.min)):
        found.setdefault(r.customer_id, []).append((tuple(r[2:8]), r.valid_from, r.valid_to))
        assert r.is_current == (r.valid_to is None)
    assert found == expected
    assert sorted(r.customer_sk for r in rows) == list(range(1, len(rows) + 1))

    key = {(r.customer_id, r.valid_from): r.customer_sk for r in rows}
    assert len(facts) == sum(r.product_card_id is not None for r in given)
    for customer, time, item, _, product in given:
        if product is not None:
            current = [v for v in expected[customer] if time is None and v[2] is None or time and v[1] and v[1] <= time and (v[2] is None or time < v[2])]
            assert len(current) == 1
            assert facts[item].customer_sk == key[customer, current[0][1]]
            assert (facts[item].customer_id, facts[item].valid_from) == (customer, current[0][1])


def test_gaps_take_the_nearest_earlier_value_else_the_nearest_later(spark):
    rows = [(1, 1, None), (1, 2, None), (1, 3, "a"), (1, 4, None), (1, 5, "b"), (1, 6, None), (2, 1, None), (3, 9, "c")]
    table = spark.createDataFrame(rows, "k int, t int, v string").repartition(3)
    found = fill_gaps(table, "k", [F.col("t")], "v").orderBy("k", "t").collect()
    assert [r.v for r in found] == ["a", "a", "a", "a", "b", "b", None, "c"]


def test_filling_reads_no_row_of_a_busy_key_again_for_every_row(spark):
    table = spark.createDataFrame([(1, t, None if t % 9 else "a") for t in range(50)], "k int, t int, v string")
    plan = fill_gaps(table, "k", [F.col("t")], "v")._jdf.queryExecution().optimizedPlan().toString()
    windows = re.findall(r"windowspecdefinition\(.*?specifiedwindowframe\(.*?\)\)", plan)
    over_rows = [w for w in windows if "__pos" in w]
    assert over_rows and not [w for w in over_rows if "unboundedfollowing" in w]


def test_customer_columns_are_those_the_attributes_need(spark):
    empty = spark.createDataFrame([], ", ".join(f"{c} {'double' if c == 'customer_zipcode' else 'string'}" for c in CUSTOMER_COLUMNS))
    assert len(empty.select(*customer_values()).columns) == 6
