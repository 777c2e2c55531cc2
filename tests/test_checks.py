"""Each check finds the fault planted for it and stays quiet on clean tables."""

import pytest
from pyspark.sql import functions as F

from starloom.operators.checks import DataQualityError
from starloom.plans import quality
from starloom.plans.build import WarehouseBuild
from starloom.plans.staging import stage_lines
from starloom.plans.warehouse import Warehouse
from tests.fixture_rows import fixture_lines


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse.from_staged(stage_lines(fixture_lines(spark)))


def test_clean_tables_pass(wh):
    assert quality.fanout_diagnosis(wh.staged, wh.dim_customer, wh.dim_product, wh.dim_geography, wh.dim_shipping).count() == 0
    assert quality.duplicate_dimension_keys(wh).count() == 0
    v = quality.fact_constraint_validation(wh.fact, wh.dim_customer, wh.dim_product, wh.dim_date, wh.dim_geography,
                                           wh.dim_shipping)
    assert {r.rule for r in v.collect()} >= {"pk_duplicate", "fk_customer", "status_too_long"}
    assert v.agg(F.sum("violations")).first()[0] == 0


def test_fanout_found_when_geography_keeps_coordinates(wh):
    # A location dimension keyed on coordinates as well repeats Lima four times.
    jittered = wh.staged.filter("order_city IS NOT NULL").select(
        "order_city", "order_country", "order_region", "latitude").distinct().withColumn("geography_id", F.monotonically_increasing_id())
    found = {r.order_item_id: r.match_count for r in quality.fanout_diagnosis(
        wh.staged, wh.dim_customer, wh.dim_product, jittered, wh.dim_shipping).collect()}
    assert found == {1: 4, 2: 4, 3: 4, 6: 4}


def test_constraint_validation_finds_repeats_and_broken_keys(spark, wh):
    broken = wh.fact.unionByName(wh.fact.filter("order_item_id = 1")).withColumn(
        "product_sk", F.when(F.col("order_item_id") == 2, F.lit(99)).otherwise(F.col("product_sk")))
    v = {r.rule: r.violations for r in quality.fact_constraint_validation(
        broken, wh.dim_customer, wh.dim_product, wh.dim_date, wh.dim_geography, wh.dim_shipping).collect()}
    assert v["pk_duplicate"] == 1 and v["fk_product"] == 1
    assert sum(v.values()) == 2


def test_duplicate_dimension_keys_found(spark, wh):
    doubled = Warehouse(wh.staged)
    # A cached table set on the instance replaces the built one.
    doubled.__dict__["dim_customer"] = wh.dim_customer.unionByName(wh.dim_customer.filter("customer_id = 3"))
    got = [(r.dimension, r.natural_key, r.versions) for r in quality.duplicate_dimension_keys(doubled).collect()]
    assert ("customer", "3", 2) in got


def test_orphans_counted(wh):
    orphaned = wh.fact.withColumn("customer_sk", F.when(F.col("order_item_id") == 4, None).otherwise(F.col("customer_sk")))
    assert quality.orphan_fact_count(orphaned).first().orphaned_rows == 1


def test_build_refuses_to_publish_on_fanout(spark, workdir):
    lines = fixture_lines(spark)
    build = WarehouseBuild(spark, workdir)
    # Made-up fault for the test: a second product row with the same natural key.
    from starloom.plans import dimensions

    original = dimensions.build_dim_product
    try:
        dimensions.build_dim_product = lambda staged: original(staged).unionByName(original(staged))
        with pytest.raises(DataQualityError):
            build.run(lines)
    finally:
        dimensions.build_dim_product = original
    import os

    assert not os.path.exists(os.path.join(workdir, "published"))


def test_build_publishes_and_resumes(spark, workdir):
    lines = fixture_lines(spark)
    build = WarehouseBuild(spark, workdir, run_id="r1")
    first = {r.step: r.rows for r in build.run(lines).collect()}
    assert first["warehouse.fact_orders"] == 6
    again = WarehouseBuild(spark, workdir, run_id="r1").run(lines).collect()
    assert all(r.status in ("reused", "passed") for r in again)
    assert {r.step: r.rows for r in again} == first
