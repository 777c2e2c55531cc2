"""Stored tables kept current by delivered files: restarts, late files, small deliveries, rebuilds."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from starloom.operators.dedup import part_repeated
from starloom.operators.partitioned import PART, StoredTables
from starloom.plans.staging import export_versions
from starloom.plans.updates import StagingUpdates, WarehouseUpdates
from starloom.plans.warehouse import Warehouse
from starloom.sources.tables import SOURCE_COLUMN_NAMES, SOURCE_COLUMNS, read_feed_deliveries, read_order_feed

DIMENSIONS = {
    "dim_customer": ("customer_sk", ["customer_id"]),
    "dim_product": ("product_sk", ["product_id"]),
    "dim_geography": ("geography_id", ["order_city", "order_country", "order_region"]),
    "dim_shipping": ("shipping_id", ["shipping_mode", "delivery_status", "days_for_shipment_scheduled", "days_for_shipping_real"]),
}
MARTS = ["mart_delivery_performance", "mart_product_profitability", "mart_monthly_revenue"]


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def given(spark, sf_small):
    return Warehouse.from_export(spark, sf_small), read_order_feed(spark, sf_small), read_feed_deliveries(spark, sf_small)


def named_facts(fact, dims):
    """The fact with natural keys in place of surrogate keys."""
    for name, (key, natural) in DIMENSIONS.items():
        named = dims(name).select(key, F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in natural]).alias(name))
        fact = fact.join(named, key, "left").drop(key)
    return fact


def small_file(spark, name, rows):
    """A drop file made up for the test, with the columns of ``rows``."""
    columns = list(rows[0])
    text = [",".join(columns)] + [",".join("" if r[c] is None else f'"{r[c]}"' for c in columns) for r in rows]
    return spark.createDataFrame([(name, i + 1, t.encode("latin-1", "replace")) for i, t in enumerate(text)], "file_name string, line_no bigint, raw binary")


def delivered(spark, *files):
    return spark.createDataFrame([(name, at, 1, "sender", None) for name, at in files],
                                 "file_name string, delivered_at timestamp_ntz, declared_rows bigint, sender string, checksum string")


def as_export_text(row):
    """A staged line as the text fields of a drop file."""
    values = {c: row[c] for c in SOURCE_COLUMN_NAMES if c in row}
    for c in ("order_date_dateorders", "shipping_date_dateorders"):
        if values[c] is not None:
            values[c] = f"{values[c]:%m/%d/%Y %H:%M}"
    return values


def modified(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(f"{root}/tables") for f in fs if f.endswith("parquet")}


def test_one_line_rewrites_one_partition_and_may_leave_the_fact(spark, given, workdir):
    wh, _, _ = given
    job = WarehouseUpdates(spark, workdir, lines_per_partition=1000)
    nothing = small_file(spark, "none.csv", [{"x": 1}])
    job.run(wh.staged, nothing, delivered(spark))
    row = wh.staged.where("customer_id is not null and product_card_id is not null and order_item_id > 3000").first().asDict()
    lost = small_file(spark, "fix.csv", [as_export_text(row | {"customer_id": None, "order_city": "Newtown"})])
    files = modified(workdir)
    job.run(wh.staged, lost, delivered(spark, ("fix.csv", dt.datetime(2024, 1, 1))))
    changed = {f.split(f"{PART}=")[1].split("/")[0] for f in set(modified(workdir)) - set(files) if "/staging/" in f or "/fact_orders/" in f}
    assert changed == {str(row["order_item_id"] // 1000)}
    assert job.table("fact_orders").where(F.col("order_item_id") == row["order_item_id"]).isEmpty()
    assert job.table("fact_orders").count() == wh.fact.count() - 1
    assert not job.table("dim_geography").where("order_city = 'Newtown'").isEmpty()


def test_emptied_partition_holds_no_rows(spark, workdir):
    tables = StoredTables(spark, workdir)
    tables.prepare("t", spark.createDataFrame([("a", 1), ("b", 2)], f"v string, {PART} bigint"), [])
    tables.publish()
    tables.prepare("t", tables.table("t").where("false"), [2])
    assert [r.v for r in tables.upcoming("t").collect()] == ["a"]
    tables.publish()
    assert [r.v for r in tables.table("t").collect()] == ["a"]


def staged_rows(root):
    """Rows of every stored file of staged lines."""
    paths = [os.path.join(d, f) for d, _, fs in os.walk(root) for f in fs if "/staging" in d and f.endswith("parquet")]
    return {p: pq.read_metadata(p).num_rows for p in paths}


def test_parsed_files_leave_the_memory_before_tables_are_derived(spark, given, workdir):
    wh, feed, deliveries = given
    cached = lambda: spark.sparkContext._jsc.getPersistentRDDs().size()
    before, during = cached(), []

    class Watched(StagingUpdates):
        def derive(self, change):
            during.append(cached())

    Watched(spark, workdir).run(wh.staged, feed, deliveries)
    assert during == [before]


def test_only_lines_with_several_versions_are_shuffled(spark, given, workdir):
    wh, feed, deliveries = given
    job = StagingUpdates(spark, workdir)
    job.run(wh.staged, feed, deliveries)
    versions = job.tables.table("staging")
    single, several = part_repeated(versions, "order_item_id")
    repeated = versions.groupBy("order_item_id").count().where("count > 1")
    assert single.join(repeated, "order_item_id", "left_semi").isEmpty()
    assert 0 < several.count() < versions.count() / 4
    assert single.unionByName(several).count() == versions.count()
    # Whole lines are dealt out by slice, and only those that are marked as repeated.
    plan = job.current()._jdf.queryExecution().optimizedPlan().toString().splitlines()
    dealt = next(i for i, line in enumerate(plan) if "RepartitionByExpression" in line)
    assert any("Filter" in line and "getbit" in line for line in plan[dealt:])


def test_missing_keys_are_parted_like_others(spark):
    rows = [(None, "a"), (None, "b"), (1, "c"), (2, "d"), (2, "e")]
    single, several = part_repeated(spark.createDataFrame(rows, "k bigint, v string"), "k")
    assert [r.v for r in single.collect()] == ["c"]
    assert sorted(r.v for r in several.collect()) == ["a", "b", "d", "e"]


def test_last_line_of_the_export_counts(spark, workdir):
    """Both lines are made up for the test."""
    row = dict.fromkeys(SOURCE_COLUMN_NAMES) | {"order_item_id": 7, "source_file": "a.csv"}
    schema = ", ".join(f"{n} {t}" for n, t in SOURCE_COLUMNS) + ", source_file string, source_line bigint"
    lines = spark.createDataFrame([tuple((row | {"market": m, "source_line": n}).values()) for m, n in (("new", 10), ("old", 9))], schema)
    feed = small_file(spark, "none.csv", [{"x": 1}])
    found = StagingUpdates(spark, workdir).run(export_versions(lines), feed, delivered(spark)).collect()
    assert [r.market for r in found] == ["new"]
