"""Audits of drop files, the monthly trend and the refresh, on rows made up for these tests."""

import hashlib
import os
from decimal import Decimal

from pyspark.sql import functions as F
from starloom.plans.feed import feed_checksum_verification, store_feed
from starloom.plans.marts import month_over_month_trend
from starloom.sources.tables import read_order_feed


def test_checksums_tell_damaged_and_missing_files(spark):
    feed = spark.createDataFrame(
        [("a", 2, b"x"), ("a", 1, b"h"), ("a", 3, b""), ("b", 1, b"h"), ("c", 1, b"h")], "file_name string, line_no bigint, raw binary")
    right = hashlib.sha256(b"h\nx\n\n").hexdigest()
    declared = spark.createDataFrame([("a", right.upper()), ("b", right), ("d", right)], "file_name string, sha256 string")
    found = {r.file_name: (r.actual_sha256, r.status) for r in feed_checksum_verification(feed, declared).collect()}
    assert found["a"] == (right, "ok")
    assert (found["b"][1], found["c"][1], found["d"]) == ("damaged", "no_checksum", (None, "not_arrived"))


def test_trend_compares_with_the_month_before_only(spark):
    rows = [(2020, 12, "A", "200.00", "10"), (2021, 1, "A", "100.50", None), (2021, 3, "A", "7", "1"),
            (2021, 1, None, "0", "1"), (2021, 2, None, "5", "3")]
    mart = spark.createDataFrame(rows, "year int, month int, market string, r string, p string").select(
        "year", "month", "market", F.col("r").cast("decimal(38,2)").alias("total_revenue"), F.col("p").cast("decimal(38,2)").alias("total_profit"))
    got = {(r.year, r.month, r.market): tuple(r)[5:] for r in month_over_month_trend(mart).collect()}
    assert got[2021, 1, "A"] == (Decimal("-99.50"), Decimal("-49.8"), None)
    assert got[2021, 3, "A"] == got[2020, 12, "A"] == got[2021, 1, None] == (None, None, None)
    assert got[2021, 2, None] == (Decimal("5.00"), None, Decimal("2.00"))


def test_stored_feed_accounts_for_every_line(spark, sf_small, workdir):
    root = os.path.join(workdir, "feed")
    staged = store_feed(read_order_feed(spark, sf_small), root)
    report = spark.read.parquet(f"{root}/report").agg(F.sum("lines_staged"), F.sum("lines_quarantined")).first()
    assert tuple(report) == (staged.count(), spark.read.parquet(f"{root}/quarantine").count())
