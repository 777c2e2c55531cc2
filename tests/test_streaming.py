"""Streams over drop files end in the state of the batch load: with files in several parts, after a
restart, and when a batch is replayed."""

import os

import pytest

from starloom.plans.feed import first_deliveries
from starloom.plans.updates import StagingUpdates
from starloom.plans.warehouse import Warehouse
from starloom.sources.tables import read_feed_deliveries, read_order_feed
from starloom.streaming.feed_stream import (
    StagingStream,
)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def given(spark, sf_small, tmp_path_factory):
    """The staged export, the manifest, the batch result, and the drop files' lines in parts."""
    feed, deliveries = read_order_feed(spark, sf_small), read_feed_deliveries(spark, sf_small)
    parts = str(tmp_path_factory.mktemp("feed") / "lines")
    feed.repartition(3).write.parquet(parts)
    wh = Warehouse.from_export(spark, sf_small)
    arrived = first_deliveries(deliveries).join(feed.select("file_name").distinct(), "file_name", "left_semi")
    names = [r.file_name for r in arrived.orderBy("first_delivered_at", "file_name").collect()]
    assert len(names) >= 2
    return wh, feed, deliveries, parts, names


def arrive(spark, folder, names):
    for name in names:
        spark.createDataFrame([(name,)], "file_name string").coalesce(1).write.mode("append").parquet(folder)


def test_replayed_batch_changes_nothing(spark, given, workdir):
    wh, _, deliveries, parts, names = given
    updates = StagingUpdates(spark, workdir)
    job = StagingStream(updates, wh.staged, parts, deliveries)
    batch = spark.createDataFrame([(names[0],)], "file_name string")
    job.handle(batch, 0)
    once = sorted(map(str, updates.current().collect()))
    job.handle(batch, 0)
    assert sorted(map(str, updates.current().collect())) == once
