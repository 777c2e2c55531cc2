"""The drop-file parser agrees with a plain-Python CSV reading of the same lines."""

import os

import pytest

from starloom.plans import feed as feed_plan
from starloom.sources.tables import read_feed_deliveries, read_order_feed
from tests.feed_reference import read_feed, stage
from tests.oracle import compare, normalized


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed_case(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    feed = read_order_feed(spark, folder)
    rows = [(r.file_name, r.line_no, r.raw) for r in feed.collect()]
    return folder, feed, read_feed(rows)


def test_header_normalization(feed_case):
    _, feed, (headers, _, _) = feed_case
    got = [tuple(r) for r in feed_plan.feed_header_normalization(feed).collect()]
    assert normalized(got) == normalized(headers)


def test_quarantine(feed_case):
    _, feed, (_, quarantine, _) = feed_case
    got = [tuple(r) for r in feed_plan.feed_quarantine(feed).collect()]
    assert normalized(got) == normalized(quarantine)
    assert {r[2] for r in got} <= {"field_count", "bad_value"}


def test_ingest_matches_python_reading(feed_case):
    _, feed, (_, _, good) = feed_case
    got = [tuple(r) for r in feed_plan.ingest_feed_csv(feed).collect()]
    expected = stage(good)
    assert len(got) == len(expected)
    assert normalized(got) == normalized(expected)


def test_every_line_accounted_for(feed_case):
    _, feed, (_, quarantine, good) = feed_case
    total = feed.count()
    headers = feed.filter("line_no = 1").count()
    empty = feed.filter("length(raw) = 0 AND line_no > 1").count()
    assert headers + empty + len(quarantine) + len(good) == total


def test_manifest_reconciliation_matches_sql(spark, feed_case):
    folder, feed, _ = feed_case
    df = feed_plan.feed_manifest_reconciliation(feed, read_feed_deliveries(spark, folder))
    assert not compare(df, folder, feed_plan.FEED_MANIFEST_RECONCILIATION_SQL)
