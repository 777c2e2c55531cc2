"""Jobs over the raw drop files and their delivery manifest.

The drop files are staged exactly like the export, with (file name, line number) as the file
position: one row per order line id, the last line wins, times parsed, two columns dropped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.dedup import keep_last_by_position
from starloom.plans.staging import stage_lines
from starloom.sources.feed import FEED_POSITION, good_lines, header_fields, ingest_report, parse_feed_lines, quarantined_lines


def feed_header_normalization(feed: DataFrame) -> DataFrame:
    """Each drop file's header titles with their column names, flagging unknown or colliding ones."""
    return header_fields(feed)


def feed_quarantine(feed: DataFrame) -> DataFrame:
    """Drop-file lines that cannot be staged, with the reason, to be fixed and re-sent."""
    return quarantined_lines(parse_feed_lines(feed))


def ingest_feed_csv(feed: DataFrame) -> DataFrame:
    """The staged drop files: good lines of every file, keep-last by (file name, line number)."""
    return stage_lines(good_lines(parse_feed_lines(feed)), FEED_POSITION)


def feed_ingest_report(feed: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per drop file: data lines read, quarantined, good, and order lines staged from the file."""
    winners = keep_last_by_position(good_lines(parsed).select("order_item_id", *FEED_POSITION), ["order_item_id"], FEED_POSITION)
    report = ingest_report(feed, parsed, winners.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines_staged")))
    return report.select("file_name", "lines_read", "lines_quarantined", "lines_good",
                         F.coalesce("lines_staged", F.lit(0)).cast("bigint").alias("lines_staged"))


def store_feed(feed: DataFrame, root: str) -> DataFrame:
    """Stage the drop files into new tables under ``root`` and return the staged one.

    ``staged`` holds the order lines, ``quarantine`` the broken lines with their reason and ``report``
    the counts of each file. The files are parsed once for all three.
    """
    parsed = parse_feed_lines(feed).persist(StorageLevel.MEMORY_AND_DISK)
    staged = store_parsed(feed, parsed, root)
    parsed.unpersist()
    return staged


def store_parsed(feed: DataFrame, parsed: DataFrame, root: str) -> DataFrame:
    """The same for a feed whose lines are parsed and stored already."""
    stage_lines(good_lines(parsed), FEED_POSITION).write.parquet(f"{root}/staged")
    quarantined_lines(parsed).write.parquet(f"{root}/quarantine")
    feed_ingest_report(feed, parsed).write.parquet(f"{root}/report")
    return feed.sparkSession.read.parquet(f"{root}/staged")


def _file_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each file from its lines in order; only the running digest is kept between lines."""
    name, digest = None, None
    row = lambda: pa.RecordBatch.from_pydict({"file_name": [name], "actual_sha256": [digest.hexdigest()]})
    for batch in batches:
        for file_name, raw in zip(batch.column("file_name").to_pylist(), batch.column("raw").to_pylist(), strict=True):
            if digest is None or file_name != name:
                if digest is not None:
                    yield row()
                name, digest = file_name, hashlib.sha256()
            digest.update(raw)
            digest.update(b"\n")
    if digest is not None:
        yield row()


def feed_checksum_verification(feed: DataFrame, checksums: DataFrame) -> DataFrame:
    """Compare each drop file's content with the SHA-256 its sender declared.

    The content is all lines in order, each followed by a line feed. Status is ``not_arrived``,
    ``no_checksum``, ``damaged`` or ``ok``. A digest needs a file's lines in sequence, so each file is
    read by one task, as a sorted stream that is never held as a whole.
    """
    lines = feed.select("file_name", "line_no", "raw").repartition("file_name").sortWithinPartitions("file_name", "line_no")
    actual = lines.mapInArrow(_file_digests, "file_name string, actual_sha256 string")
    declared = checksums.select("file_name", F.lower("sha256").alias("declared_sha256"))
    status = (
        F.when(F.col("actual_sha256").isNull(), "not_arrived")
        .when(F.col("declared_sha256").isNull(), "no_checksum")
        .when(F.col("actual_sha256") != F.col("declared_sha256"), "damaged")
        .otherwise("ok")
    )
    return actual.join(declared, "file_name", "full_outer").select("file_name", "actual_sha256", "declared_sha256", status.alias("status"))


def manifest_entries(deliveries: DataFrame) -> DataFrame:
    """The manifest with exact duplicate entries counted once."""
    return deliveries.distinct()


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Per file: number of distinct deliveries, the first delivery time and its declared rows.

    When several entries share the first time, the greatest declared count is taken.
    """
    entries = manifest_entries(deliveries)
    firsts = entries.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min(F.struct(F.col("delivered_at"), (-F.col("declared_rows")).alias("neg"))).alias("__first"),
    )
    return firsts.select(
        "file_name",
        F.col("deliveries").cast("bigint").alias("deliveries"),
        F.col("__first.delivered_at").alias("first_delivered_at"),
        (-F.col("__first.neg")).cast("bigint").alias("declared_rows"),
    )


def feed_manifest_reconciliation(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compare the manifest with the files that arrived: lost files, missing entries, bad counts."""
    arrived = feed.groupBy("file_name").agg(
        F.count_if((F.col("line_no") > 1) & (F.length("raw") > 0)).cast("bigint").alias("data_lines")
    ).withColumn("in_feed", F.lit(True))
    joined = arrived.join(first_deliveries(deliveries), "file_name", "full_outer")
    in_feed = F.coalesce(F.col("in_feed"), F.lit(False))
    deliveries_n = F.coalesce(F.col("deliveries"), F.lit(0)).cast("bigint")
    status = (
        F.when(~in_feed, F.lit("not_arrived"))
        .when(deliveries_n == 0, F.lit("no_manifest"))
        .when(~F.col("declared_rows").eqNullSafe(F.col("data_lines")), F.lit("count_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "file_name",
        in_feed.alias("in_feed"),
        deliveries_n.alias("deliveries"),
        F.col("first_delivered_at").cast("timestamp_ntz").alias("first_delivered_at"),
        "declared_rows",
        "data_lines",
        status.alias("status"),
    )


# Reference SQL of the manifest reconciliation over ``order_feed`` and ``feed_deliveries``.
FEED_MANIFEST_RECONCILIATION_SQL = """
WITH entries AS (SELECT DISTINCT * FROM feed_deliveries),
firsts AS (
  SELECT file_name, count(*) AS deliveries, min(delivered_at) AS first_delivered_at,
         max(declared_rows) FILTER (WHERE delivered_at = first_at) AS declared_rows
  FROM (SELECT *, min(delivered_at) OVER (PARTITION BY file_name) AS first_at FROM entries)
  GROUP BY file_name
),
arrived AS (
  SELECT file_name, count_if(line_no > 1 AND octet_length(raw) > 0) AS data_lines FROM order_feed GROUP BY file_name
)
SELECT coalesce(a.file_name, f.file_name) AS file_name, a.file_name IS NOT NULL AS in_feed,
       coalesce(f.deliveries, 0) AS deliveries, CAST(f.first_delivered_at AS TIMESTAMP) AS first_delivered_at,
       f.declared_rows, a.data_lines,
       CASE WHEN a.file_name IS NULL THEN 'not_arrived'
            WHEN coalesce(f.deliveries, 0) = 0 THEN 'no_manifest'
            WHEN f.declared_rows IS DISTINCT FROM a.data_lines THEN 'count_mismatch'
            ELSE 'ok' END AS status
FROM arrived a FULL OUTER JOIN firsts f ON a.file_name = f.file_name
"""
