"""Streaming ingestion of drop files.

The lines of drop files land in one Parquet table of (file name, line number, raw bytes), each file
in any number of parts. Once a file is there as a whole, an arrival record with its name lands in a
second folder, and only these records are streamed: each micro-batch reads the files it names whole.
Partition the table of lines by file name where it grows large, so that a batch reads only its own
files. Each batch is handled by a ``foreachBatch`` function that skips files already applied and whose writes are
repeated whole when Spark replays the batch after a failure, so a restart from the query's checkpoint
neither loses nor repeats a file. Files are applied only when the manifest lists them, and a file
name is applied once: later re-deliveries are skipped.

Staged lines and what is made of them live in the tables of a regular update job. The fact stream writes per-batch
tables under its state folder: ``applied/batch=N``, the files of batch N; ``appended/batch=N`` and ``seen/batch=N``,
fact rows appended and order line ids seen; and ``quarantine/batch=N``, broken lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.numeric import exact_sum
from starloom.operators.partitioned import PART
from starloom.plans.fact import load_fact_orders
from starloom.plans.feed import first_deliveries
from starloom.plans.incremental import FileLines, file_lines, latest_file_versions
from starloom.plans.updates import LineChange, StagingUpdates

FEED_SCHEMA = "file_name string, line_no bigint, raw binary"
ARRIVAL_SCHEMA = "file_name string"

STREAM_FACT_COLUMNS = [
    "order_item_id", "order_id", "customer_sk", "product_sk", "date_id", "geography_id", "shipping_id",
    "quantity", "sales", "profit", "late_delivery_risk", "order_status", "payment_type",
]


def arrival_stream(spark: SparkSession, arrivals_dir: str, records_per_batch: int = 1) -> DataFrame:
    """A stream of arrival records, oldest first, ``records_per_batch`` record files a batch."""
    return (
        spark.readStream.schema(ARRIVAL_SCHEMA)
        .option("maxFilesPerTrigger", records_per_batch)
        .parquet(arrivals_dir)
    )


def _read_batches(spark: SparkSession, path: str, below: int | None = None) -> DataFrame | None:
    try:
        df = spark.read.parquet(path)
    except Exception as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "UNABLE_TO_INFER_SCHEMA" in text or "does not exist" in text:
            return None
        raise
    if below is not None:
        df = df.filter(F.col("batch") < below)
    return df


def _started(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


class _FeedStreamJob:
    """Shared batch bookkeeping: manifest filtering, once-only files and per-batch writes."""

    def __init__(self, spark: SparkSession, state_dir: str, feed_path: str, deliveries: DataFrame):
        self.spark = spark
        self.feed_path = feed_path
        self.state_dir = state_dir.rstrip("/")
        self.firsts = first_deliveries(deliveries).select(
            "file_name", F.col("first_delivered_at").alias("__delivered_at")
        )

    def _path(self, table: str, batch_id: int | None = None) -> str:
        base = f"{self.state_dir}/{table}"
        return base if batch_id is None else f"{base}/batch={batch_id:09d}"

    def _write(self, df: DataFrame, table: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self._path(table, batch_id))

    def _files_to_apply(self, arrived: DataFrame, batch_id: int) -> DataFrame:
        files = arrived.select("file_name").distinct().join(self.firsts, "file_name")
        applied = _read_batches(self.spark, self._path("applied"), below=batch_id)
        if applied is not None:
            files = files.join(applied.select("file_name"), "file_name", "left_anti")
        return files

    def _staged_files(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, FileLines]:
        """The files that the batch applies, and all their lines. Both are cached until ``_finish``.

        The table of lines is opened anew, as its listing has to include files landed since the last batch.
        """
        feed = self.spark.read.schema(FEED_SCHEMA).parquet(self.feed_path)
        arrived = feed.join(batch.select("file_name").distinct(), "file_name", "left_semi")
        files = self._files_to_apply(arrived, batch_id).cache()
        return files, file_lines(feed, files, persist=True)

    def _finish(self, files: DataFrame, lines: FileLines, batch_id: int) -> None:
        """Write the broken lines, note the files as applied and release what was cached."""
        self._write(lines.broken, "quarantine", batch_id)
        self._write(files.select("file_name", "__delivered_at"), "applied", batch_id)
        lines.parsed.unpersist()
        files.unpersist()

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        return _started(stream, self.handle, checkpoint, available_now)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError


class StagingStream:
    """Keeps stored staging lines current: each micro-batch applies the files that arrived.

    ``updates`` holds the tables, so a stream may also keep tables made of the staged lines. It skips files
    that it has applied, which makes a replayed batch harmless.
    """

    def __init__(self, updates: StagingUpdates, export_staged: DataFrame, feed_path: str, deliveries: DataFrame):
        self.updates = updates
        self.export_staged = export_staged
        self.feed_path = feed_path
        self.deliveries = deliveries

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        # The table of lines is opened anew, as its listing has to include files landed since the last batch.
        feed = batch.sparkSession.read.schema(FEED_SCHEMA).parquet(self.feed_path)
        arrived = feed.join(batch.select("file_name").distinct(), "file_name", "left_semi")
        self.updates.run(self.export_staged, arrived, self.deliveries)

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        return _started(stream, self.handle, checkpoint, available_now)


def monthly_market_revenue(lines: DataFrame) -> DataFrame:
    """Lines, distinct orders and revenue by (year, month, market) of dated lines with a market."""
    dated = lines.filter(F.col("order_date_dateorders").isNotNull() & F.col("market").isNotNull())
    return dated.groupBy(
        F.year("order_date_dateorders").cast("int").alias("year"),
        F.month("order_date_dateorders").cast("int").alias("month"),
        "market",
    ).agg(
        F.count(F.lit(1)).alias("line_items"),
        F.count_distinct("order_id").alias("orders"),
        F.round(exact_sum("sales", 10), 2).cast("decimal(38,2)").alias("revenue"),
    )


class RevenueUpdates(StagingUpdates):
    """Keeps monthly revenue by market beside the staged lines, each order line counted once in its latest version.

    The table is partitioned by month, and only months named by the old or new version of a changed line are
    computed again.
    """

    def start(self, staged: DataFrame) -> None:
        super().start(staged)
        self.tables.prepare("revenue", self._by_month(self._newest(self.tables.upcoming("staging"))), [])

    def derive(self, change: LineChange) -> None:
        months = [r[0] for r in change.versions.select(self._month()).distinct().collect() if r[0] is not None]
        self.tables.prepare("revenue", self._by_month(change.staged.where(self._month().isin(months))), months)

    def _month(self) -> Column:
        time = F.col("order_date_dateorders")
        return (F.year(time) * 100 + F.month(time)).cast("bigint")

    def _by_month(self, lines: DataFrame) -> DataFrame:
        return monthly_market_revenue(lines).withColumn(PART, (F.col("year") * 100 + F.col("month")).cast("bigint"))

    def revenue(self) -> DataFrame:
        return self.tables.table("revenue").drop(PART)


class FactAppendStream(_FeedStreamJob):
    """Appends order lines to the fact as files arrive; the first arrival of each line id wins.

    A line is appended when its id is in neither the starting fact nor any earlier file and it
    has a customer and a product. Appended rows are never rewritten.
    """

    def __init__(self, spark: SparkSession, state_dir: str, start_fact: DataFrame, feed_path: str,
                 deliveries: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, dim_geography: DataFrame,
                 dim_shipping: DataFrame):
        super().__init__(spark, state_dir, feed_path, deliveries)
        self.start_fact = start_fact
        self.dims = (dim_customer, dim_product, dim_geography, dim_shipping)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        files, lines = self._staged_files(batch, batch_id)
        first = latest_file_versions(lines.good, earliest_wins=True)
        seen = self.start_fact.select("order_item_id")
        earlier = _read_batches(self.spark, self._path("seen"), below=batch_id)
        if earlier is not None:
            seen = seen.unionByName(earlier.select("order_item_id"))
        fresh = first.join(seen, "order_item_id", "left_anti")
        appended = load_fact_orders(fresh, *self.dims).select(*STREAM_FACT_COLUMNS)
        self._write(appended, "appended", batch_id)
        self._write(first.select("order_item_id"), "seen", batch_id)
        self._finish(files, lines, batch_id)

    def result(self) -> DataFrame:
        base = self.start_fact.select(*STREAM_FACT_COLUMNS)
        appended = _read_batches(self.spark, self._path("appended"))
        return base if appended is None else base.unionByName(appended.select(*STREAM_FACT_COLUMNS))
