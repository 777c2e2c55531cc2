"""Regular updates of stored tables from delivered drop files, corrections included.

The staging table stores every version of a line with the delivery it came from, and its readers get the newest one
of each line. A delivery thus adds its own lines and rewrites none. A line gives way only to one from a later
delivery; files may therefore be picked up in any order, and applying one again changes nothing. Tables made of the
lines are partitioned by neighbouring line ids, which corrections never change, so they are rewritten in the
partitions that a delivery names only.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.checks import DataQualityError
from starloom.operators.dedup import keep_first, part_repeated
from starloom.operators.partitioned import PART, StoredTables
from starloom.plans import incremental, marts, quality
from starloom.plans.dimensions import GEOGRAPHY_KEY, SHIPPING_KEY, build_dim_date
from starloom.plans.fact import FACT_COLUMNS, load_fact_orders
from starloom.plans.warehouse import STAR_COLUMNS, Warehouse
from starloom.session import materialize
from starloom.sources.tables import STAGED_COLUMNS

LINES_PER_PARTITION = 1_000_000
# Neighbouring lines that one task writes; adaptive execution joins small slices.
LINES_PER_SLICE = 10_000

# The delivery a staged line came from. The export's lines have no time, so any delivery replaces them.
ORIGIN = {"delivered_at": "timestamp_ntz", "file_name": "string", "line_no": "bigint"}


class LineChange(NamedTuple):
    """What the files of one run change in the staged lines."""

    parts: list[int]
    #: All versions, old and new, of the lines that the files hold.
    versions: DataFrame
    #: All lines after the change, with their ``part``. They are found anew by each read.
    staged: DataFrame


class StagingUpdates:
    """Keeps a stored staging table current with delivered drop files.

    Besides ``staging`` it stores ``applied``, the files of each run with the run's watermark, and
    ``quarantine``, their broken lines. Classes that keep further tables add them in ``start`` and ``derive``.
    """

    def __init__(self, spark: SparkSession, root: str, lines_per_partition: int = LINES_PER_PARTITION):
        self.tables = StoredTables(spark, root)
        self.lines_per_partition = lines_per_partition

    def part(self) -> Column:
        """The partition of an order line; lines without an id share the first."""
        return F.coalesce(F.floor(F.col("order_item_id") / self.lines_per_partition), F.lit(0)).cast("bigint").alias(PART)

    def _slice(self) -> Column:
        """Deals the lines of a partition to many tasks, those with one id to the same."""
        return F.floor(F.col("order_item_id") / min(self.lines_per_partition, LINES_PER_SLICE)).alias("slice")

    def current(self) -> DataFrame:
        """The staging table."""
        return self._newest(self.tables.table("staging")).select(*STAGED_COLUMNS)

    def _newest(self, versions: DataFrame) -> DataFrame:
        """The newest version of each line. Lines with a single version stay where they are stored.

        Neighbours among the others stay together, as they compress well.
        """
        single, several = part_repeated(versions, "order_item_id")
        sliced = several.select("*", self._slice()).repartition("slice")
        newest = keep_first(sliced, ["slice", "order_item_id"], [F.col(c).desc_nulls_last() for c in ORIGIN])
        return single.unionByName(newest.drop("slice")).select("*", self.part())

    def applied(self) -> DataFrame:
        """The files applied so far, with the number of their run."""
        return self.tables.table("applied").withColumnRenamed(PART, "run")

    def start(self, staged: DataFrame) -> None:
        """Prepare the first version of all tables from the lines of the export."""
        origin = [(F.col(name) if name in staged.columns else F.lit(None)).cast(kind).alias(name) for name, kind in ORIGIN.items()]
        self.tables.add("staging", staged.select(*STAGED_COLUMNS, *origin))
        self.tables.prepare("applied", staged.sparkSession.createDataFrame([], f"file_name string, delivered_at timestamp_ntz, watermark timestamp_ntz, {PART} bigint"), [])

    def derive(self, change: LineChange) -> None:
        """Prepare what changes in tables made of the staged lines."""

    def run(self, export: DataFrame, feed: DataFrame, deliveries: DataFrame, watermark: dt.datetime | None = None) -> DataFrame:
        """Apply every file that the manifest lists, delivered after ``watermark`` and not applied yet.

        The first run starts from ``export``: its staged lines, or all its lines with their ``file_name`` and ``line_no``,
        of which the last counts. Returns the staging table.
        """
        self.tables.discard()
        self.tables.finish()
        if not self.tables.has("staging"):
            self.start(export)
            self.tables.publish()
        files = incremental.eligible_files(feed, deliveries, watermark).join(self.applied(), "file_name", "left_anti")
        files = materialize(files, "new-files")
        if not files.isEmpty():
            self._apply(feed, files)
        return self.current()

    def _apply(self, feed: DataFrame, files: DataFrame) -> None:
        run = self.tables.next_run()
        good, broken, parsed = incremental.file_lines(feed, files, persist=True)
        newest = incremental.latest_file_versions(good).withColumnRenamed("__delivered_at", "delivered_at")
        held = self.tables.table("staging")
        newest = self.tables.add("staging", newest.select(*STAGED_COLUMNS, *ORIGIN))
        self.tables.prepare("quarantine", broken.withColumn(PART, F.lit(run).cast("bigint")), [run])
        parsed.unpersist()  # the steps below need the memory
        parts = [r[0] for r in newest.select(self.part()).distinct().collect()]  # at most one number for each partition
        replaced = held.join(newest.select("order_item_id"), "order_item_id", "left_semi").select(newest.columns)
        self.derive(LineChange(parts, replaced.unionByName(newest), self._newest(self.tables.upcoming("staging"))))
        mark = files.agg(F.max("__delivered_at")).first()[0]
        entries = files.select("file_name", F.col("__delivered_at").alias("delivered_at"), F.lit(mark).cast("timestamp_ntz").alias("watermark"), F.lit(run).cast("bigint").alias(PART))
        self.tables.prepare("applied", entries, [run])
        self.tables.publish()


class WarehouseUpdates(StagingUpdates):
    """Keeps the whole warehouse current: staging, dimensions, fact and marts, published together.

    Members of dimensions keep their surrogate keys. Only members named by the old or new version of a changed line
    are looked at again, and the fact is rewritten in the partitions whose lines changed. A failed check raises
    an error and leaves all tables as they were.
    """

    def table(self, name: str) -> DataFrame:
        """A table of the warehouse, such as ``dim_customer``, ``fact_orders`` or ``mart_monthly_revenue``."""
        return self.tables.table(name).drop(PART)

    def start(self, staged: DataFrame) -> None:
        super().start(staged)
        built = Warehouse(self._star_lines(self._newest(self.tables.upcoming("staging"))))
        built.build_dimensions("dim_date", "dim_customer", "dim_product", "dim_geography", "dim_shipping")
        self._prepare_star(built.staged, {n: getattr(built, n) for n in ("dim_date", "dim_customer", "dim_product", "dim_geography", "dim_shipping")}, None)

    def _star_lines(self, lines: DataFrame) -> DataFrame:
        """What the warehouse needs of the lines, stored as all its tables read them."""
        return materialize(lines.select(*STAR_COLUMNS, PART), "star-lines")

    def derive(self, change: LineChange) -> None:
        staged = self._star_lines(change.staged)
        named = change.versions.select("order_date_dateorders", "customer_id", "product_card_id", *GEOGRAPHY_KEY, *SHIPPING_KEY)
        named = materialize(named, "changed-members")

        def lines_of(*keys: str) -> DataFrame:
            return staged.join(named.select(*keys).distinct(), list(keys), "left_semi")

        merges = {
            "dim_customer": lambda old: incremental.merge_customer_dimension(old, lines_of("customer_id")),
            "dim_product": lambda old: incremental.merge_product_dimension(old, lines_of("product_card_id")),
            "dim_geography": lambda old: incremental.merge_geography_dimension(old, lines_of(*GEOGRAPHY_KEY)),
            "dim_shipping": lambda old: incremental.merge_shipping_dimension(old, named),
            "dim_date": lambda old: build_dim_date(named.select("order_date_dateorders").union(old.select(F.col("full_date").cast("timestamp_ntz")))),
        }
        with ThreadPoolExecutor(len(merges)) as pool:
            merged = dict(zip(merges, pool.map(lambda name: merges[name](self.table(name)), merges), strict=True))
        self._prepare_star(staged.where(F.col(PART).isin(change.parts)), merged, change.parts)

    def _prepare_star(self, lines: DataFrame, dims: dict[str, DataFrame], parts: list[int] | None) -> None:
        """Prepare the dimensions, the facts of ``lines`` and the marts, and check them."""
        whole = F.lit(0).cast("bigint").alias(PART)
        with ThreadPoolExecutor(len(dims)) as pool:
            stored = list(pool.map(lambda d: self.tables.prepare(d[0], d[1].select("*", whole), [0]).drop(PART), dims.items()))
        dims = dict(zip(dims, stored, strict=True))
        linked = [dims[n] for n in ("dim_customer", "dim_product", "dim_geography", "dim_shipping")]
        repeated = quality.fanout_diagnosis(lines, *linked).collect()
        if repeated:
            raise DataQualityError(f"lines that match several dimension rows: {repeated[:3]}")
        facts = load_fact_orders(lines, *linked).select(*FACT_COLUMNS, self.part()).repartition(self._slice())
        facts = self.tables.prepare("fact_orders", facts, parts or [])
        rules = quality.fact_constraint_validation(facts, dims["dim_customer"], dims["dim_product"], dims["dim_date"], *linked[2:])
        broken = rules.where("violations > 0").collect()
        if broken:
            raise DataQualityError(f"facts that break a rule: {[tuple(r) for r in broken]}")
        every = self.tables.upcoming("fact_orders")
        refreshed = {
            "mart_delivery_performance": marts.mart_delivery_performance(every, *linked[2:]),
            "mart_product_profitability": marts.mart_product_profitability(every, dims["dim_product"]),
            "mart_monthly_revenue": marts.mart_monthly_revenue(every, dims["dim_date"], dims["dim_geography"]),
        }
        with ThreadPoolExecutor(len(refreshed)) as pool:
            list(pool.map(lambda m: self.tables.prepare(m[0], m[1].select("*", whole), [0]), refreshed.items()))
