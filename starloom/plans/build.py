"""The gated warehouse build: stage, dimensions, checks, fact, checks, marts, histories, publish.

Every table of a run is written to ``<root>/runs/<run id>/<layer>/<table>``. A step whose table is
already complete (Spark's success marker is present) is skipped, so a build stopped part-way is
resumed by running it again with the same run id. The run becomes visible only when every check has
passed: a publication record naming the run and its tables is then appended under
``<root>/published``, and readers take the latest record. A failed check raises and publishes
nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.checks import DataQualityError
from starloom.plans import dimensions, fact, history, marts, quality
from starloom.plans.staging import stage_lines


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster's file system (any Hadoop-supported scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


@dataclass
class WarehouseBuild:
    spark: SparkSession
    root: str
    run_id: str = field(default_factory=lambda: dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8])
    steps: list = field(default_factory=list)

    def _table_path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/runs/{self.run_id}/{layer}/{name}"

    def _materialize(self, layer: str, name: str, make) -> DataFrame:
        """Write the table once per run and read it back; a complete table is reused."""
        path = self._table_path(layer, name)
        if path_exists(self.spark, f"{path}/_SUCCESS"):
            status = "reused"
        else:
            make().write.mode("overwrite").parquet(path)
            status = "written"
        table = self.spark.read.parquet(path)
        self.steps.append((f"{layer}.{name}", path, status))
        return table

    def run(self, lines: DataFrame) -> DataFrame:
        """Build, check and publish from the raw order lines; returns the build report."""
        staged = self._materialize("staging", "stg_orders", lambda: stage_lines(lines))
        builders = {
            "dim_date": dimensions.build_dim_date,
            "dim_geography": dimensions.build_dim_geography,
            "dim_shipping": dimensions.build_dim_shipping,
            "dim_customer": dimensions.build_dim_customer,
            "dim_product": dimensions.build_dim_product,
        }
        built = {name: self._materialize("warehouse", name, lambda b=build: b(staged)) for name, build in builders.items()}
        dim_date, dim_geo, dim_ship = built["dim_date"], built["dim_geography"], built["dim_shipping"]
        dim_cust, dim_prod = built["dim_customer"], built["dim_product"]

        self._gate_empty(quality.fanout_diagnosis(staged, dim_cust, dim_prod, dim_geo, dim_ship), "fanout_diagnosis")
        self._gate_empty(_duplicate_keys(dim_cust, dim_prod, dim_geo, dim_ship), "duplicate_dimension_keys")

        fact_table = self._materialize(
            "warehouse", "fact_orders", lambda: fact.load_fact_orders(staged, dim_cust, dim_prod, dim_geo, dim_ship)
        )
        violations = quality.fact_constraint_validation(fact_table, dim_cust, dim_prod, dim_date, dim_geo, dim_ship)
        bad = violations.filter(F.col("violations") > 0).collect()
        if bad:
            raise DataQualityError(f"fact_constraint_validation: {[(r['rule'], r['violations']) for r in bad]}")
        self.steps.append(("check.fact_constraint_validation", None, "passed"))

        self._materialize("marts", "mart_delivery_performance",
                          lambda: marts.mart_delivery_performance(fact_table, dim_geo, dim_ship))
        self._materialize("marts", "mart_product_profitability",
                          lambda: marts.mart_product_profitability(fact_table, dim_prod))
        self._materialize("marts", "mart_monthly_revenue",
                          lambda: marts.mart_monthly_revenue(fact_table, dim_date, dim_geo))
        self._materialize("history", "customer_segment_history", lambda: history.customer_segment_history(staged))
        self._materialize("history", "product_price_history", lambda: history.product_price_history(staged))
        report = self.report()
        self._publish(report)
        return report

    def _gate_empty(self, findings: DataFrame, name: str) -> None:
        found = findings.limit(5).collect()
        if found:
            raise DataQualityError(f"{name}: {len(found)}+ rows, e.g. {found[:3]}")
        self.steps.append((f"check.{name}", None, "passed"))

    def report(self) -> DataFrame:
        """One row per step: table or check, its path, rows written and status."""
        rows = []
        for step, path, status in self.steps:
            count = self.spark.read.parquet(path).count() if path else None
            rows.append((self.run_id, step, path, count, status))
        return self.spark.createDataFrame(rows, "run_id string, step string, path string, rows bigint, status string")

    def _publish(self, report: DataFrame) -> None:
        record = report.withColumn("published_at", F.current_timestamp().cast("timestamp_ntz"))
        record.write.mode("append").parquet(f"{self.root.rstrip('/')}/published")


def _duplicate_keys(dim_cust: DataFrame, dim_prod: DataFrame, dim_geo: DataFrame, dim_ship: DataFrame) -> DataFrame:
    from starloom.operators.checks import repeated_keys
    from starloom.plans.dimensions import GEOGRAPHY_KEY, SHIPPING_KEY

    return (
        repeated_keys(dim_cust, ["customer_id"]).select("versions")
        .unionByName(repeated_keys(dim_prod, ["product_id"]).select("versions"))
        .unionByName(repeated_keys(dim_geo, GEOGRAPHY_KEY).select("versions"))
        .unionByName(repeated_keys(dim_ship, SHIPPING_KEY).select("versions"))
    )


def published_tables(spark: SparkSession, root: str) -> DataFrame:
    """The tables of the latest published run."""
    records = spark.read.parquet(f"{root.rstrip('/')}/published")
    latest = records.agg(F.max(F.struct("published_at", "run_id")).alias("m")).first()["m"]["run_id"]
    return records.filter(F.col("run_id") == latest)


def refresh_marts(
    spark: SparkSession,
    root: str,
    fact_table: DataFrame,
    dim_date: DataFrame,
    dim_geography: DataFrame,
    dim_shipping: DataFrame,
    dim_product: DataFrame,
) -> DataFrame:
    """Recompute the three marts from the current fact and dimensions and replace them together.

    The marts are written to a new version folder; a version record naming all three is appended
    only after the last one is written, so readers switch from the old set to the new set at once.
    Returns one row per mart: rows and fact lines covered.
    """
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    base = f"{root.rstrip('/')}/marts/{version}"
    built = {
        "mart_delivery_performance": (marts.mart_delivery_performance(fact_table, dim_geography, dim_shipping), "total_orders"),
        "mart_product_profitability": (marts.mart_product_profitability(fact_table, dim_product), "total_orders"),
        "mart_monthly_revenue": (marts.mart_monthly_revenue(fact_table, dim_date, dim_geography), "total_line_items"),
    }
    with ThreadPoolExecutor(len(built)) as pool:
        list(pool.map(lambda name: built[name][0].write.mode("errorifexists").parquet(f"{base}/{name}"), built))
    summaries = []
    for name, (_, lines_col) in built.items():
        stored = spark.read.parquet(f"{base}/{name}")
        summaries.append(stored.agg(
            F.lit(version).alias("version"),
            F.lit(name).alias("mart"),
            F.lit(f"{base}/{name}").alias("path"),
            F.count(F.lit(1)).alias("rows"),
            F.sum(lines_col).cast("bigint").alias("fact_lines"),
        ))
    record = summaries[0].unionByName(summaries[1]).unionByName(summaries[2])
    record.write.mode("append").parquet(f"{root.rstrip('/')}/mart_versions")
    return spark.read.parquet(f"{root.rstrip('/')}/mart_versions").filter(F.col("version") == version)
