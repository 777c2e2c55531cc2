"""Runnable jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame.

The folder holds the order-line export as ``order_lines.parquet``, the raw drop files as
``order_feed.parquet`` and their manifest as ``feed_deliveries.parquet``. Every job starts from
those tables, so its work grows with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.upsert import append_absent_rows, rows_with_absent_keys
from starloom.plans import analyses, approx, dimensions, history, incremental, marts, models, quality, reports, updates, versions
from starloom.plans import build as build_plan
from starloom.plans import feed as feed_plan
from starloom.plans import staging as staging_plan
from starloom.plans.warehouse import STAR_COLUMNS, Warehouse
from starloom.session import materialize, scratch_path
from starloom.sources.feed import parse_feed_lines
from starloom.sources.tables import read_feed_deliveries, read_order_feed, read_order_lines, read_table


def _wh(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse.from_export(spark, folder, columns=STAR_COLUMNS)


# Staging


def stage_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The staged export: one row per order line id, the last in file order, times parsed."""
    return staging_plan.stage_lines(read_order_lines(spark, folder))


def timestamp_null_census(spark: SparkSession, folder: str) -> DataFrame:
    return staging_plan.timestamp_null_census(read_order_lines(spark, folder))


def dedup_audit(spark: SparkSession, folder: str) -> DataFrame:
    return staging_plan.dedup_audit(read_order_lines(spark, folder))


def staging_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return staging_plan.staging_null_profile(stage_order_lines(spark, folder))


def duplicate_item_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_item_ids(read_order_lines(spark, folder))


# Dimensions and fact


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse.from_export(spark, folder, store=False).dim_date


def build_dim_geography(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse.from_export(spark, folder, store=False).dim_geography


def build_dim_shipping(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse.from_export(spark, folder, store=False).dim_shipping


def build_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse.from_export(spark, folder, store=False).dim_customer


def build_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse.from_export(spark, folder, store=False).dim_product


def load_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).fact


# Marts


def mart_delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).mart_delivery_performance


def mart_product_profitability(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).mart_product_profitability


def mart_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).mart_monthly_revenue


def mart_fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return marts.mart_fact_reconciliation(wh.fact, wh.mart_delivery_performance, wh.mart_product_profitability, wh.mart_monthly_revenue)


# Reports


def _mart(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A mart as the latest published build stored it, else built from the export.

    The setting ``spark.starloom.warehouse`` names the folder of the builds.
    """
    root = spark.conf.get("spark.starloom.warehouse", None)
    if root is None:
        return materialize(getattr(_wh(spark, folder), name), name)
    path = build_plan.published_tables(spark, root).filter(F.col("step") == f"marts.{name}").first()["path"]
    return spark.read.parquet(path)


def late_rate_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_rate_ranking(_mart(spark, folder, "mart_delivery_performance"))


def category_profit_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_profit_ranking(_mart(spark, folder, "mart_product_profitability"))


def top_five_categories(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_five_categories(_mart(spark, folder, "mart_product_profitability"))


def monthly_trend_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_trend_report(_mart(spark, folder, "mart_monthly_revenue"))


def lateness_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    return reports.lateness_by_mode(_mart(spark, folder, "mart_delivery_performance"))


def lines_per_year(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return reports.lines_per_year(wh.fact, wh.dim_date)


def yearly_totals(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return reports.yearly_totals(wh.fact, wh.dim_date)


def segment_revenue_flat(spark: SparkSession, folder: str) -> DataFrame:
    return reports.segment_revenue_flat(stage_order_lines(spark, folder))


def segment_revenue_star(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return reports.segment_revenue_star(wh.fact, wh.dim_date, wh.dim_geography, wh.dim_customer)


def segment_revenue_flat_vs_star(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    flat = reports.segment_revenue_flat(wh.staged)
    star = reports.segment_revenue_star(wh.fact, wh.dim_date, wh.dim_geography, wh.dim_customer)
    return reports.segment_revenue_flat_vs_star(flat, star)


def shipping_listing(spark: SparkSession, folder: str) -> DataFrame:
    return reports.shipping_listing(_wh(spark, folder).dim_shipping)


def shipping_mode_delay_summary(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return reports.shipping_mode_delay_summary(wh.fact, wh.dim_shipping)


def market_revenue_totals(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return reports.market_revenue_totals(wh.fact, wh.dim_geography)


def late_risk_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_risk_share(_wh(spark, folder).fact)


def order_status_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_status_profile(_wh(spark, folder).fact)


# Checks


def fanout_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    wh.build_dimensions("dim_customer", "dim_product", "dim_geography", "dim_shipping")
    return quality.fanout_diagnosis(wh.staged, wh.dim_customer, wh.dim_product, wh.dim_geography, wh.dim_shipping)


def duplicate_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_dimension_keys(_wh(spark, folder))


def orphan_fact_count(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_fact_count(_wh(spark, folder).fact)


def fact_constraint_validation(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return quality.fact_constraint_validation(
        wh.fact, wh.dim_customer, wh.dim_product, wh.dim_date, wh.dim_geography, wh.dim_shipping
    )


def table_row_census(spark: SparkSession, folder: str) -> DataFrame:
    return quality.table_row_census(_wh(spark, folder))


def staged_vs_fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return quality.staged_vs_fact_reconciliation(wh.staged, wh.fact)


def city_state_dependency(spark: SparkSession, folder: str) -> DataFrame:
    return quality.city_state_dependency(stage_order_lines(spark, folder))


def location_market_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.location_market_conflicts(stage_order_lines(spark, folder))


def geography_coordinate_fanout(spark: SparkSession, folder: str) -> DataFrame:
    return quality.geography_coordinate_fanout(stage_order_lines(spark, folder))


def customer_id_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return quality.customer_id_consistency(stage_order_lines(spark, folder))


def customer_latest_tie_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.customer_latest_tie_conflicts(stage_order_lines(spark, folder))


def measure_range_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.measure_range_violations(stage_order_lines(spark, folder))


# Drop files


def feed_header_normalization(spark: SparkSession, folder: str) -> DataFrame:
    return feed_plan.feed_header_normalization(read_order_feed(spark, folder))


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return feed_plan.feed_quarantine(read_order_feed(spark, folder))


def ingest_feed_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Store the staged drop files, the broken lines and a report of each file; returns the staged lines."""
    return feed_plan.store_feed(read_order_feed(spark, folder), scratch_path(spark, "feed"))


def feed_manifest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return feed_plan.feed_manifest_reconciliation(read_order_feed(spark, folder), read_feed_deliveries(spark, folder))


def feed_checksum_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Each drop file's digest against the one its sender declared."""
    return feed_plan.feed_checksum_verification(read_order_feed(spark, folder), read_table(spark, folder, "feed_checksums"))


def feed_line_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of the order lines that the drop files changed."""
    return incremental.feed_line_versions(stage_order_lines(spark, folder), *_feed_inputs(spark, folder))


# Incremental loads


def _feed_inputs(spark: SparkSession, folder: str):
    return read_order_feed(spark, folder), read_feed_deliveries(spark, folder)


def _export_versions(spark: SparkSession, folder: str) -> DataFrame:
    return staging_plan.export_versions(read_order_lines(spark, folder))


def incremental_staging_by_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Store the staged export, apply every delivered drop file to it, and return the staging table."""
    job = updates.StagingUpdates(spark, scratch_path(spark, "incremental-staging"))
    return job.run(_export_versions(spark, folder), *_feed_inputs(spark, folder))


def warehouse_incremental_update(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse from the export, bring all its tables up to date with the delivered files,
    and return the fact."""
    job = updates.WarehouseUpdates(spark, scratch_path(spark, "warehouse-updates"))
    job.run(_export_versions(spark, folder), *_feed_inputs(spark, folder))
    return job.table("fact_orders")


def _merged_dimensions(spark: SparkSession, folder: str, parsed: DataFrame | None = None):
    wh = _wh(spark, folder)
    wh.build_dimensions("dim_customer", "dim_product", "dim_geography", "dim_shipping")
    feed, deliveries = _feed_inputs(spark, folder)
    lines = Warehouse.from_staged(incremental.incremental_staging(wh.staged, feed, deliveries, parsed=parsed))
    customers = incremental.merge_customer_dimension(wh.dim_customer, lines.staged)
    products = incremental.merge_product_dimension(wh.dim_product, lines.staged)
    return wh, customers, products, lines


def customer_dimension_merge(spark: SparkSession, folder: str) -> DataFrame:
    return _merged_dimensions(spark, folder)[1]


def product_dimension_merge(spark: SparkSession, folder: str) -> DataFrame:
    return _merged_dimensions(spark, folder)[2]


def fact_insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Append to the stored fact of the export the staged feed's lines it does not hold yet."""
    wh, customers, products, _ = _merged_dimensions(spark, folder)
    feed, _ = _feed_inputs(spark, folder)
    return _extended_fact(wh.fact, feed_plan.ingest_feed_csv(feed), customers, products, wh.dim_geography, wh.dim_shipping)


def _extended_fact(fact: DataFrame, batch: DataFrame, *dims: DataFrame) -> DataFrame:
    """Store the fact, then append the batch's lines that it does not hold, mapped to ``dims``."""
    spark = fact.sparkSession
    target = scratch_path(spark, "fact-orders")
    fact.write.parquet(target)
    added = incremental.insert_absent_facts(spark.read.parquet(target), batch, *dims)
    append_absent_rows(target, added, "order_item_id")
    return spark.read.parquet(target)


# Histories


def customer_segment_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.customer_segment_history(stage_order_lines(spark, folder))


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.product_price_history(stage_order_lines(spark, folder))


def customer_dimension_type2(spark: SparkSession, folder: str) -> DataFrame:
    """The stored customer dimension with one row per version of a customer."""
    # The versions read the staged lines several times, so these are stored once.
    staged = Warehouse.from_export(spark, folder, columns=versions.VERSION_COLUMNS).staged
    return materialize(versions.customer_versions(staged), "customer-versions")


def load_fact_with_customer_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The fact, each line pointing at the customer version current at its order time."""
    wh = _wh(spark, folder)
    wh.build_dimensions("dim_product", "dim_geography", "dim_shipping")
    stored = materialize(versions.customer_versions(wh.staged), "customer-versions")
    return versions.load_fact_with_versions(wh.staged, stored, wh.dim_product, wh.dim_geography, wh.dim_shipping)


# Approximations and models


def approx_distinct_customers_by_market(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_customers_by_market(stage_order_lines(spark, folder))


def approx_monthly_distinct_orders(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return approx.approx_monthly_distinct_orders(wh.fact, wh.dim_date, wh.dim_geography)


def approx_delay_quantiles_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return approx.approx_delay_quantiles_by_mode(wh.fact, wh.dim_shipping)


def late_delivery_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged line with its learned late-delivery risk and whether it was held out."""
    return models.late_delivery_risk_model(stage_order_lines(spark, folder)).scores


def suspected_fraud_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged line with its learned suspected-fraud risk and whether it was held out."""
    return models.suspected_fraud_scoring(stage_order_lines(spark, folder)).scores


# Builds


def warehouse_full_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build, check and publish the whole warehouse into a new run folder; returns the report."""
    build = build_plan.WarehouseBuild(spark, scratch_path(spark, "warehouse"))
    return build.run(read_order_lines(spark, folder))


def month_over_month_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each market's revenue and profit against the month before, from the stored monthly mart."""
    return marts.month_over_month_trend(_mart(spark, folder, "mart_monthly_revenue"))


def refresh_marts_after_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Append the feed's new lines to the fact, then replace all three marts together."""
    feed = read_order_feed(spark, folder)
    parsed = materialize(parse_feed_lines(feed), "parsed-feed")
    wh, customers, products, lines = _merged_dimensions(spark, folder, parsed)
    batch = feed_plan.store_parsed(feed, parsed, scratch_path(spark, "feed"))
    # New lines may name places and shipping combinations that neither the export nor a listed file has.
    others = materialize(rows_with_absent_keys(lines.staged, batch, "order_item_id").select(*STAR_COLUMNS), "other-lines")
    seen = lines.staged.unionByName(others)
    places = incremental.merge_geography_dimension(wh.dim_geography, seen)
    shipping = incremental.merge_shipping_dimension(wh.dim_shipping, seen)
    updated = _extended_fact(wh.fact, batch, customers, products, places, shipping)
    # The calendar is rebuilt over all these lines so that newly delivered months have dates.
    return build_plan.refresh_marts(spark, scratch_path(spark, "marts"), updated, dimensions.build_dim_date(seen),
                                    places, shipping, products)


# Analyses


def _fact_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The staged lines that the fact holds: those with a customer and a product."""
    return stage_order_lines(spark, folder).filter("customer_id IS NOT NULL AND product_card_id IS NOT NULL")


def monthly_revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How the delivered drop files restated each month's revenue per market."""
    return analyses.monthly_revenue_restatement(stage_order_lines(spark, folder), incremental.newest_lines(*_feed_inputs(spark, folder)))


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's units for the next three months, and a test on the last three."""
    wh = _wh(spark, folder)
    return analyses.product_demand_forecast(wh.fact, wh.dim_product)


def lines_in_transit_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines under way and overdue at the end of each day, by market."""
    return analyses.lines_in_transit_by_day(_fact_lines(spark, folder), build_dim_date(spark, folder))


def revenue_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue with subtotals by time and place."""
    wh = _wh(spark, folder)
    return analyses.revenue_subtotals(wh.fact, wh.dim_date, wh.dim_geography)


def customer_purchase_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's buying sessions, parted by pauses of more than 30 days."""
    return analyses.customer_purchase_sessions(_fact_lines(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products in the same order, and how much more often than by chance."""
    return analyses.products_bought_together(_fact_lines(spark, folder))


def customer_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the customers won in each month order again later, and for how much."""
    return analyses.customer_retention_cohorts(_fact_lines(spark, folder))


# Load reports


def staging_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read from the export, rows staged, and order and shipping times missing once parsed."""
    lines = read_order_lines(spark, folder)
    return staging_plan.staging_report(lines, staging_plan.stage_lines(lines))


def feed_ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per drop file: data lines read, quarantined, good, and order lines staged from the file."""
    feed = read_order_feed(spark, folder)
    return feed_plan.feed_ingest_report(feed, parse_feed_lines(feed))


def model_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out area under the ROC curve of the late-delivery and suspected-fraud models."""
    staged = Warehouse.from_export(spark, folder, columns=models.MODEL_COLUMNS).staged
    rows = []
    for name, learn in (("late_delivery_risk_model", models.late_delivery_risk_model),
                        ("suspected_fraud_scoring", models.suspected_fraud_scoring)):
        scored = learn(staged)
        counts = {r["split"]: r["n"] for r in scored.scores.groupBy("split").count().withColumnRenamed("count", "n").collect()}
        rows.append((name, float(models.held_out_auc(scored)), counts.get("train", 0), counts.get("held_out", 0)))
    return spark.createDataFrame(rows, "model string, held_out_auc double, train_lines bigint, held_out_lines bigint")


def late_lines_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly late-delivery rate per market and shipping mode."""
    wh = _wh(spark, folder)
    return reports.late_lines_by_week(wh.fact, wh.dim_date, wh.dim_geography, wh.dim_shipping)
