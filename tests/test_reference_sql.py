"""Each job agrees with its reference SQL, run in DuckDB over the same tables."""

import pytest

from starloom import jobs
from starloom.plans import history, marts, quality, reports, staging, star_sql
from tests.oracle import compare

CASES = {
    "stage_order_lines": (jobs.stage_order_lines, staging.STAGE_ORDER_LINES_SQL),
    "timestamp_null_census": (jobs.timestamp_null_census, staging.TIMESTAMP_NULL_CENSUS_SQL),
    "dedup_audit": (jobs.dedup_audit, staging.DEDUP_AUDIT_SQL),
    "staging_null_profile": (jobs.staging_null_profile, staging.STAGING_NULL_PROFILE_SQL),
    "build_dim_date": (jobs.build_dim_date, star_sql.DIM_DATE_QUERY_SQL),
    "build_dim_geography": (jobs.build_dim_geography, star_sql.DIM_GEOGRAPHY_QUERY_SQL),
    "build_dim_shipping": (jobs.build_dim_shipping, star_sql.DIM_SHIPPING_QUERY_SQL),
    "build_dim_customer": (jobs.build_dim_customer, star_sql.DIM_CUSTOMER_QUERY_SQL),
    "build_dim_product": (jobs.build_dim_product, star_sql.DIM_PRODUCT_QUERY_SQL),
    "load_fact_orders": (jobs.load_fact_orders, star_sql.FACT_ORDERS_QUERY_SQL),
    "mart_delivery_performance": (jobs.mart_delivery_performance, marts.MART_DELIVERY_PERFORMANCE_SQL),
    "mart_product_profitability": (jobs.mart_product_profitability, marts.MART_PRODUCT_PROFITABILITY_SQL),
    "mart_monthly_revenue": (jobs.mart_monthly_revenue, marts.MART_MONTHLY_REVENUE_SQL),
    "mart_fact_reconciliation": (jobs.mart_fact_reconciliation, marts.MART_FACT_RECONCILIATION_SQL),
    "late_rate_ranking": (jobs.late_rate_ranking, reports.LATE_RATE_RANKING_SQL),
    "category_profit_ranking": (jobs.category_profit_ranking, reports.CATEGORY_PROFIT_RANKING_SQL),
    "top_five_categories": (jobs.top_five_categories, reports.TOP_FIVE_CATEGORIES_SQL),
    "monthly_trend_report": (jobs.monthly_trend_report, reports.MONTHLY_TREND_REPORT_SQL),
    "lateness_by_mode": (jobs.lateness_by_mode, reports.LATENESS_BY_MODE_SQL),
    "lines_per_year": (jobs.lines_per_year, reports.LINES_PER_YEAR_SQL),
    "yearly_totals": (jobs.yearly_totals, reports.YEARLY_TOTALS_SQL),
    "segment_revenue_flat": (jobs.segment_revenue_flat, reports.SEGMENT_REVENUE_FLAT_SQL),
    "segment_revenue_star": (jobs.segment_revenue_star, reports.SEGMENT_REVENUE_STAR_SQL),
    "segment_revenue_flat_vs_star": (jobs.segment_revenue_flat_vs_star, reports.SEGMENT_REVENUE_FLAT_VS_STAR_SQL),
    "shipping_listing": (jobs.shipping_listing, reports.SHIPPING_LISTING_SQL),
    "shipping_mode_delay_summary": (jobs.shipping_mode_delay_summary, reports.SHIPPING_MODE_DELAY_SUMMARY_SQL),
    "market_revenue_totals": (jobs.market_revenue_totals, reports.MARKET_REVENUE_TOTALS_SQL),
    "late_risk_share": (jobs.late_risk_share, reports.LATE_RISK_SHARE_SQL),
    "order_status_profile": (jobs.order_status_profile, reports.ORDER_STATUS_PROFILE_SQL),
    "fanout_diagnosis": (jobs.fanout_diagnosis, quality.FANOUT_DIAGNOSIS_SQL),
    "duplicate_dimension_keys": (jobs.duplicate_dimension_keys, quality.DUPLICATE_DIMENSION_KEYS_SQL),
    "orphan_fact_count": (jobs.orphan_fact_count, quality.ORPHAN_FACT_COUNT_SQL),
    "fact_constraint_validation": (jobs.fact_constraint_validation, quality.FACT_CONSTRAINT_VALIDATION_SQL),
    "table_row_census": (jobs.table_row_census, quality.TABLE_ROW_CENSUS_SQL),
    "staged_vs_fact_reconciliation": (jobs.staged_vs_fact_reconciliation, quality.STAGED_VS_FACT_RECONCILIATION_SQL),
    "city_state_dependency": (jobs.city_state_dependency, quality.CITY_STATE_DEPENDENCY_SQL),
    "location_market_conflicts": (jobs.location_market_conflicts, quality.LOCATION_MARKET_CONFLICTS_SQL),
    "geography_coordinate_fanout": (jobs.geography_coordinate_fanout, quality.GEOGRAPHY_COORDINATE_FANOUT_SQL),
    "customer_id_consistency": (jobs.customer_id_consistency, quality.CUSTOMER_ID_CONSISTENCY_SQL),
    "customer_latest_tie_conflicts": (jobs.customer_latest_tie_conflicts, quality.CUSTOMER_LATEST_TIE_CONFLICTS_SQL),
    "duplicate_item_ids": (jobs.duplicate_item_ids, quality.DUPLICATE_ITEM_IDS_SQL),
    "measure_range_violations": (jobs.measure_range_violations, quality.MEASURE_RANGE_VIOLATIONS_SQL),
    "customer_segment_history": (jobs.customer_segment_history, history.CUSTOMER_SEGMENT_HISTORY_SQL),
    "product_price_history": (jobs.product_price_history, history.PRODUCT_PRICE_HISTORY_SQL),
    "late_lines_by_week": (jobs.late_lines_by_week, reports.LATE_LINES_BY_WEEK_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, scale):
    import os

    job, sql = CASES[name]
    folder = os.path.join(data_root, scale)
    problems = compare(job(spark, folder), folder, sql)
    assert not problems, "\n".join(problems)
