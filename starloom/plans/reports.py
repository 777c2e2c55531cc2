"""Reports over the marts, the fact and the staged lines.

Reports that only reorder a mart copy its rows. Those that regroup say how: ``lateness_by_mode``
averages the mart's rounded rates with equal weight per mart row, as the warehouse has always
reported it, while ``shipping_mode_delay_summary`` weighs every line the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.numeric import exact_mean, exact_sum, rounded_ratio
from starloom.functions.sqltext import double_to_decimal, exact_mean_sql, ratio_sql
from starloom.plans.marts import marts_sql
from starloom.plans.star_sql import warehouse_sql

# Places kept when a double measure of the staged lines is summed as an exact decimal.
DOUBLE_SCALE = 10


def late_rate_ranking(delivery: DataFrame) -> DataFrame:
    """Every delivery-performance row, highest late rate first; market and mode repeat."""
    return delivery.select(
        "market", "order_region", "shipping_mode", "delivery_status", "late_rate_pct", "avg_delay_days"
    ).orderBy(F.col("late_rate_pct").desc_nulls_first())


def category_profit_ranking(product: DataFrame) -> DataFrame:
    """Every product-profitability row, highest total profit first."""
    return product.select("department_name", "category_name", "total_profit", "avg_margin_pct").orderBy(
        F.col("total_profit").desc_nulls_first()
    )


def top_five_categories(product: DataFrame) -> DataFrame:
    """The five most profitable categories; ties at the cut go to the smaller category name."""
    return (
        product.orderBy(
            F.col("total_profit").desc_nulls_last(),
            F.col("category_name").asc_nulls_last(),
            F.col("department_name").asc_nulls_last(),
        )
        .limit(5)
        .select("category_name", "total_profit", "avg_margin_pct")
    )


def monthly_trend_report(monthly: DataFrame) -> DataFrame:
    """Monthly revenue and profit per market in time order, larger revenue first within a month."""
    return monthly.select("year", "month", "market", "total_revenue", "total_profit").orderBy(
        F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last(), F.col("total_revenue").desc_nulls_first()
    )


def lateness_by_mode(delivery: DataFrame) -> DataFrame:
    """Delivery-performance rows regrouped by shipping mode with unweighted means.

    The rate and delay are plain means of the mart rows' already rounded values, so the rate is
    generally not late_orders over total_orders.
    """
    return (
        delivery.groupBy("shipping_mode")
        .agg(
            F.sum("total_orders").cast("bigint").alias("total_orders"),
            F.sum("late_orders").cast("bigint").alias("late_orders"),
            exact_mean("late_rate_pct", 1, 1).alias("late_rate_pct"),
            exact_mean("avg_delay_days", 2, 2).alias("avg_delay"),
        )
        .orderBy(F.col("late_rate_pct").desc_nulls_first())
    )


def lines_per_year(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact lines per order year; facts without a date drop out."""
    return (
        fact.select("date_id")
        .join(dim_date.select("date_id", "year"), "date_id")
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy("year")
    )


def yearly_totals(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Yearly lines, revenue and profit; exact sums rounded half away from zero to whole units."""
    return (
        fact.select("date_id", "sales", "profit")
        .join(dim_date.select("date_id", "year"), "date_id")
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.round(exact_sum("sales", 2), 0).cast("decimal(38,0)").alias("total_revenue"),
            F.round(exact_sum("profit", 2), 0).cast("decimal(38,0)").alias("total_profit"),
        )
        .orderBy("year")
    )


def segment_revenue_flat(staged: DataFrame) -> DataFrame:
    """Revenue and late rate by market, year and segment as written on each staged line.

    Uses the segment at order time and the line's own market; NULL market or segment are groups.
    """
    dated = staged.filter(F.col("order_date_dateorders").isNotNull())
    grouped = dated.groupBy(
        "market", F.year("order_date_dateorders").cast("int").alias("year"), "customer_segment"
    ).agg(
        F.round(exact_sum("sales", DOUBLE_SCALE), 2).cast("decimal(38,2)").alias("revenue"),
        exact_mean("late_delivery_risk", 0, 1, times=100).alias("late_rate_pct"),
    )
    return grouped.select("market", "year", "customer_segment", "revenue", "late_rate_pct").orderBy(
        F.col("year").asc_nulls_last(), F.col("market").asc_nulls_last(), F.col("revenue").desc_nulls_first()
    )


def segment_revenue_star(
    fact: DataFrame, dim_date: DataFrame, dim_geography: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """The same question asked of the star: the customer's latest segment and the location's market.

    Facts without a date or location drop out, so the answer can differ from the flat one.
    """
    joined = (
        fact.select("date_id", "geography_id", "customer_sk", "sales", "late_delivery_risk")
        .join(dim_date.select("date_id", "year"), "date_id")
        .join(dim_geography.select("geography_id", "market"), "geography_id")
        .join(dim_customer.select("customer_sk", F.col("segment").alias("customer_segment")), "customer_sk")
    )
    grouped = joined.groupBy("market", "year", "customer_segment").agg(
        F.round(exact_sum("sales", 2), 2).cast("decimal(38,2)").alias("revenue"),
        exact_mean("late_delivery_risk", 0, 1, times=100).alias("late_rate_pct"),
    )
    return grouped.select("market", "year", "customer_segment", "revenue", "late_rate_pct").orderBy(
        F.col("year").asc_nulls_last(), F.col("market").asc_nulls_last(), F.col("revenue").desc_nulls_first()
    )


def segment_revenue_flat_vs_star(flat: DataFrame, star: DataFrame) -> DataFrame:
    """Groups where the flat and star answers differ or exist on one side only.

    Groups are matched NULL-safely on (market, year, segment); the gap counts a missing side as 0.
    """
    keys = ["market", "year", "customer_segment"]
    f = flat.select(*keys, F.col("revenue").alias("flat_revenue"), F.col("late_rate_pct").alias("flat_late_rate_pct"),
                    F.lit(True).alias("__in_flat"))
    s = star.select(*[F.col(k).alias(f"__s_{k}") for k in keys], F.col("revenue").alias("star_revenue"),
                    F.col("late_rate_pct").alias("star_late_rate_pct"), F.lit(True).alias("__in_star"))
    cond = [f[k].eqNullSafe(s[f"__s_{k}"]) for k in keys]
    joined = f.join(s, cond, "full_outer")
    differs = (
        F.col("__in_flat").isNull()
        | F.col("__in_star").isNull()
        | ~F.col("flat_revenue").eqNullSafe(F.col("star_revenue"))
        | ~F.col("flat_late_rate_pct").eqNullSafe(F.col("star_late_rate_pct"))
    )
    return joined.filter(differs).select(
        *[F.when(F.col("__in_flat"), F.col(k)).otherwise(F.col(f"__s_{k}")).alias(k) for k in keys],
        "flat_revenue",
        "star_revenue",
        "flat_late_rate_pct",
        "star_late_rate_pct",
        (F.coalesce("flat_revenue", F.lit(0)) - F.coalesce("star_revenue", F.lit(0))).cast("decimal(38,2)").alias(
            "revenue_gap"
        ),
    )


def shipping_listing(dim_shipping: DataFrame) -> DataFrame:
    """The shipping dimension by mode, then delay, NULLs last."""
    return dim_shipping.drop("shipping_id").orderBy(
        F.col("shipping_mode").asc_nulls_last(), F.col("delay_days").asc_nulls_last()
    )


def shipping_mode_delay_summary(fact: DataFrame, dim_shipping: DataFrame) -> DataFrame:
    """Line-weighted late rate and mean delay per shipping mode."""
    joined = fact.select("shipping_id", "late_delivery_risk").join(
        dim_shipping.select("shipping_id", "shipping_mode", "delay_days"), "shipping_id"
    )
    grouped = joined.groupBy("shipping_mode").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("late_delivery_risk").cast("bigint").alias("late_lines"),
        exact_mean("delay_days", 0, 2).alias("avg_delay_days"),
    )
    return grouped.select(
        "shipping_mode",
        "lines",
        "late_lines",
        rounded_ratio(F.col("late_lines"), F.col("lines"), 1, 0, times=100).alias("late_rate_pct"),
        "avg_delay_days",
    )


def market_revenue_totals(fact: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """Lines, distinct orders, revenue and profit per market of the location dimension."""
    joined = fact.select("geography_id", "order_id", "sales", "profit").join(
        dim_geography.select("geography_id", "market"), "geography_id"
    )
    return joined.groupBy("market").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        exact_sum("sales", 2).alias("revenue"),
        exact_sum("profit", 2).alias("profit"),
    )


def late_risk_share(fact: DataFrame) -> DataFrame:
    """Share of fact lines flagged as at risk of late delivery."""
    counts = fact.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("late_delivery_risk") == 1).alias("late_lines"),
    )
    return counts.select(
        "lines", "late_lines", rounded_ratio(F.col("late_lines"), F.col("lines"), 1, 0, times=100).alias("late_share_pct")
    )


def order_status_profile(fact: DataFrame) -> DataFrame:
    """Lines, orders, share of lines, revenue and mean profit per order status (NULL a group)."""
    grouped = fact.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        exact_sum("sales", 2).alias("revenue"),
        exact_mean("profit", 2, 2).alias("avg_profit_per_line"),
    )
    # One row per status, so the total over all groups is a window over a handful of rows.
    total = F.sum("lines").over(Window.partitionBy())
    return grouped.select(
        "order_status",
        "lines",
        "orders",
        rounded_ratio(F.col("lines"), total, 1, 0, times=100).alias("line_share_pct"),
        "revenue",
        "avg_profit_per_line",
    )


__all__ = [
    "late_rate_ranking", "category_profit_ranking", "top_five_categories", "monthly_trend_report",
    "lateness_by_mode", "lines_per_year", "yearly_totals", "segment_revenue_flat", "segment_revenue_star",
    "segment_revenue_flat_vs_star", "shipping_listing", "shipping_mode_delay_summary",
    "market_revenue_totals", "late_risk_share", "order_status_profile",
]


# Reference SQL of the reports, over the star schema and the marts.

LATE_RATE_RANKING_SQL = marts_sql("""
SELECT market, order_region, shipping_mode, delivery_status, late_rate_pct, avg_delay_days
FROM mart_delivery_performance ORDER BY late_rate_pct DESC NULLS FIRST
""")

CATEGORY_PROFIT_RANKING_SQL = marts_sql("""
SELECT department_name, category_name, total_profit, avg_margin_pct
FROM mart_product_profitability ORDER BY total_profit DESC NULLS FIRST
""")

TOP_FIVE_CATEGORIES_SQL = marts_sql("""
SELECT category_name, total_profit, avg_margin_pct FROM mart_product_profitability
ORDER BY total_profit DESC NULLS LAST, category_name ASC NULLS LAST, department_name ASC NULLS LAST LIMIT 5
""")

MONTHLY_TREND_REPORT_SQL = marts_sql("""
SELECT year, month, market, total_revenue, total_profit FROM mart_monthly_revenue
ORDER BY year NULLS LAST, month NULLS LAST, total_revenue DESC NULLS FIRST
""")

LATENESS_BY_MODE_SQL = marts_sql(f"""
SELECT shipping_mode, CAST(sum(total_orders) AS BIGINT) AS total_orders, CAST(sum(late_orders) AS BIGINT) AS late_orders,
       {exact_mean_sql('late_rate_pct', 1, 1)} AS late_rate_pct,
       {exact_mean_sql('avg_delay_days', 2, 2)} AS avg_delay
FROM mart_delivery_performance GROUP BY shipping_mode ORDER BY late_rate_pct DESC NULLS FIRST
""")

LINES_PER_YEAR_SQL = warehouse_sql("""
SELECT d.year, count(*) AS orders FROM fact_orders f JOIN dim_date d ON f.date_id = d.date_id
GROUP BY d.year ORDER BY d.year
""")

YEARLY_TOTALS_SQL = warehouse_sql("""
SELECT d.year, count(*) AS orders,
       CAST(round(sum(f.sales), 0) AS DECIMAL(38,0)) AS total_revenue,
       CAST(round(sum(f.profit), 0) AS DECIMAL(38,0)) AS total_profit
FROM fact_orders f JOIN dim_date d ON f.date_id = d.date_id
GROUP BY d.year ORDER BY d.year
""")

SEGMENT_REVENUE_FLAT_CTE = f"""
SELECT market, CAST(year(order_date_dateorders) AS INTEGER) AS year, customer_segment,
       CAST(round(sum({double_to_decimal('sales', 38, DOUBLE_SCALE)}), 2) AS DECIMAL(38,2)) AS revenue,
       {exact_mean_sql('late_delivery_risk', 0, 1, 100)} AS late_rate_pct
FROM staged WHERE order_date_dateorders IS NOT NULL
GROUP BY market, year(order_date_dateorders), customer_segment
"""

SEGMENT_REVENUE_STAR_CTE = f"""
SELECT g.market, d.year, c.segment AS customer_segment,
       CAST(round(sum(f.sales), 2) AS DECIMAL(38,2)) AS revenue,
       {exact_mean_sql('f.late_delivery_risk', 0, 1, 100)} AS late_rate_pct
FROM fact_orders f
JOIN dim_date d ON f.date_id = d.date_id
JOIN dim_geography g ON f.geography_id = g.geography_id
JOIN dim_customer c ON f.customer_sk = c.customer_sk
GROUP BY g.market, d.year, c.segment
"""

SEGMENT_REVENUE_FLAT_SQL = warehouse_sql(
    "SELECT * FROM segment_revenue_flat ORDER BY year NULLS LAST, market NULLS LAST, revenue DESC NULLS FIRST",
    [("segment_revenue_flat", SEGMENT_REVENUE_FLAT_CTE)],
)

SEGMENT_REVENUE_STAR_SQL = warehouse_sql(
    "SELECT * FROM segment_revenue_star ORDER BY year NULLS LAST, market NULLS LAST, revenue DESC NULLS FIRST",
    [("segment_revenue_star", SEGMENT_REVENUE_STAR_CTE)],
)

SEGMENT_REVENUE_FLAT_VS_STAR_SQL = warehouse_sql(
    """
SELECT CASE WHEN f.__in THEN f.market ELSE s.market END AS market,
       CASE WHEN f.__in THEN f.year ELSE s.year END AS year,
       CASE WHEN f.__in THEN f.customer_segment ELSE s.customer_segment END AS customer_segment,
       f.revenue AS flat_revenue, s.revenue AS star_revenue,
       f.late_rate_pct AS flat_late_rate_pct, s.late_rate_pct AS star_late_rate_pct,
       CAST(coalesce(f.revenue, 0) - coalesce(s.revenue, 0) AS DECIMAL(38,2)) AS revenue_gap
FROM (SELECT *, true AS __in FROM segment_revenue_flat) f
FULL OUTER JOIN (SELECT *, true AS __in FROM segment_revenue_star) s
  ON f.market IS NOT DISTINCT FROM s.market AND f.year IS NOT DISTINCT FROM s.year
 AND f.customer_segment IS NOT DISTINCT FROM s.customer_segment
WHERE f.__in IS NULL OR s.__in IS NULL
   OR f.revenue IS DISTINCT FROM s.revenue OR f.late_rate_pct IS DISTINCT FROM s.late_rate_pct
""",
    [("segment_revenue_flat", SEGMENT_REVENUE_FLAT_CTE), ("segment_revenue_star", SEGMENT_REVENUE_STAR_CTE)],
)

SHIPPING_LISTING_SQL = warehouse_sql("""
SELECT shipping_mode, delivery_status, days_for_shipment_scheduled, days_for_shipping_real, delay_days
FROM dim_shipping ORDER BY shipping_mode NULLS LAST, delay_days NULLS LAST
""")

SHIPPING_MODE_DELAY_SUMMARY_SQL = warehouse_sql(f"""
SELECT s.shipping_mode, count(*) AS lines, CAST(sum(f.late_delivery_risk) AS BIGINT) AS late_lines,
       {ratio_sql('sum(f.late_delivery_risk)', 'count(*)', 1, 100)} AS late_rate_pct,
       {exact_mean_sql('s.delay_days', 0, 2)} AS avg_delay_days
FROM fact_orders f JOIN dim_shipping s ON f.shipping_id = s.shipping_id
GROUP BY s.shipping_mode
""")

MARKET_REVENUE_TOTALS_SQL = warehouse_sql("""
SELECT g.market, count(*) AS lines, count(DISTINCT f.order_id) AS orders,
       CAST(sum(f.sales) AS DECIMAL(38,2)) AS revenue, CAST(sum(f.profit) AS DECIMAL(38,2)) AS profit
FROM fact_orders f JOIN dim_geography g ON f.geography_id = g.geography_id
GROUP BY g.market
""")

LATE_RISK_SHARE_SQL = warehouse_sql(f"""
SELECT count(*) AS lines, count_if(late_delivery_risk = 1) AS late_lines,
       {ratio_sql('count_if(late_delivery_risk = 1)', 'count(*)', 1, 100)} AS late_share_pct
FROM fact_orders
""")

ORDER_STATUS_PROFILE_SQL = warehouse_sql(f"""
SELECT order_status, lines, orders, {ratio_sql('lines', 'sum(lines) OVER ()', 1, 100)} AS line_share_pct,
       revenue, avg_profit_per_line
FROM (
  SELECT order_status, count(*) AS lines, count(DISTINCT order_id) AS orders,
         CAST(sum(sales) AS DECIMAL(38,2)) AS revenue, {exact_mean_sql('profit', 2, 2)} AS avg_profit_per_line
  FROM fact_orders GROUP BY order_status
)
""")


def late_lines_by_week(fact: DataFrame, dim_date: DataFrame, dim_geography: DataFrame,
                       dim_shipping: DataFrame) -> DataFrame:
    """Weekly late-delivery rate per market and shipping mode, weeks starting on Monday.

    The monthly mart smooths out short spells of late deliveries; this report keeps them. Facts
    without a date, location or shipping combination drop out.
    """
    joined = (
        fact.select("date_id", "geography_id", "shipping_id", "late_delivery_risk")
        .join(dim_date.select("date_id", "full_date"), "date_id")
        .join(dim_geography.select("geography_id", "market"), "geography_id")
        .join(dim_shipping.select("shipping_id", "shipping_mode"), "shipping_id")
    )
    week = F.to_date(F.date_trunc("week", F.col("full_date"))).alias("week_start")
    grouped = joined.groupBy(week, "market", "shipping_mode").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("late_delivery_risk").cast("bigint").alias("late_lines"),
    )
    return grouped.select(
        "week_start", "market", "shipping_mode", "lines", "late_lines",
        rounded_ratio(F.col("late_lines"), F.col("lines"), 1, 0, times=100).alias("late_rate_pct"),
    )


LATE_LINES_BY_WEEK_SQL = warehouse_sql(f"""
SELECT CAST(date_trunc('week', d.full_date) AS DATE) AS week_start, g.market, s.shipping_mode,
       count(*) AS lines, CAST(sum(f.late_delivery_risk) AS BIGINT) AS late_lines,
       {ratio_sql('sum(f.late_delivery_risk)', 'count(*)', 1, 100)} AS late_rate_pct
FROM fact_orders f
JOIN dim_date d ON f.date_id = d.date_id
JOIN dim_geography g ON f.geography_id = g.geography_id
JOIN dim_shipping s ON f.shipping_id = s.shipping_id
GROUP BY date_trunc('week', d.full_date), g.market, s.shipping_mode
""")
