"""The three aggregate marts over the fact and its dimensions.

Their measures are reproduced as the warehouse has always reported them: ``total_orders`` counts
lines in the delivery and product marts but distinct orders in the monthly mart,
``avg_profit_per_order`` is a mean per line, and margins are means of line ratios. No mart filters
on order status, so cancelled and suspected-fraud lines count as revenue. Every mean is an exact
sum over a count, rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.numeric import exact_mean, exact_sum, rounded_ratio
from starloom.functions.sqltext import exact_mean_sql
from starloom.plans.star_sql import warehouse_sql


def mart_delivery_performance(fact: DataFrame, dim_geography: DataFrame, dim_shipping: DataFrame) -> DataFrame:
    """Line counts, late rate and delay statistics by market, region, shipping mode and status.

    Facts without a location or shipping combination drop out of the inner joins.
    """
    joined = (
        fact.select("geography_id", "shipping_id", "late_delivery_risk")
        .join(dim_geography.select("geography_id", "market", "order_region"), "geography_id")
        .join(dim_shipping.select("shipping_id", "shipping_mode", "delivery_status", "delay_days"), "shipping_id")
    )
    return joined.groupBy("market", "order_region", "shipping_mode", "delivery_status").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("late_delivery_risk").cast("bigint").alias("late_orders"),
        exact_mean("late_delivery_risk", 0, 1, times=100).alias("late_rate_pct"),
        exact_mean("delay_days", 0, 2).alias("avg_delay_days"),
        F.min("delay_days").cast("bigint").alias("min_delay_days"),
        F.max("delay_days").cast("bigint").alias("max_delay_days"),
    )


def mart_product_profitability(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Volume, revenue, profit and mean margin and discount by department and category."""
    joined = fact.select("product_sk", "quantity", "sales", "profit", "profit_ratio", "discount_rate").join(
        dim_product.select("product_sk", "department_name", "category_name"), "product_sk"
    )
    return joined.groupBy("department_name", "category_name").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        exact_sum("sales", 2).alias("total_revenue"),
        exact_sum("profit", 2).alias("total_profit"),
        exact_mean("profit", 2, 2).alias("avg_profit_per_order"),
        exact_mean("profit_ratio", 4, 1, times=100).alias("avg_margin_pct"),
        exact_mean("discount_rate", 4, 1, times=100).alias("avg_discount_pct"),
    )


def mart_monthly_revenue(fact: DataFrame, dim_date: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """Distinct orders, lines, revenue, profit, margin, discount and late lines by month and market.

    The distinct count is planned as an aggregation on (group, order) followed by one on the group,
    so no group's orders need to fit in one task.
    """
    joined = (
        fact.select("date_id", "geography_id", "order_id", "sales", "profit", "profit_ratio", "discount_rate",
                    "late_delivery_risk")
        .join(dim_date.select("date_id", "year", "month", "month_name", "quarter"), "date_id")
        .join(dim_geography.select("geography_id", "market"), "geography_id")
    )
    return joined.groupBy("year", "month", "month_name", "quarter", "market").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("total_line_items"),
        exact_sum("sales", 2).alias("total_revenue"),
        exact_sum("profit", 2).alias("total_profit"),
        exact_mean("profit_ratio", 4, 1, times=100).alias("avg_margin_pct"),
        exact_mean("discount_rate", 4, 1, times=100).alias("avg_discount_pct"),
        F.sum("late_delivery_risk").cast("bigint").alias("late_deliveries"),
    )


def month_over_month_trend(monthly: DataFrame) -> DataFrame:
    """Each market's revenue and profit of a month against the calendar month directly before.

    ``monthly`` is the monthly revenue mart. A missing month is not bridged by an older one: the
    changes are then NULL. A NULL market is a market of its own.
    """
    month = (F.col("year") * 12 + F.col("month")).alias("__month")
    now = monthly.select(month, "year", "month", "market", "total_revenue", "total_profit")
    before = monthly.select((month + 1).alias("__next"), F.col("market").alias("__market"),
                            F.col("total_revenue").alias("__revenue"), F.col("total_profit").alias("__profit"))
    paired = now.join(before, (F.col("__month") == F.col("__next")) & F.col("market").eqNullSafe(F.col("__market")), "left")
    change = F.col("total_revenue") - F.col("__revenue")
    cents = lambda amount: (amount.cast("decimal(28,2)") * 100).cast("decimal(30,0)")
    share = rounded_ratio(cents(F.when(F.col("__revenue") < 0, -change).otherwise(change)), cents(F.abs("__revenue")), 1, 0, 100)
    return paired.select(
        "year", "month", "market", "total_revenue", "total_profit",
        change.cast("decimal(38,2)").alias("revenue_change"),
        share.cast("decimal(38,1)").alias("revenue_change_pct"),
        (F.col("total_profit") - F.col("__profit")).cast("decimal(38,2)").alias("profit_change"),
    ).orderBy("year", "month", F.desc("total_revenue"))


def mart_fact_reconciliation(
    fact: DataFrame, delivery: DataFrame, product: DataFrame, monthly: DataFrame
) -> DataFrame:
    """How many fact lines each mart covers; the product mart must cover all of them."""
    fact_lines = fact.agg(F.count(F.lit(1)).alias("fact_lines"))
    covered = (
        delivery.agg(F.sum("total_orders").alias("mart_lines")).select(F.lit("mart_delivery_performance").alias("mart"), "mart_lines")
        .unionByName(product.agg(F.sum("total_orders").alias("mart_lines")).select(F.lit("mart_product_profitability").alias("mart"), "mart_lines"))
        .unionByName(monthly.agg(F.sum("total_line_items").alias("mart_lines")).select(F.lit("mart_monthly_revenue").alias("mart"), "mart_lines"))
    )
    # The one-row fact count is broadcast to the three mart rows on a constant key.
    keyed = covered.withColumn("__k", F.lit(1)).join(F.broadcast(fact_lines.withColumn("__k", F.lit(1))), "__k")
    return keyed.select(
        "mart",
        F.coalesce(F.col("mart_lines"), F.lit(0)).cast("bigint").alias("mart_lines"),
        F.col("fact_lines").cast("bigint").alias("fact_lines"),
        (F.col("fact_lines") - F.coalesce(F.col("mart_lines"), F.lit(0))).cast("bigint").alias("missing_lines"),
    )


# Reference SQL of the marts, as common table expressions over the star schema's tables.

MART_DELIVERY_PERFORMANCE_CTE = f"""
SELECT g.market, g.order_region, s.shipping_mode, s.delivery_status,
       count(*) AS total_orders, CAST(sum(f.late_delivery_risk) AS BIGINT) AS late_orders,
       {exact_mean_sql('f.late_delivery_risk', 0, 1, 100)} AS late_rate_pct,
       {exact_mean_sql('s.delay_days', 0, 2)} AS avg_delay_days,
       CAST(min(s.delay_days) AS BIGINT) AS min_delay_days, CAST(max(s.delay_days) AS BIGINT) AS max_delay_days
FROM fact_orders f
JOIN dim_geography g ON f.geography_id = g.geography_id
JOIN dim_shipping s ON f.shipping_id = s.shipping_id
GROUP BY g.market, g.order_region, s.shipping_mode, s.delivery_status
"""

MART_PRODUCT_PROFITABILITY_CTE = f"""
SELECT p.department_name, p.category_name, count(*) AS total_orders,
       CAST(sum(f.quantity) AS BIGINT) AS total_units_sold,
       CAST(sum(f.sales) AS DECIMAL(38,2)) AS total_revenue, CAST(sum(f.profit) AS DECIMAL(38,2)) AS total_profit,
       {exact_mean_sql('f.profit', 2, 2)} AS avg_profit_per_order,
       {exact_mean_sql('f.profit_ratio', 4, 1, 100)} AS avg_margin_pct,
       {exact_mean_sql('f.discount_rate', 4, 1, 100)} AS avg_discount_pct
FROM fact_orders f
JOIN dim_product p ON f.product_sk = p.product_sk
GROUP BY p.department_name, p.category_name
"""

MART_MONTHLY_REVENUE_CTE = f"""
SELECT d.year, d.month, d.month_name, d.quarter, g.market,
       count(DISTINCT f.order_id) AS total_orders, count(*) AS total_line_items,
       CAST(sum(f.sales) AS DECIMAL(38,2)) AS total_revenue, CAST(sum(f.profit) AS DECIMAL(38,2)) AS total_profit,
       {exact_mean_sql('f.profit_ratio', 4, 1, 100)} AS avg_margin_pct,
       {exact_mean_sql('f.discount_rate', 4, 1, 100)} AS avg_discount_pct,
       CAST(sum(f.late_delivery_risk) AS BIGINT) AS late_deliveries
FROM fact_orders f
JOIN dim_date d ON f.date_id = d.date_id
JOIN dim_geography g ON f.geography_id = g.geography_id
GROUP BY d.year, d.month, d.month_name, d.quarter, g.market
"""

MART_CTES = [
    ("mart_delivery_performance", MART_DELIVERY_PERFORMANCE_CTE),
    ("mart_product_profitability", MART_PRODUCT_PROFITABILITY_CTE),
    ("mart_monthly_revenue", MART_MONTHLY_REVENUE_CTE),
]


def marts_sql(select: str) -> str:
    """A reference query over the star schema and the three marts."""
    return warehouse_sql(select, MART_CTES)


MART_DELIVERY_PERFORMANCE_SQL = marts_sql("SELECT * FROM mart_delivery_performance")
MART_PRODUCT_PROFITABILITY_SQL = marts_sql("SELECT * FROM mart_product_profitability")
MART_MONTHLY_REVENUE_SQL = marts_sql("SELECT * FROM mart_monthly_revenue")

MART_FACT_RECONCILIATION_SQL = marts_sql("""
SELECT m.mart, CAST(coalesce(m.mart_lines, 0) AS BIGINT) AS mart_lines, f.fact_lines,
       CAST(f.fact_lines - coalesce(m.mart_lines, 0) AS BIGINT) AS missing_lines
FROM (
  SELECT 'mart_delivery_performance' AS mart, sum(total_orders) AS mart_lines FROM mart_delivery_performance
  UNION ALL SELECT 'mart_product_profitability', sum(total_orders) FROM mart_product_profitability
  UNION ALL SELECT 'mart_monthly_revenue', sum(total_line_items) FROM mart_monthly_revenue
) m, (SELECT count(*) AS fact_lines FROM fact_orders) f
""")
