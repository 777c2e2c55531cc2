"""Data-quality checks of the staged lines, the dimensions and the fact.

Each check returns its findings as a DataFrame. The build gates on ``fanout_diagnosis``,
``duplicate_dimension_keys`` and ``fact_constraint_validation``; the others are reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.checks import joined_key_text, repeated_keys, rule_counts, variants_per_key
from starloom.operators.dedup import first_ties
from starloom.operators.frames import combine_single_rows, union_all
from starloom.plans.dimensions import GEOGRAPHY_KEY, SHIPPING_KEY
from starloom.plans.marts import marts_sql
from starloom.plans.star_sql import warehouse_sql
from starloom.plans.warehouse import Warehouse
from starloom.sources.tables import SOURCE_COLUMN_NAMES

CUSTOMER_ATTRIBUTES = [
    "customer_fname", "customer_lname", "customer_segment", "customer_city", "customer_state",
    "customer_country", "customer_zipcode",
]

# Longest text the fact's status and payment type columns are declared to hold.
FACT_TEXT_LIMIT = 50


def _located(staged: DataFrame) -> DataFrame:
    return staged.filter(
        F.col("order_city").isNotNull() & F.col("order_country").isNotNull() & F.col("order_region").isNotNull()
    )


def fanout_diagnosis(
    staged: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_geography: DataFrame,
    dim_shipping: DataFrame,
    limit: int = 10,
) -> DataFrame:
    """Staged lines that the fact load's joins would multiply, worst first, at most ``limit``.

    A line's joined row count is the product of its match counts in the four dimensions (a left
    join that matches nothing still yields one row). Only a repeated dimension key can multiply lines,
    so the keys are checked first and the lines are read only if one repeats. They are then joined with
    per-key row counts instead of with the dimensions, so no fanned-out row is ever built.
    """
    customers = dim_customer.groupBy("customer_id").agg(F.count(F.lit(1)).alias("__c"))
    products = dim_product.groupBy(F.col("product_id").alias("product_card_id")).agg(F.count(F.lit(1)).alias("__p"))
    places = dim_geography.groupBy(*GEOGRAPHY_KEY).agg(F.count(F.lit(1)).alias("__g"))
    shipping = dim_shipping.groupBy(*SHIPPING_KEY).agg(F.count(F.lit(1)).alias("__s"))
    counts = [(customers, "__c"), (products, "__p"), (places, "__g"), (shipping, "__s")]
    if union_all([keys.filter(F.col(n) > 1).select(F.col(n).alias("n")) for keys, n in counts]).isEmpty():
        return staged.sparkSession.createDataFrame([], "order_item_id bigint, match_count bigint")
    lines = staged.select("order_item_id", "customer_id", "product_card_id", *GEOGRAPHY_KEY, *SHIPPING_KEY).filter(
        F.col("customer_id").isNotNull() & F.col("product_card_id").isNotNull()
    )
    matched = (
        lines.join(customers, "customer_id")
        .join(products, "product_card_id")
        .join(places, GEOGRAPHY_KEY, "left")
        .join(shipping, SHIPPING_KEY, "left")
    )
    rows = F.col("__c") * F.col("__p") * F.coalesce(F.col("__g"), F.lit(1)) * F.coalesce(F.col("__s"), F.lit(1))
    per_line = matched.groupBy("order_item_id").agg(F.sum(rows).cast("bigint").alias("match_count"))
    return (
        per_line.filter(F.col("match_count") > 1)
        .orderBy(F.col("match_count").desc(), F.col("order_item_id").asc_nulls_last())
        .limit(limit)
    )


def duplicate_dimension_keys(wh: Warehouse) -> DataFrame:
    """Natural keys held by more than one row of a dimension; empty on correct dimensions."""
    checks = [
        ("customer", wh.dim_customer, ["customer_id"]),
        ("product", wh.dim_product, ["product_id"]),
        ("geography", wh.dim_geography, GEOGRAPHY_KEY),
        ("shipping", wh.dim_shipping, SHIPPING_KEY),
    ]
    return union_all([
        repeated_keys(df, keys).select(
            F.lit(name).alias("dimension"), joined_key_text(keys).alias("natural_key"), F.col("versions").cast("bigint")
        )
        for name, df, keys in checks
    ])


def orphan_fact_count(fact: DataFrame) -> DataFrame:
    """Facts with a NULL customer or product key; 0 by construction after a normal load."""
    return fact.agg(
        F.count_if(F.col("customer_sk").isNull() | F.col("product_sk").isNull()).cast("bigint").alias("orphaned_rows")
    )


def fact_constraint_validation(
    fact: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_date: DataFrame,
    dim_geography: DataFrame,
    dim_shipping: DataFrame,
) -> DataFrame:
    """Violations of the fact's declared constraints, one row per rule, all rules always listed.

    The references are checked in one pass: the fact is left-joined to the distinct keys of each
    dimension, so a dimension with a repeated key cannot multiply fact rows here.
    """
    refs = [
        ("customer_sk", dim_customer, "__has_customer"),
        ("product_sk", dim_product, "__has_product"),
        ("date_id", dim_date, "__has_date"),
        ("geography_id", dim_geography, "__has_geography"),
        ("shipping_id", dim_shipping, "__has_shipping"),
    ]
    checked = fact
    for key, dim, flag in refs:
        checked = checked.join(dim.select(key).distinct().withColumn(flag, F.lit(True)), key, "left")

    def broken(key: str, flag: str):
        return F.col(key).isNotNull() & F.col(flag).isNull()

    rules = {
        "pk_null": F.col("order_item_id").isNull(),
        "customer_sk_null": F.col("customer_sk").isNull(),
        "product_sk_null": F.col("product_sk").isNull(),
        "fk_customer": broken("customer_sk", "__has_customer"),
        "fk_product": broken("product_sk", "__has_product"),
        "fk_date": broken("date_id", "__has_date"),
        "fk_geography": broken("geography_id", "__has_geography"),
        "fk_shipping": broken("shipping_id", "__has_shipping"),
        "status_too_long": F.length("order_status") > FACT_TEXT_LIMIT,
        "payment_type_too_long": F.length("payment_type") > FACT_TEXT_LIMIT,
    }
    counted = rule_counts(checked, rules)
    ids = fact.groupBy("order_item_id").agg(F.count(F.lit(1)).alias("n"))
    duplicates = ids.agg(
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count("order_item_id")).cast("bigint").alias("violations")
    ).select(F.lit("pk_duplicate").alias("rule"), "violations")
    return duplicates.unionByName(counted)


def table_row_census(wh: Warehouse) -> DataFrame:
    """Row counts of the staging table, the five dimensions, the fact and the three marts."""
    tables = [
        ("staging.stg_orders", wh.staged),
        ("warehouse.dim_customer", wh.dim_customer),
        ("warehouse.dim_product", wh.dim_product),
        ("warehouse.dim_date", wh.dim_date),
        ("warehouse.dim_geography", wh.dim_geography),
        ("warehouse.dim_shipping", wh.dim_shipping),
        ("warehouse.fact_orders", wh.fact),
        ("marts.mart_delivery_performance", wh.mart_delivery_performance),
        ("marts.mart_product_profitability", wh.mart_product_profitability),
        ("marts.mart_monthly_revenue", wh.mart_monthly_revenue),
    ]
    return union_all([
        df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables
    ])


def staged_vs_fact_reconciliation(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Every staged line accounted for: loaded, or dropped for a missing customer or product."""
    stage_counts = staged.agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if(F.col("customer_id").isNull()).alias("dropped_no_customer"),
        F.count_if(F.col("customer_id").isNotNull() & F.col("product_card_id").isNull()).alias("dropped_no_product"),
    )
    fact_counts = fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(F.col("date_id").isNull()).alias("facts_without_date"),
        F.count_if(F.col("geography_id").isNull()).alias("facts_without_geography"),
        F.count_if(F.col("shipping_id").isNull()).alias("facts_without_shipping"),
    )
    combined = combine_single_rows(stage_counts, fact_counts)
    return combined.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in combined.columns])


def city_state_dependency(staged: DataFrame) -> DataFrame:
    """Order locations recorded with more than one non-NULL state."""
    found = variants_per_key(_located(staged), GEOGRAPHY_KEY, "order_state")
    return found.select(*GEOGRAPHY_KEY, F.col("values").cast("bigint").alias("state_count"))


def location_market_conflicts(staged: DataFrame) -> DataFrame:
    """Order locations under more than one market; the dimension keeps the smallest."""
    counted = _located(staged).groupBy(*GEOGRAPHY_KEY).agg(
        F.count_distinct("market").alias("markets"), F.min("market").alias("chosen_market")
    )
    return counted.filter(F.col("markets") > 1).select(
        *GEOGRAPHY_KEY, F.col("markets").cast("bigint"), "chosen_market"
    )


def geography_coordinate_fanout(staged: DataFrame) -> DataFrame:
    """Per location: lines, coordinate variants and (state, market) variants, NULL a value.

    A dimension keyed on location plus coordinates, or plus state and market, would match each of
    the location's lines this many times.
    """
    return _located(staged).groupBy(*GEOGRAPHY_KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.struct("latitude", "longitude")).alias("coordinate_variants"),
        F.count_distinct(F.struct("order_state", "market")).alias("state_market_variants"),
    )


def customer_id_consistency(staged: DataFrame) -> DataFrame:
    """Staged lines whose order's customer copy differs from the line's customer id."""
    return staged.filter(~F.col("customer_id").eqNullSafe(F.col("order_customer_id"))).select(
        "order_item_id", "customer_id", "order_customer_id"
    )


def customer_latest_tie_conflicts(staged: DataFrame) -> DataFrame:
    """Customers whose latest lines tie in time but disagree, so their dimension row is a pick."""
    latest = first_ties(
        staged.filter(F.col("customer_id").isNotNull()),
        ["customer_id"],
        [F.col("order_date_dateorders").desc_nulls_first()],
    )
    counted = latest.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("tied_lines"),
        F.count_distinct(F.struct(*CUSTOMER_ATTRIBUTES)).alias("versions"),
    )
    return counted.filter((F.col("tied_lines") > 1) & (F.col("versions") > 1))


def duplicate_item_ids(lines: DataFrame) -> DataFrame:
    """Order-line ids on more than one export row, and whether the copies disagree.

    Copies are compared on every column but the file position, NULL equal to NULL.
    """
    compared = [c for c in SOURCE_COLUMN_NAMES if c != "order_item_id" and c in lines.columns]
    counted = lines.groupBy("order_item_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*compared)).alias("__versions"),
    )
    return counted.filter(F.col("copies") > 1).select(
        "order_item_id", "copies", (F.col("__versions") > 1).alias("differing")
    )


def measure_range_violations(staged: DataFrame) -> DataFrame:
    """One row per staged line and broken range rule; NULLs break no rule. Single scan."""
    rate = F.col("order_item_discount_rate")
    qty = F.col("order_item_quantity")
    late = F.col("late_delivery_risk")

    def finding(name: str, cond, value):
        return F.when(cond, F.struct(F.lit(name).alias("rule"), value.cast("double").alias("value")))

    found = F.array(
        finding("discount_rate_range", (rate < 0) | (rate > 1), rate),
        finding("quantity_not_positive", qty < 1, qty),
        finding("late_flag_not_binary", ~late.isin(0, 1), late),
    )
    exploded = staged.select("order_item_id", F.explode(F.filter(found, lambda x: x.isNotNull())).alias("__v"))
    return exploded.select("order_item_id", "__v.rule", "__v.value")


# Reference SQL of the checks.

_LOCATED = "order_city IS NOT NULL AND order_country IS NOT NULL AND order_region IS NOT NULL"

FANOUT_DIAGNOSIS_SQL = warehouse_sql("""
SELECT s.order_item_id, count(*) AS match_count
FROM staged s
JOIN dim_customer c ON s.customer_id = c.customer_id
JOIN dim_product p ON s.product_card_id = p.product_id
LEFT JOIN dim_geography g
  ON s.order_city = g.order_city AND s.order_country = g.order_country AND s.order_region = g.order_region
LEFT JOIN dim_shipping sh
  ON s.shipping_mode = sh.shipping_mode AND s.delivery_status = sh.delivery_status
 AND s.days_for_shipment_scheduled = sh.days_for_shipment_scheduled AND s.days_for_shipping_real = sh.days_for_shipping_real
GROUP BY s.order_item_id HAVING count(*) > 1
ORDER BY match_count DESC, s.order_item_id LIMIT 10
""")

DUPLICATE_DIMENSION_KEYS_SQL = warehouse_sql("""
SELECT 'customer' AS dimension, coalesce(CAST(customer_id AS VARCHAR), '') AS natural_key, count(*) AS versions
FROM dim_customer GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'product', coalesce(CAST(product_id AS VARCHAR), ''), count(*) FROM dim_product GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'geography', concat_ws('|', coalesce(order_city, ''), coalesce(order_country, ''), coalesce(order_region, '')), count(*)
FROM dim_geography GROUP BY order_city, order_country, order_region HAVING count(*) > 1
UNION ALL
SELECT 'shipping', concat_ws('|', coalesce(shipping_mode, ''), coalesce(delivery_status, ''),
       coalesce(CAST(days_for_shipment_scheduled AS VARCHAR), ''), coalesce(CAST(days_for_shipping_real AS VARCHAR), '')), count(*)
FROM dim_shipping GROUP BY shipping_mode, delivery_status, days_for_shipment_scheduled, days_for_shipping_real HAVING count(*) > 1
""")

ORPHAN_FACT_COUNT_SQL = warehouse_sql(
    "SELECT count_if(customer_sk IS NULL OR product_sk IS NULL) AS orphaned_rows FROM fact_orders"
)

FACT_CONSTRAINT_VALIDATION_SQL = warehouse_sql(f"""
SELECT 'pk_duplicate' AS rule, count(*) - count(DISTINCT order_item_id) AS violations FROM fact_orders
UNION ALL SELECT 'pk_null', count_if(order_item_id IS NULL) FROM fact_orders
UNION ALL SELECT 'customer_sk_null', count_if(customer_sk IS NULL) FROM fact_orders
UNION ALL SELECT 'product_sk_null', count_if(product_sk IS NULL) FROM fact_orders
UNION ALL SELECT 'fk_customer', count(*) FROM fact_orders f
  WHERE f.customer_sk IS NOT NULL AND f.customer_sk NOT IN (SELECT customer_sk FROM dim_customer WHERE customer_sk IS NOT NULL)
UNION ALL SELECT 'fk_product', count(*) FROM fact_orders f
  WHERE f.product_sk IS NOT NULL AND f.product_sk NOT IN (SELECT product_sk FROM dim_product WHERE product_sk IS NOT NULL)
UNION ALL SELECT 'fk_date', count(*) FROM fact_orders f
  WHERE f.date_id IS NOT NULL AND f.date_id NOT IN (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL)
UNION ALL SELECT 'fk_geography', count(*) FROM fact_orders f
  WHERE f.geography_id IS NOT NULL AND f.geography_id NOT IN (SELECT geography_id FROM dim_geography WHERE geography_id IS NOT NULL)
UNION ALL SELECT 'fk_shipping', count(*) FROM fact_orders f
  WHERE f.shipping_id IS NOT NULL AND f.shipping_id NOT IN (SELECT shipping_id FROM dim_shipping WHERE shipping_id IS NOT NULL)
UNION ALL SELECT 'status_too_long', count_if(length(order_status) > {FACT_TEXT_LIMIT}) FROM fact_orders
UNION ALL SELECT 'payment_type_too_long', count_if(length(payment_type) > {FACT_TEXT_LIMIT}) FROM fact_orders
""")

TABLE_ROW_CENSUS_SQL = marts_sql("""
SELECT 'staging.stg_orders' AS table_name, count(*) AS "rows" FROM staged
UNION ALL SELECT 'warehouse.dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'warehouse.dim_product', count(*) FROM dim_product
UNION ALL SELECT 'warehouse.dim_date', count(*) FROM dim_date
UNION ALL SELECT 'warehouse.dim_geography', count(*) FROM dim_geography
UNION ALL SELECT 'warehouse.dim_shipping', count(*) FROM dim_shipping
UNION ALL SELECT 'warehouse.fact_orders', count(*) FROM fact_orders
UNION ALL SELECT 'marts.mart_delivery_performance', count(*) FROM mart_delivery_performance
UNION ALL SELECT 'marts.mart_product_profitability', count(*) FROM mart_product_profitability
UNION ALL SELECT 'marts.mart_monthly_revenue', count(*) FROM mart_monthly_revenue
""")

STAGED_VS_FACT_RECONCILIATION_SQL = warehouse_sql("""
SELECT s.staged_rows, s.dropped_no_customer, s.dropped_no_product, f.fact_rows,
       f.facts_without_date, f.facts_without_geography, f.facts_without_shipping
FROM (SELECT count(*) AS staged_rows, count_if(customer_id IS NULL) AS dropped_no_customer,
             count_if(customer_id IS NOT NULL AND product_card_id IS NULL) AS dropped_no_product FROM staged) s,
     (SELECT count(*) AS fact_rows, count_if(date_id IS NULL) AS facts_without_date,
             count_if(geography_id IS NULL) AS facts_without_geography,
             count_if(shipping_id IS NULL) AS facts_without_shipping FROM fact_orders) f
""")

CITY_STATE_DEPENDENCY_SQL = warehouse_sql(f"""
SELECT order_city, order_country, order_region, count(DISTINCT order_state) AS state_count
FROM staged WHERE {_LOCATED}
GROUP BY order_city, order_country, order_region HAVING count(DISTINCT order_state) > 1
""")

LOCATION_MARKET_CONFLICTS_SQL = warehouse_sql(f"""
SELECT order_city, order_country, order_region, count(DISTINCT market) AS markets, min(market) AS chosen_market
FROM staged WHERE {_LOCATED}
GROUP BY order_city, order_country, order_region HAVING count(DISTINCT market) > 1
""")

GEOGRAPHY_COORDINATE_FANOUT_SQL = warehouse_sql(f"""
SELECT order_city, order_country, order_region, count(*) AS lines,
       count(DISTINCT struct_pack(a := latitude, b := longitude)) AS coordinate_variants,
       count(DISTINCT struct_pack(a := order_state, b := market)) AS state_market_variants
FROM staged WHERE {_LOCATED}
GROUP BY order_city, order_country, order_region
""")

CUSTOMER_ID_CONSISTENCY_SQL = warehouse_sql("""
SELECT order_item_id, customer_id, order_customer_id FROM staged
WHERE customer_id IS DISTINCT FROM order_customer_id
""")

CUSTOMER_LATEST_TIE_CONFLICTS_SQL = warehouse_sql(f"""
SELECT customer_id, count(*) AS tied_lines,
       count(DISTINCT struct_pack({', '.join(f'{c} := {c}' for c in CUSTOMER_ATTRIBUTES)})) AS versions
FROM (
  SELECT *, rank() OVER (PARTITION BY customer_id ORDER BY order_date_dateorders DESC NULLS FIRST) AS __rk
  FROM staged WHERE customer_id IS NOT NULL
) WHERE __rk = 1
GROUP BY customer_id
HAVING count(*) > 1 AND count(DISTINCT struct_pack({', '.join(f'{c} := {c}' for c in CUSTOMER_ATTRIBUTES)})) > 1
""")

DUPLICATE_ITEM_IDS_SQL = f"""
SELECT order_item_id, count(*) AS copies,
       count(DISTINCT struct_pack({', '.join(f'{c} := {c}' for c in SOURCE_COLUMN_NAMES if c != 'order_item_id')})) > 1 AS differing
FROM order_lines GROUP BY order_item_id HAVING count(*) > 1
"""

MEASURE_RANGE_VIOLATIONS_SQL = warehouse_sql("""
SELECT order_item_id, 'discount_rate_range' AS rule, CAST(order_item_discount_rate AS DOUBLE) AS value FROM staged
WHERE order_item_discount_rate < 0 OR order_item_discount_rate > 1
UNION ALL
SELECT order_item_id, 'quantity_not_positive', CAST(order_item_quantity AS DOUBLE) FROM staged WHERE order_item_quantity < 1
UNION ALL
SELECT order_item_id, 'late_flag_not_binary', CAST(late_delivery_risk AS DOUBLE) FROM staged
WHERE late_delivery_risk NOT IN (0, 1)
""")
