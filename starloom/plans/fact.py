"""The order-line fact: natural keys swapped for dimension keys, measures at declared scales.

Customer and product are required: a line without either is dropped (and counted by the
reconciliation report). Location and shipping are optional: a line whose location or shipping
combination has a NULL part, or matches nothing, keeps a NULL key. The date key is computed from
the order time rather than joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.numeric import to_decimal
from starloom.functions.sqltext import double_to_decimal
from starloom.functions.timeparse import date_key
from starloom.plans.dimensions import GEOGRAPHY_KEY, SHIPPING_KEY

FACT_COLUMNS = [
    "order_item_id", "order_id", "customer_sk", "product_sk", "date_id", "geography_id", "shipping_id",
    "quantity", "unit_price", "discount_amount", "discount_rate", "line_total", "sales", "benefit",
    "profit", "profit_ratio", "late_delivery_risk", "order_status", "payment_type",
]


def fact_measures(lines: DataFrame, *more: str) -> DataFrame:
    """Rename and cast the measures, and keep the columns ``more``; each is rounded half away from zero to its scale, and a value
    that does not fit its declared type fails the job (ANSI casts)."""
    return lines.select(
        "order_item_id",
        "order_id",
        "customer_sk",
        "product_sk",
        date_key(F.to_date("order_date_dateorders")).alias("date_id"),
        "geography_id",
        "shipping_id",
        F.col("order_item_quantity").cast("int").alias("quantity"),
        to_decimal("order_item_product_price", 2, 10).alias("unit_price"),
        to_decimal("order_item_discount", 2, 10).alias("discount_amount"),
        to_decimal("order_item_discount_rate", 4, 6).alias("discount_rate"),
        to_decimal("order_item_total", 2, 12).alias("line_total"),
        to_decimal("sales", 2, 12).alias("sales"),
        to_decimal("benefit_per_order", 2, 12).alias("benefit"),
        to_decimal("order_profit_per_order", 2, 12).alias("profit"),
        to_decimal("order_item_profit_ratio", 4, 6).alias("profit_ratio"),
        F.col("late_delivery_risk").cast("int").alias("late_delivery_risk"),
        "order_status",
        F.col("type").alias("payment_type"),
        *more,
    )


def link_dimensions(
    staged: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_geography: DataFrame,
    dim_shipping: DataFrame,
) -> DataFrame:
    """Staged lines with their four dimension keys; inner for customer and product, left for the
    others. Plain equality means a NULL part never matches.

    The joins name no algorithm: adaptive execution broadcasts a dimension whose observed size is
    under the broadcast threshold and otherwise shuffles both sides, splitting skewed partitions.
    """
    lines = staged.filter(F.col("customer_id").isNotNull() & F.col("product_card_id").isNotNull())
    customers = dim_customer.select("customer_id", "customer_sk")
    return link_others(lines.join(customers, "customer_id", "inner"), dim_product, dim_geography, dim_shipping)


def link_others(lines: DataFrame, dim_product: DataFrame, dim_geography: DataFrame, dim_shipping: DataFrame) -> DataFrame:
    """Lines with the keys of all dimensions but the customer's, in the same way."""
    products = dim_product.select(F.col("product_id").alias("product_card_id"), "product_sk")
    places = dim_geography.select(*GEOGRAPHY_KEY, "geography_id")
    shipping = dim_shipping.select(*SHIPPING_KEY, "shipping_id")
    return (
        lines.join(products, "product_card_id", "inner")
        .join(places, GEOGRAPHY_KEY, "left")
        .join(shipping, SHIPPING_KEY, "left")
    )


def load_fact_orders(
    staged: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_geography: DataFrame,
    dim_shipping: DataFrame,
) -> DataFrame:
    """One fact row per staged line that has both a customer and a product."""
    linked = link_dimensions(staged, dim_customer, dim_product, dim_geography, dim_shipping)
    return fact_measures(linked).select(*FACT_COLUMNS)


# Reference SQL for the fact, as the body of a common table expression over ``staged`` and the
# five dimension expressions.

FACT_ORDERS_SQL = f"""
SELECT s.order_item_id, s.order_id, c.customer_sk, p.product_sk,
       CAST(strftime(CAST(s.order_date_dateorders AS DATE), '%Y%m%d') AS INTEGER) AS date_id,
       g.geography_id, sh.shipping_id,
       CAST(s.order_item_quantity AS INTEGER) AS quantity,
       {double_to_decimal('s.order_item_product_price', 10, 2)} AS unit_price,
       {double_to_decimal('s.order_item_discount', 10, 2)} AS discount_amount,
       {double_to_decimal('s.order_item_discount_rate', 6, 4)} AS discount_rate,
       {double_to_decimal('s.order_item_total', 12, 2)} AS line_total,
       {double_to_decimal('s.sales', 12, 2)} AS sales,
       {double_to_decimal('s.benefit_per_order', 12, 2)} AS benefit,
       {double_to_decimal('s.order_profit_per_order', 12, 2)} AS profit,
       {double_to_decimal('s.order_item_profit_ratio', 6, 4)} AS profit_ratio,
       CAST(s.late_delivery_risk AS INTEGER) AS late_delivery_risk,
       s.order_status, s.type AS payment_type
FROM staged s
JOIN dim_customer c ON s.customer_id = c.customer_id
JOIN dim_product p ON s.product_card_id = p.product_id
LEFT JOIN dim_geography g
  ON s.order_city = g.order_city AND s.order_country = g.order_country AND s.order_region = g.order_region
LEFT JOIN dim_shipping sh
  ON s.shipping_mode = sh.shipping_mode AND s.delivery_status = sh.delivery_status
 AND s.days_for_shipment_scheduled = sh.days_for_shipment_scheduled AND s.days_for_shipping_real = sh.days_for_shipping_real
"""
