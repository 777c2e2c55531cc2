"""The five dimensions, built from the staged lines.

Customer and product are type 1: each keeps the attributes of its latest line, a line with no
order time counting as the latest, ties broken by the greater line id. Surrogate keys number each
dimension in the order of its natural key (geography: country, region, city), so that rebuilding
from the same lines gives the same keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.numeric import exact_mean, to_decimal
from starloom.functions.sqltext import double_to_decimal, exact_mean_sql
from starloom.functions.timeparse import date_key, day_name, day_of_week_sunday_zero, month_name
from starloom.operators.dedup import keep_first, latest_by_time
from starloom.operators.surrogate import assign_surrogate_keys

GEOGRAPHY_KEY = ["order_city", "order_country", "order_region"]
SHIPPING_KEY = ["shipping_mode", "delivery_status", "days_for_shipment_scheduled", "days_for_shipping_real"]

# Places kept when the coordinates are averaged as exact decimals before rounding to 4.
COORDINATE_SCALE = 10



def latest_line():
    """Which staged line is "latest" for a customer or product: greatest order time, NULL latest,
    then the greater line id."""
    return latest_by_time("order_date_dateorders", ["order_item_id"])


def build_dim_date(staged: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last order date, with or without orders.

    The bounds come from one global min/max aggregate; the day sequence has one row per day of
    the span, however many lines there are. No dated line gives an empty table.
    """
    bounds = staged.select(F.to_date("order_date_dateorders").alias("d")).agg(
        F.min("d").alias("lo"), F.max("d").alias("hi")
    )
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    day = F.col("full_date")
    return days.select(
        date_key(day).alias("date_id"),
        day,
        F.year(day).cast("int").alias("year"),
        F.month(day).cast("int").alias("month"),
        month_name(day).alias("month_name"),
        F.quarter(day).cast("int").alias("quarter"),
        day_of_week_sunday_zero(day).alias("day_of_week"),
        day_name(day).alias("day_name"),
    )


def geography_attributes(staged: DataFrame) -> DataFrame:
    """One row per (city, country, region): smallest state and market, averaged coordinates."""
    located = staged.filter(
        F.col("order_city").isNotNull() & F.col("order_country").isNotNull() & F.col("order_region").isNotNull()
    )
    return located.groupBy(*GEOGRAPHY_KEY).agg(
        F.min("order_state").alias("order_state"),
        F.min("market").alias("market"),
        exact_mean("latitude", COORDINATE_SCALE, 4).cast("decimal(9,4)").alias("latitude"),
        exact_mean("longitude", COORDINATE_SCALE, 4).cast("decimal(9,4)").alias("longitude"),
    )


def build_dim_geography(staged: DataFrame) -> DataFrame:
    """The location dimension, numbered by (country, region, city).

    State and market are each the location's smallest non-NULL value, chosen independently, so a
    location recorded with two states or markets still gets one row and joins never fan out.
    """
    attrs = geography_attributes(staged)
    keyed = assign_surrogate_keys(
        attrs, [F.col("order_country"), F.col("order_region"), F.col("order_city")], "geography_id"
    )
    return keyed.select(
        "geography_id", "order_city", "order_state", "order_country", "order_region", "market", "latitude", "longitude"
    )


def shipping_attributes(staged: DataFrame) -> DataFrame:
    """Every distinct (mode, status, scheduled days, real days), NULLs included, with the delay.

    ``delay_days`` is real minus scheduled: positive means late.
    """
    delay = F.col("days_for_shipping_real") - F.col("days_for_shipment_scheduled")
    return staged.select(*SHIPPING_KEY).distinct().withColumn("delay_days", delay.cast("bigint"))


def build_dim_shipping(staged: DataFrame) -> DataFrame:
    """The shipping dimension, numbered by mode, status, scheduled and real days, NULLs last."""
    return assign_surrogate_keys(
        shipping_attributes(staged), [F.col(c).asc_nulls_last() for c in SHIPPING_KEY], "shipping_id"
    )


def customer_values() -> list[Column]:
    """A customer's attributes as one staged line states them."""
    return [
        F.concat(F.col("customer_fname"), F.lit(" "), F.col("customer_lname")).alias("customer_name"),
        F.col("customer_segment").alias("segment"),
        F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state"),
        F.col("customer_country").alias("country"),
        F.col("customer_zipcode").cast("bigint").cast("string").alias("zipcode"),
    ]


def customer_attributes(staged: DataFrame) -> DataFrame:
    """Each customer's attributes from their latest staged line, with no filling from other lines."""
    latest = keep_first(staged.filter(F.col("customer_id").isNotNull()), ["customer_id"], latest_line())
    return latest.select("customer_id", *customer_values())


def build_dim_customer(staged: DataFrame) -> DataFrame:
    """The customer dimension, type 1, keyed 1..n in customer id order."""
    return assign_surrogate_keys(customer_attributes(staged), [F.col("customer_id")], "customer_sk")


def product_attributes(staged: DataFrame) -> DataFrame:
    """Each product's name, category, department and price from its latest staged line."""
    latest = keep_first(staged.filter(F.col("product_card_id").isNotNull()), ["product_card_id"], latest_line())
    return latest.select(
        F.col("product_card_id").alias("product_id"),
        "product_name",
        "category_name",
        "department_name",
        to_decimal("product_price", 2, 10).alias("product_price"),
    )


def build_dim_product(staged: DataFrame) -> DataFrame:
    """The product dimension, type 1, keyed 1..n in product id order."""
    return assign_surrogate_keys(product_attributes(staged), [F.col("product_id")], "product_sk")


# Reference SQL for each dimension, as the body of a common table expression over ``staged``.

DIM_DATE_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, CAST(d AS DATE) AS full_date,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(dayofweek(d) AS INTEGER) AS day_of_week, strftime(d, '%A') AS day_name
FROM (
  SELECT unnest(generate_series(CAST(min(CAST(order_date_dateorders AS DATE)) AS TIMESTAMP),
                                CAST(max(CAST(order_date_dateorders AS DATE)) AS TIMESTAMP), INTERVAL 1 DAY)) AS d
  FROM staged
)
"""

DIM_GEOGRAPHY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY order_country, order_region, order_city) AS BIGINT) AS geography_id,
       order_city, order_state, order_country, order_region, market, latitude, longitude
FROM (
  SELECT order_city, order_country, order_region, min(order_state) AS order_state, min(market) AS market,
         CAST({exact_mean_sql(double_to_decimal('latitude', 38, COORDINATE_SCALE), COORDINATE_SCALE, 4)} AS DECIMAL(9,4)) AS latitude,
         CAST({exact_mean_sql(double_to_decimal('longitude', 38, COORDINATE_SCALE), COORDINATE_SCALE, 4)} AS DECIMAL(9,4)) AS longitude
  FROM staged
  WHERE order_city IS NOT NULL AND order_country IS NOT NULL AND order_region IS NOT NULL
  GROUP BY order_city, order_country, order_region
)
"""

DIM_SHIPPING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY shipping_mode NULLS LAST, delivery_status NULLS LAST,
                                 days_for_shipment_scheduled NULLS LAST, days_for_shipping_real NULLS LAST) AS BIGINT) AS shipping_id,
       shipping_mode, delivery_status, days_for_shipment_scheduled, days_for_shipping_real,
       days_for_shipping_real - days_for_shipment_scheduled AS delay_days
FROM (SELECT DISTINCT shipping_mode, delivery_status, days_for_shipment_scheduled, days_for_shipping_real FROM staged)
"""

DIM_CUSTOMER_SQL = """
SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_sk, customer_id,
       customer_fname || ' ' || customer_lname AS customer_name, customer_segment AS segment, customer_city AS city,
       customer_state AS state, customer_country AS country, CAST(CAST(customer_zipcode AS BIGINT) AS VARCHAR) AS zipcode
FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date_dateorders DESC NULLS FIRST, order_item_id DESC) AS __rn
  FROM staged WHERE customer_id IS NOT NULL
) WHERE __rn = 1
"""

DIM_PRODUCT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY product_card_id) AS BIGINT) AS product_sk, product_card_id AS product_id,
       product_name, category_name, department_name, {double_to_decimal('product_price', 10, 2)} AS product_price
FROM (
  SELECT *, row_number() OVER (PARTITION BY product_card_id ORDER BY order_date_dateorders DESC NULLS FIRST, order_item_id DESC) AS __rn
  FROM staged WHERE product_card_id IS NOT NULL
) WHERE __rn = 1
"""
