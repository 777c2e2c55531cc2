"""The order-line source layout and readers for the tables kept in a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The 53 columns of the source order-line file, by normalized name, in the source's own order,
# with the type each is read as.
SOURCE_COLUMNS: list[tuple[str, str]] = [
    ("type", "string"),
    ("days_for_shipping_real", "bigint"),
    ("days_for_shipment_scheduled", "bigint"),
    ("benefit_per_order", "double"),
    ("sales_per_customer", "double"),
    ("delivery_status", "string"),
    ("late_delivery_risk", "bigint"),
    ("category_id", "bigint"),
    ("category_name", "string"),
    ("customer_city", "string"),
    ("customer_country", "string"),
    ("customer_email", "string"),
    ("customer_fname", "string"),
    ("customer_id", "bigint"),
    ("customer_lname", "string"),
    ("customer_password", "string"),
    ("customer_segment", "string"),
    ("customer_state", "string"),
    ("customer_street", "string"),
    ("customer_zipcode", "double"),
    ("department_id", "bigint"),
    ("department_name", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("market", "string"),
    ("order_city", "string"),
    ("order_country", "string"),
    ("order_customer_id", "bigint"),
    ("order_date_dateorders", "string"),
    ("order_id", "bigint"),
    ("order_item_cardprod_id", "bigint"),
    ("order_item_discount", "double"),
    ("order_item_discount_rate", "double"),
    ("order_item_id", "bigint"),
    ("order_item_product_price", "double"),
    ("order_item_profit_ratio", "double"),
    ("order_item_quantity", "bigint"),
    ("sales", "double"),
    ("order_item_total", "double"),
    ("order_profit_per_order", "double"),
    ("order_region", "string"),
    ("order_state", "string"),
    ("order_status", "string"),
    ("order_zipcode", "double"),
    ("product_card_id", "bigint"),
    ("product_category_id", "bigint"),
    ("product_description", "string"),
    ("product_image", "string"),
    ("product_name", "string"),
    ("product_price", "double"),
    ("product_status", "bigint"),
    ("shipping_date_dateorders", "string"),
    ("shipping_mode", "string"),
]

SOURCE_COLUMN_NAMES: list[str] = [name for name, _ in SOURCE_COLUMNS]
SOURCE_TYPES: dict[str, str] = dict(SOURCE_COLUMNS)

# Columns that staging drops: never filled, or only an image link.
DROPPED_COLUMNS = ("product_description", "product_image")

# The two time columns, text in the source and zone-free timestamps once staged.
TIME_COLUMNS = ("order_date_dateorders", "shipping_date_dateorders")

STAGED_COLUMNS: list[str] = [c for c in SOURCE_COLUMN_NAMES if c not in DROPPED_COLUMNS]

ORDER_LINES = "order_lines"
ORDER_FEED = "order_feed"
FEED_DELIVERIES = "feed_deliveries"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder that keeps each table as ``<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The flat order-line export: typed source columns plus ``source_file`` and ``source_line``."""
    return read_table(spark, folder, ORDER_LINES)


def read_order_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw drop files, one row per physical line: ``file_name``, ``line_no``, ``raw`` bytes."""
    return read_table(spark, folder, ORDER_FEED)


def read_feed_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The delivery manifest of the drop files."""
    return read_table(spark, folder, FEED_DELIVERIES)
