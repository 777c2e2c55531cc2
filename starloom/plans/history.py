"""Type 2 histories of customer segments and product prices, from the staged lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.numeric import to_decimal
from starloom.functions.sqltext import double_to_decimal
from starloom.operators.history import change_periods
from starloom.plans.star_sql import warehouse_sql


def customer_segment_history(staged: DataFrame) -> DataFrame:
    """One row per period during which a customer's segment stayed the same.

    Lines with a customer and an order time, ordered by time then line id; NULL is a segment of
    its own and case matters.
    """
    lines = staged.filter(F.col("customer_id").isNotNull() & F.col("order_date_dateorders").isNotNull()).select(
        "customer_id", "order_date_dateorders", "order_item_id", F.col("customer_segment").alias("segment")
    )
    return change_periods(lines, "customer_id", "order_date_dateorders", "order_item_id", "segment")


def product_price_history(staged: DataFrame) -> DataFrame:
    """One row per period during which a product's price (to the cent) stayed the same."""
    lines = staged.filter(F.col("product_card_id").isNotNull() & F.col("order_date_dateorders").isNotNull()).select(
        F.col("product_card_id").alias("product_id"),
        "order_date_dateorders",
        "order_item_id",
        to_decimal("product_price", 2, 10).alias("price"),
    )
    return change_periods(lines, "product_id", "order_date_dateorders", "order_item_id", "price")


def _history_sql(key_expr: str, key: str, value_expr: str, value: str, where: str) -> str:
    ctes = [
        ("h_lines", f"""
  SELECT {key_expr} AS {key}, order_date_dateorders AS t, order_item_id, {value_expr} AS {value}
  FROM staged WHERE {where}"""),
        ("h_marked", f"""
  SELECT *, CASE WHEN row_number() OVER w = 1 OR {value} IS DISTINCT FROM lag({value}) OVER w THEN 1 ELSE 0 END AS s
  FROM h_lines WINDOW w AS (PARTITION BY {key} ORDER BY t, order_item_id)"""),
        ("h_numbered", f"""
  SELECT *, sum(s) OVER (PARTITION BY {key} ORDER BY t, order_item_id ROWS UNBOUNDED PRECEDING) AS period
  FROM h_marked"""),
        ("h_periods", f"""
  SELECT {key}, period, min_by({value}, struct_pack(t := t, i := order_item_id)) AS {value},
         min(t) AS valid_from, count(*) AS lines
  FROM h_numbered GROUP BY {key}, period"""),
    ]
    select = f"""
SELECT {key}, {value}, valid_from, lead(valid_from) OVER (PARTITION BY {key} ORDER BY period) AS valid_to,
       lead(valid_from) OVER (PARTITION BY {key} ORDER BY period) IS NULL AS is_current, lines
FROM h_periods
"""
    return warehouse_sql(select, ctes)


# Reference SQL: gaps and islands with plain windows over the staged lines.
CUSTOMER_SEGMENT_HISTORY_SQL = (_history_sql(
    "customer_id", "customer_id", "customer_segment", "segment",
    "customer_id IS NOT NULL AND order_date_dateorders IS NOT NULL",
))

PRODUCT_PRICE_HISTORY_SQL = (_history_sql(
    "product_card_id", "product_id", double_to_decimal("product_price", 10, 2), "price",
    "product_card_id IS NOT NULL AND order_date_dateorders IS NOT NULL",
))
