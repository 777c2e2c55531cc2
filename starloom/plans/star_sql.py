"""Reference SQL of the star schema: the staged lines, five dimensions and the fact as common
table expressions, and the queries that list each table."""

from __future__ import annotations

from starloom.functions.sqltext import with_ctes
from starloom.plans.dimensions import (
    DIM_CUSTOMER_SQL,
    DIM_DATE_SQL,
    DIM_GEOGRAPHY_SQL,
    DIM_PRODUCT_SQL,
    DIM_SHIPPING_SQL,
)
from starloom.plans.fact import FACT_ORDERS_SQL
from starloom.plans.staging import STAGED_LINES_SQL

WAREHOUSE_CTES = [
    ("staged", STAGED_LINES_SQL),
    ("dim_date", DIM_DATE_SQL),
    ("dim_geography", DIM_GEOGRAPHY_SQL),
    ("dim_shipping", DIM_SHIPPING_SQL),
    ("dim_customer", DIM_CUSTOMER_SQL),
    ("dim_product", DIM_PRODUCT_SQL),
    ("fact_orders", FACT_ORDERS_SQL),
]


def warehouse_sql(select: str, extra: list[tuple[str, str]] | None = None) -> str:
    """A reference query over the warehouse's tables, named as in ``WAREHOUSE_CTES``."""
    return with_ctes(WAREHOUSE_CTES + (extra or []), select)


DIM_DATE_QUERY_SQL = warehouse_sql("SELECT * FROM dim_date")
DIM_GEOGRAPHY_QUERY_SQL = warehouse_sql("SELECT * FROM dim_geography")
DIM_SHIPPING_QUERY_SQL = warehouse_sql("SELECT * FROM dim_shipping")
DIM_CUSTOMER_QUERY_SQL = warehouse_sql("SELECT * FROM dim_customer")
DIM_PRODUCT_QUERY_SQL = warehouse_sql("SELECT * FROM dim_product")
FACT_ORDERS_QUERY_SQL = warehouse_sql("SELECT * FROM fact_orders")
