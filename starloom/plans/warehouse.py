"""The warehouse as one object: staged lines and every table derived from them, built lazily.

Each table is a DataFrame built on first use and kept, so a job that needs the fact and two
dimensions plans each of them once. The staged lines are written once as a Parquet table in the
shared checkpoint folder: every dimension and the fact read them, each reading only the columns it
needs, and the export is not deduplicated again for each.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import dimensions, fact, marts
from starloom.plans.staging import near_lines, stage_lines
from starloom.session import materialize as write_scratch
from starloom.sources.tables import STAGED_COLUMNS, read_order_lines

# The staged columns that the dimensions and the fact are made of.
STAR_COLUMNS = [
    "order_item_id", "order_id", "order_date_dateorders", "order_status", "type",
    "customer_id", "customer_fname", "customer_lname", "customer_segment", "customer_city", "customer_state",
    "customer_country", "customer_zipcode",
    "product_card_id", "product_name", "category_name", "department_name", "product_price",
    "order_city", "order_state", "order_country", "order_region", "market", "latitude", "longitude",
    "shipping_mode", "delivery_status", "days_for_shipment_scheduled", "days_for_shipping_real",
    "order_item_quantity", "order_item_product_price", "order_item_discount", "order_item_discount_rate",
    "order_item_total", "sales", "benefit_per_order", "order_profit_per_order", "order_item_profit_ratio",
    "late_delivery_risk",
]


@dataclass
class Warehouse:
    staged: DataFrame

    @classmethod
    def from_staged(cls, staged: DataFrame, materialize: bool = True) -> "Warehouse":
        if materialize:
            staged = write_scratch(staged, "staged-lines")
        return cls(staged)

    @classmethod
    def from_export(
        cls, spark: SparkSession, folder: str, store: bool = True, columns: Sequence[str] = STAGED_COLUMNS
    ) -> "Warehouse":
        """Stage ``columns`` of the order-line export kept in ``folder`` and wrap them.

        ``store`` writes the staged lines once, for jobs that build several tables of them. A job that
        builds one table reads them lazily, so that only its own columns are scanned.
        """
        lines = read_order_lines(spark, folder)
        staged = stage_lines(near_lines(lines), keys=["slice", "order_item_id"]) if store else stage_lines(lines)
        return cls.from_staged(staged.select(*columns), store)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.build_dim_date(self.staged)

    @cached_property
    def dim_geography(self) -> DataFrame:
        return dimensions.build_dim_geography(self.staged)

    @cached_property
    def dim_shipping(self) -> DataFrame:
        return dimensions.build_dim_shipping(self.staged)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dimensions.build_dim_customer(self.staged)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dimensions.build_dim_product(self.staged)

    def build_dimensions(self, *names: str) -> None:
        """Build several dimensions at once; each has short jobs of its own that leave most cores idle."""
        with ThreadPoolExecutor(len(names)) as pool:
            list(pool.map(lambda name: getattr(self, name), names))

    @cached_property
    def fact(self) -> DataFrame:
        self.build_dimensions("dim_customer", "dim_product", "dim_geography", "dim_shipping")
        return fact.load_fact_orders(
            self.staged, self.dim_customer, self.dim_product, self.dim_geography, self.dim_shipping
        )

    @cached_property
    def mart_delivery_performance(self) -> DataFrame:
        return marts.mart_delivery_performance(self.fact, self.dim_geography, self.dim_shipping)

    @cached_property
    def mart_product_profitability(self) -> DataFrame:
        return marts.mart_product_profitability(self.fact, self.dim_product)

    @cached_property
    def mart_monthly_revenue(self) -> DataFrame:
        return marts.mart_monthly_revenue(self.fact, self.dim_date, self.dim_geography)

