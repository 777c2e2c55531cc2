"""The type 2 customer dimension, and the fact pointing at the customer version current at order time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.dedup import keep_first
from starloom.operators.history import change_periods, fill_gaps
from starloom.operators.surrogate import assign_surrogate_keys
from starloom.plans.dimensions import customer_values
from starloom.plans.fact import FACT_COLUMNS, fact_measures, link_others
from starloom.session import materialize

TIME = "order_date_dateorders"
CUSTOMER_COLUMNS = [
    "customer_fname", "customer_lname", "customer_segment", "customer_city", "customer_state", "customer_country", "customer_zipcode",
]
# The staged columns that the versions are made of.
VERSION_COLUMNS = ["customer_id", TIME, "order_item_id", *CUSTOMER_COLUMNS]


def customer_versions(staged: DataFrame) -> DataFrame:
    """One row per period during which all attributes of a customer stayed the same.

    A customer's lines are taken by order time, then line id; lines without a time count only for customers who
    have no others. Zip codes are mostly missing, so a NULL zip code is no change: it takes the nearest earlier
    one, else the nearest later one. Other NULLs are values. Of lines with one time, the last counts.
    """
    lines = staged.filter(F.col("customer_id").isNotNull()).select(*VERSION_COLUMNS)
    dated = lines.filter(F.col(TIME).isNotNull())
    undated = lines.filter(F.col(TIME).isNull()).join(dated.select("customer_id").distinct(), "customer_id", "left_anti")
    filled = fill_gaps(dated.unionByName(undated), "customer_id", [F.col(TIME), F.col("order_item_id")], "customer_zipcode")
    last = keep_first(filled, ["customer_id", TIME], [F.col("order_item_id").desc()])
    periods = change_periods(
        last.select("customer_id", TIME, "order_item_id", F.struct(*customer_values()).alias("values")),
        "customer_id", TIME, "order_item_id", "values",
    )
    keyed = assign_surrogate_keys(periods, [F.col("customer_id"), F.col("valid_from")], "customer_sk")
    return keyed.select("customer_sk", "customer_id", "values.*", "valid_from", "valid_to", "is_current")


def load_fact_with_versions(
    staged: DataFrame, versions: DataFrame, dim_product: DataFrame, dim_geography: DataFrame, dim_shipping: DataFrame
) -> DataFrame:
    """The fact with ``customer_sk`` naming the version of the line's customer that was current at its order time.

    Versions and lines are merged in the order of customer and time, and each line takes the last version before
    it. A version comes before the lines of its first moment; lines without a time come last and so get the current
    version. Adds ``customer_id`` and the version's ``valid_from``.
    """
    lines = staged.filter(F.col("customer_id").isNotNull() & F.col("product_card_id").isNotNull()).withColumn("is_line", F.lit(True))
    starts = versions.select(
        "customer_id", F.col("valid_from").alias(TIME), F.lit(False).alias("is_line"), F.struct("customer_sk", "valid_from").alias("version")
    )
    merged = lines.unionByName(starts, allowMissingColumns=True)
    merged = fill_gaps(merged, "customer_id", [F.col(TIME).asc_nulls_last(), F.col("is_line"), F.col("order_item_id")], "version")
    versioned = merged.filter("is_line").select("*", "version.*")
    linked = link_others(versioned, dim_product, dim_geography, dim_shipping)
    return materialize(fact_measures(linked, "customer_id", "valid_from").select(*FACT_COLUMNS, "customer_id", "valid_from"), "fact-versions")
