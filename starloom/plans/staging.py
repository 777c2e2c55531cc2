"""Staging of the order-line export: parse times, drop unused columns, keep the last line per id.

The staged lines are the input of every warehouse table. "Last" is file order: the greatest
(source file, source line), file names compared by code point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.numeric import rounded_ratio
from starloom.functions.sqltext import ratio_sql
from starloom.functions.timeparse import lenient_timestamp
from starloom.operators.dedup import keep_last_by_position
from starloom.operators.frames import combine_single_rows
from starloom.sources.tables import DROPPED_COLUMNS, STAGED_COLUMNS, TIME_COLUMNS

EXPORT_POSITION = ("source_file", "source_line")


def parse_times(df: DataFrame) -> DataFrame:
    """Parse the two time columns leniently; bad text becomes NULL and the row stays."""
    return df.withColumns({c: lenient_timestamp(c) for c in TIME_COLUMNS if c in df.columns})


def drop_unused_columns(df: DataFrame) -> DataFrame:
    """Drop the product description and image if present; absence is not an error."""
    return df.drop(*[c for c in DROPPED_COLUMNS if c in df.columns])


def stage_lines(lines: DataFrame, position: Sequence[str] = EXPORT_POSITION, keys: Sequence[str] = ("order_item_id",)) -> DataFrame:
    """One row per ``order_item_id``: the line with the greatest ``position``, times parsed.

    Columns are the 51 staged columns in source order. Deduplicating before parsing means each
    surviving line is parsed once.
    """
    latest = keep_last_by_position(lines, keys, position)
    return parse_times(drop_unused_columns(latest)).select(*STAGED_COLUMNS)


def near_lines(lines: DataFrame) -> DataFrame:
    """Lines with their ``slice``, those of a slice in one partition.

    Lines with neighbouring ids are alike and compress well, so they travel together.
    """
    return lines.withColumn("slice", F.floor(F.col("order_item_id") / 10_000)).repartition("slice")


def export_versions(lines: DataFrame) -> DataFrame:
    """All lines of the export as staged columns, with their file position as ``file_name`` and ``line_no``.

    For tables that keep the last line of each id themselves.
    """
    return parse_times(drop_unused_columns(lines)).select(*STAGED_COLUMNS, F.col("source_file").alias("file_name"), F.col("source_line").alias("line_no"))


def timestamp_null_census(lines: DataFrame) -> DataFrame:
    """Times missing after lenient parsing, over every line before deduplication."""
    parsed = parse_times(lines.select(*TIME_COLUMNS))
    return parsed.agg(
        F.count_if(F.col("order_date_dateorders").isNull()).alias("order_date_nulls"),
        F.count_if(F.col("shipping_date_dateorders").isNull()).alias("shipping_date_nulls"),
    )


def dedup_audit(lines: DataFrame, key: str = "order_item_id") -> DataFrame:
    """Rows before and after keep-last deduplication and how many it removes.

    The distinct count is a two-level aggregation (per key, then global), so it scales with the
    number of keys, not their skew. A NULL key counts as one group.
    """
    per_key = lines.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    totals = per_key.agg(
        F.sum("n").cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).cast("bigint").alias("rows_after"),
    )
    return totals.select(
        F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
        "rows_after",
        (F.coalesce("rows_before", F.lit(0)) - F.col("rows_after")).cast("bigint").alias("rows_removed"),
    )


def staging_report(lines: DataFrame, staged: DataFrame) -> DataFrame:
    """Rows read and staged, and the NULL order and shipping times after parsing."""
    read = lines.agg(F.count(F.lit(1)).alias("rows_read"))
    stats = staged.agg(
        F.count(F.lit(1)).alias("rows_staged"),
        F.count_if(F.col("order_date_dateorders").isNull()).alias("order_date_nulls"),
        F.count_if(F.col("shipping_date_dateorders").isNull()).alias("shipping_date_nulls"),
    )
    return combine_single_rows(read, stats)


def staging_null_profile(staged: DataFrame) -> DataFrame:
    """Missing values per staged column, with the share of staged rows they make up."""
    counts = staged.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in STAGED_COLUMNS],
    )
    long = counts.unpivot("__rows", list(STAGED_COLUMNS), "column_name", "null_count")
    return long.select(
        "column_name",
        F.col("null_count").cast("bigint").alias("null_count"),
        F.col("__rows").cast("bigint").alias("rows"),
        rounded_ratio(F.col("null_count"), F.col("__rows"), 2, 0, times=100).cast("decimal(5,2)").alias("null_pct"),
    )


# Reference SQL: the same staging rules stated in plain SQL over the ``order_lines`` table.

ORDER_TIME_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}') "
    "THEN try_strptime({c}, '%m/%d/%Y %H:%M') END"
)


def _staged_select_list() -> str:
    cols = []
    for c in STAGED_COLUMNS:
        cols.append(f"{ORDER_TIME_SQL.format(c=c)} AS {c}" if c in TIME_COLUMNS else c)
    return ", ".join(cols)


STAGED_LINES_SQL = f"""
SELECT {_staged_select_list()}
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY source_file DESC, source_line DESC) AS __rn
  FROM order_lines
) WHERE __rn = 1
"""

STAGE_ORDER_LINES_SQL = f"WITH staged AS ({STAGED_LINES_SQL}) SELECT * FROM staged"

TIMESTAMP_NULL_CENSUS_SQL = f"""
SELECT count_if(({ORDER_TIME_SQL.format(c='order_date_dateorders')}) IS NULL) AS order_date_nulls,
       count_if(({ORDER_TIME_SQL.format(c='shipping_date_dateorders')}) IS NULL) AS shipping_date_nulls
FROM order_lines
"""

DEDUP_AUDIT_SQL = """
SELECT count(*) AS rows_before,
       count(DISTINCT order_item_id) AS rows_after,
       count(*) - count(DISTINCT order_item_id) AS rows_removed
FROM order_lines
"""

STAGING_NULL_PROFILE_SQL = f"WITH staged AS ({STAGED_LINES_SQL}) " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count_if({c} IS NULL) AS null_count, count(*) AS "rows",
       CAST({ratio_sql(f"count_if({c} IS NULL)", "count(*)", 2, 100)} AS DECIMAL(5,2)) AS null_pct
FROM staged"""
    for c in STAGED_COLUMNS
)


def publish_staging(lines: DataFrame, staging_path: str, position: Sequence[str] = EXPORT_POSITION) -> DataFrame:
    """Stage ``lines``, overwrite the staging table at ``staging_path`` in full, and return the load
    report: rows read, duplicates removed, rows staged and missing order and shipping times."""
    stage_lines(near_lines(lines), position, ["slice", "order_item_id"]).write.mode("overwrite").parquet(staging_path)
    report = staging_report(lines, lines.sparkSession.read.parquet(staging_path))
    return report.withColumn("duplicates_removed", F.col("rows_read") - F.col("rows_staged"))


def stage_export_files(spark: SparkSession, csv_path: str, staging_path: str, multi_line: bool = True) -> DataFrame:
    """Read the export's CSV files, stage them, and overwrite the staging table in full.

    Large files without quoted line breaks are split across tasks if ``multi_line`` is off.
    """
    from starloom.sources.csv_export import CSV_POSITION, read_export_csv

    return publish_staging(read_export_csv(spark, csv_path, multi_line=multi_line), staging_path, CSV_POSITION)
