"""Type 2 change periods: maximal runs of one value per key, in time order.

A window partitioned by the key alone would send every line of a busy key to one task. Instead
the lines are range-partitioned on (key, time, tie-breaker), so a key that holds a large share of
the lines spans several partitions, and every window below runs either over the lines of one
(partition, key) group, which is bounded by the partition size, or over per-group summaries, of
which a key has at most one per partition. The range-partitioned lines are written to the shared
checkpoint folder so that the line pass and the summary pass see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import materialize

_PART = "__part"
_POS = "__pos"


def fill_gaps(df: DataFrame, key: str, ordering: Sequence[Column], value_col: str) -> DataFrame:
    """The rows with NULLs of ``value_col`` filled from the key's nearest earlier row that has a value, else from
    the nearest later one.

    The rows are range-partitioned on (``key``, ``ordering``), so a busy key spans several tasks; what lies beyond
    a partition's limits comes from one summary row for each partition and key. ``key`` is never NULL.
    """
    order = [F.col(key), *ordering]
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = materialize(ranged.withColumns({_PART: F.spark_partition_id(), _POS: F.monotonically_increasing_id()}), "gaps")
    value = F.col(value_col)
    filled_at = F.when(value.isNotNull(), F.col(_POS))
    groups = ranged.groupBy(_PART, key).agg(F.min_by(value, filled_at).alias("__first"), F.max_by(value, filled_at).alias("__last"))
    parts = Window.partitionBy(key).orderBy(_PART)
    beyond = groups.select(
        _PART, key, "__first",
        F.last("__last", ignorenulls=True).over(parts.rowsBetween(Window.unboundedPreceding, -1)).alias("__earlier"),
        F.first("__first", ignorenulls=True).over(parts.rowsBetween(1, Window.unboundedFollowing)).alias("__later"),
    )
    rows = Window.partitionBy(_PART, key).orderBy(_POS)
    # A row without any earlier value takes the group's first one: all values of the group are later than it. A window
    # over the following rows would read the rest of the group again for every row.
    known = F.coalesce(
        F.last(value, ignorenulls=True).over(rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        F.col("__earlier"),
        F.col("__first"),
        F.col("__later"),
    )
    return ranged.join(beyond, [_PART, key]).withColumn(value_col, known).select(df.columns)


def change_periods(
    df: DataFrame,
    key: str,
    time_col: str,
    tie_col: str,
    value_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """One row per period of unchanged ``value_col`` per ``key``.

    Lines are ordered by (``time_col``, ``tie_col``); NULL is a value of its own. Columns: ``key``,
    ``value_col``, ``valid_from`` (time of the period's first line), ``valid_to`` (start of the next
    period, NULL for the last), ``is_current`` and ``lines``.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(key), F.col(time_col), F.col(tie_col)]
    ranged = (
        df.select(key, time_col, tie_col, value_col)
        .repartitionByRange(n, *order)
        .withColumn(_PART, F.spark_partition_id())
    )
    ranged = materialize(ranged, "change-periods")
    value = F.col(value_col)
    in_group = Window.partitionBy(_PART, key).orderBy(time_col, tie_col)
    lines = ranged.withColumn("__rn", F.row_number().over(in_group)).withColumn("__prev", F.lag(value).over(in_group))

    groups = ranged.groupBy(_PART, key).agg(
        F.count(F.lit(1)).alias("__n"),
        F.max_by(value, F.struct(time_col, tie_col)).alias("__last"),
    )
    by_part = Window.partitionBy(key).orderBy(_PART)
    groups = groups.select(
        _PART,
        key,
        F.coalesce(F.sum("__n").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset"),
        F.lag("__last").over(by_part).alias("__prev_last"),
        F.lag(F.lit(True)).over(by_part).isNotNull().alias("__has_prev"),
        F.sum("__n").over(Window.partitionBy(key)).alias("__key_lines"),
    )
    joined = lines.join(groups, [_PART, key])
    prev = F.when(F.col("__rn") == 1, F.col("__prev_last")).otherwise(F.col("__prev"))
    has_prev = F.when(F.col("__rn") == 1, F.col("__has_prev")).otherwise(F.lit(True))
    starts = joined.filter(~has_prev | ~value.eqNullSafe(prev)).select(
        _PART, key, value_col, time_col, (F.col("__offset") + F.col("__rn")).alias("__pos"), "__key_lines"
    )

    in_starts = Window.partitionBy(_PART, key).orderBy("__pos")
    starts = starts.withColumn("__next_t", F.lead(time_col).over(in_starts)).withColumn(
        "__next_pos", F.lead("__pos").over(in_starts)
    )
    firsts = starts.groupBy(_PART, key).agg(F.min(F.struct("__pos", time_col)).alias("__first"))
    firsts = firsts.select(_PART, key, F.lead("__first").over(by_part).alias("__following"))
    linked = starts.join(firsts, [_PART, key])
    next_pos = F.coalesce(F.col("__next_pos"), F.col("__following.__pos"))
    next_t = F.coalesce(F.col("__next_t"), F.col(f"__following.{time_col}"))
    return linked.select(
        key,
        value_col,
        F.col(time_col).alias("valid_from"),
        next_t.alias("valid_to"),
        next_pos.isNull().alias("is_current"),
        (F.coalesce(next_pos, F.col("__key_lines") + 1) - F.col("__pos")).cast("bigint").alias("lines"),
    )
