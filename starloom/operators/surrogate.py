"""Dense surrogate keys 1..n in the order of a natural key, without a single-partition sort.

A global ``row_number()`` moves every row into one task. Instead the rows are range-partitioned on
the ordering, sorted within each partition and tagged with their partition and position; the tagged
rows are written to the shared checkpoint folder so that both uses below see the same partitions. The partition sizes form
a table of one row per partition, whose running sum gives each partition's offset. That table is
bounded by the partition count, so it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import materialize

_PART = "__part"
_POS = "__pos"
_SIZE = "__size"
_OFFSET = "__offset"


def assign_surrogate_keys(df: DataFrame, ordering: Sequence[Column], key_name: str, start: int = 1) -> DataFrame:
    """Add ``key_name`` numbering the rows ``start, start + 1, ...`` in ``ordering``.

    ``ordering`` should be total (a unique natural key) for the numbering to be repeatable. The
    key becomes the first column. The number of partitions is left to adaptive execution, so a small
    dimension is numbered in one task and a large one in many.
    """
    tagged = (
        df.repartitionByRange(*ordering)
        .sortWithinPartitions(*ordering)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33))
    )
    tagged = materialize(tagged, "surrogate-keys")
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_SIZE))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum(_SIZE).over(before), F.lit(0)).alias(_OFFSET))
    keyed = tagged.join(F.broadcast(offsets), _PART).withColumn(
        key_name, (F.col(_OFFSET) + F.col(_POS) + F.lit(start)).cast("long")
    )
    return keyed.select(key_name, *[c for c in df.columns if c != key_name])
