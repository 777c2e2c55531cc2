"""Ids that tell rows apart, for tables whose own ids are missing or repeated."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import stored

#: A name that no table of documents has.
ROW = "__row_id__"


def _numbered(documents: DataFrame) -> DataFrame | None:
    """The rows sorted by ``doc_id``, null ids last, numbered and stored; None if the ids are unique."""
    unclear = documents.groupBy("doc_id").agg(F.count("*").alias("n")).where("doc_id is null or n > 1")
    if unclear.isEmpty():
        return None
    keys = [F.col("doc_id").asc_nulls_last(), F.col(ROW)]  # the place in the input deals rows of one id to many tasks
    placed = documents.withColumn(ROW, F.monotonically_increasing_id())
    dealt = placed.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return stored(dealt.withColumn(ROW, F.monotonically_increasing_id()), "row-ids")


def with_row_ids(documents: DataFrame) -> DataFrame:
    """Adds the column ``ROW``, different for every row and in the order of ``doc_id``."""
    rows = _numbered(documents)
    return documents.withColumn(ROW, F.col("doc_id")) if rows is None else rows


def by_rows(documents: DataFrame, operate: Callable[[DataFrame], DataFrame], *columns: str) -> DataFrame:
    """``operate(documents)`` for any ids; ``columns`` of its result hold ids of documents."""
    rows = _numbered(documents)
    if rows is None:
        return operate(documents)
    found = operate(rows.withColumn("doc_id", F.col(ROW)))
    names = found.columns
    for column in columns:
        own = rows.select(F.col(ROW).alias(column), F.col("doc_id").alias("own_id"))
        found = found.join(own, column).drop(column).withColumnRenamed("own_id", column)
    return found.select(names)
