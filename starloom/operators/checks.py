"""Generic data-quality operators: repeated keys, per-key variant counts, rule counts.

Each returns a DataFrame of findings, so a caller can inspect it, store it or fail on it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def repeated_keys(df: DataFrame, keys: Sequence[str], limit: int | None = None) -> DataFrame:
    """Key values held by more than one row, with their row count as ``versions``.

    Grouping treats NULL as equal to NULL, so a key with NULL parts is one group. With ``limit``,
    only the most repeated keys are listed (a distributed top-k).
    """
    found = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("versions")).filter(F.col("versions") > 1)
    if limit is not None:
        found = found.orderBy(F.col("versions").desc(), *[F.col(k).asc_nulls_last() for k in keys]).limit(limit)
    return found


def joined_key_text(keys: Sequence[str]) -> Column:
    """The key's values joined with '|', NULL written as empty."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def variants_per_key(df: DataFrame, keys: Sequence[str], attribute: str, more_than: int = 1) -> DataFrame:
    """Keys whose non-NULL ``attribute`` takes more than ``more_than`` distinct values."""
    counted = df.groupBy(*keys).agg(F.count_distinct(attribute).alias("values"))
    return counted.filter(F.col("values") > more_than)


def rule_counts(df: DataFrame, rules: Mapping[str, Column], name_col: str = "rule",
                count_col: str = "violations") -> DataFrame:
    """One row per rule with the number of rows where its condition holds, from a single scan."""
    names = list(rules)
    wide = df.agg(*[F.count_if(cond).alias(f"__r{i}") for i, cond in enumerate(rules.values())])
    stacked = wide.unpivot([], [f"__r{i}" for i in range(len(names))], "__rule", count_col)
    label = F.element_at(F.array(*[F.lit(n) for n in names]), F.substring("__rule", 4, 10).cast("int") + 1)
    return stacked.select(label.alias(name_col), F.col(count_col).cast("bigint").alias(count_col))


class DataQualityError(RuntimeError):
    """A warehouse check found rows that must not be published."""
