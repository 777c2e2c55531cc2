"""Pick one row per key, or the rows that tie for first, by an explicit ordering.

They use a ranking window. Spark plans ``rank <= 1`` filters as a partial group limit before
the shuffle, so each map task forwards at most its own best rows per key and a key that holds a
large share of the input does not flood one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"

# At most a million words of 64 bits.
REPEATED_BITS = 2**26


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def keep_first(df: DataFrame, keys: Sequence[str], ordering: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first under ``ordering``. NULL keys form one group.

    ``ordering`` must be total within a key for the choice to be repeatable.
    """
    window = Window.partitionBy(*_cols(keys)).orderBy(*ordering)
    return df.withColumn(_RANK, F.row_number().over(window)).filter(F.col(_RANK) == 1).drop(_RANK)


def part_repeated(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` surely comes once, and all others, so that only the others need a shuffle.

    Repeated keys are marked in a table of bits by their hash. Its size is bounded whatever the number of keys, so it
    is broadcast. A key that shares its bit with a repeated one counts among the others.
    """
    spot = F.pmod(F.xxhash64(key), F.lit(REPEATED_BITS))
    word, bit = F.shiftright(spot, 6), (spot % 64).cast("int")
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")
    marks = repeated.groupBy(word.alias("__word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("__bits"))
    marked = df.withColumn("__word", word).join(F.broadcast(marks), "__word", "left")
    is_marked = F.coalesce(F.getbit("__bits", bit), F.lit(0)) == 1
    return marked.where(~is_marked).select(*df.columns), marked.where(is_marked).select(*df.columns)


def keep_last_by_position(df: DataFrame, keys: Sequence[str], position: Sequence[str]) -> DataFrame:
    """One row per key: the one with the greatest position, e.g. (file, line) in file order."""
    return keep_first(df, keys, [F.col(c).desc_nulls_last() for c in position])


def latest_by_time(time_col: str, tie_breakers: Sequence[str] = ()) -> list[Column]:
    """Ordering for "latest first" where a NULL time counts as later than any time."""
    return [F.col(time_col).desc_nulls_first()] + [F.col(c).desc_nulls_last() for c in tie_breakers]


def first_ties(df: DataFrame, keys: Sequence[str], ordering: Sequence[Column]) -> DataFrame:
    """All rows of each key that tie for first place under ``ordering``."""
    window = Window.partitionBy(*_cols(keys)).orderBy(*ordering)
    return df.withColumn(_RANK, F.rank().over(window)).filter(F.col(_RANK) == 1).drop(_RANK)
