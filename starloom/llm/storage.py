"""Intermediate tables of corpus jobs in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.session import materialize

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Writes ``rows`` and reads them back; the shuffle files behind them are freed at once.

    What follows reads the shared table, so a lost executor neither misses those files nor repeats the work.
    """
    conf = rows.sparkSession.conf
    before = conf.get(CLEANUP)
    conf.set(CLEANUP, "true")
    try:
        return materialize(rows, purpose)
    finally:
        conf.set(CLEANUP, before)
