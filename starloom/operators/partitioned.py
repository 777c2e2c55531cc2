"""Stored tables that change by whole partitions, several of them in one run.

Every table is partitioned by a whole number, ``part``. A run first writes the new rows of each partition
that it changes to a folder of its own, then records them as prepared, and only then puts them in
place by Spark's dynamic partition overwrite. A run that stops before its record has changed nothing; one
that stops later is put in place again from what it prepared, so no partition stays half replaced.
One writer at a time is assumed. Prepared rows are left for the store's retention policy.

Other tables only grow. A run writes the rows that it adds once, to a partition of their own, and readers see them
as soon as they are recorded. These tables have no ``part``: writing by partitions would sort all rows first.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PART = "part"
# The partition of a growing table that holds the rows of one run.
ADDED = "added"

_PREPARED = "run bigint, table string, path string, parts array<bigint>, columns string"


class StoredTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._new: list[tuple] = []

    def _records(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _entry(self, name: str) -> tuple | None:
        """The newest record of a table, one prepared in this run included."""
        mine = [e for e in self._new if e[1] == name]
        return mine[0] if mine else self._records("prepared", _PREPARED).where(F.col("table") == name).orderBy(F.desc("run")).first()

    def _read(self, path: str, columns: str) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(json.loads(columns))).parquet(path)

    def next_run(self) -> int:
        """The number of the run that is being prepared."""
        return (self._records("prepared", _PREPARED).agg(F.max("run")).first()[0] or 0) + 1

    def has(self, name: str) -> bool:
        return self._entry(name) is not None

    def table(self, name: str) -> DataFrame:
        """The table as published, with its ``part`` unless it only grows."""
        if self._entry(name)[3] is None:
            return self._grown(name, [])
        return self._read(f"{self.root}/tables/{name}", self._entry(name)[4])

    def upcoming(self, name: str) -> DataFrame:
        """The table as it will be once this run is published."""
        _, _, path, parts, columns = next(e for e in self._new if e[1] == name)
        if parts is None:
            return self._grown(name, [path])
        changed = self._read(path, columns)
        if not self._records("prepared", _PREPARED).where(F.col("table") == name).limit(1).count():
            return changed
        return self.table(name).where(~F.col(PART).isin(parts)).unionByName(changed)

    def prepare(self, name: str, rows: DataFrame, parts: list[int]) -> DataFrame:
        """Write ``rows`` as the whole new content of the partitions ``parts`` of a table, and read them back."""
        path = f"{self.root}/changes/{uuid.uuid4().hex}/{name}"
        rows.write.partitionBy(PART).parquet(path)
        self._new.append((self.next_run(), name, path, parts, rows.schema.json()))
        return self._read(path, self._new[-1][4])

    def add(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to be added to a table that only grows, and read them back."""
        path = f"{self.root}/growing/{name}/{ADDED}={uuid.uuid4().hex}"
        rows.write.parquet(path)
        self._new.append((self.next_run(), name, path, None, rows.schema.json()))
        return self._read(path, self._new[-1][4])

    def _grown(self, name: str, more: list[str]) -> DataFrame:
        """The recorded rows of a table that only grows, and those under the paths ``more``."""
        recorded = self._records("prepared", _PREPARED).where(F.col("table") == name).select("path").collect()
        runs = [path.rsplit("=", 1)[1] for path in [*(r[0] for r in recorded), *more]]
        schema = StructType.fromJson(json.loads(self._entry(name)[4])).add(ADDED, "string")
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/growing/{name}")
        return rows.where(F.col(ADDED).isin(runs)).drop(ADDED)

    def discard(self) -> None:
        """Forget what was prepared and not published."""
        self._new = []

    def publish(self) -> None:
        """Record all that was prepared and put it in place."""
        self.spark.createDataFrame(self._new, _PREPARED).coalesce(1).write.mode("append").parquet(f"{self.root}/prepared")
        self._new = []
        self.finish()

    def finish(self) -> None:
        """Put recorded changes in place that a stopped run left."""
        done = self._records("published", "run bigint")
        open_entries = self._records("prepared", _PREPARED).join(done, "run", "left_anti").orderBy("run").collect()
        for run in sorted({e["run"] for e in open_entries}):
            mine = [e for e in open_entries if e["run"] == run and e["parts"] is not None]
            with ThreadPoolExecutor(len(mine) or 1) as pool:
                list(pool.map(lambda e: self._replace(e["table"], e["path"], e["parts"], e["columns"]), mine))
            self.spark.createDataFrame([(run,)], "run bigint").coalesce(1).write.mode("append").parquet(f"{self.root}/published")

    def _replace(self, name: str, path: str, parts: list[int], columns: str) -> None:
        target = f"{self.root}/tables/{name}"
        rows = self._read(path, columns)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(target)
        # The overwrite only sees partitions with rows; those left without any are emptied here.
        filled = {r[0] for r in rows.select(PART).distinct().collect()}
        for part in set(parts) - filled:
            rows.drop(PART).limit(0).write.mode("overwrite").parquet(f"{target}/{PART}={part}")
