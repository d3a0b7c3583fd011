"""Current-state tables kept by upsert: one row per key, the latest version wins.

The table lives under a root folder as numbered Parquet versions (``v=1``, ``v=2``, ...)
plus a small log of committed versions. A merge reads the latest committed version,
combines it with the new rows, keeps the greatest row per key and writes the next
version; only then is the version appended to the log, so a reader or a rerun after a
failure always sees a complete version. Because "greatest per key" is commutative and
associative, merging feed rows in any order or grouping gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tablework.operators.relational import latest_per_key
from tablework.sources.partitioned import read_partitioned

_LOG_SCHEMA = StructType([StructField("version", LongType(), False),
                          StructField("path", StringType(), False)])


class CurrentTable:
    """A keyed table updated by merges; ``order`` columns decide which row is latest.

    NULL orders lowest; rows tied on ``order`` are decided by the remaining columns, so
    the result never depends on merge order.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], order: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)

    @property
    def _log_path(self) -> str:
        return f"{self.root}/_versions"

    def _latest(self) -> tuple[int, str] | None:
        log = read_partitioned(self.spark, self._log_path, _LOG_SCHEMA)
        row = log.orderBy(F.col("version").desc()).first()
        return None if row is None else (int(row["version"]), row["path"])

    def read(self) -> DataFrame | None:
        """The latest committed version, or None before the first merge."""
        latest = self._latest()
        return None if latest is None else self.spark.read.parquet(latest[1])

    def merge(self, updates: DataFrame) -> DataFrame:
        """Upsert ``updates``: new keys are inserted, and a row replaces the stored one only
        when it is greater by ``order``. Returns the new version."""
        latest = self._latest()
        version = 1 if latest is None else latest[0] + 1
        if latest is not None:
            current = self.spark.read.parquet(latest[1])
            combined = current.unionByName(updates.select(*current.columns))
        else:
            combined = updates
        merged = latest_per_key(combined, self.keys, self.order)
        path = f"{self.root}/v={version}"
        merged.write.mode("overwrite").parquet(path)
        (self.spark.createDataFrame([(version, path)], _LOG_SCHEMA)
         .write.mode("append").parquet(self._log_path))
        return self.spark.read.parquet(path)
