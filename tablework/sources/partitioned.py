"""Parquet tables partitioned by one column, whose partitions a rerun replaces."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``, with the columns and types of ``schema``.

    The schema is given, not inferred, so a table without any rows can be read. A table
    that doesn't exist yet is empty; any other error is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stored_values(spark: SparkSession, path: str, schema: StructType, column: str) -> set[Any]:
    """Partition values of the table at ``path``, taken from its folder names."""
    return {r[0] for r in read_partitioned(spark, path, schema).select(column).distinct().collect()}


def replace_partitions(df: DataFrame, path: str, column: str, covered: Sequence[Any] = (),
                       stored: Collection[Any] | None = None) -> None:
    """Write ``df`` partitioned by ``column``, replacing the partitions that it has rows for.

    ``covered`` lists the values (dates or plain names) that this run speaks for: those
    stored earlier, but without rows now, become empty. ``stored`` names the values that the
    table has, if the caller knows them. The input is computed once: which values it has is
    counted while it is written. The rebalance hint gathers each value's
    rows into few files and lets adaptive execution split a very large value over several
    tasks.
    """
    spark = df.sparkSession
    if covered and stored is None:
        stored = stored_values(spark, path, df.schema, column)
    stale = set(covered).intersection(stored or ())
    rows, seen = df, Observation()
    if stale:
        rows = df.observe(seen, *(F.count_if(F.col(column) == F.lit(v)).alias(f"v{i}") for i, v in enumerate(sorted(stale))))
    (rows.hint("rebalance", column).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path))
    if not stale:
        return
    empty = spark.createDataFrame([], StructType([f for f in df.schema if f.name != column]))
    for i, value in enumerate(sorted(stale)):
        if not seen.get[f"v{i}"]:
            empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={value}")
