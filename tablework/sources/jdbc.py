"""Database tables over JDBC: parallel reads split by stride or predicates, batched writes.

Connection address and credentials are always arguments. The database must be
reachable from every executor, since each read partition and each write task opens its
own connection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")

# Rows per insert batch when writing.
DEFAULT_BATCH_SIZE = 10_000


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
              column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              predicates: Sequence[str] | None = None, fetch_size: int | None = None) -> DataFrame:
    """Read a database table in parallel.

    * By stride: ``column`` (numeric, date or timestamp) with ``lower_bound``,
      ``upper_bound`` and ``num_partitions``. The bounds only divide the work: rows
      outside them go to the first or last partition, so every row is read once.
    * By predicates: one partition per SQL ``WHERE`` predicate. A row matching two
      predicates is read twice and a row matching none is not read.
    """
    props = dict(properties or {})
    if fetch_size:
        props["fetchsize"] = str(fetch_size)
    if predicates is not None:
        if column is not None:
            raise ValueError("give either a stride column or predicates, not both")
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    if column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a stride split needs lower_bound, upper_bound and num_partitions")
        return spark.read.jdbc(url, table, column=column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)


def jdbc_sink(df: DataFrame, url: str, table: str, mode: str = "error",
              properties: Mapping[str, str] | None = None, batch_size: int = DEFAULT_BATCH_SIZE,
              create_table_column_types: str | None = None, num_partitions: int | None = None,
              truncate: bool = False) -> None:
    """Write ``df`` into a database table in insert batches of ``batch_size`` rows.

    ``mode``: ``overwrite`` replaces the table (or empties it with ``truncate``),
    ``append`` adds rows, ``ignore`` leaves an existing table unchanged, ``error``
    raises when the table exists. ``num_partitions`` caps concurrent connections.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {SAVE_MODES}")
    writer = df.write.mode(mode).option("batchsize", str(batch_size))
    if create_table_column_types:
        writer = writer.option("createTableColumnTypes", create_table_column_types)
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    if truncate:
        writer = writer.option("truncate", "true")
    writer.jdbc(url, table, mode=mode, properties=dict(properties or {}))
