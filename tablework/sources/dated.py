"""Date-partitioned Parquet datasets (``<root>/<col>=yyyy-MM-dd/``).

Reads name the requested partitions, so Spark lists and scans only those folders; the
plan shows them as the only scanned paths.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablework.functions.dates import as_date


def _iso(d: str | _dt.date) -> str:
    return as_date(d).isoformat()


def date_list(start: str | _dt.date, end: str | _dt.date) -> list[str]:
    """Every ``yyyy-MM-dd`` day from ``start`` to ``end``, both included; reversed bounds
    give an empty list; a malformed bound raises."""
    a, b = as_date(start), as_date(end)
    return [(a + _dt.timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]


def _restore_partition_text(df: DataFrame, partition_col: str, order: Sequence[str] | None) -> DataFrame:
    # Partition values such as 2026-07-01 are discovered as dates; keep them as the text
    # they are in the folder names, and restore the caller's column order.
    if dict(df.dtypes).get(partition_col) == "date":
        df = df.withColumn(partition_col, F.date_format(F.col(partition_col), "yyyy-MM-dd"))
    if order:
        df = df.select(*order)
    return df


def _read_days(spark: SparkSession, root: str, days: Sequence[str], partition_col: str,
               schema: StructType | str | None = None) -> DataFrame:
    """The partitions of these days, as far as they exist; no other folder is listed."""
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    base = root.rstrip("/")
    try:
        return reader.parquet(f"{base}/{partition_col}={{{','.join(days)}}}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # None of the days exists: the dataset gives the columns, and no rows.
        return reader.parquet(base).where(F.lit(False))


def dataset_scan(spark: SparkSession, root: str, dates: Iterable[str | _dt.date] | None = None,
                 partition_col: str = "dt", schema: StructType | str | None = None,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Read a named dataset for a set of dates, keeping the partition column as text.

    With ``dates`` the dataset must be partitioned by ``partition_col``; only those
    partitions are listed and read, and dates without a partition add nothing. Without
    ``dates`` the whole dataset is read, which also suits datasets with no date
    partitions. ``columns`` fixes the output column order.
    """
    if dates is None:
        df = (spark.read if schema is None else spark.read.schema(schema)).parquet(root)
    else:
        df = _read_days(spark, root, sorted({_iso(d) for d in dates}), partition_col, schema)
    return _restore_partition_text(df, partition_col, columns)


def range_scan(spark: SparkSession, root: str, dates: Sequence[str | _dt.date],
               condition: str | Column | None = None, columns: Sequence[str] | None = None,
               date_name: str | None = "rptg_local_dt", partition_col: str = "dt",
               skip_missing: bool = False) -> DataFrame:
    """Read many date partitions, filter, project, and append the date as a column.

    Only the listed partitions are read. A requested date with no partition raises,
    unless ``skip_missing`` is set, when it adds no rows. The filter is applied before the
    projection, so it may use columns that are not returned. ``date_name`` names the
    appended ``DATE`` column (None to leave it out).
    """
    days = [_iso(d) for d in dates]
    if not days:
        raise ValueError("no dates requested")
    if skip_missing:
        df = _read_days(spark, root, days, partition_col)
    else:
        # Naming each partition folder makes a missing date fail the read.
        paths = [f"{root.rstrip('/')}/{partition_col}={d}" for d in days]
        df = spark.read.option("basePath", root).parquet(*paths)
    if condition is not None:
        df = df.where(F.expr(condition) if isinstance(condition, str) else condition)
    out = [F.col(c) for c in (columns or [c for c in df.columns if c != partition_col])]
    if date_name:
        out.append(F.to_date(F.col(partition_col).cast("string")).alias(date_name))
    return df.select(*out)
