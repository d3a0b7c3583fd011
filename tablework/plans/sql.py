"""Spark SQL jobs: SQL over a frame, named views, bound parameters, loads and reports.

Statements are given as lists, never parsed out of script text. Values are bound as
named parameters (``:name``) and table names through ``IDENTIFIER(:name)``, so nothing
from the caller is pasted into SQL text.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Mapping, Sequence
from typing import Any
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tablework.operators.relational import normalize_column_case

# Time zone whose calendar date is the default "today" of parameterised SQL.
DEFAULT_AS_OF_ZONE = "America/Los_Angeles"


class StatementError(RuntimeError):
    """A statement of a load or report failed; ``label`` names it, and ``period`` the start
    of the period that it ran for, if any."""

    def __init__(self, label: str, cause: Exception, period: _dt.date | None = None):
        when = f" for the period from {period}" if period else ""
        super().__init__(f"statement {label!r} failed{when}: {cause}")
        self.label = label
        self.cause = cause
        self.period = period


def sql_on_frame(spark: SparkSession, df: DataFrame, query: str, view: str = "df") -> DataFrame:
    """Run SQL text over ``df`` exposed as the temporary view ``view`` (default ``df``).

    The text is used whole; semicolons inside literals are kept. The result is analysed
    at once, so later replacement of the view does not change it.
    """
    df.createOrReplaceTempView(view)
    return spark.sql(query)


def sql_views(spark: SparkSession, views: Mapping[str, DataFrame], query: str,
              args: Mapping[str, Any] | None = None) -> DataFrame:
    """Register each frame under its name as a temporary view and run one query across them."""
    for name, frame in views.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(args) if args else None)


def today_in_zone(zone: str = DEFAULT_AS_OF_ZONE) -> _dt.date:
    """The current calendar date in ``zone``."""
    return _dt.datetime.now(ZoneInfo(zone)).date()


def sql_params(spark: SparkSession, query: str, args: Mapping[str, Any] | None = None,
               zone: str = DEFAULT_AS_OF_ZONE) -> DataFrame:
    """Run SQL with named parameters bound as values.

    When ``as_of`` is not supplied it defaults to today's date in ``zone`` (US Pacific
    by default), rendered ``yyyy-MM-dd``.
    """
    bound = dict(args or {})
    bound.setdefault("as_of", today_in_zone(zone).isoformat())
    if isinstance(bound["as_of"], _dt.date):
        bound["as_of"] = bound["as_of"].isoformat()
    return spark.sql(query, args=bound)


def run_load(spark: SparkSession, statements: Sequence[tuple[str, str]],
             args: Mapping[str, Any] | None = None) -> None:
    """Run table-building statements in order; stop at the first failure.

    Each statement is ``(label, sql)``. Earlier effects stay in place when a later one
    fails, and the raised ``StatementError`` names the failed label.
    """
    for label, sql in statements:
        try:
            used = {k: v for k, v in (args or {}).items() if f":{k}" in sql}
            # Commands run at once; a query runs for its effects only and brings no rows back.
            spark.sql(sql, args=used or None).write.format("noop").mode("overwrite").save()
        except Exception as exc:
            raise StatementError(label, exc) from exc


MANIFEST_SCHEMA = StructType([
    StructField("position", IntegerType(), False),
    StructField("label", StringType(), False),
    StructField("comment", StringType(), True),
    StructField("row_count", LongType(), False),
    StructField("path", StringType(), False),
])


def report_sink(spark: SparkSession, results: Sequence[tuple[str, DataFrame, str | None]],
                report_path: str, upper_headers: bool = True) -> DataFrame:
    """Store labelled results, each in its own folder, then write the manifest last.

    Each result is written in parallel to ``<report_path>/<run>/<label>`` with upper-cased
    headers; every run has a folder of its own. The manifest ``(position, label, comment,
    row_count, path)`` is replaced only after every result is stored. It alone says what
    the report holds, so readers see the old report or the new one, never a mixture.
    """
    labels = [label for label, _, _ in results]
    if len(set(labels)) != len(labels):
        raise ValueError(f"duplicate report labels: {labels}")
    rows, run = [], f"run-{uuid.uuid4().hex[:12]}"
    for position, (label, df, comment) in enumerate(results, start=1):
        out = normalize_column_case(df, upper=True) if upper_headers else df
        path = f"{report_path.rstrip('/')}/{run}/{label}"
        try:
            out.write.mode("overwrite").parquet(path)
        except Exception as exc:
            raise StatementError(label, exc) from exc
        rows.append((position, label, comment, spark.read.parquet(path).count(), path))
    manifest_path = f"{report_path.rstrip('/')}/_manifest"
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        manifest_path)
    return spark.read.parquet(manifest_path)


def run_report(spark: SparkSession, statements: Sequence[tuple[str, str, str | None]],
               report_path: str, args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run labelled, parameterised queries in order and store them as one report.

    Each statement is ``(label, sql, comment)``. Returns the manifest with columns
    ``position, label, comment, row_count``. Duplicate labels raise before anything runs;
    a failing statement stops the run and names its label.
    """
    labels = [s[0] for s in statements]
    if len(set(labels)) != len(labels):
        raise ValueError(f"duplicate report labels: {labels}")
    results = []
    for label, sql, comment in statements:
        try:
            used = {k: v for k, v in (args or {}).items() if f":{k}" in sql}
            results.append((label, spark.sql(sql, args=used or None), comment))
        except Exception as exc:
            raise StatementError(label, exc) from exc
    manifest = report_sink(spark, results, report_path)
    return manifest.select("position", "label", "comment", "row_count").orderBy("position")

