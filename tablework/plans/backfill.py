"""Repeatable backfills: a dated load repeated over day, week or month periods.

The period list is small (one row per day of the range) and built on the driver; it is
broadcast, being bounded by the length of the date range rather than by the data. The
source is scanned once, each row is tagged with the period containing its date, and
the result is written partitioned by ``period_start`` with dynamic partition overwrite,
so a rerun replaces exactly the periods it produces and leaves the others in place.
"""

from __future__ import annotations

import calendar
import datetime as _dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tablework.functions.dates import as_date
from tablework.plans.sql import StatementError
from tablework.session import new_scratch_dir
from tablework.sources.partitioned import read_partitioned, replace_partitions, stored_values

STEPS = ("day", "week", "month")


def add_month(d: _dt.date) -> _dt.date:
    """One calendar month later, clipped to the last day of the month."""
    y, m = (d.year + 1, 1) if d.month == 12 else (d.year, d.month + 1)
    return _dt.date(y, m, min(d.day, calendar.monthrange(y, m)[1]))


def next_start(d: _dt.date, step: str) -> _dt.date:
    """Start of the period after the one starting on ``d``."""
    if step == "day":
        return d + _dt.timedelta(days=1)
    if step == "week":
        return d + _dt.timedelta(days=7)
    if step == "month":
        return add_month(d)
    raise ValueError(f"unknown step {step!r}; expected one of {STEPS}")


def periods(start: str | _dt.date, end: str | _dt.date, step: str) -> list[tuple[_dt.date, _dt.date]]:
    """``[period_start, next_start)`` pairs for starts from ``start`` while on or before
    ``end``. Month steps are added cumulatively: each start is one calendar month after
    the previous start, clipped to the month's last day (Jan 31 -> Feb 29 -> Mar 29)."""
    a, b = as_date(start), as_date(end)
    out = []
    d = a
    while d <= b:
        nxt = next_start(d, step)
        out.append((d, nxt))
        d = nxt
    return out


def period_days(spark: SparkSession, spans: list[tuple[_dt.date, _dt.date]]) -> DataFrame:
    """Table ``(day, period_start)`` covering every day of every period."""
    rows = []
    for s, e in spans:
        rows.extend((s + _dt.timedelta(days=i), s) for i in range((e - s).days))
    schema = StructType([StructField("__day", DateType(), False),
                         StructField("period_start", DateType(), False)])
    return spark.createDataFrame(rows, schema)


def tag_periods(spark: SparkSession, source: DataFrame, day: Column,
                spans: list[tuple[_dt.date, _dt.date]]) -> DataFrame:
    """Rows of ``source`` whose ``day`` falls in a period, with ``period_start`` added.

    The day table is local to the driver, so Spark knows its size and broadcasts it unless
    the range is extremely long; tagging then happens inside the scan tasks.
    """
    days = period_days(spark, spans)
    return source.withColumn("__day", day).join(days, "__day", "inner").drop("__day")


def backfill(spark: SparkSession, source: DataFrame, day: Column, start: str | _dt.date,
             end: str | _dt.date, step: str, aggregate: Callable[[DataFrame], DataFrame],
             target: str) -> DataFrame:
    """Run ``aggregate`` for every period from ``start`` to ``end`` and write the result.

    ``aggregate`` receives the source rows tagged with ``period_start`` and must keep that
    column (typically by grouping on it). Returns the whole target table, columns in the
    aggregate's order. Running again,
    or for a sub-range, replaces exactly those periods' partitions; a period that has lost
    all its rows is empty afterwards.
    """
    spans = periods(start, end, step)
    if not spans:
        raise ValueError("the date range holds no period")
    result = aggregate(tag_periods(spark, source, day, spans))
    if "period_start" not in result.columns:
        raise ValueError("the aggregate must keep the period_start column")
    replace_partitions(result, target, "period_start", [s for s, _ in spans])
    return read_partitioned(spark, target, result.schema)


def dated_range_filter(text_col: str, spans: list[tuple[_dt.date, _dt.date]]) -> Column:
    """Predicate on a ``yyyy-MM-dd`` text column covering all periods, for scan pushdown."""
    lo = spans[0][0].isoformat()
    hi = spans[-1][1].isoformat()
    return (F.col(text_col) >= lo) & (F.col(text_col) < hi)


def load_tables(spark: SparkSession, statements: Sequence[tuple[str, str]], schemas: Mapping[str, str],
                start: str | _dt.date, end: str | _dt.date, step: str, root: str) -> dict[str, DataFrame]:
    """Run a list of statements for one period after the other; return all target tables.

    Each statement is ``(table, sql)``: a query whose rows are added to that table, with the
    period's start bound as ``:period_start``. ``schemas`` gives the columns of every table;
    tables lie in folders of ``root`` under their names, partitioned by ``period_start``.

    Statements see the tables under their names, as they stand: everything from earlier
    periods, and what this period has added so far. Rows of the same or later periods that an
    earlier run has left are hidden and replaced, so running a load again leaves the tables the
    same. A failing statement stops the run; the error names it and its period.
    """
    kinds = {name: StructType([StructField("period_start", DateType()), *StructType.fromDDL(ddl)]) for name, ddl in schemas.items()}
    paths = {name: f"{root.rstrip('/')}/{name}" for name in schemas}
    stored = {name: stored_values(spark, paths[name], kinds[name], "period_start") for name in schemas}

    def show(name: str, shown: Column) -> None:
        read_partitioned(spark, paths[name], kinds[name]).where(shown).createOrReplaceTempView(name)

    spans = periods(start, end, step)
    for name in schemas if spans else ():
        show(name, F.col("period_start") < F.lit(spans[0][0]))
    for period, _ in spans:
        added: set[str] = set()
        for name, sql in statements:
            try:
                new = spark.sql(sql, args={"period_start": period} if ":period_start" in sql else None)
                new = new.select(F.lit(period).alias("period_start"), *(F.col(f.name).cast(f.dataType) for f in kinds[name][1:]))
                if name in added:
                    # The partition is replaced whole, so its first rows are set aside and kept.
                    first = new_scratch_dir(spark, name)
                    spark.table(name).where(F.col("period_start") == F.lit(period)).write.parquet(first)
                    new = spark.read.schema(new.schema).parquet(first).union(new)
                replace_partitions(new, paths[name], "period_start", [period], stored[name])
                added.add(name)
                # This also stands for everything before the next period.
                show(name, F.col("period_start") <= F.lit(period))
            except Exception as exc:
                raise StatementError(name, exc, period) from exc
    return {name: read_partitioned(spark, paths[name], kinds[name]) for name in schemas}
