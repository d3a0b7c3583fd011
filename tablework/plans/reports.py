"""Scheduled SQL jobs over the store tables: reports, loads, bound parameters, views and
historical backfills.

Statements are Spark SQL over temporary views of the tables; values are bound as named
parameters and never pasted into the text.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablework.plans import backfill as bf
from tablework.plans.sql import StatementError, run_load, run_report, sql_params, sql_views
from tablework.session import new_scratch_dir, read_table
from tablework.sources.partitioned import read_partitioned, replace_partitions


def register_tables(spark: SparkSession, tables_dir: str, names: Sequence[str]) -> None:
    """Expose tables of ``tables_dir`` as temporary views under their own names."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)


# The labelled statements of the weekly store report: (label, SQL, comment).
STORE_REPORT_STATEMENTS = [
    ("daily_installs",
     "SELECT dt, count(*) AS installs FROM store_events "
     "WHERE event_type = 'install' AND dt BETWEEN :start AND :end GROUP BY dt",
     "Installs per delivery day"),
    ("country_purchases",
     "SELECT s.country_code, count(*) AS purchases FROM store_events e "
     "JOIN storefronts s ON e.storefront_id = s.storefront_id "
     "WHERE e.event_type = 'purchase' AND e.dt BETWEEN :start AND :end GROUP BY s.country_code",
     "Purchases per country"),
]


def sql_report_run(spark: SparkSession, tables_dir: str, start: str = "2026-08-01",
                   end: str = "2026-08-07", report_path: str | None = None) -> DataFrame:
    """Run the labelled store report for a date range and return its manifest."""
    register_tables(spark, tables_dir, ["store_events", "storefronts"])
    path = report_path or new_scratch_dir(spark, "store_report")
    return run_report(spark, STORE_REPORT_STATEMENTS, path, args={"start": start, "end": end})


SQL_REPORT_RUN_SQL = """
SELECT 1::INTEGER AS position, 'daily_installs' AS label, 'Installs per delivery day' AS comment,
       (SELECT count(DISTINCT dt) FROM store_events WHERE event_type = 'install'
          AND dt BETWEEN '2026-08-01' AND '2026-08-07') AS row_count
UNION ALL
SELECT 2, 'country_purchases', 'Purchases per country',
       (SELECT count(DISTINCT s.country_code) FROM store_events e JOIN storefronts s USING (storefront_id)
        WHERE e.event_type = 'purchase' AND e.dt BETWEEN '2026-08-01' AND '2026-08-07')
"""


def _load_statements() -> list[tuple[str, str]]:
    return [
        ("create",
         "CREATE TABLE IDENTIFIER(:table) USING parquet AS "
         "SELECT dt, app_id, count(*) AS n FROM store_events "
         "WHERE event_type = 'install' GROUP BY dt, app_id"),
        ("totals",
         "INSERT INTO IDENTIFIER(:table) "
         "SELECT dt, CAST(-1 AS BIGINT) AS app_id, count(*) AS n FROM store_events "
         "WHERE event_type = 'install' GROUP BY dt"),
    ]


def _scratch_database(spark: SparkSession, label: str) -> str:
    """A fresh database whose tables live under the shared scratch folder."""
    name = f"{label}_{uuid.uuid4().hex[:10]}"
    location = new_scratch_dir(spark, name).replace("'", "")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def sql_load_run(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Build table ``app_day`` with two statements in order (per-app install rows, then a
    per-day total under app -1), stopping at the first failure; return the table."""
    register_tables(spark, tables_dir, ["store_events"])
    db = database or _scratch_database(spark, "sql_load")
    table = f"{db}.app_day"
    run_load(spark, _load_statements(), args={"table": table})
    return spark.table(table)


SQL_LOAD_RUN_SQL = """
SELECT dt, app_id, count(*) AS n FROM store_events WHERE event_type = 'install' GROUP BY dt, app_id
UNION ALL
SELECT dt, -1, count(*) FROM store_events WHERE event_type = 'install' GROUP BY dt
"""

DAY_SUMMARY_STATEMENT = (
    "SELECT event_type, count(*) AS events FROM store_events WHERE dt = :as_of GROUP BY event_type")


def sql_params_day_summary(spark: SparkSession, tables_dir: str,
                           as_of: str | _dt.date | None = "2026-08-15") -> DataFrame:
    """Event counts per type for one delivery day, the day bound as a parameter
    (today in US Pacific time when None)."""
    register_tables(spark, tables_dir, ["store_events"])
    return sql_params(spark, DAY_SUMMARY_STATEMENT, None if as_of is None else {"as_of": as_of})


SQL_PARAMS_DAY_SUMMARY_SQL = """
SELECT event_type, count(*) AS events FROM store_events WHERE dt = '2026-08-15' GROUP BY event_type
"""

IDLE_ACCOUNTS_STATEMENT = """
SELECT u.bundle_code, count(DISTINCT u.account_id) AS accounts
FROM usage u LEFT ANTI JOIN (SELECT DISTINCT account_id FROM ev) e ON u.account_id = e.account_id
GROUP BY u.bundle_code
"""


def sql_views_idle_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bundle, accounts with device usage but no store event at all, by one SQL
    query across two named views."""
    views = {"usage": read_table(spark, tables_dir, "bundle_usage"),
             "ev": read_table(spark, tables_dir, "store_events")}
    return sql_views(spark, views, IDLE_ACCOUNTS_STATEMENT)


SQL_VIEWS_IDLE_ACCOUNTS_SQL = """
SELECT bundle_code, count(DISTINCT account_id) AS accounts FROM bundle_usage u
WHERE NOT EXISTS (SELECT 1 FROM store_events e WHERE e.account_id = u.account_id)
GROUP BY bundle_code
"""


# ---------------------------------------------------------------------------
# Backfills over the store tables.

def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "store_events")


def backfill_daily_app_counts(spark: SparkSession, tables_dir: str, start: str = "2026-06-01",
                              end: str = "2026-08-31", target: str | None = None) -> DataFrame:
    """Delivered events per app for each day of the range, partitioned by day."""
    spans = bf.periods(start, end, "day")
    src = _events(spark, tables_dir).where(bf.dated_range_filter("dt", spans)).select("dt", "app_id")
    target = target or new_scratch_dir(spark, "backfill_daily_app_counts")

    def per_period(rows: DataFrame) -> DataFrame:
        return rows.groupBy("period_start", "app_id").agg(F.count(F.lit(1)).alias("events"))

    out = bf.backfill(spark, src, F.to_date("dt"), start, end, "day", per_period, target)
    return out.select("period_start", "app_id", "events")


BACKFILL_DAILY_APP_COUNTS_SQL = """
SELECT CAST(dt AS DATE) AS period_start, app_id, count(*) AS events FROM store_events
WHERE CAST(dt AS DATE) BETWEEN DATE '2026-06-01' AND DATE '2026-08-31' GROUP BY 1, 2
"""


def backfill_weekly_storefront(spark: SparkSession, tables_dir: str, start: str = "2026-06-03",
                               end: str = "2026-08-31", target: str | None = None) -> DataFrame:
    """Events per storefront for each 7-day period from ``start``, partitioned by period."""
    spans = bf.periods(start, end, "week")
    src = _events(spark, tables_dir).where(bf.dated_range_filter("dt", spans)).select(
        "dt", "storefront_id")
    target = target or new_scratch_dir(spark, "backfill_weekly_storefront")

    def per_period(rows: DataFrame) -> DataFrame:
        return rows.groupBy("period_start", "storefront_id").agg(F.count(F.lit(1)).alias("events"))

    out = bf.backfill(spark, src, F.to_date("dt"), start, end, "week", per_period, target)
    return out.select("period_start", "storefront_id", "events")


BACKFILL_WEEKLY_STOREFRONT_SQL = """
SELECT DATE '2026-06-03' + (7 * ((CAST(dt AS DATE) - DATE '2026-06-03') // 7))::INTEGER AS period_start,
       storefront_id, count(*) AS events
FROM store_events
WHERE CAST(dt AS DATE) >= DATE '2026-06-03' AND CAST(dt AS DATE) < DATE '2026-09-02'
GROUP BY 1, 2
"""


def backfill_monthly_usage(spark: SparkSession, tables_dir: str, start: str = "2026-05-31",
                           end: str = "2026-08-31", target: str | None = None) -> DataFrame:
    """Device totals and usage rows per bundle for cumulative monthly periods."""
    src = read_table(spark, tables_dir, "bundle_usage").select("usage_date", "bundle_code",
                                                                "device_count")
    target = target or new_scratch_dir(spark, "backfill_monthly_usage")

    def per_period(rows: DataFrame) -> DataFrame:
        return rows.groupBy("period_start", "bundle_code").agg(
            F.sum("device_count").cast("bigint").alias("devices"),
            F.count(F.lit(1)).alias("usage_rows"))

    out = bf.backfill(spark, src, F.col("usage_date"), start, end, "month", per_period, target)
    return out.select("period_start", "bundle_code", "devices", "usage_rows")


BACKFILL_MONTHLY_USAGE_SQL = """
WITH p AS (SELECT * FROM (VALUES (DATE '2026-05-31', DATE '2026-06-30'),
                                 (DATE '2026-06-30', DATE '2026-07-30'),
                                 (DATE '2026-07-30', DATE '2026-08-30'),
                                 (DATE '2026-08-30', DATE '2026-09-30')) t(s, e))
SELECT p.s AS period_start, u.bundle_code, sum(u.device_count)::BIGINT AS devices, count(*) AS usage_rows
FROM bundle_usage u JOIN p ON u.usage_date >= p.s AND u.usage_date < p.e
GROUP BY 1, 2
"""


CUMULATIVE_SCHEMA = StructType().add("period_start", "date").add("app_id", "long").add("cum_installs", "long")


def backfill_cumulative_installs(spark: SparkSession, tables_dir: str, start: str = "2026-06-01",
                                 end: str = "2026-08-31", target: str | None = None) -> DataFrame:
    """Running install totals per app by monthly period, each period built from the
    previous period's written output.

    New installs of all periods are counted in one scan and written once to the scratch
    folder; the periods then run in order, each reading only the previous period's
    partition of the target and its own slice of the counts.
    """
    spans = bf.periods(start, end, "month")
    target = target or new_scratch_dir(spark, "backfill_cumulative_installs")
    installs = (_events(spark, tables_dir).where(F.col("event_type") == "install")
                .where(bf.dated_range_filter("dt", spans)).select("dt", "app_id"))
    new_counts = (bf.tag_periods(spark, installs, F.to_date("dt"), spans)
                  .groupBy("period_start", "app_id").agg(F.count(F.lit(1)).alias("new_installs")))
    counts_path = new_scratch_dir(spark, "period_installs")
    new_counts.write.partitionBy("period_start").parquet(counts_path)
    counts = read_partitioned(spark, counts_path, new_counts.schema)
    # A run that starts later goes on from the last period stored before it.
    previous = (read_partitioned(spark, target, CUMULATIVE_SCHEMA).where(F.col("period_start") < F.lit(spans[0][0]))
                .agg(F.max("period_start")).first()[0])
    for period_start, _ in spans:
        fresh = counts.where(F.col("period_start") == F.lit(period_start)).select("app_id", "new_installs")
        if previous is None:
            cum = fresh.select("app_id", F.col("new_installs").alias("cum_installs"))
        else:
            prior = (read_partitioned(spark, target, CUMULATIVE_SCHEMA).where(F.col("period_start") == F.lit(previous))
                     .select("app_id", F.col("cum_installs").alias("prior")))
            cum = prior.join(fresh, "app_id", "full").select(
                "app_id", (F.coalesce("prior", F.lit(0)) + F.coalesce("new_installs", F.lit(0)))
                .alias("cum_installs"))
        replace_partitions(cum.where(F.col("cum_installs") > 0).select(
            F.lit(period_start).alias("period_start"), "app_id", "cum_installs"), target, "period_start", [period_start])
        previous = period_start
    return read_partitioned(spark, target, CUMULATIVE_SCHEMA)


BACKFILL_CUMULATIVE_INSTALLS_SQL = """
WITH p AS (SELECT * FROM (VALUES (DATE '2026-06-01'), (DATE '2026-07-01'), (DATE '2026-08-01')) t(s)),
i AS (SELECT app_id, CAST(dt AS DATE) AS d FROM store_events
      WHERE event_type = 'install' AND CAST(dt AS DATE) >= DATE '2026-06-01'
        AND CAST(dt AS DATE) < DATE '2026-09-01')
SELECT p.s AS period_start, i.app_id, count(*) AS cum_installs
FROM p JOIN i ON i.d < p.s + INTERVAL 1 MONTH
GROUP BY 1, 2
"""


GROWTH_SCHEMAS = {"accounts": "account_id long",
                  "weeks": "active_accounts long, new_accounts long, total_accounts long"}
# Delivery days are text, so these bounds reach the scan.
_THIS_WEEK = "dt >= CAST(:period_start AS STRING) AND dt < CAST(date_add(:period_start, 7) AS STRING)"
GROWTH_STATEMENTS = [
    ("accounts", f"SELECT DISTINCT account_id FROM store_events e WHERE {_THIS_WEEK} "
                 "AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = e.account_id)"),
    ("weeks", f"SELECT count(DISTINCT account_id) AS active_accounts, "
              "(SELECT count(*) FROM accounts WHERE period_start = :period_start) AS new_accounts, "
              f"(SELECT count(*) FROM accounts) AS total_accounts FROM store_events WHERE {_THIS_WEEK}"),
]


def account_growth_load(spark: SparkSession, tables_dir: str, start: str = "2026-06-01", end: str = "2026-08-31",
                        root: str | None = None) -> DataFrame:
    """Active, new and all accounts per week: each week first registers the accounts not seen
    before, then sums up from the table just written."""
    register_tables(spark, tables_dir, ["store_events"])
    tables = bf.load_tables(spark, GROWTH_STATEMENTS, GROWTH_SCHEMAS, start, end, "week",
                            root or new_scratch_dir(spark, "account_growth"))
    return tables["weeks"].withColumnRenamed("period_start", "week_start")


ACCOUNT_GROWTH_LOAD_SQL = """
WITH e AS (SELECT account_id, DATE '2026-06-01' + (7 * ((dt::DATE - DATE '2026-06-01') // 7))::INTEGER AS w FROM store_events
           WHERE dt::DATE >= DATE '2026-06-01' AND dt::DATE < DATE '2026-09-07'),
w AS (SELECT unnest(generate_series(TIMESTAMP '2026-06-01', TIMESTAMP '2026-08-31', INTERVAL 7 DAY))::DATE AS w),
f AS (SELECT account_id, min(w) AS w FROM e GROUP BY 1)
SELECT w AS week_start, (SELECT count(DISTINCT account_id) FROM e WHERE e.w = w.w) AS active_accounts,
       (SELECT count(*) FROM f WHERE f.w = w.w) AS new_accounts, (SELECT count(*) FROM f WHERE f.w <= w.w) AS total_accounts
FROM w
"""


# ---------------------------------------------------------------------------
# The scheduled SQL job runner.

JOB_TYPES = ("report", "load", "historical_load_daily", "historical_load_weekly",
             "historical_load_monthly")


def run_sql_job(spark: SparkSession, job_type: str, statements: Sequence[tuple],
                args: Mapping[str, Any], target: str) -> DataFrame:
    """Run a list of SQL statements as a report, a load or a historical load.

    * ``report``: statements are ``(label, sql, comment)``; the report is stored under
      ``target`` and its manifest returned.
    * ``load``: statements are ``(label, sql)`` run in order; returns table ``args['table']``.
    * ``historical_load_<daily|weekly|monthly>``: ``(label, sql)`` statements over the view
      ``period_source``, the source view ``args['source']`` restricted to the periods and
      tagged with ``period_start`` by ``args['date_column']``. One statement covers all
      periods at once and must group by ``period_start``. Several run in order for one
      period after the other, with ``:period_start`` and ``:period_end`` bound; each is a
      view under its label for those after it, and the last one's rows are stored. If
      ``args['result_schema']`` declares their columns, the view ``loaded`` holds what
      earlier periods have stored. Periods run from ``args['start']`` to ``args['end']``; the result
      is written to ``target`` partitioned by period.
    """
    if job_type not in JOB_TYPES:
        raise ValueError(f"unknown job type {job_type!r}; expected one of {JOB_TYPES}")
    if job_type == "report":
        return run_report(spark, statements, target, args=args)
    if job_type == "load":
        run_load(spark, statements, args=args)
        return spark.table(args["table"])
    step = {"historical_load_daily": "day", "historical_load_weekly": "week",
            "historical_load_monthly": "month"}[job_type]
    if not statements:
        raise ValueError("a historical load needs a statement")
    source = spark.table(args["source"])
    day = F.to_date(F.col(args["date_column"]).cast("string"))
    if len(statements) > 1:
        return _load_period_by_period(spark, statements, args, source, day, step, target)
    sql = statements[0][1]

    def per_period(rows: DataFrame) -> DataFrame:
        rows.createOrReplaceTempView("period_source")
        used = {k: v for k, v in args.items() if f":{k}" in sql}
        return spark.sql(sql, args=used or None)

    return bf.backfill(spark, source, day, args["start"], args["end"], step, per_period, target)


def _load_period_by_period(spark: SparkSession, statements: Sequence[tuple], args: Mapping[str, Any],
                           source: DataFrame, day: Column, step: str, target: str) -> DataFrame:
    """Run a statement list for each period in turn; a later period sees the earlier ones."""
    schema = StructType.fromDDL(args["result_schema"]) if "result_schema" in args else None
    for start, end in bf.periods(args["start"], args["end"], step):
        bf.tag_periods(spark, source, day, [(start, end)]).createOrReplaceTempView("period_source")
        bound = {**args, "period_start": start, "period_end": end}
        if schema is not None:
            read_partitioned(spark, target, schema).where(F.col("period_start") < F.lit(start)).createOrReplaceTempView("loaded")
        for label, sql, *_ in statements:
            used = {k: v for k, v in bound.items() if f":{k}" in sql}
            try:
                out = spark.sql(sql, args=used or None)
            except Exception as exc:
                raise StatementError(label, exc) from exc
            out.createOrReplaceTempView(label)
        if "period_start" not in out.columns:
            out = out.select(F.lit(start).alias("period_start"), "*")
        schema = out.schema
        replace_partitions(out, target, "period_start", [start])
    if schema is None:
        raise ValueError("the date range holds no period")
    return read_partitioned(spark, target, schema)


WEEKLY_TYPE_STATEMENT = [(
    "weekly_event_types",
    "SELECT period_start, event_type, count(*) AS events, count(DISTINCT account_id) AS accounts "
    "FROM period_source GROUP BY period_start, event_type")]


def sql_job_runner(spark: SparkSession, tables_dir: str, job_type: str = "historical_load_weekly",
                   start: str = "2026-06-01", end: str = "2026-08-31",
                   target: str | None = None) -> DataFrame:
    """Weekly historical load of events and accounts per event type, by the job runner."""
    register_tables(spark, tables_dir, ["store_events"])
    target = target or new_scratch_dir(spark, "sql_job_runner")
    args = {"source": "store_events", "date_column": "dt", "start": start, "end": end}
    out = run_sql_job(spark, job_type, WEEKLY_TYPE_STATEMENT, args, target)
    return out.select("period_start", "event_type", "events", "accounts")


SQL_JOB_RUNNER_SQL = """
SELECT DATE '2026-06-01' + (7 * ((CAST(dt AS DATE) - DATE '2026-06-01') // 7))::INTEGER AS period_start,
       event_type, count(*) AS events, count(DISTINCT account_id) AS accounts
FROM store_events
WHERE CAST(dt AS DATE) >= DATE '2026-06-01' AND CAST(dt AS DATE) < DATE '2026-09-07'
GROUP BY 1, 2
"""
