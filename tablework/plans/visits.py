"""Store visits: an account's events without a long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.functions.dates import MS_PER_MINUTE
from tablework.session import read_table

PAUSE_MS = 30 * MS_PER_MINUTE


def with_visit(rows: DataFrame, key: str, time: str, pause: int, name: str) -> DataFrame:
    """Add ``name``: a number that the rows of one visit share, within their ``key``.

    A visit ends when more than ``pause`` passes without a row of its ``key``; rows without
    key or time belong to none. Rows within one piece of time of length ``pause`` always belong
    together, so only the first and last time of each piece are put in order: a key with very
    many rows has no more pieces than others. A visit is named after its first piece, so only
    later pieces of a visit have to be looked up.
    """
    rows = rows.dropna(subset=[key, time]).withColumn("__piece", F.floor(F.col(time) / pause))
    pieces = rows.groupBy(key, "__piece").agg(F.min(time).alias("__first"), F.max(time).alias("__last"))
    in_order = Window.partitionBy(key).orderBy("__piece")
    begins = F.coalesce(F.col("__first") - F.lag("__last").over(in_order) > pause, F.lit(True))
    started = F.last(F.when(F.col("__begins"), F.col("__piece")), ignorenulls=True).over(in_order)
    later = pieces.withColumn("__begins", begins).select(key, "__piece", started.alias(name)).where(F.col(name) < F.col("__piece"))
    # Narrow rows take far more room in memory than in the shuffle, by whose size partitions
    # would be merged: a given number of partitions stays as it is.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = rows.repartition(parts, key, "__piece").join(later, [key, "__piece"], "left")
    return found.withColumn(name, F.coalesce(name, "__piece")).drop("__piece")


def store_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per visit: its account, first and last time, and distinct events, apps and
    installs. A visit ends after 30 minutes without an event."""
    events = read_table(spark, tables_dir, "store_events").select("account_id", "time_ms", "event_id", "app_id", "event_type")
    # Each row counts for its event and for its app; repeats of either are merged first.
    event = F.struct(F.lit(False).alias("app"), F.col("event_id").alias("id"), (F.col("event_type") == "install").alias("install"))
    app = F.struct(F.lit(True).alias("app"), F.col("app_id").alias("id"), F.lit(None).cast("boolean").alias("install"))
    seen = with_visit(events, "account_id", "time_ms", PAUSE_MS, "visit").select("account_id", "visit", "time_ms", F.inline(F.array(event, app)))
    once = seen.groupBy("account_id", "visit", "app", "id").agg(
        F.min("time_ms").alias("first"), F.max("time_ms").alias("last"), F.max("install").alias("install"))
    return once.groupBy("account_id", "visit").agg(
        F.min("first").alias("started_ms"), F.max("last").alias("ended_ms"), F.count_if(~F.col("app")).alias("events"),
        F.count_if("app").alias("apps"), F.count_if("install").alias("installs")).drop("visit")


STORE_VISITS_SQL = """
WITH g AS (SELECT *, time_ms - lag(time_ms) OVER (PARTITION BY account_id ORDER BY time_ms) > 1800000 AS new FROM store_events),
v AS (SELECT *, count(CASE WHEN new THEN 1 END) OVER (PARTITION BY account_id ORDER BY time_ms) AS visit FROM g)
SELECT account_id, min(time_ms) AS started_ms, max(time_ms) AS ended_ms, count(DISTINCT event_id) AS events,
       count(DISTINCT app_id) AS apps, count(DISTINCT CASE WHEN event_type = 'install' THEN event_id END) AS installs
FROM v GROUP BY account_id, visit
"""
