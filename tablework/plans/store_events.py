"""Reports over the daily store-event drop and its storefront lookup table.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds ``<name>.parquet``
tables, and returns a lazy DataFrame. Filters on ``event_type`` and ``dt`` are plain
column predicates, so they reach the Parquet scan as pushed filters, and only the
columns a report needs are read. Distinct counts are planned by Spark as a
de-duplication keyed on (group, value) followed by a count, so a hot app or storefront
is spread over many tasks rather than landing on one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.functions.dates import (EPOCH_NTZ, MS_PER_DAY, MS_PER_MINUTE, as_date, date_range, to_local_time, utc_date,
                                       valid_offset)
from tablework.functions.nested import explode_json, explode_outer, json_fields, json_string_field
from tablework.functions.text import split_camel_case, strip_newlines
from tablework.operators import relational as rel
from tablework.operators.stats import histogram
from tablework.session import read_table, spread_small_input

def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "store_events")


def _storefronts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "storefronts")


def event_local_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's time as local ``yyyy-MM-dd HH:mm:ss`` using its own offset."""
    ev = _events(spark, tables_dir)
    return ev.select("event_id", "time_ms", "offset_min",
                     to_local_time("time_ms", "offset_min").alias("local_time"))


EVENT_LOCAL_TIME_SQL = """
SELECT event_id, time_ms, offset_min,
       strftime(epoch_ms(time_ms - coalesce(offset_min, 0)::BIGINT * 60000), '%Y-%m-%d %H:%M:%S')
         AS local_time
FROM store_events
"""


def payload_json_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payload element parsed into a struct whose fields are the union of all keys."""
    ev = spread_small_input(_events(spark, tables_dir).select("event_id", "app_id", "payloads"))
    return explode_json(ev, "payloads", keep=["event_id", "app_id"])


PAYLOAD_JSON_FLATTEN_SQL = """
SELECT event_id, app_id,
       CASE WHEN json_valid(p) AND json_type(p) = 'OBJECT'
            THEN json_transform(p, '{"currency":"VARCHAR","imp_id":"VARCHAR","ms":"BIGINT",
                 "offer":"VARCHAR","pos":"BIGINT","price":"DOUBLE","q":"VARCHAR",
                 "shelf":"VARCHAR","slot":"BIGINT","src":"VARCHAR"}')
            ELSE {'currency': NULL::VARCHAR, 'imp_id': NULL::VARCHAR, 'ms': NULL::BIGINT,
                  'offer': NULL::VARCHAR, 'pos': NULL::BIGINT, 'price': NULL::DOUBLE,
                  'q': NULL::VARCHAR, 'shelf': NULL::VARCHAR, 'slot': NULL::BIGINT,
                  'src': NULL::VARCHAR} END AS payloads_parsed
FROM (SELECT event_id, app_id, unnest(payloads) AS p FROM store_events)
"""


def payload_explode_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per payload element; NULL or empty arrays give one NULL row."""
    ev = _events(spark, tables_dir).select("event_id", "payloads")
    return explode_outer(ev, "payloads", alias="payload", keep=["event_id"])


PAYLOAD_EXPLODE_OUTER_SQL = """
SELECT event_id,
       unnest(CASE WHEN payloads IS NULL OR len(payloads) = 0 THEN [NULL::VARCHAR]
                   ELSE payloads END) AS payload
FROM store_events
"""


def latest_events_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most recently received events, newest first (a per-task top-k)."""
    ev = _events(spark, tables_dir).select("event_id", "received_at", "app_id", "event_type")
    return rel.preview(ev.orderBy(F.col("received_at").desc(), F.col("event_id").desc()), n)


LATEST_EVENTS_PREVIEW_SQL = """
SELECT event_id, received_at, app_id, event_type FROM store_events
ORDER BY received_at DESC, event_id DESC LIMIT 10
"""


def account_days_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account-day pairs of device usage followed by those of store events, duplicates kept."""
    usage = read_table(spark, tables_dir, "bundle_usage").select("account_id", "usage_date")
    ev = _events(spark, tables_dir).select("account_id", F.to_date("dt").alias("day"))
    return rel.union_all(usage, ev)


ACCOUNT_DAYS_UNION_SQL = """
SELECT account_id, usage_date FROM bundle_usage
UNION ALL
SELECT account_id, CAST(dt AS DATE) FROM store_events
"""


def event_filter_expr(spark: SparkSession, tables_dir: str,
                      predicate: str = "event_type = 'purchase' AND offset_min > 0") -> DataFrame:
    """Events for which a caller's SQL predicate is true."""
    return rel.filter_expr(_events(spark, tables_dir), predicate)


EVENT_FILTER_EXPR_SQL = """
SELECT * FROM store_events WHERE event_type = 'purchase' AND offset_min > 0
"""

# Apps whose events the hot-app extract keeps.
HOT_APP_IDS = [1100000013, 1100000021]


def hot_app_filter_in(spark: SparkSession, tables_dir: str, app_ids=None) -> DataFrame:
    """Events of a list of apps (a list, or a one-column table of ids)."""
    ids = HOT_APP_IDS if app_ids is None else app_ids
    kept = rel.filter_in(_events(spark, tables_dir), "app_id", ids)
    return kept.select("event_id", "app_id", "dt", "event_type")


HOT_APP_FILTER_IN_SQL = """
SELECT event_id, app_id, dt, event_type FROM store_events
WHERE app_id IN (1100000013, 1100000021)
"""


def events_unknown_storefront(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose storefront is missing from the storefront table (anti join)."""
    stores = _storefronts(spark, tables_dir).select("storefront_id")
    ev = _events(spark, tables_dir).select("event_id", "storefront_id", "dt")
    return rel.join_using(ev, stores, "storefront_id", "anti").select("event_id", "storefront_id", "dt")


EVENTS_UNKNOWN_STOREFRONT_SQL = """
SELECT event_id, storefront_id, dt FROM store_events e
WHERE NOT EXISTS (SELECT 1 FROM storefronts s WHERE s.storefront_id = e.storefront_id)
"""


def storefront_event_full_join(spark: SparkSession, tables_dir: str,
                               day: str = "2026-08-01") -> DataFrame:
    """One day's event counts per storefront, fully joined with the storefront table."""
    counts = (_events(spark, tables_dir).where(F.col("dt") == day)
              .groupBy("storefront_id").agg(F.count(F.lit(1)).alias("events")))
    stores = _storefronts(spark, tables_dir).select("storefront_id", "country_code")
    return rel.join_using(counts, stores, "storefront_id", "full").select(
        "storefront_id", "events", "country_code")


STOREFRONT_EVENT_FULL_JOIN_SQL = """
SELECT storefront_id, c.events, s.country_code
FROM (SELECT storefront_id, count(*) AS events FROM store_events
      WHERE dt = '2026-08-01' GROUP BY storefront_id) c
FULL OUTER JOIN (SELECT storefront_id, country_code FROM storefronts) s USING (storefront_id)
"""


def late_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery day: rows, rows that arrived more than 24 hours after the event, share."""
    ev = _events(spark, tables_dir)
    arrived_us = F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), F.col("received_at"))
    late = (arrived_us - F.col("time_ms") * 1000) > F.lit(86_400_000_000)
    out = ev.groupBy("dt").agg(F.count(F.lit(1)).alias("event_rows"),
                               F.count(F.when(late, 1)).alias("late_rows"))
    return out.withColumn("late_share", F.col("late_rows") / F.col("event_rows"))


LATE_DELIVERY_REPORT_SQL = """
SELECT dt, count(*) AS event_rows,
       count(*) FILTER (WHERE epoch_us(received_at) - time_ms * 1000 > 86400000000) AS late_rows,
       (count(*) FILTER (WHERE epoch_us(received_at) - time_ms * 1000 > 86400000000))::DOUBLE
         / count(*) AS late_share
FROM store_events GROUP BY dt
"""


def late_delivery_by_storefront(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per storefront and delivery day: rows, rows that arrived more than 24 hours after
    the event, and their share, to find storefronts whose clients deliver late.

    Unknown storefront ids are kept; counting is combined per task before the shuffle.
    """
    ev = _events(spark, tables_dir)
    arrived_us = F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), F.col("received_at"))
    late = (arrived_us - F.col("time_ms") * 1000) > F.lit(86_400_000_000)
    out = ev.groupBy("storefront_id", "dt").agg(F.count(F.lit(1)).alias("event_rows"),
                                                F.count(F.when(late, 1)).alias("late_rows"))
    return out.withColumn("late_share", F.col("late_rows") / F.col("event_rows"))


LATE_DELIVERY_BY_STOREFRONT_SQL = """
SELECT storefront_id, dt, count(*) AS event_rows,
       count(*) FILTER (WHERE epoch_us(received_at) - time_ms * 1000 > 86400000000) AS late_rows,
       (count(*) FILTER (WHERE epoch_us(received_at) - time_ms * 1000 > 86400000000))::DOUBLE
         / count(*) AS late_share
FROM store_events GROUP BY storefront_id, dt
"""


def app_daily_active_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct accounts per app and UTC event day."""
    ev = _events(spark, tables_dir)
    return (ev.groupBy(utc_date("time_ms").alias("day"), "app_id")
            .agg(F.countDistinct("account_id").alias("accounts")))


APP_DAILY_ACTIVE_ACCOUNTS_SQL = """
SELECT CAST(epoch_ms(time_ms) AS DATE) AS day, app_id, count(DISTINCT account_id) AS accounts
FROM store_events GROUP BY 1, 2
"""

# Logarithm of the sketch's buckets: 12 keeps the standard error below 2% of the count, at
# a few KB of sketch per group.
DISTINCT_SKETCH_BITS = 12


def approx_app_daily_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct accounts per app and UTC day (HyperLogLog sketches).

    Sketches merge per task before the shuffle, so only one sketch per group and task
    crosses the network instead of every (group, account) pair.
    """
    ev = _events(spark, tables_dir)
    return (ev.groupBy(utc_date("time_ms").alias("day"), "app_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("account_id", DISTINCT_SKETCH_BITS)).alias("accounts_est")))


def app_weekly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app and install week, the share of installing accounts with any store event in
    the following week.

    Weeks start on Monday. Accounts are reduced to distinct (week, account) pairs within
    each task before both shuffles, so a hot app is spread over its accounts.
    """
    week = F.date_trunc("week", utc_date("time_ms").cast("timestamp_ntz")).cast("date")
    ev = _events(spark, tables_dir).where(F.col("account_id").isNotNull())
    installs = (ev.where(F.col("event_type") == "install")
                .select(week.alias("install_week"), "app_id", "account_id").distinct())
    active = ev.select(F.date_sub(week, 7).alias("install_week"), "account_id").distinct().withColumn("__back", F.lit(1))
    counts = (installs.join(active, ["install_week", "account_id"], "left").groupBy("install_week", "app_id")
              .agg(F.count(F.lit(1)).alias("accounts"), F.count("__back").alias("retained")))
    return counts.withColumn("retention", F.col("retained") / F.col("accounts"))


APP_WEEKLY_RETENTION_SQL = """
WITH e AS (SELECT date_trunc('week', make_timestamp(time_ms * 1000))::DATE AS w, app_id, account_id, event_type
           FROM store_events WHERE account_id IS NOT NULL),
i AS (SELECT DISTINCT w, app_id, account_id FROM e WHERE event_type = 'install'),
a AS (SELECT DISTINCT w - 7 AS w, account_id FROM e)
SELECT i.w AS install_week, i.app_id, count(*) AS accounts, count(a.account_id) AS retained,
       count(a.account_id) / count(*) AS retention
FROM i LEFT JOIN a ON a.w = i.w AND a.account_id = i.account_id GROUP BY 1, 2
"""


def storefront_local_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events per storefront and local day; impossible or missing offsets fall
    back to the storefront's default offset."""
    stores = _storefronts(spark, tables_dir).select("storefront_id", "default_offset_min")
    ev = _events(spark, tables_dir).select("event_id", "time_ms", "offset_min", "storefront_id")
    joined = ev.join(stores, "storefront_id", "inner")
    offset = F.when(valid_offset("offset_min"), F.col("offset_min")).otherwise(
        F.col("default_offset_min")).cast("bigint")
    local_ms = F.col("time_ms") - offset * F.lit(MS_PER_MINUTE)
    local_day = F.date_from_unix_date(F.floor(local_ms / F.lit(MS_PER_DAY)).cast("int"))
    return (joined.groupBy("storefront_id", local_day.alias("local_day"))
            .agg(F.countDistinct("event_id").alias("events")))


STOREFRONT_LOCAL_DAY_COUNTS_SQL = """
SELECT e.storefront_id,
       CAST(epoch_ms(e.time_ms - (CASE WHEN e.offset_min BETWEEN -840 AND 840 THEN e.offset_min
                                       ELSE s.default_offset_min END)::BIGINT * 60000) AS DATE)
         AS local_day,
       count(DISTINCT e.event_id) AS events
FROM store_events e JOIN storefronts s USING (storefront_id)
GROUP BY 1, 2
"""


def top_apps_per_storefront(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` apps by distinct installs per storefront (ties broken by app id).

    The ``rank <= k`` filter over a row number lets Spark keep only the top ``k`` rows per
    storefront in each task before the window's shuffle.
    """
    installs = (_events(spark, tables_dir).where(F.col("event_type") == "install")
                .groupBy("storefront_id", "app_id")
                .agg(F.countDistinct("event_id").alias("installs")))
    w = Window.partitionBy("storefront_id").orderBy(F.col("installs").desc(), F.col("app_id").asc())
    ranked = installs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("storefront_id", F.col("rank").cast("int"), "app_id", "installs")


TOP_APPS_PER_STOREFRONT_SQL = """
SELECT storefront_id, rank::INTEGER AS rank, app_id, installs FROM (
  SELECT storefront_id, app_id, installs,
         row_number() OVER (PARTITION BY storefront_id ORDER BY installs DESC, app_id) AS rank
  FROM (SELECT storefront_id, app_id, count(DISTINCT event_id) AS installs FROM store_events
        WHERE event_type = 'install' GROUP BY 1, 2))
WHERE rank <= 10
"""


def current_genre(apps: DataFrame) -> DataFrame:
    """Genre of each app's latest catalog row; among rows tied on time, the greatest genre
    (NULL lowest). One aggregation, combined per task before the shuffle."""
    best = apps.groupBy("app_id").agg(F.max(F.struct("updated_at", "genre")).alias("b"))
    return best.select("app_id", F.col("b.genre").alias("genre"))


def genre_daily_installs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct install events per UTC day and current catalog genre.

    The current genre table has one row per app and is broadcast when proven small, so
    the app holding a tenth of all events is joined inside the scan tasks; the distinct
    count then shuffles on (day, genre, event id), which spreads the hot app.
    """
    genres = current_genre(read_table(spark, tables_dir, "apps"))
    installs = (_events(spark, tables_dir).where(F.col("event_type") == "install")
                .select("event_id", "app_id", utc_date("time_ms").alias("day")))
    return (installs.join(genres, "app_id", "left")
            .groupBy("day", "genre").agg(F.countDistinct("event_id").alias("installs")))


GENRE_DAILY_INSTALLS_SQL = """
WITH cur AS (
  SELECT app_id, genre FROM (
    SELECT app_id, genre, row_number() OVER (PARTITION BY app_id
           ORDER BY updated_at DESC, genre DESC NULLS LAST) AS rn FROM apps) WHERE rn = 1)
SELECT CAST(epoch_ms(e.time_ms) AS DATE) AS day, c.genre, count(DISTINCT e.event_id) AS installs
FROM store_events e LEFT JOIN cur c USING (app_id)
WHERE e.event_type = 'install'
GROUP BY 1, 2
"""


def normalize_term(c) -> F.Column:
    """Lower-case, collapse white-space runs to one space, and trim."""
    return F.trim(F.regexp_replace(F.lower(c), r"\s+", " "))


def search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per search term occurrence: (event_id, term).

    One row is kept per search event id first: the earliest delivery (its payloads
    break ties), so every copy of an event counts once. The terms are then extracted from
    that row's payload elements.
    """
    searches = (_events(spark, tables_dir).where(F.col("event_type") == "search")
                .groupBy("event_id").agg(F.min(F.struct("received_at", "payloads")).alias("m")))
    elements = searches.select("event_id", F.explode("m.payloads").alias("p"))
    terms = elements.select("event_id", normalize_term(json_string_field("p", "q")).alias("term"))
    return terms.where(F.col("term").isNotNull() & (F.col("term") != ""))


def search_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches per normalised term over distinct search events."""
    return search_terms(spark, tables_dir).groupBy("term").agg(F.count(F.lit(1)).alias("searches"))


SEARCH_TERM_COUNTS_SQL = r"""
WITH s AS (SELECT event_id, first(payloads ORDER BY received_at, payloads) AS payloads FROM store_events
           WHERE event_type = 'search' GROUP BY event_id),
e AS (SELECT unnest(payloads) AS p FROM s),
t AS (SELECT trim(regexp_replace(lower(json_extract_string(p, '$.q')), '\s+', ' ', 'g')) AS term
      FROM e WHERE json_valid(p) AND json_type(p) = 'OBJECT' AND json_type(p, '$.q') = 'VARCHAR')
SELECT term, count(*) AS searches FROM t WHERE term <> '' GROUP BY term
"""


def approx_top_search_terms(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent search terms with their counts.

    Counts are combined per task before the shuffle and the top ``k`` is taken per task
    before the final merge, so the counts are exact at no extra cost; they therefore
    meet any stated error bound.
    """
    counts = search_term_counts(spark, tables_dir)
    return (counts.orderBy(F.col("searches").desc(), F.col("term").asc()).limit(k)
            .select("term", F.col("searches").alias("searches_est")))


def franchise_daily_installs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct installs per UTC day and franchise (capitalised words of the title)."""
    ev = _events(spark, tables_dir).where(F.col("event_type") == "install")
    franchise = split_camel_case(strip_newlines("title"))
    return (ev.groupBy(utc_date("time_ms").alias("day"), franchise.alias("franchise"))
            .agg(F.countDistinct("event_id").alias("installs")))


FRANCHISE_DAILY_INSTALLS_SQL = """
SELECT CAST(epoch_ms(time_ms) AS DATE) AS day,
       array_to_string(regexp_extract_all(replace(title, chr(10), ' '),
                                          '([A-Z]+$|[A-Z]+[a-z]+)', 1), ' ') AS franchise,
       count(DISTINCT event_id) AS installs
FROM store_events WHERE event_type = 'install'
GROUP BY 1, 2
"""


def shelf_position_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of impression positions per shelf: buckets 1..10 and overflow, counts and
    shares of the shelf's items."""
    ev = spread_small_input(_events(spark, tables_dir).where(F.col("event_type") == "impression")
                            .select("payloads")).select(F.explode("payloads").alias("p"))
    ev = ev.select(json_fields("p", "shelf", "pos").alias("v"))
    # A fraction stays one, so that only whole numbers match a bucket.
    items = ev.select(F.try_variant_get("v.shelf", "$", "string").alias("shelf"),
                      F.try_variant_get("v.pos", "$", "double").alias("pos"))
    items = items.where(F.col("shelf").isNotNull())
    return histogram(items, "pos", agg="count", lo=1, hi=10, by=["shelf"])


SHELF_POSITION_HISTOGRAM_SQL = """
WITH items AS (
  SELECT json_extract_string(p, '$.shelf') AS shelf, TRY_CAST(json_extract(p, '$.pos') AS DOUBLE) AS pos
  FROM (SELECT unnest(payloads) AS p FROM store_events WHERE event_type = 'impression')
  WHERE json_valid(p) AND json_type(p) = 'OBJECT' AND json_extract_string(p, '$.shelf') IS NOT NULL),
b AS (SELECT shelf, CASE WHEN pos BETWEEN 1 AND 10 AND pos = floor(pos) THEN pos::BIGINT ELSE 11 END AS k FROM items)
SELECT shelf, CASE WHEN k <= 10 THEN k::VARCHAR ELSE '11+' END AS bucket, count(*) AS value,
       printf('%.3f', round_even(count(*) / sum(count(*)) OVER (PARTITION BY shelf), 3)) AS share
FROM b GROUP BY shelf, k
"""


def storefront_daily_counts_filled(spark: SparkSession, tables_dir: str,
                                   start: str = "2026-06-01", end: str = "2026-08-31") -> DataFrame:
    """Events per storefront for every day of a range, zero where there were none.

    Every storefront gets the list of days and spreads it into rows; event counts are aggregated first and joined to it.
    """
    a, b = as_date(start), as_date(end)
    # One row of all days, so the join adds no rows of its own.
    days = date_range(spark, a, b).agg(F.collect_list("day").alias("days"))
    grid = (_storefronts(spark, tables_dir).select("storefront_id").crossJoin(F.broadcast(days))
            .select("storefront_id", F.explode("days").alias("day")))
    counts = (_events(spark, tables_dir)
              .where((F.col("dt") >= a.isoformat()) & (F.col("dt") <= b.isoformat()))
              .groupBy("storefront_id", F.to_date("dt").alias("day"))
              .agg(F.count(F.lit(1)).alias("events")))
    return (grid.join(counts, ["storefront_id", "day"], "left")
            .select("storefront_id", "day", F.coalesce("events", F.lit(0)).alias("events")))


STOREFRONT_DAILY_COUNTS_FILLED_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2026-06-01', DATE '2026-08-31',
              INTERVAL 1 DAY) g(d)),
c AS (SELECT storefront_id, CAST(dt AS DATE) AS day, count(*) AS events FROM store_events GROUP BY 1, 2)
SELECT s.storefront_id, d.day, coalesce(c.events, 0) AS events
FROM storefronts s CROSS JOIN days d LEFT JOIN c ON c.storefront_id = s.storefront_id AND c.day = d.day
"""


def device_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices per account-day-bundle: buckets 1..10 and overflow, sums and shares."""
    usage = read_table(spark, tables_dir, "bundle_usage").select("device_count")
    return histogram(usage, "device_count", agg="sum", lo=1, hi=10)


DEVICE_COUNT_HISTOGRAM_SQL = """
WITH b AS (SELECT device_count, CASE WHEN device_count BETWEEN 1 AND 10 THEN device_count ELSE 11 END AS k
           FROM bundle_usage),
g AS (SELECT k, sum(device_count)::BIGINT AS value FROM b GROUP BY k)
SELECT CASE WHEN k <= 10 THEN k::VARCHAR ELSE '11+' END AS bucket, value,
       CASE WHEN sum(value) OVER () <> 0
            THEN printf('%.3f', round_even(value / sum(value) OVER (), 3)) END AS share
FROM g
"""


def usage_weekly_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device histogram per calendar week (Monday start) with shares of the week's total."""
    usage = read_table(spark, tables_dir, "bundle_usage")
    weekly = usage.select(F.date_sub("usage_date", F.weekday("usage_date")).alias("week_start"),
                          "device_count")
    return histogram(weekly, "device_count", agg="sum", lo=1, hi=10, by=["week_start"])


USAGE_WEEKLY_HISTOGRAM_SQL = """
WITH b AS (SELECT CAST(date_trunc('week', usage_date) AS DATE) AS week_start, device_count,
                  CASE WHEN device_count BETWEEN 1 AND 10 THEN device_count ELSE 11 END AS k
           FROM bundle_usage),
g AS (SELECT week_start, k, sum(device_count)::BIGINT AS value FROM b GROUP BY 1, 2)
SELECT week_start, CASE WHEN k <= 10 THEN k::VARCHAR ELSE '11+' END AS bucket, value,
       CASE WHEN sum(value) OVER (PARTITION BY week_start) <> 0
            THEN printf('%.3f', round_even(value / sum(value) OVER (PARTITION BY week_start), 3))
       END AS share
FROM g
"""


def approx_device_quantiles(spark: SparkSession, tables_dir: str,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of devices in use per bundle.

    ``percentile_approx`` keeps a mergeable quantile summary per bundle and task, with
    rank error at most 1/``accuracy`` of the group's count.
    """
    usage = read_table(spark, tables_dir, "bundle_usage").where(F.col("device_count").isNotNull())
    q = F.percentile_approx("device_count", [0.5, 0.9, 0.99], accuracy)
    out = usage.groupBy("bundle_code").agg(q.alias("q"))
    return out.select("bundle_code", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))


def sql_frame_event_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A caller's SQL run over the event table exposed as the view ``df``."""
    from tablework.plans.sql import sql_on_frame
    query = ("SELECT event_type, count(*) AS events, count(DISTINCT account_id) AS accounts "
             "FROM df GROUP BY event_type")
    return sql_on_frame(spark, _events(spark, tables_dir), query)


SQL_FRAME_EVENT_TYPES_SQL = """
SELECT event_type, count(*) AS events, count(DISTINCT account_id) AS accounts
FROM store_events GROUP BY event_type
"""


def storefront_daily_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per storefront and UTC event day: distinct accounts that viewed, installed and
    purchased an app.

    Each account is first reduced to one row per (storefront, day) with flags for the
    three steps, keyed on the account so a hot storefront spreads over many tasks; the
    flags are then summed per (storefront, day). This avoids expanding every row once per
    distinct count.
    """
    ev = _events(spark, tables_dir).where(F.col("event_type").isin("view", "install", "purchase"))
    day = utc_date("time_ms").alias("day")
    flags = (ev.groupBy("storefront_id", day, "account_id")
             .agg(*[F.max((F.col("event_type") == t).cast("int")).alias(t) for t in
                    ("view", "install", "purchase")]))
    return (flags.groupBy("storefront_id", "day")
            .agg(F.sum("view").cast("bigint").alias("viewers"),
                 F.sum("install").cast("bigint").alias("installers"),
                 F.sum("purchase").cast("bigint").alias("purchasers")))


STOREFRONT_DAILY_FUNNEL_SQL = """
SELECT storefront_id, CAST(epoch_ms(time_ms) AS DATE) AS day,
       count(DISTINCT account_id) FILTER (WHERE event_type = 'view') AS viewers,
       count(DISTINCT account_id) FILTER (WHERE event_type = 'install') AS installers,
       count(DISTINCT account_id) FILTER (WHERE event_type = 'purchase') AS purchasers
FROM store_events WHERE event_type IN ('view', 'install', 'purchase')
GROUP BY 1, 2
"""
