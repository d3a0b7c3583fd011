"""Reports that follow accounts from what they searched or installed to further installs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.functions.dates import MS_PER_DAY
from tablework.functions.nested import json_string_field
from tablework.operators.pairs import count_together
from tablework.plans.store_events import normalize_term
from tablework.session import read_table

WEEK_MS = 7 * MS_PER_DAY


def apps_installed_together(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every app, the ``k`` other apps that most of its installing accounts installed too.

    Pairs are counted exactly over all accounts. Only each app's best ``k`` partners are kept
    in every task before the ranking's shuffle.
    """
    installs = read_table(spark, tables_dir, "store_events").where(F.col("event_type") == "install")
    pairs = count_together(installs, "account_id", "app_id")
    both = F.explode(F.array(F.struct(F.col("a").alias("app_id"), F.col("b").alias("other_app_id")),
                             F.struct(F.col("b").alias("app_id"), F.col("a").alias("other_app_id"))))
    sides = pairs.select(both.alias("p"), F.col("groups").alias("accounts")).select("p.*", "accounts")
    order = Window.partitionBy("app_id").orderBy(F.desc("accounts"), "other_app_id")
    return (sides.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("app_id", "rank", "other_app_id", "accounts"))


APPS_INSTALLED_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT account_id, app_id FROM store_events WHERE event_type = 'install'),
p AS (SELECT a.app_id, b.app_id AS other_app_id, count(*) AS accounts
      FROM i a JOIN i b ON a.account_id = b.account_id AND a.app_id <> b.app_id GROUP BY 1, 2)
SELECT app_id, rank::INTEGER AS rank, other_app_id, accounts FROM (
  SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY accounts DESC, other_app_id) AS rank FROM p)
WHERE rank <= 10
"""


def followed_within(facts: DataFrame, later: DataFrame, key: str, time: str, span: int, name: str) -> DataFrame:
    """Add boolean ``name``: whether ``key`` has a row in ``later`` from the fact's ``time`` on,
    at most ``span`` after it.

    Time is cut into pieces of length ``span``. A later row then lies either in the fact's own
    piece, where the last one decides, or in the next piece, where the first one does. So each
    (key, piece) needs two times only, and facts are never paired with single rows.
    """
    piece = F.floor(F.col(time) / span)
    ends = later.groupBy(key, piece.alias("__piece")).agg(F.min(time).alias("__min"), F.max(time).alias("__max"))
    own = ends.select(key, "__piece", F.col("__max").alias("__last"), F.lit(None).cast("long").alias("__next"))
    following = ends.select(key, F.col("__piece") - 1, F.lit(None).cast("long"), "__min")
    known = own.union(following).groupBy(key, "__piece").agg(F.max("__last").alias("__last"), F.min("__next").alias("__next"))
    hit = (F.col("__last") >= F.col(time)) | (F.col("__next") <= F.col(time) + span)
    return (facts.withColumn("__piece", piece).join(known, [key, "__piece"], "left")
            .select(*facts.columns, F.coalesce(hit, F.lit(False)).alias(name)))


def search_term_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search term, searches, those followed by an install of the same account within
    seven days, and their share.

    Copies of a search count once: each (term, event) is reduced to one row before counting,
    so a very common term is spread over its events.
    """
    events = read_table(spark, tables_dir, "store_events")
    searches = events.where(F.col("event_type") == "search").select("event_id", "account_id", "time_ms", "payloads")
    installs = events.where(F.col("event_type") == "install").select("account_id", "time_ms")
    marked = followed_within(searches, installs, "account_id", "time_ms", WEEK_MS, "converted")
    terms = marked.select("event_id", "converted", F.explode("payloads").alias("p")).select(
        "event_id", "converted", normalize_term(json_string_field("p", "q")).alias("term")).where("term <> ''")
    each = terms.groupBy("term", "event_id").agg(F.max("converted").alias("converted"))
    counts = each.groupBy("term").agg(F.count("*").alias("searches"), F.count_if("converted").alias("converted"))
    return counts.withColumn("conversion", F.col("converted") / F.col("searches"))


SEARCH_TERM_CONVERSION_SQL = r"""
WITH s AS (SELECT event_id, account_id, time_ms, unnest(payloads) AS p FROM store_events WHERE event_type = 'search'),
t AS (SELECT *, trim(regexp_replace(lower(json_extract_string(p, '$.q')), '\s+', ' ', 'g')) AS term FROM s
      WHERE json_valid(p) AND json_type(p) = 'OBJECT' AND json_type(p, '$.q') = 'VARCHAR'),
c AS (SELECT term, event_id, bool_or(EXISTS (SELECT 1 FROM store_events i WHERE i.event_type = 'install'
        AND i.account_id = t.account_id AND i.time_ms BETWEEN t.time_ms AND t.time_ms + 604800000)) AS hit
      FROM t WHERE term <> '' GROUP BY ALL)
SELECT term, count(*) AS searches, count_if(hit)::BIGINT AS converted, count_if(hit) / count(*) AS conversion
FROM c GROUP BY term
"""
