"""Jobs over the app catalog feed (one row per app version) and its use in events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.text import split_camel_case, strip_newlines
from tablework.operators import relational as rel
from tablework.session import new_scratch_dir, read_table
from tablework.sources.current_table import CurrentTable

# Requested columns of the column-pick extract, as a caller passes them.
PICKED_COLUMNS = ["updated_at", "app_id", "zz", "Title"]


def _apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "apps")


def catalog_column_pick(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    """Requested catalog columns in table order; unknown names are dropped."""
    return rel.select_columns(_apps(spark, tables_dir), PICKED_COLUMNS if columns is None else columns)


CATALOG_COLUMN_PICK_SQL = "SELECT app_id, updated_at FROM apps"


def catalog_upper_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog with upper-cased column names (colliding names raise)."""
    return rel.normalize_column_case(_apps(spark, tables_dir), upper=True)


CATALOG_UPPER_HEADERS_SQL = """
SELECT app_id AS APP_ID, title AS TITLE, genre AS GENRE, seller_name AS SELLER_NAME,
       price AS PRICE, release_date AS RELEASE_DATE, updated_at AS UPDATED_AT FROM apps
"""


def genre_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct catalog genres, NULL included."""
    return rel.distinct_values(_apps(spark, tables_dir), "genre")


GENRE_DISTINCT_VALUES_SQL = "SELECT DISTINCT genre FROM apps"


def title_strip_newlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog titles with each line feed replaced by a space."""
    return _apps(spark, tables_dir).select("app_id", "updated_at",
                                           strip_newlines("title").alias("title_clean"))


TITLE_STRIP_NEWLINES_SQL = """
SELECT app_id, updated_at, replace(title, chr(10), ' ') AS title_clean FROM apps
"""


def title_camel_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capitalised words of camel-case catalog titles, joined by spaces."""
    return _apps(spark, tables_dir).select("app_id", "updated_at",
                                           split_camel_case("title").alias("title_words"))


# DuckDB's `$` matches only at the very end, so a final line feed is removed first.
TITLE_CAMEL_SPLIT_SQL = """
SELECT app_id, updated_at,
       array_to_string(regexp_extract_all(
         CASE WHEN suffix(title, chr(10)) THEN left(title, length(title) - 1) ELSE title END,
         '([A-Z]+$|[A-Z]+[a-z]+)', 1), ' ') AS title_words
FROM apps
"""


def apps_without_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog apps that never appear in the event data (anti join).

    Both sides are reduced to distinct app ids first; the event side's de-duplication is
    combined per task, so the hot app sends one row per task to the shuffle.
    """
    apps = _apps(spark, tables_dir).select("app_id").distinct()
    seen = read_table(spark, tables_dir, "store_events").select("app_id").distinct()
    return rel.join_using(apps, seen, "app_id", "anti")


APPS_WITHOUT_EVENTS_SQL = """
SELECT DISTINCT app_id FROM apps a
WHERE NOT EXISTS (SELECT 1 FROM store_events e WHERE e.app_id = a.app_id)
"""


def apps_with_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows (every version and repeat) of apps with at least one purchase."""
    buyers = (read_table(spark, tables_dir, "store_events")
              .where(F.col("event_type") == "purchase").select("app_id").distinct())
    return rel.join_using(_apps(spark, tables_dir), buyers, "app_id", "semi")


APPS_WITH_PURCHASES_SQL = """
SELECT * FROM apps a
WHERE EXISTS (SELECT 1 FROM store_events e WHERE e.app_id = a.app_id AND e.event_type = 'purchase')
"""


def event_catalog_select_join(spark: SparkSession, tables_dir: str,
                              day: str = "2026-07-01") -> DataFrame:
    """One day's events joined to every catalog row of their app, then event id, genre and
    version time in that order."""
    ev = read_table(spark, tables_dir, "store_events").where(F.col("dt") == day)
    apps = _apps(spark, tables_dir).select("app_id", "genre", "updated_at")
    return rel.join_select(ev.select("event_id", "app_id"), apps, "app_id", "inner",
                           ["t1.event_id", "t2.genre", "t2.updated_at"])


EVENT_CATALOG_SELECT_JOIN_SQL = """
SELECT e.event_id, a.genre, a.updated_at
FROM store_events e JOIN apps a USING (app_id) WHERE e.dt = '2026-07-01'
"""


def catalog_later_version_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each app version paired with every later version of the same app (left join on a
    non-equality condition); versions with no later one keep a NULL partner."""
    apps = _apps(spark, tables_dir).select("app_id", "updated_at")
    cond = ((F.col("df1.app_id") == F.col("df2.app_id"))
            & (F.col("df2.updated_at") > F.col("df1.updated_at")))
    joined = rel.left_join(apps, apps, cond)
    return joined.select(F.col("df1.app_id").alias("app_id"), F.col("df1.updated_at").alias("updated_at"),
                         F.col("df2.updated_at").alias("later_updated_at"))


CATALOG_LATER_VERSION_JOIN_SQL = """
SELECT a.app_id, a.updated_at, b.updated_at AS later_updated_at
FROM apps a LEFT JOIN apps b ON a.app_id = b.app_id AND b.updated_at > a.updated_at
"""


def app_catalog_current(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Upsert the catalog feed into a current-catalog table keyed by app id; the latest
    ``updated_at`` wins and an older version never overwrites a newer one."""
    root = table_root or new_scratch_dir(spark, "app_catalog_current")
    table = CurrentTable(spark, root, keys=["app_id"], order=["updated_at"])
    return table.merge(_apps(spark, tables_dir))



APP_CATALOG_CURRENT_SQL = """
SELECT app_id, title, genre, seller_name, price, release_date, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY updated_at DESC, title DESC,
           genre DESC NULLS LAST, seller_name DESC, price DESC NULLS LAST,
           release_date DESC NULLS LAST) AS rn FROM apps) WHERE rn = 1
"""
