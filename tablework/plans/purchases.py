"""Purchases per storefront country, run as a configured step pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablework.plans.pipeline import run_pipeline
from tablework.session import new_scratch_dir, table_path

def purchases_by_country_steps(events_path: str, storefronts_path: str, out_path: str) -> list[dict]:
    """The step list: load, join on storefront, keep purchases, count per country,
    order by count descending and save comma-delimited text with a header."""
    return [
        {"op": "load", "tables": {"store_events": events_path, "storefronts": storefronts_path}},
        {"op": "join", "right": "storefronts", "on": ["storefront_id"], "how": "inner"},
        {"op": "filter", "condition": "event_type = 'purchase'"},
        {"op": "groupby", "columns": ["country_code"]},
        {"op": "count"},
        {"op": "orderby", "columns": ["count"], "direction": "desc"},
        {"op": "save", "format": "csv", "delimiter": ",", "path": out_path},
    ]


def steps_purchases_by_country(spark: SparkSession, tables_dir: str,
                               out_path: str | None = None) -> DataFrame:
    """Purchase events per storefront country, most first, saved as delimited text.

    Rows whose storefront is unknown drop out of the inner join; repeated rows count.
    The storefront table is broadcast, so the event scan, join, filter and partial count
    run in one stage and only one row per country per task is shuffled.
    """
    out_path = out_path or new_scratch_dir(spark, "purchases_by_country")
    steps = purchases_by_country_steps(table_path(tables_dir, "store_events"),
                                       table_path(tables_dir, "storefronts"), out_path)
    return run_pipeline(spark, steps)


# DuckDB statement of the same result, for tests.
PURCHASES_BY_COUNTRY_SQL = """
SELECT s.country_code, count(*) AS "count"
FROM store_events e JOIN storefronts s USING (storefront_id)
WHERE e.event_type = 'purchase'
GROUP BY s.country_code
"""
