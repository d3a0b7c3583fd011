"""Revenue statements per seller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.dates import MS_PER_DAY, ntz_to_micros, utc_date
from tablework.functions.nested import json_fields, json_type
from tablework.operators.asof import join_in_force
from tablework.session import read_table


def seller_monthly_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items sold and revenue per month, seller and currency.

    Each sale is credited to the seller that the catalog named at the time. A purchase counts
    once, by its earliest delivery. Prices are added as decimals. Sales of apps that the
    catalog lacks belong to the seller NULL.
    """
    raw = read_table(spark, tables_dir, "store_events").where(F.col("event_type") == "purchase")
    bought = (raw.groupBy("event_id").agg(F.min(F.struct("received_at", "time_ms", "app_id", "payloads")).alias("b"))
              .select("b.app_id", "b.time_ms", F.explode("b.payloads").alias("p")))
    items = bought.select("app_id", "time_ms", json_fields("p", "price", "currency").alias("v")).where(
        (json_type(F.col("v.price")) == "number") & (json_type(F.col("v.currency")) == "text"))
    # Catalog times have microseconds.
    items = items.select("app_id", (F.col("time_ms") * 1000).alias("at"),
                         F.try_variant_get("v.currency", "$", "string").alias("currency"),
                         F.try_variant_get("v.price", "$", "decimal(28,10)").alias("price"))
    catalog = read_table(spark, tables_dir, "apps").select("app_id", "seller_name", ntz_to_micros("updated_at").alias("since"))
    sold = join_in_force(items, catalog, "app_id", "at", "since", ["seller_name"], span=7 * MS_PER_DAY * 1000,
                         times=raw.select("app_id", (F.col("time_ms") * 1000).alias("at")))
    month = F.trunc(utc_date(F.floor(F.col("at") / 1000)), "month")
    return sold.groupBy(month.alias("month"), "seller_name", "currency").agg(
        F.count("*").alias("items"), F.sum("price").cast("decimal(28,2)").alias("revenue"))


SELLER_MONTHLY_STATEMENT_SQL = """
WITH e AS (SELECT app_id, time_ms, payloads FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, time_ms, app_id, payloads NULLS FIRST) AS rn
    FROM store_events WHERE event_type = 'purchase') WHERE rn = 1),
i AS (SELECT app_id, make_timestamp(time_ms * 1000) AS t, json_extract_string(p, '$.currency') AS currency,
             json_extract_string(p, '$.price')::DECIMAL(28, 10) AS price
      FROM (SELECT app_id, time_ms, unnest(payloads) AS p FROM e)
      WHERE json_valid(p) AND json_type(p) = 'OBJECT' AND json_type(p, '$.currency') = 'VARCHAR'
        AND json_type(p, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')),
s AS (SELECT i.*, coalesce(
        (SELECT max_by({'s': a.seller_name}, (a.updated_at, a.seller_name IS NOT NULL, a.seller_name)) FROM apps a
         WHERE a.app_id = i.app_id AND a.updated_at <= i.t),
        (SELECT max_by({'s': a.seller_name}, (-epoch_us(a.updated_at), a.seller_name IS NOT NULL, a.seller_name)) FROM apps a
         WHERE a.app_id = i.app_id)).s AS seller_name FROM i)
SELECT date_trunc('month', t)::DATE AS month, seller_name, currency, count(*) AS items, sum(price)::DECIMAL(28, 2) AS revenue
FROM s GROUP BY 1, 2, 3
"""
