"""Busy-calendar jobs for meeting requests: merged busy blocks and position pairing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.functions.dates import hm_to_minutes, minutes_to_hm
from tablework.operators.intervals import merge_intervals, pairwise_earliest
from tablework.session import read_table

CALENDAR_KEYS = ["cal_key", "slot_day"]


def _slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    slots = read_table(spark, tables_dir, "busy_slots")
    return slots.select("slot_id", *CALENDAR_KEYS, "owner",
                        hm_to_minutes("start_hm").alias("start_min"),
                        hm_to_minutes("end_hm").alias("end_min"))


def calendar_busy_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All participants' overlapping or touching busy slots merged into blocks per
    meeting request and day. Unreadable slots, and slots ending before they start, are
    left out."""
    slots = _slots(spark, tables_dir)
    valid = slots.where(F.col("start_min").isNotNull() & F.col("end_min").isNotNull()
                        & (F.col("end_min") >= F.col("start_min")))
    merged = merge_intervals(valid, CALENDAR_KEYS, "start_min", "end_min")
    return merged.select(*CALENDAR_KEYS, minutes_to_hm("start_min").alias("start_hm"),
                         minutes_to_hm("end_min").alias("end_hm"))


def calendar_pair_earliest(spark: SparkSession, tables_dir: str, left: str = "A",
                           right: str = "B") -> DataFrame:
    """Slots of two owners paired by position per meeting request and day, with the
    earlier start and the earlier end of each pair."""
    slots = _slots(spark, tables_dir)
    valid = slots.where(F.col("start_min").isNotNull() & F.col("end_min").isNotNull())
    pairs = pairwise_earliest(valid, CALENDAR_KEYS, "owner", left, right, "start_min", "end_min",
                              order=["start_min", "end_min", "slot_id"])
    return pairs.select(*CALENDAR_KEYS, "pos", minutes_to_hm("start_min").alias("start_hm"),
                        minutes_to_hm("end_min").alias("end_hm"))


_PARSED_SQL = r"""
WITH p AS (
  SELECT slot_id, cal_key, slot_day, owner,
         CASE WHEN regexp_full_match(trim(start_hm, ' ' || chr(9) || chr(10) || chr(13)), '[0-9]{1,2}:[0-9]{2}')
              THEN split_part(trim(start_hm, ' ' || chr(9) || chr(10) || chr(13)), ':', 1)::INT * 60
                   + split_part(trim(start_hm, ' ' || chr(9) || chr(10) || chr(13)), ':', 2)::INT END AS s,
         CASE WHEN regexp_full_match(trim(end_hm, ' ' || chr(9) || chr(10) || chr(13)), '[0-9]{1,2}:[0-9]{2}')
              THEN split_part(trim(end_hm, ' ' || chr(9) || chr(10) || chr(13)), ':', 1)::INT * 60
                   + split_part(trim(end_hm, ' ' || chr(9) || chr(10) || chr(13)), ':', 2)::INT END AS e
  FROM busy_slots)
"""

CALENDAR_BUSY_MERGE_SQL = _PARSED_SQL + """,
v AS (SELECT * FROM p WHERE s IS NOT NULL AND e IS NOT NULL AND e >= s),
o AS (SELECT *, max(e) OVER (PARTITION BY cal_key, slot_day ORDER BY s, e
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM v),
b AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR s > prev_end THEN 1 ELSE 0 END)
                  OVER (PARTITION BY cal_key, slot_day ORDER BY s, e
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS blk FROM o)
SELECT cal_key, slot_day, printf('%02d:%02d', min(s) // 60, min(s) % 60) AS start_hm,
       printf('%02d:%02d', max(e) // 60, max(e) % 60) AS end_hm
FROM b GROUP BY cal_key, slot_day, blk
"""

CALENDAR_PAIR_EARLIEST_SQL = _PARSED_SQL + """,
v AS (SELECT *, row_number() OVER (PARTITION BY cal_key, slot_day, owner ORDER BY s, e, slot_id) AS pos
      FROM p WHERE s IS NOT NULL AND e IS NOT NULL AND owner IN ('A', 'B'))
SELECT a.cal_key, a.slot_day, a.pos::INTEGER AS pos,
       printf('%02d:%02d', least(a.s, b.s) // 60, least(a.s, b.s) % 60) AS start_hm,
       printf('%02d:%02d', least(a.e, b.e) // 60, least(a.e, b.e) % 60) AS end_hm
FROM v a JOIN v b ON a.cal_key = b.cal_key AND a.slot_day = b.slot_day AND a.pos = b.pos
WHERE a.owner = 'A' AND b.owner = 'B'
"""


def calendar_free_slots(spark: SparkSession, tables_dir: str, day_start: int = 8 * 60, day_end: int = 18 * 60,
                        least: int = 30) -> DataFrame:
    """Gaps of at least ``least`` minutes within the working day that all calendars of a
    meeting request share.

    The hours outside the working day count as busy, so every gap lies between two merged
    blocks. Unreadable slots, and those that don't end after their start, are left out; their
    requests and days are not.
    """
    slots = _slots(spark, tables_dir)
    outside = F.explode(F.array(F.struct(F.lit(0).alias("s"), F.lit(day_start).alias("e")),
                                F.struct(F.lit(day_end).alias("s"), F.lit(24 * 60).alias("e"))))
    closed = slots.select(*CALENDAR_KEYS).distinct().select(*CALENDAR_KEYS, outside.alias("o"))
    busy = slots.where("end_min > start_min").select(*CALENDAR_KEYS, "start_min", "end_min").union(
        closed.select(*CALENDAR_KEYS, "o.s", "o.e"))
    blocks = merge_intervals(busy, CALENDAR_KEYS, "start_min", "end_min")
    until = F.lead("start_min").over(Window.partitionBy(*CALENDAR_KEYS).orderBy("start_min"))
    free = blocks.select(*CALENDAR_KEYS, F.col("end_min").alias("s"), until.alias("e")).where(F.col("e") - F.col("s") >= least)
    return free.select(*CALENDAR_KEYS, minutes_to_hm("s").alias("start_hm"), minutes_to_hm("e").alias("end_hm"),
                       (F.col("e") - F.col("s")).cast("int").alias("minutes"))


CALENDAR_FREE_SLOTS_SQL = _PARSED_SQL + """,
m AS (SELECT DISTINCT cal_key, slot_day, unnest(range(480, 1080)) AS t FROM busy_slots),
f AS (SELECT *, t - row_number() OVER (PARTITION BY cal_key, slot_day ORDER BY t) AS gap FROM m
      WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.cal_key = m.cal_key AND p.slot_day = m.slot_day AND p.e > p.s AND t >= p.s AND t < p.e))
SELECT cal_key, slot_day, printf('%02d:%02d', min(t) // 60, min(t) % 60) AS start_hm,
       printf('%02d:%02d', (max(t) + 1) // 60, (max(t) + 1) % 60) AS end_hm, count(*)::INTEGER AS minutes
FROM f GROUP BY cal_key, slot_day, gap HAVING count(*) >= 30
"""
