"""Counts of items that occur together in groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_together(rows: DataFrame, group: str, item: str, block: int = 1000) -> DataFrame:
    """(``a``, ``b``, ``groups``): in how many groups two different items both occur, a < b.

    Repeated rows count once; rows with a NULL group or item don't count. Every pair is
    counted, however large its groups are. A group of more than ``block`` items is dealt into
    parts, and each part meets the whole group in a task of its own, so work is spread evenly.
    Counts are combined within tasks before they are shuffled.
    """
    members = rows.select(F.col(group).alias("g"), F.col(item).alias("i")).dropna().distinct()
    sizes = members.groupBy("g").agg(F.ceil(F.count("*") / block).cast("int").alias("parts"), F.count("*").alias("n"))
    members = members.join(sizes.where("n > 1").drop("n"), "g")
    one = members.select("g", F.col("i").alias("a"), F.pmod(F.xxhash64("i"), "parts").cast("int").alias("part"))
    other = members.select("g", F.col("i").alias("b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return one.join(other, ["g", "part"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("groups"))
