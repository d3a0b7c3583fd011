"""Interval operators: merging busy intervals and pairing two calendars by position.

Both avoid sending all rows of one key to one task, so a key holding a large share of
the rows does not stall a single executor:

* ``merge_intervals`` first counts starts and ends per (key, time point), combined per
  task before the shuffle; the sweep window then sees one row per distinct point of a
  key, which for clock times within a day is at most 1,440.
* ``rank_within_groups`` numbers rows with a range-partitioned sort, so a large group is
  spread over many tasks, and stitches the pieces together with per-partition offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablework.session import ensure_checkpoint_dir

_LOCAL_INDEX_BITS = 33


def merge_intervals(df: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Merge overlapping or touching intervals per key into blocks.

    An interval joins the current block when it starts at or before the latest end so far;
    nested intervals add nothing. Rows with a NULL bound, or an end before the start,
    must be removed by the caller. Returns ``keys``, ``start``, ``end`` per block.

    Sweep formulation: at each time point, starts are applied before ends, so touching
    intervals merge. A block begins where no interval is open before the point and one
    starts; it finishes where none is open after the point.
    """
    keys = list(keys)
    starts = df.select(*keys, F.col(start).alias("__t"), F.lit(1).alias("__s"), F.lit(0).alias("__e"))
    ends = df.select(*keys, F.col(end).alias("__t"), F.lit(0).alias("__s"), F.lit(1).alias("__e"))
    points = (starts.unionByName(ends)
              .groupBy(*keys, "__t")
              .agg(F.sum("__s").alias("__s"), F.sum("__e").alias("__e")))
    w = Window.partitionBy(*keys).orderBy("__t")
    before = F.coalesce(F.sum(F.col("__s") - F.col("__e")).over(
        w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    swept = points.withColumn("__open", before)
    begin = (F.col("__open") == 0) & (F.col("__s") > 0)
    finish = (F.col("__open") + F.col("__s") - F.col("__e") == 0) & (F.col("__open") + F.col("__s") > 0)
    marked = (swept.withColumn("__begin", begin).withColumn("__finish", finish)
              .withColumn("__block", F.sum(F.col("__begin").cast("int")).over(
                  w.rowsBetween(Window.unboundedPreceding, 0))))
    return (marked.where(F.col("__begin") | F.col("__finish"))
            .groupBy(*keys, "__block")
            .agg(F.min(F.when(F.col("__begin"), F.col("__t"))).alias(start),
                 F.max(F.when(F.col("__finish"), F.col("__t"))).alias(end))
            .select(*keys, start, end))


def rank_within_groups(df: DataFrame, groups: Sequence[str], order: Sequence[str | Column],
                       name: str = "pos", partitions: int | None = None, kind: str = "int") -> DataFrame:
    """Add ``name`` = 1, 2, ... of type ``kind``, numbering the rows of each group in ``order``.

    ``order`` should be unique within a group for a deterministic numbering. Rows are
    range-partitioned and sorted on (groups, order), indexed within each partition, and
    written once to the checkpoint folder so the indexes stay fixed. A small table of row
    counts per (group, partition) then gives each partition's offset within its group.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    groups = list(groups)
    sort_cols = [*groups, *order]
    # Without an explicit count, adaptive execution may merge neighbouring ranges, which
    # keeps the partitions in sort order.
    ranged = (df.repartitionByRange(partitions, *sort_cols) if partitions
              else df.repartitionByRange(*sort_cols))
    indexed = (ranged
               .sortWithinPartitions(*sort_cols)
               .withColumn("__mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    indexed = (indexed.withColumn("__pid", F.shiftright("__mid", _LOCAL_INDEX_BITS))
               .withColumn("__idx", F.col("__mid").bitwiseAND((1 << _LOCAL_INDEX_BITS) - 1)))
    counts = indexed.groupBy(*groups, "__pid").agg(F.count(F.lit(1)).alias("__n"),
                                                   F.min("__idx").alias("__first"))
    w = Window.partitionBy(*groups).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    joined = indexed.join(offsets.select(*groups, "__pid", "__offset", "__first"),
                          on=[*groups, "__pid"], how="inner")
    pos = (F.col("__offset") + F.col("__idx") - F.col("__first") + 1).cast(kind)
    return joined.withColumn(name, pos).drop("__mid", "__pid", "__idx", "__offset", "__first")


def pairwise_earliest(df: DataFrame, keys: Sequence[str], side_col: str, left: str, right: str,
                      start: str, end: str, order: Sequence[str]) -> DataFrame:
    """Pair the ``left`` and ``right`` sides' intervals by position within each key.

    Each side's rows are numbered by ``order``; row k of one side pairs with row k of the
    other, stopping at the shorter side. Returns ``keys``, ``pos``, the earlier start and
    the earlier end of each pair.
    """
    keys = list(keys)
    sides = df.where(F.col(side_col).isin(left, right))
    ranked = rank_within_groups(sides, [*keys, side_col], list(order))
    a = ranked.where(F.col(side_col) == left).select(*keys, "pos", F.col(start).alias("__a_s"),
                                                      F.col(end).alias("__a_e"))
    b = ranked.where(F.col(side_col) == right).select(*keys, "pos", F.col(start).alias("__b_s"),
                                                       F.col(end).alias("__b_e"))
    return (a.join(b, on=[*keys, "pos"], how="inner")
            .select(*keys, "pos", F.least("__a_s", "__b_s").alias(start),
                    F.least("__a_e", "__b_e").alias(end)))
