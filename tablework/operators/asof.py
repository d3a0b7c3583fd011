"""As-of join: the version of a record that was in force at a given time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_in_force(facts: DataFrame, versions: DataFrame, key: str, at: str, since: str,
                  columns: Sequence[str], span: int, times: DataFrame | None = None) -> DataFrame:
    """Add ``columns`` of the latest version of ``key`` whose ``since`` is not after ``at``.

    A fact before the first version gets the first one; a key without versions gets NULLs.
    Of versions with the same ``since`` the greatest by ``columns`` counts, NULL lowest. Each
    fact stays one row, however many versions there are. ``at`` and ``since`` are whole
    numbers of the same unit.

    Time is cut into pieces of length ``span``. Each piece of a key starts with the version
    that the pieces before it end with, so a key with very many facts or versions is spread
    over many tasks. ``times`` may name a cheaper table with at least all (key, at) of the
    facts; it says which pieces are needed.
    """
    piece = lambda c: F.floor(F.col(c) / span).alias("__piece")
    best = versions.groupBy(key, F.col(since).alias("__at")).agg(F.max(F.struct(*columns)).alias("__value"))
    best = best.select(key, piece("__at"), "__at", "__value")
    ends = best.groupBy(key, "__piece").agg(F.min_by("__value", "__at").alias("__first"), F.max_by("__value", "__at").alias("__last"))
    needed = (facts if times is None else times).select(key, piece(at)).distinct()
    by_piece = Window.partitionBy(key).orderBy("__piece")
    before = F.last("__last", ignorenulls=True).over(by_piece.rowsBetween(Window.unboundedPreceding, -1))
    # Without an earlier version, the first one of all counts.
    first = F.first("__first", ignorenulls=True).over(by_piece.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    carried = (ends.join(needed, [key, "__piece"], "full")
               .select(key, "__piece", F.coalesce(before, first).alias("__value")).where("__value is not null"))
    rows = (facts.withColumn("__piece", piece(at)).withColumn("__at", F.col(at)).withColumn("__kind", F.lit(2))
            .unionByName(best.withColumn("__kind", F.lit(1)), allowMissingColumns=True)
            .unionByName(carried.withColumn("__kind", F.lit(0)), allowMissingColumns=True))
    # The carried version comes first in its piece, and a version before facts of the same time.
    in_order = Window.partitionBy(key, "__piece").orderBy(F.col("__kind") > 0, "__at", "__kind")
    found = rows.withColumn("__value", F.last("__value", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return found.where("__kind = 2").select(*facts.columns, *(F.col(f"__value.{c}").alias(c) for c in columns))
