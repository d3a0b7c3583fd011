"""A uniform shuffle of rows into shards of exact size.

Rows lie in source groups by their hash. One draw from the multivariate hypergeometric
distribution says how many rows of each source group go to each target block, exactly as
a uniform permutation of all rows would spread them. Each source group then permutes its
rows and deals them out by these counts, and each block permutes what it receives. Both are
sorts by Spark, so whole rows move and a group may be larger than memory.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Fine groups whose counts come to the driver.
FINE = 4096


def communication_matrix(sources: np.ndarray, blocks: np.ndarray, seed: int) -> np.ndarray:
    """Rows from each source to each block, for a uniform random permutation. Row sums
    are ``sources``, column sums are ``blocks``."""
    rng, left = np.random.default_rng(seed), blocks.astype(np.int64).copy()
    out = np.zeros((len(sources), len(blocks)), np.int64)
    for i, n in enumerate(sources):
        rest, total = int(n), int(left.sum())
        for j in np.flatnonzero(left):
            total -= int(left[j])
            take = _hypergeometric(rng, int(left[j]), total, rest)
            out[i, j] = take
            rest -= take
            if not rest:
                break
        left -= out[i]
    return out


def _hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Good ones among ``draws`` of ``good + bad``."""
    if max(good, bad) < 10 ** 9:
        return int(rng.hypergeometric(good, bad, draws))
    # numpy draws from fewer rows only. Here the distribution is summed up around its mean, as
    # far as a double can tell the sum from 1.
    share = good / (good + bad)
    mean, spread = int(draws * share), int(12 * np.sqrt(draws * share * (1 - share))) + 40
    x = np.arange(max(0, draws - bad, mean - spread), min(draws, good, mean + spread) + 1, dtype=np.float64)
    step = np.log(good - x[:-1]) + np.log(draws - x[:-1]) - np.log(x[1:]) - np.log(bad - draws + x[1:])
    chance = np.concatenate([[0.0], np.cumsum(step)])
    below = np.cumsum(np.exp(chance - chance.max()))
    return int(x[np.searchsorted(below, rng.random() * below[-1], side="right")])


def shuffle_into_shards(rows: DataFrame, shards: int, order: Sequence[str], seed: int = 0, group_rows: int = 50_000,
                        group_bytes: int = 32 << 20, most_groups: int = 2048) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the row's place in its shard, from 0).

    Shard sizes differ by at most one row, and every assignment is equally likely. The
    columns ``order`` tell rows apart; rows equal in all of them are interchangeable, so a
    task that runs again gives the same result. NULLs are ordinary values there. Tasks sort
    about ``group_rows`` rows or ``group_bytes`` of text each, whichever is less, and more
    where that takes over ``most_groups`` groups. An empty table stays empty. Columns already
    called ``shard`` or ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    keep = rows.columns
    fine = F.pmod(F.xxhash64(F.lit(seed), *order), F.lit(FINE)).cast("int")
    texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in rows.dtypes if kind in ("string", "binary")]
    counts, size = np.zeros(FINE, np.int64), 0
    for r in rows.groupBy(fine.alias("g")).agg(F.count("*").alias("n"), F.sum(sum(texts, F.lit(0).cast("long"))).alias("size")).collect():
        counts[r["g"]] = r["n"]
        size += r["size"]
    total = int(counts.sum())
    groups = max(-(-total // group_rows), -(-size // group_bytes), 1)
    sources, per_shard = min(groups, most_groups), max(1, min(-(-groups // shards), most_groups // shards))
    shard_sizes = total // shards + (np.arange(shards) < total % shards)
    blocks = np.concatenate([n // per_shard + (np.arange(per_shard) < n % per_shard) for n in shard_sizes])
    held = np.bincount(np.arange(FINE) * sources // FINE, counts, sources).astype(np.int64)
    # Rows are numbered by source, then by their place in it; blocks by shard.
    first_row = np.cumsum(held) - held
    first_slot = (np.cumsum(blocks) - blocks) - np.repeat(np.cumsum(shard_sizes) - shard_sizes, per_shard)
    shared = rows.sparkSession.sparkContext.broadcast(
        (first_row, np.cumsum(communication_matrix(held, blocks, seed)), first_slot))

    @F.pandas_udf("int")
    def block_of(source: pd.Series, place: pd.Series) -> pd.Series:
        first, ends, slots = shared.value
        return pd.Series(np.searchsorted(ends, first[source] + place, side="right") % len(slots))

    @F.pandas_udf("long")
    def slot_of(block: pd.Series, place: pd.Series) -> pd.Series:
        return pd.Series(shared.value[2][block] + place)

    def place_in(group: str, turn: int) -> Column:
        """Each row's place, from 0, in a permutation of its group."""
        return F.row_number().over(Window.partitionBy(group).orderBy(F.xxhash64(F.lit(seed), F.lit(turn), *order), *order)) - 1

    dealt = rows.withColumn("__source", F.floor(fine * sources / FINE).cast("int")).withColumn("__place", place_in("__source", 1))
    dealt = dealt.select(*keep, block_of("__source", "__place").alias("__block")).withColumn("__place", place_in("__block", 2))
    return dealt.select(*keep, F.floor(F.col("__block") / per_shard).cast("int").alias("shard"), slot_of("__block", "__place").alias("slot"))
