"""Bounded samples of labelled rows for fitting the classifiers of this package."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_rows(rows: DataFrame, key: str, by: Sequence[str], most_per_class: int) -> DataFrame:
    """At most ``most_per_class`` keys of each class ``by``, with the class columns.

    The keys with the smallest hashes are taken, so the choice doesn't depend on the
    order of the rows. Spark drops all others within each task before the shuffle. Repeated
    rows count once; rows with a NULL key or class are left out.
    """
    rows = rows.select(key, *by).dropna().groupBy(key).agg(*(F.max(c).alias(c) for c in by))
    order = Window.partitionBy(*by).orderBy(F.xxhash64(key), key)
    return (rows.withColumn("__rank", F.row_number().over(order))
            .where(F.col("__rank") <= most_per_class).drop("__rank"))


def texts_of(docs: DataFrame, chosen: DataFrame, key: str, text: str) -> DataFrame:
    """One whole text for each chosen key; ``chosen`` is a bounded sample, so it is
    broadcast and the texts of other rows stay where they are."""
    return (docs.select(key, text).join(F.broadcast(chosen), key)
            .dropDuplicates([key]).select(text, *(c for c in chosen.columns if c != key)))
