"""Summaries: integer-bucket histograms with shares, counts by category and by month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGREGATES = {
    "sum": lambda c: F.sum(c),
    "count": lambda c: F.count(F.lit(1)),
    "count_values": lambda c: F.count(c),
    "min": lambda c: F.min(c),
    "max": lambda c: F.max(c),
    "avg": lambda c: F.avg(c),
}
# Aggregates whose whole-table value equals the sum of the bucket values.
_ADDITIVE = {"sum", "count", "count_values"}


def format_share(x: Column, decimals: int = 3) -> Column:
    """A fraction as text with exactly ``decimals`` decimals, rounded half to even, with
    no thousands separator."""
    return F.when(x.isNotNull(), F.format_string(f"%.{decimals}f", F.bround(x, decimals)))


def histogram_bucket(c: Column, lo: int, hi: int) -> Column:
    """Bucket number: the value itself when it is a whole number in ``lo..hi``, else
    ``hi + 1`` (larger, smaller, fractional and NULL values alike)."""
    inside = c.isNotNull() & (c >= lo) & (c <= hi) & (c == F.floor(c))
    return F.when(inside, c.cast("bigint")).otherwise(F.lit(hi + 1).cast("bigint"))


def histogram(df: DataFrame, column: str, agg: str = "sum", lo: int = 1, hi: int = 10,
              share: bool = True, by: Sequence[str] = (), decimals: int = 3) -> DataFrame:
    """Histogram of ``column`` with one bucket per integer in ``lo..hi`` and an overflow.

    Buckets are labelled ``'lo'`` .. ``'hi'`` and ``'<hi+1>+'``; empty buckets are absent.
    ``value`` is ``agg`` (sum, count, count_values, min, max, avg) of ``column`` over the
    bucket's rows. ``share`` is the bucket's value divided by the same aggregate over all
    rows of its ``by`` group, as text with ``decimals`` decimals, NULL for a zero or NULL
    total. Rows are ordered by the ``by`` keys, then bucket number with the overflow last.

    The bucket aggregation is combined per task before its shuffle. For additive
    aggregates the total is the sum of the group's bucket rows (at most ``hi - lo + 2``
    per group), so the table is scanned once.
    """
    if agg not in _AGGREGATES:
        raise ValueError(f"unknown aggregate {agg!r}; expected one of {sorted(_AGGREGATES)}")
    by = list(by)
    c = F.col(column)
    fn = _AGGREGATES[agg]
    bucketed = df.select(*by, c.alias("__v"), histogram_bucket(c, lo, hi).alias("__bucket"))
    buckets = bucketed.groupBy(*by, "__bucket").agg(fn(F.col("__v")).alias("value"))
    if agg == "sum" and dict(df.dtypes).get(column) in ("int", "smallint", "tinyint", "bigint"):
        buckets = buckets.withColumn("value", F.col("value").cast("bigint"))
    if share:
        if agg in _ADDITIVE:
            w = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
            total = F.sum("value").over(w)
            buckets = buckets.withColumn("__total", total)
        else:
            totals = df.groupBy(*by).agg(fn(c).alias("__total"))
            buckets = buckets.join(totals, on=by, how="left") if by else buckets.crossJoin(
                F.broadcast(totals))
        ratio = F.try_divide(F.col("value").cast("double"), F.col("__total").cast("double"))
        buckets = buckets.withColumn(
            "share", F.when(F.col("__total") != 0, format_share(ratio, decimals)))
    label = F.when(F.col("__bucket") <= hi, F.col("__bucket").cast("string")).otherwise(
        F.lit(f"{hi + 1}+"))
    out_cols = [*by, label.alias("bucket"), "value"] + (["share"] if share else [])
    return buckets.orderBy(*by, "__bucket").select(*out_cols)


def count_by_category(df: DataFrame, key: str, column: str) -> DataFrame:
    """Non-NULL values of ``column`` per non-NULL ``key``."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(column).alias("count"))


def count_by_month(df: DataFrame, date_col: str, column: str | None = None,
                   with_year: bool = False, name: str = "month") -> DataFrame:
    """Non-NULL values per month number of a date (different years merge), or per
    first day of the month when ``with_year`` is set."""
    d = F.col(date_col)
    key = F.trunc(d, "month") if with_year else F.month(d)
    counted = F.count(column or date_col)
    return df.where(d.isNotNull()).groupBy(key.alias(name)).agg(counted.alias("count"))
