"""Relational operators: projection, filters, joins, counts, sorting and unions.

All of them are lazy DataFrame -> DataFrame functions, so Catalyst can push filters
and projections into the scans and fuse the expressions into generated code.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JOIN_TYPES = {
    "inner": "inner", "left": "left", "left_outer": "left", "leftouter": "left",
    "right": "right", "right_outer": "right", "rightouter": "right",
    "full": "full", "full_outer": "full", "fullouter": "full", "outer": "full",
    "semi": "left_semi", "left_semi": "left_semi", "leftsemi": "left_semi",
    "anti": "left_anti", "left_anti": "left_anti", "leftanti": "left_anti",
    "cross": "cross",
}


def select_columns(df: DataFrame, names: Sequence[str], strict: bool = False) -> DataFrame:
    """Keep the requested columns in the table's own order.

    Names match case-sensitively. Unknown names are dropped silently, or raise a
    ``KeyError`` when ``strict`` is set.
    """
    wanted = set(names)
    if strict:
        missing = [n for n in names if n not in df.columns]
        if missing:
            raise KeyError(f"unknown columns: {missing}")
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c in wanted])


def filter_expr(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Keep rows where the SQL predicate (text or Column) is true; NULL drops the row."""
    return df.where(F.expr(predicate) if isinstance(predicate, str) else predicate)


def filter_in(df: DataFrame, column: str, values: Iterable | DataFrame) -> DataFrame:
    """Keep rows whose ``column`` is one of ``values``.

    A Python list becomes an ``IN`` predicate with typed literals (never SQL text), which
    Parquet scans can push down. A one-column DataFrame of values becomes a left semi
    join, which the planner broadcasts when the value table is small.
    """
    if isinstance(values, DataFrame):
        if len(values.columns) != 1:
            raise ValueError("the value table must have exactly one column")
        keys = values.select(F.col(f"`{values.columns[0]}`").alias("__value")).distinct()
        return df.join(keys, F.col(f"`{column}`") == keys["__value"], "left_semi")
    return df.where(F.col(f"`{column}`").isin(list(values)))


def normalize_column_case(df: DataFrame, upper: bool = True) -> DataFrame:
    """Upper-case (or lower-case) every column name; raise if two names collide."""
    names = [c.upper() if upper else c.lower() for c in df.columns]
    if len(set(names)) != len(names):
        seen, dup = set(), []
        for n in names:
            if n in seen:
                dup.append(n)
            seen.add(n)
        raise ValueError(f"column names collide after case change: {sorted(set(dup))}")
    return df.toDF(*names)


def _join_type(how: str) -> str:
    try:
        return JOIN_TYPES[how.strip().lower()]
    except KeyError:
        raise ValueError(f"unknown join type {how!r}") from None


def join_using(left: DataFrame, right: DataFrame, keys: Sequence[str] | str,
               how: str = "inner") -> DataFrame:
    """Equi-join on same-named key columns with USING semantics.

    Each key appears once, first; a full join coalesces it; NULL keys never match.
    Semi and anti joins return the left columns only.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return left.join(right, on=keys, how=_join_type(how))


def join_select(left: DataFrame, right: DataFrame, keys: Sequence[str] | str,
                how: str, columns: Sequence[str]) -> DataFrame:
    """Join ``left`` (alias ``t1``) and ``right`` (alias ``t2``), then project ``columns``
    in the requested order; ``t1.x`` and ``t2.x`` pick a side."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    joined = left.alias("t1").join(right.alias("t2"), on=keys, how=_join_type(how))
    return joined.select(*[F.col(c) for c in columns])


def left_join(df1: DataFrame, df2: DataFrame, on: str | Sequence[str] | Column) -> DataFrame:
    """Left outer join with the sides aliased ``df1`` and ``df2``.

    ``on`` may be key names or any Column condition, such as a non-equality.
    """
    return df1.alias("df1").join(df2.alias("df2"), on=on, how="left")


def group_count(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rows per key in a column named ``count``; NULL is its own group.

    With no keys, a one-row total. Counting is partial per partition before the shuffle,
    so a hot key costs one row per task on the wire.
    """
    if not keys:
        return df.agg(F.count(F.lit(1)).alias("count"))
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column``, NULL included, kept as a distributed table."""
    return df.select(F.col(f"`{column}`")).distinct()


def order_by(df: DataFrame, columns: Sequence[str] | str, direction: str = "asc") -> DataFrame:
    """Sort on the given columns; ``desc`` in any letter case descends, anything else ascends."""
    columns = [columns] if isinstance(columns, str) else list(columns)
    desc = direction.strip().lower() == "desc"
    return df.orderBy(*[F.col(f"`{c}`").desc() if desc else F.col(f"`{c}`").asc()
                        for c in columns])


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` rows; after a sort the planner runs it as a per-task top-k."""
    return df.limit(n)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union any number of tables by position, keeping duplicates.

    The result takes the first table's column names. An empty input is an error.
    """
    if not dfs:
        raise ValueError("union_all needs at least one DataFrame")
    return reduce(DataFrame.union, dfs)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that is greatest by ``order`` columns, then by the rest.

    NULL orders lowest. Implemented as one ``max(struct(...))`` aggregation, which is
    combined per partition before the shuffle, so a key holding a third of all rows
    still sends one row per task, and no window has to sort a whole hot key.
    Exact copies collapse; among distinct rows tied on ``order`` the greatest by the
    remaining columns (in table order) wins, which makes the pick deterministic.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(f"`{c}`") for c in list(order) + rest]).alias("__best")
    best = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    return best.select(*[F.col(f"`{k}`") for k in keys],
                       *[F.col("__best").getField(c).alias(c) for c in df.columns
                         if c not in keys]).select(*df.columns)
