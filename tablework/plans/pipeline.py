"""Configured step pipelines: load, join, select, filter, groupby, count, orderby, sql, save.

A pipeline is an ordered list of step objects such as::

    [{"op": "load", "tables": {"events": "/data/events", "stores": "/data/stores"}},
     {"op": "join", "right": "stores", "on": ["store_id"], "how": "inner"},
     {"op": "filter", "condition": "event_type = 'purchase'"},
     {"op": "groupby", "columns": ["country"]},
     {"op": "count"},
     {"op": "orderby", "columns": ["count"], "direction": "desc"},
     {"op": "save", "format": "csv", "delimiter": ",", "path": "/out/purchases"}]

The whole list is checked before anything runs. Steps fold into one lazy plan over the
running result, so Catalyst sees the complete query: filters reach the scans, columns are
pruned, and the count is combined per task before its shuffle. Only ``save`` runs a job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tablework.operators import relational as rel
from tablework.plans.sql import sql_on_frame
from tablework.sources.files import DELIMITED_TYPES, csv_scan, csv_sink

STEP_KINDS = ("load", "join", "select", "filter", "groupby", "count", "orderby", "sql", "save")

_REQUIRED = {
    "load": ("tables",),
    "join": ("right", "on"),
    "select": ("columns",),
    "filter": ("condition",),
    "groupby": ("columns",),
    "count": (),
    "orderby": ("columns",),
    "sql": ("query",),
    "save": ("path",),
}


class PipelineError(ValueError):
    """A step list that cannot run."""


def validate_steps(steps: Sequence[Mapping[str, Any]]) -> None:
    """Check the whole step list; raise ``PipelineError`` naming the first bad step."""
    if not steps:
        raise PipelineError("the step list is empty")
    loaded: set[str] = set()
    have_result = False
    for i, step in enumerate(steps):
        op = step.get("op")
        where = f"step {i + 1} ({op!r})"
        if op not in STEP_KINDS:
            raise PipelineError(f"{where}: unknown step kind; expected one of {STEP_KINDS}")
        missing = [k for k in _REQUIRED[op] if k not in step]
        if missing:
            raise PipelineError(f"{where}: missing {missing}")
        if op == "load":
            tables = step["tables"]
            if not isinstance(tables, Mapping) or not tables:
                raise PipelineError(f"{where}: 'tables' must map names to paths")
            loaded.update(tables)
            have_result = True
            continue
        if not have_result:
            raise PipelineError(f"{where}: no table is loaded yet")
        if op == "join":
            for side in ("right", "left"):
                name = step.get(side)
                if name is not None and name not in loaded:
                    raise PipelineError(f"{where}: table {name!r} is not loaded")
            rel._join_type(step.get("how", "inner"))
        if op == "groupby":
            nxt = steps[i + 1].get("op") if i + 1 < len(steps) else None
            if nxt != "count":
                raise PipelineError(f"{where}: groupby must be followed by count")
        if op == "count" and i > 0 and steps[i - 1].get("op") == "groupby" and step.get("columns"):
            if list(step["columns"]) != list(steps[i - 1]["columns"]):
                raise PipelineError(f"{where}: count columns differ from the groupby columns")
        if op == "save":
            kind = step.get("format", "csv")
            if kind not in DELIMITED_TYPES + ("parquet",):
                raise PipelineError(f"{where}: unknown output type {kind!r}")


def _load(spark: SparkSession, step: Mapping[str, Any]) -> dict[str, DataFrame]:
    fmt = step.get("format", "parquet")
    out = {}
    for name, path in step["tables"].items():
        if fmt == "parquet":
            out[name] = spark.read.parquet(path)
        elif fmt in DELIMITED_TYPES:
            out[name] = csv_scan(spark, path, schema=step.get("schema"),
                                 delimiter=step.get("delimiter", ","))
        else:
            raise PipelineError(f"unknown input format {fmt!r}")
    return out


def run_pipeline(spark: SparkSession, steps: Sequence[Mapping[str, Any]]) -> DataFrame:
    """Validate and run a step list; return the final running result.

    * ``load``: ``tables`` maps names to paths (``format`` parquet, csv or text). The
      first table of the first load becomes the running result.
    * ``join``: joins the running result (or table ``left``) with table ``right`` on
      same-named ``on`` keys, type ``how``. ``select`` (a list of ``t1.x``/``t2.y``)
      projects in the requested order.
    * ``select``: keeps ``columns`` in table order (``strict`` raises on unknown names).
    * ``filter``: keeps rows where the SQL ``condition`` is true.
    * ``groupby`` then ``count``: rows per key in column ``count``; ``count`` alone
      counts per its ``columns``, or gives a one-row total without them.
    * ``orderby``: sorts on ``columns``; ``direction`` ``desc`` descends.
    * ``sql``: runs ``query`` with the running result exposed as the view ``df``.
    * ``save``: writes the running result (``format`` csv/text with ``delimiter``, or
      parquet) to ``path`` with save ``mode`` (default errorifexists). When ``save`` is
      the last step, the result is read back from what was written (with the final
      ordering re-applied), so the data is not computed twice.
    """
    validate_steps(steps)
    tables: dict[str, DataFrame] = {}
    current: DataFrame | None = None
    pending_group: list[str] | None = None
    for i, step in enumerate(steps):
        op = step["op"]
        if op == "load":
            loaded = _load(spark, step)
            tables.update(loaded)
            if current is None:
                current = next(iter(loaded.values()))
            continue
        assert current is not None
        if op == "join":
            left = tables[step["left"]] if step.get("left") else current
            right = tables[step["right"]]
            keys = step["on"]
            how = step.get("how", "inner")
            cols = step.get("select")
            if cols and not (len(cols) == 1 and str(cols[0]).lower() == "all"):
                current = rel.join_select(left, right, keys, how, cols)
            else:
                current = rel.join_using(left, right, keys, how)
        elif op == "select":
            current = rel.select_columns(current, step["columns"], step.get("strict", False))
        elif op == "filter":
            current = rel.filter_expr(current, step["condition"])
        elif op == "groupby":
            pending_group = list(step["columns"])
        elif op == "count":
            keys = pending_group if pending_group is not None else list(step.get("columns", []))
            current = rel.group_count(current, keys)
            pending_group = None
        elif op == "orderby":
            current = rel.order_by(current, step["columns"], step.get("direction", "asc"))
        elif op == "sql":
            current = sql_on_frame(spark, current, step["query"])
        elif op == "save":
            fmt = step.get("format", "csv")
            mode = step.get("mode", "errorifexists")
            if fmt == "parquet":
                current.write.mode(mode).parquet(step["path"])
                written = spark.read.parquet(step["path"])
            else:
                csv_sink(current, step["path"], delimiter=step.get("delimiter", ","),
                         kind=fmt, mode=mode, single_file=step.get("single_file", False))
                written = csv_scan(spark, step["path"], schema=current.schema,
                                   delimiter=step.get("delimiter", ","), multiline=True)
            if i == len(steps) - 1:
                current = written
                prev = steps[i - 1]
                if prev["op"] == "orderby":
                    current = rel.order_by(current, prev["columns"], prev.get("direction", "asc"))
    assert current is not None
    return current
