import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablework.plans import backfill as bf
from tablework.plans.pipeline import PipelineError, run_pipeline, validate_steps


def test_month_periods_are_cumulative():
    starts = [s for s, _ in bf.periods("2024-01-31", "2024-04-30", "month")]
    assert starts == [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 29), dt.date(2024, 4, 29)]
    assert [s for s, _ in bf.periods("2026-05-31", "2026-08-31", "month")] == [
        dt.date(2026, 5, 31), dt.date(2026, 6, 30), dt.date(2026, 7, 30), dt.date(2026, 8, 30)]
    assert bf.periods("2024-02-01", "2024-01-01", "day") == []


def _count(rows):
    return rows.groupBy("period_start", "k").agg(F.count(F.lit(1)).alias("n"))


def test_backfill_rerun_and_subrange(spark, tmp_root):
    src = spark.createDataFrame([(dt.date(2024, 1, d), "a") for d in (1, 1, 2, 8, 9)] + [(dt.date(2023, 12, 31), "a")],
                                "d date, k string")
    target = tmp_root + "/bf"
    first = sorted(tuple(r) for r in bf.backfill(spark, src, F.col("d"), "2024-01-01", "2024-01-14", "week",
                                                 _count, target).collect())
    assert first == [(dt.date(2024, 1, 1), "a", 3), (dt.date(2024, 1, 8), "a", 2)]
    again = sorted(tuple(r) for r in bf.backfill(spark, src, F.col("d"), "2024-01-01", "2024-01-14", "week",
                                                 _count, target).collect())
    assert again == first
    smaller = src.where(F.col("d") != dt.date(2024, 1, 9))
    sub = sorted(tuple(r) for r in bf.backfill(spark, smaller, F.col("d"), "2024-01-08", "2024-01-08", "week",
                                               _count, target).collect())
    assert sub == [(dt.date(2024, 1, 1), "a", 3), (dt.date(2024, 1, 8), "a", 1)]


def test_pipeline_validation():
    with pytest.raises(PipelineError):
        validate_steps([{"op": "load", "tables": {"a": "x"}}, {"op": "explode"}])
    with pytest.raises(PipelineError):
        validate_steps([{"op": "load", "tables": {"a": "x"}}, {"op": "groupby", "columns": ["k"]},
                        {"op": "orderby", "columns": ["k"]}])
    with pytest.raises(PipelineError):
        validate_steps([{"op": "filter", "condition": "1=1"}])
    with pytest.raises(PipelineError):
        validate_steps([{"op": "load", "tables": {"a": "x"}}, {"op": "join", "right": "b", "on": ["k"]}])
    with pytest.raises(PipelineError):
        validate_steps([{"op": "load", "tables": {"a": "x"}}, {"op": "save", "path": "p", "format": "xls"}])


def test_pipeline_runs_and_saves(spark, tmp_root):
    spark.createDataFrame([(1, "x", "buy"), (1, "x", "buy"), (2, "y", "buy"), (3, "z", "view"), (9, "q", "buy")],
                          "k int, name string, kind string").write.parquet(tmp_root + "/ev")
    spark.createDataFrame([(1, "US"), (2, "US"), (3, "DE")], "k int, country string").write.parquet(tmp_root + "/dim")
    steps = [{"op": "load", "tables": {"ev": tmp_root + "/ev", "dim": tmp_root + "/dim"}},
             {"op": "join", "right": "dim", "on": ["k"], "how": "inner"},
             {"op": "filter", "condition": "kind = 'buy'"},
             {"op": "sql", "query": "SELECT country, k FROM df WHERE k < 5; "},
             {"op": "groupby", "columns": ["country"]}, {"op": "count"},
             {"op": "orderby", "columns": ["count"], "direction": "DESC"},
             {"op": "save", "format": "csv", "delimiter": ";", "path": tmp_root + "/out"}]
    steps[3]["query"] = "SELECT country, k FROM df WHERE k < 5 AND country <> ';'"
    out = run_pipeline(spark, steps)
    assert [tuple(r) for r in out.collect()] == [("US", 3)]
    with pytest.raises(Exception):
        run_pipeline(spark, steps)


def test_pipeline_join_left_table_and_select(spark, tmp_root):
    spark.createDataFrame([(1, "a"), (2, "b")], "k int, x string").write.parquet(tmp_root + "/l")
    spark.createDataFrame([(1, "p"), (3, "q")], "k int, y string").write.parquet(tmp_root + "/r")
    steps = [{"op": "load", "tables": {"l": tmp_root + "/l", "r": tmp_root + "/r"}},
             {"op": "select", "columns": ["x", "k", "nope"]},
             {"op": "join", "left": "l", "right": "r", "on": ["k"], "how": "full",
              "select": ["t2.y", "t1.x"]},
             {"op": "count", "columns": ["y"]},
             {"op": "orderby", "columns": ["y"]}]
    out = run_pipeline(spark, steps)
    assert [tuple(r) for r in out.collect()] == [(None, 1), ("p", 1), ("q", 1)]
    all_cols = run_pipeline(spark, [steps[0], {"op": "join", "right": "r", "on": ["k"], "select": ["ALL"]}])
    assert all_cols.columns == ["k", "x", "y"]
