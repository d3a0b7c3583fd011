import datetime as dt
from zoneinfo import ZoneInfo

import pytest

from tablework.plans import reports
from tablework.plans.sql import (StatementError, run_load, run_report, sql_on_frame, sql_params,
                                 today_in_zone)

from tabledata import data_dir


def test_sql_on_frame_keeps_semicolons_in_literals(spark):
    df = spark.createDataFrame([("a;b",), ("c",)], "v string")
    out = sql_on_frame(spark, df, "SELECT count(*) AS n FROM df WHERE v = 'a;b'")
    assert out.collect()[0]["n"] == 1


def test_sql_params_binds_values_and_defaults_to_pacific_today(spark):
    spark.createDataFrame([("2026-08-15", 1), ("x' OR '1'='1", 2)], "dt string, v int") \
        .createOrReplaceTempView("param_rows")
    out = sql_params(spark, "SELECT v FROM param_rows WHERE dt = :as_of", {"as_of": dt.date(2026, 8, 15)})
    assert [r.v for r in out.collect()] == [1]
    out = sql_params(spark, "SELECT v FROM param_rows WHERE dt = :as_of", {"as_of": "x' OR '1'='1"})
    assert [r.v for r in out.collect()] == [2]
    today = sql_params(spark, "SELECT :as_of AS d").collect()[0]["d"]
    assert today in {today_in_zone().isoformat(),
                     dt.datetime.now(ZoneInfo("America/Los_Angeles")).date().isoformat()}


def test_run_load_stops_at_first_failure(spark, tmp_root):
    db = f"load_test_{abs(hash(tmp_root)) % 10**8}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{tmp_root}/db'")
    table = f"{db}.t"
    statements = [("create", "CREATE TABLE IDENTIFIER(:table) USING parquet AS SELECT 1 AS x"),
                  ("broken", "INSERT INTO IDENTIFIER(:table) SELECT no_such_column"),
                  ("never", "INSERT INTO IDENTIFIER(:table) SELECT 3")]
    with pytest.raises(StatementError) as err:
        run_load(spark, statements, {"table": table})
    assert err.value.label == "broken"
    assert [r.x for r in spark.table(table).collect()] == [1]


def test_run_report_labels(spark, tmp_root):
    spark.range(5).createOrReplaceTempView("five")
    manifest = run_report(spark, [("all", "SELECT id FROM five", "every row"),
                                  ("big", "SELECT id AS value FROM five WHERE id >= :lo", None)],
                          tmp_root + "/rep", args={"lo": 3})
    assert [tuple(r) for r in manifest.collect()] == [(1, "all", "every row", 5), (2, "big", None, 2)]
    paths = {r.label: r.path for r in spark.read.parquet(tmp_root + "/rep/_manifest").collect()}
    assert spark.read.parquet(paths["big"]).columns == ["VALUE"]
    with pytest.raises(ValueError):
        run_report(spark, [("a", "SELECT 1", None), ("a", "SELECT 2", None)], tmp_root + "/dup")
    with pytest.raises(StatementError) as err:
        run_report(spark, [("ok", "SELECT 1", None), ("bad", "SELECT nope FROM five", None)], tmp_root + "/r2")
    assert err.value.label == "bad"


def test_sql_job_runner_types(spark, tmp_root):
    with pytest.raises(ValueError):
        reports.run_sql_job(spark, "historical_load_yearly", [], {}, tmp_root)
    out = reports.sql_job_runner(spark, data_dir("sf0.001"), job_type="historical_load_monthly",
                                 target=tmp_root + "/monthly")
    starts = sorted({r.period_start for r in out.collect()})
    assert starts == [dt.date(2026, 6, 1), dt.date(2026, 7, 1), dt.date(2026, 8, 1)]


def test_report_replaces_previous_report(spark, tmp_root):
    spark.range(4).createOrReplaceTempView("four")
    run_report(spark, [("n", "SELECT id FROM four", "first"), ("gone", "SELECT 1", None)], tmp_root + "/rep")
    manifest = run_report(spark, [("n", "SELECT id FROM four WHERE id > 1", "second")], tmp_root + "/rep")
    assert [tuple(r) for r in manifest.collect()] == [(1, "n", "second", 2)]
    stored = spark.read.parquet(tmp_root + "/rep/_manifest").collect()
    assert [r.label for r in stored] == ["n"] and spark.read.parquet(stored[0].path).count() == 2
