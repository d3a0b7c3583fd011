import datetime as dt
import json

import pytest

from tablework.__main__ import main

from tabledata import data_dir


def test_run_job(spark, tmp_root):
    out = tmp_root + "/late"
    assert main(["job", "late_delivery_report", "--tables", data_dir("sf0.001"), "--out", out], spark=spark) == 0
    assert spark.read.parquet(out).columns == ["dt", "event_rows", "late_rows", "late_share"]
    with pytest.raises(SystemExit):
        main(["job", "no_such_job", "--tables", data_dir("sf0.001"), "--out", out], spark=spark)


def test_sql_job_historical_load(spark, tmp_root):
    statements = tmp_root + "/statements.json"
    with open(statements, "w") as fh:
        json.dump([["daily_types", "SELECT period_start, event_type, count(*) AS events "
                                   "FROM period_source GROUP BY period_start, event_type"]], fh)
    events = data_dir("sf0.001") + "/store_events.parquet"
    main(["sql-job", "--job-type", "historical_load_monthly", "--statements", statements,
          "--target", tmp_root + "/out", "--view", f"events={events}",
          "--arg", "source=events", "--arg", "date_column=dt", "--arg", "start=2026-06-01",
          "--arg", "end=2026-08-31"], spark=spark)
    starts = {r.period_start for r in spark.read.parquet(tmp_root + "/out").collect()}
    assert starts == {dt.date(2026, 6, 1), dt.date(2026, 7, 1), dt.date(2026, 8, 1)}


def test_sql_job_report(spark, tmp_root):
    statements = tmp_root + "/report.json"
    with open(statements, "w") as fh:
        json.dump([["types", "SELECT event_type, count(*) AS n FROM events GROUP BY event_type", "per type"]], fh)
    events = data_dir("sf0.001") + "/store_events.parquet"
    main(["sql-job", "--job-type", "report", "--statements", statements, "--target", tmp_root + "/rep",
          "--view", f"events={events}"], spark=spark)
    manifest = spark.read.parquet(tmp_root + "/rep/_manifest").collect()
    assert [(r.label, r.comment) for r in manifest] == [("types", "per type")]


def test_steps(spark, tmp_root):
    steps = tmp_root + "/steps.json"
    with open(steps, "w") as fh:
        json.dump([{"op": "load", "tables": {"s": data_dir("sf0.001") + "/storefronts.parquet"}},
                   {"op": "select", "columns": ["country_code"]},
                   {"op": "save", "format": "csv", "path": tmp_root + "/stores"}], fh)
    assert main(["steps", "--steps", steps], spark=spark) == 0
    assert spark.read.option("header", "true").csv(tmp_root + "/stores").count() == 50
