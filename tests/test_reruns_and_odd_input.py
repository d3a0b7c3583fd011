"""Reruns, empty results and unusual but valid input. All rows are made up."""

import datetime as dt
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from test_sources import _xlsx

from tablework.functions.dates import date_range
from tablework.functions.nested import is_json_object
from tablework.plans import backfill, exports, reports, tickets
from tablework.sources.current_table import CurrentTable
from tablework.sources.files import text_scan
from tablework.sources.partitioned import replace_partitions
from tablework.sources.scratch import stage_read, stage_write
from tablework.sources.workbook import _number_text, read_workbooks

HOUR = 3_600_000


def test_partitioned_writes_compute_their_input_once(spark, tmp_root):
    seen = spark.sparkContext.accumulator(0)

    def count(x):
        seen.add(1)
        return x

    rows = spark.range(100).select(F.udf(count, "long")("id").alias("id"), F.concat(F.lit("d"), F.col("id") % 4).alias("part"))
    for load in (rows, rows.where("part <> 'd2'")):
        seen.value = 0
        replace_partitions(load, tmp_root + "/t", "part", ["d0", "d1", "d2", "d3", "d4"])
        assert seen.value <= 100
    left = {r.part: r["count"] for r in spark.read.parquet(tmp_root + "/t").groupBy("part").count().collect()}
    assert left == {"d0": 25, "d1": 25, "d3": 25}


def test_backfills_may_be_empty_and_forget_lost_rows(spark, tmp_root):
    count = lambda rows: rows.groupBy("period_start").agg(F.count("*").alias("n"))
    source = spark.createDataFrame([(dt.date(2026, 6, 1),), (dt.date(2026, 6, 2),)], "d date")
    run = lambda rows, path: backfill.backfill(spark, rows, F.col("d"), "2026-06-01", "2026-06-03", "day", count, path)
    assert run(source.limit(0), tmp_root + "/none").collect() == []
    run(source, tmp_root + "/t")
    left = run(source.where("d = date'2026-06-02'"), tmp_root + "/t").collect()
    assert [tuple(r) for r in left] == [(dt.date(2026, 6, 2), 1)]


def test_historical_load_with_several_statements(spark, tmp_root):
    spark.createDataFrame([("2026-06-01", 1), ("2026-06-02", 2), ("2026-06-02", 3)], "d string, x int").createOrReplaceTempView("amounts")
    args = {"source": "amounts", "date_column": "d", "start": "2026-06-01", "end": "2026-06-03",
            "result_schema": "period_start date, total bigint"}
    statements = [("today", "SELECT coalesce(sum(x), 0) AS s FROM period_source"),
                  ("before", "SELECT coalesce(max(total), 0) AS t FROM loaded"),
                  ("sum", "SELECT CAST(:period_start AS DATE) AS period_start, s + t AS total FROM today CROSS JOIN before")]
    out = reports.run_sql_job(spark, "historical_load_daily", statements, args, tmp_root + "/t")
    assert [r.total for r in out.orderBy("period_start").collect()] == [1, 6, 6]


def test_scratch_tables_survive_rewrites_from_themselves(spark, tmp_path, monkeypatch):
    monkeypatch.chdir(tmp_path)
    here = os.path.relpath(tmp_path, os.getcwd())
    for root in (f"{tmp_path}/with space", f"file:{tmp_path}/plain"):
        stage_write(spark.range(3), root, "t")
        with pytest.raises(ValueError):
            stage_write(stage_read(spark, root, "t").where("id > 0"), root, "t")
        assert stage_read(spark, root, "t").count() == 3
    assert here == "."


def test_current_tables_raise_storage_errors(spark, tmp_root):
    os.makedirs(tmp_root + "/t/_versions")
    with open(tmp_root + "/t/_versions/part-0.parquet", "w") as fh:
        fh.write("not a table file")
    with pytest.raises(Exception):
        CurrentTable(spark, tmp_root + "/t", ["k"], ["v"]).merge(spark.createDataFrame([(1, 1)], "k int, v int"))


def test_json_objects_are_checked_to_the_end(spark):
    texts = {'{"q":"x"}': True, ' {"q":1}\n': True, '{"a":1,"a":2}': True, '{"q":"x"} junk': False, '{"q":"x"}}': False,
             "{'q':'x'}": False, '{"q":"a\nb"}': False, '{"a":1},{"b":2}': False, "[1]": False, "1": False, "": False,
             '{"q":"x"}]': False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json_object("t").alias("ok"))
    assert {r.t: r.ok for r in rows.collect()} == texts


def test_file_contents_stay_exact(spark, tmp_root):
    cells = ("f.xlsx", "Codes", 2, "", "1", None, "7", "", "a\nb", None)
    spark.createDataFrame([cells], exports.CODE_SHEET_SCHEMA).write.parquet(tmp_root + "/in/code_sheets.parquet")
    row = exports.code_sheet_export(spark, tmp_root + "/in", tmp_root + "/out").first()
    assert tuple(row) == ("f.xlsx", "Codes", 2, "", "1", None, "0007", "0000", "a\nb", None)
    os.makedirs(tmp_root + "/texts")
    with open(tmp_root + "/texts/a b é%+.txt", "w") as fh:
        fh.write("line\n")
    assert text_scan(spark, tmp_root + "/texts", root=tmp_root + "/texts").first().file_path == "a b é%+.txt"
    os.makedirs(tmp_root + "/books")
    with open(tmp_root + "/books/a.xlsx", "wb") as fh:
        fh.write(_xlsx(['<row r="2"><c r="B2"><v>9007199254740993</v></c></row>', '<row r="3"></row>']))
    header = [r.row_num for r in read_workbooks(spark, tmp_root + "/books", ["plan_code", "program"]).collect()]
    assert sorted(header) == [2, 3] and _number_text("9007199254740993") == "9007199254740993" and _number_text("12.0") == "12"


def test_malformed_days_are_refused(spark):
    for bad in ("20260601", "2026-W23-2", "2026-6-1"):
        with pytest.raises(ValueError):
            date_range(spark, bad, "2026-06-30")


def test_ticket_cycle_days(spark, tmp_root):
    schema = ("ticket_id long, title string, component string, component_version string, state string, "
              "created_at timestamp_ntz, modified_at timestamp_ntz")
    made = dt.datetime(2026, 3, 1, 23, 0)
    rows = [(i, "t", " Data Ops", "MR", "Closed ", made, made + dt.timedelta(days=d, hours=0)) for i, d in enumerate((1, 2, 4, 10))]
    rows += [rows[0], (9, "t", "Data Ops", "MR", "Closed", made, None), (8, "t", "Other", "MR", "Closed", made, made)]
    spark.createDataFrame(rows, schema).write.parquet(tmp_root + "/tickets.parquet")
    (got,) = tickets.ticket_cycle_days(spark, tmp_root).collect()
    assert tuple(got)[:3] == (dt.date(2026, 3, 1), 4, 3.0) and abs(got.p90_days - 8.2) < 1e-9
