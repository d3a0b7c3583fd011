import datetime as dt
import io
import os
import zipfile

import pytest

from tablework.sources.current_table import CurrentTable
from tablework.sources.dated import dataset_scan, date_list, range_scan
from tablework.sources.files import csv_scan, csv_scan_many, csv_sink, text_scan
from tablework.sources.jdbc import jdbc_sink
from tablework.sources.scratch import stage_read, stage_write
from tablework.sources.workbook import read_workbooks


def test_csv_round_trip_is_lossless(spark, tmp_root):
    rows = [(1, 'say "hi", ok', " lead", "multi\nline", None), (2, "", "trail ", "x;y", "z")]
    df = spark.createDataFrame(rows, "id int, a string, b string, c string, d string")
    path = tmp_root + "/csv"
    csv_sink(df, path, delimiter=";", null_value="\\N")
    back = csv_scan(spark, path, schema=df.schema, delimiter=";", null_value="\\N", multiline=True)
    assert sorted(back.collect()) == sorted(df.collect())
    with pytest.raises(Exception):
        csv_sink(df, path)
    csv_sink(df, path, mode="overwrite", single_file=True)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    with pytest.raises(ValueError):
        csv_sink(df, tmp_root + "/other", kind="xls")


def test_csv_infers_types(spark, tmp_root):
    df = spark.createDataFrame([(1, "US", -330, dt.date(2020, 1, 2))], "id int, cc string, off int, d date")
    csv_sink(df, tmp_root + "/t")
    back = csv_scan(spark, tmp_root + "/t")
    assert dict(back.dtypes) == {"id": "int", "cc": "string", "off": "int", "d": "date"}


def test_csv_scan_many_loads_each_table(spark, tmp_root):
    csv_sink(spark.createDataFrame([(1, "x")], "k int, x string"), tmp_root + "/left")
    csv_sink(spark.createDataFrame([(1, "y"), (2, "z")], "k int, y string"), tmp_root + "/right")
    tables = csv_scan_many(spark, {"left": tmp_root + "/left", "right": tmp_root + "/right"})
    assert {n: t.count() for n, t in tables.items()} == {"left": 1, "right": 2}
    assert dict(tables["right"].dtypes) == {"k": "int", "y": "string"}


def test_scratch_tables(spark, tmp_root):
    df = spark.createDataFrame([(1, [1, None]), (1, [1, None]), (None, None)], "a int, b array<int>")
    stage_write(df, tmp_root, "t1", fail_if_exists=True)
    assert sorted(stage_read(spark, tmp_root, "t1").collect(), key=str) == sorted(df.collect(), key=str)
    with pytest.raises(Exception):
        stage_write(df, tmp_root, "t1", fail_if_exists=True)
    assert stage_read(spark, tmp_root, "t1").count() == 3
    with pytest.raises(ValueError):
        stage_write(stage_read(spark, tmp_root, "t1").limit(1), tmp_root, "t1")
    stage_write(df.limit(1), tmp_root, "t1")
    assert stage_read(spark, tmp_root, "t1").count() == 1


def test_current_table_any_order(spark, tmp_root):
    rows = [(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (2, None, "x"), (2, 1, "y"), (3, 5, "p"), (3, 5, "q")]
    df = spark.createDataFrame(rows, "k int, t int, v string")
    t1 = CurrentTable(spark, tmp_root + "/one", ["k"], ["t"])
    whole = sorted(tuple(r) for r in t1.merge(df).collect())
    t2 = CurrentTable(spark, tmp_root + "/two", ["k"], ["t"])
    for part in (df.where("v in ('c', 'y')"), df.where("v in ('a', 'q')"), df.where("v in ('b', 'x', 'p')")):
        t2.merge(part)
    t2.merge(df.where("v = 'a'"))
    assert sorted(tuple(r) for r in t2.read().collect()) == whole == [(1, 3, "c"), (2, 1, "y"), (3, 5, "q")]


def _partitioned(spark, root):
    df = spark.createDataFrame([(1, "2024-01-01", "x"), (2, "2024-01-02", "y"), (3, "2024-01-02", "x")],
                               "id int, dt string, kind string")
    df.write.partitionBy("dt").parquet(root)


def test_dated_reads(spark, tmp_root):
    root = tmp_root + "/drop"
    _partitioned(spark, root)
    got = dataset_scan(spark, root, ["2024-01-02", "2024-01-05"], columns=["id", "dt", "kind"])
    assert dict(got.dtypes)["dt"] == "string"
    assert sorted(tuple(r) for r in got.collect()) == [(2, "2024-01-02", "y"), (3, "2024-01-02", "x")]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    assert dataset_scan(spark, root).count() == 3
    rng = range_scan(spark, root, date_list("2024-01-01", "2024-01-02"), "kind = 'x'", ["id"], "day")
    assert sorted(tuple(r) for r in rng.collect()) == [(1, dt.date(2024, 1, 1)), (3, dt.date(2024, 1, 2))]
    with pytest.raises(Exception):
        range_scan(spark, root, date_list("2024-01-01", "2024-01-03"), None, ["id"]).collect()
    ok = range_scan(spark, root, date_list("2024-01-01", "2024-01-03"), None, ["id"], skip_missing=True)
    assert ok.count() == 3


def test_text_scan_lines_and_whole(spark, tmp_root):
    root = tmp_root + "/texts"
    os.makedirs(root + "/a")
    # Made-up file contents with mixed line endings.
    contents = {"a/one.txt": "x\r\ny\rz\n", "two.txt": "", "a/three.txt": "last"}
    for name, text in contents.items():
        with open(os.path.join(root, name), "w", newline="") as fh:
            fh.write(text)
    lines = sorted(tuple(r) for r in text_scan(spark, root, root=root).collect())
    assert lines == [("a/one.txt", "x"), ("a/one.txt", "y"), ("a/one.txt", "z"), ("a/three.txt", "last")]
    whole = {r.file_path: r.text for r in text_scan(spark, root, whole_text=True, root=root).collect()}
    assert whole["a/one.txt"] == "x\r\ny\rz\n"


def _xlsx(rows):
    # A small workbook made up for the test: one sheet, shared and inline strings.
    sheet = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
             '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>code</t></is></c></row>'
             + "".join(rows) + "</sheetData></worksheet>")
    book = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
            '<sheet name="Codes" sheetId="1" r:id="rId1"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
    strings = ('<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
               '<si><t>plan</t></si><si><t>007</t></si></sst>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", book)
        zf.writestr("xl/_rels/workbook.xml.rels", rels)
        zf.writestr("xl/worksheets/sheet1.xml", sheet)
        zf.writestr("xl/sharedStrings.xml", strings)
    return buf.getvalue()


def test_read_workbooks(spark, tmp_root):
    root = tmp_root + "/books"
    os.makedirs(root + "/sub")
    with open(root + "/sub/a.xlsx", "wb") as fh:
        fh.write(_xlsx(['<row r="2"><c r="A2" t="s"><v>1</v></c><c r="B2"><v>12</v></c></row>',
                        '<row r="5"><c r="B5" t="inlineStr"><is><t>0042</t></is></c></row>']))
    out = read_workbooks(spark, root, ["plan", "code", "missing"], sheets="Codes")
    assert sorted(tuple(r) for r in out.collect()) == [("sub/a.xlsx", "Codes", 2, "007", "12", None),
                                                      ("sub/a.xlsx", "Codes", 5, None, "0042", None)]


def test_jdbc_sink_rejects_unknown_mode(spark):
    with pytest.raises(ValueError):
        jdbc_sink(spark.range(1), "jdbc:none", "t", mode="upsert")
