import datetime as dt


from tablework.functions import dates as D
from tablework.functions import nested as N
from tablework.operators.stats import count_by_category, count_by_month, histogram


def test_to_local_time(spark):
    df = spark.createDataFrame([(1704067200000, 480), (1704067200000, -330), (1704067200999, None)],
                               "ms long, off int")
    got = [r[0] for r in df.select(D.to_local_time("ms", "off")).collect()]
    assert got == ["2023-12-31 16:00:00", "2024-01-01 05:30:00", "2024-01-01 00:00:00"]
    got = [r[0] for r in df.select(D.to_local_time("ms", "off", "yyyy-MM-dd HH:mm")).collect()]
    assert got == ["2023-12-31 16:00", "2024-01-01 05:30", "2024-01-01 00:00"]


def test_no_offset_column_means_utc(spark):
    df = spark.createDataFrame([(1704067200000,)], "ms long")
    assert df.select(D.to_local_time("ms", "NA")).collect()[0][0] == "2024-01-01 00:00:00"


def test_local_time_ignores_session_zone(spark):
    df = spark.createDataFrame([(1704067200000, 0)], "ms long, off int")
    before = df.select(D.to_local_time("ms", "off"), D.utc_date("ms"), D.utc_hour_start("ms")).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = df.select(D.to_local_time("ms", "off"), D.utc_date("ms"), D.utc_hour_start("ms")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_epoch_helpers(spark):
    df = spark.createDataFrame([(1704067199999,), (-1,)], "ms long")
    got = [tuple(r) for r in df.select(D.ms_to_ntz("ms"), D.utc_date("ms"), D.utc_hour_start("ms")).collect()]
    assert got == [(dt.datetime(2023, 12, 31, 23, 59, 59, 999000), dt.date(2023, 12, 31), dt.datetime(2023, 12, 31, 23)),
                   (dt.datetime(1969, 12, 31, 23, 59, 59, 999000), dt.date(1969, 12, 31), dt.datetime(1969, 12, 31, 23))]


def test_date_range(spark):
    assert [r.day for r in D.date_range(spark, "2024-02-28", "2024-03-01").collect()] == [
        dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1)]
    assert D.date_range(spark, "2024-03-01", "2024-02-28").count() == 0


def test_trailing_months_and_week_cutoff(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),), (dt.date(2024, 3, 1),)], "d date")
    assert [r.d for r in D.filter_trailing_months(df, "d", "2024-08-31", 6).collect()] == [dt.date(2024, 3, 1)]
    df = spark.createDataFrame([(dt.date(2024, 1, 12),), (dt.date(2024, 1, 13),)], "d date")
    assert [r.d for r in D.filter_since_week_cutoff(df, "d", "2024-01-17").collect()] == [dt.date(2024, 1, 13)]
    assert D.week_cutoff("2024-01-17", 7) == dt.date(2024, 1, 8)


def test_hm_parsing(spark):
    df = spark.createDataFrame([(" 9:05",), ("12:30 ",), ("24:00",), (None,), ("x",), ("7:5",)], "t string")
    got = [tuple(r) for r in df.select(D.hm_to_minutes("t"), D.minutes_to_hm(D.hm_to_minutes("t"))).collect()]
    assert got == [(545, "09:05"), (750, "12:30"), (None, None), (None, None), (None, None), (None, None)]


def test_explode_json_union_schema_and_malformed(spark):
    # Payload texts made up for the test, one of them deliberately truncated.
    df = spark.createDataFrame([(1, ['{"k":1}', '{"z":"a","p":2.5}', '{"k":', "7"]), (2, []), (3, None)],
                               "id int, a array<string>")
    out = N.explode_json(df, "a", keep=["id"])
    assert out.columns == ["id", "a_parsed"]
    rows = [(r.id, r.a_parsed.asDict()) for r in out.collect()]
    assert rows == [(1, {"k": 1, "p": None, "z": None}), (1, {"k": None, "p": 2.5, "z": "a"}),
                    (1, {"k": None, "p": None, "z": None}), (1, {"k": None, "p": None, "z": None})]
    assert dict((f.name, f.dataType.simpleString()) for f in out.schema["a_parsed"].dataType.fields) == {
        "k": "bigint", "p": "double", "z": "string"}


def test_explode_outer(spark):
    df = spark.createDataFrame([(1, [1, 2]), (2, []), (3, None)], "id int, a array<int>")
    assert [tuple(r) for r in N.explode_outer(df, "a").collect()] == [(1, 1), (1, 2), (2, None), (3, None)]


def test_explode_outer_map(spark):
    df = spark.createDataFrame([(1, {"a": 1}), (2, {}), (3, None)], "id int, m map<string,int>")
    assert [tuple(r) for r in N.explode_outer(df, "m").collect()] == [(1, "a", 1), (2, None, None), (3, None, None)]


def test_json_object_checks(spark):
    # Made-up JSON texts, some deliberately malformed.
    df = spark.createDataFrame([(['{"a":1}', ' {"b":[1]}'],), (['{"a":1}', "[1]"],), (["{bad"],),
                                ([None],), ([],), (None,)], "a array<string>")
    assert [r[0] for r in df.select(N.all_json_objects("a")).collect()] == [True, False, False, False, True, True]
    df = spark.createDataFrame([('{"q":" Hi "}',), ('{"q":5}',), ('{"q":"x"',), (None,), ('{"r":1}',)], "p string")
    assert [r[0] for r in df.select(N.json_string_field("p", "q")).collect()] == [" Hi ", None, None, None, None]


def test_histogram_example(spark):
    df = spark.createDataFrame([(v,) for v in [1, 1, 2, 0, 7, None]], "n int")
    got = [tuple(r) for r in histogram(df, "n", "sum", 1, 3).collect()]
    assert got == [("1", 2, "0.182"), ("2", 2, "0.182"), ("4+", 7, "0.636")]


def test_histogram_zero_total_and_grouped(spark):
    df = spark.createDataFrame([("a", 0), ("a", None), ("b", 2), ("b", 2), ("b", 12)], "g string, n int")
    got = [tuple(r) for r in histogram(df, "n", "sum", 1, 10, by=["g"]).collect()]
    assert got == [("a", "11+", 0, None), ("b", "2", 4, "0.250"), ("b", "11+", 12, "0.750")]
    got = [tuple(r) for r in histogram(df, "n", "count", 1, 10, by=["g"]).collect()]
    assert got == [("a", "11+", 2, "1.000"), ("b", "2", 2, "0.667"), ("b", "11+", 1, "0.333")]


def test_histogram_half_even_and_max(spark):
    df = spark.createDataFrame([(1,)] * 1 + [(11,)] * 15, "n int")
    got = [tuple(r) for r in histogram(df, "n", "count", 1, 10).collect()]
    assert got == [("1", 1, "0.062"), ("11+", 15, "0.938")]
    got = [tuple(r) for r in histogram(df, "n", "max", 1, 10).collect()]
    assert got == [("1", 1, "0.091"), ("11+", 11, "1.000")]


def test_counts_by_category_and_month(spark):
    df = spark.createDataFrame([("x", dt.date(2024, 1, 5)), ("x", None), (None, dt.date(2023, 1, 9)),
                                ("y", dt.date(2023, 1, 9))], "k string, d date")
    assert dict(count_by_category(df, "k", "d").collect()) == {"x": 1, "y": 1}
    assert dict(count_by_month(df, "d").collect()) == {1: 3}
    assert len(count_by_month(df, "d", with_year=True).collect()) == 2
