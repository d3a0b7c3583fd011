import pytest
from pyspark.sql import functions as F

from tablework.operators import relational as rel


def test_select_columns_keeps_table_order_and_drops_unknown(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert rel.select_columns(df, ["c", "a", "zz", "B"]).columns == ["a", "c"]
    with pytest.raises(KeyError):
        rel.select_columns(df, ["c", "zz"], strict=True)


@pytest.mark.parametrize("how,expected", [("inner", 2), ("left", 4), ("right", 4), ("full", 6),
                                          ("semi", 1), ("anti", 2), ("LEFT_OUTER", 4)])
def test_join_using_types(spark, how, expected):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, x string")
    right = spark.createDataFrame([(2, "p"), (2, "q"), (3, "r"), (None, "s")], "k int, y string")
    out = rel.join_using(left, right, "k", how)
    assert out.count() == expected
    if how in ("semi", "anti"):
        assert out.columns == ["k", "x"]
    else:
        assert out.columns[0] == "k"


def test_full_join_coalesces_key(spark):
    left = spark.createDataFrame([(1, "a")], "k int, x string")
    right = spark.createDataFrame([(2, "p")], "k int, y string")
    rows = sorted(rel.join_using(left, right, ["k"], "full").collect())
    assert [r["k"] for r in rows] == [1, 2]


def test_join_select_requested_order(spark):
    left = spark.createDataFrame([(1, "a")], "k int, x string")
    right = spark.createDataFrame([(1, "p")], "k int, x string")
    out = rel.join_select(left, right, "k", "inner", ["t2.x", "t1.x"])
    assert out.collect()[0] == ("p", "a")


def test_left_join_non_equality(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (1, 3)], "id int, v int")
    cond = (F.col("df1.id") == F.col("df2.id")) & (F.col("df2.v") > F.col("df1.v"))
    out = rel.left_join(df, df, cond).select("df1.v", F.col("df2.v").alias("w"))
    assert sorted(out.collect(), key=lambda r: (r[0], r[1] or 0)) == [(1, 2), (1, 3), (2, 3), (3, None)]


def test_filter_in_list_and_table_agree(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (None,)], "k bigint")
    by_list = rel.filter_in(df, "k", [1, 3]).collect()
    by_table = rel.filter_in(df, "k", spark.createDataFrame([(1,), (3,), (3,)], "v bigint")).collect()
    assert sorted(by_list) == sorted(by_table) == [(1,), (3,)]


def test_normalize_case_and_collision(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert rel.normalize_column_case(df).columns == ["A", "B"]
    assert rel.normalize_column_case(df, upper=False).columns == ["a", "b"]
    with pytest.raises(ValueError):
        rel.normalize_column_case(spark.createDataFrame([(1, 2)], "`a` int, `A` int"))


def test_group_count_null_group_and_total(spark):
    df = spark.createDataFrame([("x",), (None,), (None,)], "k string")
    assert dict(rel.group_count(df, ["k"]).collect()) == {"x": 1, None: 2}
    assert rel.group_count(df).collect()[0]["count"] == 3


def test_distinct_values_includes_null(spark):
    df = spark.createDataFrame([("x",), (None,), ("x",), ("X",)], "g string")
    assert sorted(rel.distinct_values(df, "g").collect(), key=str) == sorted(
        [("x",), ("X",), (None,)], key=str)


def test_order_by_direction_any_case(spark):
    df = spark.createDataFrame([(1,), (3,), (2,)], "v int")
    assert [r.v for r in rel.order_by(df, "v", "DeSc").collect()] == [3, 2, 1]
    assert [r.v for r in rel.order_by(df, "v", "whatever").collect()] == [1, 2, 3]


def test_union_all_by_position(spark):
    a = spark.createDataFrame([(1, "a")], "x int, y string")
    b = spark.createDataFrame([("b", 2)], "y string, x int").select("x", "y")
    c = spark.createDataFrame([(1, "a")], "p int, q string")
    out = rel.union_all(a, b, c)
    assert out.columns == ["x", "y"] and out.count() == 3
    with pytest.raises(ValueError):
        rel.union_all()


def test_latest_per_key_null_lowest_and_ties(spark):
    df = spark.createDataFrame(
        [(1, None, "Verify", "t"), (1, None, "Analyze", "t"), (2, 5, "A", "x"), (2, 5, "B", "a"),
         (2, 5, "B", "a"), (3, None, "Z", "z"), (3, 1, "A", "a")],
        "k int, m int, state string, title string")
    out = {r.k: (r.m, r.state, r.title) for r in rel.latest_per_key(df, ["k"], ["m", "state", "title"]).collect()}
    assert out == {1: (None, "Verify", "t"), 2: (5, "B", "a"), 3: (1, "A", "a")}
