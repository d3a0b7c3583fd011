import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablework.functions import text as T


def col_values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_newlines(spark):
    assert col_values(spark, ["a\nb", "a\r\nb", None], T.strip_newlines) == ["a b", "a\r b", None]


def test_split_camel_case_examples(spark):
    got = col_values(spark, ["BlueRiverV", "ABCNews", "ABC18", "tipOfDay", "ABC DEF", "FooBAR\n",
                             "FooBAR\r", None], T.split_camel_case)
    assert got == ["Blue River V", "ABCNews", "", "Of Day", "DEF", "Foo BAR", "Foo", None]


def python_camel(s):
    return " ".join(re.findall(r"([A-Z]+$|[A-Z]+[a-z]+)", s))


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="AbCdEz \n\r9é", max_size=12), min_size=1, max_size=20))
def test_split_camel_case_matches_python_model(spark, values):
    assert col_values(spark, values, T.split_camel_case) == [python_camel(v) for v in values]


def test_zero_pad_examples(spark):
    got = col_values(spark, ["7", "12345", "-5", "", None, " 12"], T.zero_pad)
    assert got == ["0007", "12345", "00-5", "0000", None, "0 12"]


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="0123-x ", max_size=7), min_size=1, max_size=20))
def test_zero_pad_matches_format(spark, values):
    assert col_values(spark, values, T.zero_pad) == ["{:0>4}".format(v) for v in values]


def test_replace_many_example(spark):
    rules = [("cat", "dog"), ("DOG", "fox"), ("a.b", "$1"), ("été", "x")]
    got = col_values(spark, ["Cat a.b axb ÉTÉ", None], lambda c: T.replace_many(c, rules))
    assert got == ["fox $1 axb x", None]


def test_replace_many_repeated_key_and_backslash(spark):
    rules = [("x", "1"), ("y", "2"), ("x", "c:\\tmp\\$0"), ("", "z")][:3]
    got = col_values(spark, ["xy"], lambda c: T.replace_many(c, rules))
    assert got == ["c:\\tmp\\$02"]


def python_replace(s, rules):
    merged = {}
    for old, new in rules:
        merged[old] = new
    for old, new in merged.items():
        s = re.sub(re.escape(old), lambda _m: new, s, flags=re.IGNORECASE)
    return s


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="aAbB.$\\é", min_size=1, max_size=3), min_size=1, max_size=4),
       st.lists(st.text(alphabet="aAbB.$\\éÉ ", max_size=10), min_size=1, max_size=8))
def test_replace_many_matches_python_model(spark, olds, values):
    rules = [(o, o[::-1] + "$") for o in olds]
    assert col_values(spark, values, lambda c: T.replace_many(c, rules)) == [
        python_replace(v, rules) for v in values]


def test_long_rule_lists_fold_the_same_way(spark):
    rules = [(f"w{i}", f"w{i + 1}") for i in range(250)] + [("a.b", "$1"), ("W", "v")]
    values = ["w0 and W0 a.b", "nothing", None, "w7w3"]
    got = col_values(spark, values, lambda c: T.replace_many(c, rules))
    assert got == [python_replace(v, rules) if v is not None else None for v in values]


def test_blocks_and_marker_counts(spark):
    df = spark.createDataFrame([("x<s>a<e>y<s>c<e><s>d",), ("",), (None,)], "t string")
    rows = df.select(T.extract_blocks("t", "<s>", "<e>").alias("b"),
                     T.marker_count("t", "<s>").alias("s"), T.marker_count("t", "<e>").alias("e")).collect()
    assert rows[0] == (["<s>a", "<s>c"], 3, 2)
    assert rows[1] == ([], 0, 0)
    assert rows[2] == (None, None, None)


def test_alpha_and_alphabetical(spark):
    df = spark.createDataFrame([(w,) for w in ["almost", "Billowy", "hello", "ab1", "", "été"]], "w string")
    got = [tuple(r) for r in df.select(T.is_alpha_word("w"), T.is_alphabetical("w")).collect()]
    assert got == [(True, True), (True, True), (True, False), (False, None), (False, None), (False, None)]


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="abcxyzAZ1é", max_size=6), min_size=1, max_size=20))
def test_alphabetical_matches_python_model(spark, words):
    def model(w):
        low = w.lower()
        if not low or not all("a" <= ch <= "z" for ch in low):
            return None
        return list(low) == sorted(low)
    assert col_values(spark, words, T.is_alphabetical) == [model(w) for w in words]


def test_clean_people(spark):
    # Printed person objects and names made up for the test.
    def wrap(name):
        return None if name is None else "<Person id=1234567 " + name + ">"
    rows = [(wrap("a"), wrap("b")), (None, wrap("b")), (wrap("a"), wrap("a")), (None, None),
            ("None", ""), (wrap("Zoë"), "None")]
    df = spark.createDataFrame(rows, "o string, r string")
    assert [r[0] for r in df.select(T.clean_people("o", "r")).collect()] == ["a,b", "b", "a,a", "", "", "Zoë"]


def test_grep_lines(spark):
    df = spark.createDataFrame([("f", "a report\r\nweekly report\nreport x\n"), ("g", None), ("h", "")],
                               "file_path string, text string")
    out = T.grep_lines(df, "text", "report", "weekly", keep=["file_path"]).collect()
    assert [tuple(r) for r in out] == [("f", 1, "a report\r"), ("f", 3, "report x")]


def test_tokens(spark):
    df = spark.createDataFrame([(" a\tb\r\nc  d ",), (None,)], "t string")
    assert [r[0] for r in df.select(T.tokens("t")).collect()] == [["a", "b", "c", "d"], None]


def test_quote_regex_handles_backslash_e():
    assert re.fullmatch(T.quote_regex(r"a\Eb.c"), r"a\Eb.c")
