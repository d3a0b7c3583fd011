from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablework.operators.intervals import merge_intervals, pairwise_earliest, rank_within_groups


def merge_model(intervals):
    out = []
    for s, e in sorted(intervals):
        if out and s <= out[-1][1]:
            out[-1][1] = max(out[-1][1], e)
        else:
            out.append([s, e])
    return [tuple(x) for x in out]


def hm(t):
    h, m = t.split(":")
    return int(h) * 60 + int(m)


def test_merge_examples(spark):
    rows = [("k", hm(a), hm(b)) for a, b in [("08:00", "12:00"), ("09:00", "09:30"), ("10:00", "11:00")]]
    rows += [("j", hm(a), hm(b)) for a, b in [("09:00", "09:30"), ("10:30", "11:00"), ("13:00", "14:00"),
                                              ("08:00", "09:00"), ("10:15", "11:15")]]
    df = spark.createDataFrame(rows, "key string, s int, e int")
    got = sorted(tuple(r) for r in merge_intervals(df, ["key"], "s", "e").collect())
    assert got == [("j", hm("08:00"), hm("09:30")), ("j", hm("10:15"), hm("11:15")),
                   ("j", hm("13:00"), hm("14:00")), ("k", hm("08:00"), hm("12:00"))]


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from("ab"), st.integers(0, 40), st.integers(0, 10)), min_size=1,
                max_size=40))
def test_merge_matches_model(spark, raw):
    rows = [(k, s, s + d) for k, s, d in raw]
    df = spark.createDataFrame(rows, "key string, s int, e int")
    got = sorted(tuple(r) for r in merge_intervals(df, ["key"], "s", "e").collect())
    want = sorted((k, s, e) for k in "ab" for s, e in merge_model([(s, e) for kk, s, e in rows if kk == k]))
    assert got == want


def test_pairwise_example(spark):
    a = [("09:00", "09:30"), ("10:30", "11:00"), ("13:00", "14:00")]
    b = [("08:00", "09:00"), ("10:15", "11:15")]
    rows = [(i, "m", "A", hm(s), hm(e)) for i, (s, e) in enumerate(a)]
    rows += [(10 + i, "m", "B", hm(s), hm(e)) for i, (s, e) in enumerate(b)]
    rows += [(20, "n", "A", 1, 2)]
    df = spark.createDataFrame(rows, "id int, key string, owner string, s int, e int")
    got = sorted(tuple(r) for r in pairwise_earliest(df, ["key"], "owner", "A", "B", "s", "e",
                                                     ["s", "e", "id"]).collect())
    assert got == [("m", 1, hm("08:00"), hm("09:00")), ("m", 2, hm("10:15"), hm("11:00"))]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from("xyz"), st.integers(0, 5)), min_size=1, max_size=60))
def test_rank_within_groups_matches_sort(spark, raw):
    rows = [(i, g, v) for i, (g, v) in enumerate(raw)]
    df = spark.createDataFrame(rows, "id int, g string, v int")
    got = {(r.g, r.id): r.pos for r in rank_within_groups(df, ["g"], ["v", "id"], partitions=3).collect()}
    want = {}
    for g in "xyz":
        for pos, (v, i) in enumerate(sorted((v, i) for i, gg, v in rows if gg == g), start=1):
            want[(g, i)] = pos
    assert got == want


def test_hot_key_is_exact(spark):
    # One key holds most rows: many overlapping and disjoint slots on one day.
    rows = [("hot", (i * 7) % 1400, (i * 7) % 1400 + (i % 5)) for i in range(3000)]
    rows += [("cold", 10, 20), ("cold", 20, 30), ("cold", 40, 41)]
    df = spark.createDataFrame(rows, "key string, s int, e int")
    got = sorted(tuple(r) for r in merge_intervals(df, ["key"], "s", "e").collect())
    want = sorted([("hot", s, e) for s, e in merge_model([(s, e) for k, s, e in rows if k == "hot"])]
                  + [("cold", 10, 30), ("cold", 40, 41)])
    assert got == want
    ranked = rank_within_groups(spark.createDataFrame([(i, "hot" if i % 10 else "cold") for i in range(2000)],
                                                      "id int, g string"), ["g"], ["id"], partitions=6)
    by_group = {}
    for r in ranked.collect():
        by_group.setdefault(r.g, []).append((r.id, r.pos))
    for g, pairs in by_group.items():
        assert [p for _, p in sorted(pairs)] == list(range(1, len(pairs) + 1))
