"""Install, seller, backlog, growth and provider-code jobs on rows made up by hand."""

import datetime as dt
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tablework.operators.asof import join_in_force
from tablework.operators.pairs import count_together
from tablework.plans import backfill, calendars, installs, provider_codes, tickets, visits
from tablework.plans.sql import StatementError

DAY = 86_400_000
APPS = "app_id long, seller_name string, updated_at timestamp_ntz"


def test_pairs_are_counted_in_groups_of_any_size(spark):
    rng = random.Random(3)
    groups = {g: rng.sample(range(40), rng.choice([1, 2, 5, 30])) for g in range(30)}
    rows = [(g, i) for g, items in groups.items() for i in items]
    want = {}
    for items in groups.values():
        for pair in combinations(sorted(items), 2):
            want[pair] = want.get(pair, 0) + 1
    frame = spark.createDataFrame([*rows, *rows[:50], (None, 1), (1, None)], "g long, i long")
    for block in (4, 1000):
        assert {(r.a, r.b): r.groups for r in count_together(frame, "g", "i", block).collect()} == want


def test_versions_in_force_equal_a_search_per_fact(spark):
    rng = random.Random(4)
    versions = [(rng.randrange(4), rng.randrange(-50, 100), rng.choice(["a", "b", None])) for _ in range(40)]
    facts = [(i, rng.randrange(6), rng.randrange(-80, 120)) for i in range(300)]
    best = lambda rows: max(rows, key=lambda v: (v[1], v[2] is not None, v[2] or ""))[2]
    for span in (7, 1000):
        out = join_in_force(spark.createDataFrame(facts, "id long, k long, t long"), spark.createDataFrame(versions, "k long, s long, name string"),
                            "k", "t", "s", ["name"], span)
        assert out.columns == ["id", "k", "t", "name"] and out.count() == 300
        for i, k, t, name in out.collect():
            own = [v for v in versions if v[0] == k]
            known = [v for v in own if v[1] <= t] or [v for v in own if v[1] == min(o[1] for o in own)]
            assert facts[i] == (i, k, t) and name == (best(known) if known else None)


def test_backlog_follows_every_version(spark, tmp_root):
    day = lambda n, hour=12: dt.datetime(2026, 3, n, hour)
    made = [(1, "t", "Analyze", day(1), None), (1, "t", "Closed", day(1), day(3)), (1, "t", " analyze", day(1), day(5)),
            (2, "t", "Verify", day(2), None), (2, "t", "Analyze", day(2), day(2, 13)), (2, "t", "Analyze", day(2), day(2, 13)),
            (3, "t", "Closed", day(6), None)]
    rows = [(i, title, " Data Ops", "MR", state, a, b) for i, title, state, a, b in made]
    schema = "ticket_id long, title string, component string, component_version string, state string, created_at timestamp_ntz, modified_at timestamp_ntz"
    spark.createDataFrame(rows, schema).write.parquet(tmp_root + "/tickets.parquet")
    got = {(r.day.day, r.state): r.tickets for r in tickets.ticket_daily_backlog(spark, tmp_root).collect()}
    assert got == {(1, "analyze"): 1, (2, "analyze"): 2, (3, "analyze"): 1, (4, "analyze"): 1, (5, "analyze"): 2, (6, "analyze"): 2}


def test_a_failing_statement_names_its_period_and_stops_the_load(spark, tmp_root):
    statements = [("a", "SELECT 1 AS x"), ("a", "SELECT x + 1 AS x FROM a WHERE period_start = :period_start"),
                  ("b", "SELECT CAST(assert_true(day(:period_start) < 2) AS INT) AS x")]
    with pytest.raises(StatementError) as error:
        backfill.load_tables(spark, statements, {"a": "x int", "b": "x int"}, "2026-06-01", "2026-06-03", "day", tmp_root)
    assert (error.value.label, error.value.period) == ("b", dt.date(2026, 6, 2))
    assert sorted((r.period_start.day, r.x) for r in spark.read.parquet(tmp_root + "/a").collect()) == [(1, 1), (1, 2), (2, 1), (2, 2)]


def test_provider_codes_are_merged_and_unreadable_rows_set_aside(spark, tmp_root):
    names = "file_name string, sheet_name string, row_num int, plan_code string, provider_number string, provider_id string, program string, sub_program string, start_date string, end_date string"
    row = lambda n, start, end, program="7", provider=None: ("f", "s", n, "01", "002", provider, program, None, start, end)
    rows = [row(1, "2026-01-02", None), row(2, "01/02/2026", None), row(3, "2026-01-02", "12/31/9999", "12345"), row(4, "2026-02-30", None),
            row(5, "2026-01-02", "soon"), row(6, "2026-1-2", None), row(7, "2026-01-02 ", None), row(8, None, None), row(9, "2026-01-02", None, "")]
    frame = spark.createDataFrame(rows, names)
    for _ in range(2):
        codes, rejected = provider_codes.load_provider_codes(frame, tmp_root + "/c", tmp_root + "/r")
    day = dt.date(2026, 1, 2)
    assert {(r.program, r.start_date, r.end_date, r.sheet_rows) for r in codes.collect()} == {
        ("0007", day, None, 2), ("12345", day, dt.date(9999, 12, 31), 1), ("0000", day, None, 1)}
    assert sorted(tuple(r) for r in rejected.collect()) == [r for r in rows if r[2] in (4, 5, 6, 7, 8)]


def test_followed_within_equals_a_search_per_fact(spark):
    rng = random.Random(9)
    facts = [(i, rng.randrange(3), rng.randrange(200)) for i in range(200)]
    later = [(rng.randrange(4), rng.randrange(200)) for _ in range(12)]
    out = installs.followed_within(spark.createDataFrame(facts, "id long, k long, t long"), spark.createDataFrame(later, "k long, t long"), "k", "t", 9, "hit")
    for i, k, t, hit in out.collect():
        assert hit == any(a == k and t <= b <= t + 9 for a, b in later)
    assert out.select(F.count("*")).first()[0] == 200


def test_free_slots_lie_between_busy_ones(spark, tmp_root):
    day = dt.date(2026, 8, 3)
    busy = [("a", "7:30", "09:00"), ("a", " 9:20", "12:00"), ("a", "10:00", "11:00"), ("b", "9:00", None), ("b", "10:00", "10:00"),
            ("c", "06:00", "17:31"), ("d", "08:30", "17:30")]
    rows = [(i, key, "A", day, a, b) for i, (key, a, b) in enumerate(busy)]
    spark.createDataFrame(rows, "slot_id long, cal_key string, owner string, slot_day date, start_hm string, end_hm string").write.parquet(tmp_root + "/busy_slots.parquet")
    got = sorted((r.cal_key, r.start_hm, r.end_hm, r.minutes) for r in calendars.calendar_free_slots(spark, tmp_root).collect())
    assert got == [("a", "12:00", "18:00", 360), ("b", "08:00", "18:00", 600), ("d", "08:00", "08:30", 30), ("d", "17:30", "18:00", 30)]
