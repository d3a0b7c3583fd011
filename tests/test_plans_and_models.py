"""Physical-plan properties, ticket report details, the group model and approximate reports."""

import datetime as dt

import duckdb
from pyspark.sql import functions as F

from tablework.plans import catalog, purchases, store_events, tickets
from tablework.plans.ticket_groups import train_and_evaluate
from tablework.plans.tickets import current_tickets
from tablework.session import read_table

from tabledata import data_dir


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark):
    df = store_events.top_apps_per_storefront(spark, data_dir("sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,install)]" in plan
    assert "ReadSchema: struct<event_id:bigint,storefront_id:int,app_id:bigint,event_type:string>" in plan


def test_no_python_in_report_plans(spark):
    for fn in (store_events.franchise_daily_installs, store_events.search_term_counts,
               catalog.title_camel_split, store_events.shelf_position_histogram):
        plan = plan_of(fn(spark, data_dir("sf0.001")))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dimension_joins_are_broadcast(spark):
    df = purchases.steps_purchases_by_country(spark, data_dir("sf0.001"))
    genre = store_events.genre_daily_installs(spark, data_dir("sf0.001"))
    genre.collect()
    assert "BroadcastHashJoin" in genre._jdf.queryExecution().executedPlan().toString()
    assert df.count() > 0


def test_partial_aggregation_before_shuffle(spark):
    df = store_events.app_daily_active_accounts(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "partial_count" in plan


def test_ticket_ids_sort_as_text(spark):
    t0 = dt.datetime(2026, 6, 1)
    schema = read_table(spark, data_dir("sf0.001"), "tickets").schema
    # Two ticket versions made up for the test.
    rows = [(9, "nine", "Data Ops", "MR", "Analyze", t0, t0, 1, None, None, None),
            (10, "ten", " data ops ", "MR", "analyze ", t0, None, 2, "None", "", "None")]
    df = spark.createDataFrame(rows, schema)
    out = tickets.report_rows(tickets.team_tickets(current_tickets(df)).where(
        F.lower(F.trim("state")) == "analyze"), F.lit(None).cast("string")).collect()
    assert [r.ID for r in out] == ["<ticket://problem/10> ten", "<ticket://problem/9> nine"]
    assert [(r.Assignee, r.Event, r.Remarks, r.Platform) for r in out] == [("", "", "", "TD")] * 2


def test_group_model_accuracy_on_holdout(spark):
    current = current_tickets(read_table(spark, data_dir("sf0.01"), "tickets"))
    fitted = train_and_evaluate(current)
    assert fitted.holdout_size > 0
    assert fitted.holdout_accuracy >= 0.6


def exact(sql, folder):
    con = duckdb.connect()
    for t in ("store_events", "bundle_usage"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(folder)}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_approx_distinct_within_error(spark):
    got = {(r.day, r.app_id): r.accounts_est
           for r in store_events.approx_app_daily_accounts(spark, data_dir("sf0.01")).collect()}
    want = {(d, a): n for d, a, n in exact(
        "SELECT CAST(epoch_ms(time_ms) AS DATE), app_id, count(DISTINCT account_id) FROM store_events GROUP BY 1, 2",
        "sf0.01")}
    assert got.keys() == want.keys()
    errors = [abs(got[k] - n) for k, n in want.items()]
    assert all(e <= max(2, 0.1 * want[k]) for e, k in zip(errors, want))
    close = sum(e <= max(1, 0.05 * want[k]) for e, k in zip(errors, want))
    assert close >= 0.95 * len(want)


def test_approx_quantiles_within_rank_error(spark):
    got = {r.bundle_code: (r.p50, r.p90, r.p99)
           for r in store_events.approx_device_quantiles(spark, data_dir("sf0.01")).collect()}
    rows = exact("SELECT bundle_code, list(device_count ORDER BY device_count) FROM bundle_usage "
                 "WHERE device_count IS NOT NULL GROUP BY 1", "sf0.01")
    assert set(got) == {b for b, _ in rows}
    for bundle, values in rows:
        n = len(values)
        for q, v in zip((0.5, 0.9, 0.99), got[bundle]):
            first = values.index(v) + 1
            last = n - values[::-1].index(v)
            assert first - 0.01 * n <= q * n <= last + 0.01 * n


def test_top_search_terms_within_error(spark):
    got = {r.term: r.searches_est for r in store_events.approx_top_search_terms(spark, data_dir("sf0.01")).collect()}
    counts = {r.term: r.searches for r in store_events.search_term_counts(spark, data_dir("sf0.01")).collect()}
    total = sum(counts.values())
    assert len(got) == min(20, len(counts))
    assert all(abs(got[t] - counts[t]) <= 0.005 * total for t in got)
    twentieth = sorted(counts.values(), reverse=True)[min(19, len(counts) - 1)]
    assert all(t in got for t, c in counts.items() if c > twentieth + 0.01 * total)


def test_backfill_scan_is_pruned_and_periods_broadcast(spark, tmp_path):
    from tablework.plans import backfill as bf

    spans = bf.periods("2026-07-01", "2026-07-14", "week")
    events = read_table(spark, data_dir("sf0.001"), "store_events")
    src = events.where(bf.dated_range_filter("dt", spans)).select("dt", "app_id")
    tagged = bf.tag_periods(spark, src, F.to_date("dt"), spans)
    plan = tagged._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "GreaterThanOrEqual(dt,2026-07-01)" in plan and "LessThan(dt,2026-07-15)" in plan
    assert "ReadSchema: struct<dt:string,app_id:bigint>" in plan
