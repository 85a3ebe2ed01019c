"""Stored, streaming and incremental jobs: their laws and agreement with batch results."""

import math
import os
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

import compare
from journey_attribution.plans import continuous, jobs
from journey_attribution.plans.pipeline import build_tables
from journey_attribution.sources.store import TableStore, read_dated, write_dated


def rows(df):
    return Counter(tuple(compare._norm(v, 6) for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def small():
    return compare.data_dir("sf0.001")


def test_validate_counts_add_up(spark, small):
    counts = {r["status"]: r["rows"] for r in jobs.validate_events(spark, small).collect()}
    total = spark.read.parquet(os.path.join(small, "web_events.parquet")).count()
    assert sum(counts.values()) == total and "valid" in counts


def test_schema_check_rejects_mistyped_column(spark, tmp_path):
    from journey_attribution.sources import tables as src
    bad = tmp_path / "web_events.parquet"
    spark.createDataFrame([("x", 1)], "event_id string, derived_tstamp int").write.parquet(str(bad))
    with pytest.raises(src.SchemaMismatch):
        src.read_web_events(spark, str(tmp_path))


def test_dedupe_copies_sum_and_rerun(spark, small):
    first = jobs.dedupe_events(spark, small)
    total = spark.read.parquet(os.path.join(small, "web_events.parquet")).count()
    assert first.agg(F.sum("copies")).first()[0] == total
    assert first.count() == first.select("event_id").distinct().count()
    assert rows(jobs.dedupe_events(spark, small)) == rows(first)


def test_full_rebuild_counts_and_rerun(spark, small):
    counts = {r["table_name"]: r["rows"] for r in jobs.full_rebuild(spark, small).collect()}
    assert len(counts) == 8
    assert counts["sessions_by_customer_id"] == jobs.sessions_by_customer_id(spark, small).count()
    again = {r["table_name"]: r["rows"] for r in jobs.full_rebuild(spark, small).collect()}
    assert again == counts
    store = jobs.table_store(spark)
    assert rows(store.read("path_summary")) == rows(jobs.path_summary(spark, small))
    stored = [tuple(r) for r in store.read("channel_counts").collect()]
    keys = [(r[0], -r[4]) for r in stored]
    assert keys == sorted(keys)


def test_store_ignores_uncommitted_versions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write("t", spark.range(3))
    # A newer version folder without a commit marker, as a stopped write leaves it.
    spark.range(10).write.parquet(f"{tmp_path}/t/v-99999999999999999999-zzzz~stopped")
    assert store.read("t").count() == 3


def test_dated_store_replaces_one_date(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    a, b = date(2017, 7, 31), date(2017, 8, 1)
    write_dated(store, "r", a, spark.createDataFrame([("x", 1.0)], "channel string, v double"))
    write_dated(store, "r", b, spark.createDataFrame([("y", 2.0)], "channel string, v double"))
    write_dated(store, "r", b, spark.createDataFrame([("z", 3.0)], "channel string, v double"))
    got = sorted((str(r["report_date"]), r["channel"]) for r in read_dated(store, "r").collect())
    assert got == [("2017-07-31", "x"), ("2017-08-01", "z")]
    out = jobs.dated_report_write(spark, compare.data_dir("sf0.001"))
    assert out.select("report_date").distinct().collect()[0][0] == date(2017, 8, 1)


def test_build_user_mapping_matches_python(spark, small):
    ev = spark.read.parquet(os.path.join(small, "web_events.parquet")).collect()
    best = {}
    for r in ev:
        if r["domain_userid"] is None or r["derived_tstamp"] is None or not r["user_id"]:
            continue
        key = (r["derived_tstamp"], r["user_id"])
        if r["domain_userid"] not in best or key > best[r["domain_userid"]]:
            best[r["domain_userid"]] = key
    got = {r["domain_userid"]: r["user_id"] for r in jobs.build_user_mapping(spark, small).collect()}
    assert got == {k: v[1] for k, v in best.items()}


def test_identity_components_match_union_find(spark):
    base = compare.data_dir("sf0.01")
    ev = spark.read.parquet(os.path.join(base, "web_events.parquet")).select("domain_userid", "user_id").collect()
    um = spark.read.parquet(os.path.join(base, "user_mapping.parquet")).select("domain_userid", "user_id").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    cookies = set()
    for r in ev + um:
        if r["domain_userid"] is not None and r["user_id"]:
            cookies.add(r["domain_userid"])
            a, b = find(("c", r["domain_userid"])), find(("l", r["user_id"]))
            if a != b:
                parent[a] = b
    groups = {}
    for c in cookies:
        groups.setdefault(find(("c", c)), []).append(c)
    got = {r["domain_userid"]: r for r in jobs.identity_components(spark, base).collect()}
    assert set(got) == cookies
    for members in groups.values():
        for c in members:
            assert got[c]["component_id"] == min(members) and got[c]["cookies"] == len(members)


def test_approximate_queries_within_bounds(spark):
    base = compare.data_dir("sf0.01")
    exact = {r["channel"]: r["n"] for r in jobs.sessions_by_customer_id(spark, base).groupBy("channel")
             .agg(F.countDistinct("customerId").alias("n")).collect()}
    approx = {r["channel"]: r["customers"] for r in jobs.approx_customers_per_channel(spark, base).collect()}
    assert approx.keys() == exact.keys()
    for k in exact:
        assert abs(approx[k] - exact[k]) <= 0.05 * exact[k]
    lengths = sorted(len(r["channels"]) for r in jobs.shop_tables(spark, base).conversion_paths().collect())
    n = len(lengths)
    for r in jobs.approx_path_length_quantiles(spark, base).collect():
        rank = sum(1 for x in lengths if x <= r["path_length"])
        assert abs(rank - r["q"] * n) <= 0.01 * n or lengths[max(0, math.ceil(r["q"] * n) - 1)] == r["path_length"]


def test_lookback_sensitivity_conserves(spark, small):
    out = jobs.lookback_sensitivity_report(spark, small)
    assert {r[0] for r in out.select("lookback_days").distinct().collect()} <= {7, 14, 30}
    for days in (7, 14, 30):
        t = jobs.shop_tables(spark, small, jobs.SHOP.with_(lookback_days=days)).path_summary()
        want = t.where("transformedPath <> ''").agg(F.sum("conversions")).first()[0] or 0
        got = out.where(F.col("lookback_days") == days).agg(F.sum("conversions")).first()[0] or 0
        assert got == pytest.approx(want)


def test_streaming_jobs_equal_batch(spark, small):
    assert rows(continuous.streaming_sessions(spark, small)) == rows(jobs.sessions_by_customer_id(spark, small))
    assert rows(continuous.streaming_conversions(spark, small)) == rows(jobs.conversions_by_customer_id(spark, small))
    assert rows(continuous.streaming_channel_counts(spark, small)) == rows(jobs.channel_counts(spark, small))
    assert rows(continuous.streaming_paths_to_conversion(spark, small)) == rows(jobs.paths_to_conversion(spark, small))
    want = rows(jobs.dedupe_events(spark, small).select("event_id", "collector_tstamp"))
    assert rows(continuous.streaming_dedupe_events(spark, small)) == want
    # Running again resumes from the checkpoint and adds nothing.
    assert rows(continuous.streaming_conversions(spark, small)) == rows(jobs.conversions_by_customer_id(spark, small))


def test_streaming_hourly_counts(spark, small):
    got = continuous.streaming_hourly_channel_touches(spark, small)
    ev = spark.read.parquet(os.path.join(small, "web_events.parquet"))
    views = ev.where("event = 'page_view' AND derived_tstamp IS NOT NULL").count()
    totals = got.agg(F.sum("on_time"), F.sum("late")).first()
    assert totals[0] + totals[1] == views
    assert got.count() == got.select("hour", "channel").distinct().count()


def test_incremental_merge_equals_batch(spark, small):
    assert rows(continuous.incremental_sessions_merge(spark, small)) == rows(jobs.sessions_by_customer_id(spark, small))


def test_incremental_rerun_and_any_order(spark, small, tmp_path):
    from journey_attribution.sources import tables as src
    from journey_attribution.streaming.state import AttributionState, arrivals
    state = AttributionState(TableStore(spark, str(tmp_path)), jobs.SHOP, 4, with_paths=True)
    ev = src.read_web_events(spark, small)
    days = sorted(arrivals(ev))
    order = days[::2] + days[1::2][::-1]
    for d in order:
        state.merge(ev, d)
    state.merge(ev, days[len(days) // 2])
    assert rows(state.sessions()) == rows(jobs.sessions_by_customer_id(spark, small))
    assert rows(state.conversion_paths()) == rows(jobs.paths_to_conversion(spark, small))
    assert rows(state.summary()) == rows(jobs.path_summary(spark, small))


def test_daily_jobs_take_late_dates_and_late_rows(spark, small, tmp_path):
    """The feed grows between runs: by a date that comes after later ones, and by more rows of the last date."""
    events = spark.read.parquet(os.path.join(small, "web_events.parquet"))
    day = F.date_format("collector_tstamp", "yyyy-MM-dd")
    # The busiest date of July is the last one that has come.
    last = events.where("month(collector_tstamp) = 7").groupBy(day).count().orderBy(F.desc("count")).first()[0]
    seen = events.where(day <= last)
    earlier = seen.where(day < last).agg(F.max(day)).first()[0]
    missing = (day == earlier) | ((day == last) & (F.pmod(F.xxhash64("event_id"), F.lit(2)) == 0))
    assert seen.where(missing & (day == last)).count() and seen.where(missing & (day < last)).count()
    daily = (continuous.incremental_sessions_merge, continuous.incremental_path_summary_refresh, continuous.stitched_history_refresh)
    for part in (~missing, missing):
        seen.where(part).write.mode("append").parquet(f"{tmp_path}/web_events.parquet")
        found = [rows(job(spark, str(tmp_path))) for job in daily]
    whole = jobs.shop_tables(spark, str(tmp_path))
    assert found[0] == rows(whole.sessions)
    assert found[1] == rows(whole.path_summary())
    mapping = jobs.build_user_mapping(spark, str(tmp_path))
    assert found[2] == rows(build_tables(seen, jobs.SHOP, mapping).path_summary())


def test_spans_of_unmerged_dates():
    d = [datetime(2017, 7, k).date() for k in range(1, 7)]
    spans = continuous.unmerged_spans({x: 5 for x in d}, {d[1]: 5, d[2]: 4, d[5]: 9})
    assert spans == [(d[0], d[0]), (d[2], d[4])]


def test_model_comparison_conserves(spark, small):
    out = jobs.attribution_model_comparison(spark, small)
    totals = {r["model"]: r["c"] for r in out.groupBy("model").agg(F.sum("conversions").alias("c")).collect()}
    paths_df = jobs.shop_tables(spark, small).conversion_paths()
    non_empty = paths_df.where(F.size("channels") > 0).count()
    assert set(totals) == {"leave_one_out", "shapley", "markov", "first_touch", "last_touch", "linear",
                           "position_based"}
    for model, total in totals.items():
        assert total == pytest.approx(non_empty), model


def test_daily_roas_adds_up(spark, small):
    daily = jobs.daily_channel_roas(spark, small)
    report = jobs.channel_report(spark, small)
    spend = jobs.channel_spend_from_costs(spark, small)
    got = daily.agg(F.sum("conversions"), F.sum("revenue"), F.sum("spend")).first()
    want = report.agg(F.sum("conversions"), F.sum("revenue")).first()
    assert got[0] == pytest.approx(want[0]) and got[1] == pytest.approx(want[1])
    assert got[2] == pytest.approx(spend.agg(F.sum("spend")).first()[0])
    assert daily.count() == daily.select("day", "channel").distinct().count()


# Events made up for the tests below; columns not named are NULL.
def made_events(spark, rows):
    from journey_attribution.sources.tables import WEB_EVENTS_SCHEMA
    names = WEB_EVENTS_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], WEB_EVENTS_SCHEMA)


def view(k, day, cookie, session, user=None, hour=12, **more):
    at = datetime(2017, 7, day, hour)
    return {"event_id": f"e{k}", "event": "page_view", "collector_tstamp": at, "derived_tstamp": at, "user_id": user,
            "domain_userid": cookie, "domain_sessionid": session, "page_urlhost": "shop.example", "mkt_medium": "email", **more}


def sale(k, day, cookie, user=None):
    return {**view(k, day, cookie, "s", user, 13), "event": "transaction", "tr_total": 5.0, "page_urlhost": "shop.example"}


def test_dedupe_keeps_first_copy_over_files_and_restarts(spark, tmp_path):
    feed, day = tmp_path / "feed", datetime(2017, 7, 1)
    files = [[("a", 0), ("b", 0), ("a", -1)], [("a", 30), ("c", 1)], [("late", -60), ("b", 90)]]
    for k, rows_of_file in enumerate(files):
        made_events(spark, [{"event_id": i, "event": "page_view", "collector_tstamp": day + timedelta(days=n)}
                            for i, n in rows_of_file]).coalesce(1).write.mode("append").parquet(f"{feed}/{k}/web_events.parquet")
        got = {r["event_id"]: (r["collector_tstamp"] - day).days
               for r in feeds_after_restart(spark, tmp_path, feed).collect()}
    assert got == {"a": 0, "b": 0, "c": 1, "late": -60}


def feeds_after_restart(spark, tmp_path, feed):
    from journey_attribution.streaming import feeds
    store = TableStore(spark, f"{tmp_path}/out")
    feeds.start_dedupe(feeds.event_stream(spark, f"{feed}/*/web_events.parquet", "*.parquet"), store, f"{tmp_path}/checkpoint")
    return feeds.deduplicated_events(store)


def test_dedupe_sorts_rows_only_after_they_are_dealt_out(spark, small, capsys):
    from journey_attribution.operators import events as ev
    from journey_attribution.sources import tables as src
    unique = ev.dedupe_events(src.read_web_events(spark, small), 5)
    unique.explain()
    plan = capsys.readouterr().out
    # The plan lists a step above its input: nothing below the exchange sorts.
    above, below = plan.split("Exchange hashpartitioning(event_id")
    assert "Sort" in above and "Sort" not in below and ", 5)" in below
    assert rows(unique.select("event_id", "copies")) == rows(jobs.dedupe_events(spark, small).select("event_id", "copies"))


def test_large_tables_are_deduplicated_in_more_parts(spark, small, monkeypatch):
    want = rows(jobs.path_summary_deduped_events(spark, small))
    size = os.path.getsize(os.path.join(small, "web_events.parquet"))
    monkeypatch.setattr(jobs, "DEDUPE_BYTES", size // 20)
    assert rows(jobs.path_summary_deduped_events(spark, small)) == want
    assert len(jobs.table_store(spark, "deduped").read("web_events").inputFiles()) >= 20


def folder_of_events(spark, tmp_path):
    """A web_events table that is a folder of two files, as Spark writes tables."""
    made_events(spark, [view(1, 10, "c1", "s1"), view(2, 11, "c2", "s2"), sale(3, 12, "c1"), sale(4, 12, "c2")]
                ).repartition(2).write.parquet(f"{tmp_path}/web_events.parquet")
    return str(tmp_path)


def test_feed_counts_channels_of_a_table_in_several_files(spark, tmp_path):
    base = folder_of_events(spark, tmp_path)
    assert rows(continuous.streaming_channel_counts(spark, base)) == rows(jobs.channel_counts(spark, base))
    assert rows(continuous.streaming_sessions(spark, base)) == rows(jobs.sessions_by_customer_id(spark, base))


def test_feed_appends_conversions_of_a_table_in_several_files(spark, tmp_path):
    base = folder_of_events(spark, tmp_path)
    assert rows(continuous.streaming_conversions(spark, base)) == rows(jobs.conversions_by_customer_id(spark, base))


def test_feed_counts_hourly_views_of_a_table_in_several_files(spark, tmp_path):
    got = continuous.streaming_hourly_channel_touches(spark, folder_of_events(spark, tmp_path))
    assert sorted((r["hour"].day, r["on_time"], r["late"]) for r in got.collect()) == [(10, 1, 0), (11, 1, 0)]


def test_stopped_incremental_run_ends_like_a_whole_one(spark, tmp_path, monkeypatch):
    from journey_attribution.sources.store import BucketedTable
    from journey_attribution.streaming.state import AttributionState
    monkeypatch.setattr(continuous, "BACKLOG_DAYS", 5)
    # A late anonymous view displaces the signed-in first view of session s1.
    late = {**view(3, 10, "c1", "s1", None, 8), "collector_tstamp": datetime(2017, 7, 20)}
    events = made_events(spark, [view(1, 10, "c1", "s1", "7"), view(2, 11, "c2", "s2", "7"), late, sale(4, 12, "c2", "7"),
                                 view(5, 20, "c3", "s3"), sale(6, 20, "c3")])
    want = jobs.build_tables(events, jobs.SHOP)
    write, stops = BucketedTable.write, [0]

    for stop in range(1, 7):
        state = AttributionState(TableStore(spark, f"{tmp_path}/{stop}"), jobs.SHOP, 4)
        stops[0] = stop

        def stopping(self, *args):
            write(self, *args)
            stops[0] -= 1
            if stops[0] == 0:
                raise InterruptedError("stopped by the test")

        monkeypatch.setattr(BucketedTable, "write", stopping)
        with pytest.raises(InterruptedError):
            continuous.merge_new_arrivals(state, events)
        continuous.merge_new_arrivals(state, events)
        assert rows(state.sessions()) == rows(want.sessions)
        assert rows(state.conversion_paths()) == rows(want.paths_to_conversion())
        assert rows(state.summary()) == rows(want.path_summary())


def test_history_follows_a_login_in_any_order_and_after_stops(spark, tmp_path, monkeypatch):
    from journey_attribution.sources.store import BucketedTable
    from journey_attribution.streaming.stitching import StitchedHistory
    # Cookie a signs in as 7 after two anonymous visits and a sale, then as 8; b stays anonymous.
    events = made_events(spark, [view(1, 5, "a", "s1"), {**view(2, 5, "a", "s2", hour=14), "mkt_medium": "organic"}, sale(3, 5, "a"),
                                 view(4, 9, "a", "s3", "7"), view(5, 12, "a", "s4", "8"), view(6, 9, "b", "s5"),
                                 view(7, 9, None, "s6"), sale(8, 12, "c", "8")])

    def summary(history):
        return {(r["transformedPath"], r["conversions"], r["nonConversions"]) for r in history.store_summary().collect()}

    days = [datetime(2017, 7, d).date() for d in (12, 5, 9, 5)]
    history = StitchedHistory(TableStore(spark, f"{tmp_path}/order"), jobs.SHOP, 2)
    for day in days:
        history.merge(events, day)
    whole = StitchedHistory(TableStore(spark, f"{tmp_path}/whole"), jobs.SHOP, 2)
    whole.merge(events, min(days), max(days))
    assert summary(history) == summary(whole)
    keys = {r["customerId"] for r in whole.touches.read().select("customerId").collect()}
    assert keys == {"u7", "u8", "fb", None}

    write, left = BucketedTable.write, [3]

    def stopping(self, *args):
        write(self, *args)
        left[0] -= 1
        if left[0] == 0:
            raise InterruptedError("stopped by the test")

    # Stopped with logins, touches and conversions written, but no paths yet.
    history = StitchedHistory(TableStore(spark, f"{tmp_path}/stopped"), jobs.SHOP, 2)
    history.merge(events, days[1])
    monkeypatch.setattr(BucketedTable, "write", stopping)
    with pytest.raises(InterruptedError):
        history.merge(events, days[2], days[0])
    monkeypatch.setattr(BucketedTable, "write", write)
    history.merge(events, days[2], days[0])
    assert summary(history) == summary(whole)


def test_history_reads_events_four_times_a_run(spark, tmp_path):
    from journey_attribution.streaming.stitching import StitchedHistory
    events = made_events(spark, [view(1, 5, "a", "s1"), view(2, 9, "a", "s2", user="7"), sale(3, 9, "b"), view(4, 12, "b", "s3")])
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    history = StitchedHistory(TableStore(spark, str(tmp_path)), jobs.SHOP, 2)
    history.merge(events.mapInArrow(counted, events.schema), date(2017, 7, 5), date(2017, 7, 12))
    assert read.value <= 4 * 4
    assert sum(history.manifest.taken().values()) == 4 and len(history.manifest.taken()) == 3


def test_rebuild_counts_empty_tables(spark, tmp_path):
    from journey_attribution.plans import pipeline
    planned = spark.createDataFrame([("Email", 2.0)], "channel string, spend double")
    written = pipeline.full_rebuild(spark, made_events(spark, [view(1, 10, "c", "s")]), jobs.SHOP,
                                    TableStore(spark, str(tmp_path)), planned_spend=planned)
    counts = {r["table_name"]: r["rows"] for r in pipeline.row_counts(spark, written).collect()}
    assert len(counts) == 8 and counts["conversions_by_customer_id"] == 0 and counts["sessions_by_customer_id"] == 1


def test_rebuild_with_own_rules(spark, small):
    report = jobs.full_rebuild_own_rules(spark, small)
    store = jobs.table_store(spark, "own_rules")
    paths = store.read("path_summary").where("transformedPath <> ''")
    assert report.agg(F.sum("conversions")).first()[0] == pytest.approx(paths.agg(F.sum("conversions")).first()[0])
    labels = {"Search_Paid", "Social", "Email", "Direct", "Other"}
    assert {r[0] for r in store.read("channel_spend").select("channel").collect()} <= labels
    with pytest.raises(ValueError):
        jobs.shop_tables(spark, small, rules=lambda m, s, c: [(m == "x", "A > B")], fallback="Other")


def test_stored_tables_are_replaced(spark, small):
    store = jobs.table_store(spark)
    for name in ("sessions_by_customer_id", "conversions_by_customer_id", "paths_to_conversion", "paths_to_non_conversion",
                 "path_summary", "channel_counts", "channel_spend"):
        before = store.current_path(name)
        assert rows(getattr(jobs, name)(spark, small)) == rows(store.read(name))
        assert store.current_path(name) != before
    assert rows(jobs.channel_spend_from_costs(spark, small)) == rows(store.read("channel_spend"))
