"""End-to-end scenario: a handful of hand-made events through every derived table.

Rows are made up for the test.  Each exercises one rule: the scan range,
first views, ties, off-host conversions, the lookback edge, empty and NULL
customers, duplicate conversions.
"""

from datetime import date

import pytest
from pyspark.sql import functions as F

from events import make_events, ts
from journey_attribution.config import AttributionConfig
from journey_attribution.operators import channels, paths
from journey_attribution.plans.pipeline import build_tables

CFG = AttributionConfig(window_start=date(2024, 3, 10), window_end=date(2024, 3, 20), touch_hosts=("shop",),
                        lookback_days=7)

# (user_id, domain_userid, domain_sessionid, time, event, host, medium, source, campaign, tr_total)
ROWS = [
    ("1", "a", "a1", "03-05 09:00", "page_view", "shop", "cpc", "x", "brand", None),
    ("1", "a", "a1", "03-05 09:05", "page_view", "shop", "email", "x", None, None),
    ("1", "a", "a2", "03-08 10:00", "page_view", "shop", "email", "x", None, None),
    ("1", "a", "a3", "03-11 10:00", "page_view", "shop", "email", "x", None, None),
    ("1", "a", "a3", "03-11 12:00", "transaction", "pay", None, None, None, 100.0),
    ("1", "a", "a4", "03-11 18:00", "page_view", "shop", "organic", "x", None, None),
    ("1", "a", "a5", "03-12 08:00", "page_view", "shop", "referral", "x", None, None),
    ("1", "a", "a6", "03-19 09:00", "transaction", "shop", None, None, None, 50.0),
    ("", "b", "b1", "03-12 10:00", "page_view", "shop", None, "(direct)", None, None),
    ("2", "b", "b1", "03-12 10:30", "transaction", "shop", None, None, None, 30.0),
    (None, "c", "c1", "03-01 23:59", "page_view", "shop", "email", "x", None, None),
    (None, "c", "c2", "03-02 00:00", "page_view", "shop", "display", "x", "prospect", None),
    (None, "c", "c3", "03-15 10:00", "page_view", "other", "email", "x", None, None),
    (None, "c", "c3", "03-15 10:01", "page_view", "shop", "referral", "x", None, None),
    (None, "c", "c3", "03-15 10:09", "transaction", "shop", None, None, None, 0.0),
    (None, "c", "c4", "03-21 00:00", "transaction", "shop", None, None, None, 80.0),
    ("3", "d", "d1", "03-20 10:00", "page_view", "shop", "social", "youtube", None, None),
    ("3", "d", "d1", "03-20 10:00", "page_view", "shop", "cpc", "x", None, None),
    ("3", "d", "d1", "03-20 23:59", "transaction", "shop", None, None, None, 20.0),
    ("3", "d", "d1", "03-20 23:59", "transaction", "shop", None, None, None, 20.0),
    (None, None, "n1", "03-14 10:00", "page_view", "shop", "email", "x", None, None),
]


@pytest.fixture(scope="module")
def events(spark):
    cols = ["user_id", "domain_userid", "domain_sessionid", "derived_tstamp", "event", "page_urlhost",
            "mkt_medium", "mkt_source", "mkt_campaign", "tr_total"]
    dicts = []
    for r in ROWS:
        d = dict(zip(cols, r))
        d["derived_tstamp"] = ts("2024-" + d["derived_tstamp"])
        dicts.append(d)
    return make_events(spark, dicts)


def conv_paths(df):
    return {(r["customerId"], r["conversionTimestamp"].strftime("%m-%d %H:%M"), r["revenue"]): (r["path"], r["transformedPath"])
            for r in df.collect()}


def test_sessions_and_conversions(spark, events):
    t = build_tables(events, CFG)
    sessions = t.sessions.collect()
    assert len(sessions) == 11
    assert sorted(r["visitStartTimestamp"].strftime("%m-%d %H:%M") for r in sessions) == sorted(
        ["03-05 09:00", "03-08 10:00", "03-11 10:00", "03-11 18:00", "03-12 08:00", "03-12 10:00", "03-02 00:00",
         "03-15 10:01", "03-20 10:00", "03-20 10:00", "03-14 10:00"])
    conv = t.conversions.collect()
    assert sorted(r["revenue"] for r in conv) == [20.0, 20.0, 30.0, 50.0, 100.0]
    counts = channels.channel_counts(t.sessions).groupBy("channel").agg(F.sum("number_of_events").alias("n"))
    got = {r["channel"]: r["n"] for r in counts.collect()}
    assert len(got) == 8 and got["Email"] == 3 and got["Referral"] == 2
    assert t.channel_spend().count() == 8
    assert {r["spend"] for r in t.channel_spend().collect()} == {10000.0}


def test_paths_and_summary(spark, events):
    t = build_tables(events, CFG)
    assert conv_paths(t.paths_to_conversion()) == {
        ("u1", "03-11 12:00", 100.0): ("Paid_Search_Brand > Email > Email > Organic_Search",
                                        "Paid_Search_Brand > Email > Organic_Search"),
        ("u1", "03-19 09:00", 50.0): ("Referral", "Referral"),
        ("u2", "03-12 10:30", 30.0): ("", ""),
        ("u3", "03-20 23:59", 20.0): ("Other_Advertising > Other_Advertising > Video > Video", "Other_Advertising > Video"),
    }
    non = {r["customerId"]: (r["path"], r["transformedPath"]) for r in t.paths_to_non_conversion().collect()}
    assert non == {"fb": ("Direct", "Direct"), "fc": ("Referral", "Referral"), None: ("", "")}
    summary = {r["transformedPath"]: (r["conversions"], r["nonConversions"], r["revenue"]) for r in t.path_summary().collect()}
    assert summary == {
        "Paid_Search_Brand > Email > Organic_Search": (1, 0, 100.0),
        "Referral": (1, 1, 50.0),
        "": (1, 1, 30.0),
        "Other_Advertising > Video": (1, 0, 20.0),
        "Direct": (0, 1, None),
    }


def test_elapsed_days(spark, events):
    t = build_tables(events, CFG.with_(day_mode="elapsed"))
    got = conv_paths(t.paths_to_conversion())
    assert got[("u1", "03-11 12:00", 100.0)][0] == "Paid_Search_Brand > Email > Email > Organic_Search > Referral"
    assert got[("u1", "03-19 09:00", 50.0)][0] == "Email > Organic_Search > Referral"


def test_past_touches_only(spark, events):
    got = conv_paths(build_tables(events, CFG.with_(exclude_future_touches=True)).paths_to_conversion())
    assert got[("u1", "03-11 12:00", 100.0)][0] == "Paid_Search_Brand > Email > Email"


def test_step_limit_trims_path_only(spark, events):
    t = build_tables(events, CFG.with_(lookback_steps=2))
    got = conv_paths(t.paths_to_conversion())
    assert got[("u1", "03-11 12:00", 100.0)] == ("Email > Organic_Search", "Paid_Search_Brand > Email > Organic_Search")
    base = {tuple(r) for r in build_tables(events, CFG).path_summary().collect()}
    assert {tuple(r) for r in t.path_summary().collect()} == base


def test_intrasession(spark, events):
    sessions = build_tables(events, CFG.with_(intrasession_channels=True)).sessions.collect()
    times = sorted(r["visitStartTimestamp"].strftime("%m-%d %H:%M") for r in sessions)
    assert "03-05 09:05" in times and "03-12 10:00" not in times
    assert len(sessions) == 11


def test_user_mapping(spark, events):
    mapping = spark.createDataFrame([("b", "2", None)], "domain_userid string, user_id string, start_tstamp timestamp")
    t = build_tables(events, CFG, mapping)
    got = conv_paths(t.paths_to_conversion())
    assert got[("u2", "03-12 10:30", 30.0)] == ("Direct", "Direct")
    non = {r["customerId"] for r in t.paths_to_non_conversion().collect()}
    assert "fb" not in non


def test_user_mapping_duplicates_and_null_login(spark, events):
    # A cookie mapped twice yields two rows; a matched NULL login gives a NULL customer.
    mapping = spark.createDataFrame([("c", "7", None), ("c", "8", None), ("b", None, None)],
                                    "domain_userid string, user_id string, start_tstamp timestamp")
    t = build_tables(events, CFG, mapping)
    customers = [r["customerId"] for r in t.sessions.collect()]
    assert customers.count("u7") == 2 and customers.count("u8") == 2
    assert customers.count(None) == 2 and "fb" not in customers


def test_bucketed_join_equals_plain_join(spark, events):
    """The time-bucketed lookback join gives the same pairs as a plain one."""
    t = build_tables(events, CFG)
    for cfg in (CFG, CFG.with_(day_mode="elapsed"), CFG.with_(lookback_days=0), CFG.with_(lookback_days=40)):
        pairs = paths.lookback_join(t.conversions, "conversionTimestamp", t.sessions, cfg, how="inner")
        got = sorted((r["customerId"], r["conversionTimestamp"], r["__touch_ts"]) for r in pairs.collect())
        conv, sess = t.conversions.collect(), t.sessions.collect()
        want = []
        for c in conv:
            for s in sess:
                if c["customerId"] is None or c["customerId"] != s["customerId"]:
                    continue
                a, b = c["conversionTimestamp"], s["visitStartTimestamp"]
                if cfg.day_mode == "calendar":
                    ok = 0 <= (a.date() - b.date()).days <= cfg.lookback_days
                else:
                    secs = (a - b).total_seconds()
                    ok = -86400 < secs < (cfg.lookback_days + 1) * 86400
                if ok:
                    want.append((c["customerId"], a, b))
        assert got == sorted(want), cfg


def test_config_validation():
    with pytest.raises(ValueError):
        AttributionConfig(window_start=date(2024, 3, 10), window_end=date(2024, 3, 1), touch_hosts=("shop",))
    with pytest.raises(ValueError):
        AttributionConfig(window_start=date(2024, 3, 1), window_end=date(2024, 3, 2), touch_hosts=())
    with pytest.raises(ValueError):
        CFG.with_(path_transforms=(("shuffle", None),))
    with pytest.raises(ValueError):
        CFG.with_(path_transforms=(("trim", None),))
    assert CFG.with_(path_transforms=(("Unique_Path", None),)).path_transforms == (("unique", None),)


def test_run_start_collection_equals_full_paths(spark):
    """Collecting run starts gives the same collapsed paths as collecting every touch.

    The rows are made up: one heavy customer with long single-channel
    stretches, time ties between channels, and two identical conversions.
    """
    base = [("7", "h", f"s{k}", f"2024-03-{10 + k // 40:02d} {k % 24:02d}:{k % 60:02d}", "page_view", "shop",
             "email" if (k // 7) % 3 else "referral", "x", None, None) for k in range(200)]
    ties = [("7", "h", "t1", "2024-03-14 05:00", "page_view", "shop", m, "x", None, None) for m in ("email", "organic")]
    conv = [("7", "h", "c1", "2024-03-15 12:00", "transaction", "shop", None, None, None, 40.0)] * 2
    other = [("8", "g", "g1", "2024-03-13 09:00", "page_view", "shop", "cpc", "x", "brand", None)]
    cols = ["user_id", "domain_userid", "domain_sessionid", "derived_tstamp", "event", "page_urlhost",
            "mkt_medium", "mkt_source", "mkt_campaign", "tr_total"]
    rows = []
    for r in base + ties + conv + other:
        d = dict(zip(cols, r))
        d["derived_tstamp"] = ts(d["derived_tstamp"])
        rows.append(d)
    t = build_tables(make_events(spark, rows), CFG)
    full = {(r["customerId"], r["conversionTimestamp"], r["revenue"]): r["transformedPath"]
            for r in t.paths_to_conversion().collect()}
    runs = {(r["customerId"], r["conversionTimestamp"], r["revenue"]): r["transformedPath"]
            for r in paths.collapsed_conversion_paths(t.conversions, t.sessions, CFG).collect()}
    assert runs == full and len(full) == 1
    full_non = {r["customerId"]: r["transformedPath"] for r in t.paths_to_non_conversion().collect()}
    runs_non = {r["customerId"]: r["transformedPath"]
                for r in paths.collapsed_non_conversion_paths(t.conversions, t.sessions, CFG).collect()}
    assert runs_non == full_non and "u8" in full_non
