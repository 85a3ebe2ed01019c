"""Paths and their totals under every kind of lookback, against single touches compared one by one."""

import itertools
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from journey_attribution.config import AttributionConfig
from journey_attribution.operators import paths

START = datetime(2024, 3, 1, tzinfo=timezone.utc)
DAY = timedelta(days=1)
SETTINGS = [{"day_mode": mode, "exclude_future_touches": past}
            for mode, past in itertools.product(("calendar", "elapsed"), (False, True))]


def _config(**settings):
    return AttributionConfig(window_start=START.date(), window_end=(START + 40 * DAY).date(), touch_hosts=("shop.example",), lookback_days=3, **settings)


def _matches(anchor, touch, cfg):
    if cfg.exclude_future_touches and touch > anchor:
        return False
    if cfg.day_mode == "calendar":
        return 0 <= (anchor.date() - touch.date()).days <= cfg.lookback_days
    return -DAY < anchor - touch < (cfg.lookback_days + 1) * DAY


@pytest.fixture(scope="module")
def rows():
    """Made-up touches and conversions at full and half hours, midnights and ties included."""
    rng = random.Random(8)

    def times(n):
        return [(rng.choice(["u1", "u2", None]), START + timedelta(minutes=30 * rng.randrange(12 * 48))) for _ in range(n)]

    touches = [(c, t, rng.choice("ABC")) for c, t in times(300)]
    conversions = [(c, t, 5.0) for c, t in times(60)]
    return touches, conversions + conversions[:10] + [("nobody", START, 1.0)]


@pytest.fixture(scope="module")
def tables(spark, rows):
    return (spark.createDataFrame(rows[0], "customerId string, visitStartTimestamp timestamp, channel string"),
            spark.createDataFrame(rows[1], "customerId string, conversionTimestamp timestamp, revenue double"))


@pytest.mark.parametrize("settings", SETTINGS)
def test_paths_hold_every_matching_touch(tables, rows, settings):
    cfg = _config(**settings)
    want = {}
    for key in rows[1]:
        found = sorted((t, ch) for c, t, ch in rows[0] if c is not None and c == key[0] and _matches(key[1], t, cfg))
        want[key] = [ch for _, ch in found for _ in range(rows[1].count(key))]
    sessions, conversions = tables

    def keyed(df, value):
        millis = {(k[0], int(k[1].timestamp()), k[2]): k for k in want}
        return {millis[r["customerId"], r["at"], r["revenue"]]: value(r)
                for r in df.withColumn("at", F.unix_seconds("conversionTimestamp")).collect()}

    assert keyed(paths.conversion_paths(conversions, sessions, cfg), lambda r: r["channels"]) == want
    collapsed = {k: " > ".join(c for c, _ in itertools.groupby(v)) for k, v in want.items()}
    assert keyed(paths.collapsed_conversion_paths(conversions, sessions, cfg), lambda r: r["transformedPath"]) == collapsed
    totals = keyed(paths.conversion_totals(conversions, sessions, cfg), lambda r: (
        r["touches"], r["first_channel"], r["last_channel"], {c["channel"]: c["touches"] for c in r["counts"]}))
    assert totals == {k: (len(v), v[0] if v else None, v[-1] if v else None, {c: v.count(c) for c in v}) for k, v in want.items()}


def test_a_busy_customer_needs_no_pairs(spark):
    sessions = spark.range(100_000).select(
        F.lit("u1").alias("customerId"), F.timestamp_seconds(F.lit(int(START.timestamp())) + F.col("id") * 30).alias("visitStartTimestamp"),
        F.when(F.col("id") % 50_000 == 7, "B").otherwise("A").alias("channel"))
    conversions = spark.range(1000).select(
        F.lit("u1").alias("customerId"), F.timestamp_seconds(F.lit(int(START.timestamp())) + F.col("id") * 3000).alias("conversionTimestamp"),
        F.lit(1.0).alias("revenue"))
    found = paths.collapsed_conversion_paths(conversions, sessions, _config(day_mode="elapsed")).groupBy("transformedPath").count()
    assert sum(r["count"] for r in found.collect()) == 1000


def test_totals_collect_no_touches(tables):
    sessions, conversions = tables
    totals = paths.conversion_totals(conversions, sessions, _config())
    plan = totals._jdf.queryExecution().optimizedPlan().toString()
    assert "visitStartTimestamp" in plan and plan.count("collect_list(") == 1  # the one list holds channel labels
