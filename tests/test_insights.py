"""Campaign, visit, cohort and reconciliation reports: plain Python on the same rows, and sums that must agree."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

import compare
from journey_attribution.functions.channels import channel
from journey_attribution.functions.identity import customer_id
from journey_attribution.operators import events as ev
from journey_attribution.plans import jobs
from journey_attribution.sources import tables as src

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_visits_against_a_walk_through_each_session(spark, scale):
    base = compare.data_dir(scale)
    views = ev.candidate_views(src.read_web_events(spark, base), jobs.SHOP).withColumn("channel", channel()).collect()
    sessions = defaultdict(list)
    for r in views:
        sessions[r.domain_userid, r.domain_sessionid].append((r.derived_tstamp, bool(r.mkt_medium), r.channel))
    want = Counter()
    for key, rows in sessions.items():
        visits = []
        for at, tagged, label in sorted(rows):
            if not visits or tagged and label != visits[-1][0]:
                visits.append([label, at, at, 0])
            visits[-1][2:] = [at, visits[-1][3] + 1]
        want.update((*key, k, *v) for k, v in enumerate(visits, 1))
    assert Counter(map(tuple, jobs.campaign_visits(spark, base).collect())) == want


@pytest.mark.parametrize("scale", SCALES)
def test_cohorts_against_plain_python(spark, scale):
    base = compare.data_dir(scale)
    rows = src.read_web_events(spark, base).where("derived_tstamp IS NOT NULL").select(
        "*", customer_id().alias("customer"), channel().alias("channel"), F.to_date("derived_tstamp").alias("day")).collect()
    sessions = defaultdict(list)
    for r in rows:
        if r.event == "page_view" and r.page_urlhost in jobs.SHOP.touch_hosts:
            sessions[r.domain_userid, r.domain_sessionid].append(r)
    first = {}
    for views in sessions.values():
        start = min(r.derived_tstamp for r in views)
        for r in views:
            if r.derived_tstamp == start and r.customer is not None:
                first[r.customer] = min(first.get(r.customer, (start, r.channel, r.day)), (start, r.channel, r.day))
    monday = lambda d: d - timedelta(days=d.weekday())
    cohort = {c: (monday(day), label) for c, (_, label, day) in first.items()}
    size, sold = Counter(cohort.values()), defaultdict(list)
    for c, at, total, day in {(r.customer, r.derived_tstamp, r.tr_total, r.day) for r in rows if (r.tr_total or 0) > 0}:
        if c in cohort and monday(day) >= cohort[c][0]:
            sold[(*cohort[c], (monday(day) - cohort[c][0]).days // 7)].append((c, total))
    keys = {*sold, *((*k, 0) for k in size)}
    want = {k: (size[k[:2]], len({c for c, _ in sold[k]}), len(sold[k]), pytest.approx(sum(v for _, v in sold[k]))) for k in keys}
    got = {tuple(r[:3]): tuple(r[3:]) for r in jobs.acquisition_cohorts(spark, base).collect()}
    assert got == want and all(isinstance(k[0], date) for k in got)


@pytest.mark.parametrize("scale", SCALES)
def test_campaign_and_revenue_sums_agree(spark, scale):
    base = compare.data_dir(scale)
    paths = jobs.paths_to_conversion(spark, base)
    reached = paths.where("path <> ''").agg(F.count("*"), F.coalesce(F.sum("revenue"), F.lit(0.0))).first()
    campaigns = jobs.campaign_roas(spark, base)
    assert campaigns.count() == campaigns.select("medium", "source", "campaign").distinct().count()
    sums = campaigns.agg(F.sum("conversions"), F.sum("revenue"), F.sum("spend")).first()
    assert sums[0] == pytest.approx(reached[0]) and sums[1] == pytest.approx(reached[1])
    assert sums[2] == pytest.approx(jobs.channel_spend_from_costs(spark, base).agg(F.sum("spend")).first()[0])
    found = {r.status: r for r in jobs.revenue_reconciliation(spark, base).collect()}
    covered = src.read_web_events(spark, base).where("event = 'transaction' OR tr_total IS NOT NULL")
    assert sum(r.events for r in found.values()) == covered.count()
    assert found["attributed"].events == reached[0] and found["attributed"].amount == pytest.approx(reached[1])
    everything = paths.agg(F.sum("revenue")).first()[0]
    assert sum(found[k].amount for k in ("attributed", "no_touch") if k in found) == pytest.approx(everything)
