"""Physical plans of the core jobs: pushdown, pruning, no Python and no all-pairs joins."""

import pytest

import compare
from journey_attribution.plans import jobs

CORE = ["sessions_by_customer_id", "conversions_by_customer_id", "paths_to_conversion", "paths_to_non_conversion",
        "path_summary", "channel_counts", "lookback_touch_pairs", "path_attribution_fractions"]


def formatted(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_plan_shape(spark, name):
    tables = jobs.shop_tables(spark, compare.data_dir("sf0.001"))
    lazy = {"sessions_by_customer_id": lambda: tables.sessions, "conversions_by_customer_id": lambda: tables.conversions}
    df = (lazy.get(name) or getattr(tables, name, None) or (lambda: getattr(jobs, name)(spark, compare.data_dir("sf0.001"))))()
    text = plan_text(df)
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in text, banned
    scans = df._jdf.queryExecution().executedPlan().toString()
    assert "page_urlquery" not in scans and "useragent" not in scans


def test_touch_scan_filters_and_rank_limit(spark):
    df = jobs.shop_tables(spark, compare.data_dir("sf0.001")).sessions
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    pushed = [line for line in formatted(spark, df).splitlines() if "PushedFilters" in line]
    assert pushed and "GreaterThanOrEqual(derived_tstamp" in pushed[0] and "In(page_urlhost" in pushed[0]
    assert "EqualTo(event,page_view)" in pushed[0]


def test_conversion_scan_filters(spark):
    df = jobs.shop_tables(spark, compare.data_dir("sf0.001")).conversions
    pushed = [line for line in formatted(spark, df).splitlines() if "PushedFilters" in line]
    assert "GreaterThan(tr_total,0.0)" in pushed[0] and "LessThan(derived_tstamp" in pushed[0]
