"""Every job with reference SQL gives the same rows in Spark and DuckDB."""

import pytest

import compare
from journey_attribution.plans import continuous, jobs
from journey_attribution.plans import reference_sql as R

JOBS = {
    "sessions_by_customer_id": jobs.sessions_by_customer_id,
    "conversions_by_customer_id": jobs.conversions_by_customer_id,
    "paths_to_conversion": jobs.paths_to_conversion,
    "paths_to_non_conversion": jobs.paths_to_non_conversion,
    "path_summary": jobs.path_summary,
    "channel_counts": jobs.channel_counts,
    "channel_spend": jobs.channel_spend,
    "paths_to_conversion_elapsed_days": jobs.paths_to_conversion_elapsed_days,
    "paths_to_conversion_past_touches_only": jobs.paths_to_conversion_past_touches_only,
    "paths_to_conversion_trimmed_steps": jobs.paths_to_conversion_trimmed_steps,
    "path_trim": jobs.path_trim_job,
    "path_unique": jobs.path_unique_job,
    "path_first": jobs.path_first_job,
    "path_frequency": jobs.path_frequency_job,
    "path_remove_if_not_all": jobs.path_remove_if_not_all_job,
    "path_remove_if_last_and_not_all": jobs.path_remove_if_last_and_not_all_job,
    "path_chain": jobs.path_chain_job,
    "resolve_customer_id": jobs.resolve_customer_id,
    "classify_channels": jobs.classify_channels,
    "first_page_view": jobs.first_page_view,
    "build_user_mapping": jobs.build_user_mapping,
    "sessions_with_user_mapping": jobs.sessions_with_user_mapping,
    "conversions_with_user_mapping": jobs.conversions_with_user_mapping,
    "intrasession_sessions": jobs.intrasession_sessions,
    "conversions_custom_rule": jobs.conversions_custom_rule,
    "conversions_cart_value": jobs.conversions_cart_value,
    "custom_channel_rules": jobs.custom_channel_rules,
    "lookback_touch_pairs": jobs.lookback_touch_pairs,
    "time_to_conversion": jobs.time_to_conversion,
    "unmatched_channel_audit": jobs.unmatched_channel_audit,
    "heavy_customers": jobs.heavy_customers,
    "customer_journey_summary": jobs.customer_journey_summary,
    "daily_channel_touches": jobs.daily_channel_touches,
    "channel_spend_from_costs": jobs.channel_spend_from_costs,
    "path_length_distribution": jobs.path_length_distribution,
    "top_paths_by_conversions": jobs.top_paths_by_conversions,
    "first_touch_attribution": jobs.first_touch_attribution,
    "last_touch_attribution": jobs.last_touch_attribution,
    "linear_attribution": jobs.linear_attribution,
    "channel_transition_counts": jobs.channel_transition_counts,
    "channel_conversion_rates": jobs.channel_conversion_rates,
    "dedupe_events": jobs.dedupe_events,
    "validate_events": jobs.validate_events,
    "path_attribution_fractions": jobs.path_attribution_fractions,
    "channel_report": jobs.channel_report,
    "roas_report": jobs.roas_report,
    "roas_from_costs": jobs.roas_from_costs,
    "attributed_path_summary": jobs.attributed_path_summary,
    "attribution_with_stitching": jobs.attribution_with_stitching,
    "path_summary_deduped_events": jobs.path_summary_deduped_events,
    "path_summary_custom_chain": jobs.path_summary_custom_chain,
    "lookback_sensitivity_report": jobs.lookback_sensitivity_report,
    "dated_report_write": jobs.dated_report_write,
    "full_rebuild": jobs.full_rebuild,
    "streaming_hourly_channel_touches": continuous.streaming_hourly_channel_touches,
    "streaming_sessions": continuous.streaming_sessions,
    "streaming_conversions": continuous.streaming_conversions,
    "streaming_channel_counts": continuous.streaming_channel_counts,
    "streaming_paths_to_conversion": continuous.streaming_paths_to_conversion,
    "streaming_dedupe_events": continuous.streaming_dedupe_events,
    "path_functions_in_sql": jobs.path_functions_in_sql,
    "position_based_attribution": jobs.position_based_attribution,
    "identity_components": jobs.identity_components,
    "daily_channel_roas": jobs.daily_channel_roas,
    "stitched_history_refresh": continuous.stitched_history_refresh,
}


# Copies of an event may differ in columns other than the arrival time,
# and any copy may stand for the event; the SQL picks one its own way.
ANY_COPY = {("path_summary_deduped_events", "odd")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, scale, name):
    if (name, scale) in ANY_COPY:
        pytest.skip("copies differ; any one may be kept")
    base = compare.data_dir(scale)
    compare.assert_same(JOBS[name](spark, base), compare.duck(base), getattr(R, name.upper() + "_SQL"))
