"""Ready-made jobs over a folder of raw tables.

Each job takes a SparkSession and the folder that holds ``web_events``,
``user_mapping``, ``channel_costs`` and ``planned_spend`` as Parquet, runs
with the shop's settings (``SHOP``) and returns a DataFrame.  Jobs that
store tables write them below the cluster's shared folder
(``spark.checkpoint.dir``) in a versioned store, so a rerun replaces the
previous result atomically.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journey_attribution.config import AttributionConfig
from journey_attribution.functions.paths import (path_exposure, path_first, path_frequency,
                                                  path_remove_if_last_and_not_all, path_remove_if_not_all,
                                                  path_render, path_trim, path_unique, apply_chain)
from journey_attribution.functions.paths import register_sql_functions
from journey_attribution.operators import (attribution, channels, events, identity, insights, markov, models, paths, reports,
                                           shapley)
from journey_attribution.plans import pipeline
from journey_attribution.plans.pipeline import Tables, build_tables
from journey_attribution.session import shared_dir
from journey_attribution.sources import tables as src
from journey_attribution.sources.store import TableStore, read_dated, write_dated

# The shop's run: a 30-day conversion window, both shop hosts, a 30-day
# calendar lookback and the exposure transform.
SHOP = AttributionConfig(
    window_start=date(2017, 7, 3),
    window_end=date(2017, 8, 1),
    touch_hosts=("www.shop.example", "shop.example"),
    lookback_days=30,
    lookback_steps=0,
    path_transforms=(("exposure", None),),
)


def table_store(spark: SparkSession, area: str = "tables") -> TableStore:
    """The versioned store below the cluster's shared folder."""
    return TableStore(spark, f"{shared_dir(spark)}/journey_attribution/{area}")


def stored(spark: SparkSession, name: str, table: DataFrame, area: str = "tables") -> DataFrame:
    """Replace a stored table and read back the version just written, whatever other runs write meanwhile."""
    return spark.read.parquet(table_store(spark, area).write(name, table))


def shop_tables(spark: SparkSession, base_dir: str, cfg: AttributionConfig = SHOP, mapping: bool = False,
                **hooks) -> Tables:
    ev = src.read_web_events(spark, base_dir)
    um = src.read_user_mapping(spark, base_dir) if mapping else None
    return build_tables(ev, cfg, um, **hooks)


def reused_summary(t: Tables) -> DataFrame:
    """The path summary of a run, computed once for jobs that read it several times.

    A reliable checkpoint in the shared folder cuts its lineage, so later
    joins read the small stored summary instead of rebuilding every path.
    """
    shared_dir(t.sessions.sparkSession)
    return t.path_summary().checkpoint(eager=True)


def sessions_by_customer_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel-labelled touches: first page view of each session on the shop hosts."""
    return stored(spark, "sessions_by_customer_id", shop_tables(spark, base_dir).sessions)


def conversions_by_customer_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive-total conversions in the window, with customer and revenue."""
    return stored(spark, "conversions_by_customer_id", shop_tables(spark, base_dir).conversions)


def paths_to_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each conversion's ordered channels in the 30-day lookback, raw and collapsed."""
    return stored(spark, "paths_to_conversion", shop_tables(spark, base_dir).paths_to_conversion())


def paths_to_non_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each non-converting customer's channels before its last touch."""
    return stored(spark, "paths_to_non_conversion", shop_tables(spark, base_dir).paths_to_non_conversion())


def path_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversions, non-conversions and revenue per transformed path."""
    return stored(spark, "path_summary", shop_tables(spark, base_dir).path_summary())


def channel_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Touches per channel, campaign, source and medium, sorted."""
    return channels.in_order(stored(spark, "channel_counts", shop_tables(spark, base_dir).channel_counts()))


def channel_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Placeholder spend of 10000 for every observed channel."""
    return stored(spark, "channel_spend", shop_tables(spark, base_dir).channel_spend())


# --- identity -----------------------------------------------------------

def resolve_customer_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw event with its customer key."""
    return events.resolve_customer_id(src.read_web_events(spark, base_dir))


def build_user_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cookie's latest non-empty login, stored as a table."""
    return stored(spark, "user_mapping", identity.build_user_mapping(src.read_web_events(spark, base_dir)))


def sessions_with_user_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Touches with anonymous cookies resolved to logins through the mapping table."""
    return shop_tables(spark, base_dir, mapping=True).sessions


def conversions_with_user_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversions with anonymous cookies resolved through the mapping table."""
    return shop_tables(spark, base_dir, mapping=True).conversions


def attribution_with_stitching(spark: SparkSession, base_dir: str) -> DataFrame:
    """Path summary from identity-stitched touches and conversions; all five tables stored."""
    t = shop_tables(spark, base_dir, mapping=True)
    t = Tables(stored(spark, "sessions_by_customer_id", t.sessions, "stitched"),
               stored(spark, "conversions_by_customer_id", t.conversions, "stitched"), t.cfg)
    summary = paths.path_summary(stored(spark, "paths_to_conversion", t.paths_to_conversion(), "stitched"),
                                 stored(spark, "paths_to_non_conversion", t.paths_to_non_conversion(), "stitched"))
    return stored(spark, "path_summary", summary, "stitched")


def identity_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cookies grouped into people through shared logins in events and the mapping."""
    edges = identity.identity_edges(src.read_web_events(spark, base_dir), src.read_user_mapping(spark, base_dir))
    return identity.identity_components(spark, edges)


# --- touches and conversions under other settings ------------------------

def intrasession_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every campaign-tagged view becomes a touch, not only each session's first."""
    return shop_tables(spark, base_dir, SHOP.with_(intrasession_channels=True)).sessions


def conversions_custom_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every transaction event in the window is a conversion, whatever its total."""
    return shop_tables(spark, base_dir, predicate="event = 'transaction'").conversions


def conversions_cart_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversions valued by the first checkout context's cart value."""
    return shop_tables(spark, base_dir, value=events.first_cart_value()).conversions


def trimmed_tag_rules(medium, source, campaign):
    """A short rule list on trimmed, lower-cased medium and source."""
    m, s = F.lower(F.trim(medium)), F.lower(F.trim(source))
    return [
        (m.isin("cpc", "ppc"), "Search_Paid"),
        (m.isin("social", "paid_social"), "Social"),
        (m.isin("email", "e-mail"), "Email"),
        ((s == "(direct)") | (m == "(none)"), "Direct"),
    ]


def custom_channel_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Touch counts per channel under a user rule list instead of the default one."""
    sessions = shop_tables(spark, base_dir, rules=trimmed_tag_rules, fallback="Other").sessions
    return sessions.groupBy("channel").agg(F.count(F.lit(1)).alias("number_of_events"))


def classify_channels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel of every distinct medium, source and campaign, with its event count."""
    return channels.classify_tag_combinations(src.read_web_events(spark, base_dir))


def first_page_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """First page view time of every tracker session and how many views share it."""
    return events.first_view_summary(src.read_web_events(spark, base_dir))


# --- paths under other settings ------------------------------------------

def paths_to_conversion_elapsed_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversion paths with the lookback counted in whole 24-hour periods."""
    return shop_tables(spark, base_dir, SHOP.with_(day_mode="elapsed")).paths_to_conversion()


def paths_to_conversion_past_touches_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversion paths without touches later than the conversion."""
    return shop_tables(spark, base_dir, SHOP.with_(exclude_future_touches=True)).paths_to_conversion()


def paths_to_conversion_trimmed_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversion paths limited to their last four touches; the summary path stays whole."""
    return shop_tables(spark, base_dir, SHOP.with_(lookback_steps=4)).paths_to_conversion()


def path_summary_custom_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary after dropping unmatched channels (unless alone), then collapsing repeats."""
    cfg = SHOP.with_(path_transforms=(("remove_if_not_all", "Unmatched_Channel"), ("exposure", None)))
    return shop_tables(spark, base_dir, cfg).path_summary()


def lookback_touch_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversion paired with each touch inside its lookback."""
    t = shop_tables(spark, base_dir)
    return reports.lookback_touch_pairs(t.conversions, t.sessions, SHOP)


def _transformed(spark: SparkSession, base_dir: str, transform) -> DataFrame:
    """Each conversion path's key with one transform of its untrimmed list."""
    p = shop_tables(spark, base_dir).conversion_paths()
    return p.select(*paths.CONVERSION_KEY, path_render(transform(F.col("channels"))).alias("transformedPath"))


def path_trim_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last three channels of every conversion path."""
    return _transformed(spark, base_dir, lambda p: path_trim(p, 3))


def path_unique_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The identity transform: every conversion path unchanged."""
    return _transformed(spark, base_dir, path_unique)


def path_first_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each channel's first occurrence in every conversion path."""
    return _transformed(spark, base_dir, path_first)


def path_frequency_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct channels of every conversion path with their counts."""
    return _transformed(spark, base_dir, path_frequency)


def path_remove_if_not_all_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direct removed from every conversion path unless it is all there is."""
    return _transformed(spark, base_dir, lambda p: path_remove_if_not_all(p, "Direct"))


def path_remove_if_last_and_not_all_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trailing run of Direct removed from every conversion path unless it is the whole path."""
    return _transformed(spark, base_dir, lambda p: path_remove_if_last_and_not_all(p, "Direct"))


def path_chain_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collapse repeats, then keep the last four steps, of every conversion path."""
    p = shop_tables(spark, base_dir).conversion_paths()
    out = apply_chain(p, "channels", "chained", (("exposure", None), ("trim", 4)))
    return out.select(*paths.CONVERSION_KEY, path_render("chained").alias("transformedPath"))


def path_functions_in_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven path functions registered in SQL and applied to every conversion path."""
    register_sql_functions(spark)
    shop_tables(spark, base_dir).conversion_paths().createOrReplaceTempView("conversion_channel_lists")
    return spark.sql("""
        SELECT customerId, conversionTimestamp, revenue,
               array_join(path_trim(channels, 3), ' > ') AS p_trim,
               array_join(path_unique(channels), ' > ') AS p_unique,
               array_join(path_exposure(channels), ' > ') AS p_exposure,
               array_join(path_first(channels), ' > ') AS p_first,
               array_join(path_frequency(channels), ' > ') AS p_frequency,
               array_join(path_remove_if_not_all(channels, 'Direct'), ' > ') AS p_remove_if_not_all,
               array_join(path_remove_if_last_and_not_all(channels, 'Direct'), ' > ') AS p_remove_if_last_and_not_all
        FROM conversion_channel_lists""")


# --- attribution ----------------------------------------------------------

def path_attribution_fractions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leave-one-out credit fractions of every converting path."""
    t = shop_tables(spark, base_dir)
    return t.fractions(reused_summary(t))


def attributed_path_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The path summary widened with one credit column per channel, stored as a new table."""
    t = shop_tables(spark, base_dir)
    summary = reused_summary(t)
    wide = attribution.attributed_path_summary(summary, t.fractions(summary))
    return stored(spark, "attributed_path_summary", wide)


def channel_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attributed conversions and revenue per channel."""
    t = shop_tables(spark, base_dir)
    return t.channel_report(reused_summary(t))


def roas_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel report with planned spend and return on ad spend, stored."""
    t = shop_tables(spark, base_dir)
    report = attribution.roas_report(t.channel_report(reused_summary(t)), src.read_planned_spend(spark, base_dir))
    return stored(spark, "roas_report", report)


def channel_spend_from_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window spend per channel from classified daily cost lines, stored as channel_spend."""
    spend = channels.channel_spend_from_costs(src.read_channel_costs(spark, base_dir), SHOP)
    return stored(spark, "channel_spend", spend)


def roas_from_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROAS report whose spend comes from the classified cost lines."""
    spend = channels.channel_spend_from_costs(src.read_channel_costs(spark, base_dir), SHOP)
    t = shop_tables(spark, base_dir)
    return attribution.roas_report(t.channel_report(reused_summary(t)), spend)


SUGGESTED_LOOKBACKS = (7, 14, 30)


def lookback_sensitivity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel reports under lookbacks of 7, 14 and 30 days, side by side, from one scan of the events."""
    shared_dir(spark)
    ev = events.attribution_events(src.read_web_events(spark, base_dir),
                                   SHOP.with_(lookback_days=max(SUGGESTED_LOOKBACKS))).checkpoint()
    reports = []
    for days in SUGGESTED_LOOKBACKS:
        t = build_tables(ev, SHOP.with_(lookback_days=days))
        reports.append(t.channel_report(reused_summary(t)).select(F.lit(days).cast("int").alias("lookback_days"), "*"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def first_touch_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """All credit to the first channel of each conversion path."""
    return attribution.first_touch(shop_tables(spark, base_dir).conversion_totals())


def last_touch_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """All credit to the last channel of each conversion path."""
    return attribution.last_touch(shop_tables(spark, base_dir).conversion_totals())


def linear_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal credit to every touch of each conversion path."""
    return attribution.linear(shop_tables(spark, base_dir).conversion_totals())


def position_based_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """40% of each conversion to its first touch, 40% to its last, 20% over the rest."""
    return attribution.position_based(shop_tables(spark, base_dir).conversion_totals())


def attribution_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversions and revenue per channel under each attribution model, side by side.

    The totals of conversion paths and the summary are checkpointed once and every
    model reads them.  Markov credit has no revenue of its own and shows
    NULL revenue.
    """
    t = shop_tables(spark, base_dir)
    shared_dir(spark)
    conv = t.conversion_totals().checkpoint(eager=True)
    summary = reused_summary(t)
    transitions = reports.transition_counts(*t.transformed_paths())
    results = {
        "leave_one_out": t.channel_report(summary),
        "shapley": shapley.exact_shapley(summary),
        "markov": markov.markov_removal_attribution(transitions).select(
            "channel", "conversions", F.lit(None).cast("double").alias("revenue")),
        "first_touch": attribution.first_touch(conv),
        "last_touch": attribution.last_touch(conv),
        "linear": attribution.linear(conv),
        "position_based": attribution.position_based(conv),
    }
    frames = [df.select(F.lit(model).alias("model"), "channel", F.col("conversions").cast("double").alias("conversions"),
                        F.col("revenue").cast("double").alias("revenue"))
              for model, df in results.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def daily_channel_roas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attributed revenue per conversion day and channel against that day's classified ad cost."""
    t = shop_tables(spark, base_dir)
    summary = reused_summary(t)
    spend = channels.daily_spend_from_costs(src.read_channel_costs(spark, base_dir), SHOP)
    return attribution.daily_roas(t.transformed_paths()[0], t.fractions(summary), spend)


def channel_transition_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moves between consecutive path states, with start and end states."""
    t = shop_tables(spark, base_dir)
    return reports.transition_counts(*t.transformed_paths())


def markov_removal_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel credit from removal effects in a first-order chain of the paths."""
    return markov.markov_removal_attribution(channel_transition_counts(spark, base_dir))


def shapley_attribution_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel credit by exact Shapley values over channel coalitions."""
    return shapley.exact_shapley(reused_summary(shop_tables(spark, base_dir)))


def sampled_shapley_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel credit by Shapley values estimated from sampled channel orderings."""
    return shapley.sampled_shapley(reused_summary(shop_tables(spark, base_dir)))


def conversion_propensity_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic model of conversion on per-channel touch counts; weights stored."""
    t = shop_tables(spark, base_dir)
    weights = models.fit_propensity(models.training_rows(t.conversion_totals(), t.non_conversion_totals()))
    return stored(spark, "conversion_propensity_weights", weights)


def learned_channel_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel credit shared by the weights of the conversion propensity model."""
    t = shop_tables(spark, base_dir)
    conv = t.conversion_totals()
    weights = models.fit_propensity(models.training_rows(conv, t.non_conversion_totals()))
    return models.learned_attribution(conv, weights)


# --- reports ----------------------------------------------------------------

def path_length_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many converting and non-converting paths have each length."""
    t = shop_tables(spark, base_dir)
    return reports.path_length_distribution(t.conversion_totals(), t.non_conversion_totals())


def top_paths_by_conversions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty transformed paths with the most conversions."""
    return reports.top_paths_by_conversions(shop_tables(spark, base_dir).path_summary())


def time_to_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds from each conversion's earliest matching touch to the conversion."""
    t = shop_tables(spark, base_dir)
    return reports.time_to_conversion(t.conversions, t.sessions, SHOP)


def unmatched_channel_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketing tags no channel rule recognises, with their touch counts."""
    return channels.unmatched_tags(shop_tables(spark, base_dir).sessions)


def heavy_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hundred customers with the most touches."""
    return reports.heavy_customers(shop_tables(spark, base_dir).sessions)


def customer_journey_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Touches, conversions, revenue and time span per customer."""
    t = shop_tables(spark, base_dir)
    return reports.customer_journey_summary(t.sessions, t.conversions)


def channel_conversion_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often the paths containing each channel converted."""
    return reports.channel_conversion_rates(shop_tables(spark, base_dir).path_summary())


def daily_channel_touches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Touches and distinct customers per day and channel."""
    return channels.daily_channel_touches(shop_tables(spark, base_dir).sessions)


def approx_customers_per_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct customers per channel from mergeable sketches."""
    return channels.approx_customers_per_channel(shop_tables(spark, base_dir).sessions)


def approx_path_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of conversion path length."""
    return reports.approx_path_length_quantiles(shop_tables(spark, base_dir).conversion_totals())


# --- stored tables ------------------------------------------------------------

def validate_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check raw events; store usable rows and a quarantine with reasons; count each status."""
    ev = src.read_web_events(spark, base_dir)
    labelled = ev.withColumn("status", events.event_status(ev))
    quarantined = stored(spark, "web_events_quarantine", labelled.where(F.col("status") != "valid"), "validated").select("status")
    valid = (stored(spark, "web_events_valid", labelled.where(F.col("status") == "valid").drop("status"), "validated")
             .select(F.lit("valid").alias("status")))
    return valid.unionByName(quarantined).groupBy("status").agg(F.count(F.lit(1)).alias("rows"))


#: Bytes of event files whose rows one task sorts to find re-sends: some 150 MB in memory.
DEDUPE_BYTES = 16 << 20


def _stored_unique_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the events without re-sends. Large tables get more partitions than Spark's setting."""
    wanted = src.table_bytes(spark, base_dir, "web_events") // DEDUPE_BYTES
    more = wanted if wanted > int(spark.conf.get("spark.sql.shuffle.partitions")) else None
    return stored(spark, "web_events", events.dedupe_events(src.read_web_events(spark, base_dir), more), "deduped")


def dedupe_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracker re-sends removed: one stored row per event_id, its first arrival."""
    return _stored_unique_events(spark, base_dir).select("event_id", "collector_tstamp", "copies")


def path_summary_deduped_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Path summary built from events with re-sends removed (deduplicated events stored first)."""
    return build_tables(_stored_unique_events(spark, base_dir), SHOP).path_summary()


def full_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild and store the seven derived tables and the ROAS report; row count per table."""
    store = table_store(spark)
    written = pipeline.full_rebuild(spark, src.read_web_events(spark, base_dir), SHOP, store,
                                    planned_spend=src.read_planned_spend(spark, base_dir))
    return pipeline.row_counts(spark, written)


def full_rebuild_own_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full rebuild with the user's own conversions, values, channels and ad costs; the resulting ROAS report.

    Every transaction in the window converts, worth its cart value, and spend
    comes from daily cost lines labelled with the same channel rules.
    """
    own = {"rules": trimmed_tag_rules, "fallback": "Other"}
    spend = channels.channel_spend_from_costs(src.read_channel_costs(spark, base_dir), SHOP, **own)
    written = pipeline.full_rebuild(
        spark, src.read_web_events(spark, base_dir), SHOP, table_store(spark, "own_rules"), channel_spend=spend,
        predicate="event = 'transaction'", value=events.first_cart_value(), **own)
    return spark.read.parquet(written["roas_report"])


def dated_report_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the ROAS report under the window end date and return that date's stored rows."""
    t = shop_tables(spark, base_dir)
    report = attribution.roas_report(t.channel_report(reused_summary(t)), src.read_planned_spend(spark, base_dir))
    store = table_store(spark)
    write_dated(store, "roas_report_by_date", SHOP.window_end, report)
    return read_dated(store, "roas_report_by_date", SHOP.window_end)


# --- campaigns, cohorts and revenue --------------------------------------

def campaign_roas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credit, cost and return per campaign, those that earned nothing included."""
    t = shop_tables(spark, base_dir)
    return insights.campaign_roas(t.conversions, t.sessions, src.read_channel_costs(spark, base_dir), SHOP)


def revenue_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each transaction row ends up between recorded sales and attributed revenue."""
    return insights.revenue_reconciliation(src.read_web_events(spark, base_dir), shop_tables(spark, base_dir).sessions, SHOP)


def acquisition_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """What customers bought in the weeks after a channel first brought them."""
    return insights.acquisition_cohorts(src.read_web_events(spark, base_dir), SHOP)


def campaign_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracker sessions cut where the marketing channel changes."""
    return insights.campaign_visits(src.read_web_events(spark, base_dir), SHOP)
