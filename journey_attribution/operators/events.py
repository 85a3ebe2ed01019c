"""Event-level operators: filters, first views, touches and conversions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journey_attribution.config import AttributionConfig
from journey_attribution.functions.channels import RuleBuilder, channel, default_rules, FALLBACK_CHANNEL
from journey_attribution.functions.identity import customer_id, has_login
from journey_attribution.functions.timeparts import within_dates
from journey_attribution.operators.identity import stitch_identity

SESSION_COLUMNS = ["customerId", "visitStartTimestamp", "channel", "referralPath", "campaign", "source", "medium"]
CONVERSION_COLUMNS = ["customerId", "conversionTimestamp", "revenue"]
# Event columns a touch needs, before the customer key is resolved.
VIEW_COLUMNS = ["user_id", "domain_userid", "domain_sessionid", "derived_tstamp",
                "refr_urlpath", "mkt_medium", "mkt_source", "mkt_campaign"]


def touch_window(events: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Events dated from window start minus (lookback + 1) days to window end.

    The extra day keeps every touch a conversion on the first window day can
    reach, in either day mode.
    """
    first = cfg.window_start - timedelta(days=cfg.lookback_days + 1)
    return events.where(within_dates("derived_tstamp", first, cfg.window_end))


def conversion_window(events: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Events whose UTC date lies in the conversion window, both ends included."""
    return events.where(within_dates("derived_tstamp", cfg.window_start, cfg.window_end))


def filter_hosts(events: DataFrame, hosts) -> DataFrame:
    """Exact, case-sensitive match of the page host."""
    return events.where(F.col("page_urlhost").isin(*hosts))


def filter_page_views(events: DataFrame) -> DataFrame:
    return events.where(F.col("event") == "page_view")


def first_page_views(views: DataFrame) -> DataFrame:
    """Every view at the earliest time of its (cookie, session); ties all kept.

    NULL cookie or session ids form a group of their own.  The rank filter
    lets Spark limit each group before the shuffle, so a very long session
    sends only its earliest rows across the network.
    """
    w = Window.partitionBy("domain_userid", "domain_sessionid").orderBy("derived_tstamp")
    return views.withColumn("__rank", F.rank().over(w)).where(F.col("__rank") == 1).drop("__rank")


def intrasession_touches(views: DataFrame) -> DataFrame:
    """Every view that carries a medium, instead of the first view per session."""
    return views.where(F.col("mkt_medium").isNotNull() & (F.col("mkt_medium") != ""))


def candidate_views(events: DataFrame, cfg: AttributionConfig, *more: str) -> DataFrame:
    """Page views on the touch hosts inside the scanned range, with ``more`` columns if wanted."""
    return filter_page_views(filter_hosts(touch_window(events, cfg), cfg.touch_hosts)).select(*VIEW_COLUMNS, *more)


def attribution_events(events: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """The rows and columns that touches and default conversions are made of.

    Store it when several runs with at most this lookback read the same events.
    """
    touch = (F.col("event") == "page_view") & F.col("page_urlhost").isin(*cfg.touch_hosts)
    return (touch_window(events, cfg).where(touch | positive_total(events))
            .select(*VIEW_COLUMNS, "event", "page_urlhost", "tr_total"))


def touch_views(events: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """The views that become touches, with raw event columns."""
    views = candidate_views(events, cfg)
    return intrasession_touches(views) if cfg.intrasession_channels else first_page_views(views)


def label_touches(views: DataFrame, customer: Column, rules: RuleBuilder = default_rules,
                  fallback: str = FALLBACK_CHANNEL) -> DataFrame:
    """Project views to the touches table: customer, time, channel and tags."""
    return views.select(
        customer.alias("customerId"),
        F.col("derived_tstamp").alias("visitStartTimestamp"),
        channel("mkt_medium", "mkt_source", "mkt_campaign", rules, fallback).alias("channel"),
        F.col("refr_urlpath").alias("referralPath"),
        F.col("mkt_campaign").alias("campaign"),
        F.col("mkt_source").alias("source"),
        F.col("mkt_medium").alias("medium"),
    )


def sessions_by_customer_id(events: DataFrame, cfg: AttributionConfig, user_mapping: DataFrame | None = None,
                            rules: RuleBuilder = default_rules, fallback: str = FALLBACK_CHANNEL) -> DataFrame:
    """Channel-labelled touches, one row per retained page view."""
    views = touch_views(events, cfg)
    if user_mapping is None:
        return label_touches(views, customer_id(), rules, fallback)
    stitched = stitch_identity(views, user_mapping)
    return label_touches(stitched, F.col("customerId"), rules, fallback)


def positive_total(events: DataFrame) -> Column:
    """The default conversion test: a strictly positive transaction total."""
    return F.col("tr_total") > 0


def conversions_by_customer_id(events: DataFrame, cfg: AttributionConfig, user_mapping: DataFrame | None = None,
                               predicate: Column | str | None = None,
                               value: Column | str | None = None, more: tuple[str, ...] = ()) -> DataFrame:
    """Conversions inside the window, with customer and revenue, and ``more`` columns if wanted.

    ``predicate`` replaces the default test (``tr_total > 0``) and ``value``
    the default revenue (``tr_total``); both accept a Column or SQL text.
    Conversions have no host or event-type filter.
    """
    cond = positive_total(events) if predicate is None else (F.expr(predicate) if isinstance(predicate, str) else predicate)
    val = F.col("tr_total") if value is None else (F.expr(value) if isinstance(value, str) else value)
    conv = (conversion_window(events, cfg).where(cond)
            .select("user_id", "domain_userid", "derived_tstamp", val.cast("double").alias("revenue"), *more))
    if user_mapping is None:
        cust = customer_id()
    else:
        conv = stitch_identity(conv, user_mapping)
        cust = F.col("customerId")
    return conv.select(cust.alias("customerId"), F.col("derived_tstamp").alias("conversionTimestamp"), "revenue", *more)


def first_cart_value() -> Column:
    """Cart value of the first checkout context entry; NULL when absent."""
    return F.get(F.col("checkout_ctx"), 0).getField("cart_value")


def resolve_customer_id(events: DataFrame) -> DataFrame:
    """Every event with its customer key."""
    return events.select("event_id", customer_id().alias("customerId"))


def first_view_summary(events: DataFrame) -> DataFrame:
    """Per (cookie, session): earliest page view time and the number of views then.

    Two partial aggregations; no row of a long session crosses the shuffle.
    """
    views = events.where((F.col("event") == "page_view") & F.col("derived_tstamp").isNotNull())
    per_time = views.groupBy("domain_userid", "domain_sessionid", "derived_tstamp").agg(F.count(F.lit(1)).alias("n"))
    first = per_time.groupBy("domain_userid", "domain_sessionid").agg(
        F.min(F.struct("derived_tstamp", "n")).alias("m"))
    return first.select("domain_userid", "domain_sessionid",
                        F.col("m.derived_tstamp").alias("first_view_tstamp"),
                        F.col("m.n").alias("first_views"))


def dedupe_events(events: DataFrame, partitions: int | None = None) -> DataFrame:
    """One full row per event_id: a copy with the earliest collector time.

    The minimum of a struct led by ``collector_tstamp`` picks the earliest
    copy, breaking ties on the remaining columns, so a rerun keeps the same
    row.  Whole rows are sorted for it, so they are dealt out by id first and
    sorted only there: a task needs memory for its share of the ids, not for
    its part of the input as well.  ``partitions`` sets the number of shares
    (default: Spark's shuffle partitions).  Adds ``copies``, the number of rows
    seen.
    """
    cols = [c for c in events.columns if c not in ("event_id", "collector_tstamp")]
    dealt = events.repartition(partitions, "event_id") if partitions else events.repartition("event_id")
    agg = dealt.groupBy("event_id").agg(
        F.min(F.struct("collector_tstamp", *cols)).alias("row"),
        F.count(F.lit(1)).alias("copies"))
    return agg.select("event_id", *[F.col(f"row.{c}").alias(c) for c in ["collector_tstamp", *cols]], "copies")


def event_status(events: DataFrame) -> Column:
    """'missing_time', 'missing_identity' or 'valid' for each raw event."""
    return (F.when(F.col("derived_tstamp").isNull(), F.lit("missing_time"))
            .when(F.col("domain_userid").isNull() & ~has_login(F.col("user_id")), F.lit("missing_identity"))
            .otherwise(F.lit("valid")))
