"""Reports around attribution: campaigns, visits, cohorts, and where revenue goes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journey_attribution.config import AttributionConfig
from journey_attribution.functions.channels import channel
from journey_attribution.functions.identity import customer_id
from journey_attribution.functions.timeparts import utc_day
from journey_attribution.operators import events as ev
from journey_attribution.operators.paths import CONVERSION_KEY, day_paths

CAMPAIGN = ["medium", "source", "campaign"]


def campaign_credit(conversions: DataFrame, sessions: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Conversions and revenue per campaign, each conversion split equally over its touches.

    Campaigns are distinct (medium, source, campaign). Touches are counted per
    customer, day and campaign, and conversions per customer and day, before
    the two meet, so neither side's rows are paired one by one.
    """
    touches = (sessions.where("customerId IS NOT NULL").groupBy("customerId", utc_day("visitStartTimestamp").alias("seen"), *CAMPAIGN)
               .agg(F.count("*").alias("touches")))
    sales = (conversions.select(*CONVERSION_KEY).distinct().groupBy("customerId", utc_day("conversionTimestamp").alias("day"))
             .agg(F.count("*").alias("sales"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("value")))
    met = (sales.join(touches, "customerId").where((F.col("day") - F.col("seen")).between(0, cfg.lookback_days))
           .groupBy("customerId", "day", "sales", "value", *CAMPAIGN).agg(F.sum("touches").alias("touches")))
    share = F.col("touches") / F.sum("touches").over(Window.partitionBy("customerId", "day"))
    return (met.withColumn("share", share).groupBy(*CAMPAIGN)
            .agg(F.sum(F.col("share") * F.col("sales")).alias("conversions"), F.sum(F.col("share") * F.col("value")).alias("revenue")))


def campaign_roas(conversions: DataFrame, sessions: DataFrame, costs: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Credit, spend and return per campaign that has credit or a cost line in the window.

    Cost lines loaded twice count once. Spend is NULL where no line has one; the
    return is NULL without spend.
    """
    lines = (costs.where(F.col("cost_date").between(F.lit(cfg.window_start), F.lit(cfg.window_end))).dropDuplicates(["cost_id"])
             .select(*(F.col(f"mkt_{c}").alias(c) for c in CAMPAIGN), F.lit(0.0).alias("conversions"), F.lit(0.0).alias("revenue"), "spend"))
    credit = campaign_credit(conversions, sessions, cfg).withColumn("spend", F.lit(None).cast("double"))
    total = lines.unionByName(credit).groupBy(*CAMPAIGN).agg(*(F.sum(c).alias(c) for c in ("conversions", "revenue", "spend")))
    return total.withColumn("roas", F.when(F.col("spend") != 0, F.col("revenue") / F.col("spend")))


def revenue_reconciliation(events: DataFrame, sessions: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """What becomes of every transaction row: (status, events, amount).

    The first that applies: no_positive_total, no_time, outside_window,
    merged_copy (a path stands for equal conversions once), no_touch, attributed.
    """
    rows = events.where("event = 'transaction' OR tr_total IS NOT NULL")
    inside = F.coalesce(utc_day("derived_tstamp").between(*(F.unix_date(F.lit(d)) for d in (cfg.window_start, cfg.window_end))), F.lit(False))
    status = (F.when(~F.coalesce(F.col("tr_total") > 0, F.lit(False)), "no_positive_total")
              .when(F.col("derived_tstamp").isNull(), "no_time").when(~inside, "outside_window"))
    excluded = (rows.withColumn("status", status).where("status IS NOT NULL").groupBy("status")
                .agg(F.count("*").alias("events"), F.sum("tr_total").alias("amount")))
    copies = ev.conversions_by_customer_id(rows, cfg).groupBy(*CONVERSION_KEY).agg(F.count("*").alias("n"))
    found = day_paths(copies, "conversionTimestamp", sessions, cfg, collapse=True)
    parts = F.explode(F.array(
        F.struct(F.when(F.size("channels") > 0, "attributed").otherwise("no_touch").alias("status"), F.lit(1).cast("long").alias("events")),
        F.struct(F.lit("merged_copy").alias("status"), (F.col("n") - 1).alias("events"))))
    converted = (found.select("revenue", parts.alias("part")).where("part.events > 0").groupBy("part.status")
                 .agg(F.sum("part.events").alias("events"), F.sum(F.col("revenue") * F.col("part.events")).alias("amount")))
    return excluded.unionByName(converted)


def acquisition_cohorts(events: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Buyers, conversions and revenue by the week and channel that first brought a customer.

    Covers all dates. Weeks begin on Monday, UTC. Every cohort has a row for
    its first week; later weeks have one if somebody bought.
    """
    def week(day: Column) -> Column:
        """Number of the week; 1970-01-01 was a Thursday."""
        return F.floor((day + 3) / 7).cast("int")

    timed = events.where("derived_tstamp IS NOT NULL")
    views = ev.first_page_views(ev.filter_page_views(ev.filter_hosts(timed, cfg.touch_hosts)))
    first = (ev.label_touches(views, customer_id()).where("customerId IS NOT NULL").groupBy("customerId")
             .agg(F.min(F.struct("visitStartTimestamp", "channel")).alias("first"))
             .select("customerId", week(utc_day("first.visitStartTimestamp")).alias("start"), F.col("first.channel").alias("channel")))
    sales = (timed.where(ev.positive_total(timed)).select(customer_id().alias("customerId"), "derived_tstamp", F.col("tr_total").alias("revenue"))
             .where("customerId IS NOT NULL").distinct().groupBy("customerId", week(utc_day("derived_tstamp")).alias("sold"))
             .agg(F.count("*").alias("conversions"), F.sum("revenue").alias("revenue")))
    bought = (first.join(sales, "customerId").where("sold >= start")
              .groupBy("start", "channel", (F.col("sold") - F.col("start")).alias("week_number"))
              .agg(F.count("*").alias("buyers"), F.sum("conversions").alias("conversions"), F.sum("revenue").alias("revenue")))
    sizes = first.groupBy("start", "channel").agg(F.count("*").alias("cohort_size"))
    none = sizes.select("start", "channel", F.lit(0).alias("week_number"), *(F.lit(0).cast("long").alias(c) for c in ("buyers", "conversions")),
                        F.lit(0.0).alias("revenue"))
    weeks = bought.unionByName(none).groupBy("start", "channel", "week_number").agg(
        *(F.sum(c).alias(c) for c in ("buyers", "conversions", "revenue")))
    return weeks.join(sizes, ["start", "channel"]).select(
        F.date_from_unix_date(F.col("start") * 7 - 3).alias("cohort_week"), "channel", "week_number", "cohort_size", "buyers", "conversions", "revenue")


def campaign_visits(events: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Tracker sessions cut into visits: a tagged view of another channel than the current visit's starts the next one."""
    views = ev.candidate_views(events, cfg).select(
        "domain_userid", "domain_sessionid", "derived_tstamp", channel().alias("channel"),
        F.coalesce(F.col("mkt_medium") != "", F.lit(False)).alias("tagged"))
    order = Window.partitionBy("domain_userid", "domain_sessionid").orderBy("derived_tstamp", "tagged", "channel")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opening = F.row_number().over(order) == 1
    # The current visit has the channel of the last view that was tagged or came first.
    marked = views.withColumn("marker", F.when(opening | F.col("tagged"), F.col("channel")))
    current = F.last("marker", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = marked.withColumn("starts", F.coalesce(F.col("marker") != current, F.col("marker").isNotNull()))
    return (starts.withColumn("visit_number", F.sum(F.col("starts").cast("int")).over(so_far).cast("int"))
            .groupBy("domain_userid", "domain_sessionid", "visit_number")
            .agg(F.max(F.when(F.col("starts"), F.col("channel"))).alias("channel"), F.min("derived_tstamp").alias("visit_start"),
                 F.max("derived_tstamp").alias("visit_end"), F.count("*").alias("page_views")))
