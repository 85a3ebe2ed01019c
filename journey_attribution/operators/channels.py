"""Channel-level tables: traffic breakdown, spend and tag audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journey_attribution.config import AttributionConfig
from journey_attribution.functions.channels import RuleBuilder, channel, default_rules, FALLBACK_CHANNEL
from journey_attribution.functions.timeparts import utc_date

COUNT_KEYS = ["channel", "campaign", "source", "medium"]


def channel_counts(sessions: DataFrame) -> DataFrame:
    """Touches per (channel, campaign, source, medium), NULL keys included.

    Sorted by channel, then count descending; the sort is a range shuffle
    over an output that is far smaller than its input.
    """
    counts = sessions.groupBy(*COUNT_KEYS).agg(F.count(F.lit(1)).alias("number_of_events"))
    return in_order(counts)


def in_order(counts: DataFrame) -> DataFrame:
    """The traffic breakdown in its order; files read back have none of their own."""
    return counts.orderBy(F.col("channel").asc(), F.col("number_of_events").desc())


def channel_spend(counts: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Every observed channel with the placeholder spend."""
    return (counts.select("channel").where(F.col("channel").isNotNull()).distinct()
            .withColumn("spend", F.lit(float(cfg.default_spend))))


def channel_spend_from_costs(costs: DataFrame, cfg: AttributionConfig, rules: RuleBuilder = default_rules,
                             fallback: str = FALLBACK_CHANNEL) -> DataFrame:
    """Total spend per channel over the conversion window from daily cost lines.

    Rows sharing a cost_id are loads of the same line and count once.  Lines
    are labelled with the channel rules; credits (negative spend) count;
    an all-NULL channel sums to NULL.
    """
    lines = (costs.where(F.col("cost_date").between(F.lit(cfg.window_start), F.lit(cfg.window_end)))
             .dropDuplicates(["cost_id"]))
    labelled = lines.select(channel("mkt_medium", "mkt_source", "mkt_campaign", rules, fallback).alias("channel"), "spend")
    return labelled.groupBy("channel").agg(F.sum("spend").alias("spend"))


def daily_spend_from_costs(costs: DataFrame, cfg: AttributionConfig, rules: RuleBuilder = default_rules,
                           fallback: str = FALLBACK_CHANNEL) -> DataFrame:
    """Spend per cost day and channel in the conversion window (cost lines counted once)."""
    lines = (costs.where(F.col("cost_date").between(F.lit(cfg.window_start), F.lit(cfg.window_end)))
             .dropDuplicates(["cost_id"]))
    labelled = lines.select(F.col("cost_date").alias("day"),
                            channel("mkt_medium", "mkt_source", "mkt_campaign", rules, fallback).alias("channel"),
                            "spend")
    return labelled.groupBy("day", "channel").agg(F.sum("spend").alias("spend"))


def classify_tag_combinations(events: DataFrame) -> DataFrame:
    """Channel of every distinct (medium, source, campaign), with its event count.

    The rules run once per combination, after the aggregation.
    """
    combos = events.groupBy(F.col("mkt_medium").alias("medium"), F.col("mkt_source").alias("source"),
                            F.col("mkt_campaign").alias("campaign")).agg(F.count(F.lit(1)).alias("events"))
    return combos.select("medium", "source", "campaign", channel("medium", "source", "campaign").alias("channel"), "events")


def unmatched_tags(sessions: DataFrame, fallback: str = FALLBACK_CHANNEL) -> DataFrame:
    """Tag combinations no rule recognises, with their touch counts."""
    return (sessions.where(F.col("channel") == fallback)
            .groupBy("medium", "source", "campaign").agg(F.count(F.lit(1)).alias("sessions")))


def daily_channel_touches(sessions: DataFrame) -> DataFrame:
    """Touches and distinct customers per UTC day and channel."""
    return (sessions.groupBy(utc_date("visitStartTimestamp").alias("day"), "channel")
            .agg(F.count(F.lit(1)).alias("touches"), F.countDistinct("customerId").alias("customers")))


def approx_customers_per_channel(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per channel (HyperLogLog++ sketches).

    Sketches merge map-side, so the cost does not depend on how many
    customers a channel reaches.
    """
    return sessions.groupBy("channel").agg(F.approx_count_distinct("customerId", rsd).alias("customers"))

