"""Sharing conversions and revenue among channels.

The main model gives each step of a converting path its leave-one-out
marginal: how much the conversion rate of the path exceeds that of the
same path without the step.  This is the full-coalition term of the
Shapley value, so it needs one lookup per step rather than one per subset
of channels; ``shapley.py`` has the exact and sampled Shapley values.
All work is joins and aggregations over the path summary; nothing is
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from journey_attribution.functions.channels import DEFAULT_CHANNELS, check_labels
from journey_attribution.functions.paths import path_parse
from journey_attribution.functions.timeparts import utc_date

SUMMARY_COLUMNS = ["transformedPath", "conversions", "nonConversions", "revenue"]


def _place_hashes(step, place):
    """Two 40-bit hashes of a channel at a place in a path. Their sums over all places stand for the path."""
    return [F.shiftright(F.xxhash64(step, place.cast("int"), F.lit(salt)), 24) for salt in (1, 2)]


def _path_hashes(steps: str, shift: int = 0) -> list:
    """The sums of a path whose steps all stand ``shift`` places earlier."""
    return [F.aggregate(F.transform(steps, lambda c, j: _place_hashes(c, j - shift)[k]), F.lit(0).cast("long"),
                        lambda total, h: total + h) for k in (0, 1)]


def leave_one_out_fractions(summary: DataFrame, collapse_runs: bool = True,
                            strip_counts: bool = False) -> DataFrame:
    """Credit fractions per (converting path, channel); each path's sum is 1.

    For step i of path P, m(i) = max(rate(P) - rate(P without i), 0), with
    an unobserved shortened path at rate 0.  ``collapse_runs`` is for paths
    made with the exposure transform, which have no equal neighbours: if those
    of a removed step are equal, they become one step.
    ``strip_counts`` removes a '(n)' suffix from steps made by the frequency
    transform before crediting.  When no step has a positive marginal, the
    last step's channel takes all the credit.  Paths without conversions
    and the empty path get no rows.

    A shortened path is known by its hash alone. It is the sum over the steps
    before the removed one and over those after it, moved up by one place, or
    by two when neighbours merge. Running sums give both, so that a path costs
    one row per step, however long it is.
    """
    def channel_of(step):
        return F.regexp_replace(step, r"\(\d+\)$", "") if strip_counts else step

    converting = (summary.where((F.col("conversions") > 0) & (F.col("transformedPath") != ""))
                  .select("transformedPath", F.md5("transformedPath").alias("path"), path_parse("transformedPath").alias("steps"),
                          (F.col("conversions") / (F.col("conversions") + F.col("nonConversions"))).alias("rate")))
    moved = {f"all{shift}_{k}": h for shift in (1, 2) for k, h in enumerate(_path_hashes("steps", shift))}
    steps = (converting.repartition("path").withColumns(moved)
             .select("path", "rate", *moved, F.element_at("steps", -1).alias("last"), F.posexplode("steps").alias("i", "step")))
    order = Window.partitionBy("path").orderBy("i")
    until = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    here = {f"at{shift}_{k}": h for shift in (0, 1, 2) for k, h in enumerate(_place_hashes(F.col("step"), F.col("i") - shift))}
    steps = steps.withColumns(here).select(
        "*", F.lag("step").over(order).alias("previous"), F.lead("step").over(order).alias("next"),
        *[F.sum(name).over(until).alias(f"sum_{name}") for name in here])
    merged = (F.col("previous") == F.col("next")) if collapse_runs else F.lit(False)
    shortened = []
    for k, next_hash in enumerate(_place_hashes(F.col("next"), F.col("i") - 1)):
        before = F.col(f"sum_at0_{k}") - F.col(f"at0_{k}")
        after = F.when(merged, F.col(f"all2_{k}") - F.col(f"sum_at2_{k}") - next_hash).otherwise(
            F.col(f"all1_{k}") - F.col(f"sum_at1_{k}"))
        shortened.append((before + after).alias(f"hash_{k}"))
    steps = steps.select("path", "rate", channel_of(F.col("step")).alias("step"), channel_of(F.col("last")).alias("last"), *shortened)
    total = F.col("conversions") + F.col("nonConversions")
    rates = (summary.select(path_parse("transformedPath").alias("steps"), (F.col("conversions") / total).alias("shortRate"))
             .select("shortRate", *[h.alias(f"hash_{k}") for k, h in enumerate(_path_hashes("steps"))]))
    marginal = F.greatest(F.col("rate") - F.coalesce("shortRate", F.lit(0.0)), F.lit(0.0))
    per_channel = (steps.join(rates, ["hash_0", "hash_1"], "left").groupBy("path", "step")
                   .agg(F.sum(marginal).alias("m"), F.first("last").alias("last")))
    # A path holds few distinct channels, so this window's groups are small.
    total = F.sum("m").over(Window.partitionBy("path"))
    fraction = (F.when(total > 0, F.col("m") / total)
                .otherwise(F.when(F.col("step") == F.col("last"), F.lit(1.0)).otherwise(F.lit(0.0))))
    credited = per_channel.select("path", F.col("step").alias("channel"), fraction.alias("fraction")).where("fraction > 0")
    return credited.join(converting.select("path", "transformedPath"), "path").select("transformedPath", "channel", "fraction")


def attributed_path_summary(summary: DataFrame, fractions: DataFrame,
                            channels: Sequence[str] = DEFAULT_CHANNELS) -> DataFrame:
    """The summary plus one fraction column per channel label (0.0 when none).

    The pivot is given its values, so Spark needs no extra pass to find
    them; the input summary is not changed.
    """
    check_labels(channels, reserved=SUMMARY_COLUMNS)
    wide = fractions.groupBy("transformedPath").pivot("channel", list(channels)).agg(F.sum("fraction"))
    joined = summary.join(wide, "transformedPath", "left")
    return joined.select(*SUMMARY_COLUMNS,
                         *[F.coalesce(F.col(f"`{c}`"), F.lit(0.0)).cast("double").alias(c) for c in channels])


def channel_report(summary: DataFrame, fractions: DataFrame) -> DataFrame:
    """Attributed conversions and revenue per channel (NULL revenue counts 0)."""
    joined = fractions.join(summary.select("transformedPath", "conversions", "revenue"), "transformedPath")
    return joined.groupBy("channel").agg(
        F.sum(F.col("fraction") * F.col("conversions")).alias("conversions"),
        F.sum(F.col("fraction") * F.coalesce("revenue", F.lit(0.0))).alias("revenue"))


def roas_report(report: DataFrame, spend: DataFrame) -> DataFrame:
    """Adds spend (exact channel text) and return on ad spend.

    ``spend`` has one row per channel, so the join cannot multiply rows.
    roas is NULL when spend is NULL or 0.
    """
    s = spend.select("channel", F.col("spend").cast("double").alias("spend"))
    joined = report.join(s, "channel", "left")
    roas = F.when(F.col("spend").isNull() | (F.col("spend") == 0), F.lit(None).cast("double")).otherwise(
        F.col("revenue") / F.col("spend"))
    return joined.select("channel", "conversions", "revenue", "spend", roas.alias("roas"))


def _shared(totals: DataFrame, share) -> DataFrame:
    """Conversions and revenue per channel, where ``share`` gives each channel's part of a path."""
    rows = totals.where("touches > 0").select("revenue", "touches", "first_channel", "last_channel", F.explode("counts").alias("c"))
    return (rows.select(F.col("c.channel").alias("channel"), "revenue", share.alias("share")).groupBy("channel")
            .agg(F.sum("share").alias("conversions"), F.sum(F.col("share") * F.col("revenue")).alias("revenue")))


def first_touch(totals: DataFrame) -> DataFrame:
    """All credit to the first channel of each non-empty path.

    This and the next three models take path totals (``paths.conversion_totals``).
    """
    return (totals.where("touches > 0").groupBy(F.col("first_channel").alias("channel"))
            .agg(F.count(F.lit(1)).alias("conversions"), F.sum("revenue").alias("revenue")))


def last_touch(totals: DataFrame) -> DataFrame:
    """All credit to the last channel (latest touch, ties to the greatest name)."""
    return (totals.where("touches > 0").groupBy(F.col("last_channel").alias("channel"))
            .agg(F.count(F.lit(1)).alias("conversions"), F.sum("revenue").alias("revenue")))


def linear(totals: DataFrame) -> DataFrame:
    """Equal shares per touch; a channel touched twice gets two shares."""
    return _shared(totals, F.col("c.touches") / F.col("touches"))


def position_based(totals: DataFrame, first_share: float = 0.4, last_share: float = 0.4) -> DataFrame:
    """40% to the first touch, 40% to the last, the rest split over the touches between.

    A one-touch path gives all credit to it and a two-touch path splits it equally.
    """
    n, k = F.col("touches"), F.col("c.touches")
    first = (F.col("c.channel") == F.col("first_channel")).cast("int")
    last = (F.col("c.channel") == F.col("last_channel")).cast("int")
    between = (1.0 - first_share - last_share) * (k - first - last) / (n - 2)
    return _shared(totals, F.when(n <= 2, k / n).otherwise(first * first_share + last * last_share + between))


def daily_roas(conversion_paths: DataFrame, fractions: DataFrame, daily_spend: DataFrame) -> DataFrame:
    """Attributed conversions and revenue per conversion day and channel, against that day's spend.

    ``conversion_paths`` has one row per conversion with its transformed
    path; each is credited with its path's fractions (at most one row per
    channel of the path).  ``daily_spend`` has day, channel and spend.
    Days with spend but no attributed conversion appear with 0 credit.
    """
    credited = (conversion_paths.select(utc_date("conversionTimestamp").alias("day"), "transformedPath", "revenue")
                .join(fractions, "transformedPath")
                .groupBy("day", "channel")
                .agg(F.sum("fraction").alias("conversions"),
                     F.sum(F.col("fraction") * F.coalesce("revenue", F.lit(0.0))).alias("revenue")))
    joined = credited.join(daily_spend.select("day", "channel", "spend"), ["day", "channel"], "full")
    filled = joined.select("day", "channel", F.coalesce("conversions", F.lit(0.0)).alias("conversions"),
                           F.coalesce("revenue", F.lit(0.0)).alias("revenue"), "spend")
    # Spend without credited conversions returns 0; unknown or zero spend has no ROAS.
    roas = F.when(F.col("spend").isNull() | (F.col("spend") == 0), F.lit(None).cast("double")).otherwise(
        F.col("revenue") / F.col("spend"))
    return filled.select("*", roas.alias("roas"))
