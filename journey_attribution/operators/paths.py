"""Lookback joins, ordered channel paths and the path summary.

A conversion's path is every touch of the same customer inside the
lookback, in time order. Dates alone decide about nearly all of these
touches. They are therefore gathered into one ordered channel list per
customer and day, the lists of the lookback are put together once per
customer and anchor day, and anchors then look up their day. Only on the days
at the ends of a lookback in elapsed time are single touches compared with the
anchor. Work grows with days, not with the product of a customer's anchors and
touches.

Reports that need no order within a path use totals instead of lists: the
number of touches per channel, the first and the last channel. Totals of days
add up, and a row never grows beyond the set of channel labels.

``lookback_join`` pairs single touches with anchors, for reports that want the
pairs themselves. It is an equi-join on the customer plus a time bucket: each
anchor falls in one bucket as wide as the lookback's reach, and each touch is
copied to the one or two buckets its reachable anchors can fall in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journey_attribution.config import AttributionConfig
from journey_attribution.functions.paths import apply_chain, path_exposure, path_parse, path_render, path_trim
from journey_attribution.functions.timeparts import MICROS_PER_DAY, utc_day

CONVERSION_KEY = ["customerId", "conversionTimestamp", "revenue"]


def _day_reach(cfg: AttributionConfig) -> tuple[int, int]:
    """Range of (anchor date - touch date) a match can have, in days."""
    if cfg.day_mode == "calendar":
        return 0, cfg.lookback_days
    # Whole 24-hour periods in [0, L]: the touch lies strictly within
    # (anchor - (L + 1) days, anchor + 1 day), so the dates differ by -1 to L + 1.
    return -1, cfg.lookback_days + 1


def _match_condition(anchor_ts: str, cfg: AttributionConfig):
    a, t = F.col(anchor_ts), F.col("__touch_ts")
    if cfg.day_mode == "calendar":
        cond = (utc_day(a) - F.col("__touch_day")).between(0, cfg.lookback_days)
    else:
        diff = F.unix_micros(a) - F.unix_micros(t)
        cond = (diff > -MICROS_PER_DAY) & (diff < (cfg.lookback_days + 1) * MICROS_PER_DAY)
    if cfg.exclude_future_touches:
        cond = cond & (t <= a)
    return cond


def lookback_join(anchors: DataFrame, anchor_ts: str, touches: DataFrame, cfg: AttributionConfig,
                  how: str = "left") -> DataFrame:
    """Pair each anchor with the same customer's touches inside the lookback.

    ``anchors`` needs ``customerId`` and ``anchor_ts``; ``touches`` needs
    ``customerId``, ``visitStartTimestamp`` and ``channel``.  The result
    has the anchor columns plus ``__touch_ts`` and ``__channel`` (NULL for
    an anchor without touches under a left join).  A NULL customer never
    matches.  Repeated rows on either side pair once per copy.
    """
    lo, hi = _day_reach(cfg)
    width = hi - lo + 1
    t = (touches.where(F.col("customerId").isNotNull())
         .select(F.col("customerId").alias("__touch_customer"),
                 F.col("visitStartTimestamp").alias("__touch_ts"),
                 F.col("channel").alias("__channel"))
         .withColumn("__touch_day", utc_day("__touch_ts"))
         .withColumn("__bucket", F.explode(F.array_distinct(F.array(
             F.floor((F.col("__touch_day") + lo) / width), F.floor((F.col("__touch_day") + hi) / width))))))
    a = anchors.withColumn("__anchor_bucket", F.floor(utc_day(anchor_ts) / width))
    cond = ((a["customerId"] == t["__touch_customer"]) & (a["__anchor_bucket"] == t["__bucket"])
            & _match_condition(anchor_ts, cfg))
    return a.join(t, cond, how).drop("__anchor_bucket", "__bucket", "__touch_customer", "__touch_day")


def matches_by_day(cfg: AttributionConfig) -> bool:
    """Whether the dates of anchor and touch decide if they match."""
    return cfg.day_mode == "calendar" and not cfg.exclude_future_touches


def _day_parts(cfg: AttributionConfig) -> tuple[int, list[int], list[int]]:
    """How many days a touch may lie before its anchor: the fewest at which all
    of a day's touches match (the most is the lookback), then the distances, on
    the far and the near side, at which the time of day decides."""
    far = [] if cfg.day_mode == "calendar" else [cfg.lookback_days + 1]
    if cfg.exclude_future_touches:
        return 1, far, [0]
    return 0, far, [] if cfg.day_mode == "calendar" else [-1]


def _touches_by_day(touches: DataFrame) -> DataFrame:
    return (touches.where("customerId IS NOT NULL AND visitStartTimestamp IS NOT NULL")
            .select("customerId", utc_day("visitStartTimestamp").alias("__touch_day"), "visitStartTimestamp", "channel"))


def day_paths(anchors: DataFrame, anchor_ts: str, touches: DataFrame, cfg: AttributionConfig,
              collapse: bool = False) -> DataFrame:
    """Add ``channels``, the ordered channels in the lookback, to every anchor row.

    ``collapse`` drops repeats of neighbouring channels, day by day first, so
    that a long history of one channel never travels. An anchor without
    touches, or without a customer, gets an empty list.
    """
    def shortened(channels):
        return path_exposure(channels) if collapse else channels

    nearest, far, near = _day_parts(cfg)
    step = F.struct(F.col("visitStartTimestamp").alias("ts"), "channel")
    timed = (_touches_by_day(touches).groupBy("customerId", "__touch_day")
             .agg(F.sort_array(F.collect_list(step)).alias("__timed")))
    # Lists get a column of their own before they are collapsed, which looks at every neighbour.
    days = (timed.select("customerId", "__touch_day", F.transform("__timed", lambda x: x["channel"]).alias("__list"))
            .withColumn("__list", shortened(F.col("__list"))))
    found = anchors.withColumn("__day", utc_day(anchor_ts))
    wanted = found.select("customerId", "__day").distinct()
    reached = F.col("__day") - F.col("__touch_day")
    lists = (wanted.join(days, "customerId").where(reached.between(nearest, cfg.lookback_days))
             .groupBy("customerId", "__day")
             .agg(F.flatten(F.sort_array(F.collect_list(F.struct("__touch_day", "__list"))).getField("__list")).alias("__whole")))
    found = found.join(lists, ["customerId", "__day"], "left")

    def in_time(x):
        past = F.unix_micros(anchor_ts) - F.unix_micros(x["ts"])
        inside = F.lit(True) if cfg.day_mode == "calendar" else (
            (past > -MICROS_PER_DAY) & (past < (cfg.lookback_days + 1) * MICROS_PER_DAY))
        return inside & (past >= 0) if cfg.exclude_future_touches else inside

    for days_before in far + near:
        part = f"__part_{days_before + 1}"
        edge = timed.select("customerId", (F.col("__touch_day") + days_before).alias("__day"), F.col("__timed").alias(part))
        found = (found.join(edge, ["customerId", "__day"], "left")
                 .withColumn(part, F.transform(F.filter(part, in_time), lambda x: x["channel"]))
                 .withColumn(part, shortened(F.col(part))))
    none = F.array().cast("array<string>")
    parts = [*(f"__part_{d + 1}" for d in far), "__whole", *(f"__part_{d + 1}" for d in near)]
    return (found.withColumn("channels", F.concat(*[F.coalesce(p, none) for p in parts]))
            .withColumn("channels", shortened(F.col("channels"))).drop("__day", *parts))


def list_totals(paths: DataFrame) -> DataFrame:
    """Replace ``channels`` by its totals: ``touches``, ``first_channel``, ``last_channel``
    and ``counts``, an array of (channel, touches)."""
    counts = F.transform(F.array_distinct("channels"), lambda x: F.struct(
        x.alias("channel"), F.size(F.filter("channels", lambda y: y.eqNullSafe(x))).cast("long").alias("touches")))
    return paths.select(
        *[c for c in paths.columns if c != "channels"], F.size("channels").cast("long").alias("touches"),
        F.get("channels", F.lit(0)).alias("first_channel"), F.get("channels", F.size("channels") - 1).alias("last_channel"),
        counts.alias("counts"))


def day_totals(anchors: DataFrame, anchor_ts: str, touches: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """The totals of every anchor's path, as ``list_totals`` gives them, added up from days.

    Needs a lookback that goes by dates. An anchor without touches has 0 and an empty array.
    """
    days = (_touches_by_day(touches).groupBy("customerId", "__touch_day", "channel")
            .agg(F.count(F.lit(1)).alias("touches"), F.min("visitStartTimestamp").alias("first"),
                 F.max("visitStartTimestamp").alias("last")))
    anchors = anchors.withColumn("__day", utc_day(anchor_ts))
    wanted = anchors.select("customerId", "__day").distinct()
    per_channel = (wanted.join(days, "customerId")
                   .where((F.col("__day") - F.col("__touch_day")).between(0, cfg.lookback_days))
                   .groupBy("customerId", "__day", "channel")
                   .agg(F.sum("touches").alias("touches"), F.min("first").alias("first"), F.max("last").alias("last")))
    # One entry per channel label, however many touches there are.
    totals = per_channel.groupBy("customerId", "__day").agg(
        F.sum("touches").alias("touches"), F.min(F.struct("first", "channel"))["channel"].alias("first_channel"),
        F.max(F.struct("last", "channel"))["channel"].alias("last_channel"),
        F.collect_list(F.struct("channel", "touches")).alias("counts"))
    none = F.array().cast("array<struct<channel: string, touches: bigint>>")
    return (anchors.join(totals, ["customerId", "__day"], "left").drop("__day")
            .withColumns({"touches": F.coalesce("touches", F.lit(0)), "counts": F.coalesce("counts", none)}))


def conversion_paths(conversions: DataFrame, sessions: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """One row per distinct (customer, time, revenue) with its untrimmed channel list.

    Conversions are not de-duplicated before the join, so n identical
    conversions list each touch n times.  Column ``channels`` is the path.
    """
    copies = conversions.groupBy(*CONVERSION_KEY).agg(F.count(F.lit(1)).cast("int").alias("__n"))
    repeated = F.flatten(F.transform("channels", lambda c: F.array_repeat(c, F.col("__n"))))
    return day_paths(copies, "conversionTimestamp", sessions, cfg).select(
        *CONVERSION_KEY, F.when(F.col("__n") > 1, repeated).otherwise(F.col("channels")).alias("channels"))


def conversion_totals(conversions: DataFrame, sessions: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """The totals of every path of ``conversion_paths``; only lookbacks by time of day build the lists."""
    if not matches_by_day(cfg):
        return list_totals(conversion_paths(conversions, sessions, cfg))
    copies = conversions.groupBy(*CONVERSION_KEY).agg(F.count(F.lit(1)).alias("__n"))
    n = F.col("__n")
    counts = F.transform("counts", lambda c: F.struct(c["channel"].alias("channel"), (c["touches"] * n).alias("touches")))
    return day_totals(copies, "conversionTimestamp", sessions, cfg).select(
        *CONVERSION_KEY, (F.col("touches") * n).alias("touches"), "first_channel", "last_channel", counts.alias("counts"))


def non_conversion_anchors(conversions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each non-converting customer with the time of its last touch.

    A customer converts when any conversion carries its key; the NULL
    customer never matches one and is kept as one row.  Touches are reduced to
    one row per customer before converters are taken out.
    """
    converters = conversions.select("customerId").where(F.col("customerId").isNotNull()).distinct()
    last = sessions.groupBy("customerId").agg(F.max("visitStartTimestamp").alias("nonConversionTimestamp"))
    return last.join(converters, "customerId", "left_anti")


def non_conversion_paths(conversions: DataFrame, sessions: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """One row per non-converting customer with the channels before its last touch."""
    anchors = non_conversion_anchors(conversions, sessions)
    return day_paths(anchors, "nonConversionTimestamp", sessions, cfg).select("customerId", "channels")


def non_conversion_totals(conversions: DataFrame, sessions: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """The totals of every path of ``non_conversion_paths``."""
    if not matches_by_day(cfg):
        return list_totals(non_conversion_paths(conversions, sessions, cfg))
    return day_totals(non_conversion_anchors(conversions, sessions), "nonConversionTimestamp", sessions, cfg).drop("nonConversionTimestamp")


def render_paths(paths: DataFrame, cfg: AttributionConfig, keys: list[str]) -> DataFrame:
    """``path`` (step limit applied) and ``transformedPath`` (transform chain) as text."""
    out = apply_chain(paths, "channels", "__transformed", cfg.path_transforms)
    return out.select(*keys,
                      path_render(path_trim("channels", cfg.lookback_steps)).alias("path"),
                      path_render("__transformed").alias("transformedPath"))


def paths_to_conversion(conversions: DataFrame, sessions: DataFrame, cfg: AttributionConfig) -> DataFrame:
    return render_paths(conversion_paths(conversions, sessions, cfg), cfg, CONVERSION_KEY)


def paths_to_non_conversion(conversions: DataFrame, sessions: DataFrame, cfg: AttributionConfig) -> DataFrame:
    return render_paths(non_conversion_paths(conversions, sessions, cfg), cfg, ["customerId"])


def collapsed_conversion_paths(conversions: DataFrame, sessions: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """paths_to_conversion's key and transformedPath when the chain only collapses repeats."""
    found = day_paths(conversions.select(*CONVERSION_KEY).distinct(), "conversionTimestamp", sessions, cfg, collapse=True)
    return found.select(*CONVERSION_KEY, path_render("channels").alias("transformedPath"))


def collapsed_non_conversion_paths(conversions: DataFrame, sessions: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """paths_to_non_conversion's key and transformedPath when the chain only collapses repeats."""
    found = day_paths(non_conversion_anchors(conversions, sessions), "nonConversionTimestamp", sessions, cfg, collapse=True)
    return found.select("customerId", path_render("channels").alias("transformedPath"))


def path_summary(converting: DataFrame, non_converting: DataFrame) -> DataFrame:
    """Outcomes per transformed path.

    Both sides are reduced to one row per path before the full outer join.
    A path with no conversions keeps a NULL revenue.
    """
    conv = converting.groupBy("transformedPath").agg(
        F.count(F.lit(1)).alias("conversions"), F.sum("revenue").alias("revenue"))
    non = non_converting.groupBy("transformedPath").agg(F.count(F.lit(1)).alias("nonConversions"))
    joined = conv.join(non, "transformedPath", "full")
    return joined.select(
        "transformedPath",
        F.coalesce("conversions", F.lit(0)).cast("bigint").alias("conversions"),
        F.coalesce("nonConversions", F.lit(0)).cast("bigint").alias("nonConversions"),
        "revenue")


def path_steps(summary: DataFrame, column: str = "transformedPath") -> DataFrame:
    """Adds ``steps``, the path text split back into an array ('' is empty)."""
    return summary.withColumn("steps", path_parse(column))
