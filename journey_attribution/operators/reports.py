"""Descriptive reports over touches, conversions and paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from journey_attribution.config import AttributionConfig
from journey_attribution.functions.paths import path_parse
from journey_attribution.functions.timeparts import utc_day
from journey_attribution.operators.paths import CONVERSION_KEY, lookback_join, matches_by_day

START_STATE, CONVERSION_STATE, NULL_STATE = "(start)", "(conversion)", "(null)"


def lookback_touch_pairs(conversions: DataFrame, sessions: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Every (conversion row, matching touch row) pair; unmatched conversions drop out."""
    pairs = lookback_join(conversions.select(*CONVERSION_KEY), "conversionTimestamp", sessions, cfg, how="inner")
    return pairs.select(*CONVERSION_KEY, F.col("__touch_ts").alias("visitStartTimestamp"),
                        F.col("__channel").alias("channel"))


def time_to_conversion(conversions: DataFrame, sessions: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Earliest matching touch of each conversion with touches, and the seconds since."""
    if matches_by_day(cfg):
        # The earliest touch of each day stands for all of them.
        sessions = (sessions.groupBy("customerId", utc_day("visitStartTimestamp").alias("day"))
                    .agg(F.min("visitStartTimestamp").alias("visitStartTimestamp"), F.first("channel").alias("channel")))
    pairs = lookback_join(conversions.select(*CONVERSION_KEY).distinct(), "conversionTimestamp", sessions, cfg,
                          how="inner")
    first = pairs.groupBy(*CONVERSION_KEY).agg(F.min("__touch_ts").alias("first_touch_tstamp"))
    seconds = F.expr("(unix_micros(conversionTimestamp) - unix_micros(first_touch_tstamp)) div 1000000")
    return first.select(*CONVERSION_KEY, "first_touch_tstamp", seconds.cast("bigint").alias("seconds_to_conversion"))


def transition_counts(conversion_paths: DataFrame, non_conversion_paths: DataFrame) -> DataFrame:
    """Moves between consecutive states of all transformed paths.

    A converting path runs from '(start)' through its steps to
    '(conversion)', a non-converting one to '(null)'.  Pairs are counted on
    each map task before the shuffle.
    """
    def states(df: DataFrame, end: str) -> DataFrame:
        seq = F.concat(F.array(F.lit(START_STATE)), path_parse("transformedPath"), F.array(F.lit(end)))
        return df.select(seq.alias("seq"))
    seqs = states(conversion_paths, CONVERSION_STATE).unionByName(states(non_conversion_paths, NULL_STATE))
    n = F.size("seq")
    moves = seqs.select(F.explode(F.arrays_zip(F.slice("seq", 1, n - 1).alias("from_state"),
                                               F.slice("seq", 2, n - 1).alias("to_state"))).alias("mv"))
    return (moves.groupBy(F.col("mv.from_state").alias("from_state"), F.col("mv.to_state").alias("to_state"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def path_length_distribution(converting: DataFrame, non_converting: DataFrame) -> DataFrame:
    """Number of paths per (outcome, untrimmed length), from path totals."""
    conv = converting.select(F.lit("conversion").alias("outcome"), F.col("touches").alias("path_length"))
    non = non_converting.select(F.lit("non_conversion").alias("outcome"), F.col("touches").alias("path_length"))
    return (conv.unionByName(non).groupBy("outcome", F.col("path_length").cast("int").alias("path_length"))
            .agg(F.count(F.lit(1)).alias("paths")))


def ranked_top(df: DataFrame, k: int, order) -> DataFrame:
    """The first ``k`` rows by ``order`` with their rank.

    ``limit`` after ``orderBy`` plans as a top-k: each task keeps its best
    ``k`` rows, so only ``k`` rows per task reach the final ranking.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_paths_by_conversions(summary: DataFrame, k: int = 20) -> DataFrame:
    order = [F.col("conversions").desc(), F.col("transformedPath").asc()]
    return ranked_top(summary, k, order).select("rank", "transformedPath", "conversions", "nonConversions", "revenue")


def heavy_customers(sessions: DataFrame, k: int = 100) -> DataFrame:
    """Customers with the most touches, with their first and last touch."""
    per = (sessions.where(F.col("customerId").isNotNull()).groupBy("customerId")
           .agg(F.count(F.lit(1)).alias("touches"), F.min("visitStartTimestamp").alias("first_touch"),
                F.max("visitStartTimestamp").alias("last_touch")))
    order = [F.col("touches").desc(), F.col("customerId").asc()]
    return ranked_top(per, k, order).select("rank", "customerId", "touches", "first_touch", "last_touch")


def customer_journey_summary(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Touches, conversions, revenue and time span per customer."""
    s = (sessions.where(F.col("customerId").isNotNull()).groupBy("customerId")
         .agg(F.count(F.lit(1)).alias("touches"), F.min("visitStartTimestamp").alias("s_first"),
              F.max("visitStartTimestamp").alias("s_last")))
    c = (conversions.where(F.col("customerId").isNotNull()).groupBy("customerId")
         .agg(F.count(F.lit(1)).alias("conversions"), F.sum("revenue").alias("revenue"),
              F.min("conversionTimestamp").alias("c_first"), F.max("conversionTimestamp").alias("c_last")))
    j = s.join(c, "customerId", "full")
    return j.select("customerId",
                    F.coalesce("touches", F.lit(0)).cast("bigint").alias("touches"),
                    F.coalesce("conversions", F.lit(0)).cast("bigint").alias("conversions"),
                    "revenue",
                    F.least("s_first", "c_first").alias("first_seen"),
                    F.greatest("s_last", "c_last").alias("last_seen"))


def channel_conversion_rates(summary: DataFrame) -> DataFrame:
    """Outcomes of the paths that contain each channel, and their rate."""
    rows = summary.select(F.explode(F.array_distinct(path_parse("transformedPath"))).alias("channel"),
                          "conversions", "nonConversions")
    agg = rows.groupBy("channel").agg(F.sum("conversions").cast("bigint").alias("conversions"),
                                      F.sum("nonConversions").cast("bigint").alias("nonConversions"))
    return agg.withColumn("rate", F.col("conversions") / (F.col("conversions") + F.col("nonConversions")))


def approx_path_length_quantiles(totals: DataFrame, quantiles=(0.5, 0.9, 0.99),
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of path length (rank error at most N / accuracy).

    The sketch merges across tasks, so no task sees every length.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = totals.select(F.percentile_approx(F.col("touches"), qs, accuracy).alias("v"))
    return est.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("path_length"))).alias("r")).select(
        F.col("r.q").alias("q"), F.col("r.path_length").cast("int").alias("path_length"))
