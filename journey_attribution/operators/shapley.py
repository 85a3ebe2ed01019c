"""Shapley-value attribution over channel coalitions.

The value of a coalition S is the conversion rate of the paths whose set of
distinct channels is exactly S (0 when no path has that set).  For each set
T of channels that converted, every channel of T gets its Shapley value in
the game restricted to T's subsets; the values sum to v(T), so they split
T's conversions and revenue.  Subsets that no path has are worth nothing, so
only observed sets are looked up, in joins over (set, observed subset) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journey_attribution.functions.paths import path_parse

def coalition_values(summary: DataFrame) -> DataFrame:
    """Outcomes and rate per distinct channel set (key: sorted, comma-joined)."""
    sets = summary.where(F.col("transformedPath") != "").select(
        F.array_sort(F.array_distinct(path_parse("transformedPath"))).alias("members"),
        "conversions", "nonConversions", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    agg = sets.groupBy("members").agg(F.sum("conversions").alias("conversions"),
                                      F.sum("nonConversions").alias("nonConversions"),
                                      F.sum("revenue").alias("revenue"))
    return agg.select(F.array_join("members", ",").alias("set_key"), "members", "conversions", "revenue",
                      (F.col("conversions") / (F.col("conversions") + F.col("nonConversions"))).alias("v"))


def _log_factorial(k):
    """Natural logarithm of k!, 0 for k < 2."""
    return F.when(k < 2, 0.0).otherwise(F.aggregate(
        F.sequence(F.lit(1), F.greatest(k, F.lit(1))), F.lit(0.0), lambda total, i: total + F.log(i.cast("double"))))


def _split_credit(phi: DataFrame, values: DataFrame) -> DataFrame:
    """Turn per-set Shapley values into conversions and revenue per channel."""
    credit = phi.join(values.select("set_key", "conversions", "revenue", F.col("v").alias("vT")), "set_key")
    share = F.col("phi") / F.col("vT")
    return credit.groupBy("channel").agg(F.sum(share * F.col("conversions")).alias("conversions"),
                                         F.sum(share * F.col("revenue")).alias("revenue"))


def exact_shapley(summary: DataFrame) -> DataFrame:
    """Exact Shapley credit per channel: conversions and revenue (doubles).

    With s = |S| and n = |T|, channel i of T gets
    sum over S containing i of (s-1)!(n-s)!/n! v(S), minus
    sum over S without i of s!(n-s-1)!/n! v(S).
    Only observed channel sets have a non-zero value, so a target meets the
    observed sets whose first channel it has, and keeps those it contains.
    Its size is not limited.
    """
    values = coalition_values(summary)
    observed = values.where("v <> 0").select(
        F.col("members")[0].alias("channel"), F.col("members").alias("sub"), F.size("members").alias("s"), F.col("v").alias("v_sub"))
    targets = values.where("conversions > 0").select("set_key", "members", F.size("members").alias("n"))
    valued = (targets.withColumn("channel", F.explode("members")).join(observed, "channel").drop("channel")
              .where(F.size(F.array_except("sub", "members")) == 0))
    # ln k! = ln gamma(k + 1), as a sum of logarithms; factorials of large sets would overflow.
    n, s_ = F.col("n"), F.col("s")
    inside = F.exp(_log_factorial(s_ - 1) + _log_factorial(n - s_) - _log_factorial(n))
    outside = F.when(s_ < n, F.exp(_log_factorial(s_) + _log_factorial(n - s_ - 1) - _log_factorial(n)))
    contrib = valued.select("set_key", "v_sub", "sub", inside.alias("w_in"), outside.alias("w_out"),
                            F.explode("members").alias("channel"))
    signed = F.when(F.array_contains("sub", F.col("channel")), F.col("w_in")).otherwise(-F.col("w_out")) * F.col("v_sub")
    phi = contrib.groupBy("set_key", "channel").agg(F.sum(signed).alias("phi"))
    return _split_credit(phi, values)


def sampled_shapley(summary: DataFrame, samples: int = 200, seed: int = 7) -> DataFrame:
    """Shapley credit estimated from ``samples`` random orderings per channel set.

    Orderings come from a seeded hash, so a rerun gives the same estimate.
    Each ordering costs one coalition lookup per member instead of 2^n.
    """
    values = coalition_values(summary)
    v = values.select(F.col("set_key").alias("prefix_key"), F.col("v").alias("v_prefix"))
    targets = values.where(F.col("conversions") > 0).select("set_key", "members")
    draws = targets.select("set_key", "members", F.explode(F.sequence(F.lit(1), F.lit(samples))).alias("draw"))
    order = F.transform(
        F.array_sort(F.transform("members", lambda x: F.struct(
            F.xxhash64(F.lit(seed), F.col("set_key"), F.col("draw"), x).alias("h"), x.alias("c")))),
        lambda e: e.getField("c"))
    ordered = draws.select("set_key", "draw", order.alias("perm"))
    steps = ordered.select("set_key", "draw", "perm", F.posexplode("perm").alias("k", "channel"))
    prefix = F.array_join(F.array_sort(F.slice("perm", 1, F.col("k") + 1)), ",")
    before = F.array_join(F.array_sort(F.slice("perm", 1, F.col("k"))), ",")
    steps = steps.select("set_key", "draw", "channel", prefix.alias("with_key"), before.alias("without_key"))
    v_with = v.select(F.col("prefix_key").alias("with_key"), F.col("v_prefix").alias("v_with"))
    v_without = v.select(F.col("prefix_key").alias("without_key"), F.col("v_prefix").alias("v_without"))
    marg = (steps.join(v_with, "with_key", "left").join(v_without, "without_key", "left")
            .select("set_key", "channel",
                    (F.coalesce("v_with", F.lit(0.0)) - F.coalesce("v_without", F.lit(0.0))).alias("m")))
    phi = marg.groupBy("set_key", "channel").agg((F.sum("m") / samples).alias("phi"))
    return _split_credit(phi, values)
