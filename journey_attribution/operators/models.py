"""Learned models of conversion from channel touch counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journey_attribution.functions.channels import DEFAULT_CHANNELS

INTERCEPT = "(intercept)"


def touch_count_features(totals: DataFrame, channels: Sequence[str] = DEFAULT_CHANNELS) -> DataFrame:
    """One count column per channel label from the ``counts`` of path totals."""
    return totals.select("*", *[_count_of(c).alias(c) for c in channels])


def _count_of(label: str):
    """Number of touches of ``label``, as a double."""
    entry = F.get(F.filter("counts", lambda x: x["channel"] == F.lit(label)), F.lit(0))
    return F.coalesce(entry["touches"], F.lit(0)).cast("double")


def training_rows(converting: DataFrame, non_converting: DataFrame,
                  channels: Sequence[str] = DEFAULT_CHANNELS) -> DataFrame:
    """Label 1 for the totals of each conversion path, 0 for those of each non-conversion path."""
    pos = converting.select("counts", F.lit(1.0).alias("label"))
    neg = non_converting.select("counts", F.lit(0.0).alias("label"))
    return touch_count_features(pos.unionByName(neg), channels)


def fit_propensity(rows: DataFrame, channels: Sequence[str] = DEFAULT_CHANNELS, l2: float = 0.005,
                   max_iter: int = 1000, tol: float = 1e-12) -> DataFrame:
    """Logistic weights minimising mean log-loss + ``l2`` * sum of squared weights.

    MLlib's penalty is regParam / 2 times the squared norm, so regParam is
    2 * l2; features are not standardised, so the penalty applies to the
    weights as given, and the intercept is not penalised.  Training is
    distributed L-BFGS over the rows; only the weights return.
    """
    assembled = VectorAssembler(inputCols=list(channels), outputCol="features").transform(rows)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=2 * l2, elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol)
    model = lr.fit(assembled)
    weights = [(c, float(w)) for c, w in zip(channels, model.coefficients.toArray())]
    weights.append((INTERCEPT, float(model.intercept)))
    spark = SparkSession.getActiveSession() or rows.sparkSession
    return spark.createDataFrame(weights, "feature string, weight double")


def learned_attribution(totals: DataFrame, weights: DataFrame,
                        channels: Sequence[str] = DEFAULT_CHANNELS) -> DataFrame:
    """Share each conversion among its channels by their positive model weight.

    A channel's share of a path is weight x touch count over the path's
    total; when no channel of the path has a positive weight the shares
    follow the touch counts.  The weights (one row per label, so they cannot
    grow with the data) become a constant of the plan, and shares are computed
    inside the path's row.
    """
    entries = [F.lit(v) for r in weights.where(F.col("feature") != INTERCEPT).collect() for v in (r["feature"], max(r["weight"], 0.0))]
    known = F.create_map(*entries)
    counted = F.transform("counts", lambda x: F.struct(
        x["channel"].alias("channel"), x["touches"].cast("double").alias("k"),
        F.coalesce(F.try_element_at(known, x["channel"]), F.lit(0.0)).alias("w")))

    def total(value):
        return F.aggregate("steps", F.lit(0.0), lambda acc, s: acc + value(s))

    per = (totals.where("touches > 0").select("revenue", counted.alias("steps"))
           .select("revenue", total(lambda s: s["k"] * s["w"]).alias("score"), total(lambda s: s["k"]).alias("touches"),
                   F.explode("steps").alias("s")))
    share = F.when(F.col("score") > 0, F.col("s.k") * F.col("s.w") / F.col("score")).otherwise(F.col("s.k") / F.col("touches"))
    credited = per.select(F.col("s.channel").alias("channel"), "revenue", share.alias("share"))
    return credited.groupBy("channel").agg(F.sum("share").alias("conversions"),
                                           F.sum(F.col("share") * F.coalesce("revenue", F.lit(0.0))).alias("revenue"))
