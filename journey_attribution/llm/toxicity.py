"""Severity of toxic language by ordinal regression on sparse text features.

A text's features are its words and the beginnings of its words, which also
catch inflected forms. A cumulative-link model shares one weight per feature
among all grades of severity and has one threshold per grade, so that every
grade's examples help to fit all others. The result is the expected grade.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journey_attribution.llm.labelled import labelled_sample

WORDS = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings used as features.
BEGINNINGS = (4, 5)
#: Labelled documents that the model is fitted on, at most.
MAX_LABELLED = 40_000
#: Features in at least so many toxic examples are considered.
MIN_EXAMPLES = 5
#: A feature is used if it is so many times as frequent in toxic as in clean examples.
MIN_RATIO = 8.0
#: Distinct typical features from which a toxic example counts as grade 2, 3.
GRADE_STEPS = (2, 5)
#: Probability of any grade above 0 from which a text counts as toxic.
REJECT_FROM = 0.4
#: Different words whose features a task remembers before it starts afresh.
REMEMBERED = 200_000


def features_of(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) > n)]


def text_features(text: str | None) -> set[str]:
    """Features that occur in a text; none for a null text."""
    return set(chain.from_iterable(map(features_of, set(WORDS.findall(text.lower()))))) if text else set()


@dataclass(frozen=True)
class OrdinalModel:
    """Weights by feature and a rising threshold for each grade above 0."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def severity(self, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected grade, and the probability of any grade above 0, for sums of weights."""
        above = 1 / (1 + np.exp(np.asarray(self.thresholds)[:, None] - total[None, :]))
        return above.sum(axis=0), above[0]


def fit_cumulative_link(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, n_features: int,
                        ridge: float = 1e-4, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of P(grade > k) = 1 / (1 + exp(threshold[k] - x.w)).

    x holds a 1 at every (row, column) given. Gradient descent with momentum and
    per-parameter scaling; thresholds are kept in order by fitting their steps.
    """
    top = int(grades.max(initial=1))
    target = grades[:, None] > np.arange(top)[None, :]
    params = np.concatenate([np.zeros(n_features), [2.0], np.zeros(top - 1)])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for t in range(1, steps + 1):
        w, first, gaps = params[:n_features], params[n_features], np.exp(params[n_features + 1:])
        thresholds = first + np.concatenate([[0], np.cumsum(gaps)])
        total = np.bincount(rows, w[columns], len(grades))
        error = 1 / (1 + np.exp(thresholds[None, :] - total[:, None])) - target
        by_threshold = -error.mean(axis=0)
        later = np.cumsum(by_threshold[::-1])[::-1]
        grad = np.concatenate([
            np.bincount(columns, error.sum(axis=1)[rows], n_features) / len(grades) + ridge * w,
            [later[0]], later[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad ** 2
        params = params - 0.1 * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
    gaps = np.exp(params[n_features + 1:])
    return params[:n_features], params[n_features] + np.concatenate([[0], np.cumsum(gaps)])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> OrdinalModel:
    """Fit severity grades on the documents whose ``labels.toxic`` is known.

    The labels say only whether a text is toxic. Toxic examples are graded 1, 2
    or 3 by how many features typical of toxic texts they hold. Without any
    toxic example, the model finds nothing toxic.
    """
    sample = labelled_sample(docs, labels, "toxic", max_labelled).where("text IS NOT NULL").select("text", "label")

    @F.pandas_udf("array<string>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(text_features(t)))

    toxic = sample.where("label > 0").select("text").distinct()
    common = (toxic.select(F.explode(features("text")).alias("feature")).groupBy("feature").count()
              .where(F.col("count") >= MIN_EXAMPLES).select("feature").toArrow())
    names = sorted(common["feature"].to_pylist())
    nothing = OrdinalModel({}, (30.0,))
    if not names:
        return nothing

    def numbered(index: dict[str, int]) -> Column:
        """Numbers of the features in ``index`` that a text has."""
        @F.pandas_udf("array<int>")
        def known(texts: pd.Series) -> pd.Series:
            return texts.map(lambda t: sorted(index[f] for f in text_features(t) & index.keys()))

        return known("text")

    # Only counts come to the driver for all of them, and examples for the typical ones.
    counts = (sample.select("label", F.explode(numbered({name: k for k, name in enumerate(names)})).alias("k")).groupBy("k")
              .agg(F.count_if(F.col("label") > 0).alias("toxic"), F.count_if(F.col("label") <= 0).alias("clean")).toArrow())
    size = {r["toxic"]: r["count"] for r in sample.groupBy((F.col("label") > 0).alias("toxic")).count().collect()}
    toxic_rate = (counts["toxic"].to_numpy() + 0.1) / (size.get(True, 0) + 1)
    clean_rate = (counts["clean"].to_numpy() + 0.1) / (size.get(False, 0) + 1)
    typical = counts["k"].to_numpy()[toxic_rate >= MIN_RATIO * clean_rate]
    if not len(typical):
        return nothing
    index = {names[k]: place for place, k in enumerate(np.sort(typical).tolist())}
    table = sample.select("label", numbered(index).alias("known")).toArrow()
    found = table["known"].combine_chunks()
    columns = found.flatten().to_numpy()
    rows = np.repeat(np.arange(len(found)), np.diff(found.offsets.to_numpy()))
    label = table["label"].to_numpy() > 0
    hits = np.bincount(rows, minlength=len(label))
    grades = np.where(label, 1 + np.searchsorted(GRADE_STEPS, hits, side="right"), 0)
    weights, thresholds = fit_cumulative_link(rows, columns, grades, len(index))
    return OrdinalModel(dict(zip(index, map(float, weights))), tuple(map(float, thresholds)))


def with_severity(docs: DataFrame, model: OrdinalModel, text: str = "text",
                  reject_from: float = REJECT_FROM) -> DataFrame:
    """Add ``severity`` (expected grade) and ``toxic`` (the probability of a
    grade above 0 reaches ``reject_from``) to every row.

    Null and empty texts get the lowest severity. Rows are judged one by one, so
    repeated rows get equal results; columns of those two names are replaced,
    all others pass through.
    """
    weights = model.weights

    class Known(dict):
        def __missing__(self, word: str) -> tuple[str, ...]:
            hits = tuple(f for f in features_of(word) if f in weights)
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = hits
            return hits

    @F.pandas_udf("severity double, toxic boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        known = Known().__getitem__
        totals = np.array([
            sum(weights[f] for f in set(chain.from_iterable(map(known, set(WORDS.findall(t.lower()))))))
            if t else 0.0 for t in texts], dtype=float)
        severity, toxic = model.severity(totals)
        return pd.DataFrame({"severity": severity, "toxic": toxic >= reject_from})

    judged = docs.drop("severity", "toxic").withColumn("_judged", judge(F.col(text)))
    return judged.withColumns({"severity": F.col("_judged.severity"), "toxic": F.col("_judged.toxic")}).drop("_judged")
