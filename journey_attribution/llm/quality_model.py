"""Document quality score from a kernel model over text statistics.

Random Fourier features turn ridge regression into an approximation of
regression with a Gaussian kernel: cosines of random projections stand for the
kernel. The normal equations are sums over rows, so every task adds up its own
rows and only a few small matrices meet. Isotonic regression on rows that the
weights were not fitted on turns the raw output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journey_attribution.llm.labelled import labelled_sample

#: Labelled documents that the model is fitted on, at most.
MAX_LABELLED = 100_000
COMPONENTS = 256
WIDTH = 3.0
RIDGE = 1e-3
#: Tasks that add up normal equations, at most.
FIT_TASKS = 16
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_CLASSES = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "mark": b"!?",
            "stop": b".,;:", "symbol": b"#*$%&|<>@^~=+", "other": range(128, 256)}


def text_statistics(text: str | None) -> np.ndarray:
    """Statistics of a text that hold for any language: shares of character
    classes, word lengths, and repeated words, word pairs and lines."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    size, n, m = max(len(data), 1), max(len(words), 1), max(len(lines), 1)
    seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = [seen[list(c)].sum() / size for c in _CLASSES.values()]
    pairs = len(set(zip(words, words[1:])))
    return np.array([
        np.log1p(len(words)), size / n / 10, *np.sqrt(shares), len(set(words)) / n,
        (pairs + 1) / n, len(set(lines)) / m, np.log1p(n / m),
        sum(a == b for a, b in zip(words, words[1:])) / n])


N_STATISTICS = len(text_statistics(""))


def statistics(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(text_statistics)

    return of(text)


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising step function closest to y over x, as (ends of steps, values): neighbours that fall are pooled."""
    order = np.argsort(x, kind="stable")
    steps: list[list[float]] = []
    for a, b in zip(x[order], y[order]):
        steps.append([a, b, 1.0])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            end, total, n = steps.pop()
            steps[-1] = [end, steps[-1][1] + total, steps[-1][2] + n]
    return np.array([s[0] for s in steps]), np.array([(s[1] + 0.5) / (s[2] + 1) for s in steps])


@dataclass(frozen=True)
class QualityModel:
    """Scaling, random features, weights and calibration."""

    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    values: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.centre) / self.scale, -6, 6)
        waves = np.cos(z @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(x), 1))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """Calibrated probability of good quality."""
        return np.clip(np.interp(self.raw(x), self.steps, self.values), 0, 1)


def _stacked(column: pd.Series) -> np.ndarray:
    return np.vstack(column.to_list()) if len(column) else np.empty((0, N_STATISTICS))


def fit_quality(docs: DataFrame, labels: DataFrame, only: Column | None = None, max_labelled: int = MAX_LABELLED,
                seed: int = 7) -> QualityModel:
    """Fit on documents whose ``labels.quality`` is known and whose doc_id meets ``only``.

    A fifth of them, by hash of the id, calibrates the scores. Without labelled
    documents every score is 0.5.
    """
    rows = (labelled_sample(docs, labels, "quality", max_labelled, only)
            .select("label", statistics(F.col("text")).alias("x"),
                    (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(5)) == 0).alias("calibrates"))
            .coalesce(FIT_TASKS).persist())
    try:
        moments = rows.select(*(f(F.col("x")[k]).alias(f"{f.__name__}{k}")
                                for f in (F.avg, F.stddev_pop) for k in range(N_STATISTICS))).first()
        rng = np.random.default_rng(seed)
        centre, scale = np.array([m or 0.0 for m in moments], float).reshape(2, -1)
        model = QualityModel(
            centre, np.maximum(scale, 1e-3), rng.normal(size=(N_STATISTICS, COMPONENTS)) / WIDTH,
            rng.uniform(0, 2 * np.pi, COMPONENTS), np.zeros(COMPONENTS + 1), np.array([0.0]), np.array([0.5]))

        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            """One row per task: its part of X'X and X'y, and the number of rows."""
            size = COMPONENTS + 1
            square, product, n = np.zeros((size, size)), np.zeros(size), 0
            for batch in batches:
                z = model.features(_stacked(batch["x"]))
                square, product, n = square + z.T @ z, product + z.T @ batch["label"].to_numpy(float), n + len(z)
            yield pd.DataFrame({"square": [square.tobytes()], "product": [product.tobytes()], "n": [n]})

        parts = (rows.where("NOT calibrates").select("label", "x")
                 .mapInPandas(sums, "square binary, product binary, n long").collect())
        n = sum(p["n"] for p in parts)
        if not n:
            return model
        square = sum(np.frombuffer(p["square"]) for p in parts).reshape(COMPONENTS + 1, -1)
        product = sum(np.frombuffer(p["product"]) for p in parts)
        weights = np.linalg.solve(square + RIDGE * n * np.eye(len(square)), product)
        model = QualityModel(**{**model.__dict__, "weights": weights})
        held = rows.where("calibrates").select("label", "x").toPandas()
        if len(held):
            steps, values = isotonic(model.raw(_stacked(held["x"])), held["label"].to_numpy(float))
            model = QualityModel(**{**model.__dict__, "steps": steps, "values": values})
        return model
    finally:
        rows.unpersist()


def with_quality(docs: DataFrame, model: QualityModel, text: str = "text", to: str = "score") -> DataFrame:
    """Add the quality score, 0 to 1, of every whole text.

    A null text is scored like an empty one. Rows are scored one by one, so
    repeated rows get equal scores; a column already named ``to`` is replaced.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(_stacked(texts.map(text_statistics))), dtype="float64")

    return docs.withColumn(to, score(F.col(text)))
