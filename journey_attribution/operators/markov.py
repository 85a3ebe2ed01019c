"""Removal-effect attribution on a first-order Markov chain of paths.

Spark counts the transitions over all paths; the chain itself has one state
per channel label plus start, conversion and null, so its matrix is small
and bounded by the label set whatever the data size.  Absorption
probabilities are solved with numpy inside one Arrow-batched task.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from journey_attribution.operators.reports import CONVERSION_STATE, NULL_STATE, START_STATE

REMOVAL_SCHEMA = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("removal_effect", T.DoubleType()),
    T.StructField("fraction", T.DoubleType()),
    T.StructField("conversions", T.DoubleType()),
])


def removal_effects(transitions: pd.DataFrame) -> pd.DataFrame:
    """Removal effect, fraction and attributed conversions per channel state.

    With N the expected visits between transient states, a walk reaches the
    conversion without passing channel k with probability
    p - N[start, k] / N[k, k] * p[k], where p holds the conversion
    probabilities: one inverse gives every removal effect.
    """
    states = sorted(set(transitions["from_state"]) | set(transitions["to_state"])
                    | {START_STATE, CONVERSION_STATE, NULL_STATE})
    idx = {s: i for i, s in enumerate(states)}
    counts = np.zeros((len(states), len(states)))
    for a, b, n in transitions[["from_state", "to_state", "transitions"]].itertuples(index=False):
        counts[idx[a], idx[b]] += n
    out_tot = counts.sum(axis=1, keepdims=True)
    P = np.divide(counts, out_tot, out=np.zeros_like(counts), where=out_tot > 0)
    conv, null, start = idx[CONVERSION_STATE], idx[NULL_STATE], idx[START_STATE]
    # Absorbing states, and dead ends (no way out), stay put.
    for s in (conv, null):
        P[s, :] = 0.0
        P[s, s] = 1.0
    transient = [i for i in range(len(states)) if i not in (conv, null)]
    leaving = np.eye(len(transient)) - P[np.ix_(transient, transient)]
    try:
        visits = np.linalg.inv(leaving)
    except np.linalg.LinAlgError:  # states that lead only to each other
        visits = np.linalg.pinv(leaving)
    converts = visits @ P[transient, conv]
    first = transient.index(start)
    p0 = converts[first]
    channels = [s for s in states if s not in (START_STATE, CONVERSION_STATE, NULL_STATE)]
    if p0 <= 0 or not channels:
        return pd.DataFrame({c.name: pd.Series(dtype="object" if c.name == "channel" else "float64")
                             for c in REMOVAL_SCHEMA.fields})
    converted_paths = float(counts[[idx[c] for c in channels], conv].sum())
    at = [transient.index(idx[c]) for c in channels]
    effects = visits[first, at] / visits[at, at] * converts[at] / p0
    total = effects.sum()
    frac = effects / total if total != 0 else np.full(len(effects), np.nan)
    return pd.DataFrame({"channel": channels, "removal_effect": effects, "fraction": frac,
                         "conversions": frac * converted_paths})


def markov_removal_attribution(transitions: DataFrame) -> DataFrame:
    """One row per channel state: removal effect, fraction and conversions.

    All transitions form one group: at most one row per pair of channel labels.
    """
    return (transitions.groupBy(F.lit(1).alias("chain"))
            .applyInPandas(lambda key, pdf: removal_effects(pdf), REMOVAL_SCHEMA))


# Ship this module's code with the task, so Python workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
