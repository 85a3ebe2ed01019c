"""Attribution models on a small hand-made summary and against brute force."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from journey_attribution.functions.channels import DEFAULT_CHANNELS
from journey_attribution.operators import attribution, markov, models, paths, reports, shapley

# Summary rows made up for the tests.
SUMMARY = [("A", 1, 9, 10.0), ("B", 2, 8, 40.0), ("A > B", 7, 7, 140.0), ("B > A", 1, 19, 30.0),
           ("C", 0, 4, None), ("", 1, 0, 7.0)]
SCHEMA = "transformedPath string, conversions bigint, nonConversions bigint, revenue double"


@pytest.fixture(scope="module")
def summary(spark):
    return spark.createDataFrame(SUMMARY, SCHEMA)


def test_leave_one_out_fractions(summary):
    got = {(r["transformedPath"], r["channel"]): r["fraction"]
           for r in attribution.leave_one_out_fractions(summary).collect()}
    want = {("A", "A"): 1.0, ("B", "B"): 1.0, ("A > B", "A"): 3 / 7, ("A > B", "B"): 4 / 7, ("B > A", "A"): 1.0}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k])


def test_report_and_roas(spark, summary):
    fractions = attribution.leave_one_out_fractions(summary)
    report = attribution.channel_report(summary, fractions)
    spend = spark.createDataFrame([("A", 50.0), ("B", None), ("Z", 5.0)], "channel string, spend double")
    got = {r["channel"]: r for r in attribution.roas_report(report, spend).collect()}
    assert set(got) == {"A", "B"}
    assert got["A"]["conversions"] == pytest.approx(5) and got["A"]["revenue"] == pytest.approx(100)
    assert got["A"]["roas"] == pytest.approx(2)
    assert got["B"]["conversions"] == pytest.approx(6) and got["B"]["revenue"] == pytest.approx(120)
    assert got["B"]["spend"] is None and got["B"]["roas"] is None
    zero = spark.createDataFrame([("A", 0.0)], "channel string, spend double")
    assert attribution.roas_report(report, zero).where("channel = 'A'").first()["roas"] is None


def test_attributed_path_summary(summary):
    fractions = attribution.leave_one_out_fractions(summary)
    wide = attribution.attributed_path_summary(summary, fractions, ["A", "B", "C"])
    rows = {r["transformedPath"]: r for r in wide.collect()}
    assert len(rows) == len(SUMMARY)
    assert rows["A > B"]["A"] == pytest.approx(3 / 7) and rows["C"]["C"] == 0.0
    for r in rows.values():
        assert r["A"] + r["B"] + r["C"] == pytest.approx(1.0 if r["conversions"] and r["transformedPath"] else 0.0)
    with pytest.raises(ValueError):
        attribution.attributed_path_summary(summary, fractions, ["revenue"])


def test_heuristic_models(spark):
    paths_df = spark.createDataFrame([(["A", "B", "A"], 30.0), (["B"], 10.0), ([], 5.0)],
                                     "channels array<string>, revenue double").transform(paths.list_totals)
    first = {r["channel"]: (r["conversions"], r["revenue"]) for r in attribution.first_touch(paths_df).collect()}
    last = {r["channel"]: (r["conversions"], r["revenue"]) for r in attribution.last_touch(paths_df).collect()}
    lin = {r["channel"]: (r["conversions"], r["revenue"]) for r in attribution.linear(paths_df).collect()}
    assert first == {"A": (1, 30.0), "B": (1, 10.0)}
    assert last == {"A": (1, 30.0), "B": (1, 10.0)}
    assert lin["A"][0] == pytest.approx(2 / 3) and lin["B"][0] == pytest.approx(4 / 3)
    assert lin["A"][1] == pytest.approx(20.0) and lin["B"][1] == pytest.approx(20.0)


def test_position_based(spark):
    paths_df = spark.createDataFrame([(["A", "B", "C", "B"], 100.0), (["A"], 10.0), (["B", "A"], 20.0), ([], 5.0)],
                                     "channels array<string>, revenue double").transform(paths.list_totals)
    got = {r["channel"]: (r["conversions"], r["revenue"]) for r in attribution.position_based(paths_df).collect()}
    assert got["A"][0] == pytest.approx(0.4 + 1 + 0.5) and got["A"][1] == pytest.approx(40 + 10 + 10)
    assert got["B"][0] == pytest.approx(0.1 + 0.4 + 0.5) and got["C"][0] == pytest.approx(0.1)
    assert sum(v[0] for v in got.values()) == pytest.approx(3)


def _coalition_values(rows):
    v = {}
    for path, conv, non, rev in rows:
        if path == "":
            continue
        key = frozenset(path.split(" > "))
        c, n, r = v.get(key, (0, 0, 0.0))
        v[key] = (c + conv, n + non, r + (rev or 0.0))
    return v


def brute_force_shapley(rows):
    values = _coalition_values(rows)
    rate = {k: c / (c + n) for k, (c, n, _) in values.items()}
    credit = {}
    for members, (conv, _, rev) in values.items():
        if conv == 0:
            continue
        players = sorted(members)
        phi = dict.fromkeys(players, 0.0)
        perms = list(itertools.permutations(players))
        for perm in perms:
            seen = frozenset()
            for p in perm:
                phi[p] += rate.get(seen | {p}, 0.0) - rate.get(seen, 0.0)
                seen = seen | {p}
        for p in players:
            share = phi[p] / len(perms) / rate[members]
            c, r = credit.get(p, (0.0, 0.0))
            credit[p] = (c + share * conv, r + share * rev)
    return credit


SHAPLEY_ROWS = SUMMARY + [("A > C > B", 3, 2, 33.0), ("C > A", 2, 6, 12.0), ("B > C", 1, 1, 4.0),
                          ("D > A > B > C", 1, 3, 9.0)]


def test_exact_shapley_matches_brute_force(spark):
    df = spark.createDataFrame(SHAPLEY_ROWS, SCHEMA)
    got = {r["channel"]: (r["conversions"], r["revenue"]) for r in shapley.exact_shapley(df).collect()}
    want = brute_force_shapley(SHAPLEY_ROWS)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == pytest.approx(want[k][0]) and got[k][1] == pytest.approx(want[k][1])


def test_sampled_shapley_close_to_exact(spark):
    df = spark.createDataFrame(SHAPLEY_ROWS, SCHEMA)
    got = {r["channel"]: r["conversions"] for r in shapley.sampled_shapley(df, samples=3000).collect()}
    want = brute_force_shapley(SHAPLEY_ROWS)
    total = sum(c for p, c, _, _ in SHAPLEY_ROWS if p)
    assert sum(got.values()) == pytest.approx(total)
    for k in want:
        assert got[k] == pytest.approx(want[k][0], abs=0.35)
    again = {r["channel"]: r["conversions"] for r in shapley.sampled_shapley(df, samples=3000).collect()}
    assert again == pytest.approx(got)


def _walk_probability(trans, removed=None, steps=5000):
    """Conversion probability from '(start)' by iterating the chain."""
    out = {}
    for (a, b), n in trans.items():
        if removed is not None and b == removed:
            b = "(null)"
        out.setdefault(a, {}).setdefault(b, 0)
        out[a][b] += n
    p = {s: 0.0 for s in set(out) | {b for d in out.values() for b in d}}
    p["(conversion)"] = 1.0
    for _ in range(steps):
        for a, d in out.items():
            tot = sum(d.values())
            p[a] = sum(n / tot * p[b] for b, n in d.items())
        p["(conversion)"], p["(null)"] = 1.0, 0.0
    return p["(start)"]


def test_markov_removal_matches_iteration(spark):
    conv = spark.createDataFrame([("A > B",), ("B",), ("A > B > A",), ("",)], "transformedPath string")
    non = spark.createDataFrame([("A",), ("B > A",), ("C",)], "transformedPath string")
    trans = reports.transition_counts(conv, non)
    counts = {(r["from_state"], r["to_state"]): r["transitions"] for r in trans.collect()}
    assert counts[("(start)", "(conversion)")] == 1 and counts[("A", "B")] == 2
    got = {r["channel"]: r for r in markov.markov_removal_attribution(trans).collect()}
    p0 = _walk_probability(counts)
    effects = {c: 1 - _walk_probability(counts, c) / p0 for c in ("A", "B", "C")}
    total = sum(effects.values())
    for c, e in effects.items():
        assert got[c]["removal_effect"] == pytest.approx(e, abs=1e-9)
        assert got[c]["fraction"] == pytest.approx(e / total, abs=1e-9)
        assert got[c]["conversions"] == pytest.approx(3 * e / total, abs=1e-9)


def test_markov_no_conversions(spark):
    non = spark.createDataFrame([("A",)], "transformedPath string")
    conv = spark.createDataFrame([], "transformedPath string")
    assert markov.markov_removal_attribution(reports.transition_counts(conv, non)).count() == 0


def _newton_logistic(X, y, l2):
    n, d = X.shape
    Xb = np.hstack([X, np.ones((n, 1))])
    w = np.zeros(d + 1)
    pen = np.full(d + 1, 2 * l2)
    pen[-1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-Xb @ w))
        g = Xb.T @ (p - y) / n + pen * w
        H = (Xb * (p * (1 - p))[:, None]).T @ Xb / n + np.diag(pen)
        w -= np.linalg.solve(H, g)
    return w


def test_propensity_model_reaches_optimum(spark):
    rng = np.random.default_rng(3)
    labels = ["Email", "Direct", "Video"]
    rows = []
    for _ in range(400):
        path = list(rng.choice(labels, size=rng.integers(0, 6)))
        y = float(rng.random() < 0.2 + 0.15 * path.count("Email"))
        rows.append((path, y))
    df = spark.createDataFrame(rows, "channels array<string>, label double")
    feats = models.touch_count_features(paths.list_totals(df), DEFAULT_CHANNELS)
    got = {r["feature"]: r["weight"] for r in models.fit_propensity(feats).collect()}
    X = np.array([[p.count(c) for c in DEFAULT_CHANNELS] for p, _ in rows], dtype=float)
    y = np.array([lab for _, lab in rows])
    w = _newton_logistic(X, y, 0.005)
    for c, want in zip([*DEFAULT_CHANNELS, models.INTERCEPT], w):
        assert math.isclose(got[c], want, rel_tol=1e-3, abs_tol=1e-3), c


def test_large_sets_and_long_paths(spark):
    wide = " > ".join(f"C{k:02}" for k in range(25))
    df = spark.createDataFrame([(wide, 3, 1, 12.0), ("C03", 1, 3, 1.0)], SCHEMA)
    got = {r["channel"]: r["conversions"] for r in shapley.exact_shapley(df).collect()}
    assert len(got) == 25 and sum(got.values()) == pytest.approx(4) and got["C03"] > got["C04"]
    long = " > ".join("AB"[k % 2] for k in range(100_000))
    fractions = attribution.leave_one_out_fractions(spark.createDataFrame([(long, 1, 0, 1.0)], SCHEMA)).collect()
    assert sum(r["fraction"] for r in fractions) == pytest.approx(1)


def test_long_chains_form_one_component(spark):
    from journey_attribution.operators.components import connected_components
    links = [(k, k + 1) for k in range(300)] + [(1000, 1000), (2001, 2000), (None, 5)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(301), 0), 1000: 1000, 2000: 2000, 2001: 2000}


def _plain_leave_one_out(rows):
    rate = {path: conv / (conv + non) for path, conv, non, _ in rows}
    want = {}
    for path, conv, _, _ in rows:
        steps = path.split(" > ") if path else []
        gain = {}
        for i, step in enumerate(steps):
            short = [s for s, _ in itertools.groupby(steps[:i] + steps[i + 1:])]
            gain[step] = gain.get(step, 0) + max(rate[path] - rate.get(" > ".join(short), 0), 0)
        total = sum(gain.values())
        if conv and steps:
            want |= {(path, c): g / total for c, g in gain.items() if g} if total else {(path, steps[-1]): 1.0}
    return want


def test_leave_one_out_equals_shortening_every_path(spark):
    rng = random.Random(3)
    texts = {" > ".join(c for c, _ in itertools.groupby(rng.choices("ABC", k=rng.randint(0, 7)))) for _ in range(400)}
    rows = [(text, rng.randint(0, 5), rng.randint(1, 9), 1.0) for text in sorted(texts)]
    got = {(r["transformedPath"], r["channel"]): r["fraction"]
           for r in attribution.leave_one_out_fractions(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == pytest.approx(_plain_leave_one_out(rows))
