"""Toxicity and quality models: accuracy on texts that they were not fitted on."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from journey_attribution.llm import quality_model, toxicity


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_toxic_texts_are_found_by_words_and_stems(spark, documents, prose):
    # "grunk" and "blorf..." stand for insults in this made-up corpus.
    texts = [prose(60, k) + (f" grunk blorf{prose(1, k)}" if k % 4 == 0 else "") for k in range(400)]
    table = documents(texts)
    model = toxicity.fit_toxicity(table, labels(spark, [(k, 1, int(k % 4 == 0)) for k in range(200)]))
    found = toxicity.with_severity(table, model).where("doc_id >= 200").collect()
    assert all(r.toxic == (r.doc_id % 4 == 0) for r in found)
    odd = documents([(1, None), (1, None), (2, ""), (None, "blorfzz grunk")]).withColumn("severity", F.lit("clash"))
    judged = toxicity.with_severity(odd, model).collect()
    assert sorted(r.toxic for r in judged) == [False, False, False, True]
    assert all(0 <= r.severity <= 3 for r in judged)


def test_without_toxic_examples_nothing_is_toxic(spark, documents, prose):
    table = documents([prose(20, k) for k in range(5)])
    for rows in ([], [(0, 1, 0), (1, None, None), (None, 1, 1)]):
        model = toxicity.fit_toxicity(table, labels(spark, rows))
        assert toxicity.with_severity(table, model).where("toxic").count() == 0


def test_thresholds_share_weights():
    rng = np.random.default_rng(7)
    x = rng.random((3000, 4)) < 0.4
    true = np.array([2.0, 1.0, 0.0, -1.0])
    total = x @ true + rng.logistic(size=len(x))
    grades = (total[:, None] > np.array([0.5, 2.5])).sum(axis=1)
    rows, columns = np.nonzero(x)
    weights, thresholds = toxicity.fit_cumulative_link(rows, columns, grades, 4, ridge=0)
    assert np.allclose(weights, true, atol=0.3) and np.allclose(thresholds, [0.5, 2.5], atol=0.3)


def test_quality_scores_hold_for_unseen_texts(spark, documents, prose):
    texts = [prose(80, k) if k % 3 else " ".join(["BUY!!", "NOW$$"] * 40) + prose(3, k) for k in range(600)]
    table = documents(texts)
    known = labels(spark, [(k, int(k % 3 > 0), 0) for k in range(300)])
    model = quality_model.fit_quality(table, known, F.col("doc_id") % 5 != 0)
    found = quality_model.with_quality(table, model).where("doc_id >= 300").collect()
    assert all((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in found)
    odd = quality_model.with_quality(documents([None, "", "\x00", "é" * 50_000]), model).collect()
    assert len(odd) == 4 and all(0 <= r.score <= 1 for r in odd)
    assert odd[0].score == odd[1].score


@pytest.mark.parametrize("rows", [[], [(0, 1, 0)]])
def test_quality_without_enough_labels(spark, documents, rows):
    table = documents(["a b", None])
    model = quality_model.fit_quality(table, labels(spark, rows))
    assert all(0 <= r.score <= 1 for r in quality_model.with_quality(table, model).collect())
    assert quality_model.with_quality(documents([]), model).count() == 0


def test_isotonic_steps_rise():
    x = np.arange(6.0)
    steps, values = quality_model.isotonic(x, np.array([0, 1, 0, 1, 1, 1.0]))
    assert steps.tolist() == [0, 2, 5] or (np.diff(values) > 0).all()
