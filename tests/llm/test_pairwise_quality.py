"""Learned text quality on held-out labels and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordercast.llm import pairwise_quality, queries

SCHEMA = "doc_id long, text string, good boolean, id string"


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    got = queries.preferred_documents(spark, sf001).where("held_out").join(labels.where("quality is not null"), "doc_id").toPandas()
    good, bad = got.score[got.quality == 1].to_numpy(), got.score[got.quality == 0].to_numpy()
    assert (good[:, None] > bad).mean() > 0.97
    assert (got.predicted == got.quality).mean() > 0.95


def test_weights_win_the_given_comparisons():
    random = np.random.default_rng(0)
    truth = np.array([2.0, -1.0, 0.0])
    ahead = random.normal(size=(20_000, 3))
    won = random.random(20_000) < 1 / (1 + np.exp(-ahead @ truth))
    assert np.allclose(pairwise_quality._preference_weights(np.where(won[:, None], ahead, -ahead), 1e-6), truth, atol=0.1)


@pytest.mark.parametrize("good", [[], [None], [True, True], [False]])
def test_one_sided_labels_accept_everything(spark, good):
    docs = spark.createDataFrame([(i, "some words", g, "x") for i, g in enumerate(good)], SCHEMA)
    model = pairwise_quality.fit_quality(docs, docs, F.col("good"))
    assert [r.score for r in pairwise_quality.score_quality(docs, model).collect()] == pytest.approx([0.7] * len(good))


def test_odd_texts_get_a_score(spark):
    rows = [(i, t, g, "x") for i, (t, g) in enumerate(
        [("plain words here", True), ("PLAIN!! WORDS!!", False), (None, None), ("", None), (" \n", True), ("plain words here", None), ("é" * 100_000, None)] * 3)]
    docs = spark.createDataFrame(rows, SCHEMA)
    scored = pairwise_quality.score_quality(docs, pairwise_quality.fit_quality(docs, docs, F.col("good"))).collect()
    assert all(0 <= r.score <= 1 for r in scored) and len(scored) == len(rows)
    assert len({r.score for r in scored if r.text == "plain words here"}) == 1
    assert all((r.score >= 0.7) == r.good for r in scored if r.good is not None)
    assert len({r.score for r in scored if not r.text}) == 1


def test_every_labelled_document_is_learned_from(spark):
    # Texts made up for the test: many good ones of growing length and a few bad ones, which several groups share.
    texts = [("word " * (i % 40 + 1) + str(i), True) for i in range(6_000)] + [("#!" * (i + 3), False) for i in range(60)]
    docs = spark.createDataFrame([(i, t, g, "x") for i, (t, g) in enumerate(texts)], SCHEMA)
    model = pairwise_quality.fit_quality(docs, docs.union(docs), F.col("good"))
    features = np.array([pairwise_quality.text_features(t) for t, _ in texts])
    assert np.allclose(model.mean, features.mean(0), atol=1e-6) and np.allclose(model.spread, features.std(0) + 1e-3, atol=1e-6)
    assert ((model.score(features) >= pairwise_quality.ACCEPTED) == [g for _, g in texts]).all()


def test_cut_lies_between_the_neighbouring_scores(spark):
    random = np.random.default_rng(0)
    sets = [{True: random.normal(1, 1, 50), False: random.normal(-1, 1, 30)} for _ in range(7)]
    scores = np.sort(np.concatenate([x[label] for x in sets for label in x]))
    for below in (1, 210, 559):
        cut = pairwise_quality._cut(spark.sparkContext.parallelize(sets, 3), {True: 2, False: 2}, 2 * below)
        assert cut == pytest.approx((scores[below - 1] + scores[below]) / 2, abs=1e-12)
