"""Model building blocks against NumPy and planted cases."""

import hashlib
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from reviewguard.models import  linear, vectorise
from reviewguard.operators import corpus


def test_stratified_holdout_quotas(spark):
    rows = [(f"text {i % 37}", 0 if i % 3 else 2) for i in range(301)]
    df = spark.createDataFrame(rows, "review string, sentiment int")
    out = corpus.stratified_holdout(df, "sentiment", 0.2, 42)
    hold = out.where(F.col("split") == "holdout").groupBy("sentiment").count().collect()
    total = sum(r["count"] for r in hold)
    assert total == math.ceil(0.2 * 301)
    for r in hold:
        n_c = sum(1 for _, s in rows if s == r.sentiment)
        assert abs(r["count"] - total * n_c / 301) <= 1
    again = corpus.stratified_holdout(df, "sentiment", 0.2, 42)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))


def test_recognise_partner_columns():
    cols = ["movie_slug", "review_ref", "creation_date", "critic", "is_top_critic", "original_score",
            "review_state", "publication", "review_text", "score_sentiment", "review_url"]
    assert corpus.recognise_columns(cols) == {"top_critic": "is_top_critic", "text": "review_text", "label": "review_state"}


def test_ngram_terms(spark):
    df = spark.createDataFrame([("a bb ccc dd",), ("",), ("x",)], "t string")
    got = [r.terms for r in vectorise.with_terms(df, "t").collect()]
    assert got == [["bb", "ccc", "dd", "bb ccc", "ccc dd"], [], []]


def _separable(spark):
    # Word bags made up for the test: the score of a text counts its words of praise.
    rng = np.random.RandomState(9)
    praise, blame, plain = ("charming vivid tender witty".split(), "stale hollow noisy limp".split(), "scene plot cast sound light".split())
    rows = []
    for _ in range(90):
        n = int(rng.choice([0, 4]))
        words = [*rng.choice(praise, n), *rng.choice(blame, 4 - n), *rng.choice(plain, 6)]
        rows.append((" ".join(rng.permutation(words)), 1 if n else -1, 3.0 + n))
    return spark.createDataFrame(rows, "text_cleaned string, label int, score double")


def test_text_models_on_separable_corpus(spark):
    df = _separable(spark)
    sent = linear.fit_sentiment(df)
    acc = sent.predict(df).agg(F.avg((F.col("predicted_sentiment") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.95
    reg = linear.fit_ridge(df, "score")
    mae = reg.predict(df).agg(F.avg(F.abs(F.col("predicted_score") - F.col("score")))).first()[0]
    assert mae < 1.0


@pytest.mark.parametrize("tfidf", [False, True])
def test_a_saved_model_predicts_on_the_features_it_was_fitted_on(spark, tmp_path, tfidf):
    df = _separable(spark)
    fitted = linear.fit_sentiment(df, tfidf=tfidf)
    fitted.save(spark, str(tmp_path / "m"))
    again = linear.SentimentModel.load(spark, str(tmp_path / "m"))
    assert again.model.getFeaturesCol() == ("tfidf" if tfidf else "counts")
    assert [r.predicted_sentiment for r in again.predict(df).collect()] == [r.label for r in df.collect()]


def test_ridge_solves_the_normal_equations(spark, tmp_path):
    df = _separable(spark)
    fitted = linear.fit_ridge(df, "score", alpha=0.5)
    rows = fitted.vectoriser.tfidf(df, "text_cleaned", "x").select("x", "score").collect()
    x, y = np.array([r.x.toArray() for r in rows]), np.array([r.score for r in rows])
    centred = x - x.mean(axis=0)
    want = np.linalg.solve(centred.T @ centred + 0.5 * np.eye(x.shape[1]), centred.T @ (y - y.mean()))
    assert np.allclose(fitted.model.coefficients.toArray(), want, atol=1e-5)
    assert np.isclose(fitted.model.intercept, y.mean() - x.mean(axis=0) @ want, atol=1e-5)
    fitted.save(spark, str(tmp_path / "m"))
    again = linear.ScoreModel.load(spark, str(tmp_path / "m"))
    scores = [[r.predicted_score for r in model.predict(df).collect()] for model in (fitted, again)]
    assert scores[0] == scores[1]


def test_classifier_reaches_the_minimum_in_few_passes(spark):
    # Texts made up for the test: words in random order, a few of them leaning to one label.
    rng = np.random.RandomState(5)
    words = [f"word{i:02}" for i in range(40)]
    rows = []
    for _ in range(3000):
        picked = rng.choice(40, 20)
        rows.append((" ".join(words[i] for i in picked), 1 if (picked < 8).sum() + rng.standard_normal() > 4 else -1))
    df = spark.createDataFrame(rows, "text_cleaned string, label int").repartition(4).cache()
    spark.sparkContext.setJobGroup("fit", "fit of a classifier")
    fitted = linear.fit_sentiment(df)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("fit"))
    spark.sparkContext.setJobGroup("other", "")
    x, label = zip(*((r.counts.toArray(), r.label) for r in fitted.vectoriser.counts(df).collect()))
    x, label = np.array(x), np.array(label)
    weight = len(label) / 2 / np.where(label > 0, (label > 0).sum(), (label < 0).sum())
    at, found = np.zeros(x.shape[1] + 1), np.append(fitted.model.coefficients.toArray(), fitted.model.intercept)
    x, ridge = np.column_stack([x, np.ones(len(x))]), np.append(np.ones(x.shape[1]), 0)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-x @ at))
        curvature = (x.T * (weight * chance * (1 - chance))) @ x + np.diag(ridge)
        at -= np.linalg.solve(curvature, x.T @ (weight * (chance - (label > 0))) + ridge * at)
    assert np.abs(found - at).max() < 0.002 * np.abs(at).max()
    assert jobs < 60
