"""Training, scoring and evaluation jobs for the text models.

Models are saved under the input folder's area of the shared folder; jobs
that use a model load the saved one and train it only when none is saved yet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewguard.config import BIAS_WEIGHTS, ScoreConfig, SentimentConfig
from reviewguard.models import linear, vectorise
from reviewguard.operators import model_reports as mr
from reviewguard.plans.context import ReviewData
from reviewguard.sources import sinks
from reviewguard.sources.workspace import data_key, job_dir, stored


def model_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    return job_dir(spark, "models", data_key(data_dir), name)


def metrics_path(spark: SparkSession, data_dir: str) -> str:
    return job_dir(spark, "metrics", data_key(data_dir))


def _saved(spark: SparkSession, path: str) -> bool:
    from reviewguard.sources.tables import table_exists

    return table_exists(spark, os.path.join(path, "_DONE"))


def _mark_done(spark: SparkSession, path: str) -> None:
    sinks._write_text(spark, os.path.join(path, "_DONE"), "ok")


def labelled_corpus(data: ReviewData) -> DataFrame:
    """Sentiment corpus rows with a label, text cleaned."""
    return data.corpus.where(F.col("label").isNotNull()).withColumn("text_cleaned", data.clean(F.col("text")))


def scored_reviews(data: ReviewData) -> DataFrame:
    """Mart rows with a 1-10 score, text cleaned."""
    return data.mart_cleaned.where(F.col("score_10").isNotNull())


def ngram_counts(spark: SparkSession, data_dir: str, cfg: SentimentConfig = SentimentConfig()) -> DataFrame:
    docs = labelled_corpus(ReviewData(spark, data_dir))
    terms = vectorise.with_terms(docs.select("text_cleaned"), "text_cleaned", "terms", 1, cfg.ngram_max).select("terms")
    return vectorise.capped_vocabulary(vectorise.term_frequencies(terms), cfg.min_df, cfg.max_terms)


def tfidf_vectors(spark: SparkSession, data_dir: str, cfg: ScoreConfig = ScoreConfig()) -> DataFrame:
    docs = stored(scored_reviews(ReviewData(spark, data_dir)).select("review_id", "text_cleaned"), "texts")
    vec = vectorise.fit_vectoriser(docs, min_df=cfg.min_df, max_terms=cfg.max_terms, ngram_max=cfg.ngram_max)
    return vectorise.tfidf_long(docs, vec, "review_id")


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = ReviewData(spark, data_dir).corpus.where(F.col("label").isNotNull())
    counts = corpus.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    from pyspark.sql import Window

    whole = Window.partitionBy()  # one row per label: at most two rows
    return counts.select(
        F.col("label").cast("int"),
        F.col("rows").cast("bigint"),
        (F.sum("rows").over(whole) / (F.count(F.lit(1)).over(whole) * F.col("rows"))).alias("weight"),
    )


def _classification_metrics(pred: DataFrame, n_train: int) -> dict[str, float]:
    rows = mr.classification_report(pred, F.col("label"), F.col("predicted_sentiment")).collect()
    out = {r.metric: r.value for r in rows}
    out["n_train"] = float(n_train)
    return out


def train_sentiment(spark: SparkSession, data_dir: str, cfg: SentimentConfig = SentimentConfig()) -> tuple[linear.SentimentModel, dict]:
    data = ReviewData(spark, data_dir)
    corpus = stored(labelled_corpus(data).select("text_cleaned", "label", "split"), "labelled_texts")
    train = corpus.where(F.col("split") == "train")
    holdout = corpus.where(F.col("split") == "holdout")
    model = linear.fit_sentiment(train, c=cfg.c, max_terms=cfg.max_terms, min_df=cfg.min_df, ngram_max=cfg.ngram_max, max_iter=cfg.max_iter)
    metrics = _classification_metrics(model.predict(holdout), train.count())
    path = model_dir(spark, data_dir, "sentiment_en")
    model.save(spark, path)
    _mark_done(spark, path)
    return model, metrics


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the sentiment classifier on the train fold, evaluate on holdout, save both."""
    _, metrics = train_sentiment(spark, data_dir)
    all_metrics = sinks.upsert_metrics(spark, metrics_path(spark, data_dir), "sentiment_en", metrics)
    return all_metrics.where(F.col("model") == "sentiment_en")


def sentiment_model(spark: SparkSession, data_dir: str) -> linear.SentimentModel:
    path = model_dir(spark, data_dir, "sentiment_en")
    if _saved(spark, path):
        return linear.SentimentModel.load(spark, path)
    return train_sentiment(spark, data_dir)[0]


def train_score(spark: SparkSession, data_dir: str, cfg: ScoreConfig = ScoreConfig()) -> tuple[linear.ScoreModel, dict]:
    data = ReviewData(spark, data_dir)
    rows = stored(scored_reviews(data).select("text_cleaned", "score_10", "split"), "scored_texts")
    train = rows.where(F.col("split") == "train")
    holdout = rows.where(F.col("split") == "holdout")
    model = linear.fit_ridge(train, "score_10", alpha=cfg.alpha, max_terms=cfg.max_terms, min_df=cfg.min_df, ngram_max=cfg.ngram_max, max_iter=cfg.max_iter)
    report = {r.metric: r.value for r in mr.regression_report(model.predict(holdout)).collect()}
    metrics = {"mae": report["mae"], "r2": report["r2"], "within_1": report["within_1"], "n": report["n"], "n_train": float(train.count())}
    path = model_dir(spark, data_dir, "score_regressor")
    model.save(spark, path)
    _mark_done(spark, path)
    return model, metrics


def train_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ridge text-to-score model on the train fold, evaluate on holdout, save both."""
    _, metrics = train_score(spark, data_dir)
    all_metrics = sinks.upsert_metrics(spark, metrics_path(spark, data_dir), "score_regressor", metrics)
    return all_metrics.where(F.col("model") == "score_regressor")


def score_model(spark: SparkSession, data_dir: str) -> linear.ScoreModel:
    path = model_dir(spark, data_dir, "score_regressor")
    if _saved(spark, path):
        return linear.ScoreModel.load(spark, path)
    return train_score(spark, data_dir)[0]


def top_terms(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    coefs = sentiment_model(spark, data_dir).coefficients(spark)
    from pyspark.sql import Window

    pos = coefs.where(F.col("coefficient") > 0).orderBy(F.col("coefficient").desc(), "term").limit(k)
    neg = coefs.where(F.col("coefficient") < 0).orderBy(F.col("coefficient").asc(), "term").limit(k)
    # Each ranking window covers at most k rows.
    pos = pos.withColumn("rank", F.row_number().over(Window.orderBy(F.col("coefficient").desc(), "term")))
    neg = neg.withColumn("rank", F.row_number().over(Window.orderBy(F.col("coefficient").asc(), "term")))
    return pos.withColumn("direction", F.lit("positive")).unionByName(neg.withColumn("direction", F.lit("negative"))).select(
        "direction", F.col("rank").cast("int"), "term", "coefficient"
    )


def with_predictions(data: ReviewData, sent: linear.SentimentModel, score: linear.ScoreModel) -> DataFrame:
    """Mart rows with both predictions and the residual."""
    return mr.add_residuals(score.predict(sent.predict(data.mart_cleaned)))


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ReviewData(spark, data_dir)
    rows = with_predictions(data, sentiment_model(spark, data_dir), score_model(spark, data_dir))
    kept = ["review_id", "text_cleaned", "predicted_sentiment", "predicted_score", "score_residual", "sentiment_diff"]
    components = [name for name, _ in BIAS_WEIGHTS if name not in kept]
    rows = stored(rows.select(*kept, *components), "predicted_reviews")
    return mr.fit_bias_score(rows).transform(rows).select(*kept, "bias_score")
