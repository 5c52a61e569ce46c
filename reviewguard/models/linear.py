"""Linear text models: class-balanced logistic regression and ridge regression.

Both are MLlib models on sparse vectors, fitted by a quasi-Newton method that reads the
rows far less often than MLlib's own.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewguard.models.newton import logistic, minimise, squared
from reviewguard.models.vectorise import TextVectoriser, fit_vectoriser


def class_counts(df: DataFrame, label: str = "label") -> dict[int, int]:
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def balanced_weight_map(counts: dict[int, int]) -> dict[int, float]:
    """n / (classes * class count) per label."""
    total = sum(counts.values())
    k = len(counts)
    return {c: total / (k * n) for c, n in counts.items()}


def weight_column(weights: dict[int, float], label: str = "label") -> Column:
    expr = F.lit(None).cast("double")
    for c, w in weights.items():
        expr = F.when(F.col(label) == c, F.lit(w)).otherwise(expr)
    return expr


@dataclass
class SentimentModel:
    """N-gram features + logistic regression; predicts -1 or 1.

    The classifier's features column names its kind of features, counts or
    tfidf, so a saved model predicts on what it was fitted on.
    """

    vectoriser: TextVectoriser
    model: LogisticRegressionModel

    def predict(self, df: DataFrame, text_col: str = "text_cleaned", output: str = "predicted_sentiment") -> DataFrame:
        features = getattr(self.vectoriser, self.model.getFeaturesCol())
        feats = features(df, text_col, "_features")
        m = self.model.copy()
        m.setFeaturesCol("_features").setPredictionCol("_pred").setProbabilityCol("_prob").setRawPredictionCol("_raw")
        out = m.transform(feats)
        return out.withColumn(output, F.when(F.col("_pred") == 1.0, 1).otherwise(-1).cast("int")).drop(
            "_features", "_pred", "_prob", "_raw"
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        coef = self.model.coefficients.toArray().tolist()
        return spark.createDataFrame(list(zip(self.vectoriser.terms, map(float, coef))), "term string, coefficient double")

    def save(self, spark: SparkSession, path: str) -> None:
        self.vectoriser.save(spark, os.path.join(path, "vocabulary"))
        self.model.write().overwrite().save(os.path.join(path, "classifier"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SentimentModel":
        return cls(TextVectoriser.load(spark, os.path.join(path, "vocabulary")), LogisticRegressionModel.load(os.path.join(path, "classifier")))


def fit_sentiment(
    train: DataFrame, text_col: str = "text_cleaned", label: str = "label", c: float = 1.0, max_terms: int = 10_000,
    min_df: int = 2, ngram_max: int = 2, max_iter: int = 1000, balanced: bool = True, tfidf: bool = False,
) -> SentimentModel:
    """Fit on rows with label -1/1; class-balanced L2 logistic regression."""
    vec = fit_vectoriser(train, text_col, min_df=min_df, max_terms=max_terms, ngram_max=ngram_max)
    counts = class_counts(train, label)
    weights = balanced_weight_map(counts) if balanced else {k: 1.0 for k in counts}
    if not counts:
        raise ValueError("there are no labelled texts to fit to")
    kind = "tfidf" if tfidf else "counts"
    feats = getattr(vec, kind)(train, text_col, "_features")
    data = feats.select(
        F.col("_features").alias(kind),
        F.when(F.col(label) == 1, 1.0).otherwise(0.0).alias("_y"),
        weight_column(weights, label).alias("_w"),
    )
    found = minimise(data, max(1, len(vec.terms)), logistic, 1 / c, tolerance=1e-5, most_steps=max_iter)
    return SentimentModel(vec, _mllib_model(train.sparkSession, LogisticRegressionModel, found).setFeaturesCol(kind))


@dataclass
class ScoreModel:
    """TF-IDF + ridge regression; predictions clipped to [low, high]."""

    vectoriser: TextVectoriser
    model: LinearRegressionModel
    low: float = 1.0
    high: float = 10.0
    sublinear: bool = False

    def predict(self, df: DataFrame, text_col: str = "text_cleaned", output: str = "predicted_score") -> DataFrame:
        feats = self.vectoriser.tfidf(df, text_col, "_features")
        m = self.model.copy()
        m.setFeaturesCol("_features").setPredictionCol("_pred")
        out = m.transform(feats)
        return out.withColumn(output, F.least(F.greatest(F.col("_pred"), F.lit(self.low)), F.lit(self.high))).drop("_features", "_pred")

    def coefficients(self, spark: SparkSession) -> DataFrame:
        coef = self.model.coefficients.toArray().tolist()
        return spark.createDataFrame(list(zip(self.vectoriser.terms, map(float, coef))), "term string, coefficient double")

    def save(self, spark: SparkSession, path: str) -> None:
        self.vectoriser.save(spark, os.path.join(path, "vocabulary"))
        self.model.write().overwrite().save(os.path.join(path, "regressor"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ScoreModel":
        return cls(TextVectoriser.load(spark, os.path.join(path, "vocabulary")), LinearRegressionModel.load(os.path.join(path, "regressor")))


def fit_ridge(
    train: DataFrame, target: str, text_col: str = "text_cleaned", alpha: float = 1.0, max_terms: int = 30_000,
    min_df: int = 2, ngram_max: int = 2, max_iter: int = 1000,
) -> ScoreModel:
    vec = fit_vectoriser(train, text_col, min_df=min_df, max_terms=max_terms, ngram_max=ngram_max)
    feats = vec.tfidf(train, text_col, "_features").select(
        "_features", F.col(target).cast("double").alias("_y"), F.lit(1.0).alias("_w")
    )
    found = minimise(feats, max(1, len(vec.terms)), squared, alpha, most_steps=max_iter)
    return ScoreModel(vec, _mllib_model(train.sparkSession, LinearRegressionModel, found))


def _mllib_model(spark: SparkSession, kind: type, found: np.ndarray):
    """An MLlib model of given coefficients, the last being the intercept."""
    weights = _py2java(spark.sparkContext, Vectors.dense(found[:-1]))
    name = f"org.apache.spark.ml.{kind.__module__.rsplit('.', 1)[-1]}.{kind.__name__}"
    return kind(kind._new_java_obj(name, f"text_{uuid.uuid4().hex[:12]}", weights, float(found[-1])))
