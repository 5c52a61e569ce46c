"""Assessment of reviews in several languages, each by the saved models of its own."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewguard.models.linear import ScoreModel, SentimentModel
from reviewguard.operators.text import clean_variant
from reviewguard.plans import legacy_jobs, model_jobs
from reviewguard.plans.context import ReviewData


@dataclass
class LanguageModels:
    """How texts of one language are cleaned, and the models fitted on such texts."""

    clean: Callable[[Column], Column]
    sentiment: SentimentModel
    score: ScoreModel


def assess_by_language(reviews: DataFrame, models: dict[str, LanguageModels], text_col: str = "review_text") -> DataFrame:
    """``reviews`` with predicted_sentiment and predicted_score by the models of each row's ``lang``.

    Both are NULL for texts with nothing left after cleaning and for languages without models.
    """
    parts = [reviews.where(~F.coalesce(F.col("lang").isin(*models), F.lit(False))).withColumn("text_cleaned", F.lit(""))]
    parts[0] = parts[0].withColumn("predicted_sentiment", F.lit(None).cast("int")).withColumn("predicted_score", F.lit(None).cast("double"))
    for lang, own in models.items():
        cleaned = reviews.where(F.col("lang") == lang).withColumn("text_cleaned", F.coalesce(own.clean(F.col(text_col)), F.lit("")))
        parts.append(own.score.predict(own.sentiment.predict(cleaned)))
    named = F.col("text_cleaned") != ""
    return reduce(DataFrame.unionByName, parts).select(
        *reviews.columns, *[F.when(named, F.col(c)).alias(c) for c in ("predicted_sentiment", "predicted_score")]
    )


def saved_models(spark: SparkSession, data_dir: str) -> dict[str, LanguageModels]:
    """The saved English and Polish models; those that are missing are trained first."""
    data = ReviewData(spark, data_dir)
    polish = [model_jobs.model_dir(spark, data_dir, name) for name in ("sentiment_pl", "score_pl")]
    if not all(model_jobs._saved(spark, path) for path in polish):
        legacy_jobs.fit_language_models(spark, data_dir, "pl")
    return {
        "en": LanguageModels(data.clean, model_jobs.sentiment_model(spark, data_dir), model_jobs.score_model(spark, data_dir)),
        "pl": LanguageModels(
            lambda text: clean_variant(text, "light", data.lexicon), SentimentModel.load(spark, polish[0]), ScoreModel.load(spark, polish[1])
        ),
    }


def assess_mixed_language_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assesses submitted English reviews and the Polish corpus in one batch."""
    tables = ReviewData(spark, data_dir).tables
    english = tables["review_requests"].select(F.lit("en").alias("lang"), "request_id", "review_text")
    polish = tables["foreign_reviews"].select(F.lit("pl").alias("lang"), F.lit(None).cast("bigint").alias("request_id"), F.col("review").alias("review_text"))
    return assess_by_language(english.unionByName(polish), saved_models(spark, data_dir))
