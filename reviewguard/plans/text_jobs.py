"""Text jobs over staged reviews and the second-language corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewguard.operators import text as tops
from reviewguard.plans.context import ReviewData


def _staged_cleaned(data: ReviewData) -> DataFrame:
    return data.staged.withColumn("text_cleaned", data.clean(F.col("review_text")))


def _texts(data: ReviewData) -> DataFrame:
    """English staged reviews and second-language reviews as (lang, review_id, text)."""
    en = data.staged.select(F.lit("en").alias("lang"), "review_id", F.col("review_text").alias("text"))
    pl = data.tables["foreign_reviews"].where(F.col("review").isNotNull()).select(
        F.lit("pl").alias("lang"), F.lit(None).cast("string").alias("review_id"), F.col("review").alias("text")
    )
    return en.unionByName(pl)


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ReviewData(spark, data_dir)
    return tops.clean_review_text(data.staged, data.lexicon)


def text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ReviewData(spark, data_dir)
    return tops.text_stats(tops.clean_review_text(data.staged, data.lexicon))


def score_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tops.score_mentions(ReviewData(spark, data_dir).scored_rows)


def strip_emoji(spark: SparkSession, data_dir: str) -> DataFrame:
    return tops.strip_emoji(ReviewData(spark, data_dir).staged)


def content_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ReviewData(spark, data_dir)
    return tops.content_tokens(tops.clean_review_text(data.staged, data.lexicon), data.lexicon)


def style_features(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ReviewData(spark, data_dir)
    return tops.style_features(_staged_cleaned(data), data.lexicon)


def lexicon_features(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ReviewData(spark, data_dir)
    return tops.lexicon_features(_texts(data), data.lexicon)


def text_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ReviewData(spark, data_dir)
    return tops.text_risk_flags(tops.lexicon_features(_texts(data), data.lexicon))


def _labelled_tokens(data: ReviewData) -> DataFrame:
    cleaned = _staged_cleaned(data)
    return cleaned.select(
        "review_type_encoded", tops.content_token_array(F.col("text_cleaned"), data.lexicon).alias("tokens")
    )


def class_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return tops.class_term_frequencies(_labelled_tokens(ReviewData(spark, data_dir)))


def class_exclusive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return tops.class_exclusive_terms(_labelled_tokens(ReviewData(spark, data_dir)))


def text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return tops.text_audit(_staged_cleaned(ReviewData(spark, data_dir)))


def clean_text_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ReviewData(spark, data_dir)
    return tops.clean_text_variants(_texts(data), data.lexicon)
