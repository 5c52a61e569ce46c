"""Data-quality, distribution and critic/film/studio report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewguard.operators import critics, reports
from reviewguard.plans.context import ReviewData


def staging_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.staging_funnel(ReviewData(spark, data_dir).raw_reviews)


def timing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.timing_coverage(ReviewData(spark, data_dir).mart)


def parse_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.parse_coverage(ReviewData(spark, data_dir).staged)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.null_profile(ReviewData(spark, data_dir).mart)


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dataset_overview(ReviewData(spark, data_dir).mart)


def dataset_overview_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dataset_overview(ReviewData(spark, data_dir).mart, approx=True)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.describe_columns(ReviewData(spark, data_dir).mart)


def describe_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.describe_columns_approx(ReviewData(spark, data_dir).mart)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = ReviewData(spark, data_dir).mart
    return reports.histogram(mart, reports.histogram_bounds(mart))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ReviewData(spark, data_dir)
    return reports.value_counts(data.mart, data.corpus)


def burst_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.burst_threshold_sweep(ReviewData(spark, data_dir).mart)


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.mean_baseline(ReviewData(spark, data_dir).mart)


def timing_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.timing_extremes(ReviewData(spark, data_dir).enriched)


def critic_activity_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.critic_activity_calendar(ReviewData(spark, data_dir).daily)


def expanding_burst_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ReviewData(spark, data_dir)
    return reports.expanding_burst_ratio(data.staged, data.daily)


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = ReviewData(spark, data_dir).mart
    return reports.impute_features(mart, reports.fit_medians(mart))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.calendar_features(ReviewData(spark, data_dir).tables["partner_reviews"])


def critic_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return critics.critic_rule_flags(ReviewData(spark, data_dir).mart_cleaned)


def critic_suspicion_score(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ReviewData(spark, data_dir)
    return critics.critic_suspicion_score(data.mart, data.daily)


def bursty_critic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return critics.bursty_critic_summary(ReviewData(spark, data_dir).mart)


def _film_suspicion(data: ReviewData) -> DataFrame:
    return critics.film_suspicion(data.mart, critics.critic_suspicion_score(data.mart, data.daily))


def film_suspicion(spark: SparkSession, data_dir: str) -> DataFrame:
    return _film_suspicion(ReviewData(spark, data_dir))


def _film_studios(data: ReviewData) -> DataFrame:
    return critics.film_studio_suspicion(_film_suspicion(data), data.movies)


def film_studio_suspicion(spark: SparkSession, data_dir: str) -> DataFrame:
    return _film_studios(ReviewData(spark, data_dir))


def studio_suspicion(spark: SparkSession, data_dir: str) -> DataFrame:
    return critics.studio_suspicion(_film_studios(ReviewData(spark, data_dir)))


def studios_in_top_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return critics.studios_in_top_films(_film_studios(ReviewData(spark, data_dir)))


def critic_cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return critics.critic_cohort_summary(critics.critic_rule_flags(ReviewData(spark, data_dir).mart_cleaned))


def critic_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ReviewData(spark, data_dir)
    return critics.critic_leaderboards(
        critics.critic_rule_flags(data.mart_cleaned), critics.critic_suspicion_score(data.mart, data.daily)
    )


def review_rule_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule score of each review, with the helpful votes that readers gave it."""
    data = ReviewData(spark, data_dir)
    return critics.review_rule_score(data.mart, data.tables["review_votes"])
