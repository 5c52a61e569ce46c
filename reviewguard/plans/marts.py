"""Staging and mart jobs over the raw review feed and film table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewguard.operators import history, staging
from reviewguard.plans.context import ReviewData


def normalise_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct free-form rating of the feed with its 0-100 and 1-10 score."""
    return staging.normalise_scores(ReviewData(spark, data_dir).raw_reviews)


def stage_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged review table."""
    return ReviewData(spark, data_dir).staged


def stage_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film metadata projected to the five mart columns."""
    return ReviewData(spark, data_dir).movies


def quarantine_raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the raw rows that staging drops, each with its reason, as a table of their own."""
    from reviewguard.sources.sinks import publish_table
    from reviewguard.sources.workspace import data_key, job_dir

    dropped = staging.quarantine_reviews(ReviewData(spark, data_dir).raw_reviews)
    return spark.read.parquet(publish_table(dropped, job_dir(spark, "quarantine", data_key(data_dir))))


def sentiment_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """External labelled corpus plus labelled staged reviews."""
    return ReviewData(spark, data_dir).corpus


def enrich_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged reviews with film metadata and release timing."""
    return ReviewData(spark, data_dir).enriched


def burst_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dated staged review: same-day volume, import flag, trailing volume and bursts."""
    return ReviewData(spark, data_dir).burst


def critic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ReviewData(spark, data_dir).critic_stats


def publisher_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ReviewData(spark, data_dir).publisher_stats


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dated review with its critic's and outlet's record before that day."""
    return history.point_in_time_features(ReviewData(spark, data_dir).staged)


def critic_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return ReviewData(spark, data_dir).dimension


def feature_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review-level feature mart as a lazy plan (no files written)."""
    return ReviewData(spark, data_dir).mart


def top_bursty_critics(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The critics with the highest trailing 8-day peak, archive imports set aside."""
    dim = ReviewData(spark, data_dir).dimension
    return (
        dim.orderBy(F.col("max_reviews_in_7d").desc(), F.col("critic_name").asc())
        .limit(k)
        .select("critic_name", "max_reviews_in_7d", "burst_review_count", "review_count", "burst_share")
    )


def data_test_relations(data: ReviewData, include_corpus: bool = True) -> dict[str, DataFrame]:
    rel = {
        "stage_reviews": data.staged,
        "stage_movies": data.movies,
        "build_marts": data.mart,
        "critic_dimension": data.dimension,
        "burst_activity": data.burst,
    }
    if include_corpus:
        rel["sentiment_corpus"] = data.corpus
    return rel


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seventeen declared data tests over the built relations."""
    from reviewguard.operators.quality import check_constraints

    return check_constraints(spark, data_test_relations(ReviewData(spark, data_dir)))


class BuildResult:
    """Outcome of a full mart build: where the marts went and the data tests."""

    def __init__(self, mart_path: str, dimension_path: str, tests: list, failed: list):
        self.mart_path = mart_path
        self.dimension_path = dimension_path
        self.tests = tests
        self.failed = failed

    @property
    def ok(self) -> bool:
        return not self.failed


def build_marts_to(spark: SparkSession, data_dir: str, target: str) -> BuildResult:
    """Full refresh: stage, write the feature mart and critic dimension under
    ``target``, run the data tests on the written tables, and make the two
    tables live only if all tests pass.

    The staged reviews and daily activity are written once and both marts are
    built from those files, so the staging shuffle runs once per build.
    """
    import os

    from reviewguard.operators import behaviour
    from reviewguard.operators.quality import check_constraints
    from reviewguard.sources.sinks import make_live, publish_table, read_published, write_version

    data = ReviewData(spark, data_dir)
    publish_table(data.staged, os.path.join(target, "staged_reviews"))
    staged = read_published(spark, os.path.join(target, "staged_reviews"))
    daily = behaviour.critic_daily_activity(staged, data.burst_cfg)
    stats = behaviour.critic_stats(staged)
    pubs = behaviour.publisher_stats(staged)
    enriched = behaviour.enrich_reviews(staged, data.movies, data.deviation_cfg)
    mart = behaviour.review_features(enriched, daily, stats, pubs, data.deviation_cfg)
    dim = behaviour.critic_dimension(staged, daily, stats)
    mart_path = write_version(mart, os.path.join(target, "feature_mart"))
    dim_path = write_version(dim, os.path.join(target, "critic_dimension"))
    written_mart = spark.read.parquet(mart_path)
    written_dim = spark.read.parquet(dim_path)
    relations = {
        "stage_reviews": staged,
        "stage_movies": data.movies,
        "build_marts": written_mart,
        "critic_dimension": written_dim,
        "burst_activity": behaviour.burst_activity(staged, data.burst_cfg),
    }
    tests = check_constraints(spark, relations).collect()
    failed = [t for t in tests if not t.passed]
    publish_table(
        spark.createDataFrame(tests, "relation string, column_name string, test string, failures bigint, passed boolean"),
        os.path.join(target, "data_tests"),
    )
    if not failed:
        make_live(spark, mart_path)
        make_live(spark, dim_path)
    return BuildResult(mart_path, dim_path, tests, failed)


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled full build; returns the written feature mart.

    Outputs go to this input folder's area of the shared folder, with the data-test
    results beside the marts.  If a test fails, so does the build, and the marts of the
    last good build stay live.
    """
    from reviewguard.sources.workspace import data_key, job_dir

    result = build_marts_to(spark, data_dir, job_dir(spark, "marts", data_key(data_dir)))
    if result.failed:
        names = ", ".join(f"{t.relation}.{t.column_name}:{t.test}" for t in result.failed)
        raise RuntimeError(f"the mart build failed {len(result.failed)} data tests: {names}")
    return spark.read.parquet(result.mart_path)


def ingest_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed, film table and external corpus as typed tables."""
    from reviewguard.sources.landing import land_raw_tables
    from reviewguard.sources.workspace import data_key, job_dir

    landed = land_raw_tables(spark, data_dir, job_dir(spark, "landed", data_key(data_dir)))
    return spark.createDataFrame(landed, "table_name string, row_count bigint, column_count int")
