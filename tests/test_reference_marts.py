"""Staging and mart jobs agree with the independent DuckDB reference."""

import os

import pytest

from reviewguard.plans import marts
from reviewguard.plans.reference_sql import reference_sql
from tests.compare import assert_same

JOBS = [
    "normalise_scores", "stage_reviews", "stage_movies", "sentiment_corpus", "enrich_reviews",
    "burst_activity", "critic_stats", "publisher_stats", "critic_dimension", "point_in_time_features",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    assert_same(getattr(marts, name)(spark, data_dir), data_dir, reference_sql(name))


def test_feature_mart_matches_reference(spark, sf001):
    assert_same(marts.feature_mart(spark, sf001), sf001, reference_sql("build_marts"))


def test_top_bursty_critics(spark, sf001):
    assert_same(marts.top_bursty_critics(spark, sf001), sf001, reference_sql("top_bursty_critics"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["quarantine_raw_reviews", "run_data_tests", "ingest_raw_tables"])
def test_side_jobs_match_reference(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    assert_same(getattr(marts, name)(spark, data_dir), data_dir, reference_sql(name))


def test_quarantine_plus_staged_is_raw(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    raw = spark.read.parquet(os.path.join(data_dir, "critic_reviews.parquet")).count()
    staged = marts.stage_reviews(spark, data_dir).count()
    quarantined = marts.quarantine_raw_reviews(spark, data_dir).count()
    assert staged + quarantined == raw


def test_build_marts_writes_and_tests(spark, sf001, tmp_path):
    result = marts.build_marts_to(spark, sf001, str(tmp_path / "marts"))
    mart = spark.read.parquet(result.mart_path)
    assert_same(mart, sf001, reference_sql("build_marts"))
    assert len(result.tests) == 15
    assert result.ok
    again = marts.build_marts_to(spark, sf001, str(tmp_path / "marts"))
    assert spark.read.parquet(again.mart_path).count() == mart.count()
