"""Planted cases with exact expected values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reviewguard import schemas
from reviewguard.functions.scores import score_to_10, score_to_100
from reviewguard.operators import behaviour, staging


@pytest.mark.parametrize(
    "raw, s100, s10",
    [("4/5", 80.0, 8), (" 3.5 / 4", 87.5, 9), ("65%", 65.0, 7), ("5", 100.0, 10), ("5.5", 55.0, 6), ("42", 42.0, 4),
     ("b+", 87.0, 9), ("F", 50.0, 5), ("6/5", 120.0, 10), ("0/5", 0.0, 1), ("3/0", None, None), ("101", None, None),
     ("-1", None, None), ("n/a", None, None), ("", None, None), (None, None, None), ("4/5\n", None, None)],
)
def test_score_parsing(spark, raw, s100, s10):
    df = spark.createDataFrame([(raw,)], "s string").select(score_to_100(F.col("s")).alias("a"))
    row = df.select("a", score_to_10(F.col("a")).alias("b")).first()
    assert row.a == s100 and row.b == s10


def _raw(spark, rows):
    full = [
        dict(movie_id="m/1", critic_name="Ann", top_critic=True, publisher_name="P", review_type="Fresh",
             review_score="8/10", review_date=None, review_content="text", ingested_at=dt.datetime(2024, 1, 1)) | r
        for r in rows
    ]
    return spark.createDataFrame([tuple(r[c] for c in staging.RAW_COLUMNS) for r in full], schemas.CRITIC_REVIEWS)


def test_trailing_counts_and_backfill(spark):
    d0 = dt.date(2020, 1, 1)
    days = [0, 0, 7, 8]
    rows = [dict(review_date=d0 + dt.timedelta(days=d), review_content=f"r{i}") for i, d in enumerate(days)]
    rows += [dict(critic_name="Imp", review_date=d0, review_content=f"i{i}") for i in range(9)]
    rows += [dict(critic_name="Eight", review_date=d0, review_content=f"e{i}") for i in range(8)]
    staged = staging.stage_reviews(_raw(spark, rows))
    daily = {(r.critic_name, r.review_date): r for r in behaviour.critic_daily_activity(staged).collect()}
    assert [daily[("Ann", d0 + dt.timedelta(days=d))].reviewer_reviews_last_7d for d in (0, 7, 8)] == [2, 3, 2]
    assert daily[("Imp", d0)].is_backfill_batch and daily[("Imp", d0)].reviewer_reviews_last_7d is None
    assert daily[("Imp", d0)].is_reviewer_burst_any is False
    assert not daily[("Eight", d0)].is_backfill_batch


def test_single_review_critic_and_unknown_film(spark):
    raw = _raw(spark, [dict(critic_name="Solo", movie_id="m/unknown", review_date=dt.date(2020, 5, 1))])
    staged = staging.stage_reviews(raw)
    movies = spark.createDataFrame([], "movie_id string, movie_title string, original_release_date date, consensus_pct double, production_company string")
    daily = behaviour.critic_daily_activity(staged)
    mart = behaviour.review_features(
        behaviour.enrich_reviews(staged, movies), daily, behaviour.critic_stats(staged), behaviour.publisher_stats(staged)
    ).first()
    assert mart.reviewer_burst_ratio_7d == 1.0 and mart.is_reviewer_burst_any
    assert mart.critic_std_score_10 == 0.5 and mart.z_score_critic == 0.0
    assert mart.consensus_score_10 == 0.0 and mart.consensus_diff == 8.0


def test_parseable_copy_survives(spark):
    raw = _raw(spark, [dict(review_score=None), dict(review_score="7/10"), dict(review_score="junk")])
    staged = staging.stage_reviews(raw).collect()
    assert len(staged) == 1 and staged[0].score_10 == 7
    quarantined = staging.quarantine_reviews(raw).collect()
    assert len(quarantined) == 2 and {r.reason for r in quarantined} == {"duplicate"}


def test_sentinel_date_kept_as_null(spark):
    staged = staging.stage_reviews(_raw(spark, [dict(review_date=dt.date(1800, 1, 1))])).first()
    assert staged.review_date is None
