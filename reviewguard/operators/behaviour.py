"""Publishing behaviour: archive imports, trailing activity, critic and outlet
profiles, and the review-level feature mart.

Burst features depend only on a critic's reviews per day, so they are computed
on a per-(critic, day) count table and joined back.  That table is at most one
row per critic per calendar day, so even a critic holding a large share of all
reviews gives a small window partition, and the sliding 8-day frame never runs
over row-level data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewguard.config import BurstConfig, DeviationConfig

MART_COLUMNS = (
    "review_id", "movie_id", "movie_title", "critic_name", "publisher_name",
    "production_company", "review_date", "split", "review_text", "word_count",
    "review_type_encoded", "score_100", "score_10", "consensus_pct", "days_since_release",
    "is_early_review", "reviews_same_day", "is_backfill_batch", "reviewer_reviews_last_7d",
    "reviewer_burst_ratio_7d", "is_reviewer_burst_any", "review_count", "positive_ratio",
    "critic_mean_score_10", "critic_std_score_10", "unique_movies", "days_active",
    "publisher_mean_score_10", "publisher_std_score_10", "z_score_critic",
    "consensus_score_10", "consensus_diff", "publisher_z_score",
)


def critic_daily_activity(staged: DataFrame, cfg: BurstConfig = BurstConfig()) -> DataFrame:
    """One row per (critic_name, review_date) with dated reviews.

    reviews_same_day counts the critic's reviews that day; more than
    ``backfill_threshold`` marks an archive import.  For other days,
    reviewer_reviews_last_7d counts the critic's non-import reviews dated
    d - 7 .. d and reviewer_burst_ratio_7d divides it by all the critic's
    dated non-import reviews; import days get NULL features and no burst.
    """
    daily = (
        staged.where(F.col("review_date").isNotNull())
        .groupBy("critic_name", "review_date")
        .agg(F.count(F.lit(1)).alias("reviews_same_day"))
        .withColumn("is_backfill_batch", F.col("reviews_same_day") > cfg.backfill_threshold)
        .withColumn(
            "_counted", F.when(F.col("is_backfill_batch"), F.lit(0)).otherwise(F.col("reviews_same_day"))
        )
    )
    by_critic = Window.partitionBy("critic_name")
    trailing = by_critic.orderBy(F.unix_date("review_date")).rangeBetween(-cfg.window_days, 0)
    last7 = F.sum("_counted").over(trailing)
    total = F.sum("_counted").over(by_critic)
    not_import = ~F.col("is_backfill_batch")
    out = daily.select(
        "critic_name",
        "review_date",
        "reviews_same_day",
        "is_backfill_batch",
        F.when(not_import, last7).cast("bigint").alias("reviewer_reviews_last_7d"),
        F.when(not_import, last7.cast("double") / total.cast("double")).alias("reviewer_burst_ratio_7d"),
    )
    return (
        out.withColumn("is_reviewer_burst_7d", F.col("reviewer_reviews_last_7d") > cfg.count_threshold)
        .withColumn("is_reviewer_burst_normalized", F.col("reviewer_burst_ratio_7d") > cfg.ratio_threshold)
        .withColumn(
            "is_reviewer_burst_any",
            F.when(
                F.col("is_backfill_batch"), F.lit(False)
            ).otherwise(F.col("is_reviewer_burst_7d") | F.col("is_reviewer_burst_normalized")),
        )
    )


BURST_COLUMNS = (
    "reviews_same_day", "is_backfill_batch", "reviewer_reviews_last_7d", "reviewer_burst_ratio_7d",
    "is_reviewer_burst_7d", "is_reviewer_burst_normalized", "is_reviewer_burst_any",
)


def burst_activity(staged: DataFrame, cfg: BurstConfig = BurstConfig()) -> DataFrame:
    """Per dated staged review: its critic-day burst features."""
    daily = critic_daily_activity(staged, cfg)
    rows = staged.where(F.col("review_date").isNotNull()).select("review_id", "critic_name", "review_date")
    return rows.join(daily, ["critic_name", "review_date"], "inner").select("review_id", *BURST_COLUMNS)


def critic_stats(staged: DataFrame) -> DataFrame:
    """Per-critic volume, label balance, score mean and spread, films and span."""
    return staged.groupBy("critic_name").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("review_type_encoded").alias("positive_ratio"),
        F.avg("score_10").alias("critic_mean_score_10"),
        F.stddev_samp("score_10").alias("critic_std_score_10"),
        F.count_distinct("movie_id").alias("unique_movies"),
        F.datediff(F.max("review_date"), F.min("review_date")).cast("bigint").alias("days_active"),
    )


def publisher_stats(staged: DataFrame) -> DataFrame:
    """Per-outlet score mean and spread; reviews without an outlet are left out."""
    return (
        staged.where(F.col("publisher_name").isNotNull())
        .groupBy("publisher_name")
        .agg(
            F.avg("score_10").alias("publisher_mean_score_10"),
            F.stddev_samp("score_10").alias("publisher_std_score_10"),
        )
    )


def enrich_reviews(staged: DataFrame, movies: DataFrame, cfg: DeviationConfig = DeviationConfig()) -> DataFrame:
    """Film metadata and release timing for each staged review; unknown films survive."""
    joined = staged.join(movies, "movie_id", "left")
    days = F.datediff(F.col("review_date"), F.col("original_release_date")).cast("bigint")
    return joined.select(
        *[F.col(c) for c in staged.columns],
        "movie_title",
        "original_release_date",
        "consensus_pct",
        "production_company",
        days.alias("days_since_release"),
        (days < cfg.early_days).alias("is_early_review"),
    )


def critic_dimension(staged: DataFrame, daily: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Critic profile plus burst count, peak trailing count and burst share.

    Burst features are constant within a critic-day, so the burst summary is
    an aggregate of the daily table weighted by its review counts.
    """
    stats = critic_stats(staged) if stats is None else stats
    counted = daily.where(~F.col("is_backfill_batch"))
    bursts = counted.groupBy("critic_name").agg(
        F.sum(F.when(F.col("is_reviewer_burst_any"), F.col("reviews_same_day")).otherwise(0))
        .cast("bigint")
        .alias("burst_review_count"),
        F.max("reviewer_reviews_last_7d").cast("bigint").alias("max_reviews_in_7d"),
    )
    return (
        stats.join(bursts, "critic_name", "left")
        .withColumn("burst_review_count", F.coalesce(F.col("burst_review_count"), F.lit(0).cast("bigint")))
        .withColumn("max_reviews_in_7d", F.coalesce(F.col("max_reviews_in_7d"), F.lit(0).cast("bigint")))
        .withColumn("burst_share", F.col("burst_review_count").cast("double") / F.col("review_count").cast("double"))
    )


def review_features(
    enriched: DataFrame,
    daily: DataFrame,
    stats: DataFrame,
    pubs: DataFrame,
    cfg: DeviationConfig = DeviationConfig(),
) -> DataFrame:
    """The feature mart: enriched reviews with burst, critic and outlet features
    and the three deviation scores.  Statistics span both folds."""
    floor = F.lit(cfg.std_floor)
    burst = daily.select(
        "critic_name", "review_date", "reviews_same_day", "is_backfill_batch",
        "reviewer_reviews_last_7d", "reviewer_burst_ratio_7d", "is_reviewer_burst_any",
    )
    mart = (
        enriched.join(burst, ["critic_name", "review_date"], "left")
        .join(stats, "critic_name", "left")
        .join(pubs, "publisher_name", "left")
        .withColumn("critic_std_score_10", F.greatest(F.coalesce(F.col("critic_std_score_10"), floor), floor))
        .withColumn("publisher_std_score_10", F.greatest(F.coalesce(F.col("publisher_std_score_10"), floor), floor))
        .withColumn("z_score_critic", (F.col("score_10") - F.col("critic_mean_score_10")) / F.col("critic_std_score_10"))
        .withColumn(
            "consensus_score_10",
            F.coalesce(F.least(F.greatest(F.col("consensus_pct") / 10.0, F.lit(0.0)), F.lit(10.0)), F.lit(0.0)),
        )
        .withColumn("consensus_diff", F.abs(F.col("score_10") - F.col("consensus_score_10")))
        .withColumn(
            "publisher_z_score",
            F.abs(F.col("score_10") - F.col("publisher_mean_score_10")) / F.col("publisher_std_score_10"),
        )
    )
    return mart.select(*MART_COLUMNS)
