"""Critic, film and studio suspicion analytics on the staged, import-aware features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewguard.operators.staging import plausible_date


def clip01(c: Column) -> Column:
    """Clip to 0..1, keeping NULL (greatest/least would skip it)."""
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0)))


def critic_rule_flags(mart_cleaned: DataFrame) -> DataFrame:
    """Per-critic profile; suspicious with few dated reviews, one-sided labels or a short span.

    The global mean score is derived from the per-critic sums, so the review
    rows are aggregated once.
    """
    per = mart_cleaned.groupBy("critic_name").agg(
        F.count("review_date").cast("bigint").alias("review_count"),
        F.min("review_date").alias("first_review"),
        F.max("review_date").alias("last_review"),
        F.avg(F.when(F.col("review_type_encoded") == 1, 1.0).otherwise(0.0)).alias("positive_ratio"),
        F.count_distinct("movie_title").cast("bigint").alias("unique_movies"),
        F.avg("score_10").alias("critic_mean_score_10"),
        F.stddev_samp("score_10").alias("critic_std_score_10"),
        F.avg(F.length("text_cleaned")).alias("critic_mean_length"),
        F.sum("score_10").alias("_sum"),
        F.count("score_10").alias("_n"),
    )
    g = per.agg(F.try_divide(F.sum("_sum").cast("double"), F.sum("_n").cast("double")).alias("m")).first().m
    dev = F.abs(F.col("critic_mean_score_10") - F.lit(g).cast("double"))
    days = F.datediff("last_review", "first_review").cast("bigint")
    pr = F.col("positive_ratio")

    def yes(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    return per.select(
        "critic_name", "review_count", "first_review", "last_review", "positive_ratio", "unique_movies",
        "critic_mean_score_10", "critic_std_score_10", "critic_mean_length",
        dev.alias("deviation_from_mean"), days.alias("days_active"),
        (yes(F.col("review_count") < 5) | yes(pr > 0.95) | yes(pr < 0.05) | yes(days < 30)).alias("is_suspicious"),
    )


def critic_suspicion_score(mart: DataFrame, daily: DataFrame) -> DataFrame:
    """1-10 score from bursts, volume, one-sided labels, low spread and early reviewing.

    Burst counts come from the per-day activity table (the > 10 flag only).
    """
    per = mart.groupBy("critic_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("review_count"),
        F.avg("review_type_encoded").alias("positive_ratio"),
        F.stddev_samp("score_10").alias("critic_std_score_10"),
        F.avg("days_since_release").alias("avg_days_since_release"),
    )
    bursts = (
        daily.where(~F.col("is_backfill_batch") & F.col("is_reviewer_burst_7d"))
        .groupBy("critic_name")
        .agg(F.sum("reviews_same_day").cast("bigint").alias("burst_count"))
    )
    out = per.join(bursts, "critic_name", "left").withColumn(
        "burst_count", F.coalesce(F.col("burst_count"), F.lit(0).cast("bigint"))
    )
    inner = (
        0.30 * clip01(F.col("burst_count") / 5.0)
        + 0.15 * clip01((F.col("review_count") - 10) / 100.0)
        + 0.25 * 2 * F.abs(F.col("positive_ratio") - 0.5)
        + 0.20 * (1 - clip01(F.col("critic_std_score_10") / 2.5))
        + 0.10 * clip01((7 - F.col("avg_days_since_release")) / 7.0)
    )
    return out.select(
        "critic_name", "review_count", "positive_ratio", "critic_std_score_10", "burst_count",
        "avg_days_since_release", (1 + 9 * inner).alias("suspicious_score"),
    )


def bursty_critic_summary(mart: DataFrame) -> DataFrame:
    return (
        mart.where(F.col("is_reviewer_burst_any"))
        .groupBy("critic_name")
        .agg(
            F.max("reviewer_reviews_last_7d").cast("bigint").alias("max_burst_7d"),
            F.max("reviewer_burst_ratio_7d").alias("max_burst_ratio"),
            F.min("review_date").alias("first_review"),
            F.max("review_date").alias("last_review"),
            F.count(F.lit(1)).cast("bigint").alias("flagged_reviews"),
        )
    )


def film_suspicion(mart: DataFrame, suspicion: DataFrame, threshold: float = 7.0, min_reviews: int = 10, key: str = "movie_title") -> DataFrame:
    """Per title: reviews by critics scoring at least ``threshold``, totals and ratio."""
    scored = mart.where(F.col(key).isNotNull()).join(
        suspicion.select("critic_name", "suspicious_score"), "critic_name", "left"
    )
    susp = F.coalesce(F.col("suspicious_score") >= threshold, F.lit(False))
    return (
        scored.groupBy(key)
        .agg(
            F.count_if(susp).cast("bigint").alias("suspicious_reviews"),
            F.count(F.lit(1)).cast("bigint").alias("total_reviews"),
            F.count_distinct(F.when(susp, F.col("critic_name"))).cast("bigint").alias("suspicious_reviewers"),
        )
        .where(F.col("total_reviews") >= min_reviews)
        .withColumn("suspicious_ratio", F.col("suspicious_reviews") / F.col("total_reviews"))
        .select(key, "suspicious_reviews", "total_reviews", "suspicious_ratio", "suspicious_reviewers")
    )


def film_studio_suspicion(films_susp: DataFrame, movies: DataFrame) -> DataFrame:
    pairs = movies.select("movie_title", "production_company").distinct()
    return films_susp.join(pairs, "movie_title", "inner").select(
        "movie_title", "production_company", "suspicious_reviews", "total_reviews", "suspicious_ratio", "suspicious_reviewers"
    )


def studio_suspicion(film_studios: DataFrame) -> DataFrame:
    return film_studios.groupBy("production_company").agg(
        F.sum("suspicious_reviews").cast("bigint").alias("suspicious_reviews"),
        F.sum("total_reviews").cast("bigint").alias("total_reviews"),
        F.avg("suspicious_ratio").alias("suspicious_ratio"),
        F.count_distinct("movie_title").cast("bigint").alias("movies"),
    )


def studios_in_top_films(film_studios: DataFrame, n: int = 200) -> DataFrame:
    top = film_studios.orderBy(
        F.col("suspicious_reviews").desc(), F.col("suspicious_ratio").desc(), F.col("total_reviews").desc(),
        F.col("movie_title").asc(), F.col("production_company").asc_nulls_first(),
    ).limit(n)
    return top.groupBy("production_company").agg(
        F.count_distinct("movie_title").cast("bigint").alias("movies_in_top"),
        F.sum("suspicious_reviews").cast("bigint").alias("suspicious_reviews_in_top"),
    )


COHORT_COLUMNS = ("positive_ratio", "days_active", "unique_movies", "deviation_from_mean")


def critic_cohort_summary(flags: DataFrame) -> DataFrame:
    """All, normal and suspicious critics compared in one aggregate pass."""
    cohorts = (("all", F.lit(True)), ("normal", ~F.col("is_suspicious")), ("suspicious", F.col("is_suspicious")))
    aggs = [F.count(F.lit(1)).alias("total")]
    for name, cond in cohorts:
        rc = F.when(cond, F.col("review_count").cast("double"))
        aggs += [
            F.count_if(cond).alias(f"{name}_n"),
            F.avg(rc).alias(f"{name}_mean_reviews"),
            F.percentile(rc, F.lit(0.5)).alias(f"{name}_median_reviews"),
            *[F.avg(F.when(cond, F.col(c).cast("double"))).alias(f"{name}_{c}") for c in COHORT_COLUMNS],
        ]
    wide = flags.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("cohort"),
            F.col(f"{name}_n").cast("bigint").alias("critics"),
            F.coalesce(F.try_divide(F.col(f"{name}_n").cast("double"), F.col("total").cast("double")), F.lit(0.0)).alias("share"),
            F.col(f"{name}_mean_reviews").alias("mean_reviews"),
            F.col(f"{name}_median_reviews").cast("double").alias("median_reviews"),
            *[F.col(f"{name}_{c}").alias(f"mean_{c if c != 'deviation_from_mean' else 'deviation'}") for c in COHORT_COLUMNS],
        )
        for name, _ in cohorts
    ]
    return wide.select(F.inline(F.array(*rows)))


def critic_leaderboards(flags: DataFrame, suspicion: DataFrame, k: int = 20, min_reviews: int = 10) -> DataFrame:
    profile = flags.join(suspicion.select("critic_name", "suspicious_score"), "critic_name", "left")
    enough = F.col("review_count") >= min_reviews
    boards = (
        ("most_active", F.col("review_count").cast("double"), True, F.lit(True)),
        ("most_positive", F.col("positive_ratio"), True, enough),
        ("most_negative", F.col("positive_ratio"), False, enough),
        ("most_deviant", F.col("deviation_from_mean"), True, enough),
        ("most_suspicious", F.col("suspicious_score"), True, F.lit(True)),
    )
    parts = []
    for name, value, desc, cond in boards:
        b = profile.where(F.coalesce(cond, F.lit(False)) & value.isNotNull()).select(
            F.lit(name).alias("board"), "critic_name", value.alias("value")
        )
        order = F.col("value").desc() if desc else F.col("value").asc()
        parts.append(b.orderBy(order, F.col("critic_name").asc()).limit(k))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def helpful_votes(votes: DataFrame) -> DataFrame:
    """Helpful votes per film, critic and plausible date; a review's tallies add up."""
    keys = ["movie_id", "critic_name", plausible_date(F.col("review_date")).alias("review_date")]
    return votes.groupBy(*keys).agg(F.coalesce(F.sum("helpful_votes"), F.lit(0)).alias("helpful_votes"))


def review_rule_score(mart: DataFrame, votes: DataFrame) -> DataFrame:
    """Rule score per review, from 0 to 0.95, with the rules that apply.

    0.3 if the trailing count is above 10, 0.2 if published before release, 0.2 if the score
    is more than 3 points from the global mean, 0.15 for fewer than 2 helpful votes and 0.15
    for a critic with fewer than 3 reviews.  A review without a tally has 0 votes; reviews of
    one critic, film and date share theirs.
    """
    m = mart.agg(F.avg("score_10").alias("m")).first().m
    rules = {
        "rule_burst": (0.3, F.col("reviewer_reviews_last_7d") > 10),
        "rule_pre_release": (0.2, F.col("days_since_release") < 0),
        "rule_rating_deviation": (0.2, F.abs(F.col("score_10") - F.lit(m)) > 3),
        "rule_few_helpful_votes": (0.15, F.col("helpful_votes") < 2),
        "rule_low_volume": (0.15, F.col("review_count") < 3),
    }
    tally = helpful_votes(votes).select(
        F.col("movie_id").alias("_film"), F.col("critic_name").alias("_critic"), F.col("review_date").alias("_day"), "helpful_votes"
    )
    same = (F.col("movie_id") == F.col("_film")) & (F.col("critic_name") == F.col("_critic")) & F.col("review_date").eqNullSafe(F.col("_day"))
    voted = mart.join(tally, same, "left").withColumn("helpful_votes", F.coalesce("helpful_votes", F.lit(0)))
    return voted.select(
        "review_id", "critic_name", "helpful_votes",
        *[F.coalesce(rule, F.lit(False)).alias(name) for name, (_, rule) in rules.items()],
        sum(F.when(rule, F.lit(weight)).otherwise(F.lit(0.0)) for weight, rule in rules.values()).alias("rule_score"),
    )


def film_ratings_without_flagged(films: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each film's share of fresh reviews and mean score, with and without flagged reviews.

    ``reviews`` are mart rows with a boolean ``flagged``.  Films are told apart by id, and those
    without reviews have counts of 0 and no ratings.
    """
    plain = ~F.col("flagged")
    ratings = reviews.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if("flagged").alias("flagged_reviews"),
        (100 * F.avg("review_type_encoded")).alias("fresh_pct"),
        F.avg("score_10").alias("mean_score_10"),
        (100 * F.avg(F.when(plain, F.col("review_type_encoded")))).alias("fresh_pct_unflagged"),
        F.avg(F.when(plain, F.col("score_10"))).alias("mean_score_10_unflagged"),
    )
    return (
        films.select("movie_id", "movie_title", "consensus_pct")
        .join(ratings, "movie_id", "left")
        .withColumn("fresh_pct_shift", F.col("fresh_pct") - F.col("fresh_pct_unflagged"))
        .fillna(0, ["reviews", "flagged_reviews"])
    )
