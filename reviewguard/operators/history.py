"""What was known of a critic and an outlet before a review appeared.

Statistics over a whole history include reviews that came later.  A model that trains on
them sees what live scoring cannot know; these features stop at the day before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Smallest spread by which a deviation is divided; also used where the spread is unknown.
LEAST_SPREAD = 0.5


def _record_before(reviews: DataFrame, key: str) -> DataFrame:
    """For each value of ``key`` and day with reviews: sums over all earlier days.

    The running sums go over one row per day, so a critic with very many reviews has no
    more rows in a window than there are days.
    """
    score = F.col("score_10").cast("bigint")
    sums = {
        "reviews": F.count(F.lit(1)),
        "labelled": F.count("review_type_encoded"),
        "positive": F.sum("review_type_encoded"),
        "scored": F.count(score),
        "total": F.sum(score),
        "squares": F.sum(score * score),
    }
    daily = reviews.where(F.col(key).isNotNull()).groupBy(key, "review_date").agg(*[c.alias(n) for n, c in sums.items()])
    earlier = Window.partitionBy(key).orderBy("review_date").rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(key, "review_date", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(n) for n in sums])


def point_in_time_features(staged: DataFrame) -> DataFrame:
    """One row per dated review with its critic's and outlet's record on strictly earlier days.

    Means are NULL without an earlier value, the standard deviation without two.  Sums are of
    whole numbers, so a critic who always gives the same score has a deviation of exactly 0.
    """
    reviews = staged.where(F.col("review_date").isNotNull())
    mean = F.try_divide(F.col("total"), F.col("scored"))
    spread = F.try_divide(
        F.col("scored") * F.col("squares") - F.col("total") * F.col("total"), F.col("scored") * (F.col("scored") - 1)
    )
    critic = _record_before(reviews, "critic_name").select(
        "critic_name",
        "review_date",
        F.col("reviews").alias("prior_reviews"),
        F.try_divide(F.col("positive"), F.col("labelled")).alias("prior_positive_ratio"),
        mean.alias("prior_mean_score_10"),
        F.sqrt(spread).alias("prior_std_score_10"),
    )
    outlet = _record_before(reviews, "publisher_name").select(
        "publisher_name", "review_date", mean.alias("publisher_prior_mean_score_10")
    )
    divisor = F.greatest(F.col("prior_std_score_10"), F.lit(LEAST_SPREAD))
    return (
        reviews.join(critic, ["critic_name", "review_date"])
        .join(outlet, ["publisher_name", "review_date"], "left")
        .select(
            "review_id", "critic_name", "review_date", "prior_reviews", "prior_positive_ratio", "prior_mean_score_10",
            "prior_std_score_10", "publisher_prior_mean_score_10",
            ((F.col("score_10") - F.col("prior_mean_score_10")) / divisor).alias("z_score_critic"),
        )
    )
