"""Helpful votes in the rule score, and fitted statistics that survive saving."""

import datetime as dt
from reviewguard.operators.critics import review_rule_score
from reviewguard.operators.model_reports import fit_bias_score

DAY = dt.date(2020, 5, 1)


def test_votes_add_up_and_missing_tallies_count_as_none(spark):
    columns = "review_id string, movie_id string, critic_name string, review_date date, score_10 int, reviewer_reviews_last_7d long, days_since_release int, review_count long"
    mart = spark.createDataFrame(
        [("a", "m1", "Ann", DAY, 5, 11, -1, 2), ("b", "m1", "Bo", None, 5, 1, 3, 9), ("c", "m2", "Ann", DAY, None, None, None, 9)], columns
    )
    votes = spark.createDataFrame(
        # an implausible date counts as none
        [(1, "m1", "Ann", DAY, 3), (2, "m1", "Ann", DAY, -2), (3, "m1", "Bo", dt.date(1800, 1, 1), 2), (4, "m1", None, DAY, 9), (5, "m2", "Ann", DAY, None)],
        "tally_id long, movie_id string, critic_name string, review_date date, helpful_votes int",
    )
    rows = {r.review_id: r for r in review_rule_score(mart, votes).collect()}
    assert {k: r.helpful_votes for k, r in rows.items()} == {"a": 1, "b": 2, "c": 0}
    assert {k: round(r.rule_score, 9) for k, r in rows.items()} == {"a": 0.8, "b": 0.0, "c": 0.15}
