"""Reports and corpus steps on a few rows whose results are worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from reviewguard.operators import corpus, critics, model_reports, text
from reviewguard.operators.lexicon import Lexicon

# Made up for the test.
LEXICON = Lexicon((
    ("en", "contraction", "isn't", "is not"),
    ("en", "slang", "gr8", "great"),
    ("en", "stopword", "the", None),
    ("en", "stopword", "is", None),
))


def test_cohorts_are_compared_over_their_own_critics(spark):
    rows = [
        ("a", 2, 1.0, 10, 2, 0.5, True), ("b", 4, 0.0, 20, 3, 0.25, True),
        ("c", 30, 0.5, 400, 28, 0.0, False), ("d", 9, None, 100, 9, None, True),
    ]
    schema = "critic_name string, review_count bigint, positive_ratio double, days_active int, unique_movies bigint, deviation_from_mean double, is_suspicious boolean"
    got = {r.cohort: r for r in critics.critic_cohort_summary(spark.createDataFrame(rows, schema)).collect()}
    assert set(got) == {"all", "normal", "suspicious"}
    assert [got[c].critics for c in ("all", "normal", "suspicious")] == [4, 1, 3]
    assert got["suspicious"].share == 0.75 and got["suspicious"].mean_reviews == 5.0
    assert got["suspicious"].median_reviews == 4.0 and got["all"].median_reviews == 6.5
    assert got["suspicious"].mean_positive_ratio == 0.5 and got["suspicious"].mean_deviation == 0.375
    assert got["normal"].mean_days_active == 400.0 and got["all"].mean_unique_movies == 10.5


def test_cohorts_without_critics(spark):
    schema = "critic_name string, review_count bigint, positive_ratio double, days_active int, unique_movies bigint, deviation_from_mean double, is_suspicious boolean"
    got = critics.critic_cohort_summary(spark.createDataFrame([], schema)).collect()
    assert [(r.critics, r.share, r.mean_reviews) for r in got] == [(0, 0.0, None)] * 3


def test_external_text_wins_over_a_partner_copy(spark):
    schema = "text string, label int"
    external = spark.createDataFrame([("both", 1), ("mine", -1), ("mine", 1)], schema)
    partner = spark.createDataFrame([("both", -1), ("theirs", 1), ("theirs", 1)], schema)
    got = sorted(tuple(r) for r in corpus.dedupe_corpus(external, partner).select("text", "label", "source").collect())
    assert got == [("both", 1, "external"), ("mine", -1, "external"), ("theirs", 1, "partner")]


def test_conformed_feed_keeps_labelled_top_critic_texts(spark):
    rows = [
        ("True", "A FINE film", "Fresh", "NEGATIVE"), ("1", "dull, dull", " rotten ", "POSITIVE"),
        ("False", "not a top critic", "fresh", "POSITIVE"), (None, "unknown critic", "fresh", "POSITIVE"),
        ("true", None, "fresh", "POSITIVE"), ("true", "no label", None, "POSITIVE"), ("true", "...", "fresh", "POSITIVE"),
    ]
    dump = spark.createDataFrame(rows, "is_top_critic string, review_text string, review_state string, score_sentiment string")
    got = {r.text: r.label for r in corpus.conform_review_feed(dump, LEXICON.contractions).collect()}
    assert got == {"a fine film": 1, "dull dull": -1}
    with pytest.raises(ValueError):
        corpus.conform_review_feed(dump.drop("review_text"), LEXICON.contractions)


def test_each_cleaning_profile(spark):
    rows = [("en", "1", "The plot <b>isn't</b> GR8: 7/10! 😀 https://a.example/x"), ("en", "2", None)]
    got = {r.review_id: r for r in text.clean_text_variants(spark.createDataFrame(rows, "lang string, review_id string, text string"), LEXICON).collect()}
    assert got["1"].keep_digits == "the plot b isn t b gr8 7 10 https a example x"
    assert got["1"].light == "the plot isn't gr8: 7/10! 😀"
    assert got["1"].social == "the plot isnt great 710"
    assert {"plot", "not"} <= set(got["1"].letters_only.split()) and "the" not in got["1"].letters_only.split()
    assert (got["2"].keep_digits, got["2"].letters_only, got["2"].social, got["2"].light) == ("", "", "", "")


def test_drivers_are_ranked_by_correlation(spark):
    rows = [(float(i), -2.0 * i, float(i % 3), 5.0) for i in range(30)]
    scored = spark.createDataFrame(rows, "anomaly_score double, strong double, weak double, constant double")
    got = model_reports.anomaly_drivers(scored, ("weak", "constant", "strong"), k=3).orderBy("rank").collect()
    assert [r.feature for r in got] == ["strong", "weak", "constant"]
    assert math.isclose(got[0].abs_correlation, 1.0) and got[2].abs_correlation is None
    weak = abs(scored.select(F.corr("weak", "anomaly_score")).first()[0])
    assert math.isclose(got[1].abs_correlation, weak)
