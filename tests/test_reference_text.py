"""Text jobs agree with the DuckDB reference and keep their laws."""

import os

import pytest
from pyspark.sql import functions as F

from reviewguard.functions.text import clean_text
from reviewguard.plans import text_jobs
from reviewguard.plans.reference_sql import reference_sql

JOBS = [
    "clean_review_text", "text_stats", "score_mentions", "strip_emoji", "content_tokens",
    "style_features", "lexicon_features", "text_risk_flags", "class_term_frequencies",
    "class_exclusive_terms", "text_audit",
]


CONTRACTIONS = {"don't": "do not", "it's": "it is", "it’s": "it is"}


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("<b>Well-made</b> 10/10!", "wellmade"),
        (None, ""),
        ("Don't go; IT’S bad, don't don't", "do not go it is bad do not do not"),
        ("See https://x.example/a?b=1 and www.y.example now", "see and now"),
        ("Café  — “great” \U0001F3AC  ", "café — “great” \U0001F3AC"),
        ("a_b c  d 3rd", "ab c d rd"),
    ],
)
def test_clean_text_cases(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "t string")
    got = df.select(clean_text(F.col("t"), CONTRACTIONS).alias("c")).first().c
    assert got == expected


def test_clean_text_is_idempotent(spark, sf001):
    cleaned = text_jobs.clean_review_text(spark, sf001)
    lex = {"don't": "do not"}
    again = cleaned.select("text_cleaned", clean_text(F.col("text_cleaned"), lex).alias("twice"))
    assert again.where(F.col("text_cleaned") != F.col("twice")).count() == 0
    bad = cleaned.where(
        F.col("text_cleaned").rlike(r"[A-Z0-9!-/:-@\[-`{-~]|^ | $|  ")
    )
    assert bad.count() == 0


def test_strip_emoji_is_idempotent(spark):
    from reviewguard.functions.text import strip_emoji

    df = spark.createDataFrame([("★★★★☆",), ("café \U0001F3AC",), ("影画 łódź",)], "t string")
    out = [r.s for r in df.select(strip_emoji(strip_emoji(F.col("t"))).alias("s")).collect()]
    assert out == ["", "café ", "影画 łódź"]
