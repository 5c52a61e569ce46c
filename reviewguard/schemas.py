"""Declared schemas of the raw inputs.  Raw tables are never schema-inferred."""

from __future__ import annotations

from pyspark.sql import types as T

CRITIC_REVIEWS = T.StructType(
    [
        T.StructField("movie_id", T.StringType()),
        T.StructField("critic_name", T.StringType()),
        T.StructField("top_critic", T.BooleanType()),
        T.StructField("publisher_name", T.StringType()),
        T.StructField("review_type", T.StringType()),
        T.StructField("review_score", T.StringType()),
        T.StructField("review_date", T.DateType()),
        T.StructField("review_content", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

FILMS = T.StructType(
    [
        T.StructField("movie_id", T.StringType()),
        T.StructField("movie_title", T.StringType()),
        T.StructField("original_release_date", T.DateType()),
        T.StructField("consensus_pct", T.DoubleType()),
        T.StructField("production_company", T.StringType()),
        T.StructField("consensus_status", T.StringType()),
        T.StructField("consensus_count", T.IntegerType()),
        T.StructField("audience_rating", T.DoubleType()),
        T.StructField("audience_status", T.StringType()),
        T.StructField("audience_count", T.LongType()),
        T.StructField("genres", T.StringType()),
        T.StructField("content_rating", T.StringType()),
        T.StructField("runtime_minutes", T.IntegerType()),
        T.StructField("streaming_release_date", T.DateType()),
    ]
)

LABELLED_REVIEWS = T.StructType(
    [T.StructField("review", T.StringType()), T.StructField("sentiment", T.StringType())]
)

FOREIGN_REVIEWS = T.StructType(
    [T.StructField("review", T.StringType()), T.StructField("sentiment", T.IntegerType())]
)

PARTNER_REVIEWS = T.StructType(
    [
        T.StructField("movie_slug", T.StringType()),
        T.StructField("review_ref", T.LongType()),
        T.StructField("creation_date", T.StringType()),
        T.StructField("critic", T.StringType()),
        T.StructField("is_top_critic", T.StringType()),
        T.StructField("original_score", T.StringType()),
        T.StructField("review_state", T.StringType()),
        T.StructField("publication", T.StringType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("score_sentiment", T.StringType()),
        T.StructField("review_url", T.StringType()),
    ]
)

REVIEW_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("declared_score", T.DoubleType()),
        T.StructField("reviews_last_7d", T.DoubleType()),
        T.StructField("days_since_release", T.DoubleType()),
        T.StructField("positive_ratio", T.DoubleType()),
    ]
)

LEXICON = T.StructType(
    [
        T.StructField("lang", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("replacement", T.StringType()),
    ]
)

REVIEW_VOTES = T.StructType(
    [
        T.StructField("tally_id", T.LongType()),
        T.StructField("movie_id", T.StringType()),
        T.StructField("critic_name", T.StringType()),
        T.StructField("review_date", T.DateType()),
        T.StructField("helpful_votes", T.IntegerType()),
    ]
)

EMBEDDINGS = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]
)

# Table name -> declared schema.
TABLES: dict[str, T.StructType] = {
    "critic_reviews": CRITIC_REVIEWS,
    "films": FILMS,
    "labelled_reviews": LABELLED_REVIEWS,
    "foreign_reviews": FOREIGN_REVIEWS,
    "partner_reviews": PARTNER_REVIEWS,
    "review_requests": REVIEW_REQUESTS,
    "review_votes": REVIEW_VOTES,
    "lexicon": LEXICON,
    "embeddings": EMBEDDINGS,
}
