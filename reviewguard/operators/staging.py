"""Staging of the raw review feed, the film table and the sentiment corpus.

The staged review table is one row per review: eligible top-critic rows, a
content-derived review_id, plausible dates, encoded labels, parsed scores and
a fixed train/holdout fold.  Deduplication is a grouped aggregate (with
map-side partial aggregation), never a window, so a review with very many
copies does not land whole in one task before being reduced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewguard.config import StagingConfig
from reviewguard.functions.keys import review_key, train_holdout
from reviewguard.functions.scores import score_to_10, score_to_100

RAW_COLUMNS = (
    "movie_id", "critic_name", "top_critic", "publisher_name", "review_type",
    "review_score", "review_date", "review_content", "ingested_at",
)

STAGED_COLUMNS = (
    "review_id", "movie_id", "critic_name", "publisher_name", "review_date", "review_text",
    "word_count", "review_type_encoded", "score_100", "score_10", "split",
)


def _blank(c: Column) -> Column:
    """NULL or nothing but spaces."""
    return c.isNull() | (F.trim(c) == "")


def drop_reason() -> Column:
    """Why staging drops a raw row, or NULL when it is eligible."""
    return (
        F.when(F.col("top_critic").isNull() | ~F.col("top_critic"), F.lit("not_top_critic"))
        .when(_blank(F.col("review_content")), F.lit("no_text"))
        .when(_blank(F.col("critic_name")), F.lit("no_critic"))
    )


def eligible_reviews(raw: DataFrame) -> DataFrame:
    """Top critics with a non-blank name and text."""
    return raw.where(
        F.coalesce(F.col("top_critic"), F.lit(False))
        & ~_blank(F.col("critic_name"))
        & ~_blank(F.col("review_content"))
    )


def with_review_key(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "review_id",
        review_key(F.col("movie_id"), F.col("critic_name"), F.col("review_date"), F.col("review_content")),
    )


def plausible_date(c: Column, cfg: StagingConfig = StagingConfig()) -> Column:
    """The date when it lies in [earliest_date, as_of], else NULL."""
    return F.when(c.between(F.lit(cfg.earliest_date), F.lit(cfg.as_of)), c)


def encode_review_type(c: Column) -> Column:
    """Exactly 'Fresh' -> 1, exactly 'Rotten' -> 0, anything else NULL."""
    return F.when(c == "Fresh", 1).when(c == "Rotten", 0).cast("int")


def raw_word_count(c: Column) -> Column:
    """Space characters + 1, so doubled spaces count twice."""
    return (F.length(c) - F.length(F.replace(c, F.lit(" "), F.lit("")))).cast("int") + 1


def copy_rank() -> Column:
    """Orders the copies of a review so that the one to keep has the smallest rank.

    The highest score_100 comes first (NULL last), then the copy that landed first, then the
    first by publisher, label and raw score, so the choice is a fixed function of the copies.
    """
    ties = ("ingested_at", "publisher_name", "review_type", "review_score")
    in_order = [x for c in ties for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    return F.struct((-F.coalesce(F.col("score_100"), F.lit(-1.0))).alias("score"), *in_order)


def dedupe_by_best_score(df: DataFrame, key: str = "review_id") -> DataFrame:
    """One row per key, the copy that ``copy_rank`` puts first.

    This is a grouped aggregate with partial aggregation before the shuffle.
    """
    others = [c for c in df.columns if c != key]
    best = F.min_by(F.struct(*others), copy_rank()).alias("best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"best.{c}").alias(c) for c in others])


def parsed(df: DataFrame, cfg: StagingConfig = StagingConfig()) -> DataFrame:
    """Eligible rows with review_id, score_100 and the staged projections, before dedup."""
    return (
        with_review_key(eligible_reviews(df))
        .withColumn("score_100", score_to_100(F.col("review_score")))
    )


def finish_staged(deduped: DataFrame, cfg: StagingConfig = StagingConfig()) -> DataFrame:
    return deduped.select(
        "review_id",
        "movie_id",
        "critic_name",
        "publisher_name",
        plausible_date(F.col("review_date"), cfg).alias("review_date"),
        F.col("review_content").alias("review_text"),
        raw_word_count(F.col("review_content")).alias("word_count"),
        encode_review_type(F.col("review_type")).alias("review_type_encoded"),
        "score_100",
        score_to_10(F.col("score_100")).alias("score_10"),
        train_holdout(F.col("review_id"), cfg.train_buckets, cfg.fold_buckets).alias("split"),
    )


def stage_reviews(raw: DataFrame, cfg: StagingConfig = StagingConfig()) -> DataFrame:
    """The staged review table, one row per review_id."""
    return finish_staged(dedupe_by_best_score(parsed(raw, cfg).select(
        "review_id", "movie_id", "critic_name", "publisher_name", "review_date",
        "review_content", "review_type", "review_score", "score_100", "ingested_at",
    )), cfg)


def normalise_scores(raw: DataFrame) -> DataFrame:
    """Each distinct rating string (NULL included) with its row count and parsed scores.

    Counting first means the parser runs once per distinct string, not per row.
    """
    return (
        raw.groupBy("review_score")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("score_100", score_to_100(F.col("review_score")))
        .withColumn("score_10", score_to_10(F.col("score_100")))
    )


def stage_movies(films: DataFrame) -> DataFrame:
    return films.select(
        "movie_id",
        "movie_title",
        F.col("original_release_date").cast("date"),
        F.col("consensus_pct").cast("double"),
        "production_company",
    )


# Rows of one repeat group emitted per generated chunk, so a group with very
# many dropped copies is spread over many tasks instead of one.
_REPEAT_CHUNK = 4096


def _repeat_rows(df: DataFrame, times: str, cols: list[str]) -> DataFrame:
    """Emit each row ``times`` times, splitting large repeat counts into chunks
    that are redistributed before being expanded."""
    chunked = df.select(
        *cols,
        F.explode(
            F.sequence(F.lit(0).cast("bigint"), F.floor((F.col(times) - 1) / _REPEAT_CHUNK).cast("bigint"))
        ).alias("_chunk"),
        F.col(times),
    ).withColumn(
        "_n",
        F.least(F.lit(_REPEAT_CHUNK).cast("bigint"), F.col(times) - F.col("_chunk") * _REPEAT_CHUNK),
    )
    spread = chunked.repartition(F.xxhash64(*[F.col(c) for c in cols], F.col("_chunk")))
    return spread.select(*cols, F.explode(F.array_repeat(F.lit(1), F.col("_n").cast("int"))).alias("_one")).drop("_one")


def quarantine_reviews(raw: DataFrame, cfg: StagingConfig = StagingConfig()) -> DataFrame:
    """Every raw row staging does not keep, unchanged, with the first reason that applies.

    Ineligible rows carry their filter reason.  Among eligible copies of one
    review_id all but the kept copy are 'duplicate'; identical copies are counted
    by a grouped aggregate and re-emitted, so staged + quarantined = raw rows.
    """
    cols = list(RAW_COLUMNS)
    reasoned = raw.withColumn("reason", drop_reason())
    ineligible = reasoned.where(F.col("reason").isNotNull()).select(*cols, "reason")

    eligible = with_review_key(reasoned.where(F.col("reason").isNull()).drop("reason")).withColumn(
        "score_100", score_to_100(F.col("review_score"))
    )
    kept = dedupe_by_best_score(eligible.select("review_id", *cols, "score_100")).select(
        "review_id", F.struct(*cols).alias("_kept")
    )
    copies = eligible.groupBy("review_id", *cols).agg(F.count(F.lit(1)).alias("_copies"))
    dropped = (
        copies.join(kept, "review_id", "left")
        .withColumn(
            "_dropped",
            F.col("_copies") - F.when(F.struct(*cols).eqNullSafe(F.col("_kept")), 1).otherwise(0),
        )
        .where(F.col("_dropped") > 0)
    )
    duplicates = _repeat_rows(dropped, "_dropped", cols).withColumn("reason", F.lit("duplicate"))
    return ineligible.unionByName(duplicates)


def sentiment_corpus(external: DataFrame, staged: DataFrame) -> DataFrame:
    """External labelled texts (always train) plus labelled staged reviews (own fold).

    Unknown external labels stay NULL so the data tests report them.
    """
    ext = external.where(F.col("review").isNotNull()).select(
        F.col("review").alias("text"),
        F.when(F.col("sentiment") == "positive", 1).when(F.col("sentiment") == "negative", -1).cast("int").alias("label"),
        F.lit("external").alias("source"),
        F.lit("train").alias("split"),
    )
    own = staged.where(F.col("review_type_encoded").isNotNull()).select(
        F.col("review_text").alias("text"),
        F.when(F.col("review_type_encoded") == 1, 1).otherwise(-1).cast("int").alias("label"),
        F.lit("critic").alias("source"),
        F.col("split"),
    )
    return ext.unionByName(own)
