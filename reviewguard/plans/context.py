"""Lazy, shared intermediate relations of one input folder.

A job asks for the relations it needs (staged reviews, the daily activity
table, the feature mart, ...); each is built once per context as a lazy
DataFrame, so one job is one Spark plan and Catalyst can prune and push down
across the whole chain.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewguard.config import BurstConfig, DeviationConfig, StagingConfig
from reviewguard.functions.text import clean_text
from reviewguard.operators import behaviour, staging
from reviewguard.operators.lexicon import Lexicon
from reviewguard.sources.tables import Tables


class ReviewData:
    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        staging_cfg: StagingConfig = StagingConfig(),
        burst_cfg: BurstConfig = BurstConfig(),
        deviation_cfg: DeviationConfig = DeviationConfig(),
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.tables = Tables(spark, data_dir)
        self.staging_cfg = staging_cfg
        self.burst_cfg = burst_cfg
        self.deviation_cfg = deviation_cfg

    @cached_property
    def raw_reviews(self) -> DataFrame:
        return self.tables.reviews

    @cached_property
    def staged(self) -> DataFrame:
        return staging.stage_reviews(self.raw_reviews, self.staging_cfg)

    @cached_property
    def movies(self) -> DataFrame:
        return staging.stage_movies(self.tables.films)

    @cached_property
    def daily(self) -> DataFrame:
        return behaviour.critic_daily_activity(self.staged, self.burst_cfg)

    @cached_property
    def critic_stats(self) -> DataFrame:
        return behaviour.critic_stats(self.staged)

    @cached_property
    def publisher_stats(self) -> DataFrame:
        return behaviour.publisher_stats(self.staged)

    @cached_property
    def enriched(self) -> DataFrame:
        return behaviour.enrich_reviews(self.staged, self.movies, self.deviation_cfg)

    @cached_property
    def burst(self) -> DataFrame:
        return behaviour.burst_activity(self.staged, self.burst_cfg)

    @cached_property
    def mart(self) -> DataFrame:
        return behaviour.review_features(
            self.enriched, self.daily, self.critic_stats, self.publisher_stats, self.deviation_cfg
        )

    @cached_property
    def dimension(self) -> DataFrame:
        return behaviour.critic_dimension(self.staged, self.daily, self.critic_stats)

    @cached_property
    def corpus(self) -> DataFrame:
        return staging.sentiment_corpus(self.tables.corpus, self.staged)

    @cached_property
    def lexicon(self) -> Lexicon:
        return Lexicon.from_table(self.tables.lexicon)

    def clean(self, c) -> "F.Column":
        return clean_text(c, self.lexicon.contractions)

    @cached_property
    def mart_cleaned(self) -> DataFrame:
        """Mart rows with text_cleaned."""
        return self.mart.withColumn("text_cleaned", self.clean(F.col("review_text")))

    @cached_property
    def scored_rows(self) -> DataFrame:
        """Mart rows a detector can score: a 1-10 score and non-empty cleaned text."""
        return self.mart_cleaned.where(F.col("score_10").isNotNull() & (F.col("text_cleaned") != ""))
