"""Frozen parameter sets for every job, with the documented defaults."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class StagingConfig:
    """Staging of the raw review feed."""

    as_of: _dt.date = _dt.date(2025, 1, 1)
    earliest_date: _dt.date = _dt.date(1900, 1, 1)
    # review_id hash buckets 0..7 of 10 go to the training fold (80/20).
    train_buckets: int = 8
    fold_buckets: int = 10


@dataclass(frozen=True)
class BurstConfig:
    """Archive-import and burst thresholds."""

    backfill_threshold: int = 8  # more than this many reviews on one day is an import
    window_days: int = 7  # frame [d - 7, d]: eight calendar days
    count_threshold: int = 10  # burst when the trailing count is above this
    ratio_threshold: float = 0.3  # or when the trailing share is above this


@dataclass(frozen=True)
class DeviationConfig:
    """Deviation features of the mart."""

    std_floor: float = 0.5
    early_days: int = 7


@dataclass(frozen=True)
class SentimentConfig:
    max_terms: int = 10_000
    ngram_max: int = 2
    min_df: int = 2
    c: float = 1.0
    max_iter: int = 1000


@dataclass(frozen=True)
class ScoreConfig:
    max_terms: int = 30_000
    ngram_max: int = 2
    min_df: int = 2
    alpha: float = 1.0
    max_iter: int = 1000


# The twelve behavioural detector inputs, in the order the detector stores them.
DETECTOR_FEATURES: tuple[str, ...] = (
    "reviewer_reviews_last_7d",
    "reviewer_burst_ratio_7d",
    "positive_ratio",
    "critic_std_score_10",
    "days_since_release",
    "word_count",
    "score_residual",
    "z_score_critic",
    "sentiment_diff",
    "consensus_diff",
    "publisher_z_score",
    "bias_score",
)

# Weights of the four bias-score components.
BIAS_WEIGHTS: tuple[tuple[str, float], ...] = (
    ("z_score_critic", 0.4),
    ("sentiment_diff", 0.2),
    ("consensus_diff", 0.3),
    ("publisher_z_score", 0.1),
)


@dataclass(frozen=True)
class AnomalyConfig:
    contamination: float = 0.05
    n_trees: int = 200
    max_samples: int = 256
    text_dims: int = 10
    text_channel: str = "lsa"  # or "dense"
    lsa_max_terms: int = 20_000
    lsa_min_df: int = 2
    seed: int = 42
    features: tuple[str, ...] = field(default=DETECTOR_FEATURES)
