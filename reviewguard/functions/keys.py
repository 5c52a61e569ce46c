"""Stable keys and folds derived from row content."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def review_key(movie_id: Column, critic: Column, raw_date: Column, text: Column) -> Column:
    """Lower-case hex MD5 of the four parts joined by '|', NULL parts skipped.

    The raw date is hashed as stored (before implausible dates are blanked), so
    the key never changes when the date rules do.
    """
    return F.md5(F.concat_ws("|", movie_id, critic, raw_date.cast("string"), text))


def hash_bucket(key: Column, buckets: int) -> Column:
    """First 32 bits of MD5(key) modulo ``buckets``: a fixed function of the key."""
    return F.pmod(F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint"), F.lit(buckets))


def train_holdout(key: Column, train_buckets: int = 8, buckets: int = 10) -> Column:
    """'train' for hash buckets below ``train_buckets`` of ``buckets``, else 'holdout'."""
    return F.when(hash_bucket(key, buckets) < train_buckets, F.lit("train")).otherwise(
        F.lit("holdout")
    )
