"""Landing raw files as typed tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reviewguard import schemas
from reviewguard.sources.sinks import publish_table, read_published
from reviewguard.sources.tables import table_exists, table_path

# Raw table name -> (source table, required)
LANDED_TABLES: tuple[tuple[str, str, bool], ...] = (
    ("raw_reviews", "critic_reviews", True),
    ("raw_movies", "films", True),
    ("raw_corpus", "labelled_reviews", False),
)


def csv_to_parquet(spark: SparkSession, src: str, dst: str, schema: T.StructType) -> str:
    """Land a headered CSV export (quoted multi-line fields allowed) as Parquet."""
    if not table_exists(spark, src):
        raise FileNotFoundError(src)
    df = spark.read.csv(src, header=True, multiLine=True, escape='"', schema=schema)
    return publish_table(df, dst)


def land_raw_tables(spark: SparkSession, data_dir: str, target: str) -> list[tuple[str, int, int]]:
    """Land the review feed, film table and external corpus unchanged.

    Each input is read with its declared schema and published under
    ``target/<raw name>``.  A missing feed or film table fails the job; a
    missing corpus is skipped.  Returns (table, rows, columns) per landed table.
    """
    landed = []
    for raw_name, source, required in LANDED_TABLES:
        path = table_path(data_dir, source)
        if not table_exists(spark, path):
            if required:
                raise FileNotFoundError(f"required input {source} is missing: {path}")
            continue
        df = spark.read.schema(schemas.TABLES[source]).parquet(path)
        base = os.path.join(target, raw_name)
        publish_table(df, base)
        written = read_published(spark, base)
        landed.append((raw_name, written.count(), len(written.columns)))
    return landed


def load_raw_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """Register the landed tables as temporary views; absent ones are skipped."""
    out = {}
    for raw_name, _, _ in LANDED_TABLES:
        try:
            df = read_published(spark, os.path.join(target, raw_name))
        except FileNotFoundError:
            continue
        df.createOrReplaceTempView(raw_name)
        out[raw_name] = df
    return out
