"""Typed readers for the raw input tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet`` read with its
declared schema, so a wrong column type fails at read time instead of being
inferred differently from file to file.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from reviewguard import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


@dataclass
class Tables:
    """Lazy handle on the raw tables of one data folder."""

    spark: SparkSession
    data_dir: str
    _cache: dict = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    @property
    def reviews(self) -> DataFrame:
        return self["critic_reviews"]

    @property
    def films(self) -> DataFrame:
        return self["films"]

    @property
    def corpus(self) -> DataFrame:
        return self["labelled_reviews"]

    @property
    def lexicon(self) -> DataFrame:
        return self["lexicon"]


def read_source(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` from sample CSV exports or from Parquet with the same
    declared schema, so both feed the same jobs unchanged."""
    schema = schemas.TABLES[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(table_path(location, name))
    if fmt == "csv":
        path = os.path.join(location, f"{name}.csv")
        return spark.read.csv(path, header=True, multiLine=True, escape='"', schema=schema)
    raise ValueError(f"unknown source format {fmt!r}")
