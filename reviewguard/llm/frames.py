"""Small helpers shared by the corpus operators: scratch tables and Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewguard.sources.workspace import run_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written under the cluster's shared folder and read back.

    This cuts lineage at a copy that outlives any executor.
    """
    path = run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: A column that tells rows apart whose ids are missing or repeated.
ROW = "__row"


def numbered(df: DataFrame, job: str) -> DataFrame:
    """``df`` with a number of its own for each row in ``ROW``, written so that the numbers stay."""
    return written(df.withColumn(ROW, F.monotonically_increasing_id()), job)


def pieces(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut into slices of a few rows, so that Python objects stay few."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def shared_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for files that a job leaves for its readers."""
    return run_dir(spark, job)
