"""Writers for landed tables, marts, scores and metrics.

Published tables are versioned: each write goes to a new folder under the
table's base path and a small ``_CURRENT`` marker names the live version.
Readers follow the marker, so a rebuild replaces what readers see in one step
and a failed write never leaves a half-written live table.  Old versions are
left for the operator's retention policy.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MARKER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        line = reader.readLine()
        return None if line is None else str(line).strip()
    finally:
        stream.close()


def write_version(df: DataFrame, base: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new version under ``base``; readers do not see it yet."""
    version = _dt.datetime.now(_dt.timezone.utc).strftime("v%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    target = os.path.join(base, version)
    writer = df.write.mode("errorifexists").format(fmt)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(target)
    return target


def make_live(spark: SparkSession, target: str) -> str:
    """Make a written version the one that readers see."""
    base, version = os.path.split(target)
    _write_text(spark, os.path.join(base, _MARKER), version)
    return target


def publish_table(df: DataFrame, base: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new version under ``base`` and make it the live one."""
    return make_live(df.sparkSession, write_version(df, base, fmt, **options))


def current_version(spark: SparkSession, base: str) -> str | None:
    version = _read_text(spark, os.path.join(base, _MARKER))
    return None if version is None else os.path.join(base, version)


def read_published(spark: SparkSession, base: str, schema: T.StructType | None = None) -> DataFrame:
    path = current_version(spark, base)
    if path is None:
        raise FileNotFoundError(f"nothing published under {base}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_scores(scored: DataFrame, base: str) -> str:
    """Persist review_id with the three anomaly columns."""
    return publish_table(
        scored.select("review_id", "anomaly_score", "is_fake_review", "fraud_probability"), base
    )


METRICS_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("model", T.StringType()),
    ]
)


def upsert_metrics(spark: SparkSession, path: str, model: str, metrics: dict[str, float]) -> DataFrame:
    """Replace one model's metrics and keep every other model's.

    The metrics table is partitioned by model and written with dynamic
    partition overwrite, so only this model's partition is rewritten.
    """
    rows = [(k, None if v is None else float(v), model) for k, v in metrics.items()]
    df = spark.createDataFrame(rows, METRICS_SCHEMA)
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("model")
        .parquet(path)
    )
    return read_metrics(spark, path)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("model", "metric", "value")


def export_csv(df: DataFrame, base: str) -> str:
    """UTF-8 CSV with a header, as a new published version; quotes inside values are doubled."""
    return publish_table(df, base, fmt="csv", header="true", encoding="UTF-8", escape='"')
