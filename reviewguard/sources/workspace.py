"""Where jobs keep their outputs: under the cluster's shared checkpoint folder.

Jobs that persist marts, models or metrics write under
``<spark.checkpoint.dir>/reviewguard/...``.  The folder is read from the
session; only a local-mode session without one gets a private folder, so that
tests and single-machine runs work without extra setup.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up only for local sessions that lack one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="reviewguard-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for a job's outputs under the shared folder."""
    return os.path.join(shared_dir(spark), "reviewguard", *parts)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, never shared with another run."""
    return job_dir(spark, "runs", job, uuid.uuid4().hex)


def stored(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` written to a fresh folder and read from there, so that several passes compute them once."""
    path = run_dir(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def data_key(data_dir: str) -> str:
    """A short folder name identifying one input folder."""
    return uuid.uuid5(uuid.NAMESPACE_URL, os.path.abspath(data_dir)).hex[:16]
