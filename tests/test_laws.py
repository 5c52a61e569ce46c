"""Laws of approximate reports, vectors and embeddings."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewguard.plans import legacy_jobs, model_jobs, report_jobs


def test_approx_overview_within_tolerance(spark, sf001):
    exact = report_jobs.dataset_overview(spark, sf001).first()
    approx = report_jobs.dataset_overview_approx(spark, sf001).first()
    assert approx.reviews == exact.reviews and approx.first_date == exact.first_date
    assert abs(approx.critics - exact.critics) <= 0.05 * exact.critics
    assert abs(approx.films - exact.films) <= 0.05 * exact.films


def test_approx_quantiles_are_close_ranks(spark, sf001):
    from reviewguard.operators.reports import DESCRIBE_COLUMNS

    mart = report_jobs.ReviewData(spark, sf001).mart
    approx = {(r.grp, r.column_name): r for r in report_jobs.describe_columns_approx(spark, sf001).collect()}
    for col in DESCRIBE_COLUMNS:
        vals = sorted(v[0] for v in mart.select(F.col(col).cast("double")).where(F.col(col).isNotNull()).collect())
        row = approx[("all", col)]
        n = len(vals)
        for f, got in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.95, row.p95)):
            target = math.ceil(f * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_tfidf_rows_have_unit_length(spark, sf001):
    sums = model_jobs.tfidf_vectors(spark, sf001).groupBy("review_id").agg(F.sum(F.col("weight") ** 2).alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_dense_embedding_shape(spark, sf001):
    rows = legacy_jobs.dense_embed(spark, sf001).collect()
    assert all(len(r.embedding) == 10 for r in rows)
    arr = np.array([r.embedding for r in rows])
    assert np.allclose(arr.mean(axis=0), 0, atol=1e-9)


def test_balanced_weights_law(spark, sf001):
    rows = model_jobs.balanced_weights(spark, sf001).collect()
    total = sum(r.rows for r in rows)
    assert math.isclose(sum(r.rows * r.weight for r in rows), total)


def test_calendar_features_parse_forms(spark):
    from reviewguard.operators.reports import parse_loose_date

    df = spark.createDataFrame([("2019-03-04",), ("2019-03-04T10:11:12",), ("03/04/2019",), ("unknown",), ("02/30/2019",), (None,), ("",)], "s string")
    got = [r.d for r in df.select(parse_loose_date(F.col("s")).alias("d")).collect()]
    import datetime as dt

    d = dt.date(2019, 3, 4)
    assert got == [d, d, d, None, None, None, None]
