"""Plan shape: no row-at-a-time Python, windows keyed by critic, stable answers
under different shuffle widths."""

import pytest

from reviewguard.plans import marts, report_jobs, text_jobs


def _plan(df) -> str:
    df.count()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [marts.feature_mart, marts.critic_dimension, marts.quarantine_raw_reviews, text_jobs.content_tokens,
     report_jobs.critic_leaderboards, report_jobs.describe_columns],
)
def test_no_row_level_python(spark, sf0001, job):
    assert "BatchEvalPython" not in _plan(job(spark, sf0001))


def test_burst_window_is_keyed_by_critic(spark, sf0001):
    plan = _plan(marts.burst_activity(spark, sf0001))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("critic_name" in line for line in windows)


def test_scan_prunes_columns(spark, sf0001):
    df = marts.critic_stats(spark, sf0001)
    df.count()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ingested_at" in plan  # the dedup tie-break needs it
    assert "PushedFilters: [IsNotNull(critic_name), IsNotNull(review_content)]" in plan


def test_same_answers_under_one_and_eight_partitions(spark, sf001):
    from tests.compare import _close, normalised

    def rows(df):
        return normalised([tuple(r) for r in df.collect()])

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows(marts.feature_mart(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        eight = rows(marts.feature_mart(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(one) == len(eight)
    # Float sums may differ in the last bits with the order of partial aggregates.
    assert all(_close(a, b) for a, b in zip(one, eight))
