"""Reports and scalers over model output columns.

Everything here takes ordinary columns (predicted_score, predicted_sentiment,
anomaly_score, ...) so the same code serves the trained models and any other
source of predictions.  Fitted statistics (moments, ranges) are small
driver-side values produced by one aggregate each and applied as literals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewguard.config import BIAS_WEIGHTS, DETECTOR_FEATURES


def _inline(*structs: Column) -> Column:
    return F.inline(F.array(*structs))


def add_residuals(df: DataFrame) -> DataFrame:
    """score_residual = score_10 - predicted_score; sentiment_diff = its absolute value."""
    res = F.col("score_10").cast("double") - F.col("predicted_score").cast("double")
    return df.withColumn("score_residual", res).withColumn("sentiment_diff", F.abs(res))


@dataclass(frozen=True)
class StandardScalerModel:
    """Population moments per column; a constant column scales to 0."""

    columns: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]

    def scaled(self, col: str) -> Column:
        i = self.columns.index(col)
        v = F.coalesce(F.col(col).cast("double"), F.lit(0.0))
        m, s = self.means[i], self.stds[i]
        if s is None or s == 0 or math.isnan(s):
            return F.lit(0.0)
        return (v - F.lit(m)) / F.lit(s)

    def transform(self, df: DataFrame, output: str = "features") -> DataFrame:
        missing = [c for c in self.columns if c not in df.columns]
        if missing:
            raise ValueError(f"missing feature columns: {missing}")
        return df.withColumn(output, F.array(*[self.scaled(c) for c in self.columns]))

    def to_rows(self) -> list[tuple[str, float, float]]:
        return list(zip(self.columns, self.means, self.stds))


def fit_standard_scaler(df: DataFrame, columns: Sequence[str] = DETECTOR_FEATURES) -> StandardScalerModel:
    """Mean and population standard deviation of each column, NULL read as 0."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing feature columns: {missing}")
    vals = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns]
    row = df.agg(*[x for i, v in enumerate(vals) for x in (F.avg(v).alias(f"m{i}"), F.stddev_pop(v).alias(f"s{i}"))]).first()
    means = tuple(0.0 if row[f"m{i}"] is None else float(row[f"m{i}"]) for i in range(len(columns)))
    stds = tuple(0.0 if row[f"s{i}"] is None else float(row[f"s{i}"]) for i in range(len(columns)))
    return StandardScalerModel(tuple(columns), means, stds)


@dataclass(frozen=True)
class BiasScoreModel:
    """Standardised, weighted sum of four deviation components, min-max scaled to 1..10."""

    scaler: StandardScalerModel
    weights: tuple[tuple[str, float], ...]
    low: float
    high: float

    def raw(self) -> Column:
        return sum(F.lit(w) * self.scaler.scaled(c) for c, w in self.weights)

    def transform(self, df: DataFrame) -> DataFrame:
        span = self.high - self.low
        if span == 0 or math.isnan(span):
            return df.withColumn("bias_score", F.lit(1.0))
        return df.withColumn("bias_score", 1.0 + 9.0 * (self.raw() - F.lit(self.low)) / F.lit(span))


def fit_bias_score(df: DataFrame, weights: Sequence[tuple[str, float]] = BIAS_WEIGHTS) -> BiasScoreModel:
    cols = [c for c, _ in weights]
    scaler = fit_standard_scaler(df, cols)
    partial = BiasScoreModel(scaler, tuple(weights), 0.0, 0.0)
    r = df.agg(F.min(partial.raw()).alias("lo"), F.max(partial.raw()).alias("hi")).first()
    lo = 0.0 if r.lo is None else float(r.lo)
    hi = 0.0 if r.hi is None else float(r.hi)
    return BiasScoreModel(scaler, tuple(weights), lo, hi)


def sentiment_agreement(df: DataFrame) -> DataFrame:
    """Share of labelled rows whose predicted polarity matches the label."""
    labelled = F.col("review_type_encoded").isNotNull()
    agree = labelled & ((F.col("predicted_sentiment") == 1) == (F.col("review_type_encoded") == 1))
    return df.agg(
        F.count_if(labelled).cast("bigint").alias("labelled_rows"),
        F.try_divide(F.count_if(agree).cast("double"), F.count_if(labelled).cast("double")).alias("agreement"),
    )


def _actual() -> Column:
    return F.when(F.col("review_type_encoded") == 1, 1).when(F.col("review_type_encoded") == 0, -1)


def _cells(df: DataFrame, actual: Column, predicted: Column) -> DataFrame:
    aggs = [
        F.count_if((actual == a) & (predicted == p)).alias(f"c{a}_{p}".replace("-", "m"))
        for a in (-1, 1) for p in (-1, 1)
    ]
    return df.where(actual.isNotNull()).agg(*aggs)


def confusion_matrix(df: DataFrame, actual: Column | None = None, predicted: Column | None = None) -> DataFrame:
    """Counts per (actual, predicted) in {-1, 1}², zeros included, with row percentages."""
    actual = _actual() if actual is None else actual
    predicted = F.col("predicted_sentiment") if predicted is None else predicted
    cells = _cells(df, actual, predicted)

    def c(a, p):
        return F.col(f"c{a}_{p}".replace("-", "m"))

    rows = []
    for a in (-1, 1):
        total = c(a, -1) + c(a, 1)
        for p in (-1, 1):
            rows.append(
                F.struct(
                    F.lit(a).cast("int").alias("actual"), F.lit(p).cast("int").alias("predicted"),
                    c(a, p).cast("bigint").alias("rows"),
                    F.try_divide(100.0 * c(a, p), total.cast("double")).alias("row_pct"),
                )
            )
    return cells.select(_inline(*rows))


def classification_report(df: DataFrame, actual: Column | None = None, predicted: Column | None = None) -> DataFrame:
    """Accuracy, n and per-class precision, recall, F1 and support with macro and
    weighted means; a zero denominator gives 0."""
    actual = _actual() if actual is None else actual
    predicted = F.col("predicted_sentiment") if predicted is None else predicted
    cells = _cells(df, actual, predicted)

    def c(a, p):
        return F.col(f"c{a}_{p}".replace("-", "m")).cast("double")

    def div(x, y):
        return F.coalesce(F.try_divide(x, y), F.lit(0.0))

    n = c(-1, -1) + c(-1, 1) + c(1, -1) + c(1, 1)
    metrics = [("accuracy", div(c(-1, -1) + c(1, 1), n)), ("n", n)]
    per = {}
    for k in (-1, 1):
        tp = c(k, k)
        prec = div(tp, c(-1, k) + c(1, k))
        rec = div(tp, c(k, -1) + c(k, 1))
        f1 = div(2 * prec * rec, prec + rec)
        sup = c(k, -1) + c(k, 1)
        per[k] = (prec, rec, f1, sup)
        metrics += [(f"precision_{k}", prec), (f"recall_{k}", rec), (f"f1_{k}", f1), (f"support_{k}", sup)]
    for i, name in enumerate(("precision", "recall", "f1")):
        metrics.append((f"macro_{name}", (per[-1][i] + per[1][i]) / 2))
        metrics.append((f"weighted_{name}", div(per[-1][i] * per[-1][3] + per[1][i] * per[1][3], n)))
    return cells.select(_inline(*[F.struct(F.lit(m).alias("metric"), v.cast("double").alias("value")) for m, v in metrics]))


def regression_report(df: DataFrame, actual: str = "score_10", predicted: str = "predicted_score", low: float = 1.0, high: float = 10.0) -> DataFrame:
    """n, MAE, RMSE, R², shares within 0.5/1/1.5 and residual mean and spread,
    on predictions clipped to [low, high]; one aggregate pass."""
    y = F.col(actual).cast("double")
    pred = F.least(F.greatest(F.col(predicted).cast("double"), F.lit(low)), F.lit(high))
    res = y - pred
    rows = df.where(y.isNotNull() & F.col(predicted).isNotNull())
    a = rows.agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.avg(F.abs(res)).alias("mae"),
        F.sqrt(F.avg(res * res)).alias("rmse"),
        F.sum(res * res).alias("ss_res"),
        (F.sum(y * y) - F.sum(y) * F.sum(y) / F.count(F.lit(1))).alias("ss_tot"),
        F.avg(F.when(F.abs(res) <= 0.5, 1.0).otherwise(0.0)).alias("within_0_5"),
        F.avg(F.when(F.abs(res) <= 1.0, 1.0).otherwise(0.0)).alias("within_1"),
        F.avg(F.when(F.abs(res) <= 1.5, 1.0).otherwise(0.0)).alias("within_1_5"),
        F.avg(res).alias("residual_mean"),
        F.stddev_samp(res).alias("residual_std"),
    )
    r2 = F.when(F.col("ss_tot") > 1e-12, 1 - F.col("ss_res") / F.col("ss_tot"))
    names = ["n", "mae", "rmse", "r2", "within_0_5", "within_1", "within_1_5", "residual_mean", "residual_std"]
    vals = {n: F.col(n) for n in names}
    vals["r2"] = r2
    return a.select(_inline(*[F.struct(F.lit(n).alias("metric"), vals[n].cast("double").alias("value")) for n in names]))


def fraud_probability(score: Column, low: float, high: float) -> Column:
    """100 at the fitted minimum anomaly score, 0 at the maximum, clipped to 0..100."""
    span = high - low
    if span == 0:
        span = 1.0
    return F.least(F.greatest(100.0 * (1 - (score - F.lit(low)) / F.lit(span)), F.lit(0.0)), F.lit(100.0))


def score_range(df: DataFrame, col: str = "anomaly_score") -> tuple[float, float]:
    r = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return (0.0 if r.lo is None else float(r.lo), 0.0 if r.hi is None else float(r.hi))


def top_anomalies(scored: DataFrame, k: int = 8) -> DataFrame:
    return scored.orderBy(F.col("fraud_probability").desc(), F.col("review_id").asc()).limit(k).select(
        "review_id", "critic_name", "movie_title", "score_10", "days_since_release",
        "reviewer_reviews_last_7d", "z_score_critic", "fraud_probability",
    )


def critic_flag_rates(scored: DataFrame, min_reviews: int = 5, k: int = 10) -> DataFrame:
    per = scored.groupBy("critic_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.sum("is_fake_review").cast("bigint").alias("flagged"),
        F.avg("fraud_probability").alias("mean_fraud_probability"),
    )
    return (
        per.where(F.col("reviews") >= min_reviews)
        .withColumn("flag_rate", F.round(F.col("flagged") / F.col("reviews"), 3))
        .orderBy(F.col("flag_rate").desc(), F.col("critic_name").asc())
        .limit(k)
    )


PROFILE_FEATURES = ("reviewer_reviews_last_7d", "positive_ratio", "days_since_release", "word_count", "z_score_critic", "consensus_diff", "bias_score")


def flagged_profile(scored: DataFrame, features: Sequence[str] = PROFILE_FEATURES) -> DataFrame:
    aggs = []
    for i, f in enumerate(features):
        v = F.col(f).cast("double")
        aggs += [F.avg(F.when(F.col("is_fake_review") == 0, v)).alias(f"n{i}"), F.avg(F.when(F.col("is_fake_review") == 1, v)).alias(f"y{i}")]
    return scored.agg(*aggs).select(
        _inline(*[
            F.struct(F.lit(f).alias("feature"), F.col(f"n{i}").alias("not_flagged"), F.col(f"y{i}").alias("flagged"),
                     (F.col(f"y{i}") - F.col(f"n{i}")).alias("difference"))
            for i, f in enumerate(features)
        ])
    )


def _corr(x: Column, y: Column) -> Column:
    """Pearson correlation that is NULL (not an error) when a side is constant."""
    return F.try_divide(F.covar_samp(x, y), F.sqrt(F.var_samp(x) * F.var_samp(y)))


def anomaly_drivers(scored: DataFrame, features: Sequence[str] = DETECTOR_FEATURES, k: int = 15) -> DataFrame:
    s = F.col("anomaly_score").cast("double")
    wide = scored.agg(*[F.abs(_corr(F.coalesce(F.col(f).cast("double"), F.lit(0.0)), s)).alias(f"c{i}") for i, f in enumerate(features)])
    rows = wide.select(_inline(*[F.struct(F.lit(f).alias("feature"), F.col(f"c{i}").alias("abs_correlation")) for i, f in enumerate(features)]))
    w = Window.orderBy(F.col("abs_correlation").desc_nulls_last(), F.col("feature"))
    return rows.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson correlations, NULL under two pairs or zero variance."""
    aggs, structs = [], []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            x = F.when(both, F.col(a).cast("double"))
            y = F.when(both, F.col(b).cast("double"))
            aggs += [F.count_if(both).alias(f"n{i}_{j}"), _corr(x, y).alias(f"r{i}_{j}")]
            structs.append(
                F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"n{i}_{j}").cast("bigint").alias("pairs"),
                         F.when(F.col(f"n{i}_{j}") >= 2, F.col(f"r{i}_{j}")).alias("correlation"))
            )
    return df.agg(*aggs).select(_inline(*structs))


TIMING_BUCKETS = (("<7d", None, 7), ("7-30d", 7, 30), ("30-90d", 30, 90), (">90d", 90, None))


def risk_by_timing(scored: DataFrame) -> DataFrame:
    d = F.col("days_since_release")
    aggs, structs = [], []
    for i, (name, lo, hi) in enumerate(TIMING_BUCKETS):
        cond = d.isNotNull()
        if lo is not None:
            cond = cond & (d > lo)
        if hi is not None:
            cond = cond & (d <= hi)
        aggs += [F.count_if(cond).alias(f"n{i}"), F.avg(F.when(cond, F.col("fraud_probability"))).alias(f"m{i}")]
        structs.append(F.struct(F.lit(name).alias("bucket"), F.col(f"n{i}").cast("bigint").alias("rows"), F.col(f"m{i}").alias("mean_fraud_probability")))
    return scored.agg(*aggs).select(_inline(*structs))


EXPORT_COLUMNS = (
    "review_id", "fraud_probability", "is_fake_review", "anomaly_score", "text_cleaned", "review_text",
    "reviewer_reviews_last_7d", "positive_ratio", "days_since_release", "critic_std_score_10",
    "movie_title", "critic_name", "review_date",
)


def export_scored_reviews(scored: DataFrame, base: str, top_n: int = 100) -> DataFrame:
    """Write all scored rows and the top N by fraud probability as UTF-8 CSV."""
    import os

    from reviewguard.sources.sinks import export_csv

    cols = [c for c in EXPORT_COLUMNS if c in scored.columns]
    export_csv(scored.select(*cols), os.path.join(base, "all"))
    top = scored.select(*cols).orderBy(F.col("fraud_probability").desc(), F.col("review_id").asc()).limit(top_n)
    path = export_csv(top, os.path.join(base, "top"))
    return top, path


def critic_integrity_profile(dim: DataFrame, flags: DataFrame, suspicion: DataFrame, scored: DataFrame) -> DataFrame:
    per = scored.groupBy("critic_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("scored_reviews"),
        F.sum("is_fake_review").cast("bigint").alias("flagged"),
    )
    return (
        dim.select("critic_name", "review_count", "burst_review_count", "max_reviews_in_7d", "burst_share")
        .join(flags.select("critic_name", "is_suspicious"), "critic_name", "left")
        .join(suspicion.select("critic_name", "suspicious_score"), "critic_name", "left")
        .join(per, "critic_name", "left")
        .withColumn("scored_reviews", F.coalesce(F.col("scored_reviews"), F.lit(0).cast("bigint")))
        .withColumn("flagged", F.coalesce(F.col("flagged"), F.lit(0).cast("bigint")))
        .withColumn("flag_rate", F.try_divide(F.col("flagged").cast("double"), F.col("scored_reviews").cast("double")))
    )
