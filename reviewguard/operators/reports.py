"""Data-quality and analysis reports over staged reviews and the feature mart.

Each report is one aggregate pass where it can be: conditional aggregates
instead of one query per group, and results unpivoted with ``inline`` of a
literal array of structs.  Global statistics a report needs per row (a mean,
histogram bounds, medians) are computed by one aggregate and applied as
literals, never by joining every row to a one-row table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewguard.operators.ranks import OrderedCounts


def _rows(*structs: Column) -> Column:
    return F.inline(F.array(*structs))


def _round_half_up(c: Column, digits: int) -> Column:
    return F.round(c, digits)


def staging_funnel(raw: DataFrame) -> DataFrame:
    """Rows left and removed after the top-critic, attribution and dedup filters.

    One pass over the raw feed; deduplication keeps one row per distinct
    review_id of the eligible rows.
    """
    from reviewguard.functions.keys import review_key
    from reviewguard.operators.staging import _blank

    top = F.coalesce(F.col("top_critic"), F.lit(False)) & ~_blank(F.col("review_content"))
    attributed = top & ~_blank(F.col("critic_name"))
    key = review_key(F.col("movie_id"), F.col("critic_name"), F.col("review_date"), F.col("review_content"))
    counts = raw.agg(
        F.count(F.lit(1)).alias("s1"),
        F.count_if(top).alias("s2"),
        F.count_if(attributed).alias("s3"),
        F.count_distinct(F.when(attributed, key)).alias("s4"),
    )
    names = ("raw_rows", "after_top_critic_filter", "after_attribution_filter", "after_deduplication")
    return counts.select(
        _rows(
            *[
                F.struct(
                    F.lit(i).cast("int").alias("step"),
                    F.lit(name).alias("stage"),
                    F.col(f"s{i}").cast("bigint").alias("rows"),
                    (F.lit(0) if i == 1 else F.col(f"s{i - 1}") - F.col(f"s{i}")).cast("bigint").alias("removed"),
                )
                for i, name in enumerate(names, start=1)
            ]
        )
    )


def timing_coverage(mart: DataFrame) -> DataFrame:
    days = F.col("days_since_release")
    burst = F.col("is_reviewer_burst_any")
    return mart.agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.count("review_date").cast("bigint").alias("with_usable_date"),
        F.count_if(F.coalesce(F.col("is_backfill_batch"), F.lit(False))).cast("bigint").alias("in_archive_backfill"),
        F.count("reviewer_reviews_last_7d").cast("bigint").alias("with_burst_features"),
        F.try_divide(F.count_if(days < 7).cast("double"), F.count(days).cast("double")).alias("early_share"),
        F.try_divide(F.count_if(burst).cast("double"), F.count(burst).cast("double")).alias("bursty_share"),
    )


def parse_coverage(staged: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    parsed = F.count("score_100")
    return staged.agg(
        n.cast("bigint").alias("reviews"),
        parsed.cast("bigint").alias("parsed_scores"),
        (n - parsed).cast("bigint").alias("unparsed"),
        _round_half_up(F.try_divide(100.0 * parsed, n.cast("double")), 1).alias("parsed_pct"),
        F.count("review_type_encoded").cast("bigint").alias("has_label"),
    )


def null_profile(mart: DataFrame) -> DataFrame:
    """Percent missing per mart column with any NULL, and rows usable per model."""
    cols = mart.columns
    aggs = [F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(cols)]
    aggs += [
        F.count(F.lit(1)).alias("rows"),
        F.count("review_type_encoded").alias("u_sentiment"),
        F.count("score_10").alias("u_score"),
        F.count_if(F.col("score_10").isNotNull() & F.col("critic_std_score_10").isNotNull()).alias("u_detector"),
    ]
    wide = mart.agg(*aggs)
    missing = [
        F.struct(
            F.lit("missing_pct").alias("kind"),
            F.lit(c).alias("item"),
            _round_half_up(100.0 * F.col(f"n_{i}") / F.col("rows"), 1).alias("value"),
            (F.col(f"n_{i}") > 0).alias("keep"),
        )
        for i, c in enumerate(cols)
    ]
    usable = [
        F.struct(F.lit("usable_rows").alias("kind"), F.lit(name).alias("item"), F.col(f"u_{name}").cast("double").alias("value"), F.lit(True).alias("keep"))
        for name in ("sentiment", "score", "detector")
    ]
    return wide.select(_rows(*missing, *usable)).where("keep").drop("keep")


def dataset_overview(mart: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    distinct = (lambda c: F.approx_count_distinct(c, rsd)) if approx else F.count_distinct
    return mart.agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        distinct("critic_name").cast("bigint").alias("critics"),
        distinct("movie_id").cast("bigint").alias("films"),
        F.min("review_date").alias("first_date"),
        F.max("review_date").alias("last_date"),
    )


DESCRIBE_COLUMNS = ("score_10", "days_since_release", "reviewer_reviews_last_7d", "z_score_critic", "consensus_diff", "word_count")
def _describe_groups() -> tuple[tuple[str, Column], ...]:
    return (
        ("all", F.lit(True)),
        ("burst", F.col("is_reviewer_burst_any") == F.lit(True)),
        ("no_burst", F.col("is_reviewer_burst_any") == F.lit(False)),
    )
QUANTILES = (0.25, 0.5, 0.75, 0.95)


DESCRIBE_SCHEMA = (
    "grp string, column_name string, count bigint, mean double, std double, min double, "
    "p25 double, p50 double, p75 double, p95 double, max double"
)


def describe_columns(mart: DataFrame, columns: Sequence[str] = DESCRIBE_COLUMNS) -> DataFrame:
    """count, mean, sample std, min, quartiles, p95 and max per (group, column).

    Quantiles interpolate between neighbouring values.  All figures come from one table of
    counted values, which the mart is read once for.
    """
    series = {f"{grp}:{col}": (grp, col) for grp, _ in _describe_groups() for col in columns}
    values = mart.select(_rows(*[
        F.struct(F.lit(f"{grp}:{col}").alias("series"), F.when(cond, F.col(col).cast("double")).alias("value"))
        for grp, cond in _describe_groups() for col in columns
    ]))
    counts = OrderedCounts(values)
    moments, quantiles = counts.moments(), counts.quantiles(QUANTILES)
    out = []
    for name, key in series.items():
        m = moments.get(name)
        out.append((*key, m.count, m.mean, m.std, m.min, *quantiles[name], m.max) if m else (*key, 0, *[None] * 8))
    return mart.sparkSession.createDataFrame(out, DESCRIBE_SCHEMA)


def describe_columns_approx(mart: DataFrame, columns: Sequence[str] = DESCRIBE_COLUMNS, accuracy: int = 10_000) -> DataFrame:
    """The figures of ``describe_columns`` in one aggregate, with quantiles from a bounded sketch per group."""
    aggs, structs = [], []
    for gi, (grp, cond) in enumerate(_describe_groups()):
        for ci, col in enumerate(columns):
            v = F.when(F.coalesce(cond, F.lit(False)), F.col(col).cast("double"))
            p = f"g{gi}c{ci}"
            aggs += [
                F.count(v).alias(f"{p}_n"), F.avg(v).alias(f"{p}_mean"), F.stddev_samp(v).alias(f"{p}_std"),
                F.min(v).alias(f"{p}_min"), F.max(v).alias(f"{p}_max"),
                F.percentile_approx(v, F.array(*[F.lit(q) for q in QUANTILES]), accuracy).alias(f"{p}_q"),
            ]
            structs.append(
                F.struct(
                    F.lit(grp).alias("grp"), F.lit(col).alias("column_name"),
                    F.col(f"{p}_n").cast("bigint").alias("count"), F.col(f"{p}_mean").alias("mean"),
                    F.col(f"{p}_std").alias("std"), F.col(f"{p}_min").alias("min"),
                    *[F.col(f"{p}_q")[i].cast("double").alias(name) for i, name in enumerate(("p25", "p50", "p75", "p95"))],
                    F.col(f"{p}_max").alias("max"),
                )
            )
    return mart.agg(*aggs).select(_rows(*structs))


HISTOGRAM_SERIES = (
    ("score_100", 40, None),
    ("days_since_release", 60, (-60.0, 180.0)),
    ("reviewer_reviews_last_7d", 40, None),
)


def histogram_bounds(mart: DataFrame, series=HISTOGRAM_SERIES) -> dict[str, tuple[float, float]]:
    """Fit the data-dependent bounds with one aggregate; fixed bounds pass through."""
    need = [name for name, _, b in series if b is None]
    row = mart.agg(*[x for n in need for x in (F.min(n).alias(f"{n}_lo"), F.max(n).alias(f"{n}_hi"))]).first()
    out = {}
    for name, _, bounds in series:
        lo, hi = bounds if bounds is not None else (row[f"{name}_lo"], row[f"{name}_hi"])
        if lo is not None and lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        out[name] = (None if lo is None else float(lo), None if hi is None else float(hi))
    return out


def histogram(mart: DataFrame, bounds: dict[str, tuple[float, float]], series=HISTOGRAM_SERIES) -> DataFrame:
    """Equal-width bins, empty bins included; the last bin also holds the maximum."""
    spark = mart.sparkSession
    parts = []
    for name, bins, _ in series:
        lo, hi = bounds[name]
        if lo is None:
            continue
        w = (hi - lo) / bins
        v = F.col(name).cast("double")
        inside = v.isNotNull() & (v >= lo) & (v <= hi)
        b = F.least(F.floor((v - F.lit(lo)) / F.lit(w)), F.lit(bins - 1)).cast("int")
        counts = mart.where(inside).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
        grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
        filled = grid.join(counts, "bin", "left").select(
            F.lit(name).alias("series"),
            "bin",
            (F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_low"),
            (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("bin_high"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.lit(w).alias("_w"),
        )
        parts.append(filled)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    from pyspark.sql import Window

    total = F.sum("rows").over(Window.partitionBy("series"))
    return out.withColumn("density", F.try_divide(F.col("rows").cast("double"), total * F.col("_w"))).drop("_w")


def value_counts(mart: DataFrame, corpus: DataFrame) -> DataFrame:
    a = mart.groupBy(F.col("score_10").cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows")).withColumn("series", F.lit("score_10"))
    b = mart.groupBy(F.col("review_type_encoded").cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows")).withColumn("series", F.lit("review_type_encoded"))
    c = corpus.groupBy(F.concat_ws("/", "source", "split").alias("value")).agg(F.count(F.lit(1)).alias("rows")).withColumn("series", F.lit("corpus_source_split"))
    return a.unionByName(b).unionByName(c).select("series", "value", F.col("rows").cast("bigint"))


SWEEP_THRESHOLDS = (5, 8, 10, 15, 20, 30)


def burst_threshold_sweep(mart: DataFrame, thresholds: Sequence[int] = SWEEP_THRESHOLDS) -> DataFrame:
    """Reviews and critics flagged at each trailing-count cut-off.

    Aggregated per critic first (count above each cut-off and the critic's
    peak), then summed, so no distinct aggregate is expanded per threshold.
    """
    last7 = F.col("reviewer_reviews_last_7d")
    per_critic = mart.groupBy("critic_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(last7).alias("peak"),
        *[F.count_if(last7 > t).alias(f"f{t}") for t in thresholds],
    )
    total = per_critic.agg(
        F.sum("n").alias("rows"),
        *[F.sum(f"f{t}").alias(f"r{t}") for t in thresholds],
        *[F.count_if(F.col("peak") > t).alias(f"c{t}") for t in thresholds],
    )
    return total.select(
        _rows(
            *[
                F.struct(
                    F.lit(t).cast("int").alias("threshold"),
                    F.col(f"r{t}").cast("bigint").alias("reviews_flagged"),
                    _round_half_up(F.try_divide(100.0 * F.col(f"r{t}"), F.col("rows").cast("double")), 2).alias("pct_of_reviews"),
                    F.col(f"c{t}").cast("bigint").alias("critics_flagged"),
                )
                for t in thresholds
            ]
        )
    )


def mean_baseline(mart: DataFrame) -> DataFrame:
    """MAE of always predicting the mean score.

    score_10 takes at most ten values, so the rows are reduced to a per-value
    histogram first and the mean and MAE are computed from that.
    """
    from pyspark.sql import Window

    hist = mart.where(F.col("score_10").isNotNull()).groupBy("score_10").agg(F.count(F.lit(1)).alias("c"))
    whole = Window.partitionBy()
    with_mean = hist.withColumn("mean_score", F.sum(F.col("c") * F.col("score_10")).over(whole) / F.sum("c").over(whole))
    return with_mean.agg(
        F.sum("c").cast("bigint").alias("rows"),
        F.first("mean_score").alias("mean_score"),
        (F.sum(F.col("c") * F.abs(F.col("score_10") - F.col("mean_score"))) / F.sum("c")).alias("mae"),
    )


def timing_extremes(enriched: DataFrame, k: int = 5) -> DataFrame:
    cols = ["review_id", "movie_title", "review_date", "original_release_date", "days_since_release"]
    before = (
        enriched.where(F.col("days_since_release").isNotNull())
        .orderBy(F.col("days_since_release").asc(), F.col("review_id").asc())
        .limit(k)
        .select(F.lit("before_release").alias("kind"), *cols)
    )
    newest = (
        enriched.where(F.col("original_release_date").isNotNull())
        .orderBy(F.col("original_release_date").desc(), F.col("review_date").asc_nulls_last(), F.col("review_id").asc())
        .limit(1)
        .where(F.col("review_date").isNotNull())
        .select(F.lit("newest_release").alias("kind"), *cols)
    )
    return before.unionByName(newest)


def critic_activity_calendar(daily: DataFrame) -> DataFrame:
    return daily.select("critic_name", "review_date", F.col("reviews_same_day").cast("bigint").alias("reviews"))


def expanding_burst_ratio(staged: DataFrame, daily: DataFrame) -> DataFrame:
    """Trailing 8-day count over the critic's non-import reviews to date (no look-ahead)."""
    from pyspark.sql import Window

    counted = F.when(F.col("is_backfill_batch"), F.lit(0)).otherwise(F.col("reviews_same_day"))
    to_date = Window.partitionBy("critic_name").orderBy(F.unix_date("review_date")).rangeBetween(Window.unboundedPreceding, 0)
    d = daily.where(~F.col("is_backfill_batch")).select(
        "critic_name", "review_date", "reviewer_reviews_last_7d"
    )
    cum = daily.select("critic_name", "review_date", F.sum(counted).over(to_date).alias("reviews_to_date"))
    per_day = d.join(cum, ["critic_name", "review_date"])
    rows = staged.where(F.col("review_date").isNotNull()).select("review_id", "critic_name", "review_date")
    return rows.join(per_day, ["critic_name", "review_date"]).select(
        "review_id",
        F.col("reviewer_reviews_last_7d").cast("bigint").alias("reviews_last_7d"),
        F.col("reviews_to_date").cast("bigint"),
        (F.col("reviewer_reviews_last_7d") / F.col("reviews_to_date")).alias("expanding_burst_ratio"),
    )


IMPUTE_NUMERIC = ("reviewer_reviews_last_7d", "reviewer_burst_ratio_7d", "days_since_release", "z_score_critic", "consensus_diff", "publisher_z_score")
IMPUTE_BINARY = ("is_reviewer_burst_any", "is_early_review")


def fit_medians(df: DataFrame, cols: Sequence[str] = IMPUTE_NUMERIC) -> dict[str, float | None]:
    """Exact medians of non-NULL values; None for a column without any."""
    values = df.select(_rows(*[F.struct(F.lit(c).alias("series"), F.col(c).cast("double").alias("value")) for c in cols]))
    medians = OrderedCounts(values).quantiles([0.5])
    return {c: medians[c][0] if c in medians else None for c in cols}


def impute_features(df: DataFrame, medians: dict[str, float | None], binary: Sequence[str] = IMPUTE_BINARY) -> DataFrame:
    missing = [c for c in list(medians) + list(binary) if c not in df.columns]
    if missing:
        raise ValueError(f"missing feature columns: {missing}")
    return df.select(
        "review_id",
        *[F.coalesce(F.col(c).cast("double"), F.lit(m).cast("double")).alias(c) for c, m in medians.items()],
        *[F.coalesce(F.col(c).cast("int"), F.lit(0)).alias(c) for c in binary],
    )


def parse_loose_date(s: Column) -> Column:
    """'yyyy-MM-dd', 'yyyy-MM-ddTHH:mm:ss' or 'MM/dd/yyyy'; anything else NULL."""
    t = F.trim(s)
    return (
        F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(t, "yyyy-MM-dd"))
        .when(
            t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
            F.to_date(F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss"))),
        )
        .when(t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(t, "MM/dd/yyyy"))
    )


def calendar_features(partner: DataFrame) -> DataFrame:
    one = partner.groupBy("review_ref").agg(F.min("creation_date").alias("creation_date"))
    d = parse_loose_date(F.col("creation_date"))
    return one.select(
        "review_ref", d.alias("review_date"), F.year(d).alias("review_year"), F.month(d).alias("review_month")
    )
