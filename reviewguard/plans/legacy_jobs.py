"""Legacy-flow jobs: conformed partner feed, deduplicated corpus and its
model, second-language models, embeddings, leakage ablation and phrase weights."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewguard.models import embed, linear
from reviewguard.models.newton import minimise, squared
from reviewguard.models.vectorise import fit_vectoriser, sublinear_weights
from reviewguard.operators import corpus as cops
from reviewguard.operators import model_reports as mr
from reviewguard.operators.text import clean_variant, states_score
from reviewguard.plans import model_jobs
from reviewguard.plans.context import ReviewData
from reviewguard.sources import sinks
from reviewguard.sources.workspace import stored

log = logging.getLogger("reviewguard")


def conform_review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ReviewData(spark, data_dir)
    return cops.conform_review_feed(data.tables["partner_reviews"], data.lexicon.contractions)


def _deduped(data: ReviewData) -> tuple[DataFrame, DataFrame, DataFrame]:
    ext = stored(cops.external_labelled(data.tables["labelled_reviews"], data.lexicon.contractions), "external_texts")
    partner = stored(cops.conform_review_feed(data.tables["partner_reviews"], data.lexicon.contractions), "partner_texts")
    return ext, partner, cops.dedupe_corpus(ext, partner)


def dedupe_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated external + partner corpus; logs how many rows were repeats."""
    ext, partner, out = _deduped(ReviewData(spark, data_dir))
    out = stored(out, "deduplicated_texts")
    removed = ext.count() + partner.count() - out.count()
    log.info("dedupe_corpus removed %d repeated rows", removed)
    return out


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    foreign = ReviewData(spark, data_dir).tables["foreign_reviews"]
    rows = foreign.where(F.col("review").isNotNull() & F.col("sentiment").isin(0, 2)).select("review", "sentiment")
    return cops.stratified_holdout(rows, "sentiment", 0.2, 42)


def train_legacy_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ReviewData(spark, data_dir)
    _, _, deduped = _deduped(data)
    split = cops.stratified_holdout(deduped, "label", 0.2, 42).withColumnRenamed("text", "text_cleaned").persist()
    train = split.where(F.col("split") == "train")
    model = linear.fit_sentiment(train)
    pred = model.predict(split.where(F.col("split") == "holdout"))
    rows = {r.metric: r.value for r in mr.classification_report(pred, F.col("label"), F.col("predicted_sentiment")).collect()}
    keep = ["accuracy", "n"] + [f"{m}_{c}" for c in (-1, 1) for m in ("precision", "recall", "f1", "support")]
    metrics = {k: rows[k] for k in keep}
    metrics["n_train"] = float(train.count())
    split.unpersist()
    model.save(spark, model_jobs.model_dir(spark, data_dir, "sentiment_legacy"))
    out = sinks.upsert_metrics(spark, model_jobs.metrics_path(spark, data_dir), "sentiment_legacy", metrics)
    return out.where(F.col("model") == "sentiment_legacy")


def fit_language_models(spark: SparkSession, data_dir: str, lang: str = "pl") -> DataFrame:
    """Second-language classifier (TF-IDF, unweighted logistic regression) and
    pseudo-score ridge regressor (3.0 negative, 8.5 positive)."""
    data = ReviewData(spark, data_dir)
    foreign = data.tables["foreign_reviews"].where(F.col("review").isNotNull() & F.col("sentiment").isin(0, 2))
    split = cops.stratified_holdout(foreign.select("review", "sentiment"), "sentiment", 0.2, 42)
    rows = split.select(
        clean_variant(F.col("review"), "light", data.lexicon).alias("text_cleaned"),
        F.when(F.col("sentiment") == 2, 1).otherwise(-1).alias("label"),
        F.when(F.col("sentiment") == 2, 8.5).otherwise(3.0).alias("pseudo_score"),
        "split",
    ).persist()
    train, holdout = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "holdout")
    clf = linear.fit_sentiment(train, balanced=False, tfidf=True)
    reg = linear.fit_ridge(train, "pseudo_score")
    acc = {r.metric: r.value for r in mr.classification_report(clf.predict(holdout), F.col("label"), F.col("predicted_sentiment")).collect()}
    err = {r.metric: r.value for r in mr.regression_report(reg.predict(holdout), "pseudo_score").collect()}
    rows.unpersist()
    for name, model in ((f"sentiment_{lang}", clf), (f"score_{lang}", reg)):
        model.save(spark, model_jobs.model_dir(spark, data_dir, name))
        model_jobs._mark_done(spark, model_jobs.model_dir(spark, data_dir, name))
    path = model_jobs.metrics_path(spark, data_dir)
    sinks.upsert_metrics(spark, path, f"sentiment_{lang}", {"accuracy": acc["accuracy"], "n": acc["n"]})
    sinks.upsert_metrics(spark, path, f"score_{lang}", {"mae": err["mae"], "n": err["n"]})
    return spark.createDataFrame(
        [(lang, "sentiment", "accuracy", acc["accuracy"]), (lang, "sentiment", "n", acc["n"]), (lang, "score", "mae", err["mae"]), (lang, "score", "n", err["n"])],
        "lang string, model string, metric string, value double",
    )


def lsa_embed(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ReviewData(spark, data_dir)
    rows = stored(data.scored_rows.select("review_id", "text_cleaned"), "texts")
    emb = embed.fit_lsa(rows, "review_id")
    emb.save(spark, model_jobs.model_dir(spark, data_dir, "lsa"))
    return emb.transform(rows, "review_id").select("review_id", "embedding")


def dense_embed(spark: SparkSession, data_dir: str) -> DataFrame:
    vecs = ReviewData(spark, data_dir).tables["embeddings"]
    proj = embed.fit_pca(vecs, "embedding", 10)
    proj.save(spark, model_jobs.model_dir(spark, data_dir, "dense_projection"))
    return proj.transform(vecs, "embedding").select("vec_id", "embedding")


def leakage_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge with and without digits in the text; holdout error overall and on
    reviews that state a score."""
    data = ReviewData(spark, data_dir)
    base = data.mart.where(F.col("score_10").isNotNull())
    with_digits = F.trim(F.lower(F.regexp_replace(F.col("review_text"), r"[^\p{L}\p{N}_]+", " ")))
    no_digits = F.trim(F.regexp_replace(with_digits, r"\p{Nd}+", " "))
    no_digits = F.trim(F.regexp_replace(no_digits, " +", " "))
    rows = base.select("review_id", "split", "score_10", states_score(F.col("review_text")).alias("stating"),
                       with_digits.alias("with_digits"), no_digits.alias("no_digits")).where(F.col("no_digits") != "")
    rows = stored(rows, "texts_by_digits")
    out = []
    for variant in ("with_digits", "no_digits"):
        model = linear.fit_ridge(rows.where(F.col("split") == "train"), "score_10", text_col=variant)
        pred = model.predict(rows.where(F.col("split") == "holdout"), text_col=variant)
        for subset, cond in (("holdout", F.lit(True)), ("stating", F.col("stating"))):
            part = pred.where(cond)
            rep = {r.metric: r.value for r in mr.regression_report(part).collect()}
            if subset == "stating" and (rep["n"] or 0) < 10:
                continue
            out.append((variant, subset, int(rep["n"]), rep["mae"], rep["r2"]))
    return spark.createDataFrame(out, "variant string, subset string, n bigint, mae double, r2 double")


def ngram_score_weights(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """Ridge on sublinear 1-3-gram TF-IDF of train-fold reviews; top and bottom terms."""
    data = ReviewData(spark, data_dir)
    train = data.mart_cleaned.where(F.col("score_10").isNotNull() & (F.col("split") == "train"))
    train = stored(train.select("text_cleaned", "score_10"), "scored_texts")
    vec = fit_vectoriser(train, min_df=10, max_terms=20_000, ngram_max=3)
    # A review without any of the terms has an empty row and still counts.
    rows = vec.counts(train, "text_cleaned", "_counts").select(
        sublinear_weights(vec, "_counts").alias("features"), F.col("score_10").cast("double").alias("y"), F.lit(1.0).alias("weight")
    )
    found = minimise(rows, max(1, len(vec.terms)), squared, penalty=1.0)
    coef = spark.createDataFrame(list(zip(vec.terms, map(float, found))), "term string, coefficient double")
    from pyspark.sql import Window

    up = coef.orderBy(F.col("coefficient").desc(), "term").limit(k).withColumn("direction", F.lit("up"))
    down = coef.orderBy(F.col("coefficient").asc(), "term").limit(k).withColumn("direction", F.lit("down"))
    # Each ranking window covers at most k rows.
    up = up.withColumn("rank", F.row_number().over(Window.orderBy(F.col("coefficient").desc(), "term")))
    down = down.withColumn("rank", F.row_number().over(Window.orderBy(F.col("coefficient").asc(), "term")))
    return up.unionByName(down).select("direction", F.col("rank").cast("int"), "term", "coefficient")
