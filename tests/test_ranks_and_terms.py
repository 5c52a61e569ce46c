"""Exact quantiles, term counts and the holdout split against plain Python."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from reviewguard.functions.text import clean_text, replace_whole_words
from reviewguard.models import newton, vectorise
from reviewguard.operators import corpus
from reviewguard.operators.ranks import OrderedCounts
from reviewguard.operators.reports import fit_medians
from reviewguard.sources.workspace import stored

SHARES = (0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0)


def _counts_over_many_partitions(spark, rows):
    """Ordered counts that are really dealt over several partitions, however few rows there are."""
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        return OrderedCounts(spark.createDataFrame(rows, "series string, value double"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_quantiles_and_moments_match_numpy(spark):
    rng = random.Random(3)
    series = {
        "spread": [rng.gauss(10, 300) for _ in range(2000)],
        "ties": [float(rng.choice([1, 1, 1, 2, 7])) for _ in range(1500)],
        "constant": [4.5] * 50,
        "pair": [1.0, 2.0],
        "single": [-3.0],
    }
    rows = [(s, v) for s, vs in series.items() for v in vs] + [("spread", None), ("nothing", None)]
    rng.shuffle(rows)
    counts = _counts_over_many_partitions(spark, rows)
    assert counts.counts.select("part").distinct().count() > 1
    quantiles, moments = counts.quantiles(SHARES), counts.moments()
    assert set(quantiles) == set(moments) == set(series)
    for name, values in series.items():
        assert np.allclose(quantiles[name], np.quantile(values, SHARES), rtol=1e-12, atol=1e-12)
        m = moments[name]
        assert (m.count, m.min, m.max) == (len(values), min(values), max(values))
        assert math.isclose(m.mean, np.mean(values), rel_tol=1e-9)
        assert m.std is None if len(values) == 1 else math.isclose(m.std, np.std(values, ddof=1), rel_tol=1e-9, abs_tol=1e-12)


def test_medians_of_columns_without_values(spark):
    df = spark.createDataFrame([(1, None), (4, None), (None, None)], "a int, b double")
    assert fit_medians(df, ["a", "b"]) == {"a": 2.5, "b": None}
    assert fit_medians(df.where("false"), ["a", "b"]) == {"a": None, "b": None}


def test_term_frequencies_match_a_count_in_python(spark):
    rng = random.Random(5)
    docs = [[rng.choice("abcdefg") * 2 for _ in range(rng.randrange(12))] for _ in range(200)]
    docs += [docs[0], docs[0], [], None]
    df = spark.createDataFrame([(d,) for d in docs], "terms array<string>").repartition(4)
    found = vectorise.term_frequencies(df)
    in_docs = Counter(t for d in docs for t in set(d or []))
    in_all = Counter(t for d in docs for t in d or [])
    assert {r.term: (r.doc_freq, r.term_freq) for r in found.collect()} == {t: (in_docs[t], in_all[t]) for t in in_all}


def test_term_frequencies_shuffle_once_by_term(spark):
    df = spark.createDataFrame([(["aa", "bb", "aa"],)], "terms array<string>")
    plan = vectorise.term_frequencies(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(term") == plan.count("Exchange") == 1


def test_holdout_spreads_copies_of_one_row(spark):
    rows = [("the same text", 1)] * 4000 + [(f"text {i}", i % 2) for i in range(1000)]
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        split = corpus.stratified_holdout(spark.createDataFrame(rows, "text string, label int"), "label", 0.2, 42)
        assert split.columns == ["text", "label", "split"]
        sizes = [r["count"] for r in split.groupBy(F.spark_partition_id()).count().collect()]
        held = Counter(r.label for r in split.where("split = 'holdout'").collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert sum(sizes) == 5000 and max(sizes) < 2000
    assert held == {1: 900, 0: 100}


def test_sublinear_weights_match_python(spark):
    texts = ["plot plot plot cast", "cast", "", None, "plot scene scene cast"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text_cleaned string")
    vec = vectorise.fit_vectoriser(docs, min_df=1, ngram_max=1)
    rows = vec.counts(docs).select("id", vectorise.sublinear_weights(vec, "counts").alias("x")).collect()
    idf = dict(zip(vec.terms, vec.idf))
    for r in rows:
        n = Counter((texts[r.id] or "").split())
        raw = {t: (1 + math.log(c)) * idf[t] for t, c in n.items()}
        length = math.sqrt(sum(w * w for w in raw.values()))
        got = {vec.terms[i]: w for i, w in zip(r.x.indices, r.x["values"])}
        assert got.keys() == raw.keys() and all(math.isclose(w, raw[t] / length) for t, w in got.items())


def test_tfidf_rows_are_built_without_a_shuffle(spark):
    texts = ["plot plot cast", "cast scene", "", None, "plot scene scene cast"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text_cleaned string")
    vec = vectorise.fit_vectoriser(docs, min_df=1, ngram_max=1)
    long = vectorise.tfidf_long(docs, vec, "id")
    assert "Exchange hashpartitioning" not in long._jdf.queryExecution().executedPlan().toString()
    idf, want = dict(zip(vec.terms, vec.idf)), {}
    for i, text in enumerate(texts):
        raw = {t: c * idf[t] for t, c in Counter((text or "").split()).items()}
        want |= {(i, t): w / math.hypot(*raw.values()) for t, w in raw.items()}
    got = {(r.id, r.term): r.weight for r in long.collect()}
    assert got.keys() == want.keys() and all(math.isclose(got[k], want[k]) for k in want)


def test_stored_rows_are_computed_once(spark):
    rows = stored(spark.range(20).select("id", F.rand().alias("draw")), "draws")
    assert "Range" not in rows._jdf.queryExecution().executedPlan().toString()
    assert sorted(rows.collect()) == sorted(rows.collect()) and rows.count() == 20


def test_whole_words_are_replaced_and_parts_of_words_stay(spark):
    text = "Isn't it? misn't isn't, isn'ts ÉISN'T isn't"
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(replace_whole_words(F.col("t"), {"isn't": "is not"})).first()[0] == "is not it? misn't is not, isn'ts ÉISN'T is not"


def test_texts_are_cleaned_without_a_pass_for_each_contraction(spark):
    # Texts made up for the test.
    texts = ["It's <i>a</i>\u00a0plot,  isn't\tit?", "<b\nx>", " ", None, "\u039f\u03a3 www.x.example/it's 3rd IT\u2019S", "So so."]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string").coalesce(1)
    for more in ({}, {"so so": "fair"}):
        cleaned = df.select("id", clean_text(F.col("t"), {"it's": "it is", "isn't": "is not", "it\u2019s": "it is"} | more).alias("c"))
        assert "regexp_replace" not in cleaned._jdf.queryExecution().executedPlan().toString()
        assert [r.c for r in cleaned.orderBy("id").collect()] == ["it is a plot is not it", "", "", "", "\u03bf\u03c2 rd it is", "fair" if more else "so so"]


def test_texts_are_counted_like_their_terms(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choice(["aa", "bb", "c", "dd\u2014ee", "", "ff"]) for _ in range(rng.randrange(9))) for _ in range(150)] + [None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").repartition(3)
    found = {tuple(r) for r in vectorise.text_frequencies(df, "t", 1, 3).collect()}
    assert found == {tuple(r) for r in vectorise.term_frequencies(vectorise.with_terms(df, "t", "terms", 1, 3)).collect()}
    vec = vectorise.TextVectoriser(["aa", "dd ee", "aa bb ff", "bb", "zz aa"], [1] * 5, 9, 3)
    for r in vec.counts(vectorise.with_terms(df, "t", "terms", 1, 3), "t").collect():
        assert r.counts.toArray().tolist() == [r.terms.count(t) for t in vec.terms]


def test_feature_rows_are_packed_exactly_and_small():
    for name, numbers, width in (("indices", [3, 255], 1), ("indices", [3, 256], 2), ("indices", [70_000], 4), ("values", [1.0, 200.0], 1), ("values", [0.5, 300.0], 8)):
        data = newton._bytes(name, numbers)
        assert len(data) == width * len(numbers) and newton._numbers(name, data, len(numbers)).tolist() == numbers
