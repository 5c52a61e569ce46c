"""Stages of the corpus pipeline on documents whose ids are missing or repeated."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_one_row_of_each_group(shared, tmp_path):
    # sentences made up for the test
    copy, leak = "the same words come here again and again", "what is the name of the longest river in the old world"
    texts = [(None, copy), (None, copy), (None, "a text of its own"), (7, copy), (7, "another one with this id"), (7, copy), (8, "twice"), (8, "twice")]
    docs = shared.createDataFrame(texts, "doc_id long, text string")
    whole = [(7, "another one with this id"), (7, copy), (8, "twice"), (None, "a text of its own")]
    for stage in (corpus_pipeline.without_exact_copies, corpus_pipeline.without_near_copies):
        kept = stage(shared, docs, "")
        assert kept.columns == docs.columns
        assert sorted(map(tuple, kept.collect()), key=lambda r: (r[0] is None, r)) == whole

    shared.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = shared.createDataFrame([(None, leak), (None, "clean"), (3, leak), (3, "clean too")], "doc_id long, text string")
    assert {tuple(r) for r in corpus_pipeline.without_benchmark(shared, docs, str(tmp_path)).collect()} == {(None, "clean"), (3, "clean too")}


def test_languages_are_learnt_or_missed_aloud(shared):
    # sentences made up for the test
    rows = [(i, "lorum kiten bavo sulem" if i % 2 else "wxyzz qorth zhint prykk", ("aa" if i % 2 else "bb") if i < 40 else None) for i in range(60)]
    docs = shared.createDataFrame(rows + [(60, "1 ½ !", "aa"), (61, None, "bb"), (61, "qorth", None)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.identified(shared, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id: r.lang for r in kept.collect()} == {i: "aa" if i % 2 else "bb" for i in range(60)} | {61: "bb"}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    with pytest.raises(ValueError, match="language"):
        corpus_pipeline.identified(shared, unlabelled, "")
    assert corpus_pipeline.identified(shared, unlabelled.where("false"), "").count() == 0


def test_the_whole_pipeline_keeps_clean_documents(shared, tmp_path):
    rng = random.Random(14)
    said = lambda: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(40))  # made up for the test
    texts = [said() for _ in range(30)]
    leak = " ".join(texts[3].split()[:12])
    rows = [(i, text, "aa", "web", len(text or "")) for i, text in enumerate([*texts, texts[5], None, "?!"])]
    documents = shared.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(str(tmp_path / "full" / "documents.parquet"))
    documents.where("false").write.parquet(str(tmp_path / "empty" / "documents.parquet"))
    for folder in ("full", "empty"):
        shared.createDataFrame([("q1", leak)], "item_id string, text string").write.parquet(str(tmp_path / folder / "benchmark.parquet"))
    found = corpus_pipeline.run(shared, str(tmp_path / "full")).collect()
    assert sorted(r.doc_id for r in found) == [i for i in range(30) if i != 3]
    assert all(r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() and r.n_tokens == len(r.ids) for r in found)
    assert corpus_pipeline.run(shared, str(tmp_path / "empty")).count() == 0
