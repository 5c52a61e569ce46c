"""Prepares documents for training, one stage after another.

Each stage takes the session, the documents that its predecessor kept and the data folder,
and its result is written before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewguard.llm.bpe import decode_ids, encode_texts
from reviewguard.llm.decontaminate import benchmark_hits, without_hits
from reviewguard.llm.exact import exact_duplicates
from reviewguard.llm.frames import ROW, numbered, table, written
from reviewguard.llm.jobs import NEAR, held_out, tokenizer_file
from reviewguard.llm.language import NO_LANGUAGE, fit_languages, identify_languages
from reviewguard.llm.simhash import near_duplicates


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in some language, labelled with it; null texts and those without letters go.

    Documents that share an id stay apart.  A corpus without any labelled text is an error,
    unless it is empty, as there is nothing to learn languages from.
    """
    model = fit_languages(docs.where(~F.coalesce(held_out(F.col("doc_id")), F.lit(False))))
    if not model.languages and not docs.isEmpty():
        raise ValueError("no document has both a text and a language to learn from")
    found = identify_languages(docs, model).where(F.col("lang_pred") != NO_LANGUAGE)
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each text, null being empty; a missing id comes last."""
    rows = numbered(docs, "corpus_rows")
    return _first_of_each(rows, exact_duplicates(rows, id_col=ROW).select(ROW, F.col("keep_id").alias("group")))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near copies; a missing id comes last."""
    rows = numbered(docs, "corpus_rows")
    return _first_of_each(rows, near_duplicates(rows, id_col=ROW, **NEAR).select(ROW, F.col("component_id").alias("group")))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark, told apart by row and not by id."""
    rows = numbered(docs, "corpus_rows")
    hits = benchmark_hits(rows, table(spark, data_dir, "benchmark"), id_col=ROW)
    return without_hits(rows, hits, id_col=ROW).drop(ROW)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with a digest of what they decode to; a null text has none."""
    definition = tokenizer_file("byte_bpe_50k.tiktoken")
    coded = decode_ids(encode_texts(docs, definition), definition)
    return coded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.sha2("decoded", 256).alias("decoded_sha256"))


def _first_of_each(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """One row of each group: that with the smallest id, or any if all lack one."""
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", ROW)
    first = groups.join(rows.select(ROW, "doc_id"), ROW).groupBy("group").agg(F.min(order).alias("first"))
    return rows.join(first.select(f"first.{ROW}"), ROW, "left_semi").drop(ROW)


STAGES = [
    ("language identification", identified),
    ("exact deduplication", without_exact_copies),
    ("near deduplication", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("byte-level BPE", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of ``data_dir`` after all stages."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "corpus")
    return docs
