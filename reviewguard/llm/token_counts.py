"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of inserts, deletes and revised counts is reduced to one signed row per total and
written as that batch's own folder.  Writing a batch again replaces its folder, so a batch
that is repeated after a failure counts once.  The totals are the sums over all batches.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewguard.llm.bpe import codec

GROUP = ["source", "lang", "tokenizer"]



def count_tokens(docs: DataFrame, definition: str, *, text_col: str = "text", to: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each text in place of the text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        bpe, found = codec(shared.value), []
        for start in range(0, len(texts), 256):
            found += map(len, bpe.encode(texts[start : start + 256].fillna("").tolist()))
        return pd.Series(found, dtype="int64")

    return docs.withColumn(to, count(text_col)).drop(text_col)


class TokenTotals:
    """Totals under one folder, changed by numbered batches."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def commit(self, batch: int, changes: DataFrame) -> None:
        """Applies changes once, however often the batch is committed.

        ``changes`` has source, lang, tokenizer, ``before`` (tokens counted so far; null: an
        insert) and ``after`` (tokens from now on; null: a delete).  Null sources and languages
        are groups of their own.  Other columns are ignored.
        """
        there = lambda c: F.col(c).isNotNull().cast("long")
        signed = changes.select(
            *GROUP,
            (there("after") - there("before")).alias("documents"),
            (F.coalesce("after", F.lit(0)) - F.coalesce("before", F.lit(0))).alias("tokens"),
        )
        delta = signed.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        delta.coalesce(1).write.mode("overwrite").parquet(os.path.join(self.folder, f"batch={batch}"))

    def totals(self) -> DataFrame:
        """Documents and tokens of each group that still has documents."""
        deltas = self.spark.read.parquet(self.folder)
        sums = deltas.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents != 0 OR tokens != 0")
