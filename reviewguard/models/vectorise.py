"""N-gram vocabularies and TF-IDF on Spark.

Terms are runs of two or more letters, digits or underscores; n-grams join
consecutive terms with one space.  The vocabulary is a grouped count capped to
the most frequent terms (ties broken by term), so its size is bounded by the
cap and it is safe to hold on the driver.  Terms are counted and vectors built
from Arrow batches, in which each distinct word is looked up once.  Vectors are
scaled by IDF (``ln((1 + n) / (1 + df)) + 1``) and L2-normalised.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewguard.functions.text import pieces

TERM = re.compile(r"\w{2,}")


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """The words of a batch of texts, in order: each one's row and number, and the distinct words."""
    row, piece, distinct = pieces(texts)
    found = [TERM.findall(text) for text in distinct]
    number: dict[str, int] = {}
    words = np.array([number.setdefault(word, len(number)) for own in found for word in own], np.int64)
    n = np.array([len(own) for own in found], np.int64)
    lengths, first = n[piece], (np.cumsum(n) - n)[piece]
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.repeat(row, lengths), words[np.repeat(first, lengths) + within], list(number)


def with_terms(df: DataFrame, text_col: str, output: str = "terms", ngram_min: int = 1, ngram_max: int = 2) -> DataFrame:
    """Add the text's terms and n-grams as an array column; a NULL text has none."""

    @F.arrow_udf("array<string>")
    def terms(texts: pa.Array) -> pa.Array:
        row, word, distinct = words_of(texts)
        words = pa.array(distinct, pa.string()).take(pa.array(word))
        rows, grams = [], []
        for n in range(ngram_min, ngram_max + 1):
            last = max(0, len(row) - n + 1)
            together = np.flatnonzero(row[:last] == row[n - 1 :])
            rows.append(row[together])
            grams.append(pc.binary_join_element_wise(*[words.take(pa.array(together + i)) for i in range(n)], " "))
        rows = np.concatenate(rows)
        ends = np.cumsum(np.bincount(rows, minlength=len(texts)))
        in_order = pa.concat_arrays(grams).take(pa.array(np.argsort(rows, kind="stable")))
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), in_order)

    return df.withColumn(output, terms(F.col(text_col)))


def _counted(row: np.ndarray, term: np.ndarray, distinct: pa.Array) -> pa.RecordBatch:
    """How many rows hold each distinct term, and how often it occurs in them."""
    n = len(distinct)
    in_doc = np.asarray(pc.unique(pa.array(row * n + term))) % max(n, 1)
    return pa.RecordBatch.from_arrays([distinct, *(pa.array(np.bincount(x, minlength=n)) for x in (in_doc, term))], ["term", "doc_freq", "term_freq"])


def _frequencies(df: DataFrame, count) -> DataFrame:
    """Adds up what ``count`` finds in each batch, so that only its distinct terms are shuffled."""
    counted = df.mapInArrow(count, "term string, doc_freq bigint, term_freq bigint").where(F.col("term").isNotNull())
    return counted.groupBy("term").agg(F.sum("doc_freq").alias("doc_freq"), F.sum("term_freq").alias("term_freq"))


def term_frequencies(docs: DataFrame, terms_col: str = "terms") -> DataFrame:
    """(term, doc_freq, term_freq) over documents with a terms array column."""

    def count(batches):
        for batch in batches:
            terms = batch.column(0)
            coded = terms.flatten().dictionary_encode("encode")
            yield _counted(np.asarray(pc.list_parent_indices(terms)), np.asarray(coded.indices), coded.dictionary)

    return _frequencies(docs.select(terms_col), count)


def text_frequencies(docs: DataFrame, text_col: str, ngram_min: int = 1, ngram_max: int = 2) -> DataFrame:
    """As ``term_frequencies`` of the texts' terms, which are spelled out once a batch."""

    def count(batches):
        for batch in batches:
            row, word, distinct = words_of(batch.column(0))
            words = pa.array(distinct, pa.string()).take(pa.array(word))
            at, gram = np.arange(len(row)), np.zeros(len(row), np.int64)
            for n in range(ngram_max):
                inside = at + n < len(row)
                at, gram = at[inside], gram[inside]
                together = row[at + n] == row[at]
                at, gram = at[together], gram[together]
                coded = pa.array(gram * len(distinct) + word[at + n]).dictionary_encode()
                gram = np.asarray(coded.indices).astype(np.int64)
                if n + 1 >= ngram_min:
                    example = np.zeros(len(coded.dictionary), np.int64)
                    example[gram] = at
                    yield _counted(row[at], gram, pc.binary_join_element_wise(*[words.take(pa.array(example + i)) for i in range(n + 1)], " "))

    return _frequencies(docs.select(text_col), count)


def capped_vocabulary(freqs: DataFrame, min_df: int, max_terms: int) -> DataFrame:
    """Terms in at least ``min_df`` documents, the ``max_terms`` most frequent."""
    return (
        freqs.where(F.col("doc_freq") >= min_df)
        .orderBy(F.col("term_freq").desc(), F.col("term").asc())
        .limit(max_terms)
    )


class TermFinder:
    """Finds the terms of a vocabulary in texts, longer terms by way of their first words."""

    def __init__(self, terms: list[str]):
        split = [tuple(term.split(" ")) for term in terms]
        self.words = {word: i for i, word in enumerate(dict.fromkeys(word for own in split for word in own))}
        number = {own: i for i, own in enumerate(split)}
        before = {(): 0}
        #: For terms of 1, 2, ... words: sorted keys of their beginnings, and the term that each one is, or -1.
        self.levels = []
        for n in range(1, max(map(len, split), default=0) + 1):
            starts = {own[:n] for own in split if len(own) >= n}
            keyed = sorted((before[own[:-1]] * len(self.words) + self.words[own[-1]], own) for own in starts)
            before = {own: i for i, (_, own) in enumerate(keyed)}
            self.levels.append((np.array([key for key, _ in keyed]), np.array([number.get(own, -1) for _, own in keyed])))

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The row and number of every term that occurs, repeats included."""
        row, word, distinct = words_of(texts)
        word = np.array([self.words.get(text, -1) for text in distinct], np.int64)[word]
        at, start = np.arange(len(row)), np.zeros(len(row), np.int64)
        rows, terms = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for n, (keys, term) in enumerate(self.levels):
            inside = at + n < len(row)
            at, start = at[inside], start[inside]
            going_on = (row[at + n] == row[at]) & (word[at + n] >= 0)
            at, start = at[going_on], start[going_on]
            key = start * len(self.words) + word[at + n]
            start = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            known = keys[start] == key
            at, start = at[known], start[known]
            whole = term[start] >= 0
            rows.append(row[at[whole]])
            terms.append(term[start[whole]])
        return np.concatenate(rows), np.concatenate(terms)


@dataclass
class TextVectoriser:
    """A fitted vocabulary with document frequencies over ``n_docs`` documents."""

    terms: list[str]
    doc_freq: list[int]
    n_docs: int
    ngram_max: int = 2
    ngram_min: int = 1

    @property
    def idf(self) -> list[float]:
        return [math.log((1 + self.n_docs) / (1 + d)) + 1 for d in self.doc_freq]

    @cached_property
    def _finder(self) -> TermFinder:
        return TermFinder(self.terms)

    def _vectors(self, text: Column, idf: np.ndarray | None = None) -> Column:
        """Sparse vectors of term counts, or of unit-length TF-IDF weights if ``idf`` is given."""
        finder, width = self._finder, max(1, len(self.terms))

        @F.arrow_udf(VectorUDT())
        def vectors(texts: pa.Array) -> pa.Array:
            row, term = finder.find(texts)
            found, values = np.unique(row * width + term, return_counts=True)
            row, term = found // width, found % width
            values = values.astype(float)
            if idf is not None:
                values *= idf[term]
                values /= np.sqrt(np.bincount(row, values * values, len(texts)))[row]
            starts = pa.array(np.append(0, np.cumsum(np.bincount(row, minlength=len(texts)))), pa.int32())
            lists = [pa.ListArray.from_arrays(starts, pa.array(x)) for x in (term.astype(np.int32), values)]
            kind, size = (pa.array(np.full(len(texts), x, t)) for x, t in ((0, np.int8), (width, np.int32)))
            return pa.StructArray.from_arrays([kind, size, *lists], ["type", "size", "indices", "values"])

        return vectors(text)

    def counts(self, df: DataFrame, text_col: str = "text_cleaned", output: str = "counts") -> DataFrame:
        return df.withColumn(output, self._vectors(F.col(text_col)))

    def tfidf(self, df: DataFrame, text_col: str = "text_cleaned", output: str = "tfidf") -> DataFrame:
        return df.withColumn(output, self._vectors(F.col(text_col), np.array(self.idf)))

    def to_frame(self, spark) -> DataFrame:
        rows = [(i, t, int(d)) for i, (t, d) in enumerate(zip(self.terms, self.doc_freq))]
        return spark.createDataFrame(rows, "idx int, term string, doc_freq bigint").withColumn("n_docs", F.lit(self.n_docs).cast("bigint"))

    def save(self, spark, path: str) -> None:
        from reviewguard.sources.sinks import publish_table

        publish_table(self.to_frame(spark).withColumn("ngram_max", F.lit(self.ngram_max)).withColumn("ngram_min", F.lit(self.ngram_min)), path)

    @classmethod
    def load(cls, spark, path: str) -> "TextVectoriser":
        from reviewguard.sources.sinks import read_published

        rows = read_published(spark, path).orderBy("idx").collect()
        if not rows:
            raise ValueError(f"empty vocabulary at {path}")
        return cls([r.term for r in rows], [r.doc_freq for r in rows], rows[0].n_docs, rows[0].ngram_max, rows[0].ngram_min)


def sublinear_weights(vec: TextVectoriser, counts_col: str) -> Column:
    """Unit-length TF-IDF weights of sparse term counts, in which a count n weighs 1 + ln(n)."""
    idf = np.array(vec.idf)

    @F.arrow_udf("struct<indices: array<int>, values: array<double>>")
    def weigh(counts: pa.Array) -> pa.Array:
        indices, n = pc.struct_field(counts, "indices"), pc.struct_field(counts, "values")
        lengths = np.asarray(pc.list_value_length(indices))
        row, terms = np.repeat(np.arange(len(counts)), lengths), indices.flatten()
        w = (1 + np.log(np.asarray(n.flatten()))) * idf[np.asarray(terms)]
        norm = np.sqrt(np.bincount(row, w * w, len(counts)))
        starts = pa.array(np.append(0, np.cumsum(lengths)), pa.int32())
        lists = [pa.ListArray.from_arrays(starts, x) for x in (terms, pa.array(w / norm[row]))]
        return pa.StructArray.from_arrays(lists, ["indices", "values"])

    return weigh(F.col(counts_col))


def fit_vectoriser(
    docs: DataFrame, text_col: str = "text_cleaned", min_df: int = 2, max_terms: int = 10_000, ngram_max: int = 2, ngram_min: int = 1
) -> TextVectoriser:
    vocab = capped_vocabulary(text_frequencies(docs, text_col, ngram_min, ngram_max), min_df, max_terms).collect()
    n = docs.count()
    return TextVectoriser([r.term for r in vocab], [r.doc_freq for r in vocab], n, ngram_max, ngram_min)


def tfidf_long(docs: DataFrame, vec: TextVectoriser, key: str, text_col: str = "text_cleaned") -> DataFrame:
    """TF-IDF as (key, term, weight) rows, each document scaled to unit length.

    A document's sparse vector is built where its text is and unfolded there, so no row is shuffled.
    """

    def unpack(batches):
        for batch in batches:
            indices, values = (pc.struct_field(batch.column(1), name) for name in ("indices", "values"))
            row = pc.list_parent_indices(indices)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(row), indices.flatten(), values.flatten()], [key, "idx", "weight"])

    vectors = vec.tfidf(docs.select(key, text_col), text_col, "_x").select(key, "_x")
    fields = [T.StructField("idx", T.IntegerType()), T.StructField("weight", T.DoubleType())]
    vocab = docs.sparkSession.createDataFrame(list(enumerate(vec.terms)), "idx int, term string")
    long = vectors.mapInArrow(unpack, T.StructType([docs.schema[key], *fields]))
    return long.join(F.broadcast(vocab), "idx").select(key, "term", "weight")
