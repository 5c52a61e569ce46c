"""Ranked lexical search that scans the documents and needs no index of them.

The terms of all items form one Aho-Corasick automaton, each guarded by the spaces at its
ends.  A scan of a document counts the terms that occur in it; the terms lead to the items
that hold them.  Frequencies of the whole corpus then weigh the counts, and every task
keeps the best documents of each item.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewguard.llm.decontaminate import words_of
from reviewguard.llm.frames import pieces, written

_NO_ID = (1 << 63) - 1  # documents without an id come after all others
_LOTS = 64  # the tasks' best documents are first ranked in this many lots
_CELLS = 1 << 21  # scores and score parts held at once


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    *,
    best: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_terms: int = 500_000,
) -> DataFrame:
    """The ``best`` documents for each item: item_id, rank (from 1), doc_id and score.

    Terms are runs of ASCII letters, digits and other characters outside ASCII, with A-Z in
    lower case.  A rare term weighs more than a frequent one, repeats in a document add less and
    less, and long documents count less than short ones that hold the same.  Documents
    that share no term of weight with an item are not ranked for it; equal scores are in
    order of id, a missing id last.

    Null texts have no terms.  Items that share an id are one item, and so are those
    without one; rows of documents that share an id are ranked each by itself.  Other columns
    are not read.  The automaton holds the terms of items of about ``block_terms`` terms in all;
    more items are searched in blocks, with the same result.
    """

    def split(batches):
        for batch in pieces(batches):
            terms = [sorted(set(words_of(text))) for text in batch.column(1).to_pylist()]
            owner = np.repeat(np.arange(batch.num_rows), list(map(len, terms)))
            flat = pa.array([term.decode() for found in terms for term in found], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), flat], ["item", "term"])

    plain = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    kind = plain.schema["item"].dataType.simpleString()
    terms = written(plain.mapInArrow(split, f"item {kind}, term string").distinct(), "search_terms")
    blocks = -(-terms.count() // block_terms) or 1
    block = F.pmod(F.xxhash64("item"), F.lit(blocks))

    corpus = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = reduce(DataFrame.union, (_rank(corpus, terms.where(block == i), kind, best) for i in range(blocks)))
    for lot in (["lot"], []):
        order = Window.partitionBy("item", *lot).orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def _rank(corpus: DataFrame, terms: DataFrame, kind: str, best: int) -> DataFrame:
    """The best documents that each task finds for each item of one block."""
    spark = corpus.sparkSession
    pairs = terms.toArrow()
    items = pairs["item"].combine_chunks().dictionary_encode(null_encoding="encode")
    words = pairs["term"].combine_chunks().dictionary_encode()
    by_term = np.argsort(words.indices.to_numpy(), kind="stable")
    item_of = items.indices.to_numpy()[by_term]
    n_items = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
    first_item = np.cumsum(n_items) - n_items

    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for number, word in enumerate(words.dictionary.to_pylist()):
        automaton.add_word(f" {word.encode().decode('latin-1')} ", number)
    automaton.make_automaton()
    shared = spark.sparkContext.broadcast(automaton if len(n_items) else None)

    def scan(batches):
        for batch in pieces(batches):
            lengths, numbers, counts = [], [], []
            for text in batch.column(1).to_pylist():
                document = words_of(text)
                joined = b" ".join([b"", *document, b""]).decode("latin-1")
                found = Counter(map(itemgetter(1), shared.value.iter(joined))) if shared.value and document else {}
                lengths.append(len(document))
                numbers.append(np.array(list(found), np.int32).tobytes())
                counts.append(np.array(list(found.values()), np.int32).tobytes())
            columns = [batch.column(0), pa.array(lengths, pa.int64()), pa.array(numbers, pa.binary()), pa.array(counts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "terms", "counts"])

    scanned = written(corpus.mapInArrow(scan, "id long, n long, terms binary, counts binary"), "search_counts")
    documents, length = scanned.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = _weights(scanned, len(n_items), documents)
    tables = spark.sparkContext.broadcast((weight, first_item, n_items, item_of, items.dictionary))
    together = max(1, min(256, _CELLS // max(1, len(items.dictionary), len(item_of))))

    def score(batches):
        weight, first_item, n_items, item_of, names = tables.value
        kept = np.zeros((3, 0), np.int64)  # item, score and document id
        least = np.ones(len(names), np.int64)
        for batch in pieces(batches, together):
            numbers = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.int32)
            counts = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.int32).astype(np.int64)
            row = np.repeat(np.arange(batch.num_rows), [len(x) // 4 for x in batch.column(2).to_pylist()])
            damping = 10 + 90 * batch.column(1).to_numpy() * documents // max(1, length)
            part = weight[numbers] * (1_000_000_000 * counts // (1000 * counts + 8 * damping[row]))

            items_each = n_items[numbers]
            ends = np.cumsum(items_each)
            place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first_item[numbers] - ends + items_each, items_each)
            total = np.zeros((batch.num_rows, len(names)), np.int64)
            np.add.at(total, (np.repeat(row, items_each), item_of[place]), np.repeat(part, items_each))

            rows, found = np.nonzero(total >= least)
            ids = batch.column(0).fill_null(_NO_ID).to_numpy()
            kept = _best(np.hstack([kept, [found, total[rows, found], ids[rows]]]), best)
            full = kept[:, best - 1 :][:, kept[0, best - 1 :] == kept[0, : max(0, kept.shape[1] - best + 1)]]
            least[full[0]] = full[1]
        yield pa.RecordBatch.from_arrays(
            [
                names.take(pa.array(kept[0])),
                pa.array([TaskContext.get().partitionId() % _LOTS] * kept.shape[1], pa.int32()),
                pa.array(kept[2], mask=kept[2] == _NO_ID),
                pa.array(kept[1]),
            ],
            ["item", "lot", "id", "score"],
        )

    return scanned.mapInArrow(score, f"item {kind}, lot int, id long, score long")


def _best(found: np.ndarray, best: int) -> np.ndarray:
    """The ``best`` columns of each item, in order of item, falling score and document id."""
    found = found[:, np.lexsort((found[2], -found[1], found[0]))]
    place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
    return found[:, place < best]


def _weights(scanned: DataFrame, terms: int, documents: int) -> np.ndarray:
    """The weight of each term: the fewer documents hold it, the larger."""

    def count(batches):
        total = np.zeros(terms, np.int64)
        for batch in pieces(batches):
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), minlength=terms)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["term", "n"])

    holders = np.zeros(terms, np.int64)
    counts = scanned.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    for term, n in counts.collect():  # no more rows than the automaton has terms
        holders[term] = n
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
