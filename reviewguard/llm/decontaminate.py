"""Benchmark passages in documents, found by one Aho-Corasick automaton.

Questions and answers are normalised to words, and each window of consecutive words is a
pattern.  One scan of a normalised document finds all of them; hit words are mapped back to
their place in the original text.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewguard.llm.frames import ROW, numbered, pieces, written

#: ASCII letters in lower case, digits and all bytes of other characters; the rest separates words.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words: runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(_WORDS).split()


def windows(text: str | None, length: int) -> set[bytes]:
    """Runs of ``length`` words, space-joined; a shorter text is one window, unless it has no words."""
    words = words_of(text)
    return {b" ".join(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} - {b""}


@lru_cache(maxsize=1)
def _automaton(patterns: tuple[tuple[bytes, tuple[int, ...]], ...]):
    found = ahocorasick.Automaton()
    for pattern, items in patterns:
        # UTF-8 bytes as characters, with the spaces that bound whole words
        found.add_word(f" {pattern.decode('latin-1')} ", (pattern.count(b" ") + 1, items))
    found.make_automaton()
    return found


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_windows: int = 200_000,
) -> DataFrame:
    """One row per document: its id, n_words, n_hit, items (strings) and hits.

    A word is hit if it lies in any occurrence of a window of a benchmark item; ``hits`` are the
    runs of hit words as ``first`` and ``last`` word and ``start`` and ``end`` character of the
    original text.  Null texts have no words.  Rows that share an item id are one item, and
    items without an id hit words but are not named.  The automaton holds ``block_windows``
    windows; a larger benchmark is searched in blocks, whose hits are merged row by row, so the
    result is the same for every block size.  Other columns are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    blocks = _blocks(benchmark, window, item_col, item_text_col, block_windows)
    block, second = next(blocks), next(blocks, None)
    if second is None:
        hits = _scan(plain, kind, block)
    else:
        rows = numbered(plain, "hits").select(F.struct(ROW, "id").alias("id"), "text")
        kind = rows.schema["id"].dataType.simpleString()
        hits = None
        for block in chain([block, second], blocks):
            part = written(_scan(rows, kind, block), "hits")
            hits = part if hits is None else hits.union(part)
        hits = hits.groupBy("id").agg(
            F.max("n_words").alias("n_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
            F.flatten(F.collect_list("hits")).alias("hits"),
        )
        hits = hits.mapInArrow(_joined, hits.schema).withColumn("id", F.col("id.id"))
    hit = F.array_distinct(F.flatten(F.transform("hits", lambda x: F.sequence(x["first"], x["last"]))))
    return hits.select(F.col("id").alias(id_col), "n_words", F.size(hit).cast("long").alias("n_hit"), "items", "hits")


def _blocks(benchmark: DataFrame, window: int, item_col: str, text_col: str, limit: int):
    """Windows with their items, no more than about ``limit`` at a time; at least one block."""
    block: dict[bytes, set] = {}
    rows = benchmark.select(F.col(item_col).cast("string"), F.col(text_col))
    first = True
    for item, text in rows.toLocalIterator():
        for found in windows(text, window):
            block.setdefault(found, set()).add(item)
        if len(block) >= limit:
            yield block
            block, first = {}, False
    if block or first:
        yield block


def _scan(plain: DataFrame, kind: str, block: dict[bytes, set]) -> DataFrame:
    names = sorted({item for items in block.values() for item in items if item is not None})
    number = {name: i for i, name in enumerate(names)}
    patterns = tuple((w, tuple(number[x] for x in items if x is not None)) for w, items in sorted(block.items()))
    shared = plain.sparkSession.sparkContext.broadcast((patterns, names))
    hit = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batches):
        patterns, names = shared.value
        automaton = _automaton(patterns) if patterns else None
        for batch in pieces(batches):
            counts, items, hits = [], [], []
            for text in batch.column(1).to_pylist():
                words = words_of(text)
                found = _search(automaton, words) if automaton and words else []
                counts.append(len(words))
                items.append([names[i] for i in sorted({i for _, _, numbers in found for i in numbers})])
                hits.append(_runs(text, found) if found else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(items, pa.list_(pa.string())), pa.array(hits, pa.list_(hit))],
                ["id", "n_words", "items", "hits"],
            )

    run = "struct<first: int, last: int, start: int, end: int>"
    return plain.mapInArrow(scan, f"id {kind}, n_words long, items array<string>, hits array<{run}>")


def _joined(batches):
    """Rows whose hits, the runs of several blocks, are joined where they overlap or touch."""
    for batch in pieces(batches):
        column = batch.schema.get_field_index("hits")
        merged = []
        for hits in batch.column(column).to_pylist():
            runs: list[dict] = []
            for hit in sorted(hits, key=lambda x: x["first"]):
                if not runs or hit["first"] > runs[-1]["last"] + 1:
                    runs.append(hit)
                elif hit["last"] > runs[-1]["last"]:
                    runs[-1] |= {"last": hit["last"], "end": hit["end"]}
            merged.append(runs)
        yield batch.set_column(column, "hits", pa.array(merged, batch.schema.field(column).type))


def _search(automaton, words: list[bytes]) -> list[tuple[int, int, tuple[int, ...]]]:
    """First word, last word and items of each window that occurs."""
    joined = b" " + b" ".join(words) + b" "
    ends = list(automaton.iter(joined.decode("latin-1")))
    if not ends:
        return []
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    last = np.searchsorted(spaces, [end for end, _ in ends]) - 1
    return [(int(i) - length + 1, int(i), items) for i, (_, (length, items)) in zip(last, ends)]


def _runs(text: str, found: list[tuple]) -> list[dict]:
    """Hit words as runs, with their characters in the original text."""
    data = text.encode()
    word = np.frombuffer(data.translate(_WORDS), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[False], word, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    character = np.concatenate([[0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)])
    runs: list[list[int]] = []
    for first, last, _ in sorted(found, key=lambda x: x[:2]):
        if runs and first <= runs[-1][1] + 1:
            runs[-1][1] = max(last, runs[-1][1])
        else:
            runs.append([first, last])
    return [
        {"first": a, "last": b, "start": int(character[starts[a]]), "end": int(character[ends[b]])} for a, b in runs
    ]


def without_hits(docs: DataFrame, hits: DataFrame, *, id_col: str = "doc_id") -> DataFrame:
    """The documents in which no benchmark window occurs.

    Documents that share an id go together, so ``id_col`` should be unique.
    """
    found = hits.where("n_hit > 0").select(F.col(id_col).alias("hit_id")).distinct()
    return docs.join(found, docs[id_col].eqNullSafe(found["hit_id"]), "left_anti")
