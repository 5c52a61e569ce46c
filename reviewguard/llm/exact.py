"""Exact deduplication with radix trees that own each distinct text.

Texts are dealt to partitions by length and content hash and inserted, byte by byte,
into compressed radix trees.  The node at which a text ends holds its smallest
document id and its number of copies, so equality is decided by the bytes and not by
the hash.  The same trees first collapse the copies within each scan task: a text with
very many copies crosses the shuffle once per task.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewguard.llm.frames import pieces

_WHITE = b" \t\n\x0b\x0c\r"


def normalised(text: str | None) -> bytes:
    """UTF-8 text in which each run of ASCII white space is one space; null is empty."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return data[:1] and b" "
    return b" " * (data[0] in _WHITE) + b" ".join(words) + b" " * (data[-1] in _WHITE)


class _Node:
    __slots__ = ("label", "children", "owner", "copies")

    def __init__(self, label: bytes):
        self.label, self.children, self.owner, self.copies = label, {}, None, 0


class RadixTree:
    """Byte strings with the smallest id and the number of copies of each."""

    def __init__(self) -> None:
        self.root, self.held = _Node(b""), 0

    def insert(self, key: bytes, owner: int | None, copies: int) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                child = node.children[key[at]] = _Node(key[at:])
                self.held += len(key) - at + 300
            elif not key.startswith(child.label, at):
                child = self._split(node, child, _shared(child.label, key, at))
            node, at = child, at + len(child.label)
        if owner is not None:
            node.owner = owner if node.owner is None else min(owner, node.owner)
        node.copies += copies

    def _split(self, parent: _Node, child: _Node, length: int) -> _Node:
        upper = parent.children[child.label[0]] = _Node(child.label[:length])
        child.label = child.label[length:]
        upper.children[child.label[0]] = child
        self.held += 300
        return upper

    def drain(self) -> Iterator[tuple[bytes, int | None, int]]:
        """Every string with its owner and copies, subtree by subtree; each is freed once read."""
        stack = [(self.root, b"")]
        self.root, self.held = _Node(b""), 0
        while stack:
            node, prefix = stack.pop()
            key = prefix + node.label
            if node.copies:
                yield key, node.owner, node.copies
            stack.extend((child, key) for child in node.children.values())
            node.children = {}


def _shared(label: bytes, key: bytes, at: int) -> int:
    """Length of what ``label`` and ``key`` from ``at`` on have in common, by bisection."""
    low, high = 1, min(len(label), len(key) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if key.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


def text_owners(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", tree_bytes: int = 1 << 26) -> DataFrame:
    """For each distinct normalised text: text_sha256, keep_id (smallest id) and group_size.

    A tree is emptied once it holds ``tree_bytes``.  Before the shuffle that may happen at
    any time, as later copies only make another partial row.  After it, rows come in order of
    length and hash, and a tree is emptied when these change, so no text is cut in two.
    """
    names = ["length", "hash", "text", "owner", "copies"]
    schema = "length int, hash long, text binary, owner long, copies long"

    def rows(tree: RadixTree):
        held, size = [], 0
        for text, owner, copies in tree.drain():
            held.append((len(text), np.int64(np.uint64(xxhash.xxh64_intdigest(text))), text, owner, copies))
            size += len(text)
            if size > 1 << 22:
                yield pa.RecordBatch.from_arrays(_arrays(held), names)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays(_arrays(held), names)

    def collapse(batches):
        tree = RadixTree()
        for batch in pieces(batches):
            for owner, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tree.insert(normalised(text), owner, 1)
            if tree.held > tree_bytes:
                yield from rows(tree)
        yield from rows(tree)

    def own(batches):
        tree, last = RadixTree(), None
        for batch in pieces(batches):
            for length, number, text, owner, copies in zip(*(c.to_pylist() for c in batch.columns)):
                if tree.held > tree_bytes and (length, number) != last:
                    yield from digests(tree)
                tree.insert(text, owner, copies)
                last = length, number
        yield from digests(tree)

    def digests(tree: RadixTree):
        found = [(hashlib.sha256(text).hexdigest(), owner, copies) for text, owner, copies in tree.drain()]
        if found:
            digest, owner, copies = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(digest), pa.array(owner, pa.int64()), pa.array(copies, pa.int64())],
                ["text_sha256", "keep_id", "group_size"],
            )

    plain = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return (
        plain.mapInArrow(collapse, schema)
        .repartition("length", "hash")
        .sortWithinPartitions("length", "hash")
        .mapInArrow(own, "text_sha256 string, keep_id long, group_size long")
    )


def _arrays(rows: list[tuple]) -> list[pa.Array]:
    length, number, text, owner, copies = zip(*rows)
    return [
        pa.array(length, pa.int32()),
        pa.array(number, pa.int64()),
        pa.array(text, pa.binary()),
        pa.array(owner, pa.int64()),
        pa.array(copies, pa.int64()),
    ]


def text_digests(docs: DataFrame, *, text_col: str = "text", to: str = "text_sha256") -> DataFrame:
    """``docs`` with the SHA-256 of each normalised text, in lower-case hex."""

    @F.pandas_udf("string")
    def digest(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: hashlib.sha256(normalised(text)).hexdigest())

    # Said to be nondeterministic, or a join on the digest would compute it twice.
    return docs.withColumn(to, digest.asNondeterministic()(text_col))


def exact_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, keep_id, group_size, kept and text_sha256.

    Of equal texts, the row with the smallest id stays.  A null text counts as empty.  Rows
    without an id stay only if no row with an id has their text; rows that repeat the
    keeping id with the same text all stay.  Other columns are not read.
    """
    owners = text_owners(docs, id_col=id_col, text_col=text_col)
    plain = docs.select(F.col(id_col).cast("long").alias("own_id"), F.col(text_col).alias("text"))
    return (
        text_digests(plain)
        .drop("text")
        .join(owners, "text_sha256")
        .select(
            F.col("own_id").alias(id_col),
            "keep_id",
            "group_size",
            F.col("own_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )
