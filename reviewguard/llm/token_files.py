"""Token-id files: frequency-ranked ids in a byte-aligned variable-length code.

The more often a token occurs in the corpus, the smaller its rank, and the fewer
bytes its rank takes (one to four).  The lengths stand apart from the ranks, in
control bytes of four two-bit lengths each, so a reader finds every rank with one
table lookup per control byte and no branches.

A folder of token files holds ``ranks`` (Parquet: the token id of each rank) and
``shards/shard=N``, whose files are runs of blocks.  Shards and blocks are in
ascending order of document id.  A block is, in little-endian order:

=========  ======================================================
4 bytes    ``TIDB``
uint32     number of documents
uint64     ids of all documents before the block
uint64     number of control bytes
uint64     number of data bytes
int64[]    document ids (the least value: the document has no id)
uint32[]   ids of each document
bytes      control bytes; each document starts a new one
bytes      data bytes
1 byte     line feed
=========  ======================================================
"""

from __future__ import annotations

import os
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewguard.llm.bpe import TEXTS_TOGETHER, codec
from reviewguard.llm.frames import pieces, shared_job_dir, written

_HEAD = "<4sIQQQ"
_LENGTHS = np.array([[(byte >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for byte in range(256)], np.uint8)
_NO_ID = -(1 << 63)
_BYTE = np.arange(4)


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit values."""
    values = values.astype("<u4")
    lengths = 1 + (values >= 1 << 8) + (values >= 1 << 16) + (values >= 1 << 24)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[: len(values)] = lengths - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = values.view(np.uint8).reshape(-1, 4)[_BYTE < lengths[:, None]]
    return control.tobytes(), data.tobytes()


def unpack(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The values of documents with the given counts, one after another."""
    slots = -(-counts // 4) * 4
    first = np.cumsum(slots) - slots
    real = np.arange(slots.sum()) - np.repeat(first, slots) < np.repeat(counts, slots)
    lengths = _LENGTHS[control].reshape(-1)[real]
    values = np.zeros((len(lengths), 4), np.uint8)
    values[_BYTE < lengths[:, None]] = data
    return values.view("<u4").reshape(-1)


def write_token_files(
    docs: DataFrame,
    definition: str,
    end_id: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_tokens: int = 1 << 24,
    block_tokens: int = 1 << 20,
) -> str:
    """Encodes each text, adds ``end_id``, writes token files and returns their folder.

    A null text counts as empty, so it has the end id alone.  Documents without an id
    come first; documents that share an id follow each other.  Other columns are not
    read.  ``definition`` is a tokenizer in the JSON form of the ``tokenizers`` library.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)
    wide = len(codec(definition).token_bytes) > 1 << 16 or end_id >= 1 << 16
    kind = "<u4" if wide else "<u2"

    def encode(batches):
        bpe = codec(shared.value)
        for batch in pieces(batches, TEXTS_TOGETHER):
            texts = batch.column(1).fill_null("").to_pylist()
            ids = [np.append(x, end_id).astype(kind) for x in bpe.encode(texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) for x in ids], pa.int64()), pa.array([x.tobytes() for x in ids])],
                ["id", "n", "ids"],
            )
        bpe.forget()

    plain = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    tokens = written(plain.mapInArrow(encode, "id long, n long, ids binary"), "token_ids")

    ranked = _ranked_ids(tokens, kind)
    rank = np.zeros(max(ranked, default=0) + 1, np.uint32)
    rank[ranked] = np.arange(len(ranked))

    total = tokens.agg(F.sum("n")).first()[0] or 0
    shards = -(-total // shard_tokens)
    bounds = np.array(_bounds(tokens, shards), np.int64)

    def shard(ids: pa.Array) -> np.ndarray:
        return np.searchsorted(bounds, ids.fill_null(_NO_ID).to_numpy(zero_copy_only=False), side="right")

    def count(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(shard(batch.column(0))), batch.column(1)], ["shard", "n"])

    sizes = tokens.select("id", "n").mapInArrow(count, "shard long, n long").groupBy("shard").agg(F.sum("n"))
    in_shard = np.zeros(len(bounds) + 2, np.int64)
    for number, n in sizes.collect():  # one row per shard
        in_shard[number + 1] = n
    before = np.cumsum(in_shard)

    def code(batches):
        for batch in pieces(batches):
            packed = [pack(rank[np.frombuffer(x, kind)]) for x in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(shard(batch.column(0))),
                    batch.column(0),
                    batch.column(1),
                    pa.array([x[0] for x in packed], pa.binary()),
                    pa.array([x[1] for x in packed], pa.binary()),
                ],
                ["shard", "id", "n", "control", "data"],
            )

    def blocks(batches):
        current, start, held, size = None, 0, [], 0
        for batch in pieces(batches, 64):
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if held and (row[0] != current or size + row[2] > block_tokens):
                    yield _block_row(current, start, held)
                    start, held, size = start + size, [], 0
                if row[0] != current:
                    current, start = row[0], int(before[row[0]])
                held.append(row[1:])
                size += row[2]
        if held:
            yield _block_row(current, start, held)

    folder = shared_job_dir(spark, "token_files")
    coded = tokens.mapInArrow(code, "shard long, id long, n long, control binary, data binary")
    (
        coded.repartition(max(1, shards), "shard")
        .sortWithinPartitions("shard", "id", "n", "control", "data")
        .mapInArrow(blocks, "shard long, block binary")
        .select("shard", F.col("block").cast("string").alias("value"))
        .write.partitionBy("shard")
        .option("lineSep", "\n")
        .text(os.path.join(folder, "shards"))
    )
    rows = [(i, int(token)) for i, token in enumerate(ranked)]
    spark.createDataFrame(rows, "rank int, token int").coalesce(1).write.parquet(os.path.join(folder, "ranks"))
    return folder


def _ranked_ids(tokens: DataFrame, kind: str) -> np.ndarray:
    """Token ids by falling frequency; there are no more of them than the vocabulary has."""

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in pieces(batches):
            found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), kind), minlength=len(total))
            found[: len(total)] += total
            total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["token", "n"])

    counts = tokens.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    rows = counts.collect()
    return np.array([token for token, _ in sorted(rows, key=lambda x: (-x[1], x[0]))], np.int64)


def _bounds(tokens: DataFrame, shards: int) -> list[int]:
    """Document ids that divide the documents into shards of about equal numbers."""
    if shards < 2:
        return []
    shares = [i / shards for i in range(1, shards)]
    found = tokens.agg(F.percentile_approx("id", shares, max(10_000, 20 * shards))).first()[0]
    return sorted(set(found or []))


def _block_row(shard: int, start: int, held: list[tuple]) -> pa.RecordBatch:
    ids, counts, control, data = zip(*held)
    control, data = b"".join(control), b"".join(data)
    block = b"".join(
        [
            struct.pack(_HEAD, b"TIDB", len(ids), start, len(control), len(data)),
            np.array([_NO_ID if i is None else i for i in ids], "<i8").tobytes(),
            np.array(counts, "<u4").tobytes(),
            control,
            data,
        ]
    )
    return pa.RecordBatch.from_arrays([pa.array([shard]), pa.array([block], pa.binary())], ["shard", "block"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of token files: doc_id, start, n_tokens and ids (little-endian uint32)."""
    ranks = spark.read.parquet(os.path.join(folder, "ranks")).orderBy("rank").collect()  # a vocabulary at most
    token = np.array([row.token for row in ranks], "<u4")

    def decode(batches):
        codec.cache_clear()  # a worker that wrote files before has no more use for its words
        for batch in pieces(batches, 1):
            data, at = memoryview(batch.column(0)[0].as_buffer()), 0
            while at < len(data):
                _, docs, start, n_control, n_data = struct.unpack_from(_HEAD, data, at)
                at += struct.calcsize(_HEAD)
                ids = np.frombuffer(data, "<i8", docs, at)
                counts = np.frombuffer(data, "<u4", docs, at + 8 * docs).astype(np.int64)
                at += 12 * docs
                control = np.frombuffer(data, np.uint8, n_control, at)
                values = unpack(control, np.frombuffer(data, np.uint8, n_data, at + n_control), counts)
                at += n_control + n_data + 1
                ends = np.cumsum(counts)
                parts = np.split(token[values], ends[:-1])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids, mask=ids == _NO_ID),
                        pa.array(start + ends - counts),
                        pa.array(counts),
                        pa.array([part.tobytes() for part in parts], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(os.path.join(folder, "shards"))
    return files.select("content").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
