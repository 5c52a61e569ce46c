"""Near-duplicate documents by SimHash and Golay-code keys.

A 64-bit fingerprint is cut into three segments of at most 23 bits.  The binary Golay
code of length 23 has a codeword within three bits of every word, and two words that
differ in at most two bits always share a codeword within four bits of both; a word has
one or six such codewords.  Two fingerprints that differ in at most two bits agree in at
least one whole segment, and the next segment then differs in at most two bits.  So a key
made of one whole segment and a nearby codeword's index of the next one is shared by every
pair of near fingerprints.  Pairs that share a key are verified by their distance.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewguard.llm.frames import pieces, written
from reviewguard.llm.links import components

#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the binary Golay code.
GENERATOR = 0b110001110101
_SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width of each segment
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_MOST_DISTANCE = 2
_HASHED = 1 << 17


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the word shingles of a text, repeats included; 0 if it has no words.

    A-Z count as lower case; words end at ASCII white space.  A text of fewer words is one shingle.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = [0, *(spaces + 1).tolist()], [*spaces.tolist(), len(joined)]
    ends = ends[shingle_words - 1 :] or [len(joined)]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(ends), _HASHED):
        span = zip(starts[at : at + _HASHED], ends[at : at + _HASHED])
        hashes = np.array([digest(joined[a:b], 42) for a, b in span], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit polynomials modulo the generator: 11-bit syndromes."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= (words >> bit & 1) * (GENERATOR << bit - 11)
    return words


@cache
def _nearby() -> np.ndarray:
    """For each syndrome, the error patterns of at most four bits that have it; unused places are -1."""
    errors = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)], np.int64)
    table = np.full((2048, 6), -1, np.int64)
    used = np.zeros(2048, np.int64)
    for error, syndrome in zip(errors.tolist(), _remainder(errors).tolist()):
        table[syndrome, used[syndrome]] = error
        used[syndrome] += 1
    return table


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """Indices (upper 12 bits) of the codewords within four bits of each word: one or six, then -1."""
    errors = _nearby()[_remainder(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> 11)


def near_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Key values and the position of the fingerprint that has each."""
    prints = prints.astype(np.int64).view(np.uint64)
    parts = [(prints >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in _SEGMENTS]
    keys, owners = [], []
    for i, whole in enumerate(parts):
        indices = codeword_indices(parts[(i + 1) % 3])
        rows, places = np.nonzero(indices >= 0)
        keys.append(i << 34 | whole[rows] << 12 | indices[rows, places])
        owners.append(rows)
    return np.concatenate(keys), np.concatenate(owners)


def fingerprints(docs: DataFrame, shingle_words: int, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id`` and its 64-bit ``print`` as a signed long."""

    def hashed(batches):
        for batch in pieces(batches):
            found = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "print"])

    plain = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return plain.mapInArrow(hashed, "id long, print long")


def near_links(prints: DataFrame, max_distance: int = 2, crowd: int = 256) -> DataFrame:
    """Links between the owners of distinct fingerprints that differ in at most ``max_distance`` bits.

    ``prints`` has ``print`` and ``owner``, a number of its own for each fingerprint.  Keys that
    more than ``crowd`` fingerprints share are not paired up.  Their fingerprints meet at common
    neighbours instead: two that differ in at most two bits are both within one bit of some
    word, and a word has at most 65 fingerprints that near.  Either way every link counts.
    """
    if max_distance != _MOST_DISTANCE:
        raise ValueError(f"the keys find fingerprints that differ in at most {_MOST_DISTANCE} bits")

    def keyed(batches):
        for batch in pieces(batches, 1 << 14):
            keys, rows = near_keys(batch.column(0).to_numpy())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows))],
                ["key", "print", "owner"],
            )

    keys = written(prints.select("print", "owner").mapInArrow(keyed, "key long, print long, owner long"), "near_keys")
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = written(keys.join(shared, "key"), "near_keys")

    few = met.where(F.col("n") <= crowd)
    pairs = (
        few.alias("a")
        .join(few.alias("b"), "key")
        .where("a.owner < b.owner AND bit_count(a.print ^ b.print) <= 2")
        .select("a.owner", F.col("b.owner").alias("other"))
    )
    many = met.where(F.col("n") > crowd).select("print", "owner").distinct()
    flipped = F.expr("concat(array(print), transform(sequence(0, 63), b -> print ^ shiftleft(1L, b)))")
    around = many.select(F.explode(flipped).alias("word"), "owner").groupBy("word").agg(F.collect_set("owner").alias("near"))
    stars = around.where(F.size("near") > 1).select(F.array_min("near").alias("owner"), F.explode("near").alias("other"))
    return pairs.union(stars.where("owner != other"))


def near_duplicates(
    docs: DataFrame, *, shingle_words: int, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, its fingerprint in hex and the smallest id it is linked to.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and
    components are closed under links.  Null and empty texts have the fingerprint zero, which
    links like any other.  A document without an id takes part through its fingerprint but
    names no component unless all members lack an id; then component_id is null.  Other
    columns are not read.
    """
    hashed = written(fingerprints(docs, shingle_words, id_col=id_col, text_col=text_col), "fingerprints")
    prints = written(hashed.groupBy("print").agg(F.min("id").alias("least")), "fingerprints")
    # A fingerprint is its own number among links, so that ids may repeat or be missing.
    roots = written(components(near_links(prints.select("print", F.col("print").alias("owner")), max_distance)), "roots")
    joined = prints.join(roots, prints["print"] == roots["node"], "left").select(
        "print", "least", F.coalesce("root", "print").alias("root")
    )
    smallest = joined.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = joined.join(smallest, "root").select("print", "component_id")
    return hashed.join(classes, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
