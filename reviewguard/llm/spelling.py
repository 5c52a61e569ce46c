"""Spelling variants: words one letter apart, grouped under the commonest spelling.

Words are marked at their end and turned into all their rotations.  Where two words differ
in one letter, the rotations that put this letter last agree in all that comes before it;
where one word lacks the letter, its whole rotation is that prefix.  In sorted order, words
that are near each other therefore stand side by side under a common prefix.
"""

from __future__ import annotations

from collections import Counter
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewguard.llm.frames import pieces, written

#: Latin-1 letters, A-Z in lower case; all other characters separate words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
_END = "\0"
_HELD_WORDS = 200_000


def word_counts(docs: DataFrame, *, text_col: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Words of at least ``min_length`` letters that occur at least ``min_count`` times: word and n.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with only A-Z in lower case.
    A null text has none, and other columns are not read.
    """

    def count(batches):
        total: Counter[bytes] = Counter()

        def rows():
            long = [(word.decode("latin-1"), n) for word, n in total.items() if len(word) >= min_length]
            total.clear()
            words, counts = zip(*long) if long else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts, pa.int64())], ["word", "n"])

        for batch in pieces(batches):
            for text in batch.column(0).to_pylist():
                # one byte a character; those outside Latin-1 become a question mark
                total.update((text or "").encode("latin-1", "replace").translate(_LETTERS).split())
            if len(total) > _HELD_WORDS:
                yield rows()
        yield rows()

    found = docs.select(F.col(text_col)).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def spelling_variants(words: DataFrame, *, ratio: int = 2) -> DataFrame:
    """One row per word of ``words`` (word, n): word, form, root, n, n_near and form_n.

    Words are near if one inserted, deleted or replaced character turns one into the other.
    ``form`` is the near word of largest n, the first in code-point order among equals, if it
    occurs at least ``ratio`` times as often as the word itself, else null; ``root`` is where
    the forms of forms end.  Words must be distinct, not null and free of NUL characters.
    """
    words = written(words.select("word", "n"), "words")
    sides = _rotated(words).repartition("prefix").sortWithinPartitions("prefix")
    found = sides.mapInArrow(_neighbours, "word string, near long, other string, other_n long")
    near = found.groupBy("word").agg(
        F.sum("near").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("first")
    )
    often = -F.col("first.rank") >= ratio * F.col("n")
    formed = written(
        words.join(near, "word", "left").select(
            "word",
            F.when(often, F.col("first.other")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(often, -F.col("first.rank")).alias("form_n"),
        ),
        "word_forms",
    )
    roots = _ends(formed.where("form is not null").select("word", F.col("form").alias("root")))
    root = F.coalesce("root", "word").alias("root")
    return formed.join(roots, "word", "left").select("word", "form", root, "n", "n_near", "form_n")


def _rotated(words: DataFrame) -> DataFrame:
    """All rotations of each marked word, cut before their last letter, and also whole.

    ``letter`` is the letter cut off, or empty.
    """

    def rotate(batches):
        for batch in pieces(batches, 1024):
            prefixes, letters, counts = [], [], []
            for word, n in zip(*(column.to_pylist() for column in batch.columns)):
                turned = [word[i:] + _END + word[:i] for i in range(len(word) + 1)]
                prefixes += turned
                prefixes += [rotation[:-1] for rotation in turned[1:]]
                letters += [""] * len(turned)
                letters += word
                counts += [n] * (2 * len(word) + 1)
            columns = [pa.array(prefixes, pa.string()), pa.array(letters, pa.string()), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["prefix", "letter", "n"])

    return words.mapInArrow(rotate, "prefix string, letter string, n long")


def _neighbours(batches):
    """For each word under a prefix: how many near words are there, and which is the commonest.

    A prefix holds at most one word for each letter of the alphabet, and one without.
    """
    held = None  # the last prefix of a batch may go on in the next one
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = (rows if held is None else pa.concat_tables([held, rows])).combine_chunks()
        last = pc.index(rows["prefix"], rows["prefix"][-1]).as_py() if rows.num_rows else 0
        held = rows.slice(last)
        yield _near_pairs(rows.slice(0, last))
    if held is not None:
        yield _near_pairs(held)


def _near_pairs(rows: pa.Table) -> pa.RecordBatch:
    same = np.zeros(rows.num_rows + 1, bool)
    if rows.num_rows > 1:
        prefix = rows["prefix"].combine_chunks()
        same[1:-1] = pc.equal(prefix[1:], prefix[:-1]).to_numpy(zero_copy_only=False)
    shared = rows.filter(pa.array(same[1:] | same[:-1]))
    found = []
    for prefix, group in groupby(zip(*(column.to_pylist() for column in shared.columns)), itemgetter(0)):
        after, _, before = prefix.partition(_END)
        members = sorted((-n, before + letter + after, letter) for _, letter, n in group)
        longer = [letter for _, _, letter in members if letter]
        # A repeated letter can be left out in several places, of which only the last counts.
        counted = sum(letter != after[:1] for letter in longer)
        for _, word, letter in members:
            shorter = len(longer) < len(members) and letter != after[:1]
            n, other, _ = members[members[0][1] == word]
            found.append((word, len(longer) - 1 + shorter if letter else counted, other, -n))
    columns = zip(*found) if found else ((), (), (), ())
    kinds = (pa.string(), pa.int64(), pa.string(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["word", "near", "other", "other_n"])


def _ends(links: DataFrame) -> DataFrame:
    """Where the chains of word and root end; each round doubles the distance covered."""
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = links.select("word", "root").join(ahead, "root", "left")
        links = written(
            step.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")),
            "word_roots",
        )
        if links.where("moved").isEmpty():
            return links.select("word", "root")
