"""Repeated lines, dropped everywhere but in the newest document that holds them.

Line hashes are kept as levelled sorted runs.  Documents come in batches, newest first.
Each batch merge-anti-joins the runs that exist, so only lines that no newer document holds
are left, and adds those as a run of its own.  When a level has ``FANOUT`` runs they are
compacted into one run of the next level, so a batch reads few runs however many came before.
Only DataFrame operations are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewguard.llm.frames import written

FANOUT = 4
_KEY = ["low", "high"]  # two 64-bit hashes of a line's key
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends and with A-Z in lower case."""
    return F.translate(F.trim(line, F.lit(" \t\n\x0b\x0c\r")), _UPPER, _UPPER.lower())


class LineRuns:
    """Sorted runs of line hashes, each with the document that owns the line."""

    def __init__(self) -> None:
        self.levels: list[list[DataFrame]] = []

    def add(self, batch: DataFrame) -> None:
        """Adds the owners of a batch's lines that no earlier batch holds: low, high and owner."""
        fresh = batch.groupBy(*_KEY).agg(F.max("owner").alias("owner"))
        for run in (run for level in self.levels for run in level):
            fresh = fresh.join(run, _KEY, "left_anti")
        self._put(0, fresh)

    def _put(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(written(run.sortWithinPartitions(*_KEY), "line_runs"))
        if len(self.levels[level]) == FANOUT:
            full, self.levels[level] = self.levels[level], []
            self._put(level + 1, reduce(DataFrame.union, full).repartition(*_KEY))

    def owners(self) -> DataFrame:
        """All lines added so far, each once."""
        return reduce(DataFrame.union, (run for level in self.levels for run in level))


def drop_repeated_lines(
    docs: DataFrame,
    *,
    min_length: int = 40,
    min_documents: int = 5,
    batches: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: its id, n_lines, n_dropped and the text that is left.

    Lines whose key has at least ``min_length`` characters and stands in at least
    ``min_documents`` documents are dropped but for those in the document with the largest id.
    A null text is one empty line.  Documents without an id count like others and own a line
    only if no document with an id holds it; rows that share an id and a text count as one
    document.  Other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    plain = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("copy", F.xxhash64("text"))
    lines = (
        plain.select("id", "copy", F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
        .where(F.char_length("line") >= min_length)
        .withColumn("key", line_key(F.col("line")))
        .where(F.char_length("key") >= min_length)
        # a leading constant makes the second hash independent of the first
        .select("id", "copy", "place", F.xxhash64("key").alias("low"), F.xxhash64(F.lit(1), "key").alias("high"))
    )
    often = (
        lines.groupBy(*_KEY, "id", "copy").agg(F.lit(1).alias("one"))
        .groupBy(*_KEY).agg(F.count("*").alias("documents"))
        .where(F.col("documents") >= min_documents)
    )
    repeated = written(lines.join(often.select(*_KEY), _KEY), "repeated_lines")

    runs = LineRuns()
    shares = [i / batches for i in range(1, batches)]
    found = repeated.agg(F.percentile_approx("id", shares)).first()[0] if shares else None
    edges = sorted(set(found or []), reverse=True)
    newer = F.lit(False)
    for edge in edges:
        part = F.col("id") >= edge
        runs.add(repeated.where(part & ~newer).select(*_KEY, F.col("id").alias("owner")))
        newer = part
    rest = F.col("id").isNull() | ~newer
    runs.add(repeated.where(rest).select(*_KEY, F.col("id").alias("owner")))

    dropped = (
        repeated.join(runs.owners(), _KEY)
        .where(~F.col("id").eqNullSafe(F.col("owner")))
        .groupBy(F.col("id").alias("in_id"), F.col("copy").alias("in_copy"))
        .agg(F.collect_set("place").alias("places"))
    )
    same = F.col("id").eqNullSafe(F.col("in_id")) & (F.col("copy") == F.col("in_copy"))
    split = F.split("text", "\n", -1)
    left = F.array_join(F.filter(split, lambda _, place: ~F.array_contains("places", place)), "\n")
    return plain.join(dropped, same, "left").select(
        F.col("id").alias(id_col),
        F.size(split).cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("places").isNull(), F.col("text")).otherwise(left).alias("text"),
    )
