"""Labelled-corpus preparation: stratified holdout split, conforming review
dumps with unknown column names, and cross-source deduplication."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewguard.functions.text import clean_text


def _quotas(counts: dict, share: float) -> dict:
    """Holdout rows per class: ceil(share * n) in total, each class within one
    row of its proportional share (largest remainders)."""
    n = sum(counts.values())
    total = math.ceil(share * n)
    ideal = {k: total * c / n for k, c in counts.items()} if n else {}
    q = {k: int(math.floor(v)) for k, v in ideal.items()}
    rest = total - sum(q.values())
    for k in sorted(ideal, key=lambda k: (-(ideal[k] - q[k]), str(k)))[:rest]:
        q[k] += 1
    return q


def stratified_holdout(df: DataFrame, label: str, share: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded, exact stratified split: each class's holdout rows are the ones
    with the smallest seeded hash.

    Rows are range-partitioned by (label, hash) and checkpointed; per-partition
    class counts (one small row per partition) give each partition's starting
    rank, and a second pass numbers rows locally.  No class is ever gathered
    into one task, nor are the copies of one row: a random number orders them.
    """
    from pyspark import TaskContext

    from reviewguard.sources.workspace import shared_dir

    spark = df.sparkSession
    shared_dir(spark)
    cols = df.columns
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])).withColumn("_copy", F.rand(seed))
    counts = {r[label]: r["n"] for r in keyed.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = _quotas(counts, share)
    ranged = keyed.repartitionByRange(label, "_h", "_copy").sortWithinPartitions(label, "_h").drop("_copy").checkpoint()

    def partition_counts(batches):
        import pandas as pd

        pid = TaskContext.get().partitionId()
        tally: dict = {}
        for pdf in batches:
            for k, c in pdf[label].value_counts().items():
                tally[k] = tally.get(k, 0) + int(c)
        yield pd.DataFrame({"pid": [pid] * len(tally), "label": list(tally.keys()), "n": list(tally.values())})

    label_type = dict(keyed.dtypes)[label]
    per = ranged.select(label).mapInPandas(partition_counts, f"pid int, label {label_type}, n bigint").collect()
    start: dict = {}
    running: dict = {}
    for r in sorted(per, key=lambda r: r.pid):
        start[(r.pid, r.label)] = running.get(r.label, 0)
        running[r.label] = running.get(r.label, 0) + r.n

    def assign(batches):
        import pandas as pd

        pid = TaskContext.get().partitionId()
        seen: dict = {}
        for pdf in batches:
            ranks = []
            for k in pdf[label]:
                i = seen.get(k, 0)
                ranks.append(start.get((pid, k), 0) + i)
                seen[k] = i + 1
            out = pdf.drop(columns=["_h"])
            out["split"] = ["holdout" if r < quotas.get(k, 0) else "train" for r, k in zip(ranks, pdf[label])]
            yield out

    schema = ", ".join(f"`{c}` {t}" for c, t in df.dtypes) + ", split string"
    return ranged.mapInPandas(assign, schema)


def _norm(name: str) -> str:
    return name.lower().replace("_", "").replace(" ", "")


def recognise_columns(columns: list[str]) -> dict[str, str | None]:
    """Find the top-critic, text and label columns of an unknown review dump."""
    usable = [c for c in columns if not ("score" in _norm(c) and "sentiment" in _norm(c))]
    top = next((c for c in usable if "topcritic" in _norm(c)), None)
    text = next((c for c in usable if any(k in _norm(c) for k in ("reviewtext", "text", "content"))), None)
    labels = [c for c in usable if any(k in _norm(c) for k in ("reviewstate", "state", "type")) and "score" not in _norm(c)]
    return {"top_critic": top, "text": text, "label": labels[-1] if labels else None}


POSITIVE_LABELS = ("fresh", "positive", "1", "pos")
NEGATIVE_LABELS = ("rotten", "negative", "0", "neg")


def conform_review_feed(dump: DataFrame, contractions: dict) -> DataFrame:
    """(text cleaned, label -1/1) for the top-critic rows of a review dump."""
    found = recognise_columns(dump.columns)
    if found["text"] is None or found["label"] is None:
        raise ValueError(f"cannot recognise text and label columns in {dump.columns}")
    rows = dump
    if found["top_critic"] is not None:
        rows = rows.where(F.col(found["top_critic"]).cast("string").isin("True", "true", "1"))
    raw_label = F.lower(F.trim(F.col(found["label"]).cast("string")))
    label = F.when(raw_label.isin(*POSITIVE_LABELS), 1).when(raw_label.isin(*NEGATIVE_LABELS), -1)
    out = rows.where(F.col(found["text"]).isNotNull()).select(
        clean_text(F.col(found["text"]).cast("string"), contractions).alias("text"), label.cast("int").alias("label")
    )
    return out.where((F.col("text") != "") & F.col("label").isNotNull())


def external_labelled(corpus: DataFrame, contractions: dict) -> DataFrame:
    s = F.lower(F.trim(F.col("sentiment")))
    out = corpus.where(F.col("review").isNotNull()).select(
        clean_text(F.col("review"), contractions).alias("text"),
        F.when(s == "positive", 1).when(s == "negative", -1).cast("int").alias("label"),
    )
    return out.where((F.col("text") != "") & F.col("label").isNotNull())


def dedupe_corpus(external: DataFrame, partner: DataFrame) -> DataFrame:
    """One row per cleaned text; the external source wins over the partner feed."""
    both = external.withColumn("_rank", F.lit(0)).withColumn("source", F.lit("external")).unionByName(
        partner.withColumn("_rank", F.lit(1)).withColumn("source", F.lit("partner"))
    )
    best = both.groupBy("text").agg(F.min(F.struct("_rank", "label", "source")).alias("b"))
    return best.select("text", F.col("b.label").alias("label"), F.col("b.source").alias("source"))
