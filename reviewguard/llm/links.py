"""Connected components of a link table, by local contraction and star contraction."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewguard.llm.frames import written


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` for every node but the roots; a root is a component's smallest node.

    ``links`` has two columns of longs.  Each task first joins up the links of its own split, so
    that long chains are short before anything is shuffled.  Then every node's larger neighbours,
    and after them its smaller ones, are pointed to the smallest node next to it.  Both repeat
    until only stars are left.  Links stay on the cluster; each step is written to the shared folder.
    """
    one, other = links.columns
    edges = written(
        links.where(F.col(one) != F.col(other)).select(F.greatest(one, other).alias("node"), F.least(one, other).alias("root")),
        "links",
    )
    while not _all_stars(edges := written(edges.mapInArrow(_contracted, "node long, root long"), "links")):
        edges = written(_towards_smaller(_towards_larger(edges)), "links")
    return edges.distinct()


def smallest_reachable(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of some links in ascending order, and the smallest node that each can reach."""
    nodes, places = np.unique(np.concatenate([one, other]), return_inverse=True)
    a, b = places[: len(one)], places[len(one) :]
    least = np.arange(len(nodes))
    while len(a):
        low, high = np.minimum(least[a], least[b]), np.maximum(least[a], least[b])
        np.minimum.at(least, high, low)
        while (least[least] != least).any():
            least = least[least]
        apart = least[a] != least[b]
        a, b = a[apart], b[apart]
    return nodes, nodes[least]


def _contracted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [(batch.column(0).to_numpy(), batch.column(1).to_numpy()) for batch in batches if batch.num_rows]
    if held:
        nodes, roots = smallest_reachable(*map(np.concatenate, zip(*held)))
        moved = nodes != roots
        yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(roots[moved])], ["node", "root"])


def _all_stars(edges: DataFrame) -> bool:
    """Whether each node has one root and no root is itself a node."""
    above = edges.select(F.col("node").alias("at"), "root").union(edges.select("root", F.lit(None).cast("long")))
    seen = above.groupBy("at").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count_if(F.col("root").isNull()).alias("below"))
    return seen.where("low != high OR (low IS NOT NULL AND below > 0)").isEmpty()


def _towards_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("root", "node")).toDF("at", "next")
    least = both.groupBy("at").agg(F.least("at", F.min("next")).alias("least"))
    return both.join(least, "at").where("next > at").select(F.col("next").alias("node"), F.col("least").alias("root")).distinct()


def _towards_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    moved = edges.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.union(least.toDF("node", "root")).distinct()
