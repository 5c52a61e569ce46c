"""Exact quantiles and moments of many series at once, without a task that holds a whole series.

Equal values are counted first.  The counts are range-partitioned in order, so the number of
values before each partition follows from one total per partition, and only the partitions that
hold a wanted rank are ordered and searched.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewguard.sources.workspace import shared_dir


@dataclass(frozen=True)
class Moments:
    """Sample statistics of a series; ``std`` needs two values."""

    count: int
    mean: float
    std: float | None
    min: float
    max: float


class OrderedCounts:
    """The distinct values of each series in order, with how often each occurs.

    ``values`` has the columns ``series`` and ``value`` (double).  NULL values do not count,
    and a series without other values is in none of the results.
    """

    def __init__(self, values: DataFrame):
        self.spark = values.sparkSession
        shared_dir(self.spark)
        counts = values.where(F.col("value").isNotNull()).groupBy("series", "value").agg(F.count(F.lit(1)).alias("n"))
        # The partition numbers must stay as they are for all later passes.
        stored = counts.repartitionByRange("series", "value").checkpoint()
        self.counts = stored.withColumn("part", F.spark_partition_id())
        # A partition holds neighbouring series: at most one row per partition and one per series.
        self._parts = defaultdict(list)
        totals = self.counts.groupBy("series", "part").agg(
            F.sum("n").alias("n"), F.sum(F.col("n") * F.col("value")).alias("sum"),
            F.min("value").alias("min"), F.max("value").alias("max"),
        )
        for row in sorted(totals.collect(), key=lambda r: r.part):
            self._parts[row.series].append(row)

    def moments(self) -> dict[str, Moments]:
        if not self._parts:
            return {}
        size = {s: sum(p.n for p in parts) for s, parts in self._parts.items()}
        mean = {s: math.fsum(p["sum"] for p in parts) / size[s] for s, parts in self._parts.items()}
        means = self.spark.createDataFrame(list(mean.items()), "series string, mean double")
        off = F.col("value") - F.col("mean")
        squares = self.counts.join(F.broadcast(means), "series").groupBy("series").agg(F.sum(F.col("n") * off * off).alias("squares"))
        spread = {r.series: r.squares for r in squares.collect()}
        return {
            s: Moments(size[s], mean[s], math.sqrt(spread[s] / (size[s] - 1)) if size[s] > 1 else None, parts[0].min, parts[-1].max)
            for s, parts in self._parts.items()
        }

    def quantiles(self, shares: Sequence[float]) -> dict[str, list[float]]:
        """The value at each share of a series, interpolated between its two neighbours."""
        places = {s: [(sum(p.n for p in parts) - 1) * q for q in shares] for s, parts in self._parts.items()}
        at = self._values_at({s: {r for x in xs for r in (math.floor(x), math.ceil(x))} for s, xs in places.items()})

        def between(series: str, place: float) -> float:
            low, high = at[series, math.floor(place)], at[series, math.ceil(place)]
            part = place - math.floor(place)
            return low if low == high else (1 - part) * low + part * high

        return {s: [between(s, x) for x in xs] for s, xs in places.items()}

    def _values_at(self, ranks: dict[str, set[int]]) -> dict[tuple[str, int], float]:
        """The values with the given ranks, from 0, in their series."""
        wanted = []
        for series, parts in self._parts.items():
            before = 0
            for p in parts:
                inside = [r for r in ranks[series] if before <= r < before + p.n]
                if inside:
                    wanted.append((series, p.part, before, inside))
                before += p.n
        if not wanted:
            return {}
        places = self.spark.createDataFrame(wanted, "series string, part int, before bigint, ranks array<bigint>")
        upto = F.col("before") + F.sum("n").over(Window.partitionBy("series", "part").orderBy("value"))
        found = (
            self.counts.join(F.broadcast(places), ["series", "part"])
            .withColumn("upto", upto)
            .withColumn("ranks", F.filter("ranks", lambda r: (r < F.col("upto")) & (r >= F.col("upto") - F.col("n"))))
            .select("series", "value", F.explode("ranks").alias("rank"))
        )
        return {(r.series, r["rank"]): r.value for r in found.collect()}
