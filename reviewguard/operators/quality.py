"""Declared data tests and range checks, one result row per test."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Rule:
    relation: str
    column: str
    test: str  # not_null | unique | accepted_values | range
    values: tuple = ()
    low: float | None = None
    high: float | None = None
    low_inclusive: bool = True


# The project's declared data tests.
DECLARED_RULES: tuple[Rule, ...] = (
    Rule("stage_reviews", "review_id", "not_null"),
    Rule("stage_reviews", "review_id", "unique"),
    Rule("stage_reviews", "review_text", "not_null"),
    Rule("stage_reviews", "split", "not_null"),
    Rule("stage_reviews", "review_type_encoded", "accepted_values", values=(0, 1)),
    Rule("stage_reviews", "split", "accepted_values", values=("train", "holdout")),
    Rule("stage_reviews", "score_10", "range", low=1, high=10),
    Rule("stage_movies", "movie_id", "not_null"),
    Rule("stage_movies", "movie_id", "unique"),
    Rule("sentiment_corpus", "label", "not_null"),
    Rule("sentiment_corpus", "label", "accepted_values", values=(-1, 1)),
    Rule("build_marts", "review_id", "not_null"),
    Rule("build_marts", "review_id", "unique"),
    Rule("build_marts", "critic_std_score_10", "not_null"),
    Rule("critic_dimension", "critic_name", "not_null"),
    Rule("critic_dimension", "critic_name", "unique"),
    Rule("burst_activity", "reviewer_burst_ratio_7d", "range", low=0, high=1, low_inclusive=False),
)

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("relation", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("test", T.StringType()),
        T.StructField("failures", T.LongType()),
    ]
)


def _failures(df: DataFrame, rule: Rule) -> DataFrame:
    c = F.col(rule.column)
    if rule.test == "not_null":
        agg = df.agg(F.count_if(c.isNull()).alias("failures"))
    elif rule.test == "unique":
        agg = (
            df.where(c.isNotNull())
            .groupBy(c)
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.count_if(F.col("n") > 1).alias("failures"))
        )
    elif rule.test == "accepted_values":
        agg = (
            df.where(c.isNotNull() & ~c.isin(*rule.values))
            .agg(F.count_distinct(c).alias("failures"))
        )
    elif rule.test == "range":
        low_ok = c > rule.low if not rule.low_inclusive else c >= rule.low
        agg = df.agg(F.count_if(c.isNotNull() & ~(low_ok & (c <= rule.high))).alias("failures"))
    else:
        raise ValueError(f"unknown test {rule.test}")
    return agg.select(
        F.lit(rule.relation).alias("relation"),
        F.lit(rule.column).alias("column_name"),
        F.lit(rule.test).alias("test"),
        F.col("failures").cast("bigint"),
    )


def _row_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """All not_null, range and accepted_values rules of one relation in one aggregate pass."""
    aggs = []
    for i, rule in enumerate(rules):
        c = F.col(rule.column)
        if rule.test == "not_null":
            aggs.append(F.count_if(c.isNull()).alias(f"f{i}"))
        elif rule.test == "range":
            low_ok = c > rule.low if not rule.low_inclusive else c >= rule.low
            aggs.append(F.count_if(c.isNotNull() & ~(low_ok & (c <= rule.high))).alias(f"f{i}"))
        else:
            aggs.append(F.count_distinct(F.when(c.isNotNull() & ~c.isin(*rule.values), c)).alias(f"f{i}"))
    structs = [
        F.struct(F.lit(r.relation).alias("relation"), F.lit(r.column).alias("column_name"), F.lit(r.test).alias("test"),
                 F.col(f"f{i}").cast("bigint").alias("failures"))
        for i, r in enumerate(rules)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def check_constraints(
    spark: SparkSession, relations: Mapping[str, DataFrame], rules: Iterable[Rule] = DECLARED_RULES
) -> DataFrame:
    """One row per rule whose relation is given: failures and passed.

    Row-level rules of a relation share one aggregate pass; each uniqueness
    rule is a grouped count.
    """
    rules = [r for r in rules if r.relation in relations]
    parts = []
    for rel in dict.fromkeys(r.relation for r in rules):
        row_rules = [r for r in rules if r.relation == rel and r.test != "unique"]
        if row_rules:
            parts.append(_row_rules(relations[rel], row_rules))
        parts += [_failures(relations[rel], r) for r in rules if r.relation == rel and r.test == "unique"]
    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA).withColumn("passed", F.lit(True))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("passed", F.col("failures") == 0)


def range_violations(df: DataFrame, column: str, low: float, high: float, low_inclusive: bool = True) -> DataFrame:
    """Rows whose value lies outside the range; NULL passes."""
    c = F.col(column)
    low_ok = c >= low if low_inclusive else c > low
    return df.where(c.isNotNull() & ~(low_ok & (c <= high)))
