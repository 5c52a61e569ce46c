"""Whole-column text jobs on native string and array expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewguard.functions import text as tx
from reviewguard.operators.lexicon import Lexicon

# Domain words dropped from content tokens besides the stop words.
DOMAIN_STOPWORDS = ("film", "films", "movie", "movies", "scene", "scenes")

LETTERS_ONLY_TOKEN = r"^\p{L}{2,}\z"
SENTENCE_END = r"[.!?]"
# A score written out in the text: '3/5', '8 out of 10', '85%'.
SCORE_MENTION = (
    rf"[0-9]+{tx.WHITESPACE}*(?:/|out of){tx.WHITESPACE}*[0-9]+"
    rf"|(?<![\p{{L}}\p{{N}}_])[0-9]{{1,3}}{tx.WHITESPACE}*%"
)


def clean_review_text(staged: DataFrame, lexicon: Lexicon, text_col: str = "review_text") -> DataFrame:
    return staged.select("review_id", tx.clean_text(F.col(text_col), lexicon.contractions).alias("text_cleaned"))


def text_stats_columns(cleaned: Column) -> list[Column]:
    words = tx.words(cleaned)
    n = F.size(words)
    return [
        n.cast("int").alias("word_count"),
        F.coalesce(tx.mean_length(words), F.lit(0.0)).alias("avg_word_length"),
        F.coalesce(F.try_divide(F.size(F.array_distinct(words)).cast("double"), n.cast("double")), F.lit(0.0)).alias(
            "lexical_diversity"
        ),
    ]


def text_stats(cleaned: DataFrame) -> DataFrame:
    """Word count, mean word length and distinct/total words of cleaned text."""
    return cleaned.select("review_id", *text_stats_columns(F.col("text_cleaned")))


def states_score(raw_text: Column) -> Column:
    return F.coalesce(raw_text.rlike(SCORE_MENTION), F.lit(False))


def score_mentions(scored: DataFrame) -> DataFrame:
    """Share of reviews whose raw text states a score, per fold and overall.

    One aggregate pass; the three result rows always exist.
    """
    stating = states_score(F.col("review_text"))
    aggs = []
    for name, cond in (("train", F.col("split") == "train"), ("holdout", F.col("split") == "holdout"), ("all", F.lit(True))):
        aggs += [F.count_if(cond).alias(f"{name}_n"), F.count_if(cond & stating).alias(f"{name}_s")]
    wide = scored.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("split"), F.col(f"{name}_n").alias("reviews"), F.col(f"{name}_s").alias("stating"))
            for name in ("train", "holdout", "all")
        ]
    )
    return (
        wide.select(F.inline(rows))
        .withColumn("reviews", F.col("reviews").cast("bigint"))
        .withColumn("stating", F.col("stating").cast("bigint"))
        .withColumn("share", F.try_divide(F.col("stating").cast("double"), F.col("reviews").cast("double")))
    )


def strip_emoji(staged: DataFrame) -> DataFrame:
    return staged.select("review_id", tx.strip_emoji(F.col("review_text")).alias("text"))


def content_token_array(cleaned: Column, lexicon: Lexicon, min_len: int = 2) -> Column:
    """Alphabetic tokens of cleaned text without stop words, lemmatised."""
    drop = tx.string_array(set(lexicon.stopwords("en")) | set(DOMAIN_STOPWORDS))
    lemmas = tx.string_map(lexicon.lemmas)
    pattern = LETTERS_ONLY_TOKEN if min_len == 2 else rf"^\p{{L}}{{{min_len},}}\z"
    kept = F.filter(F.split(cleaned, " "), lambda t: t.rlike(pattern) & ~F.array_contains(drop, t))
    if not lexicon.lemmas:
        return kept
    return F.transform(kept, lambda t: F.coalesce(F.try_element_at(lemmas, t), t))


def content_tokens(cleaned: DataFrame, lexicon: Lexicon) -> DataFrame:
    toks = content_token_array(F.col("text_cleaned"), lexicon)
    return (
        cleaned.select("review_id", toks.alias("tokens"))
        .withColumn("token_count", F.size("tokens").cast("int"))
        .withColumn("tokens_text", F.array_join("tokens", " "))
    )


def style_features(staged_cleaned: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Length, words, sentences, characters per word, unique tokens, diversity.

    Sentences are counted on the raw text (terminators + 1)."""
    c = F.col("text_cleaned")
    words = tx.words(c)
    toks = content_token_array(c, lexicon)
    n_words = F.size(words)
    n_toks = F.size(toks)
    uniq = F.size(F.array_distinct(toks))
    return staged_cleaned.select(
        "review_id",
        F.length(c).cast("int").alias("text_length"),
        n_words.cast("int").alias("word_count"),
        (F.regexp_count(F.col("review_text"), F.lit(SENTENCE_END)) + 1).cast("int").alias("sentence_count"),
        (F.length(c).cast("double") / F.when(n_words == 0, 1).otherwise(n_words).cast("double")).alias("avg_word_length"),
        uniq.cast("int").alias("unique_word_count"),
        (uniq.cast("double") / F.when(n_toks == 0, 1).otherwise(n_toks).cast("double")).alias("lexical_diversity"),
    )


def _lang_terms(lexicon: Lexicon, kind: str) -> Column:
    return F.when(F.col("lang") == "en", tx.string_array(lexicon.terms(kind, "en"))).otherwise(
        F.when(F.col("lang") == "pl", tx.string_array(lexicon.terms(kind, "pl"))).otherwise(F.array().cast("array<string>"))
    )


def lexicon_features(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Per text (lang, review_id, text): word shares of the language's positive
    and negative words, their difference, and basic statistics.  Words are the
    lower-cased text split on white space, punctuation kept."""
    lowered = tx.collapse_whitespace(F.lower(F.col("text")))
    words = tx.words(lowered)
    n = F.size(words).cast("double")
    pos = F.size(F.filter(words, lambda w: F.array_contains(_lang_terms(lexicon, "positive"), w))).cast("double")
    neg = F.size(F.filter(words, lambda w: F.array_contains(_lang_terms(lexicon, "negative"), w))).cast("double")
    zero = F.lit(0.0)
    out = texts.select(
        "lang",
        "review_id",
        F.size(words).cast("int").alias("word_count"),
        F.coalesce(F.try_divide(F.size(F.array_distinct(words)).cast("double"), n), zero).alias("lexical_diversity"),
        F.coalesce(tx.mean_length(words), zero).alias("avg_word_length"),
        F.coalesce(F.regexp_count(F.col("text"), F.lit(SENTENCE_END)), F.lit(0)).cast("int").alias("sentence_count"),
        F.coalesce(F.try_divide(pos, n), zero).alias("positive_ratio"),
        F.coalesce(F.try_divide(neg, n), zero).alias("negative_ratio"),
    )
    return out.withColumn("sentiment_diff", F.col("positive_ratio") - F.col("negative_ratio"))


def text_risk_flags(features: DataFrame) -> DataFrame:
    flags = (
        ("low_diversity", F.col("lexical_diversity") < 0.3),
        ("extreme_positive", F.col("positive_ratio") > 0.15),
        ("very_short", F.col("word_count") < 50),
    )
    out = features.select("lang", "review_id", *[cond.alias(name) for name, cond in flags])
    return out.withColumn(
        "risks",
        F.array_compact(F.array(*[F.when(F.col(name), F.lit(name)) for name, _ in flags])),
    )


def _top_per_class(counts: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("review_type_encoded").orderBy(F.col("occurrences").desc(), F.col("term").asc())
    return counts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def class_token_occurrences(labelled_tokens: DataFrame) -> DataFrame:
    """(review_type_encoded, term, occurrences) over rows with tokens."""
    return (
        labelled_tokens.where(F.col("review_type_encoded").isNotNull())
        .select("review_type_encoded", F.explode_outer("tokens").alias("term"))
        .where(F.col("term").isNotNull())
        .groupBy("review_type_encoded", "term")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def class_term_frequencies(labelled_tokens: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent content terms of each label."""
    return _top_per_class(class_token_occurrences(labelled_tokens), k).select(
        F.col("review_type_encoded").cast("int"), "term", F.col("occurrences").cast("bigint")
    )


def class_exclusive_terms(labelled_tokens: DataFrame, k: int = 100) -> DataFrame:
    """Terms seen under one label only, the k most frequent per label."""
    occ = class_token_occurrences(labelled_tokens)
    per_term = occ.groupBy("term").agg(
        F.count(F.lit(1)).alias("_classes"),
        F.first("review_type_encoded").alias("review_type_encoded"),
        F.sum("occurrences").alias("occurrences"),
    )
    exclusive = per_term.where(F.col("_classes") == 1).drop("_classes")
    return _top_per_class(exclusive, k).select(
        F.col("review_type_encoded").cast("int"), "term", F.col("occurrences").cast("bigint")
    )


def text_audit(staged_cleaned: DataFrame) -> DataFrame:
    """Markup, links, length distribution and rows emptied by cleaning."""
    t = F.col("review_text")
    length = F.length(t)
    return staged_cleaned.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(t.rlike(r"(?s)<.*>")).cast("bigint").alias("rows_with_html"),
        F.count_if(t.rlike(rf"(?:https?://|www\.){tx.NON_WHITESPACE}")).cast("bigint").alias("rows_with_url"),
        F.avg(length).alias("length_mean"),
        F.percentile(length, F.lit(0.5)).alias("length_median"),
        F.min(length).cast("int").alias("length_min"),
        F.max(length).cast("int").alias("length_max"),
        F.count_if(F.col("text_cleaned") == "").cast("bigint").alias("rows_emptied"),
    )


def clean_variant(c: Column, profile: str, lexicon: Lexicon) -> Column:
    """Alternative cleaning profiles.

    keep_digits: lower case, each run of non-word characters -> space.
    letters_only: tags removed, contractions expanded, anything but ASCII
    letters -> space, then content tokens longer than two letters.
    social: tags, URLs and emoji removed, slang expanded, lower case, ASCII
    punctuation deleted; digits kept.
    light: tags and URLs removed, white space collapsed, lower case.
    """
    t = F.coalesce(c, F.lit(""))
    if profile == "keep_digits":
        return F.trim(F.regexp_replace(F.lower(t), r"[^\p{L}\p{N}_]+", " "))
    if profile == "letters_only":
        t = F.regexp_replace(t, tx.HTML_TAG, " ")
        t = tx.replace_whole_words(t, lexicon.contractions)
        t = tx.collapse_whitespace(F.lower(F.regexp_replace(t, r"[^A-Za-z]+", " ")))
        return F.array_join(content_token_array(t, lexicon, min_len=3), " ")
    if profile == "social":
        t = F.regexp_replace(t, tx.HTML_TAG, " ")
        t = F.regexp_replace(t, tx.URL, " ")
        t = tx.strip_emoji(t)
        t = tx.replace_whole_words(t, lexicon.slang)
        t = F.regexp_replace(F.lower(t), tx.ASCII_PUNCTUATION, "")
        return tx.collapse_whitespace(t)
    if profile == "light":
        t = F.regexp_replace(t, tx.HTML_TAG, " ")
        t = F.regexp_replace(t, tx.URL, " ")
        return F.lower(tx.collapse_whitespace(t))
    raise ValueError(f"unknown cleaning profile {profile!r}")


CLEANING_PROFILES = ("keep_digits", "letters_only", "social", "light")


def clean_text_variants(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Every profile of each text (lang, review_id, text) as its own column."""
    return texts.select(
        "lang", "review_id", *[clean_variant(F.col("text"), p, lexicon).alias(p) for p in CLEANING_PROFILES]
    )
