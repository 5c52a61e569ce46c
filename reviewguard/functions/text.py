"""Text normalisation: chains of native regular-expression expressions, and
word-by-word cleaning of Arrow batches where every review passes through it.

Java regular expressions treat ``\\w`` and ``\\s`` as ASCII, so the classes are
spelled out wherever Unicode behaviour matters.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters, digits and underscore of any script: one "word" character.
WORD_CHAR = r"[\p{L}\p{N}_]"
# White space of any kind, including no-break and other Unicode spaces.
WHITESPACE = r"[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]"
NON_WHITESPACE = r"[^\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]"
HTML_TAG = r"<[^>]*>"
URL = rf"(?:https?://|www\.){NON_WHITESPACE}*"
# The 32 ASCII punctuation characters.
ASCII_PUNCTUATION = r"""[!"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~]"""
DIGIT_RUN = r"\p{Nd}+"
# Emoji and pictographic ranges deleted by strip_emoji.
EMOJI = r"[\x{2500}-\x{2BEF}\x{10000}-\x{10FFFF}\x{200D}\x{FE0F}\x{231A}\x{23CF}\x{23E9}\x{3030}]"


def collapse_whitespace(c: Column) -> Column:
    return F.trim(F.regexp_replace(c, WHITESPACE + "+", " "))


def replace_whole_words(c: Column, mapping: Mapping[str, str], ignore_case: bool = True) -> Column:
    """Replace each whole-word occurrence of a mapping key by its value.

    A whole word is bounded by non-word characters or the ends of the text.
    The mapping is a small fixed dictionary, so it becomes one expression per key.
    The character before a term is looked at only where the term itself was found.
    """
    flags = "(?iu)" if ignore_case else ""
    for term, replacement in sorted(mapping.items()):
        literal = re.escape(term)
        pattern = f"{flags}{literal}(?<!{WORD_CHAR}{literal})(?!{WORD_CHAR})"
        c = F.regexp_replace(c, pattern, replacement.replace("\\", "\\\\").replace("$", "\\$"))
    return c


def pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """What stands between the spaces of a batch of texts: each piece's row and number, and the distinct pieces."""
    split = pc.split_pattern(pc.fill_null(texts, ""), " ")
    coded = split.flatten().dictionary_encode()
    distinct = [piece.decode(errors="replace") for piece in coded.dictionary.cast(pa.binary()).to_pylist()]
    return np.asarray(pc.list_parent_indices(split)), np.asarray(coded.indices), distinct


@lru_cache(maxsize=8)
def _piece_cleaner(contractions: tuple[tuple[str, str], ...]) -> Callable[[str], str]:
    """Cleans text without tags; remembers the pieces it met last."""
    whole_words = [(re.compile(rf"(?<!\w){re.escape(term)}(?!\w)", re.IGNORECASE), full) for term, full in contractions]
    url, digits, punctuation = re.compile(r"(?:https?://|www\.)\S*"), re.compile(r"\d+"), str.maketrans("", "", string.punctuation)

    @lru_cache(maxsize=100_000)
    def clean(piece: str) -> str:
        piece = url.sub(" ", piece)
        for term, full in whole_words:
            piece = term.sub(lambda _: full, piece)
        return " ".join(digits.sub(" ", piece.lower().translate(punctuation)).split())

    return clean


def clean_text(c: Column, contractions: Mapping[str, str]) -> Column:
    """Model-ready text: tags and URLs to spaces, contractions expanded, lower
    case, ASCII punctuation deleted, digit runs to spaces, white space collapsed.
    NULL becomes ''.

    Once tags are gone, no rule looks across a space, so each distinct piece of a batch is cleaned once.
    """
    terms = tuple(sorted(contractions.items()))
    across = any(" " in term for term, _ in terms)

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        of_piece = _piece_cleaner(terms)
        texts = pc.replace_substring_regex(pc.fill_null(texts, ""), HTML_TAG, " ")
        if across:  # a contraction of several words needs the whole text
            return pa.array([of_piece(text) for text in texts.to_pylist()], pa.string())
        row, piece, distinct = pieces(texts)
        cleaned = list(map(of_piece, distinct))
        kept = np.array([text != "" for text in cleaned], bool)[piece]
        ends = np.cumsum(np.bincount(row[kept], minlength=len(texts)))
        words = pa.array(cleaned, pa.string()).take(pa.array(piece[kept]))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), words), " ")

    return clean(c)


def strip_emoji(c: Column) -> Column:
    """Delete emoji and pictographic symbols; letters of every script stay."""
    return F.regexp_replace(c, EMOJI, "")


def words(cleaned: Column) -> Column:
    """Pieces of cleaned text between single spaces; no pieces for ''."""
    return F.when(cleaned == "", F.array().cast("array<string>")).otherwise(F.split(cleaned, " "))


def mean_length(arr: Column) -> Column:
    """Mean number of characters of the strings of an array (NULL when empty)."""
    total = F.aggregate(arr, F.lit(0).cast("bigint"), lambda acc, w: acc + F.length(w))
    return F.try_divide(total.cast("double"), F.size(arr).cast("double"))


def string_array(values: Iterable[str]) -> Column:
    vals = sorted(set(values))
    if not vals:
        return F.array().cast("array<string>")
    return F.array(*[F.lit(v) for v in vals])


def string_map(mapping: Mapping[str, str]) -> Column:
    if not mapping:
        return F.create_map().cast("map<string,string>")
    return F.create_map(*[x for k in sorted(mapping) for x in (F.lit(k), F.lit(mapping[k]))])
