"""Secrets in documents: fixed patterns, and formats learnt from credentials.

The formats are probabilistic automata.  Labelled credentials make a prefix tree, whose
states are merged while their outgoing symbols and endings are statistically compatible.
Every candidate string is then scored by how much likelier the automata make it than
ordinary text does.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewguard.llm.frames import pieces, written

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "format")
_SHORTEST = 12
#: Whole runs of the characters that an assigned credential may have.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{%d,}" % _SHORTEST)
_UNDOTTED = re.compile(r"[^.]{%d,}" % _SHORTEST)
_CHARACTERS = sorted(c for c in map(chr, range(128)) if re.match(r"[A-Za-z0-9+/_.=-]", c))

#: A symbol is a class of characters; within a class, all characters are equally likely.
_CLASSES = {"d": "0123456789", "h": "abcdef", "l": "ghijklmnopqrstuvwxyz", "H": "ABCDEF", "L": "GHIJKLMNOPQRSTUVWXYZ"}
_SYMBOL = {c: name for name, chars in _CLASSES.items() for c in chars}
_END = ""


def _symbol(character: str) -> str:
    return _SYMBOL.get(character, character)


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of what the fixed patterns find, in order of start, then kind."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= _SHORTEST]
    found += [(m.start(), m.end(), "access") for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


class FormatAutomaton:
    """A probabilistic automaton over character classes."""

    def __init__(self, examples: list[str], alpha: float = 0.05):
        """Merges states whose frequencies differ by no more than Hoeffding's bound at ``alpha``."""
        self.next: list[dict[str, int]] = [{}]
        self.count: list[Counter] = [Counter()]
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        for example in examples:
            state = 0
            for symbol in map(_symbol, example):
                self.count[state][symbol] += 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.count.append(Counter())
                state = self.next[state][symbol]
            self.count[state][_END] += 1
        self._merge_states()
        self.total = [sum(count.values()) for count in self.count]

    def _merge_states(self) -> None:
        settled, frontier = [0], [(0, symbol) for symbol in sorted(self.next[0])]
        while frontier:
            source, symbol = frontier.pop(0)
            state = self.next[source][symbol]
            if state in settled:
                continue
            same = next((old for old in settled if self._compatible(old, state)), None)
            if same is None:
                settled.append(state)
                frontier += [(state, s) for s in sorted(self.next[state])]
            else:
                self.next[source][symbol] = same
                self._fold(state, same)
                frontier += [(same, s) for s in sorted(self.next[same]) if self.next[same][s] not in settled]

    def _compatible(self, one: int, other: int) -> bool:
        pairs = [(one, other)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.count[a].total(), self.count[b].total()
            if not n or not m:
                continue
            limit = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            for symbol in self.count[a].keys() | self.count[b].keys():
                if abs(self.count[a][symbol] / n - self.count[b][symbol] / m) > limit:
                    return False
            pairs += [(self.next[a][s], self.next[b][s]) for s in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, state: int, into: int) -> None:
        """Adds a tree state's counts and successors to another state."""
        pairs = [(state, into)]
        while pairs:
            a, b = pairs.pop()
            self.count[b].update(self.count[a])
            for symbol, after in self.next[a].items():
                if symbol in self.next[b]:
                    pairs.append((after, self.next[b][symbol]))
                else:
                    self.next[b][symbol] = after

    def likelihood(self, text: str) -> float:
        """Natural logarithm of the probability of a whole string."""
        state, total = 0, 0.0
        for character in text:
            symbol = _symbol(character)
            seen = self.count[state][symbol]
            if not seen or symbol not in self.next[state]:
                return -math.inf
            total += math.log(seen / self.total[state] / len(_CLASSES.get(symbol, " ")))
            state = self.next[state][symbol]
        ended = self.count[state][_END]
        return total + math.log(ended / self.total[state]) if ended else -math.inf


class FormatModel:
    """Automata of credential formats against the characters of ordinary text."""

    def __init__(self, examples: dict[str, list[str]], ordinary: dict[str, int], accepted: float = 0.95):
        """A string is a credential if it scores as high as the share ``accepted`` of the examples.

        ``ordinary`` says how often each character stands in ordinary text.
        """
        self.automata = [FormatAutomaton(found) for _, found in sorted(examples.items()) if found]
        count = {c: ordinary.get(c, 0) + 1 for c in _CHARACTERS}
        self.letters = {c: math.log(n / sum(count.values())) for c, n in count.items()}
        scores = sorted(self.score(text) for found in examples.values() for text in found)
        self.threshold = scores[int((1 - accepted) * len(scores))] if scores else math.inf

    def score(self, text: str) -> float:
        """Log likelihood ratio per character."""
        likeliest = max((a.likelihood(text) for a in self.automata), default=-math.inf)
        if likeliest == -math.inf:
            return likeliest
        plain = sum(map(self.letters.__getitem__, text))
        return (likeliest - plain) / max(1, len(text))

    def spans(self, text: str, taken: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
        """Candidates that score as credentials, but for those that lie within a span already taken.

        A candidate is a run of credential characters.  If it is no credential as a whole, it is tried
        without the dots around it, which may end a sentence, and then part by part between dots.
        """

        def credential(start: int, end: int) -> bool:
            within = any(first <= start and end <= last for first, last, _ in taken)
            return not within and end - start >= _SHORTEST and self.score(text[start:end]) >= max(0.0, self.threshold)

        found = []
        for m in CANDIDATE.finditer(text):
            start, end = m.span()
            inner = start + len(m[0]) - len(m[0].lstrip(".")), end - len(m[0]) + len(m[0].rstrip("."))
            if credential(start, end):
                found.append((start, end, "format"))
            elif "." in m[0]:
                if inner != (start, end) and credential(*inner):
                    found.append((*inner, "format"))
                else:
                    parts = (part.span() for part in _UNDOTTED.finditer(text, start, end))
                    found += [(*part, "format") for part in parts if credential(*part)]
        return found


def fit_formats(docs: DataFrame, *, text_col: str = "text", examples: int = 2000) -> FormatModel:
    """Learns formats from credentials that an assignment or a fixed prefix labels as such.

    The automata are fitted on at most ``examples`` distinct credentials per kind, those with
    the smallest hashes.  What ordinary text looks like is counted over all characters of all
    texts, but for those of the credentials.
    """

    def characters(text: str) -> np.ndarray:
        return np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)

    def read(batches):
        letters = np.zeros(256, np.int64)
        for batch in pieces(batches):
            found: set[tuple[str, str]] = set()
            for text in batch.column(0).fill_null("").to_pylist():
                secrets = [("assign", m[2]) for m in ASSIGNED.finditer(text) if len(m[2]) >= _SHORTEST]
                secrets += [("access", m[0]) for m in ACCESS_KEY.finditer(text)]
                letters += characters(text) - characters("".join(value for _, value in secrets))
                found.update(secrets)
            yield rows(*zip(*found), [1] * len(found)) if found else rows([], [], [])
        yield rows([""] * len(_CHARACTERS), _CHARACTERS, [max(0, letters[ord(c)]) for c in _CHARACTERS])

    def rows(kinds, values, counts):
        columns = [pa.array(kinds, pa.string()), pa.array(values, pa.string()), pa.array(counts, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["kind", "value", "n"])

    read_once = docs.select(F.col(text_col)).mapInArrow(read, "kind string, value string, n long")
    found = written(read_once.groupBy("kind", "value").agg(F.sum("n").alias("n")), "credentials")

    def some(kind: str) -> list[str]:
        ordered = found.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value")
        return [row.value for row in ordered.limit(examples).collect()]

    ordinary = {row.value: row.n for row in found.where("kind = ''").collect()}  # a row per character
    return FormatModel({"assign": some("assign"), "access": some("access")}, ordinary)


def find_secrets(docs: DataFrame, model: FormatModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``found``, spans of kind, start and end in characters.

    Spans of fixed patterns come whole, overlaps included; the formats add candidates of kind
    ``format`` that are not within one of them.  A null text has none.  Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def find(texts: pd.Series) -> pd.Series:
        def of(text: str | None) -> list[dict]:
            base = base_spans(text or "")
            spans = sorted(base + shared.value.spans(text or "", base), key=lambda x: (x[0], KINDS.index(x[2])))
            return [{"kind": kind, "start": start, "end": end} for start, end, kind in spans]

        return texts.map(of)

    return docs.select(F.col(id_col), find(text_col).alias("found"))
