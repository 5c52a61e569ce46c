"""Language identification of documents that may mix languages.

A document's n-grams are taken as drawn from a mixture of languages.  Expectation
maximisation estimates the share of each language, and the set of languages is the one
whose likelihood, less a penalty for each further language, is largest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewguard.llm.frames import pieces

NO_LANGUAGE = "und"
_GRAM = 4
_BUCKETS = 1 << 15
#: ASCII letters and all bytes of other characters stay; the rest separates words.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


#: What can follow the space after a word: another space, a letter or the first byte of another character.
_NEXT = [b" ", *(bytes([b]) for b in range(256) if 97 <= b <= 122 or 0xC2 <= b <= 0xF4)]


def _spaced(text: str) -> bytes:
    """Lower-case words with one space around each."""
    return b" " + b" ".join(text.lower().encode().translate(_LETTERS).split()) + b" "


def grams(text: str) -> np.ndarray:
    """Hash buckets of the 4-byte runs of a text's lower-case words.

    A text of one ASCII letter is shorter and gets another space.
    """
    data = _spaced(text)
    return _buckets(data.ljust(_GRAM) if data.strip() else b"")


def _buckets(data: bytes) -> np.ndarray:
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    if len(codes) < _GRAM:
        return np.zeros(0, np.int64)
    mixed = codes[:-3] | codes[1:-2] << np.uint32(8) | codes[2:-1] << np.uint32(16) | codes[3:] << np.uint32(24)
    return (mixed * np.uint32(2654435761) >> np.uint32(17)).astype(np.int64)


@dataclass
class LanguageModel:
    """Languages and the log probability of each n-gram bucket in them."""

    languages: list[str]
    log_share: np.ndarray  # buckets x languages

    def __post_init__(self) -> None:
        self.peak = self.log_share.max(axis=1, initial=-np.inf)
        self.share = np.exp(self.log_share - self.peak[:, None])

    def predict(self, text: str, rounds: int = 8, penalty: float = 8.0) -> tuple[str, float, list[str]]:
        """Language with the largest share of a text, that share, and all its languages.

        ``penalty`` is in nats for each language beyond the first, times the logarithm of the
        number of n-grams.  A single ASCII letter has the language in which it is most often a word.
        """
        found = grams(text)
        if len(found) == 1 and self.languages and len(word := _spaced(text)) < _GRAM:
            begun = np.concatenate([_buckets(word + after) for after in _NEXT])
            likeliest = self.languages[np.exp(self.log_share[np.unique(begun)]).sum(axis=0).argmax()]
            return likeliest, 1.0, [likeliest]
        count = np.bincount(found, minlength=_BUCKETS)
        bucket = np.flatnonzero(count)
        if not len(bucket) or not self.languages:
            return NO_LANGUAGE, 0.0, []
        count = count[bucket].astype(np.float64)
        share, total, every = self.share[bucket], count.sum(), len(self.languages)
        spare = count @ self.peak[bucket]

        single = count @ self.log_share[bucket]
        best, chosen, mixture = single.max(), np.array([single.argmax()]), np.ones(1)
        weight = _mix(np.full(every, 1 / every), share, count, rounds)
        order = np.argsort(-weight)
        for number in range(2, every + 1):
            cost = penalty * (number - 1) * np.log(total + 1)
            if spare - cost <= best:
                break  # ``spare`` bounds the likelihood of every mixture, so no larger set is better
            some = order[:number]
            start = np.maximum(weight[some], 1e-6)
            part = _mix(start / start.sum(), share[:, some], count, rounds)
            fit = spare + count @ np.log(share[:, some] @ part + 1e-300) - cost
            if fit > best:
                best, chosen, mixture = fit, some, part
        top = mixture.argmax()
        mixed = sorted(self.languages[i] for i in chosen[mixture > 0.01])
        return self.languages[chosen[top]], min(1.0, float(mixture[top])), mixed


def _mix(weight: np.ndarray, share: np.ndarray, count: np.ndarray, rounds: int) -> np.ndarray:
    """Mixture weights of one text after some rounds of expectation maximisation."""
    total = count.sum()
    for _ in range(rounds):
        weight = weight * ((count / (share @ weight + 1e-300)) @ share) / total
    return weight


def fit_languages(labelled: DataFrame, *, lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Counts the n-grams of every labelled text; rows without a label or text are left out.

    Without any labelled text the model knows no language, and all texts are ``und`` to it.

    The driver receives one count per language and bucket, however many texts there are.
    """

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in pieces(batches):
            for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
                total = totals.setdefault(lang, np.zeros(_BUCKETS, np.int64))
                total += np.bincount(grams(text), minlength=_BUCKETS)
        for lang, total in totals.items():
            bucket = np.flatnonzero(total)
            names = pa.array([lang] * len(bucket), pa.string())
            yield pa.RecordBatch.from_arrays([names, pa.array(bucket), pa.array(total[bucket])], ["lang", "bucket", "n"])

    plain = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    counts = plain.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    rows = counts.toPandas()
    languages = sorted(rows["lang"].unique())
    table = np.full((_BUCKETS, len(languages)), 0.5)
    np.add.at(table, (rows["bucket"], np.searchsorted(languages, rows["lang"])), rows["n"])
    return LanguageModel(languages, np.log(table / table.sum(axis=0)))


def identify_languages(docs: DataFrame, model: LanguageModel, *, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred, score (its share, 0 to 1) and languages (all that are mixed in).

    Texts that are null or have no letter are ``und`` with score 0.  Columns that already have
    one of these three names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, languages array<string>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = [shared.value.predict(t if t and any(map(str.isalpha, t)) else "") for t in texts]
        return pd.DataFrame(rows, columns=["lang_pred", "score", "languages"])

    # Said to be nondeterministic, or a filter on the result would identify every text once more.
    found = predict.asNondeterministic()(F.col(text_col))
    names = ("lang_pred", "score", "languages")
    kept = [docs[c] for c in docs.columns if c not in names]
    return docs.select(*kept, found.alias("__found")).select(*[F.col(f"`{c}`") for c in docs.columns if c not in names], "__found.*")
