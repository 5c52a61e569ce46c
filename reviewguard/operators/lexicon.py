"""Fixed dictionaries (stop words, sentiment words, contractions, slang, lemmas).

The lexicon is a small, fixed table; it is read once to the driver (with a size
guard) and turned into literal arrays and maps inside expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LEXICON_ROWS = 100_000


@dataclass(frozen=True)
class Lexicon:
    entries: tuple[tuple[str, str, str, str | None], ...] = field(default_factory=tuple)

    @classmethod
    def from_table(cls, df: DataFrame) -> "Lexicon":
        rows = (
            df.select("lang", "kind", "term", "replacement")
            .where(F.col("term").isNotNull())
            .distinct()
            .limit(MAX_LEXICON_ROWS + 1)
            .collect()
        )
        if len(rows) > MAX_LEXICON_ROWS:
            raise ValueError(f"lexicon has more than {MAX_LEXICON_ROWS} rows")
        return cls(tuple((r.lang, r.kind, r.term, r.replacement) for r in rows))

    def terms(self, kind: str, lang: str = "en") -> frozenset[str]:
        return frozenset(t for lg, k, t, _ in self.entries if k == kind and lg == lang)

    def mapping(self, kind: str, lang: str = "en") -> dict[str, str]:
        return {
            t: r for lg, k, t, r in self.entries if k == kind and lg == lang and r is not None
        }

    @property
    def contractions(self) -> dict[str, str]:
        return self.mapping("contraction")

    @property
    def lemmas(self) -> dict[str, str]:
        return self.mapping("lemma")

    @property
    def slang(self) -> dict[str, str]:
        return self.mapping("slang")

    def stopwords(self, lang: str = "en") -> frozenset[str]:
        return self.terms("stopword", lang)
