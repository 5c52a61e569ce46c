"""Free-form rating strings to a 0-100 and a 1-10 score, as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letter grades and their 0-100 scores.
GRADE_SCORES: dict[str, float] = {
    "A+": 100.0, "A": 95.0, "A-": 90.0,
    "B+": 87.0, "B": 83.0, "B-": 80.0,
    "C+": 77.0, "C": 73.0, "C-": 70.0,
    "D+": 67.0, "D": 63.0, "D-": 60.0,
    "F": 50.0,
}

_NUM = r"[0-9]+(?:\.[0-9]+)?"
# \z anchors at the very end; Java's $ would also match before a final newline.
PERCENT_PATTERN = rf"^({_NUM}) *%\z"
FRACTION_PATTERN = rf"^({_NUM}) */ *({_NUM})\z"
BARE_PATTERN = rf"^({_NUM})\z"


def _grade_map() -> Column:
    return F.create_map(*[x for k, v in GRADE_SCORES.items() for x in (F.lit(k), F.lit(v))])


def score_to_100(raw: Column) -> Column:
    """Parse a rating: ``n%``, ``a/b``, a bare number or a letter grade; else NULL.

    The first matching form wins.  A fraction over zero is NULL, a bare number
    is read on a 5, 10 or 100 point scale by its size, and nothing is capped,
    so ``6/5`` gives 120.
    """
    s = F.trim(raw)

    def num(pattern: str, group: int) -> Column:
        return F.regexp_extract(s, pattern, group).try_cast("double")

    bare = num(BARE_PATTERN, 1)
    return (
        F.when(raw.isNull(), F.lit(None).cast("double"))
        .when(s.rlike(PERCENT_PATTERN), num(PERCENT_PATTERN, 1))
        .when(
            s.rlike(FRACTION_PATTERN),
            F.try_divide(F.lit(100.0) * num(FRACTION_PATTERN, 1), num(FRACTION_PATTERN, 2)),
        )
        .when(
            s.rlike(BARE_PATTERN),
            F.when(bare <= 5, bare * 20.0)
            .when(bare <= 10, bare * 10.0)
            .when(bare <= 100, bare),
        )
        .otherwise(F.try_element_at(_grade_map(), F.upper(s)))
    )


def score_to_10(score_100: Column) -> Column:
    """score_100 / 10 rounded half up and clamped to 1..10; NULL stays NULL."""
    r = F.round(score_100 / 10.0, 0)
    return F.when(score_100.isNull(), F.lit(None)).otherwise(
        F.least(F.greatest(r, F.lit(1.0)), F.lit(10.0))
    ).cast("int")
