"""Tokenizer and text tests.

A token is a maximal run of ASCII letters ``a``-``z`` in the lower-cased text.
Spark's ``lower`` applies the locale-independent Unicode rules, so ``İ`` becomes
``i`` plus a combining dot and the Kelvin sign becomes ``k``; every other
character, accented letters and digits included, separates words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TERM_PATTERN = "[a-z]+"


def tokens(text: Column | str) -> Column:
    """Array of the tokens of ``text`` in text order (empty for null or letter-less text)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(
        F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def has_token(text: Column | str) -> Column:
    """True when ``text`` yields at least one token."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.lower(text).rlike(TERM_PATTERN), F.lit(False))


def non_empty(c: Column | str) -> Column:
    """True for a non-null, non-empty string."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (F.length(c) > 0)


def score_order(score: Column | str) -> Column:
    """Scores compared after rounding to 12 places, so engines that differ in the last bits agree."""
    score = F.col(score) if isinstance(score, str) else score
    return F.round(score, 12)


def trim_space(text: Column | str) -> Column:
    """``text`` without white space, as Unicode defines it, at both ends."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(text, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")
