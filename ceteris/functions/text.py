"""Text trimming, matching and normalization."""

import string
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    translate,
    trim,
)

from ceteris.expressions import Expression, as_column

# Unicode whitespace, including the non-breaking space.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
# A word is a run of letters, combining marks and decimal digits.
WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"

# Default English stop words and the suffixes removed by stemming.
STOP_WORDS = tuple(
    "a an and are as by for in is it of on or that the this to with".split()
)
SUFFIXES = ("ing", "ed", "es", "ly", "s")


def strip_space(text: Expression) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return regexp_replace(
        as_column(text),
        rf"\A{WHITESPACE_PATTERN}+|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z",
        "",
    )


def squish(text: Expression) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return trim(regexp_replace(as_column(text), f"{WHITESPACE_PATTERN}+", " "))


def unwrap(text: Expression) -> Column:
    """Drop the first and last character, such as quotation marks or brackets."""
    text = as_column(text)
    return substring(text, 2, length(text) - 2)


def ascii_lower(text: Expression) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(as_column(text), string.ascii_uppercase, string.ascii_lowercase)


def like(text: Expression, pattern: str) -> Column:
    """Match a SQL ``LIKE`` pattern, ignoring case for ASCII letters only."""
    return F.like(ascii_lower(text), ascii_lower(lit(pattern)))


@dataclass(frozen=True)
class Keyword:
    """A search term matched as a substring, regardless of word boundaries."""

    term: str
    ignore_case: bool = False

    def found_in(self, text: Expression) -> Column:
        if self.ignore_case:
            return as_column(text).rlike(
                f"(?i){_build_alternation_pattern([self.term])}"
            )
        return as_column(text).contains(self.term)


def words(text: Expression) -> Column:
    """Tokenize text into an array of lowercase words, preserving order."""
    return array_remove(split(_normalize_words(text), " "), "")


def clean_text(
    text: Expression,
    stop_words: Iterable[str] = STOP_WORDS,
    suffixes: Iterable[str] = SUFFIXES,
    min_stem: int = 3,
) -> Column:
    """Remove punctuation and stop words, and return space-separated lowercase stems.

    Stemming removes at most one suffix per word: the longest that leaves at least ``min_stem`` characters.
    """
    padded = concat(lit(" "), _normalize_words(text), lit(" "))
    stop_word_or_stem = f"(?: {_build_alternation_pattern(stop_words)}|( [^ ]{{{min_stem},}}?){_build_alternation_pattern(suffixes)})(?= )"
    return trim(regexp_replace(padded, stop_word_or_stem, "$1"))


def _normalize_words(text: Expression) -> Column:
    return lower(
        array_join(regexp_extract_all(as_column(text), lit(WORD_PATTERN), 0), " ")
    )


def _build_alternation_pattern(terms: Iterable[str]) -> str:
    """Build a regex that matches any of ``terms`` literally, or never matches if ``terms`` is empty."""
    escaped = [
        "".join("\\" + c if c in string.punctuation else c for c in term)
        for term in terms
    ]
    return f"(?:{'|'.join(escaped)})" if escaped else "(?!)"
