"""Tokenizers. Each returns an ``array<string>`` column computed on the JVM.

Modes:
  * log tokens: split at each single space, ``=``, comma, period or double quote; pieces
    between or before separators stay (also empty ones), trailing empty pieces are dropped,
    and an empty line is one empty token.
  * log terms: log tokens made only of ASCII letters.
  * space tokens: the same rule with a single space as the only separator.
  * whitespace tokens: maximal runs of characters other than space, tab, newline, carriage
    return and form feed.
  * word tokens: lower-cased maximal runs of ASCII letters, digits and underscore, at most
    20 characters.
  * letter tokens: lower-cased maximal runs of ASCII letters, at most 20 characters,
    without the stop words below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_SEPARATORS = '[ =,."]'
# Words left out of letter tokens.
LETTER_STOP_WORDS = ("a", "the")
MAX_WORD_LENGTH = 20


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_inner(c: str | Column, separator_class: str) -> Column:
    """Split at every single separator, dropping only trailing empty pieces.

    Matches the classic ``String.split`` rule: an empty input gives one empty piece, and an
    input made only of separators gives none.
    """
    c = _col(c)
    stripped = F.regexp_replace(c, separator_class + r"+\z", "")
    return (F.when(c == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, separator_class, -1)))


def log_tokens(line: str | Column) -> Column:
    return split_keep_inner(line, LOG_SEPARATORS)


def log_terms(line: str | Column) -> Column:
    """Runs of letters with a separator or the line's end on both sides, found in one pass."""
    return F.regexp_extract_all(_col(line), F.lit(r"(?<![^ =,.\"])([A-Za-z]+)(?![^ =,.\"])"), 1)


def space_tokens(text: str | Column) -> Column:
    return split_keep_inner(text, "[ ]")


def whitespace_tokens(text: str | Column) -> Column:
    return F.regexp_extract_all(_col(text), F.lit(r"([^ \t\n\r\f]+)"), 1)


def word_tokens(text: str | Column, max_length: int = MAX_WORD_LENGTH) -> Column:
    runs = F.regexp_extract_all(F.lower(_col(text)), F.lit(r"([a-z0-9_]+)"), 1)
    return F.filter(runs, lambda w: F.length(w) <= max_length)


def letter_tokens(text: str | Column, max_length: int = MAX_WORD_LENGTH,
                  stop_words: tuple[str, ...] = LETTER_STOP_WORDS) -> Column:
    runs = F.regexp_extract_all(F.lower(_col(text)), F.lit(r"([a-z]+)"), 1)
    return F.filter(runs, lambda w: (F.length(w) <= max_length)
                    & ~w.isin(*stop_words))
