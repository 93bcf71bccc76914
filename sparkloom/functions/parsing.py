"""Strict parsing of text fields that hold numbers, flags, dates and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: an optional sign and ASCII digits, nothing else (no blanks, decimals,
# or non-ASCII digits). ``\z`` rather than ``$`` so that a trailing newline does not match.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DIGITS_PATTERN = r"^[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c: str | Column) -> Column:
    """The field as an int when it is a plain signed integer that fits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def strict_long(c: str | Column) -> Column:
    """As :func:`strict_int`, as a 64-bit integer."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def int_or_default(c: str | Column, default: int = 0) -> Column:
    """Strict integer parse with a default for anything else."""
    return F.coalesce(strict_int(c), F.lit(default))


def flag_is_one(c: str | Column) -> Column:
    """True only when the field is the integer 1; ``0``, ``NA``, junk and NULL are false."""
    return F.coalesce(strict_int(c) == 1, F.lit(False))


def unpadded_date_label(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """``M/D/YYYY`` without zero padding, for example ``10/14/1987``."""
    return F.concat_ws("/", _col(month).cast("string"), _col(day).cast("string"),
                       _col(year).cast("string"))


def two_digit_month(month: str | Column) -> Column:
    """Month number as two-digit text, ``01`` to ``12``."""
    return F.lpad(_col(month).cast("string"), 2, "0")


def folded_code(c: str | Column) -> Column:
    """A join code compared without regard to case or surrounding blanks."""
    return F.lower(F.trim(_col(c)))


def to_double_or_zero(c: str | Column) -> Column:
    """A quoted text field read as a double: quotes removed, ``?`` and non-numbers give 0."""
    stripped = F.regexp_replace(_col(c), '"', "")
    value = F.when(stripped.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"),
                   F.trim(stripped).try_cast("double"))
    return F.coalesce(value, F.lit(0.0))


def safe_date(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """The calendar date of the parts, or NULL when they form no valid date."""
    return F.try_make_timestamp_ntz(_col(year), _col(month), _col(day),
                                    F.lit(0), F.lit(0), F.lit(0)).cast("date")


def normalize_and_join(cols: list[str | Column], sep: str = ",", case: str | None = None,
                       strip: str = "") -> Column:
    """Trim each field, optionally change its case and remove the characters in ``strip``,
    then join with ``sep``. NULL fields become empty text first, since ``concat_ws`` would
    otherwise skip them and shift the positions."""
    parts = []
    for c in cols:
        v = F.trim(F.coalesce(_col(c).cast("string"), F.lit("")))
        if case == "upper":
            v = F.upper(v)
        elif case == "lower":
            v = F.lower(v)
        if strip:
            v = F.translate(v, strip, "")
        parts.append(v)
    return F.concat_ws(sep, *parts)
