"""Lenient parsing of text into numbers and dates; bad values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit.functions.text import WHITESPACE_CLASS, has_edge_space, strip_text

# A plain decimal: optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# The same with white space around it.
PADDED_NUMBER_PATTERN = rf"\A{WHITESPACE_CLASS}*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?{WHITESPACE_CLASS}*\z"

# A day written exactly as yyyy-MM-dd.
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _checked_number(c: Column | str) -> Column:
    """The double of text that, trimmed, is a plain decimal; null otherwise.

    Spark's cast alone would accept 'NaN', 'Infinity' and suffixes such as
    '12d', so a value must also match the plain-decimal pattern.  Most values
    match it untrimmed, so only those with white space at an edge are trimmed.
    """
    plain, trimmed = _col(c).cast("string"), strip_text(c)
    return (F.when(plain.rlike(NUMBER_PATTERN), plain.try_cast("double"))
            .when(has_edge_space(plain) & trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double")))


def is_number(c: Column | str) -> Column:
    """True when the text, trimmed, is a plain decimal; false otherwise (and for null).

    One match is all it takes, so that tests of many columns stay small enough to be compiled.
    """
    return F.coalesce(_col(c).cast("string").rlike(PADDED_NUMBER_PATTERN), F.lit(False))


def parse_number(c: Column | str) -> Column:
    """Double from text that is a plain decimal after trimming, else null."""
    return _checked_number(c)


def parse_date(c: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Date from text written exactly as yyyy-MM-dd and naming a real day.

    Padded text, other layouts, appended times and impossible days such as
    31 April give null.  Spark's strict resolver rejects impossible days.
    """
    col = _col(c).cast("string")
    if fmt == "yyyy-MM-dd":
        # The pattern admits only exact yyyy-MM-dd text, for which the cast's
        # own fast parser is exact and returns null for impossible days.
        return F.when(col.rlike(DATE_PATTERN), col.try_cast("date"))
    return F.when(col.rlike(DATE_PATTERN), F.try_to_date(col, fmt))
