"""Text expressions: Unicode trimming, header-name normalisation, null tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, Ogham space mark, the
# en quad to hair space range, line separator, paragraph separator, narrow
# no-break space, medium mathematical space and ideographic space.  Written
# with \x{...} escapes, which Java (Spark) and RE2 (DuckDB) both accept.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The same White_Space characters as a Python string, for names that are
# already on the driver (such as a DataFrame's column names).
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


# Leading or trailing white space, anchored to the whole value.
TRIM_PATTERN = rf"\A{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z"

# Field texts that CSV sources use for a missing value.
NULL_TOKENS = ("NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None", "#N/A")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_edge_space(col: Column) -> Column:
    """True when the first or last character is white space (or the text is empty).

    Two one-character lookups in a constant string are far cheaper than a
    regular expression, and most values need no trimming.
    """
    spaces = F.lit(WHITESPACE_CHARS)
    return spaces.contains(F.substring(col, 1, 1)) | spaces.contains(F.substring(col, -1, 1))


def strip_text(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space, keeping empty text."""
    col = _col(c).cast("string")
    return F.when(has_edge_space(col), F.regexp_replace(col, TRIM_PATTERN, "")).otherwise(col)


def trim_text(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space; empty becomes null.

    Spark's ``trim`` removes only the space character, so tabs, line breaks,
    no-break, em and ideographic spaces need the explicit class.  A null
    stays null.
    """
    return F.nullif(strip_text(c), F.lit(""))


def normalize_header_name(c: Column | str) -> Column:
    """Header-name normal form: trimmed, lower-cased, spaces to underscores.

    Lower-casing is Java's full Unicode mapping; only U+0020 becomes '_'.
    """
    return F.replace(F.lower(strip_text(c)), F.lit(" "), F.lit("_"))


def null_tokens_to_null(c: Column | str, tokens=NULL_TOKENS) -> Column:
    """Null for empty text and for the exact missing-value tokens."""
    col = _col(c)
    return F.when(~(col.isin(*tokens) | (col == "")), col)


def python_normalize_header_name(name: str) -> str:
    """The normal form of :func:`normalize_header_name` for a driver-side name."""
    return name.strip(WHITESPACE_CHARS).lower().replace(" ", "_")
