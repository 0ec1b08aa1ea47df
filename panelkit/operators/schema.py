"""Conforming a table's column names to the standard ones.

The standard columns are location, date, population, new_cases and
people_vaccinated.  Sources name them in many ways, so names are normalised
(trimmed, lower-cased, spaces to underscores), synonyms are renamed in a fixed
priority order while their target is absent, absent required columns are
appended as nulls, and one vaccination column is chosen.

For a DataFrame the names live in the schema, so conformance is a projection
planned on the driver and costs no job.  The same rules over header rows held
in a table are in :mod:`panelkit.sources.feed_files`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.text import python_normalize_header_name

# Synonyms in the order they are tried, each with its standard name.
ALIASES = (
    ("entity", "location"),
    ("location_name", "location"),
    ("country", "location"),
    ("country_name", "location"),
    ("fecha", "date"),
    ("pop", "population"),
    ("poblacion", "population"),
    ("newcases", "new_cases"),
    ("nuevos_casos", "new_cases"),
)

# Columns appended as all-null when absent, in this order.
APPENDED_COLUMNS = ("location", "date", "population", "new_cases")

# Columns that cleaning needs.
REQUIRED_COLUMNS = ("location", "date", "new_cases", "population")

# Stand-ins for people_vaccinated, tried in this order when it is absent.
VACCINATION_ALTERNATIVES = ("people_fully_vaccinated", "total_vaccinations", "vaccinations")


class MissingColumnsError(ValueError):
    """Raised when columns that a step needs are absent."""

    def __init__(self, missing):
        self.missing = list(missing)
        super().__init__(f"required columns are missing after renaming: {', '.join(self.missing)}")


class NameClashError(ValueError):
    """Raised when two column names become equal once normalised."""


def normalized_names(names) -> list[str]:
    """Normalised names; two names that become equal raise an error."""
    out = [python_normalize_header_name(n) for n in names]
    seen = {}
    for src, norm in zip(names, out):
        if norm in seen:
            raise NameClashError(
                f"columns {seen[norm]!r} and {src!r} both normalise to {norm!r}")
        seen[norm] = src
    return out


def renamed_names(names: list[str]) -> list[str]:
    """Apply the synonym rules to normalised names, keeping positions."""
    names = list(names)
    for src, dst in ALIASES:
        if src in names and dst not in names:
            names[names.index(src)] = dst
    return names


def missing_required(names, required=REQUIRED_COLUMNS) -> list[str]:
    """Required names absent from ``names``, in the order of ``required``."""
    return [c for c in required if c not in names]


def conform_columns(df: DataFrame, append_missing: bool = True) -> DataFrame:
    """Rename a table's columns to the standard names.

    Names are normalised and synonyms renamed; people_vaccinated is taken
    from the first present alternative, or appended as nulls.  With
    ``append_missing``, absent required columns are appended as null text
    first.  Values are not touched.
    """
    names = renamed_names(normalized_names(df.columns))
    extra = [c for c in APPENDED_COLUMNS if c not in names] if append_missing else []
    if "people_vaccinated" not in names:
        for alt in VACCINATION_ALTERNATIVES:
            if alt in names:
                names[names.index(alt)] = "people_vaccinated"
                break
        else:
            extra.append("people_vaccinated")
    out = df.toDF(*names)
    if extra:
        out = out.withColumns({c: F.lit(None).cast("string") for c in extra})
    return out


def require_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Pass the table through, or raise naming the absent required columns."""
    missing = missing_required(df.columns, required)
    if missing:
        raise MissingColumnsError(missing)
    return df
