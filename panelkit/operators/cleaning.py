"""Cleaning a raw feed into a panel with one row per (location, date).

The raw feed holds text exactly as received, with a ``seq`` column giving the
receive order.  Cleaning parses the text, keeps the first received row of each
(location, date) and drops days whose kept row lacks cases or population.

Scale: the first-row choice is an aggregate (``min_by`` on seq), so each task
combines its repeats before the shuffle, and a location that re-sends its
history many times costs no more in the shuffle than its distinct days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.parse import parse_date, parse_number
from panelkit.functions.text import trim_text

KEY = ("location", "date")
MEASURES = ("new_cases", "population", "people_vaccinated")
CLEAN_SCHEMA = ("location string, date date, new_cases double, "
                "population double, people_vaccinated double")

# The reasons a raw row is quarantined, in the order they are tested.
REJECT_REASONS = ("no_location", "bad_date", "duplicate", "bad_new_cases", "bad_population")


def parse_feed(raw: DataFrame, measures=MEASURES) -> DataFrame:
    """Typed view of a conformed raw feed; no row is removed.

    location is trimmed of Unicode white space (null when empty), date is
    parsed from exact yyyy-MM-dd text, and each measure present becomes a
    double when its trimmed text is a plain decimal.  Other columns pass
    through unchanged.
    """
    cols = {"location": trim_text("location"), "date": parse_date("date")}
    for m in measures:
        if m in raw.columns:
            cols[m] = parse_number(m)
    return raw.withColumns(cols)


def keyed_rows(parsed: DataFrame) -> DataFrame:
    """Rows whose location and date are both present."""
    return parsed.where(F.col("location").isNotNull() & F.col("date").isNotNull())


def _valid(c1="new_cases", c2="population"):
    return F.col(c1).isNotNull() & F.col(c2).isNotNull()


def first_values(columns, order: str = "seq") -> list:
    """Aggregates that give the smallest ``order`` of a group, as first_seq, and the values of its row."""
    return [F.min(order).alias("first_seq"), *[F.min_by(c, order).alias(c) for c in columns]]


def first_rows(parsed: DataFrame, order: str = "seq") -> DataFrame:
    """One row per (location, date): the values of its first received row.

    Also counts the key's rows (n_rows) and its rows with both cases and
    population (valid_rows), and finds the first such row (first_valid_seq).
    """
    valid = _valid()
    return keyed_rows(parsed).groupBy(*KEY).agg(
        *first_values(MEASURES, order),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(valid, 1)).alias("valid_rows"),
        F.min(F.when(valid, F.col(order))).alias("first_valid_seq"),
    )


def panel_from_first_rows(first: DataFrame, keep=()) -> DataFrame:
    """Keep days whose first row has cases and population, and the columns in ``keep``; zero-fill vaccinations."""
    return first.where(_valid()).select(
        "location",
        "date",
        "new_cases",
        "population",
        F.coalesce("people_vaccinated", F.lit(0.0)).alias("people_vaccinated"),
        *keep,
    )


def clean_panel(parsed: DataFrame, order: str = "seq") -> DataFrame:
    """The clean panel: first received row per day, complete days only.

    Negative counts and zero populations are kept; the metrics decide what
    they mean.
    """
    return panel_from_first_rows(first_rows(parsed, order))


def clean_rejects(parsed: DataFrame, order: str = "seq") -> DataFrame:
    """Every raw row the clean panel does not keep, with the first reason.

    Reasons, in order: no_location, bad_date, duplicate (a smaller seq exists
    for its key), bad_new_cases, bad_population.  Rows are matched with the
    first row of each key by their unique seq, so no key's rows meet in one task.
    """
    firsts = keyed_rows(parsed).groupBy(*KEY).agg(F.min(order).alias("_first_seq")).select("_first_seq")
    joined = parsed.join(firsts, F.col(order) == F.col("_first_seq"), "left")
    reason = (
        F.when(F.col("location").isNull(), "no_location")
        .when(F.col("date").isNull(), "bad_date")
        .when(F.col("_first_seq").isNull(), "duplicate")
        .when(F.col("new_cases").isNull(), "bad_new_cases")
        .when(F.col("population").isNull(), "bad_population")
    )
    return (joined.withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select(F.col(order).alias("seq"), "location", "date", "reason"))


def first_delivery_per_day(parsed: DataFrame, order: str = "seq") -> DataFrame:
    """Per (location, date): first seq, row count, first row's cases, valid rows."""
    return first_rows(parsed, order).select(
        "location", "date", "first_seq", "n_rows",
        F.col("new_cases").alias("first_new_cases"), "valid_rows")


def days_lost_to_first_duplicate(parsed: DataFrame, order: str = "seq") -> DataFrame:
    """Days whose first row is incomplete although a later repeat is complete."""
    first = first_rows(parsed, order)
    return (first.where(~_valid() & (F.col("valid_rows") > 0))
            .select("location", "date", "first_seq", "first_valid_seq", "n_rows"))


def revision_conflicts(parsed: DataFrame, order: str = "seq") -> DataFrame:
    """Days whose repeats disagree on new_cases (two or more distinct values).

    One aggregate per (location, date); the distinct count is planned by
    Spark as an extra grouping level on the value, so every level combines
    map-side and the feed is scanned once.
    """
    per_key = keyed_rows(parsed).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("new_cases").alias("n_values"),
        F.min("new_cases").alias("min_new_cases"),
        F.max("new_cases").alias("max_new_cases"),
        F.min_by("new_cases", order).alias("first_new_cases"),
        F.max_by("new_cases", order).alias("last_new_cases"),
    )
    return per_key.where(F.col("n_values") >= 2).select(
        "location", "date", "n_rows", "n_values", "min_new_cases",
        "max_new_cases", "first_new_cases", "last_new_cases")


def delivery_stats(parsed: DataFrame, order: str = "seq") -> DataFrame:
    """Per location: raw rows, dated rows, distinct days, repeats, clean days
    and the first and last delivery time.

    One scan and two aggregate levels: per (location, date), with undated
    rows in one group per location, then per location.
    """
    located = parsed.where(F.col("location").isNotNull())
    per_day = located.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("ingested_at").alias("_first"),
        F.max("ingested_at").alias("_last"),
        F.min_by("new_cases", order).alias("_cases"),
        F.min_by("population", order).alias("_pop"),
    )
    dated = F.col("date").isNotNull()
    kept = dated & F.col("_cases").isNotNull() & F.col("_pop").isNotNull()
    out = per_day.groupBy("location").agg(
        F.sum("_rows").alias("raw_rows"),
        F.coalesce(F.sum(F.when(dated, F.col("_rows"))), F.lit(0)).alias("dated_rows"),
        F.count(F.when(dated, 1)).alias("distinct_days"),
        F.count(F.when(kept, 1)).alias("clean_rows"),
        F.min("_first").alias("first_ingested_at"),
        F.max("_last").alias("last_ingested_at"),
    )
    return out.select(
        "location", F.col("raw_rows").cast("bigint"), F.col("dated_rows").cast("bigint"),
        "distinct_days", (F.col("dated_rows") - F.col("distinct_days")).cast("bigint").alias("repeat_rows"),
        "clean_rows", "first_ingested_at", "last_ingested_at")
