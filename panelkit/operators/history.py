"""Every state of the panel with the period in which it held.

The panel changes as rows are delivered: a day appears, is revised, or loses the row
that it was published with to one with a smaller seq.  The history keeps one row per day
and period, so any earlier panel, and every report built from it, can be had again
without the feed.

Two panels are kept side by side: the published one (each day's first row, see
``cleaning``) and the revised one (each day's last complete row).

Scale: rows of one delivery time are combined before the shuffle, so a day's window
holds its distinct delivery times, however often they repeat it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators import cleaning

KEY = cleaning.KEY
PUBLISHED = cleaning.MEASURES
REVISED = ("revised_new_cases", "revised_population")


def panel_history(parsed: DataFrame) -> DataFrame:
    """One row per location, date and longest period in which no value changes.

    ``parsed`` is a typed feed with seq and ingested_at.  ``valid_from`` belongs to the period and
    ``valid_to`` does not; it is null while the period lasts.  The published values are
    null while the published panel lacks the day.  A day never delivered complete has no rows.
    """
    complete = F.col("new_cases").isNotNull() & F.col("population").isNotNull()
    deliveries = cleaning.keyed_rows(parsed).groupBy(*KEY, "ingested_at").agg(
        F.min(F.struct("seq", *PUBLISHED)).alias("first"),
        F.max(F.when(complete, F.struct("seq", "new_cases", "population"))).alias("last"))
    by_delivery = Window.partitionBy(*KEY).orderBy("ingested_at")
    so_far = by_delivery.rowsBetween(Window.unboundedPreceding, 0)
    known = deliveries.select(*KEY, "ingested_at", F.min("first").over(so_far).alias("first"),
                              F.max("last").over(so_far).alias("last"))
    published = F.col("first.new_cases").isNotNull() & F.col("first.population").isNotNull()
    states = known.where("last IS NOT NULL").select(*KEY, "ingested_at", F.struct(
        F.when(published, F.col("first.new_cases")).alias("new_cases"),
        F.when(published, F.col("first.population")).alias("population"),
        F.when(published, F.coalesce("first.people_vaccinated", F.lit(0.0))).alias("people_vaccinated"),
        F.col("last.new_cases").alias("revised_new_cases"),
        F.col("last.population").alias("revised_population")).alias("state"))
    begun = (states.withColumn("before", F.lag("state").over(by_delivery))
             .where(~F.col("state").eqNullSafe(F.col("before"))))
    return begun.select(*KEY, "state.*", F.col("ingested_at").alias("valid_from"),
                        F.lead("ingested_at").over(by_delivery).alias("valid_to"))


def _held(history: DataFrame, as_of) -> DataFrame:
    moment = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    return history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def panel_as_of(history: DataFrame, as_of) -> DataFrame:
    """The clean panel as it was at a past time, for any job that takes a clean panel."""
    return _held(history, as_of).where("new_cases IS NOT NULL").select(*KEY, *PUBLISHED)


def revised_panel_as_of(history: DataFrame, as_of) -> DataFrame:
    """The panel of each day's last complete row as it was at a past time."""
    return _held(history, as_of).select(*KEY, *(F.col(c).alias(c.removeprefix("revised_")) for c in REVISED))
