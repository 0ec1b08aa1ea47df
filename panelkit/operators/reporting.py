"""Reports over the clean panel and its metrics: analysis-set restriction,
side-by-side comparisons, latest values and location listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.numeric import round_half_even
from panelkit.functions.text import trim_text
from panelkit.session import case_sensitive_names, shared_dir

SUMMARY_COLUMNS = ("location", "last_data_date", "incidence_date", "incidence_7d",
                   "growth_date", "growth_factor_7d", "cases_7d", "cases_7d_prev")


def filter_to_members(df: DataFrame, members: DataFrame, key: str = "location") -> DataFrame:
    """Rows whose key equals a member text character for character.

    A semi join: a member listed twice keeps its rows once.  The member list
    is a filtered configuration table; the planner broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    return df.join(members.select(F.col("location").alias(key)), key, "left_semi")


def pivot_by_location(metric: DataFrame, value_col: str, digits: int = 3) -> DataFrame:
    """One row per date, one column per location holding the rounded value.

    Null values are removed first, so dates and locations with no value at
    all get no row or column.  Each (location, date) has one metric row, so
    the cell aggregate only picks that row's value.  The column set depends
    on the data: Spark finds the distinct locations in a small job first, and
    the width is capped by ``spark.sql.pivotMaxValues``; compare a chosen set
    of locations, and use the long tables for everything.  A table without
    the value column gives an empty table with only ``date``.  Write a result
    whose locations differ only by case with ``publish``, or with
    ``spark.sql.caseSensitive`` on.
    """
    if value_col not in metric.columns:
        return metric.select("date").limit(0)
    values = metric.where(F.col(value_col).isNotNull()).select(
        "date", "location", round_half_even(value_col, digits).alias("value"))
    # The pivot needs the distinct locations before it can plan; the long
    # values are materialised once so that this job and the pivot itself do
    # not both recompute the metric.  They are the rows of a chosen set.
    shared_dir(metric.sparkSession)
    values = values.checkpoint(eager=True)
    # Locations become column names: from here on columns are found by place only.
    with case_sensitive_names(metric.sparkSession):
        wide = values.groupBy("date").pivot("location").agg(F.first("value"))
        places = [f"column_{k}" for k in range(len(wide.columns))]
        return wide.toDF(*places).orderBy(places[0]).toDF(*wide.columns)


def last_dates(clean: DataFrame) -> DataFrame:
    """The greatest clean date of each location."""
    return clean.groupBy("location").agg(F.max("date").alias("last_data_date"))


def latest_rows(df: DataFrame, cols) -> DataFrame:
    """Each location's row with the greatest date, even if its values are null.

    A per-location aggregate (``max_by`` on the date keeps the value of the
    latest row, null or not), so it combines map-side and needs no sort.
    Dates are unique per location in the metric tables.
    """
    return df.groupBy("location").agg(
        F.max("date").alias("date"), *[F.max_by(c, "date").alias(c) for c in cols])


def latest_summary_from_metrics(metrics_df: DataFrame, digits: int = 3) -> DataFrame:
    """The latest summary from one table holding both metrics for every
    clean row (see ``metrics.panel_metrics``): a single per-location
    aggregate over data already partitioned by location."""
    last = latest_rows(metrics_df, ["incidence_7d", "growth_factor_7d", "cases_7d", "cases_7d_prev"])
    return last.select(
        "location",
        F.col("date").alias("last_data_date"),
        F.col("date").alias("incidence_date"),
        round_half_even("incidence_7d", digits).alias("incidence_7d"),
        F.col("date").alias("growth_date"),
        round_half_even("growth_factor_7d", digits).alias("growth_factor_7d"),
        "cases_7d", "cases_7d_prev")


def distinct_locations(clean: DataFrame) -> DataFrame:
    """Each clean location with its number of clean days."""
    return clean.groupBy("location").agg(F.count(F.lit(1)).alias("n_days"))


def panel_summary(clean: DataFrame) -> DataFrame:
    """Row count, date range and the comma-joined sorted location list.

    The list is built from per-location rows, so only distinct locations
    reach the final single-row aggregate.
    """
    per_loc = clean.groupBy("location").agg(
        F.count(F.lit(1)).alias("n"), F.min("date").alias("lo"), F.max("date").alias("hi"))
    return per_loc.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.min("lo").alias("min_date"),
        F.max("hi").alias("max_date"),
        F.array_join(F.sort_array(F.collect_list("location")), ",").alias("locations"),
    )


def set_coverage(analysis_sets: DataFrame, clean: DataFrame) -> DataFrame:
    """Per configured member: clean rows matched exactly, and whether a
    trimmed spelling would have matched."""
    counts = distinct_locations(clean)
    exact = counts.select(F.col("location").alias("_m"), F.col("n_days").alias("_n"))
    trimmed = counts.select(F.col("location").alias("_t"), F.lit(True).alias("_hit"))
    out = (analysis_sets
           .join(exact, analysis_sets["location"] == exact["_m"], "left")
           .withColumn("_trim", trim_text("location"))
           .join(trimmed, F.col("_trim") == F.col("_t"), "left"))
    clean_rows = F.coalesce("_n", F.lit(0)).cast("bigint")
    return out.select(
        "set_id", "position", "set_name", "location",
        (clean_rows > 0).alias("found"),
        clean_rows.alias("clean_rows"),
        ((clean_rows == 0) & F.coalesce("_hit", F.lit(False))).alias("trimmed_match"),
    )


def first_locations(parsed: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` distinct present locations in code-point order."""
    # The ranking window runs over the ``n`` rows left by the top-n only.
    return (parsed.where(F.col("location").isNotNull()).select("location").distinct()
            .orderBy("location").limit(n)
            .withColumn("rank", F.row_number().over(Window.orderBy("location")).cast("int"))
            .select("rank", "location"))
