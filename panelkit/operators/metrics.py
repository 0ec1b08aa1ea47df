"""Rolling metrics over a clean panel, per location in date order.

Windows count rows, not days: cleaning drops incomplete days, so a
seven-row window may reach over gaps (see :func:`window_span_days`).

Scale: every window is partitioned by location.  After cleaning a location
has at most one row per calendar day, so the largest window partition is
bounded by the length of the reporting period, not by how often a location
re-sends its history.  The metrics share one partitioning and one sort, so
computing several of them on the same panel costs a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.numeric import non_finite_to_null, rate_per_capita, safe_ratio, unguarded_ratio

WINDOW_ROWS = 7
LAG_ROWS = 7


def _by_location(key="location", order="date"):
    return Window.partitionBy(key).orderBy(order)


def _trailing(rows: int, key="location", order="date"):
    return _by_location(key, order).rowsBetween(-(rows - 1), Window.currentRow)


def daily_incidence(per: float = 100_000.0):
    """Cases per ``per`` people; null when population is 0."""
    return rate_per_capita("new_cases", "population", per)


def incidence_7d(clean: DataFrame, rows: int = WINDOW_ROWS, per: float = 100_000.0) -> DataFrame:
    """Daily incidence and its trailing mean over up to ``rows`` rows.

    Partial windows at the start of a location are allowed; nulls are skipped
    by the mean, so a window is null only when all its values are null.
    """
    return (clean
            .withColumn("daily_incidence", daily_incidence(per))
            .withColumn("incidence_7d", F.avg("daily_incidence").over(_trailing(rows)))
            .select("location", "date", "daily_incidence", "incidence_7d"))


def growth_factor_7d(clean: DataFrame, rows: int = WINDOW_ROWS, lag: int = LAG_ROWS) -> DataFrame:
    """Trailing case sum, the same sum ``lag`` rows earlier, and their ratio.

    Partial sums are allowed, so rows lag+1 to lag+rows-1 divide a full sum by
    a partial one.  The ratio is taken only when the earlier sum is positive
    and is finite or null.
    """
    return (clean
            .withColumn("cases_7d", F.sum("new_cases").over(_trailing(rows)))
            .withColumn("cases_7d_prev", F.lag("cases_7d", lag).over(_by_location()))
            .withColumn("growth_factor_7d",
                        non_finite_to_null(safe_ratio("cases_7d", "cases_7d_prev")))
            .select("location", "date", "cases_7d", "cases_7d_prev", "growth_factor_7d"))


def panel_metrics(clean: DataFrame, rows: int = WINDOW_ROWS, lag: int = LAG_ROWS,
                  per: float = 100_000.0, keep=()) -> DataFrame:
    """Incidence and growth columns of every clean row, from one window pass, after the columns in ``keep``.

    The windows share the location partitioning and date order, so the
    panel is shuffled and sorted once for both metrics.
    """
    w = _trailing(rows)
    return (clean
            .withColumn("daily_incidence", daily_incidence(per))
            .withColumn("incidence_7d", F.avg("daily_incidence").over(w))
            .withColumn("cases_7d", F.sum("new_cases").over(w))
            .withColumn("cases_7d_prev", F.lag("cases_7d", lag).over(_by_location()))
            .withColumn("growth_factor_7d",
                        non_finite_to_null(safe_ratio("cases_7d", "cases_7d_prev")))
            .select("location", "date", *keep, "daily_incidence", "incidence_7d",
                    "cases_7d", "cases_7d_prev", "growth_factor_7d"))


def metrics_strict(clean: DataFrame, rows: int = WINDOW_ROWS, lag: int = LAG_ROWS,
                   per: float = 100_000.0) -> DataFrame:
    """Both metrics over complete windows only, with an unguarded ratio.

    A window counts only when all ``rows`` rows exist and (for incidence) all
    values are non-null; the ratio divides by any non-zero earlier sum.
    """
    w = _trailing(rows)
    inc = F.col("daily_incidence")
    cases = F.col("new_cases")
    return (clean
            .withColumn("daily_incidence", daily_incidence(per))
            .withColumn("incidence_7d",
                        F.when(F.count(inc).over(w) >= rows, F.avg(inc).over(w)))
            .withColumn("cases_7d",
                        F.when(F.count(cases).over(w) >= rows, F.sum(cases).over(w)))
            .withColumn("cases_7d_prev", F.lag("cases_7d", lag).over(_by_location()))
            .withColumn("growth_factor_7d",
                        non_finite_to_null(unguarded_ratio("cases_7d", "cases_7d_prev")))
            .select("location", "date", "daily_incidence", "incidence_7d",
                    "cases_7d", "cases_7d_prev", "growth_factor_7d"))


def window_span_days(clean: DataFrame, rows: int = WINDOW_ROWS) -> DataFrame:
    """Rows and calendar days covered by each row's trailing window."""
    w = _trailing(rows)
    return (clean
            .withColumn("window_rows", F.count(F.lit(1)).over(w).cast("int"))
            .withColumn("window_start", F.min("date").over(w))
            .withColumn("span_days", (F.datediff("date", "window_start") + 1).cast("int"))
            .select("location", "date", "window_rows", "window_start", "span_days"))


def reporting_gaps(clean: DataFrame) -> DataFrame:
    """Consecutive clean dates of a location more than one day apart."""
    prev = F.lag("date", 1).over(_by_location())
    return (clean.select("location", "date")
            .withColumn("gap_start", prev)
            .where(F.datediff("date", "gap_start") > 1)
            .select("location", "gap_start", F.col("date").alias("gap_end"),
                    (F.datediff("date", "gap_start") - 1).cast("int").alias("missing_days")))
