"""Reports that set the clean panel beside other counts of the same feed rows.

Every job takes ``(spark, data_dir)`` and returns a lazy DataFrame.  Beside each
is a DuckDB statement that states its result independently, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.operators import cleaning, metrics
from panelkit.plans import feed
from panelkit.sources import tables


def _panel_with(spark: SparkSession, data_dir: str, measure: str) -> DataFrame:
    """Clean days with one more count of the kept row, null where it is missing."""
    counts = ("new_cases", "population", measure)
    parsed = feed.parsed_feed(spark, data_dir, counts)
    first = cleaning.keyed_rows(parsed).groupBy(*cleaning.KEY).agg(*(F.min_by(c, "seq").alias(c) for c in counts))
    return first.where("new_cases IS NOT NULL AND population IS NOT NULL")


_FULL_PANEL_SQL = (f"WITH {feed.PARSED_FEED_SQL}, {feed.FIRST_ROWS_SQL}, "
                   "full_panel AS (SELECT * FROM firsts WHERE new_cases IS NOT NULL AND population IS NOT NULL)")


def vaccination_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest vaccinated share of the population on every clean day, beside the incidence."""
    so_far = Window.partitionBy("location").orderBy("date")
    week = so_far.rowsBetween(1 - metrics.WINDOW_ROWS, 0)
    reported = F.when(F.col("people_vaccinated").isNotNull(), F.col("date"))
    return (
        _panel_with(spark, data_dir, "people_vaccinated")
        .withColumn("daily_incidence", metrics.daily_incidence())
        .select("location", "date", "population",
                F.last("people_vaccinated", ignorenulls=True).over(so_far).alias("people_vaccinated"),
                F.last(reported, ignorenulls=True).over(so_far).alias("reported_on"),
                F.avg("daily_incidence").over(week).alias("incidence_7d"))
        .select("location", "date", "people_vaccinated", "reported_on",
                F.when(F.col("population") != 0, 100 * F.col("people_vaccinated") / F.col("population")).alias(
                    "coverage_pct"), "incidence_7d"))


VACCINATION_COVERAGE_SQL = f"""
{_FULL_PANEL_SQL}, {feed.CLEAN_SQL}, {feed.INCIDENCE_CTE_SQL}
SELECT p.location, p.date, v.people_vaccinated, v.date AS reported_on,
       100 * v.people_vaccinated / NULLIF(p.population, 0) AS coverage_pct, i.incidence_7d
FROM full_panel p
ASOF LEFT JOIN (SELECT * FROM full_panel WHERE people_vaccinated IS NOT NULL) v
     ON v.location = p.location AND v.date <= p.date
JOIN incidence i ON i.location = p.location AND i.date = p.date
"""


def calendar_incidence_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean incidence of the last seven days, beside that of the last seven rows."""
    by_day = Window.partitionBy("location").orderBy("day")
    rows = by_day.rowsBetween(1 - metrics.WINDOW_ROWS, 0)
    days = by_day.rangeBetween(-6, 0)
    return (
        feed.clean_feed(spark, data_dir)
        .select("location", "date", F.unix_date("date").alias("day"), metrics.daily_incidence().alias("daily_incidence"))
        .select("location", "date", F.avg("daily_incidence").over(rows).alias("incidence_7d"),
                F.avg("daily_incidence").over(days).alias("calendar_incidence_7d"),
                F.count("*").over(days).cast("int").alias("days_reported")))


CALENDAR_INCIDENCE_7D_SQL = f"""
{feed.CLEAN_PRELUDE_SQL}, {feed.INCIDENCE_CTE_SQL}
SELECT i.location, i.date, any_value(i.incidence_7d) AS incidence_7d,
       avg(d.daily_incidence) AS calendar_incidence_7d, CAST(count(*) AS INTEGER) AS days_reported
FROM incidence i JOIN incidence d ON d.location = i.location AND d.date BETWEEN i.date - 6 AND i.date
GROUP BY i.location, i.date
"""


def reconcile_case_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of the cumulative total between two days that have one, against the daily cases between them."""
    by_date = Window.partitionBy("location").orderBy("date")
    before = lambda column: F.col(column) - F.lag(column).over(by_date)
    return (
        _panel_with(spark, data_dir, "total_cases")
        .withColumn("cases_to_date", F.sum("new_cases").over(by_date))
        .where("total_cases IS NOT NULL")
        .select("location", "date", F.lag("date").over(by_date).alias("previous_date"),
                before("total_cases").alias("total_change"), before("cases_to_date").alias("cases_sum"))
        .where("previous_date IS NOT NULL")
        .withColumn("difference", F.col("total_change") - F.col("cases_sum")))


RECONCILE_CASE_TOTALS_SQL = f"""
{_FULL_PANEL_SQL},
steps AS (SELECT location, date, lag(date) OVER w AS previous_date, total_cases - lag(total_cases) OVER w AS total_change
          FROM full_panel WHERE total_cases IS NOT NULL WINDOW w AS (PARTITION BY location ORDER BY date)),
sums AS (SELECT s.location, s.date, s.previous_date, any_value(s.total_change) AS total_change,
                sum(p.new_cases) AS cases_sum
         FROM steps s JOIN full_panel p ON p.location = s.location AND p.date > s.previous_date AND p.date <= s.date
         GROUP BY s.location, s.date, s.previous_date)
SELECT *, total_change - cases_sum AS difference FROM sums
"""


def restated_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both weekly metrics as published and as they would be with each day's latest complete row."""
    complete = F.when(F.col("new_cases").isNotNull() & F.col("population").isNotNull(), F.col("seq"))
    parsed = feed.parsed_feed(spark, data_dir, ("new_cases", "population"))
    days = cleaning.keyed_rows(parsed).groupBy(*cleaning.KEY).agg(
        *(F.min_by(c, "seq").alias(f"first_{c}") for c in ("new_cases", "population")),
        *(F.max_by(c, complete).alias(f"last_{c}") for c in ("new_cases", "population")))

    def version(which: str, prefix: str) -> DataFrame:
        panel = days.select("location", "date", F.col(f"{which}_new_cases").alias("new_cases"),
                            F.col(f"{which}_population").alias("population")).where(
            "new_cases IS NOT NULL AND population IS NOT NULL")
        figures = metrics.panel_metrics(panel)
        return figures.join(panel.select("location", "date", "new_cases"), ["location", "date"]).select(
            "location", "date", *(F.col(c).alias(f"{prefix}{c}") for c in (
                "new_cases", "incidence_7d", "growth_factor_7d")))

    return version("last", "revised_").join(version("first", ""), ["location", "date"], "left").select(
        "location", "date", "new_cases", "revised_new_cases", "incidence_7d", "revised_incidence_7d",
        "growth_factor_7d", "revised_growth_factor_7d")


RESTATED_METRICS_SQL = f"""
WITH {feed.PARSED_FEED_SQL}, {feed.FIRST_ROWS_SQL},
complete AS (SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY seq DESC) AS place FROM keyed
             WHERE new_cases IS NOT NULL AND population IS NOT NULL),
panels AS (SELECT 'published' AS version, location, date, new_cases, population FROM firsts
           WHERE new_cases IS NOT NULL AND population IS NOT NULL
           UNION ALL SELECT 'revised', location, date, new_cases, population FROM complete WHERE place = 1),
weeks AS (SELECT version, location, date, new_cases,
                 avg(new_cases / NULLIF(population, 0) * 100000) OVER w AS incidence, sum(new_cases) OVER w AS cases
          FROM panels WINDOW w AS (PARTITION BY version, location ORDER BY date ROWS 6 PRECEDING)),
ratios AS (SELECT *, lag(cases, 7) OVER (PARTITION BY version, location ORDER BY date) AS earlier FROM weeks),
figures AS (SELECT *, CASE WHEN earlier > 0 THEN cases / earlier END AS growth FROM ratios)
SELECT r.location, r.date, p.new_cases, r.new_cases AS revised_new_cases, p.incidence AS incidence_7d,
       r.incidence AS revised_incidence_7d, p.growth AS growth_factor_7d, r.growth AS revised_growth_factor_7d
FROM figures r LEFT JOIN figures p ON p.version = 'published' AND p.location = r.location AND p.date = r.date
WHERE r.version = 'revised'
"""


def compare_cases_and_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly and cumulative cases and deaths of every analysis set's locations."""
    people = F.when(F.col("population") != 0, F.col("population"))
    monthly = _panel_with(spark, data_dir, "new_deaths").groupBy(
        "location", F.trunc("date", "month").alias("month")).agg(
        F.sum("new_cases").alias("cases"), F.sum("new_deaths").alias("deaths"),
        F.sum(F.col("new_cases") / people * 100_000).alias("cases_per_100k"),
        F.sum(F.col("new_deaths") / people * 100_000).alias("deaths_per_100k"))
    so_far = Window.partitionBy("location").orderBy("month")
    figures = monthly.withColumn("cases_to_date", F.sum("cases").over(so_far)).withColumn(
        "deaths_to_date", F.sum("deaths").over(so_far))
    members = tables.analysis_sets(spark, data_dir).select("set_name", "location").distinct()
    return members.join(figures, "location").select(
        "set_name", "location", "month", "cases", "deaths", "cases_to_date", "deaths_to_date", "cases_per_100k",
        "deaths_per_100k")


COMPARE_CASES_AND_DEATHS_SQL = f"""
{_FULL_PANEL_SQL},
months AS (SELECT DISTINCT location, CAST(date_trunc('month', date) AS DATE) AS month FROM full_panel),
figures AS (
    SELECT m.location, m.month, sum(new_cases) FILTER (WHERE date >= month) AS cases,
           sum(new_deaths) FILTER (WHERE date >= month) AS deaths, sum(new_cases) AS cases_to_date,
           sum(new_deaths) AS deaths_to_date,
           sum(new_cases / NULLIF(population, 0) * 100000) FILTER (WHERE date >= month) AS cases_per_100k,
           sum(new_deaths / NULLIF(population, 0) * 100000) FILTER (WHERE date >= month) AS deaths_per_100k
    FROM months m JOIN full_panel p ON p.location = m.location AND p.date < m.month + INTERVAL 1 MONTH
    GROUP BY m.location, m.month)
SELECT s.set_name, f.* FROM (SELECT DISTINCT set_name, location FROM analysis_sets) s
JOIN figures f ON f.location = s.location
"""
