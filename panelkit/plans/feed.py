"""Jobs over the raw daily feed: cleaning, metrics, reports, checks, profiles.

Every job takes ``(spark, data_dir)``, reads the stored tables of that folder
and returns a lazy DataFrame; optional keyword parameters default to the
values a daily run uses.  Beside several jobs is a DuckDB statement (a
``*_SQL`` constant) over the same tables, which states the result
independently and is used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.parse import DATE_PATTERN, NUMBER_PATTERN
from panelkit.functions.text import TRIM_PATTERN
from panelkit.operators import cleaning, metrics, profiling, quality, reporting
from panelkit.sources import tables

# --------------------------------------------------------------------------
# Shared inputs
# --------------------------------------------------------------------------


def raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conformed raw feed (standard names, text values)."""
    return tables.conformed_daily_feed(spark, data_dir)


# Every count column of the raw feed.
ALL_MEASURES = ("new_cases", "population", "people_vaccinated", "total_cases", "new_deaths",
                "total_deaths", "people_fully_vaccinated", "total_vaccinations")


def parsed_feed(spark: SparkSession, data_dir: str, measures=cleaning.MEASURES) -> DataFrame:
    """The raw feed with location trimmed and date and the given counts parsed."""
    return cleaning.parse_feed(raw_feed(spark, data_dir), measures=measures)


def clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel of a data folder's feed."""
    return cleaning.clean_panel(parsed_feed(spark, data_dir))


def set_members(spark: SparkSession, data_dir: str, set_name: str | None = None) -> DataFrame:
    """Member texts of an analysis set; by default the set with the smallest id.

    The default is resolved inside the plan with a scalar subquery, so no
    value is collected to the driver.
    """
    sets = tables.analysis_sets(spark, data_dir)
    if set_name is None:
        first_id = sets.select(F.min("set_id")).scalar()
        chosen = sets.where(F.col("set_id") == first_id)
    else:
        chosen = sets.where(F.col("set_name") == F.lit(set_name))
    return chosen.select("location").distinct()


# DuckDB fragments for the restating statements: the same trimming, date and
# number rules as the Spark expressions, over the stored daily_feed table.
def _sql_trim(x: str) -> str:
    return f"regexp_replace({x}, '{TRIM_PATTERN}', '', 'g')"


def _sql_number(x: str) -> str:
    t = _sql_trim(x)
    return f"CASE WHEN regexp_matches({t}, '{NUMBER_PATTERN}') THEN CAST({t} AS DOUBLE) END"


def _sql_date(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, '{DATE_PATTERN}') THEN TRY_CAST({x} AS DATE) END"


_SQL_MEASURES = ("population", "new_cases", "total_cases", "new_deaths", "total_deaths",
                 "people_vaccinated", "people_fully_vaccinated", "total_vaccinations")

PARSED_FEED_SQL = (
    "parsed AS (SELECT seq, source_file, ingested_at, code, continent, "
    f"NULLIF({_sql_trim('country')}, '') AS location, {_sql_date('date')} AS date, "
    + ", ".join(f"{_sql_number(c)} AS {c}" for c in _SQL_MEASURES)
    + " FROM daily_feed)"
)

FIRST_ROWS_SQL = (
    "keyed AS (SELECT * FROM parsed WHERE location IS NOT NULL AND date IS NOT NULL), "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY seq) AS rn "
    "FROM keyed), "
    "firsts AS (SELECT * FROM ranked WHERE rn = 1)"
)

CLEAN_SQL = (
    "clean AS (SELECT location, date, new_cases, population, "
    "COALESCE(people_vaccinated, 0.0) AS people_vaccinated FROM firsts "
    "WHERE new_cases IS NOT NULL AND population IS NOT NULL)"
)

_CLEAN_PRELUDE = f"WITH {PARSED_FEED_SQL}, {FIRST_ROWS_SQL}, {CLEAN_SQL}"

# --------------------------------------------------------------------------
# Cleaning
# --------------------------------------------------------------------------


def ingest_daily_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with standard column names, values untouched; fails if a
    required column is absent after renaming."""
    return raw_feed(spark, data_dir)


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (location, date) from the first received row of each day."""
    return clean_feed(spark, data_dir)


CLEAN_PANEL_SQL = f"{_CLEAN_PRELUDE} SELECT * FROM clean"

# The stored feed with country renamed to location, values untouched.
INGEST_DAILY_FEED_SQL = (
    "SELECT seq, source_file, ingested_at, country AS location, code, continent, date, population, "
    "new_cases, total_cases, new_deaths, total_deaths, people_vaccinated, people_fully_vaccinated, "
    "total_vaccinations FROM daily_feed"
)


def clean_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row that the clean panel does not keep, with its reason."""
    return cleaning.clean_rejects(parsed_feed(spark, data_dir))


CLEAN_REJECTS_SQL = (
    f"WITH {PARSED_FEED_SQL}, "
    "mins AS (SELECT location, date, min(seq) AS first_seq FROM parsed "
    "WHERE location IS NOT NULL AND date IS NOT NULL GROUP BY location, date), "
    "tagged AS (SELECT p.seq, p.location, p.date, CASE "
    "WHEN p.location IS NULL THEN 'no_location' WHEN p.date IS NULL THEN 'bad_date' "
    "WHEN p.seq <> m.first_seq THEN 'duplicate' WHEN p.new_cases IS NULL THEN 'bad_new_cases' "
    "WHEN p.population IS NULL THEN 'bad_population' END AS reason "
    "FROM parsed p LEFT JOIN mins m ON p.location = m.location AND p.date = m.date) "
    "SELECT * FROM tagged WHERE reason IS NOT NULL"
)


def first_delivery_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (location, date): first seq, rows received, first cases, valid rows."""
    return cleaning.first_delivery_per_day(parsed_feed(spark, data_dir))


_DAY_STATS_SQL = (
    "daystats AS (SELECT location, date, min(seq) AS first_seq, count(*) AS n_rows, "
    "count(*) FILTER (WHERE new_cases IS NOT NULL AND population IS NOT NULL) AS valid_rows, "
    "min(seq) FILTER (WHERE new_cases IS NOT NULL AND population IS NOT NULL) AS first_valid_seq "
    "FROM keyed GROUP BY location, date)"
)

FIRST_DELIVERY_PER_DAY_SQL = (
    f"WITH {PARSED_FEED_SQL}, {FIRST_ROWS_SQL}, {_DAY_STATS_SQL} "
    "SELECT d.location, d.date, d.first_seq, d.n_rows, f.new_cases AS first_new_cases, d.valid_rows "
    "FROM daystats d JOIN firsts f ON f.seq = d.first_seq"
)


def days_lost_to_first_duplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days lost because the first row was incomplete but a repeat was complete."""
    return cleaning.days_lost_to_first_duplicate(parsed_feed(spark, data_dir))


DAYS_LOST_TO_FIRST_DUPLICATE_SQL = (
    f"WITH {PARSED_FEED_SQL}, {FIRST_ROWS_SQL}, {_DAY_STATS_SQL} "
    "SELECT d.location, d.date, d.first_seq, d.first_valid_seq, d.n_rows "
    "FROM daystats d JOIN firsts f ON f.seq = d.first_seq "
    "WHERE (f.new_cases IS NULL OR f.population IS NULL) AND d.valid_rows > 0"
)


def revision_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose repeated rows disagree on new_cases."""
    return cleaning.revision_conflicts(parsed_feed(spark, data_dir))


REVISION_CONFLICTS_SQL = (
    f"WITH {PARSED_FEED_SQL}, {FIRST_ROWS_SQL}, "
    "lasts AS (SELECT location, date, new_cases FROM (SELECT *, row_number() OVER "
    "(PARTITION BY location, date ORDER BY seq DESC) AS rl FROM keyed) WHERE rl = 1), "
    "stats AS (SELECT location, date, count(*) AS n_rows, count(DISTINCT new_cases) AS n_values, "
    "min(new_cases) AS min_new_cases, max(new_cases) AS max_new_cases FROM keyed "
    "GROUP BY location, date HAVING count(DISTINCT new_cases) >= 2) "
    "SELECT s.location, s.date, s.n_rows, s.n_values, s.min_new_cases, s.max_new_cases, "
    "f.new_cases AS first_new_cases, l.new_cases AS last_new_cases FROM stats s "
    "JOIN firsts f ON f.location = s.location AND f.date = s.date "
    "JOIN lasts l ON l.location = s.location AND l.date = s.date"
)


def delivery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location: raw rows, repeats, clean days and delivery span."""
    return cleaning.delivery_stats(parsed_feed(spark, data_dir))


DELIVERY_STATS_SQL = (
    f"{_CLEAN_PRELUDE}, "
    "raw AS (SELECT location, count(*) AS raw_rows, count(date) AS dated_rows, "
    "count(DISTINCT date) AS distinct_days, min(ingested_at) AS first_ingested_at, "
    "max(ingested_at) AS last_ingested_at FROM parsed WHERE location IS NOT NULL GROUP BY location), "
    "cl AS (SELECT location, count(*) AS clean_rows FROM clean GROUP BY location) "
    "SELECT r.location, r.raw_rows, r.dated_rows, r.distinct_days, "
    "r.dated_rows - r.distinct_days AS repeat_rows, COALESCE(c.clean_rows, 0) AS clean_rows, "
    "r.first_ingested_at, r.last_ingested_at FROM raw r LEFT JOIN cl c ON c.location = r.location"
)

# --------------------------------------------------------------------------
# Metrics
# --------------------------------------------------------------------------


def incidence_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cases per 100,000 and their trailing seven-row mean."""
    return metrics.incidence_7d(clean_feed(spark, data_dir))


_INCIDENCE_SQL = (
    "inc AS (SELECT location, date, new_cases / NULLIF(population, 0) * 100000 AS daily_incidence "
    "FROM clean), "
    "incidence AS (SELECT location, date, daily_incidence, avg(daily_incidence) OVER "
    "(PARTITION BY location ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS incidence_7d "
    "FROM inc)"
)

INCIDENCE_7D_SQL = f"{_CLEAN_PRELUDE}, {_INCIDENCE_SQL} SELECT * FROM incidence"


def growth_factor_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-row case sum over the same sum seven rows earlier."""
    return metrics.growth_factor_7d(clean_feed(spark, data_dir))


_GROWTH_SQL = (
    "sums AS (SELECT location, date, sum(new_cases) OVER (PARTITION BY location ORDER BY date "
    "ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS cases_7d FROM clean), "
    "lagged AS (SELECT *, lag(cases_7d, 7) OVER (PARTITION BY location ORDER BY date) "
    "AS cases_7d_prev FROM sums), "
    "growth AS (SELECT location, date, cases_7d, cases_7d_prev, CASE WHEN cases_7d_prev > 0 "
    "THEN cases_7d / cases_7d_prev END AS growth_factor_7d FROM lagged)"
)

GROWTH_FACTOR_7D_SQL = f"{_CLEAN_PRELUDE}, {_GROWTH_SQL} SELECT * FROM growth"


def metrics_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both metrics over complete seven-row windows, unguarded ratio."""
    return metrics.metrics_strict(clean_feed(spark, data_dir))


METRICS_STRICT_SQL = (
    f"{_CLEAN_PRELUDE}, "
    "inc AS (SELECT *, new_cases / NULLIF(population, 0) * 100000 AS daily_incidence FROM clean), "
    "win AS (SELECT location, date, daily_incidence, "
    "CASE WHEN count(daily_incidence) OVER w >= 7 THEN avg(daily_incidence) OVER w END AS incidence_7d, "
    "CASE WHEN count(new_cases) OVER w >= 7 THEN sum(new_cases) OVER w END AS cases_7d FROM inc "
    "WINDOW w AS (PARTITION BY location ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)), "
    "lagged AS (SELECT *, lag(cases_7d, 7) OVER (PARTITION BY location ORDER BY date) "
    "AS cases_7d_prev FROM win) "
    "SELECT location, date, daily_incidence, incidence_7d, cases_7d, cases_7d_prev, "
    "cases_7d / NULLIF(cases_7d_prev, 0) AS growth_factor_7d FROM lagged"
)


def window_span_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and calendar days covered by each row's trailing window."""
    return metrics.window_span_days(clean_feed(spark, data_dir))


WINDOW_SPAN_DAYS_SQL = (
    f"{_CLEAN_PRELUDE}, "
    "w AS (SELECT location, date, CAST(count(*) OVER win AS INTEGER) AS window_rows, "
    "min(date) OVER win AS window_start FROM clean "
    "WINDOW win AS (PARTITION BY location ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)) "
    "SELECT location, date, window_rows, window_start, "
    "CAST(date - window_start + 1 AS INTEGER) AS span_days FROM w"
)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of more than one day between consecutive clean dates."""
    return metrics.reporting_gaps(clean_feed(spark, data_dir))


REPORTING_GAPS_SQL = (
    f"{_CLEAN_PRELUDE}, "
    "p AS (SELECT location, date, lag(date) OVER (PARTITION BY location ORDER BY date) AS prev "
    "FROM clean) "
    "SELECT location, prev AS gap_start, date AS gap_end, CAST(date - prev - 1 AS INTEGER) "
    "AS missing_days FROM p WHERE date - prev > 1"
)

# --------------------------------------------------------------------------
# Reports
# --------------------------------------------------------------------------


def filter_analysis_set(spark: SparkSession, data_dir: str, set_name: str | None = None) -> DataFrame:
    """Clean rows of the locations listed in one analysis set, matched exactly."""
    members = set_members(spark, data_dir, set_name)
    return reporting.filter_to_members(clean_feed(spark, data_dir), members)


_FIRST_SET_SQL = (
    "members AS (SELECT DISTINCT location FROM analysis_sets "
    "WHERE set_id = (SELECT min(set_id) FROM analysis_sets))"
)

FILTER_ANALYSIS_SET_SQL = (
    f"{_CLEAN_PRELUDE}, {_FIRST_SET_SQL} "
    "SELECT * FROM clean WHERE location IN (SELECT location FROM members)"
)


def _set_panel(spark, data_dir, set_name):
    members = set_members(spark, data_dir, set_name)
    parsed = parsed_feed(spark, data_dir)
    # The member filter runs before the dedup aggregate: location is a
    # dedup key, so restricting it first changes no kept row and shrinks the
    # shuffle to the set's rows.
    return cleaning.clean_panel(reporting.filter_to_members(parsed, members))


def compare_incidence(spark: SparkSession, data_dir: str, set_name: str | None = None) -> DataFrame:
    """Incidence of one analysis set side by side, one row per date."""
    inc = metrics.incidence_7d(_set_panel(spark, data_dir, set_name))
    return reporting.pivot_by_location(inc, "incidence_7d")


def _compare_sql(metric_cte: str, value: str) -> str:
    return (
        f"{_CLEAN_PRELUDE}, {metric_cte}, {_FIRST_SET_SQL}, "
        f"v AS (SELECT date, location, round_even({value} * 1000, 0) / 1000 AS val FROM "
        f"{'incidence' if value == 'incidence_7d' else 'growth'} WHERE {value} IS NOT NULL "
        "AND location IN (SELECT location FROM members)) "
        "PIVOT v ON location USING first(val) GROUP BY date ORDER BY date"
    )


def compare_growth(spark: SparkSession, data_dir: str, set_name: str | None = None) -> DataFrame:
    """Growth factor of one analysis set side by side, one row per date."""
    gro = metrics.growth_factor_7d(_set_panel(spark, data_dir, set_name))
    return reporting.pivot_by_location(gro, "growth_factor_7d")


COMPARE_INCIDENCE_SQL = _compare_sql(_INCIDENCE_SQL, "incidence_7d")
COMPARE_GROWTH_SQL = _compare_sql(_GROWTH_SQL, "growth_factor_7d")


def latest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location: last date and latest incidence and growth values."""
    return reporting.latest_summary_from_metrics(metrics.panel_metrics(clean_feed(spark, data_dir)))


LATEST_SUMMARY_SQL = (
    f"{_CLEAN_PRELUDE}, {_INCIDENCE_SQL}, {_GROWTH_SQL}, "
    "ld AS (SELECT location, max(date) AS last_data_date FROM clean GROUP BY location), "
    "li AS (SELECT location, date AS incidence_date, incidence_7d FROM (SELECT *, row_number() "
    "OVER (PARTITION BY location ORDER BY date DESC) AS r FROM incidence) WHERE r = 1), "
    "lg AS (SELECT location, date AS growth_date, growth_factor_7d, cases_7d, cases_7d_prev FROM "
    "(SELECT *, row_number() OVER (PARTITION BY location ORDER BY date DESC) AS r FROM growth) "
    "WHERE r = 1) "
    "SELECT ld.location, ld.last_data_date, li.incidence_date, "
    "round_even(li.incidence_7d * 1000, 0) / 1000 AS incidence_7d, lg.growth_date, "
    "round_even(lg.growth_factor_7d * 1000, 0) / 1000 AS growth_factor_7d, lg.cases_7d, "
    "lg.cases_7d_prev FROM ld LEFT JOIN li ON li.location = ld.location "
    "LEFT JOIN lg ON lg.location = ld.location"
)


def last_report_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest clean date of every location."""
    return reporting.last_dates(clean_feed(spark, data_dir))


LAST_REPORT_DATE_SQL = (
    f"{_CLEAN_PRELUDE} SELECT location, max(date) AS last_data_date FROM clean GROUP BY location"
)


def distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel's locations with their number of clean days."""
    return reporting.distinct_locations(clean_feed(spark, data_dir))


DISTINCT_LOCATIONS_SQL = (
    f"{_CLEAN_PRELUDE} SELECT location, count(*) AS n_days FROM clean GROUP BY location"
)


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, date range and sorted location list of the clean panel."""
    return reporting.panel_summary(clean_feed(spark, data_dir))


PANEL_SUMMARY_SQL = (
    f"{_CLEAN_PRELUDE} SELECT count(*) AS n_rows, min(date) AS min_date, max(date) AS max_date, "
    "COALESCE((SELECT string_agg(location, ',' ORDER BY location) FROM "
    "(SELECT DISTINCT location FROM clean)), '') AS locations FROM clean"
)


def analysis_set_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per configured member: clean rows found, and trimmed-only matches."""
    return reporting.set_coverage(tables.analysis_sets(spark, data_dir), clean_feed(spark, data_dir))


ANALYSIS_SET_COVERAGE_SQL = (
    f"{_CLEAN_PRELUDE}, cnt AS (SELECT location, count(*) AS n FROM clean GROUP BY location) "
    "SELECT s.set_id, s.position, s.set_name, s.location, COALESCE(c.n, 0) > 0 AS found, "
    "COALESCE(c.n, 0) AS clean_rows, "
    f"(COALESCE(c.n, 0) = 0 AND NULLIF({_sql_trim('s.location')}, '') IN "
    "(SELECT location FROM cnt)) IS TRUE AS trimmed_match "
    "FROM analysis_sets s LEFT JOIN cnt c ON c.location = s.location"
)


def empty_set_diagnostics(spark: SparkSession, data_dir: str, set_name: str | None = None) -> DataFrame:
    """When a set matches no clean rows: the first 20 location names the feed carries."""
    matched = filter_analysis_set(spark, data_dir, set_name)
    listing = reporting.first_locations(parsed_feed(spark, data_dir), 20)
    return listing.where(~matched.exists())


EMPTY_SET_DIAGNOSTICS_SQL = (
    f"{_CLEAN_PRELUDE}, {_FIRST_SET_SQL}, "
    "names AS (SELECT DISTINCT location FROM parsed WHERE location IS NOT NULL) "
    "SELECT CAST(row_number() OVER (ORDER BY location) AS INTEGER) AS rank, location FROM names "
    "WHERE NOT EXISTS (SELECT 1 FROM clean WHERE location IN (SELECT location FROM members)) "
    "ORDER BY location LIMIT 20"
)

# --------------------------------------------------------------------------
# Checks
# --------------------------------------------------------------------------


def check_no_future_dates(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Latest signal-carrying date must not pass the run date plus one day."""
    return quality.check_no_future_dates(raw_feed(spark, data_dir), as_of)


_SIGNAL_SQL = "(" + " OR ".join(f"p.{c} IS NOT NULL" for c in (
    "new_cases", "total_cases", "new_deaths", "total_deaths", "people_vaccinated",
    "people_fully_vaccinated", "total_vaccinations")) + ")"

_INPUT_FIGURES_SQL = (
    "figures AS (SELECT count(*) AS total_rows, count(*) FILTER (WHERE r.country IS NULL) AS null_location, "
    "count(*) FILTER (WHERE p.date IS NULL) AS null_date, "
    "count(*) FILTER (WHERE p.population IS NULL) AS null_population, "
    f"count(*) FILTER (WHERE {_SIGNAL_SQL}) AS rows_used, "
    f"max(p.date) FILTER (WHERE {_SIGNAL_SQL}) AS max_date "
    "FROM daily_feed r JOIN parsed p ON p.seq = r.seq)"
)

# Evaluated on the run date, as the job is by default.
CHECK_NO_FUTURE_DATES_SQL = (
    f"WITH {PARSED_FEED_SQL}, {_INPUT_FIGURES_SQL} SELECT 'no_future_dates' AS check_name, "
    "(rows_used = 0 OR COALESCE(max_date <= CAST(current_date + INTERVAL 1 DAY AS DATE), FALSE)) AS passed, "
    "rows_used, current_date AS as_of, CAST(1 AS INTEGER) AS tolerance_days, max_date FROM figures"
)


def check_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """No missing location or date; at most 10% unreadable populations."""
    return quality.check_key_columns(raw_feed(spark, data_dir))


_SIGNALS = ("new_cases", "total_cases", "new_deaths", "total_deaths", "people_vaccinated",
            "people_fully_vaccinated", "total_vaccinations")

CHECK_KEY_COLUMNS_SQL = (
    f"WITH {PARSED_FEED_SQL}, agg AS (SELECT count(*) AS total_rows, "
    "count(*) FILTER (WHERE r.country IS NULL) AS null_location, "
    "count(*) FILTER (WHERE p.date IS NULL) AS null_date, "
    "count(*) FILTER (WHERE p.population IS NULL) AS null_population "
    "FROM daily_feed r JOIN parsed p ON p.seq = r.seq) "
    "SELECT 'key_columns' AS check_name, (total_rows = 0 OR (null_location = 0 AND null_date = 0 "
    "AND null_population <= 0.10 * total_rows)) AS passed, total_rows, null_location, null_date, "
    "null_population FROM agg"
)


def check_value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incidence value present and within [0, 2000]."""
    return quality.check_value_range(incidence_7d(spark, data_dir))


CHECK_VALUE_RANGE_SQL = (
    f"{_CLEAN_PRELUDE}, {_INCIDENCE_SQL} SELECT 'incidence_range' AS check_name, "
    "count(*) FILTER (WHERE incidence_7d IS NULL OR incidence_7d < 0 OR incidence_7d > 2000) = 0 "
    "AS passed, count(*) AS rows_checked, count(*) FILTER (WHERE incidence_7d IS NULL OR "
    "incidence_7d < 0 OR incidence_7d > 2000) AS violations FROM incidence"
)


def check_ratio_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of missing, non-positive and extreme growth factors; always passes."""
    return quality.check_ratio_sanity(growth_factor_7d(spark, data_dir))


CHECK_RATIO_SANITY_SQL = (
    f"{_CLEAN_PRELUDE}, {_GROWTH_SQL} SELECT 'growth_factor_sanity' AS check_name, TRUE AS passed, "
    "count(*) AS rows_checked, count(*) FILTER (WHERE growth_factor_7d IS NULL OR "
    "NOT isfinite(growth_factor_7d)) AS non_finite, count(*) FILTER (WHERE isfinite(growth_factor_7d) "
    "AND growth_factor_7d <= 0) AS non_positive, count(*) FILTER (WHERE isfinite(growth_factor_7d) "
    "AND growth_factor_7d > 10) AS extreme FROM growth"
)


def quality_checks(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """All four checks as one long table of figures and verdicts."""
    raw = raw_feed(spark, data_dir)
    inputs = quality.input_checks_from_figures(quality.input_check_figures(raw), as_of)
    outputs = quality.output_checks_from_metrics(metrics.panel_metrics(clean_feed(spark, data_dir)))
    return inputs.unionByName(outputs)


def _quality_checks_sql() -> str:
    rows = [("no_future_dates", "rows_used", "p1")]
    rows += [("key_columns", m, "p2") for m in ("total_rows", "null_location", "null_date", "null_population")]
    rows += [("incidence_range", m, "p3") for m in ("rows_checked", "violations")]
    rows += [("growth_factor_sanity", m, "TRUE") for m in ("rows_checked", "non_finite", "non_positive", "extreme")]
    src = {"no_future_dates": "f", "key_columns": "f", "incidence_range": "o", "growth_factor_sanity": "g"}
    union = " UNION ALL ".join(
        f"SELECT '{c}' AS check_name, '{m}' AS metric, {src[c]}.{m} AS value, {p} AS passed FROM v"
        for c, m, p in rows)
    return (
        f"{_CLEAN_PRELUDE}, {_INCIDENCE_SQL}, {_GROWTH_SQL}, {_INPUT_FIGURES_SQL}, "
        "o AS (SELECT count(*) AS rows_checked, count(*) FILTER (WHERE incidence_7d IS NULL OR "
        "incidence_7d < 0 OR incidence_7d > 2000) AS violations FROM incidence), "
        "g AS (SELECT count(*) AS rows_checked, count(*) FILTER (WHERE growth_factor_7d IS NULL OR "
        "NOT isfinite(growth_factor_7d)) AS non_finite, count(*) FILTER (WHERE isfinite(growth_factor_7d) "
        "AND growth_factor_7d <= 0) AS non_positive, count(*) FILTER (WHERE isfinite(growth_factor_7d) "
        "AND growth_factor_7d > 10) AS extreme FROM growth), "
        "v AS (SELECT figures AS f, o, g, "
        "(figures.rows_used = 0 OR COALESCE(figures.max_date <= CAST(current_date + INTERVAL 1 DAY AS DATE), "
        "FALSE)) AS p1, (figures.total_rows = 0 OR (figures.null_location = 0 AND figures.null_date = 0 "
        "AND figures.null_population <= 0.10 * figures.total_rows)) AS p2, o.violations = 0 AS p3 "
        "FROM figures, o, g) "
        + union)


# Evaluated on the run date, as the job is by default.
QUALITY_CHECKS_SQL = _quality_checks_sql()


def rows_with_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with at least one readable signal, and how many."""
    return quality.rows_with_signal(raw_feed(spark, data_dir))


ROWS_WITH_SIGNAL_SQL = (
    f"WITH {PARSED_FEED_SQL}, n AS (SELECT seq, CAST("
    + " + ".join(f"(CASE WHEN {c} IS NOT NULL THEN 1 ELSE 0 END)" for c in _SIGNALS)
    + " AS INTEGER) AS n_signals FROM parsed) SELECT * FROM n WHERE n_signals > 0"
)


def incidence_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidence values missing or outside [0, 2000], with the reason."""
    return quality.incidence_out_of_range(incidence_7d(spark, data_dir))


INCIDENCE_OUT_OF_RANGE_SQL = (
    f"{_CLEAN_PRELUDE}, {_INCIDENCE_SQL}, r AS (SELECT location, date, incidence_7d, CASE "
    "WHEN incidence_7d IS NULL THEN 'null' WHEN incidence_7d < 0 THEN 'below' "
    "WHEN incidence_7d > 2000 THEN 'above' END AS reason FROM incidence) "
    "SELECT * FROM r WHERE reason IS NOT NULL"
)


def incidence_violation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten failing incidence rows by location and date."""
    return quality.violation_sample(incidence_7d(spark, data_dir))


INCIDENCE_VIOLATION_SAMPLE_SQL = (
    f"{_CLEAN_PRELUDE}, {_INCIDENCE_SQL} SELECT location, date, incidence_7d FROM incidence "
    "WHERE incidence_7d IS NULL OR incidence_7d < 0 OR incidence_7d > 2000 "
    "ORDER BY location, date LIMIT 10"
)


def growth_factor_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every growth factor flagged as missing, non-positive or extreme."""
    return quality.growth_factor_flags(growth_factor_7d(spark, data_dir))


GROWTH_FACTOR_FLAGS_SQL = (
    f"{_CLEAN_PRELUDE}, {_GROWTH_SQL} SELECT location, date, growth_factor_7d, "
    "(growth_factor_7d IS NULL OR NOT isfinite(growth_factor_7d)) AS missing, "
    "COALESCE(isfinite(growth_factor_7d) AND growth_factor_7d <= 0, FALSE) AS non_positive, "
    "COALESCE(isfinite(growth_factor_7d) AND growth_factor_7d > 10, FALSE) AS extreme FROM growth"
)

# --------------------------------------------------------------------------
# Profiles
# --------------------------------------------------------------------------


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the parsed raw feed."""
    raw = tables.daily_feed(spark, data_dir)
    n_columns = len([c for c in raw.columns if c != "seq"])
    return profiling.profile_table(parsed_feed(spark, data_dir), n_columns)


PROFILE_TABLE_SQL = (
    f"WITH {PARSED_FEED_SQL} SELECT CAST(14 AS BIGINT) AS n_columns, CASE WHEN min(date) IS NULL "
    "THEN '(empty)' ELSE strftime(min(date), '%Y-%m-%d') || ' 00:00:00 -> ' || "
    "strftime(max(date), '%Y-%m-%d') || ' 00:00:00' END AS date_range, "
    "min(new_cases) AS min_new_cases, max(new_cases) AS max_new_cases, "
    "avg(CASE WHEN new_cases IS NULL THEN 1.0 ELSE 0.0 END) * 100 AS new_cases_null_pct, "
    "avg(CASE WHEN people_vaccinated IS NULL THEN 1.0 ELSE 0.0 END) * 100 "
    "AS people_vaccinated_null_pct FROM parsed"
)

# The raw columns reported as text by the column profile.
TEXT_COLUMNS = ("source_file", "location", "code", "continent")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per raw column: parsed type, missing share and value range."""
    parsed = parsed_feed(spark, data_dir, ALL_MEASURES)
    return profiling.column_profile(parsed.drop("seq"), text_columns=TEXT_COLUMNS)


def _column_profile_sql() -> str:
    parts = []
    kinds = ([(c, "string") for c in ("source_file", "location", "code", "continent")]
             + [("ingested_at", "timestamp"), ("date", "date")]
             + [(c, "double") for c in _SQL_MEASURES])
    for c, t in kinds:
        num = f"min({c}), max({c})" if t == "double" else "CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)"
        day = f"min({c}), max({c})" if t == "date" else "CAST(NULL AS DATE), CAST(NULL AS DATE)"
        parts.append(
            f"SELECT '{c}' AS column_name, '{t}' AS data_type, "
            f"avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) * 100 AS null_pct, "
            f"{num.replace(', ', ' AS min_number, ', 1)} AS max_number, "
            f"{day.replace(', ', ' AS min_date, ', 1)} AS max_date FROM parsed")
    return f"WITH {PARSED_FEED_SQL} " + " UNION ALL ".join(parts)


COLUMN_PROFILE_SQL = _column_profile_sql()


def sorted_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first fifty parsed raw rows by location and date."""
    return profiling.sorted_sample(parsed_feed(spark, data_dir))


SORTED_SAMPLE_SQL = (
    f"WITH {PARSED_FEED_SQL} SELECT seq, location, date, new_cases, population, people_vaccinated "
    "FROM parsed ORDER BY location NULLS LAST, date NULLS LAST, seq LIMIT 50"
)


def profile_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw profile per location."""
    return profiling.profile_by_location(parsed_feed(spark, data_dir))


PROFILE_BY_LOCATION_SQL = (
    f"WITH {PARSED_FEED_SQL} SELECT location, count(*) AS n_rows, min(date) AS min_date, "
    "max(date) AS max_date, min(new_cases) AS min_new_cases, max(new_cases) AS max_new_cases, "
    "avg(CASE WHEN new_cases IS NULL THEN 1.0 ELSE 0.0 END) * 100 AS new_cases_null_pct, "
    "avg(CASE WHEN population IS NULL THEN 1.0 ELSE 0.0 END) * 100 AS population_null_pct, "
    "avg(CASE WHEN people_vaccinated IS NULL THEN 1.0 ELSE 0.0 END) * 100 "
    "AS people_vaccinated_null_pct FROM parsed WHERE location IS NOT NULL GROUP BY location"
)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored nulls per raw column."""
    return profiling.null_counts(tables.daily_feed(spark, data_dir))


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) "
    f"AS null_count FROM daily_feed" for c in tables.DAILY_FEED_COLUMNS)


def parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text column: present values and present values that do not parse."""
    return profiling.parse_failures(raw_feed(spark, data_dir))


PARSE_FAILURES_SQL = f"WITH {PARSED_FEED_SQL} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(r.{c}) AS present, count(*) FILTER "
    f"(WHERE r.{c} IS NOT NULL AND p.{c} IS NULL) AS unreadable "
    "FROM daily_feed r JOIN parsed p ON p.seq = r.seq"
    for c in ("date",) + _SQL_MEASURES)


def location_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw location names that are padded or differ only by case."""
    return profiling.location_name_variants(raw_feed(spark, data_dir))


LOCATION_NAME_VARIANTS_SQL = (
    "WITH per_raw AS (SELECT country AS raw_name, count(*) AS n_rows, "
    f"NULLIF({_sql_trim('country')}, '') AS location FROM daily_feed WHERE country IS NOT NULL "
    "GROUP BY country), "
    "v AS (SELECT lower(location) AS lo FROM (SELECT DISTINCT location FROM per_raw "
    "WHERE location IS NOT NULL) GROUP BY lower(location) HAVING count(*) > 1) "
    "SELECT raw_name, location, n_rows, COALESCE(raw_name <> location, TRUE) AS padded, "
    "lower(location) IN (SELECT lo FROM v) IS TRUE AS case_variant FROM per_raw "
    "WHERE COALESCE(raw_name <> location, TRUE) OR lower(location) IN (SELECT lo FROM v)"
)


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimates of distinct locations and location days."""
    return profiling.approx_distinct_locations(parsed_feed(spark, data_dir))


def approx_new_cases_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily cases per location."""
    return profiling.approx_quantiles(clean_feed(spark, data_dir))


# Statement fragments shared with the report job's statement.
CLEAN_PRELUDE_SQL = _CLEAN_PRELUDE
INCIDENCE_CTE_SQL = _INCIDENCE_SQL
GROWTH_CTE_SQL = _GROWTH_SQL
FIRST_SET_CTE_SQL = _FIRST_SET_SQL
