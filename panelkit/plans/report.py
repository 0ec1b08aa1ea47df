"""The daily report: clean, both metrics, one set compared, summary, checks.

Six datasets are published under an output root (clean, incidence_7d,
growth_factor_7d, compare_incidence, compare_growth, latest_summary), each
replacing its earlier version atomically, and a manifest of their row counts
is returned.  The four data-quality checks run on the same inputs; their
verdicts are logged and never stop the report.

Plan: the clean panel is written first and read back, which cuts the lineage
(an executor lost later recomputes from the written table, not from the raw
feed).  Both metrics come from one window pass over that table, kept for the
two writes that use it and released afterwards.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from panelkit.operators import cleaning, metrics, quality, reporting
from panelkit.plans import feed
from panelkit.session import fresh_dir
from panelkit.sources import publish as pub

log = logging.getLogger(__name__)

REPORT_TABLES = ("clean", "incidence_7d", "growth_factor_7d", "compare_incidence",
                 "compare_growth", "latest_summary")

CLEAN_DDL = cleaning.CLEAN_SCHEMA
INCIDENCE_DDL = "location string, date date, daily_incidence double, incidence_7d double"
GROWTH_DDL = ("location string, date date, cases_7d double, cases_7d_prev double, "
              "growth_factor_7d double")


# The manifest of a report over the set with the smallest id: each published
# table with its row count.
REPORT_MANIFEST_SQL = (
    f"{feed.CLEAN_PRELUDE_SQL}, {feed.INCIDENCE_CTE_SQL}, {feed.GROWTH_CTE_SQL}, {feed.FIRST_SET_CTE_SQL} "
    "SELECT 'clean' AS table_name, count(*) AS n_rows FROM clean "
    "UNION ALL SELECT 'incidence_7d', count(*) FROM incidence "
    "UNION ALL SELECT 'growth_factor_7d', count(*) FROM growth "
    "UNION ALL SELECT 'compare_incidence', count(DISTINCT date) FROM incidence "
    "WHERE incidence_7d IS NOT NULL AND location IN (SELECT location FROM members) "
    "UNION ALL SELECT 'compare_growth', count(DISTINCT date) FROM growth "
    "WHERE growth_factor_7d IS NOT NULL AND location IN (SELECT location FROM members) "
    "UNION ALL SELECT 'latest_summary', count(DISTINCT location) FROM clean"
)


def both_metrics(clean: DataFrame) -> DataFrame:
    """Incidence and growth columns side by side, from one window pass."""
    return metrics.panel_metrics(clean)


def publish_report(spark: SparkSession, raw: DataFrame, members: DataFrame, root: str,
                   fmt: str = "parquet", as_of=None, run_checks: bool = True) -> DataFrame:
    """Publish the six report datasets for a conformed raw feed.

    ``members`` holds the location texts of the analysis set to compare.
    Returns the manifest (table_name, n_rows).
    """
    counts = {}
    counts["clean"] = pub.publish(cleaning.clean_panel(cleaning.parse_feed(raw)), root, "clean", fmt)
    clean = pub.read_dataset(spark, f"{root}/clean", fmt, CLEAN_DDL)

    both = both_metrics(clean).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        incidence = both.select("location", "date", "daily_incidence", "incidence_7d")
        growth = both.select("location", "date", "cases_7d", "cases_7d_prev", "growth_factor_7d")
        counts["incidence_7d"] = pub.publish(incidence, root, "incidence_7d", fmt)
        counts["growth_factor_7d"] = pub.publish(growth, root, "growth_factor_7d", fmt)
        counts["latest_summary"] = pub.publish(
            reporting.latest_summary_from_metrics(both), root, "latest_summary", fmt)
        if run_checks:
            log_checks(lambda: quality.input_checks_from_figures(quality.input_check_figures(raw), as_of)
                       .unionByName(quality.output_checks_from_metrics(both)))
    finally:
        both.unpersist()
    incidence = pub.read_dataset(spark, f"{root}/incidence_7d", fmt, INCIDENCE_DDL)
    growth = pub.read_dataset(spark, f"{root}/growth_factor_7d", fmt, GROWTH_DDL)

    in_set_inc = reporting.filter_to_members(incidence, members)
    in_set_gro = reporting.filter_to_members(growth, members)
    counts["compare_incidence"] = pub.publish(
        reporting.pivot_by_location(in_set_inc, "incidence_7d"), root, "compare_incidence", fmt)
    counts["compare_growth"] = pub.publish(
        reporting.pivot_by_location(in_set_gro, "growth_factor_7d"), root, "compare_growth", fmt)
    return spark.createDataFrame([(n, counts[n]) for n in REPORT_TABLES],
                                 "table_name string, n_rows bigint")


def log_checks(build) -> list:
    """Collect a long check table (a few rows) and log each figure.

    Any error is logged, never raised: the checks inform and do not block.
    """
    try:
        rows = build().collect()
    except Exception:
        log.exception("data-quality checks could not run")
        return []
    for r in rows:
        level = logging.INFO if r["passed"] else logging.WARNING
        log.log(level, "check %s %s=%s passed=%s", r["check_name"], r["metric"], r["value"], r["passed"])
    return rows


def report_bundle(spark: SparkSession, data_dir: str, set_name: str | None = None,
                  output_root: str | None = None, fmt: str = "parquet", as_of=None) -> DataFrame:
    """Run the daily report for a data folder and return its manifest.

    Without ``output_root`` a new folder under the session's shared folder is
    used.
    """
    root = output_root or fresh_dir(spark, "report")
    raw = feed.raw_feed(spark, data_dir)
    members = feed.set_members(spark, data_dir, set_name)
    return publish_report(spark, raw, members, root, fmt, as_of)
