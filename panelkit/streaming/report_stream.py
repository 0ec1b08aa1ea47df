"""Republishing the daily report after every batch of an incremental run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators import quality, reporting
from panelkit.plans.report import REPORT_TABLES, log_checks
from panelkit.sources import publish as pub
from panelkit.streaming.feed_stream import StreamTables, input_checks, read_output


def republish(spark: SparkSession, tables: StreamTables, members: DataFrame, report_root: str,
              fmt: str = "parquet", as_of=None, run_checks: bool = True) -> DataFrame:
    """Publish the six report datasets from the incremental tables.

    Each dataset is swapped in atomically, so readers never see one half
    written.  The checks run on the same state and never block.
    """
    clean = read_output(spark, tables, "clean")
    incidence = read_output(spark, tables, "incidence_7d")
    growth = read_output(spark, tables, "growth_factor_7d")
    summary = read_output(spark, tables, "latest_summary")
    datasets = {
        "clean": clean,
        "incidence_7d": incidence,
        "growth_factor_7d": growth,
        "compare_incidence": reporting.pivot_by_location(
            reporting.filter_to_members(incidence, members), "incidence_7d"),
        "compare_growth": reporting.pivot_by_location(
            reporting.filter_to_members(growth, members), "growth_factor_7d"),
        "latest_summary": summary,
    }
    counts = [(name, pub.publish(datasets[name], report_root, name, fmt)) for name in REPORT_TABLES]
    if run_checks:
        log_checks(lambda: input_checks(spark, tables, as_of).unionByName(
            quality.output_checks(incidence, growth)))
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")
