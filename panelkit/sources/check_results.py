"""A record of data-quality results: one table for all runs and checks.

Each recording is appended; readers take a run's latest recording of a check, so a
run that is repeated replaces its own results and no others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.sources.publish import path_exists

RESULTS_DDL = "run_id string, recorded_at timestamp, check_name string, passed boolean, figures map<string,string>"


def _path(root: str) -> str:
    return f"{root.rstrip('/')}/check_results"


def _as_text(value) -> str | None:
    return ",".join(value) if isinstance(value, list) else None if value is None else str(value)


def record_checks(results: DataFrame, root: str, run_id: str) -> DataFrame:
    """Store a run's check results below ``root`` and return them unchanged.

    ``results`` has a row per check with its figures as columns, or a row per check
    and metric with its value: a few rows either way.  A failed check is recorded
    like any other and raises nothing.
    """
    rows = results.collect()
    checks: dict[str, tuple[bool, dict]] = {}
    for row in rows:
        figures = row.asDict()
        name, passed = figures.pop("check_name"), figures.pop("passed")
        if "metric" in figures:
            figures = {figures["metric"]: figures["value"]}
        checks.setdefault(name, (passed, {}))[1].update({key: _as_text(value) for key, value in figures.items()})
    spark = results.sparkSession
    now = dt.datetime.now(dt.timezone.utc)
    spark.createDataFrame([(run_id, now, name, *found) for name, found in checks.items()], RESULTS_DDL).coalesce(
        1).write.mode("append").parquet(_path(root))
    return spark.createDataFrame(rows, results.schema)


def read_check_results(spark: SparkSession, root: str) -> DataFrame:
    """Every run's latest results: run_id, recorded_at, check_name, passed and figures."""
    if not path_exists(spark, _path(root)):
        return spark.createDataFrame([], RESULTS_DDL)
    newest = F.max_by(F.struct("recorded_at", "passed", "figures"), "recorded_at").alias("newest")
    return (spark.read.schema(RESULTS_DDL).parquet(_path(root)).groupBy("run_id", "check_name").agg(newest)
            .select("run_id", "newest.recorded_at", "check_name", "newest.passed", "newest.figures"))
