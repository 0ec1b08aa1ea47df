"""Jobs that keep their result: each writes a dataset and returns what is stored.

Results go below ``output_root`` as numbered versions (see ``sources.publish``), each
job under its own name.  Without a root, a new folder in the session's shared folder is
used.  Checks are put on record under a run's name: repeating a run replaces its own
results.  The plans themselves are those of ``plans.feed`` and ``plans.feed_files``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from panelkit.plans import feed, feed_files
from panelkit.session import fresh_dir
from panelkit.sources.check_results import record_checks
from panelkit.sources.publish import store


def _stored(result: DataFrame, name: str, root: str | None, fmt: str = "parquet") -> DataFrame:
    return store(result, root or fresh_dir(result.sparkSession, "results"), name, fmt)


def clean_panel(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Store the clean panel."""
    return _stored(feed.clean_panel(spark, data_dir), "clean_panel", output_root)


def clean_rejects(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Store every row that the clean panel does not keep in a quarantine table."""
    return _stored(feed.clean_rejects(spark, data_dir), "clean_rejects", output_root)


def clean_feed_files(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Store the clean panel of the rows loaded from feed files."""
    return _stored(feed_files.clean_feed_files(spark, data_dir), "clean_feed_files", output_root)


def incidence_7d(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Store the seven-row incidence."""
    return _stored(feed.incidence_7d(spark, data_dir), "incidence_7d", output_root)


def growth_factor_7d(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Store the weekly growth factor."""
    return _stored(feed.growth_factor_7d(spark, data_dir), "growth_factor_7d", output_root)


def latest_summary(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Store the latest values of every location."""
    return _stored(feed.latest_summary(spark, data_dir), "latest_summary", output_root)


def compare_incidence(spark: SparkSession, data_dir: str, set_name: str | None = None,
                      output_root: str | None = None) -> DataFrame:
    """Store the incidence of one analysis set side by side."""
    return _stored(feed.compare_incidence(spark, data_dir, set_name), "compare_incidence", output_root)


def compare_growth(spark: SparkSession, data_dir: str, set_name: str | None = None,
                   output_root: str | None = None) -> DataFrame:
    """Store the growth factor of one analysis set side by side."""
    return _stored(feed.compare_growth(spark, data_dir, set_name), "compare_growth", output_root)


def profile_table(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Store the raw feed's profile, and the first fifty rows as a sample, as CSV."""
    root = output_root or fresh_dir(spark, "results")
    _stored(feed.sorted_sample(spark, data_dir), "sorted_sample", root, "csv")
    return _stored(feed.profile_table(spark, data_dir), "profile_table", root, "csv")


def _recorded(results: DataFrame, root: str | None, run_id: str | None) -> DataFrame:
    return record_checks(results, root or fresh_dir(results.sparkSession, "results"),
                         run_id or dt.datetime.now(dt.timezone.utc).date().isoformat())


def check_no_future_dates(spark: SparkSession, data_dir: str, as_of=None, output_root: str | None = None,
                          run_id: str | None = None) -> DataFrame:
    """Record whether any date lies in the future; runs are named after their day by default."""
    return _recorded(feed.check_no_future_dates(spark, data_dir, as_of), output_root, run_id)


def check_key_columns(spark: SparkSession, data_dir: str, output_root: str | None = None,
                      run_id: str | None = None) -> DataFrame:
    """Record whether locations, dates and populations are there."""
    return _recorded(feed.check_key_columns(spark, data_dir), output_root, run_id)


def check_value_range(spark: SparkSession, data_dir: str, output_root: str | None = None,
                      run_id: str | None = None) -> DataFrame:
    """Record whether every incidence lies in its range."""
    return _recorded(feed.check_value_range(spark, data_dir), output_root, run_id)


def check_ratio_sanity(spark: SparkSession, data_dir: str, output_root: str | None = None,
                       run_id: str | None = None) -> DataFrame:
    """Record how many growth factors are missing, non-positive or extreme."""
    return _recorded(feed.check_ratio_sanity(spark, data_dir), output_root, run_id)


def quality_checks(spark: SparkSession, data_dir: str, as_of=None, output_root: str | None = None,
                   run_id: str | None = None) -> DataFrame:
    """Record all four checks of one run."""
    return _recorded(feed.quality_checks(spark, data_dir, as_of), output_root, run_id)
