"""Reading the stored input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators.schema import conform_columns, require_columns

# Columns of the raw daily feed as stored, in order.
DAILY_FEED_COLUMNS = (
    "seq", "source_file", "ingested_at", "country", "code", "continent", "date",
    "population", "new_cases", "total_cases", "new_deaths", "total_deaths",
    "people_vaccinated", "people_fully_vaccinated", "total_vaccinations",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def daily_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw daily feed exactly as stored."""
    return read_table(spark, data_dir, "daily_feed")


def conformed_daily_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed with standard column names (country becomes location).

    Values are untouched.  Fails naming the absent columns if a required
    one is missing after renaming.
    """
    return require_columns(conform_columns(daily_feed(spark, data_dir), append_missing=False))


def analysis_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured lists of locations to compare."""
    return read_table(spark, data_dir, "analysis_sets")


def feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate copies of feed files, each body holding the whole file text."""
    return read_table(spark, data_dir, "feed_files")
