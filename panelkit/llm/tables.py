"""Reading the corpus tables and cutting lineage with tables in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.session import fresh_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


#: Rows that a Python task gets at a time where each may hold a whole text.
TEXT_ROWS = 500


@contextmanager
def _batches_of(spark: SparkSession, rows: int | None) -> Iterator[None]:
    """Limit what Spark hands to Python tasks at a time, for the jobs that run inside."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows or before))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def materialize(df: DataFrame, purpose: str, batch_rows: int | None = None) -> DataFrame:
    """Write a table to the cluster's shared folder once and continue from the files.

    A lost executor then costs a reread instead of a recomputation, and a join
    with the table is a join of plain scans, whose hot keys Spark can split.
    """
    path = fresh_dir(df.sparkSession, purpose)
    with _batches_of(df.sparkSession, batch_rows):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def broadcast_if_small(df: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """Send a narrow stored table to every task if it has few rows; else leave the join to the optimizer."""
    return F.broadcast(df) if df.count() <= most_rows else df
