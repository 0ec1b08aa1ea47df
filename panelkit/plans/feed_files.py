"""Jobs over candidate feed files: validation, choice, headers, loading, cleaning.

The stored ``feed_files`` table lists every candidate copy of every feed with
its whole text in ``body`` (null when the copy is absent).  Copies that land
as real files are read with :func:`ingest_from_folder`, which gives the same
rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import cleaning
from panelkit.sources import feed_files as ff
from panelkit.sources import tables

log = logging.getLogger(__name__)


def feed_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, size and shape of every candidate copy."""
    return ff.validate(tables.feed_files(spark, data_dir))


def feed_candidate_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first usable copy of every feed, or none, which is reported as an error."""
    files = tables.feed_files(spark, data_dir)
    records = ff.tokenize(files)
    report_unusable_feeds(files, records)
    return ff.feed_candidate_choice(files, records)


def normalize_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header names of every readable copy with their normal form."""
    return ff.normalize_header_names(tables.feed_files(spark, data_dir))


def header_name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies whose header names collide once normalised."""
    return ff.header_name_clashes(tables.feed_files(spark, data_dir))


def conform_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable copy's header mapped to the standard columns."""
    return ff.conform_headers(tables.feed_files(spark, data_dir))


def required_columns_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable copies lacking columns that cleaning needs."""
    return ff.required_columns_missing(tables.feed_files(spark, data_dir))


def report_unusable_feeds(files: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Report each feed without a usable copy as an error, and return these feeds."""
    bad = ff.unusable_feeds(files, records)
    # Names pass one partition at a time, so their number does not matter.
    for row in bad.select("feed", "candidates_tried").toLocalIterator():
        log.error("feed %s: none of its %d copies is usable", row.feed, row.candidates_tried)
    return bad


def ingest_copies(files: DataFrame, report: bool = True) -> DataFrame:
    """Rows of each feed's chosen copy, conformed to the standard columns."""
    records = ff.tokenize(files)
    if report:
        report_unusable_feeds(files, records)
    return ff.ingest(files, records)


def ingest_from_folder(spark: SparkSession, root: str, manifest: DataFrame,
                       report: bool = True) -> DataFrame:
    """Load feeds from copies stored as files at ``<root>/<path>``."""
    files = ff.read_candidate_files(spark, root, manifest)
    return ingest_copies(files, report)


def clean_loaded_rows(rows: DataFrame) -> DataFrame:
    """The clean panel of loaded feed rows, source order file_id then record_no.

    The rules are those of the daily feed: trimming, strict dates, plain
    decimal numbers, first row in source order per (location, date) across
    feeds, incomplete kept rows dropped.
    """
    # One exact number for (file_id, record_no) order: a record number stays far
    # below 10^12 (a file is one text value), and 38 digits hold any bigint
    # file id times 10^12.  A number, unlike a struct, keeps the dedup a hash
    # aggregate.
    scale = F.lit(10 ** 12).cast("decimal(38,0)")
    order = F.col("file_id").cast("decimal(38,0)") * scale + F.col("record_no").cast("decimal(38,0)")
    ordered = rows.withColumn("seq", order.cast("decimal(38,0)"))
    return cleaning.clean_panel(cleaning.parse_feed(ordered))


def ingest_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every feed's chosen copy, from the stored copies."""
    return ingest_copies(tables.feed_files(spark, data_dir))


def clean_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel of the rows loaded from the feed files."""
    return clean_loaded_rows(ingest_copies(tables.feed_files(spark, data_dir)))
