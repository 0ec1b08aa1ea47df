"""Loading feeds from candidate copies as the copy files land.

Each batch of landed files (a ``binaryFile`` stream over the landing folder) is
stored under its batch id.  The feeds it brings copies of, and no others, are then
loaded again from their first usable copy so far, by the rules of the batch loader.
``choices`` names the copy used for each of them, or that there is none, and a
feed's newest entry decides which of its stored rows count.  A replayed batch
overwrites only what it wrote itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelkit.sources import feed_files as ff
from panelkit.streaming.feed_stream import StreamTables, finish_batch, read_entries, read_finished, write_entry

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
COPIES_DDL = "file_id bigint, feed string, priority int, path string, body string"
CHOICES_DDL = "feed string, chosen_file_id bigint, chosen_priority int, candidates_tried int, status string"
ROWS_DDL = "feed string, file_id bigint, record_no bigint, " + ", ".join(f"{c} string" for c in ff.STANDARD_COLUMNS)


def apply_files_batch(batch: DataFrame, batch_id: int, landing_root: str, manifest: DataFrame,
                      tables: StreamTables) -> None:
    """Record one batch of landed files and reload the feeds it touches."""
    spark = batch.sparkSession
    landed = (ff.landed_texts(batch, landing_root).withColumnRenamed("relative_path", "path")
              .join(manifest.select("file_id", "feed", "priority", "path"), "path")
              .select("file_id", "feed", "priority", "path", "body"))
    write_entry(landed, tables, "copies", batch_id)
    stored = read_entries(spark, tables, "copies", COPIES_DDL).where(F.col("batch_id") <= int(batch_id))
    touched = stored.where(F.col("batch_id") == int(batch_id)).select("feed").distinct()
    latest = Window.partitionBy("file_id").orderBy(F.col("batch_id").desc())
    copies = (stored.join(touched, "feed", "left_semi").withColumn("_r", F.row_number().over(latest))
              .where("_r = 1").select("file_id", "feed", "priority", "path", "body"))
    records = ff.tokenize(copies)
    write_entry(ff.feed_candidate_choice(copies, records), tables, "choices", batch_id)
    write_entry(ff.ingest(copies, records), tables, "feed_rows", batch_id)
    finish_batch(spark, tables, batch_id)


def start_files_stream(spark: SparkSession, landing_root: str, manifest: DataFrame, tables: StreamTables,
                       max_files_per_trigger: int = 1000, available_now: bool = True) -> StreamingQuery:
    """Start loading feeds from copies landing under ``landing_root``.

    ``manifest`` lists each copy's file_id, feed, priority and path relative
    to the landing root.
    """
    source = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true")
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .load(landing_root))

    def on_batch(df: DataFrame, batch_id: int) -> None:
        apply_files_batch(df, batch_id, landing_root, manifest, tables)

    writer = (source.writeStream.foreachBatch(on_batch)
              .option("checkpointLocation", tables.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def feed_choices(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Each feed's current copy; status names the feeds without a usable one."""
    entries = read_finished(spark, tables, "choices", CHOICES_DDL)
    columns = [c for c in entries.columns if c != "feed"]
    return entries.groupBy("feed").agg(F.max_by(F.struct(*columns), "batch_id").alias("_e")).select("feed", "_e.*")


def read_feed_rows(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Rows loaded so far, one set per feed from its current copy."""
    current = feed_choices(spark, tables).select("feed", "batch_id")
    return read_finished(spark, tables, "feed_rows", ROWS_DDL).join(
        current, ["feed", "batch_id"], "left_semi").drop("batch_id")
