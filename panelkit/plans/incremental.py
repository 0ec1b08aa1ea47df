"""Incremental maintenance of the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.plans import feed
from panelkit.session import fresh_dir
from panelkit.streaming import feed_stream


def merge_clean_panel(spark: SparkSession, data_dir: str, cutoff=None,
                      store_root: str | None = None) -> DataFrame:
    """Build the clean table from rows received before ``cutoff``, then merge
    the rows received from ``cutoff`` on, and return the stored table.

    Without a cutoff, the midpoint of the delivery times is used.
    """
    raw = feed.raw_feed(spark, data_dir)
    if cutoff is None:
        bounds = raw.agg(F.min("ingested_at").alias("lo"), F.max("ingested_at").alias("hi")).first()
        if bounds["lo"] is None:
            cutoff = "1970-01-01 00:00:00"
        else:
            cutoff = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2
    cut = F.lit(cutoff).cast("timestamp")
    store = feed_stream.StreamTables(store_root or fresh_dir(spark, "clean-store"))
    for batch_id, received in enumerate((F.col("ingested_at") < cut, F.col("ingested_at") >= cut)):
        feed_stream.apply_batch(raw.where(received), batch_id, store, outputs=("clean",))
    return feed_stream.read_output(spark, store, "clean")
