"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "panelkit") -> SparkSession:
    """A session with the settings the jobs are written for.

    AQE coalesces small shuffles and splits skewed join partitions at run
    time; the UI stays off; timestamps are read and written in UTC; the
    files of checkpoints no longer referenced are removed.  The number of
    shuffle partitions stays as configured unless one is given.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions.

    Repartitioning to a given number keeps it, while adaptive execution merges partitions that
    hold few bytes, however long each of their rows takes.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def case_sensitive_names(spark: SparkSession) -> Iterator[None]:
    """Tell apart column names that differ only by case, for what is planned or written inside."""
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh private folder, so that tests and
    single-machine runs work; on a cluster the setting is required, because a
    machine-local folder is not visible to other executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="panelkit-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
