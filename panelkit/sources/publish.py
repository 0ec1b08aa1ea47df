"""Publishing datasets under an output root as numbered versions.

Each publication is written to a folder of its own.  Spark marks a folder whose
write has ended, and readers take the newest marked one, so a reader always finds a
complete dataset, and one that is being read stays.  Old versions are kept; remove
them when no reader needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.session import case_sensitive_names
from panelkit.sources.csv import READ_OPTIONS, WRITE_OPTIONS

DONE = "_SUCCESS"


def _file_system(spark: SparkSession, path: str):
    """Spark's file system for a path, and the path in its terms."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    system, hadoop_path = _file_system(spark, path)
    return system.exists(hadoop_path)


def qualified_path(spark: SparkSession, path: str) -> str:
    """A path as Spark's readers report it, whichever way its scheme was written."""
    system, hadoop_path = _file_system(spark, path)
    return system.makeQualified(hadoop_path).toString().rstrip("/")


def path_of_address(spark: SparkSession, address: str) -> str:
    """The path of a file that Spark names by its encoded address."""
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(address)).toString()


def numbered_folders(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers of the folders in ``path`` that are named by a prefix and a number, in order."""
    system, hadoop_path = _file_system(spark, path)
    if not system.exists(hadoop_path):
        return []
    names = [status.getPath().getName() for status in system.listStatus(hadoop_path)]
    numbers = [name.removeprefix(prefix) for name in names if name.startswith(prefix)]
    return sorted(int(number) for number in numbers if number.isdigit())


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of all versions of a dataset, whole or not, in order."""
    return numbered_folders(spark, path, "v")


def _version_path(path: str, number: int) -> str:
    return f"{path.rstrip('/')}/v{number:08d}"


def latest_version(spark: SparkSession, path: str) -> str:
    """The folder of the newest complete version of a dataset."""
    for number in reversed(_versions(spark, path)):
        if path_exists(spark, f"{_version_path(path, number)}/{DONE}"):
            return _version_path(path, number)
    raise FileNotFoundError(f"no complete version of a dataset in {path}")


def write_dataset(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to a new folder as Parquet or CSV (with a header)."""
    with case_sensitive_names(df.sparkSession):
        if fmt == "csv":
            df.write.options(**WRITE_OPTIONS).csv(path)
        else:
            df.write.format(fmt).save(path)


def next_version(spark: SparkSession, path: str) -> str:
    """The folder for a dataset's next version."""
    return _version_path(path, max(_versions(spark, path), default=0) + 1)


def all_versions(spark: SparkSession, path: str) -> list[str]:
    """The folders of a dataset's versions, whole or not, newest first."""
    return [_version_path(path, number) for number in reversed(_versions(spark, path))]


def store(df: DataFrame, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as the next version of dataset ``name`` and return what is stored.

    Raises if the write fails; readers then keep the version before.
    """
    target = next_version(df.sparkSession, f"{root.rstrip('/')}/{name}")
    write_dataset(df, target, fmt)
    with case_sensitive_names(df.sparkSession):
        reader = df.sparkSession.read.schema(df.schema)
        return reader.options(**READ_OPTIONS).csv(target) if fmt == "csv" else reader.format(fmt).load(target)


def publish(df: DataFrame, root: str, name: str, fmt: str = "parquet") -> int:
    """Store ``df`` as the next version of dataset ``name`` and return its number of rows."""
    with case_sensitive_names(df.sparkSession):
        return store(df, root, name, fmt).count()


def read_dataset(spark: SparkSession, path: str, fmt: str = "parquet", ddl: str | None = None) -> DataFrame:
    """Read the newest complete version of a published dataset.

    Columns whose names differ only by case need ``case_sensitive_names``
    around the reading and the use of the result.
    """
    path = latest_version(spark, path)
    if fmt == "csv":
        from panelkit.sources.csv import read_csv_typed
        return read_csv_typed(spark, path, ddl)
    return spark.read.format(fmt).load(path)
