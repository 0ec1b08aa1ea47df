"""CSV text files: reading every value as text with source order, and writing.

Fidelity rules: quotes are doubled inside quoted fields (``escape='"'``),
leading and trailing white space is kept on both read and write, and quoted
fields may span lines (``multiLine``).  Missing-value tokens are mapped to
null after the scan, because the reader's ``nullValue`` takes one token only.

Source order: the rows of one block of a file get consecutive ids in the task
that reads it.  A row's place in the block is its id minus the block's smallest
id, and the blocks' offsets come from a prefix sum over the (small) per-block
counts in the order of file name and place in the file.  No shuffle or sort of
the rows is needed.  With ``multiLine`` a file is a single block, so one task
reads it whole; files without line breaks inside fields can be read without it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions.text import NULL_TOKENS, null_tokens_to_null

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "enforceSchema": "false",
}

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def text_schema(columns, typed: dict | None = None) -> T.StructType:
    """A schema of string columns, except those given a type in ``typed``."""
    typed = typed or {}
    return T.StructType([T.StructField(c, typed.get(c, T.StringType()), True) for c in columns])


def read_csv_text(spark: SparkSession, path: str, schema: T.StructType,
                  tokens=NULL_TOKENS, with_order: bool = True, multi_line: bool = True) -> DataFrame:
    """Read CSV files with a header, keeping values as text.

    Empty fields and the missing-value tokens become null in every string
    column.  With ``with_order``, a ``source_index`` column (0-based) gives
    each record's place in file-name order, then record order.  Set
    ``multi_line`` to False if no field holds a line break; large files are
    then split over several tasks.
    """
    raw = spark.read.options(**READ_OPTIONS).option("multiLine", multi_line).schema(schema).csv(path)
    strings = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    df = raw.withColumns({c: null_tokens_to_null(F.col(c), tokens) for c in strings})
    if not with_order:
        return df
    block = ["_file", "_start"]
    ordered = (df.withColumn("_file", F.col("_metadata.file_path"))
               .withColumn("_start", F.col("_metadata.file_block_start"))
               .withColumn("_id", F.monotonically_increasing_id()))
    per_block = ordered.groupBy(block).agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    # Offsets over the per-block table only: one row per block.
    offsets = per_block.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy(block).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    return (ordered.join(F.broadcast(offsets.drop("_n")), block)
            .withColumn("source_index", F.col("_offset") + F.col("_id") - F.col("_first"))
            .drop(*block, "_id", "_first", "_offset"))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV files with a header, replacing an earlier output at ``path``.

    Doubles are written in their shortest exact form, so they read back
    unchanged; dates as yyyy-MM-dd.
    """
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv_typed(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read CSV files written by :func:`write_csv` with declared column types."""
    return spark.read.options(**READ_OPTIONS).schema(ddl).csv(path)
