"""From raw documents to training batches: reject, cut repeats, drop near copies, mask secrets, pack.

Run it with ``run(spark, data_dir)``; the folder holds documents.parquet and
labels.parquet.  Each stage reads what the one before it has written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.line_dedup import remove_repeated_blocks
from panelkit.llm.ngram_join import similar_documents
from panelkit.llm.packing import pack_documents
from panelkit.llm.quality_rules import judge_documents
from panelkit.llm.secret_scan import redact_secrets
from panelkit.llm.tables import broadcast_if_small, materialize, read_table


def _without(docs: DataFrame, unwanted: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop the documents whose key is a doc_id that a table lists; every column stays."""
    listed = materialize(unwanted.select(F.col("doc_id").alias("_unwanted_id")).distinct(), "unwanted")
    return docs.join(broadcast_if_small(listed), docs[key].eqNullSafe(F.col("_unwanted_id")), "left_anti")


def _like(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of `docs` after a change of text, with n_chars counted again."""
    recount = lambda old: F.coalesce(F.length("text"), old).cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return changed.select(*(recount(changed[name]) if name == "n_chars" else changed[name] for name in docs.columns))


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    # Verdicts are matched by a stored key of each row, as ids may be null.
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    labels = rows.join(read_table(spark, data_dir, "labels"), "doc_id").select(F.col("_row").alias("doc_id"), "quality")
    verdicts = judge_documents(rows.withColumn("doc_id", F.col("_row")), labels)
    return _without(rows, verdicts.filter("not kept"), "_row").drop("_row")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the long passages of earlier ones; one of which nothing is left goes."""
    changed = remove_repeated_blocks(docs)
    return _like(changed.filter(r"removed_chars = 0 OR text RLIKE '[^\\x20\\x09-\\x0D]'"), docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest doc_id."""
    return _without(docs, similar_documents(docs).filter("doc_id != component_id"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose secrets are replaced by a mask."""
    return _like(redact_secrets(docs), docs)


def pack_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The batch of every document that is left."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", reject_low_quality),
    ("line dedup", cut_repeated_passages),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("secret scans", mask_secrets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the batches."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
