"""Batches of documents of similar length, with as little padding as possible.

A histogram of all lengths goes to the driver, where dynamic programming finds the
bucket boundaries with the least total padding.  Inside each bucket documents are
put into batches that fill a token budget, every document padded to the boundary.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelkit.llm.tables import TEXT_ROWS, materialize, read_table
from panelkit.llm.token_counts import with_token_counts

BUCKETS = 16
BATCH_TOKENS = 65_536
#: Lengths below twice this are counted one by one, longer ones in steps of at most 1/256.
FINE_LENGTHS = 256
#: Documents that are put into batches together; each such group leaves at most one batch unfilled.
GROUP_DOCUMENTS = 20_000


def _length_step(length: Column) -> Column:
    """A key for a length's histogram bar; there are at most 256 for each doubling of the length."""
    width = F.greatest(F.lit(1.0), F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(length, F.lit(1)) / FINE_LENGTHS))))
    return (F.ceil(length / width) * width).cast("long")


def optimal_boundaries(longest: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most `buckets` ranges of lengths that give the least padded total.

    `longest` has each histogram bar's largest length, in increasing order.
    """
    before = np.concatenate([[0], np.cumsum(counts)])
    bars = len(longest)
    cost = np.concatenate([[0.0], np.full(bars, np.inf)])
    choices = []
    for _ in range(min(buckets, bars)):
        better, choice = np.full(bars + 1, np.inf), np.zeros(bars + 1, dtype=int)
        better[0] = 0.0
        for end in range(1, bars + 1):
            total = cost[:end] + longest[end - 1] * (before[end] - before[:end]).astype(float)
            choice[end] = np.argmin(total)
            better[end] = total[choice[end]]
        cost = better
        choices.append(choice)
    bounds, end = [], bars
    for choice in reversed(choices):
        if end:
            bounds.append(int(longest[end - 1]))
            end = choice[end]
    return bounds[::-1]


def pack_by_length(lengths: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Assign every document (doc_id, n_tokens) to a bucket and a batch.

    Returns doc_id, n_tokens, bucket, padded_tokens (the bucket's boundary) and
    batch_id.  A batch holds as many documents as fit the budget at that boundary,
    at least one, so a document longer than the budget is a batch of its own.  A
    null length counts as 0.  Each input row gives one row, repeated rows included.
    """
    rows = lengths.select("doc_id", F.coalesce(F.col("n_tokens"), F.lit(0)).cast("long").alias("n_tokens"))
    bars = (rows.groupBy(_length_step(F.col("n_tokens")).alias("step"))
            .agg(F.max("n_tokens").alias("longest"), F.count("*").alias("n")).orderBy("step").collect())
    bounds = optimal_boundaries(np.array([b.longest for b in bars]), np.array([b.n for b in bars]), buckets) or [0]
    held = [sum(b.n for b in bars if low < b.longest <= high) for low, high in zip([-1, *bounds], bounds)]
    groups = [-(-n // GROUP_DOCUMENTS) or 1 for n in held]

    def by_bucket(values: list[int]) -> Column:
        return F.element_at(F.array(*map(F.lit, values)), F.col("bucket") + 1)

    bucket = sum(((F.col("n_tokens") > bound).cast("int") for bound in bounds[:-1]), F.lit(0))
    dealt = rows.withColumn("bucket", bucket).withColumn("padded_tokens", by_bucket(bounds).cast("long")).withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), by_bucket(groups)))
    place = F.row_number().over(Window.partitionBy("bucket", "part").orderBy("n_tokens", "doc_id")) - 1
    capacity = F.greatest(F.lit(1), F.floor(batch_tokens / F.greatest(F.col("padded_tokens"), F.lit(1))))
    return dealt.withColumn("batch", F.floor(place / capacity)).select(
        "doc_id", "n_tokens", "bucket", "padded_tokens", F.concat_ws("-", "bucket", "part", "batch").alias("batch_id"))


def pack_documents(docs: DataFrame, tokenizer_path: str, **options) -> DataFrame:
    """Count the tokens of every document and pack the documents by length."""
    lengths = with_token_counts(docs.select("doc_id", "text"), "text", tokenizer_path)
    return pack_by_length(materialize(lengths, "lengths", TEXT_ROWS), **options)


def document_batches(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Training batches of the whole corpus."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), path)
