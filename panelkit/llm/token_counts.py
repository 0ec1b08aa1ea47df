"""Token counts of documents, kept in a cache that is keyed by content and tokenizer.

Each text is reduced to a digest of its normalised content.  Digests whose count
is stored for this version of the tokenizer are looked up with a join; of the
others one text each is encoded, and the new counts are appended to the cache.

The tokenizers used here never join characters across white space, so a text's
count is the sum of its words' counts, and runs of white space can be normalised
away.  Pass ``by_word=False`` for a tokenizer that encodes white space.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.tables import materialize, read_table, text_or_empty
from panelkit.session import fresh_dir

CACHE_SCHEMA = "tokenizer string, digest string, n_tokens long"
CONTEXT_TOKENS = 2048
#: A worker process forgets its words' counts beyond this many.
MOST_WORDS = 1_000_000
SLICE_BYTES = 1 << 22

_word_counts: dict[str, dict[bytes, int]] = {}


def read_tokenizer(path: str) -> tuple[str, bytes, str]:
    """A tokenizer file's kind, content and version (the content's digest)."""
    with open(path, "rb") as file:
        content = file.read()
    return os.path.splitext(path)[1], content, hashlib.sha256(content).hexdigest()


@lru_cache(maxsize=4)
def _counter(kind: str, content: bytes):
    """A function from texts to their numbers of tokens, without begin, end or added tokens.

    A worker process keeps it for its later tasks, as reading a vocabulary takes a while.
    """
    if kind == ".model":
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def text_counter(tokenizer: tuple[str, bytes, str], by_word: bool = True):
    """A function from UTF-8 texts to token counts; words already seen are not encoded again."""
    kind, content, version = tokenizer
    count = _counter(kind, content)
    known = _word_counts.setdefault(version, {})

    def count_slice(texts: list[bytes]) -> list[int]:
        words = [text.split() for text in texts]
        unseen = list(set().union(*words) - known.keys())
        known.update(zip(unseen, count([word.decode() for word in unseen])))
        totals = [sum(map(known.__getitem__, found)) for found in words]
        if len(known) > MOST_WORDS:
            known.clear()
        return totals

    def count_texts(texts: list[bytes]) -> list[int]:
        if not by_word:
            return count([text.decode() for text in texts])
        totals, begin, size = [], 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size >= SLICE_BYTES or end == len(texts):
                totals += count_slice(texts[begin:end])
                begin, size = end, 0
        return totals

    return count_texts


def with_token_counts(docs: DataFrame, text_column: str, tokenizer_path: str, by_word: bool = True) -> DataFrame:
    """Replace a text column by n_tokens; all other columns stay.  A null text has no tokens."""
    kept = [name for name in docs.columns if name != text_column]
    tokenizer = read_tokenizer(tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = text_counter(tokenizer, by_word)
        for batch in batches:
            texts = batch.column(text_column).cast(pa.binary()).to_pylist()
            counts = count([text or b"" for text in texts])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), pa.array(counts, pa.int64())], names=[*kept, "n_tokens"])

    schema = docs.select(*kept, F.lit(0).cast("long").alias("n_tokens")).schema
    return docs.mapInArrow(encode, schema)


def _digest(text: Column, by_word: bool) -> Column:
    normalised = F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")) if by_word else text
    return F.sha2(normalised, 256)


def count_document_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str | None = None, by_word: bool = True,
                          limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Count every document's tokens: doc_id, n_bytes, n_tokens and over_limit.

    One row per input row, repeated rows included; a null text counts as empty
    and has no tokens, and other columns are ignored.  `cache_dir` is a Parquet
    table that runs share and extend; without it, the run starts one of its own.
    """
    spark = docs.sparkSession
    version = read_tokenizer(tokenizer_path)[2]
    cache_dir = cache_dir or fresh_dir(spark, "token-counts")
    spark.range(0).selectExpr(
        "'' AS tokenizer", "'' AS digest", "id AS n_tokens").write.mode("ignore").parquet(cache_dir)

    def stored() -> DataFrame:
        # A repeated append stores a count twice; both are the same.
        return (spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).filter(F.col("tokenizer") == version)
                .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))

    texts = docs.select(F.col("doc_id"), text_or_empty("text").alias("text"))
    texts = texts.withColumn("digest", _digest(F.col("text"), by_word))
    digests = materialize(texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest"),
                          "text-digests")
    misses = materialize(
        digests.groupBy("digest").agg(F.min("doc_id").alias("chosen")).join(stored(), "digest", "left_anti"),
        "uncounted")
    chosen = texts.join(misses.hint("shuffle_hash"),
                        (texts.digest == misses.digest) & texts.doc_id.eqNullSafe(misses.chosen), "left_semi")
    new = with_token_counts(chosen.select("digest", "text"), "text", tokenizer_path, by_word)
    new.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache_dir)
    return digests.join(materialize(stored(), "token-counts"), "digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the whole corpus by the word-level BPE vocabulary."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_document_tokens(read_table(spark, data_dir, "documents"), path)
