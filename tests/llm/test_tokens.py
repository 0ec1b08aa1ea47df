import hashlib
import os
import random
import struct

import pytest
import tiktoken
from tokenizers import Tokenizer

from panelkit.llm import byte_bpe, packing, token_counts
from tests.llm.samples import ODD_TEXTS, documents, prose

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
PARTS = ["a", "th", "the", " ", "   ", "\n", "\x1c", "\x85", "é", "日本", "²", "'s", "!!", "😀", "aaaa", "<|endoftext|>"]


def odd_texts(count):
    pick = random.Random(5)
    return ["".join(pick.choices(PARTS, k=pick.randint(0, 25))) for _ in range(count)]


def test_counts_equal_the_library(spark, tmp_path):
    texts = ODD_TEXTS + [prose(1), prose(1), prose(1).replace(" ", "  ")] + odd_texts(300)
    docs = documents(spark, texts)
    library = Tokenizer.from_file(WORDS)
    expected = {k: len(library.encode(text or "", add_special_tokens=False)) for k, text in enumerate(texts)}
    cache = str(tmp_path / "cache")
    for _ in range(2):  # the second run finds every count in the cache
        rows = token_counts.count_document_tokens(docs, WORDS, cache, limit=50).collect()
        assert {row.doc_id: row.n_tokens for row in rows} == expected
        assert all(row.n_bytes == len((texts[row.doc_id] or "").encode()) for row in rows)
        assert all(row.over_limit == (row.n_tokens > 50) for row in rows)
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count() < len(texts)
    assert token_counts.count_document_tokens(docs.limit(0), WORDS).collect() == []


def test_counts_of_a_tokenizer_that_keeps_white_space(spark):
    import sentencepiece
    texts = ["a  b", "a b", prose(4), None]
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    rows = token_counts.count_document_tokens(documents(spark, texts), PIECES, by_word=False).collect()
    assert {row.doc_id: row.n_tokens for row in rows} == {k: len(model.encode(t or "")) for k, t in enumerate(texts)}


def test_encoding_equals_the_library_and_decodes(spark):
    texts = ODD_TEXTS + [prose(2)] + odd_texts(500)
    library = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})
    for row in byte_bpe.encoding_round_trip(documents(spark, texts), RANKS).collect():
        text = texts[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("buckets", [1, 2, 3])
def test_boundaries_have_the_least_padding(buckets):
    from itertools import combinations

    import numpy as np
    longest, counts = np.array([0, 3, 5, 9, 20, 21]), np.array([2, 7, 1, 4, 1, 3])
    padded = lambda bounds: sum(n * min(b for b in bounds if b >= length) for length, n in zip(longest, counts))
    best = min(padded([*inner, 21]) for inner in combinations([0, 3, 5, 9, 20], buckets - 1))
    assert padded(packing.optimal_boundaries(longest, counts, buckets)) == best


def test_batches_hold_every_document_within_the_budget(spark):
    lengths = [None, 0, 1, 1, 5, 700, 9_000] + list(range(300))
    rows = packing.pack_by_length(
        spark.createDataFrame(list(enumerate(lengths)), "doc_id long, n_tokens long"), 4, 1_000).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(lengths)))
    batches = {}
    for row in rows:
        assert row.n_tokens == (lengths[row.doc_id] or 0) <= row.padded_tokens
        batches.setdefault(row.batch_id, []).append(row.padded_tokens)
    assert all(sum(batch) <= 1_000 or len(batch) == 1 for batch in batches.values())
    assert packing.pack_by_length(spark.createDataFrame([], "doc_id long, n_tokens long")).collect() == []
