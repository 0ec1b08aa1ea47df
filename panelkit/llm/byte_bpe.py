"""Byte-level BPE over a corpus by replaying merges in rank order.

A task takes the distinct pieces of its documents, lists for every mergeable pair
the positions where it stands, and applies the merges from the lowest rank up.
A merge touches only the listed positions and their neighbours, so a piece that
occurs a million times is merged once and a merge that occurs nowhere costs nothing.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.tables import read_table, text_or_empty

#: How the vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A worker process forgets its encoded pieces beyond this many.
MOST_PIECES = 1_000_000
SLICE_CHARS = 1 << 22

_encoded_pieces: dict[tuple[str, int], dict[str, bytes]] = {}


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (base64 token and rank on each line) with their ranks."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


class MergeReplay:
    """Encodes many pieces at once by one pass over the merges that occur in them."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.single = [ranks[bytes([b])] for b in range(256)]
        self.merged: dict[tuple[int, int], int] = {}

    def _rank(self, pair: tuple[int, int]) -> int:
        """The token that a pair merges to, or -1."""
        found = self.merged.get(pair)
        if found is None:
            found = self.merged[pair] = self.ranks.get(self.tokens[pair[0]] + self.tokens[pair[1]], -1)
        return found

    def encode(self, pieces: Iterable[bytes]) -> list[list[int]]:
        """Token ids of each piece."""
        pieces = list(pieces)
        symbols: list[int] = []
        starts = []
        for piece in pieces:
            starts.append(len(symbols))
            whole = self.ranks.get(piece)
            symbols += [whole] if whole is not None else [self.single[b] for b in piece]
            symbols.append(-1)
        before = list(range(-1, len(symbols) - 1))
        after = list(range(1, len(symbols) + 1))
        places: dict[int, list[int]] = {}
        rank_of = self._rank
        for place, pair in enumerate(zip(symbols, symbols[1:])):
            if pair[0] >= 0 and pair[1] >= 0 and (rank := rank_of(pair)) >= 0:
                places.setdefault(rank, []).append(place)
        queue = list(places)
        heapify(queue)
        while queue:
            rank = heappop(queue)
            todo = places.pop(rank, None)
            if todo is None:
                continue
            todo.sort()
            for done, place in enumerate(todo, 1):
                right = after[place]
                if symbols[place] < 0 or symbols[right] < 0 or rank_of((symbols[place], symbols[right])) != rank:
                    continue
                symbols[place], symbols[right] = rank, -2
                after[place] = beyond = after[right]
                before[beyond] = place
                lowest = rank
                for first in (before[place], place):
                    second = after[first] if first >= 0 else -1
                    if first < 0 or symbols[first] < 0 or symbols[second] < 0:
                        continue
                    new = rank_of((symbols[first], symbols[second]))
                    if new >= 0:
                        if new not in places:
                            places[new] = []
                            heappush(queue, new)
                        places[new].append(first)
                        lowest = min(lowest, new)
                if lowest < rank:
                    # The new pair comes before what is left of this rank.
                    if rest := todo[done:]:
                        places.setdefault(rank, []).extend(rest)
                        heappush(queue, rank)
                    break
        starts.append(len(symbols))
        return [[s for s in symbols[a : b - 1] if s >= 0] for a, b in zip(starts, starts[1:])]


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Replace the column text by `ids`: token ids as little-endian unsigned 32-bit integers.

    All other columns stay.  A null text counts as empty and has no ids.
    """
    kept = [name for name in docs.columns if name != "text"]
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex
        split = regex.compile(pattern).findall
        replay = MergeReplay(ranks.value)
        known = _encoded_pieces.setdefault((ranks_path, len(ranks.value)), {})

        def encode_slice(texts: list[str]) -> list[bytes]:
            pieces = [split(text) for text in texts]
            unseen = list(set().union(*pieces) - known.keys())
            for piece, ids in zip(unseen, replay.encode([piece.encode() for piece in unseen])):
                known[piece] = array("I", ids).tobytes()
            ids = [b"".join(map(known.__getitem__, found)) for found in pieces]
            if len(known) > MOST_PIECES:
                known.clear()
            return ids

        for batch in batches:
            texts = batch.column("text").to_pylist()
            ids, begin, size = [], 0, 0
            for end, text in enumerate(texts, 1):
                size += len(text or "")
                if size >= SLICE_CHARS or end == len(texts):
                    ids += encode_slice([text or "" for text in texts[begin:end]])
                    begin, size = end, 0
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), pa.array(ids, pa.binary())], names=[*kept, "ids"])

    schema = docs.select(*kept, F.lit(b"").cast("binary").alias("ids")).schema
    return docs.mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add `decoded`, the bytes that the column ids stands for."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: token for token, rank in ranks.value.items()}.__getitem__
        for batch in batches:
            texts = [b"".join(map(token, memoryview(ids).cast("I"))) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, encoded.withColumn("decoded", F.lit(b"").cast("binary")).schema)


def encoding_round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every text and decode it again: doc_id, n_tokens, ids_sha256 and decoded_sha256.

    One row per input row; a null text counts as empty; other columns are ignored.
    """
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    return decode_ids(encode_texts(texts, ranks_path), ranks_path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_encodings(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encoding_round_trip(read_table(spark, data_dir, "documents"), path)
