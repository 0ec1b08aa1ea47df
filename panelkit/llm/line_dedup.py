"""Removal of long passages that an earlier document already has.

Texts are cut into lines by their content: of every run of fifty words, the 25 in a
row with the smallest hash are its line.  Two documents with the same passage so have
its lines in common, wherever line breaks stand.  A line that only one document has
pairs nothing.  For each other line a document is paired with the first that has the
passage around it; neighbouring runs with one line are looked up together, and single
runs only where documents have the line but differ around it.

Every pair is aligned with a patience diff over runs of fifty words: runs that occur
once in both texts are matched, the longest part of them that is in order in both
texts is kept, and each match grows over equal words.  What remains of the later text
is aligned again until it has no such run left, so repeated and reordered passages are
found too.  The blocks are cut from the later document.

The first document that has a passage keeps it, so none is lost altogether.

Texts are read whole.  A task holds a few numbers for each byte of one text, or of
several short ones at a time.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.tables import TEXT_ROWS, broadcast_if_small, materialize, read_table

BLOCK_WORDS = 50
#: Texts are hashed together up to this size.
CHUNK_BYTES = 1_000_000
_FACTOR = 0x9E3779B97F4A7C15


def _in_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of the pairs, sorted by first place, whose second places increase too."""
    tails: list[int] = []
    last: list[int] = []
    previous: list[int] = []
    for k, (_, second) in enumerate(pairs):
        place = bisect_left(tails, second)
        previous.append(last[place - 1] if place else -1)
        tails[place : place + 1] = [second]
        last[place : place + 1] = [k]
    chain, k = [], last[-1] if last else -1
    while k >= 0:
        chain.append(pairs[k])
        k = previous[k]
    return chain[::-1]


def _mixed(values: np.ndarray) -> np.ndarray:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.full(size, factor, np.uint64)) for factor in (_FACTOR, pow(_FACTOR, -1, 2**64)))


def _range_hashes(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of begins and ends that hashes those ranges of the values, wherever they stand."""
    powers, inverse = (p[: len(values)] for p in _powers(max(1 << 17, 1 << len(values).bit_length())))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers)])
    return lambda begins, ends: _mixed((sums[ends] - sums[begins]) * inverse[begins])


def _hashed_words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of UTF-8 text begin, and a hash of each."""
    blank = np.concatenate([[True], (codes == 32) | ((codes >= 9) & (codes <= 13)), [True]])
    begins, ends = np.flatnonzero(blank[:-1] & ~blank[1:]), np.flatnonzero(~blank[:-1] & blank[1:])
    return begins, _range_hashes(codes.astype(np.uint64) + np.uint64(1))(begins, ends)


def _matched_runs(mine: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    """Which of a text's runs a patience diff, repeated on what remains, matches with another text's."""
    matched = np.zeros(len(mine), bool)
    their_runs, their_place, their_times = np.unique(theirs, return_index=True, return_counts=True)
    remaining = np.flatnonzero(np.isin(mine, their_runs))
    while len(remaining):
        runs, place, times = np.unique(mine[remaining], return_index=True, return_counts=True)
        other = np.searchsorted(their_runs, runs)
        # Where every run is repeated, its first places are matched.
        once = (times == 1) & (their_times[other] == 1)
        chosen = once if once.any() else np.ones(len(runs), bool)
        here, there = remaining[place[chosen]], their_place[other[chosen]]
        order = np.argsort(here)
        here, there = here[order], there[order]
        starts = np.concatenate([[True], (np.diff(here) != 1) | (np.diff(there) != 1)])
        for a, b in _in_order(list(zip(here[starts].tolist(), there[starts].tolist()))):
            if not matched[a]:
                length = min(len(mine) - a, len(theirs) - b)
                differ = np.flatnonzero(mine[a : a + length] != theirs[b : b + length])
                matched[a : a + (differ[0] if len(differ) else length)] = True
                back = min(a, b)
                differ = np.flatnonzero(mine[a - back : a] != theirs[b - back : b])
                matched[a - back + (differ[-1] + 1 if len(differ) else 0) : a] = True
        remaining = remaining[~matched[remaining]]
    return matched


def _common_blocks(later: np.ndarray, earlier: np.ndarray, size: int) -> list[tuple[int, int]]:
    begins, words = _hashed_words(later)
    _, others = _hashed_words(earlier)
    if min(len(words), len(others)) < size:
        return []
    runs = []
    for values in (words, others):
        first = np.arange(len(values) - size + 1)
        runs.append(_range_hashes(values)(first, first + size))
    edges = np.flatnonzero(np.diff(_matched_runs(*runs).astype(np.int8), prepend=0, append=0))
    if not len(edges):
        return []
    characters = np.concatenate([[0], np.cumsum((later & 0xC0) != 0x80)])
    place = np.append(characters[begins], characters[-1])
    found: list[tuple[int, int]] = []
    for a, b in zip(edges[::2].tolist(), (edges[1::2] + size - 1).tolist()):
        begin, end = int(place[a]), int(place[b])
        # Matches that touch or overlap make one block.
        if found and begin <= found[-1][1]:
            begin = found.pop()[0]
        found.append((begin, end))
    return found


def common_blocks(later: str, earlier: str, block_words: int = BLOCK_WORDS) -> list[tuple[int, int]]:
    """Character ranges of `later` that `earlier` has too, each of at least so many words."""
    return _common_blocks(*(np.frombuffer(text.encode(), np.uint8) for text in (later, earlier)), block_words)


def _hashed_runs(texts: list[bytes], size: int) -> tuple[np.ndarray, ...]:
    """All runs of so many words: number of the text, smallest hash of a part, first word; and the hash function."""
    begins, words = _hashed_words(np.frombuffer(b" ".join(texts), np.uint8))
    hashes = _range_hashes(words)
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), begins, "right")
    part = (size + 1) // 2
    first = np.arange(max(0, len(begins) - part + 1))
    smallest, length = hashes(first, first + part), 1
    while length < size - part + 1 and len(smallest):
        step = min(length, size - part + 1 - length)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        length += step
    first = np.arange(max(0, len(begins) - size + 1))
    first = first[text[first] == text[first + size - 1]]
    return text[first], smallest[first], first, hashes


def _in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        begin = filled = 0
        for k, text in enumerate(batch.column("text")):
            filled += len(text.as_buffer())
            if filled >= CHUNK_BYTES or k == batch.num_rows - 1:
                yield batch.slice(begin, k + 1 - begin)
                begin, filled = k + 1, 0


def _table(docs: np.ndarray, **hashes: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(docs), *(pa.array(h.view(np.int64)) for h in hashes.values())],
                                      names=["doc_id", *hashes])


def _stretches(size: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_chunks(batches):
            text, part, first, hashes = _hashed_runs([t.as_buffer().to_pybytes() for t in batch.column("text")], size)
            begins = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (part[1:] != part[:-1])])[: len(text)])
            ends = np.append(begins[1:], len(text))[: len(begins)] - 1
            docs = batch.column("doc_id").to_numpy(zero_copy_only=False)
            yield _table(docs[text[begins]], part=part[begins], run=hashes(first[begins], first[ends] + size))

    return hashed


def _single_runs(size: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_chunks(batches):
            text, part, first, hashes = _hashed_runs([t.as_buffer().to_pybytes() for t in batch.column("text")], size)
            borders = np.searchsorted(text, np.arange(batch.num_rows + 1))
            parts = [p.values.to_numpy(zero_copy_only=False).view(np.uint64) for p in batch.column("parts")]
            asked = np.concatenate([np.isin(part[borders[k] : borders[k + 1]], p) for k, p in enumerate(parts)])
            docs = batch.column("doc_id").to_numpy(zero_copy_only=False)
            yield _table(docs[text[asked]], run=hashes(first[asked], first[asked] + size))

    return hashed


def _align(block_words: int):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = lambda text: np.frombuffer(text.as_buffer(), np.uint8)
        for batch in batches:
            rows = [(doc, *block) for doc, later, earlier in zip(
                batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("earlier_text"))
                for block in _common_blocks(codes(later), codes(earlier), block_words)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[k] for row in rows], pa.int64()) for k in range(3)], names=["doc_id", "begin", "end"])

    return align


def _with_earlier(runs: DataFrame, holders: DataFrame, key: list[str]) -> DataFrame:
    """Each document with the first that has one of its runs."""
    shared = materialize(holders.filter("earlier != last").drop("last"), "shared-runs")
    return runs.join(shared, key).filter("doc_id != earlier").select("doc_id", "earlier").distinct()


def _overlapping(texts: DataFrame, block_words: int) -> DataFrame:
    """Pairs doc_id and earlier, so that every run a document repeats is in one of its earlier documents."""
    ends = F.min("doc_id").alias("earlier"), F.max("doc_id").alias("last")
    stretches = materialize(texts.mapInArrow(_stretches(block_words), "doc_id long, part long, run long"), "stretches",
                            TEXT_ROWS)
    holders = materialize(stretches.groupBy("part", "run").agg(*ends), "first-stretches")
    # The first document of each stretch stands for all that have it.
    differing = holders.groupBy("part").agg(F.min("earlier").alias("a"), F.max("earlier").alias("b")).filter("a != b")
    parts = materialize(
        holders.join(materialize(differing.select("part"), "shared-parts"), "part", "left_semi")
        .groupBy(F.col("earlier").alias("doc_id")).agg(F.collect_set("part").alias("parts")), "parts-to-compare")
    single = materialize(
        texts.join(parts, "doc_id").mapInArrow(_single_runs(block_words), "doc_id long, run long"), "single-runs",
        TEXT_ROWS)
    return _with_earlier(stretches, holders, ["part", "run"]).union(
        _with_earlier(single, single.groupBy("run").agg(*ends), ["run"])).distinct()


def repeated_blocks(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per document with blocks to cut, the ranges that stay: doc_id, kept (begin, length) and n_blocks.

    Places count characters from 0.
    """
    texts = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    pairs = materialize(_overlapping(texts, block_words), "overlapping-documents")
    involved = materialize(pairs.select("doc_id").union(pairs.select("earlier")).distinct(), "overlapping-documents")
    involved = materialize(texts.join(broadcast_if_small(involved), "doc_id", "left_semi"), "overlapping-texts")
    # Both joins read the texts by doc_id, without renamed columns, so that Spark shuffles them once for both.
    later, first = involved.alias("later"), involved.alias("first")
    blocks = (pairs.join(later, pairs["doc_id"] == F.col("later.doc_id")).join(first, F.col("earlier") == F.col("first.doc_id"))
              .select(pairs["doc_id"], F.col("later.text").alias("text"), F.col("first.text").alias("earlier_text"))
              .mapInArrow(_align(block_words), "doc_id long, begin long, end long"))
    # Blocks found against several earlier documents may overlap.
    gaps = F.expr("""aggregate(blocks, named_struct('at', 0L, 'kept', CAST(array() AS array<struct<begin:bigint,length:bigint>>)),
        (done, b) -> named_struct('at', greatest(done.at, b.end), 'kept', IF(b.begin > done.at,
            array_append(done.kept, named_struct('begin', done.at, 'length', b.begin - done.at)), done.kept)))""")
    return materialize(
        blocks.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("blocks"))
        .select("doc_id", F.size("blocks").alias("n_blocks"), gaps.alias("gaps"))
        .select("doc_id", "n_blocks", F.col("gaps.at").alias("rest"), F.col("gaps.kept").alias("kept")), "kept-ranges", TEXT_ROWS)


def remove_repeated_blocks(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Cut from each text the long blocks that an earlier document (smaller doc_id) has.

    Every input row and column stays, in `text` only the cut blocks go, and the
    column removed_chars tells how many characters that were.  Texts without
    such a block, null texts and rows without an id are unchanged.  Rows that
    repeat one doc_id are the same document and are not compared.
    """
    kept = repeated_blocks(docs, block_words).select(F.col("doc_id").alias("_cut_id"), "kept", "rest")
    pieces = F.transform("kept", lambda k: F.substring(docs["text"], k["begin"].cast("int") + 1, k["length"].cast("int")))
    rest = F.substring(docs["text"], F.col("rest").cast("int") + 1, F.length(docs["text"]))
    text = F.when(F.col("_cut_id").isNull(), docs["text"]).otherwise(F.concat(F.array_join(pieces, ""), rest))
    others = [text.alias("text") if name == "text" else docs[name] for name in docs.columns if name != "removed_chars"]
    return docs.join(broadcast_if_small(kept), docs["doc_id"] == kept["_cut_id"], "left").select(
        *others, F.coalesce(F.length(docs["text"]) - F.length(text), F.lit(0)).cast("long").alias("removed_chars"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus without passages of fifty or more words that an earlier document has."""
    return remove_repeated_blocks(read_table(spark, data_dir, "documents")).select("doc_id", "text", "removed_chars")
