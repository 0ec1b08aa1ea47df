"""Set-similarity join of documents on word shingles, filtered under several token orders.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 0.8.  In any order of all shingles, two such sets share
one of their first ``size - ceil(0.8 * size) + 1`` members (their prefix).  Three
orders are used.  All put shingles of few documents first and differ in how
they arrange equally frequent ones; a pair must share a prefix member under
each order before its sets are compared.

How often each shingle occurs is counted over the whole corpus.  The count
travels as packed arrays, one per block of documents and hash bucket, because
one row per shingle would take several times the corpus on disk.  What documents
share returns packed too, one row per bucket and slice of the documents, as a
document's shingles lie in ever more buckets when the corpus grows.  A shingle
that only one document has can link nothing, so a document whose prefix holds
only such shingles is settled there and then.

Large groups of near copies are not expanded into all pairs.  Every document is
first compared with one leader for each of its prefix shingles; after that only
documents that are still in different components are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.components import connected_components
from panelkit.llm.shingles import Shingler, mix
from panelkit.llm.tables import TEXT_ROWS, materialize, read_table

BLOCK_SHINGLES = 1_000_000
BUCKET_SHINGLES = 1_000_000
MAX_BUCKETS = 1 << 15
#: A shingle in at least this share of documents is counted apart from the rest; a
#: corpus with S shingles a document has at most S / HOT_SHARE of them.
HOT_SHARE = 0.005
HOT_CODE = 127


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Document ids with their shingle sets, in blocks of bounded size."""
    shingler = Shingler()
    ids: list[int] = []
    sets: list[np.ndarray] = []
    size = 0
    for batch in batches:
        keys = batch.column(0).to_pylist()
        texts = (text.as_py() for text in batch.column(1).cast(pa.binary()))
        for key, found in zip(keys, shingler.sets(texts)):
            ids.append(key)
            sets.append(found)
            size += len(found)
            if size >= BLOCK_SHINGLES:
                yield ids, sets
                ids, sets, size = [], [], 0
    if ids:
        yield ids, sets


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document its set's size and digest; per block the shingles that many documents have."""
    for ids, sets in _blocks(batches):
        sizes = [len(s) for s in sets]
        first = [int(np.bitwise_xor.reduce(mix(s))) if len(s) else 0 for s in sets]
        second = [int(np.sum(s, dtype=np.uint64)) if len(s) else 0 for s in sets]
        tokens, counts = np.unique(np.concatenate(sets), return_counts=True)
        often = counts >= max(4, HOT_SHARE / 2 * len(ids))
        tokens, counts = tokens[often].view(np.int64), counts[often]
        none = [None] * len(tokens)
        yield pa.RecordBatch.from_arrays([
            pa.array(ids + none, pa.int64()),
            pa.array(sizes + counts.tolist(), pa.int64()),
            pa.array(np.concatenate([np.array(first, np.uint64).view(np.int64), tokens])),
            pa.array(np.concatenate([np.array(second, np.uint64).view(np.int64), np.zeros(len(none), np.int64)])),
            pa.array([False] * len(ids) + [True] * len(none)),
        ], names=["doc_id", "size", "digest_a", "digest_b", "is_shingle"])


def _bucketed(hot: np.ndarray, buckets: int):
    """Pack each block's shingles by bucket: 40 bits of each, in document order."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _blocks(batches):
            known = [i for i, doc in enumerate(ids) if doc is not None and len(sets[i])]
            if not known:
                continue
            docs = np.array([ids[i] for i in known], dtype=np.int64)
            tokens = np.concatenate([sets[i] for i in known])
            owner = np.repeat(np.arange(len(known)), [len(sets[i]) for i in known])
            target = ((tokens >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)
            if len(hot):
                place = np.minimum(np.searchsorted(hot, tokens), len(hot) - 1)
                target[hot[place] == tokens] += buckets
            order = np.argsort(target.astype(np.uint16), kind="stable")
            tokens, owner, target = tokens[order], owner[order], target[order]
            edges = np.flatnonzero(np.diff(target, prepend=-1, append=-1))
            for begin, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
                held, counts = np.unique(owner[begin:end], return_counts=True)
                part = tokens[begin:end]
                yield pa.RecordBatch.from_arrays([
                    pa.array([int(target[begin])], pa.int32()),
                    pa.array([docs[0]], pa.int64()),
                    pa.array([part.astype(np.uint32).tobytes()], pa.binary()),
                    pa.array([(part >> np.uint64(32)).astype(np.uint8).tobytes()], pa.binary()),
                    pa.array([docs[held].tobytes()], pa.binary()),
                    pa.array([counts.astype(np.uint32).tobytes()], pa.binary()),
                ], names=["bucket", "spread", "low", "high", "docs", "counts"])

    return pack


def _shared(buckets: int):
    """Of one bucket's shingles, those that several documents have, packed by slice of the documents.

    A shingle becomes a long that sorts by frequency first, then by hash.
    """

    def find(table: pa.Table) -> pa.Table:
        bucket = table.column("bucket").to_numpy().astype(np.int64)
        home = np.repeat(bucket % buckets, pc.binary_length(table.column("high")).to_numpy())
        joined = {name: b"".join(table.column(name).to_pylist()) for name in ("low", "high", "docs", "counts")}
        tokens = np.frombuffer(joined["low"], np.uint32).astype(np.int64)
        tokens |= np.frombuffer(joined["high"], np.uint8).astype(np.int64) << 32
        docs = np.repeat(np.frombuffer(joined["docs"], np.int64), np.frombuffer(joined["counts"], np.uint32))
        if bucket[0] >= buckets:
            code = np.full(len(tokens), HOT_CODE, np.int64)
        else:
            _, inverse, counts = np.unique(tokens, return_inverse=True, return_counts=True)
            code = np.minimum(np.log2(counts) * 4, HOT_CODE - 1).astype(np.int64)[inverse]
        several = code > 0
        tokens, docs = (code << 56 | home << 40 | tokens)[several], docs[several]
        part = (docs ^ docs >> 15) % buckets  # as _slice does
        order = np.argsort(part, kind="stable")
        tokens, docs, part = tokens[order], docs[order], part[order]
        begins = np.flatnonzero(np.diff(part, prepend=-1))
        runs = np.union1d(begins, np.flatnonzero(np.diff(docs)) + 1)
        lists = lambda edges, values: pa.ListArray.from_arrays(
            pa.array(np.append(edges, len(values)), pa.int32()), pa.array(values, pa.int64()))
        held = np.searchsorted(runs, begins)
        return pa.table({
            "slice": pa.array(part[begins], pa.int64()), "docs": lists(held, docs[runs]),
            "counts": lists(held, np.diff(runs, append=len(docs))), "tokens": lists(begins, tokens)})

    return find


def _slice(column: str, slices: int) -> Column:
    """The slice that a document belongs to."""
    return F.pmod(F.col(column).bitwiseXOR(F.shiftright(column, 15)), F.lit(slices).cast("long"))


def _prefixes(shared: pa.Table, classes: pa.Table) -> pa.Table:
    """The prefix under three orders of each document in a slice that can have links.

    Shingles that only one document has are left out.
    """
    docs, counts, tokens = (pc.list_flatten(shared.column(c)).to_numpy() for c in ("docs", "counts", "tokens"))
    docs = np.repeat(docs, counts)
    order = np.lexsort((tokens, docs))
    docs, tokens = docs[order], tokens[order]
    # Rows repeated with one id bring the same shingles again.
    fresh = np.ones(len(docs), bool)
    fresh[1:] = (docs[1:] != docs[:-1]) | (tokens[1:] != tokens[:-1])
    docs, tokens = docs[fresh], tokens[fresh]
    scattered = mix(tokens.view(np.uint64))
    frequency = tokens >> 56 << 56
    second = frequency | (scattered >> np.uint64(8)).view(np.int64)
    third = frequency | (mix(scattered) >> np.uint64(8)).view(np.int64)

    ids, sizes = classes.column("doc_id").to_numpy(), classes.column("size").to_numpy()
    begins, ends = np.searchsorted(docs, ids), np.searchsorted(docs, ids, "right")
    linked = 10 * (ends - begins) >= 8 * sizes
    found = {name: [] for name in ("reach", "first", "second", "third", "tokens")}
    for size, begin, end in zip(*(x[linked].tolist() for x in (sizes, begins, ends))):
        own, alone = tokens[begin:end], size - (end - begin)
        take = size - -(-8 * size // 10) + 1 - alone
        # The smaller of two linked sets shares a member even of this shorter prefix.
        found["reach"].append(size - -(-8 * size // 9) + 1 - alone)
        found["first"].append(own[:take])
        found["second"].append(own[np.argsort(second[begin:end], kind="stable")[:take]])
        found["third"].append(own[np.argsort(third[begin:end], kind="stable")[:take]])
        found["tokens"].append(own)
    return pa.table({"doc_id": pa.array(ids[linked], pa.int64()), "size": pa.array(sizes[linked], pa.int64())} | {
        name: pa.array(values, pa.int64() if name == "reach" else pa.list_(pa.int64()))
        for name, values in found.items()})


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Of the pairs (a, b), those that pass the other orders' filters and are similar enough."""
    side = lambda name, *columns: sets.select(
        F.col("doc_id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))
    near = (
        pairs.join(side("a", "size", "second", "third"), "a").join(side("b", "size", "second", "third"), "b")
        .filter("10 * least(size_a, size_b) >= 8 * greatest(size_a, size_b)")
        .filter(F.arrays_overlap("second_a", "second_b") & F.arrays_overlap("third_a", "third_b"))
        .select("a", "b", "size_a", "size_b"))
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return (
        near.join(side("a", "tokens"), "a").join(side("b", "tokens"), "b")
        .select("a", "b", "size_a", "size_b", common.alias("common"))
        .filter("100 * common >= 80 * (size_a + size_b - common)").select("a", "b"))


def _links(sets: DataFrame) -> DataFrame:
    """Links that connect every component of similar sets; not every link inside one."""
    entries = materialize(
        sets.select("doc_id", "size", "reach", F.size("tokens").alias("shared"),
                    F.posexplode("first").alias("place", "token")), "prefixes")
    leaders = entries.groupBy("token").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).filter("n > 1")
    spokes = (
        entries.join(leaders, "token").filter("doc_id != b")
        .select(F.col("doc_id").alias("a"), "b").distinct())
    found = materialize(_verified(spokes, sets), "links")
    component = connected_components(found)

    placed = entries.join(component, entries.doc_id == component.node, "left").select(
        "token", "doc_id", "size", (F.col("shared") - F.col("place")).alias("left"),
        (F.col("place") < F.col("reach")).alias("indexed"),
        F.coalesce("component", "doc_id").alias("component"))
    # Where a shingle's documents lie in several components, only pairs across them are open.
    largest = (
        placed.groupBy("token", "component").agg(F.count("*").alias("n"))
        .groupBy("token").agg(F.max_by("component", "n").alias("largest"), F.count("*").alias("components"))
        .filter("components > 1").drop("components"))
    open_entries = materialize(
        placed.join(largest, "token").withColumn("apart", F.col("component") != F.col("largest")).drop("largest"),
        "open-prefixes")
    small = open_entries.filter("indexed").alias("s")
    big = open_entries.alias("g")
    # From their first common shingle on, both sets must have enough members left.
    fits = F.expr("""s.token = g.token and s.component != g.component
                     and 180 * least(s.left, g.left) >= 80 * (s.size + g.size)
                     and (s.size < g.size or s.size = g.size and s.doc_id < g.doc_id)""")
    pairs = (
        small.filter("apart").join(big, fits).select(F.col("s.doc_id").alias("a"), F.col("g.doc_id").alias("b"))
        .union(small.filter("not apart").join(big.filter("apart"), fits)
               .select(F.col("s.doc_id").alias("a"), F.col("g.doc_id").alias("b"))).distinct())
    return found.union(_verified(pairs, sets))


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of 0.8 or more.

    Returns one row per input row: doc_id, n_shingles (size of its set) and
    component_id, the smallest doc_id reachable over links, itself included.  A
    null, empty or white-space text has no shingles and links with nothing.  A
    row with a null id has a null component.  Rows repeated with one id and text
    each give a row.  Other columns are ignored; an empty table gives no rows.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    described = materialize(
        texts.mapInArrow(_describe, "doc_id long, size long, digest_a long, digest_b long, is_shingle boolean"),
        "shingle-sets", TEXT_ROWS)
    sizes = described.filter("not is_shingle").drop("is_shingle")
    totals = sizes.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    hot = (
        described.filter("is_shingle").groupBy("digest_a").agg(F.sum("size").alias("n"))
        .filter(F.col("n") >= max(4.0, HOT_SHARE * totals[0])).select("digest_a"))
    hot = np.sort(np.array([row[0] for row in hot.toLocalIterator()], dtype=np.int64).view(np.uint64))
    buckets = min(MAX_BUCKETS, max(12, totals[1] // BUCKET_SHINGLES))

    # Equal sets form one class, which its smallest id stands for.
    same_set = ["size", "digest_a", "digest_b"]
    classes = materialize(
        sizes.filter("size > 0").groupBy(same_set).agg(F.min("doc_id").alias("first_id")), "equal-sets")
    packed = texts.mapInArrow(
        _bucketed(hot, buckets), "bucket int, spread long, low binary, high binary, docs binary, counts binary")
    # Rows of frequent shingles need no counting, so they are dealt by block.
    frequent = F.col("bucket") >= buckets
    shared = packed.groupBy(
        F.least("bucket", F.lit(buckets)).alias("group"), F.when(frequent, F.col("spread")).otherwise(0).alias("part")
    ).applyInArrow(_shared(buckets), "slice long, docs array<long>, counts array<long>, tokens array<long>")
    firsts = classes.filter("first_id is not null").select(
        _slice("first_id", buckets).alias("slice"), F.col("first_id").alias("doc_id"), "size")
    sets = materialize(
        shared.groupBy("slice").cogroup(firsts.groupBy("slice")).applyInArrow(
            _prefixes, """doc_id long, size long, reach long, first array<long>, second array<long>,
                          third array<long>, tokens array<long>"""), "open-sets", TEXT_ROWS)
    component = connected_components(_links(sets))
    named = materialize(
        classes.join(component, classes.first_id == component.node, "left")
        .select(*same_set, F.coalesce("component", "first_id").alias("component_id")), "components")
    return sizes.join(named, same_set, "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the corpus with the group of near copies it belongs to."""
    return similar_documents(read_table(spark, data_dir, "documents"))
