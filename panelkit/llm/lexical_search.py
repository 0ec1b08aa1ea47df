"""Ranked search for texts that share terms with a document, exact to the last place.

A document scores the summed weights of the terms it shares with a query, more for
repeated terms and less in long documents.  The index follows posting lists:

* Documents are indexed in segments, the slices of the table that one task reads.  Within
  a segment each term's posting list is cut into blocks of similar documents.
* A block keeps its coordinatewise maximum: for each term the largest contribution that
  any of its documents has.  What a query scores against this summary is an upper bound
  for all documents of the block, so a block is skipped only if none can be among the best.
* A first look at the documents with a query's rarest terms gives a score that the best
  ones reach.  Lists of common terms that cannot reach it on their own are not needed.

Queries are answered in sets of bounded size, each in a pass over all documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelkit.llm.tables import materialize, read_table

BEST = 10
#: Queries answered in one pass: at most so many, and so many query-term pairs unless it is a single query.
SET_QUERIES = 256
SET_CELLS = 2_000_000
#: Documents with a query's rarest terms that set the first threshold: about this many.
FIRST_DOCUMENTS = 200
SEGMENT_DOCUMENTS = 8_192
SIMILAR_GROUPS = 16
BLOCK_DOCUMENTS = 64
#: Numbers handled at a time while blocks are summarised, and text bytes while terms are cut.
SLICE_VALUES = 1_000_000
#: Share of a term's weight that depends on the document's length, in hundredths.
LENGTH_SHARE = 75

_TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_BREAK = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
_VECTORS = "row long, doc_id long, n long, terms array<int>, counts array<int>"


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """A text's terms in lists of bounded length: runs of ASCII letters, digits and other characters, A-Z lowered."""
    begin = 0
    while begin < len(text):
        cut = _BREAK.search(text, begin + SLICE_VALUES)
        end = cut.start() if cut else len(text)
        yield _TERM.findall(text[begin:end].lower())
        begin = end


class QuerySet:
    """Queries by number, and how much each of their terms weighs."""

    def __init__(self, queries: list[Counter]) -> None:
        self.number = {term: k for k, term in enumerate(sorted(set().union(*queries)))}
        self.repeats = np.zeros((len(queries), len(self.number)), np.int64)
        for query, row in zip(queries, self.repeats):
            for term, times in query.items():
                row[self.number[term]] = times
        # Tasks work with the sizes that are set where the search is started.
        self.segment_documents, self.block_documents, self.slice_values = SEGMENT_DOCUMENTS, BLOCK_DOCUMENTS, SLICE_VALUES

    def weigh(self, totals, terms: list) -> None:
        """Take over the corpus's counts: its documents and terms, and per term its documents and largest part."""
        self.documents, self.length = totals
        holders, largest = np.zeros((2, len(self.number)), np.int64)
        for term, found, part in terms:
            holders[term], largest[term] = found, part
        weight = [floor(1000 * log((2 * self.documents + 2) / (2 * int(n) + 1))) for n in holders]
        self.weights = self.repeats * np.array(weight, np.int64)
        self.holders = holders
        self.most = self.weights * largest
        # Rare terms first, as long as their documents stay few.
        order = np.argsort(np.where(holders, holders, np.iinfo(np.int64).max)[None] + (self.weights == 0) * 2**62, axis=1)
        before = np.cumsum(np.take_along_axis(np.broadcast_to(holders, order.shape), order, 1), 1)
        few = np.hstack([np.ones((len(order), 1), bool), before[:, :-1] < FIRST_DOCUMENTS])
        self.wanted = np.zeros(order.shape, bool)
        np.put_along_axis(self.wanted, order, few, 1)
        self.wanted &= (self.weights > 0) & (holders <= 20 * FIRST_DOCUMENTS)

    def require(self, thresholds: dict[int, int]) -> None:
        """Want only lists without which no document can reach its query's threshold."""
        self.least = np.array([max(1, thresholds.get(k, 1)) for k in range(len(self.weights))], np.int64)
        order = np.argsort(self.most, axis=1)
        reached = np.cumsum(np.take_along_axis(self.most, order, 1), 1) >= self.least[:, None]
        np.put_along_axis(self.wanted, order, reached, 1)
        self.wanted &= self.most > 0

    def parts(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The part of a term's weight that a document gets."""
        size = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * self.documents // self.length
        return 1_000_000_000 * counts // (1000 * counts + 8 * size)


def _part_sql(totals) -> str:
    documents, length = totals
    size = f"({100 - LENGTH_SHARE} + ({LENGTH_SHARE} * n * {documents}L) div {length}L)"
    return f"(1000000000L * held.counts) div (1000L * held.counts + 8 * {size})"


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of every run, one run after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _cut_terms(number: dict[bytes, int]):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, lengths = [], []
            for text in batch.column("text").cast(pa.binary()):
                counts: Counter = Counter()
                length = 0
                for words in terms_of(text.as_py() or b""):
                    counts.update(map(number.get, words))
                    length += len(words)
                counts.pop(None, None)
                found.append(counts)
                lengths.append(length)
            lists = [pa.array([list(part(c)) for c in found], pa.list_(pa.int32())) for part in (Counter.keys, Counter.values)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), pa.array(lengths, pa.int64()), *lists],
                                             names=["row", "doc_id", "n", "terms", "counts"])

    return cut


class _Segment:
    """Documents as runs of terms and of the parts they get."""

    def __init__(self, batch: pa.RecordBatch, queries: QuerySet) -> None:
        self.rows = batch.column("row").to_numpy()
        offsets = batch.column("terms").offsets.to_numpy()
        self.starts, self.sizes = offsets[:-1] - offsets[0], np.diff(offsets)
        self.terms = batch.column("terms").flatten().to_numpy()
        counts = batch.column("counts").flatten().to_numpy().astype(np.int64)
        self.owner = np.repeat(np.arange(len(self.rows)), self.sizes)
        self.parts = queries.parts(counts, batch.column("n").to_numpy()[self.owner])

    def scores(self, queries: QuerySet, asked: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """The score of each pair of a query and a document, every one with a term at least."""
        scores = [np.zeros(0, np.int64)]
        for begin in range(0, len(docs), 10_000):
            doc, query = docs[begin : begin + 10_000], asked[begin : begin + 10_000]
            at = _ragged(self.starts[doc], self.sizes[doc])
            values = queries.weights[np.repeat(query, self.sizes[doc]), self.terms[at]] * self.parts[at]
            scores.append(np.add.reduceat(values, np.cumsum(self.sizes[doc]) - self.sizes[doc]))
        return np.concatenate(scores)

    def groups(self) -> np.ndarray:
        """Which of a few documents, chosen evenly, each document is most like."""
        holds = np.flatnonzero(self.sizes)
        chosen = holds[:: max(1, -(-len(holds) // SIMILAR_GROUPS))]
        centres = np.zeros((int(self.terms.max()) + 1, len(chosen)), np.float32)
        for k, doc in enumerate(chosen):
            own = slice(self.starts[doc], self.starts[doc] + self.sizes[doc])
            centres[self.terms[own], k] = self.parts[own] / np.linalg.norm(self.parts[own])
        group = np.zeros(len(self.rows), np.int64)
        for begin in range(0, len(holds), 1024):
            docs = holds[begin : begin + 1024]
            at = _ragged(self.starts[docs], self.sizes[docs])
            near = np.add.reduceat(centres[self.terms[at]] * self.parts[at, None], np.cumsum(self.sizes[docs]) - self.sizes[docs])
            group[docs] = np.argmax(near, axis=1)
        return group


def _segments(batches: Iterator[pa.RecordBatch], queries: QuerySet) -> Iterator[_Segment]:
    """Documents with at least one of the queries' terms, so many at a time."""
    for batch in batches:
        held = batch.filter(pa.array(np.diff(batch.column("terms").offsets.to_numpy()) > 0))
        for begin in range(0, held.num_rows, queries.segment_documents):
            yield _Segment(held.slice(begin, queries.segment_documents), queries)


def _first_scores(shared):
    """The best scores among the documents with a query's rarest terms."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        for segment in _segments(batches, queries):
            at = np.flatnonzero(queries.wanted.any(0)[segment.terms])
            place, query = np.nonzero(queries.wanted[:, segment.terms[at]].T)
            pairs = np.unique(np.stack([query, segment.owner[at][place]]), axis=1)
            scores = segment.scores(queries, *pairs)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0], pa.int64()), pa.array(scores)], names=["query", "score"])

    return look


def _posting_blocks(shared):
    """Blocks of the wanted posting lists with their coordinatewise maxima."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        lists = queries.wanted.any(0)
        # Of a summary only terms are kept that a query asks for together with the list's own.
        width = -(-len(queries.wanted) // 64) * 64
        masks = [np.packbits(np.pad(used, ((0, width - len(used)), (0, 0))), axis=0).T.copy().view(np.uint64)
                 for used in (queries.wanted, queries.weights > 0)]
        for segment in _segments(batches, queries):
            at = np.flatnonzero(lists[segment.terms])
            group = segment.groups()[segment.owner[at]]
            order = np.lexsort((group, segment.terms[at]))
            at, group = at[order], group[order]
            term, doc = segment.terms[at], segment.owner[at]
            new = np.flatnonzero(np.concatenate([[True], (term[1:] != term[:-1]) | (group[1:] != group[:-1])])[: len(at)])
            sizes = np.diff(np.append(new, len(at)))
            place = np.arange(len(at)) - np.repeat(new, sizes)
            starts = np.flatnonzero(place % queries.block_documents == 0)
            block = np.cumsum(place % queries.block_documents == 0) - 1
            # Whole blocks are summarised together, as many as fit a slice.
            filled = np.cumsum(segment.sizes[doc]) // queries.slice_values
            edges = [0, *(np.flatnonzero(np.diff(filled[starts])) + 1).tolist(), len(starts)]
            for low, high in zip(edges, edges[1:]):
                if low == high:
                    continue
                begin, end = starts[low], starts[high] if high < len(starts) else len(at)
                members = doc[begin:end]
                entry = _ragged(segment.starts[members], segment.sizes[members])
                held = np.repeat(np.arange(begin, end), segment.sizes[members])
                together = np.zeros(len(entry), bool)
                for wanted, asked in zip(masks[0].T, masks[1].T):
                    together |= (wanted[term[held]] & asked[segment.terms[entry]]) != 0
                entry, held = entry[together], held[together]
                key = (block[held] - low) * len(lists) + segment.terms[entry]
                order = np.argsort(key, kind="stable")
                key, parts = key[order], segment.parts[entry][order]
                first = np.flatnonzero(np.diff(key, prepend=-1))
                summary = np.maximum.reduceat(parts, first)
                borders = np.searchsorted(key[first], np.arange(high - low + 1) * len(lists))
                doc_borders = np.append(starts[low:high], end) - begin
                as_lists = lambda edges, values: pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(term[starts[low:high]], pa.int32()), as_lists(doc_borders, segment.rows[members]),
                     as_lists(borders, (key[first] % len(lists)).astype(np.int32)), as_lists(borders, summary)],
                    names=["term", "docs", "terms", "most"])

    return build


def _open_documents(shared):
    """Queries and documents of the blocks whose bound reaches the query's threshold."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            block, query = np.nonzero(queries.wanted[:, batch.column("term").to_numpy()].T)
            borders, doc_borders = (batch.column(name).offsets.to_numpy() for name in ("terms", "docs"))
            terms, most, docs = (batch.column(name).values.to_numpy() for name in ("terms", "most", "docs"))
            for begin in range(0, len(block), 10_000):
                b, q = block[begin : begin + 10_000], query[begin : begin + 10_000]
                sizes = borders[b + 1] - borders[b]
                at = _ragged(borders[b], sizes)
                bound = np.add.reduceat(queries.weights[np.repeat(q, sizes), terms[at]] * most[at], np.cumsum(sizes) - sizes)
                b, q = b[bound >= queries.least[q]], q[bound >= queries.least[q]]
                sizes = doc_borders[b + 1] - doc_borders[b]
                pairs = np.unique(np.stack([np.repeat(q, sizes), docs[_ragged(doc_borders[b], sizes)]]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[1]), pa.array(pairs[0].astype(np.int32))], names=["row", "query"])

    return search


def _exact_scores(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                segment = _Segment(batch, shared.value)
                asked = batch.column("queries")
                docs = np.repeat(np.arange(batch.num_rows), np.diff(asked.offsets.to_numpy()))
                query = asked.flatten().to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query, pa.int32()), batch.column("doc_id").take(pa.array(docs)),
                     pa.array(segment.scores(shared.value, query, docs))], names=["query", "doc_id", "score"])

    return score


def _answer(texts: DataFrame, counted: list[Counter], best: int) -> DataFrame:
    """The best documents for a set of queries: query (its place in the list), rank, doc_id and score."""
    spark = texts.sparkSession
    queries = QuerySet(counted)
    vectors = materialize(texts.mapInArrow(_cut_terms(queries.number), _VECTORS), "term-vectors")
    totals = vectors.agg(F.count_if(F.col("n") > 0), F.greatest(F.sum("n"), F.lit(1))).first()
    totals = totals[0], totals[1] or 1
    queries.weigh(totals, vectors.select("n", F.explode(F.arrays_zip("terms", "counts")).alias("held")).groupBy(
        "held.terms").agg(F.count("*"), F.max(F.expr(_part_sql(totals)))).collect())

    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    first = vectors.mapInArrow(_first_scores(spark.sparkContext.broadcast(queries)), "query long, score long")
    queries.require({row.query: row.score for row in first.withColumn("place", place).filter(F.col("place") == best).collect()})
    shared = spark.sparkContext.broadcast(queries)
    blocks = materialize(vectors.mapInArrow(
        _posting_blocks(shared), "term int, docs array<long>, terms array<int>, most array<long>"), "posting-blocks")
    open_documents = blocks.mapInArrow(_open_documents(shared), "row long, query int").groupBy("row").agg(
        F.collect_set("query").alias("queries"))
    scores = vectors.join(open_documents, "row").mapInArrow(_exact_scores(shared), "query int, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return materialize(scores.filter("score > 0").withColumn("rank", rank).filter(F.col("rank") <= best), "best-documents")


def _query_sets(queries: DataFrame) -> Iterator[tuple[list, list[Counter]]]:
    """Ids and term counts of queries that have terms, in sets that one pass can answer."""
    ids: list = []
    counted: list[Counter] = []
    terms: set[bytes] = set()
    for item_id, text in queries.toLocalIterator():
        query = Counter(term for words in terms_of((text or "").encode()) for term in words)
        if query:
            if ids and (len(ids) == SET_QUERIES or len(terms | query.keys()) * (len(ids) + 1) > SET_CELLS):
                yield ids, counted
                ids, counted, terms = [], [], set()
            ids.append(item_id)
            counted.append(query)
            terms |= query.keys()
    if ids:
        yield ids, counted


def ranked_documents(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The highest-scoring documents for each query (item_id, text): item_id, rank from 1, doc_id and score.

    Only documents with a score above 0 are listed; equal scores rank by doc_id, null
    first.  Null texts have no terms, and queries without terms give no rows.  Repeated
    documents and repeated queries each count on their own.  Other columns are ignored.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for ids, counted in _query_sets(queries.select(F.col("item_id").cast("long"), "text")):
        names = docs.sparkSession.createDataFrame(list(enumerate(ids)), "query int, item_id long")
        found = found.union(_answer(texts, counted, best).join(F.broadcast(names), "query").select(
            "item_id", "rank", "doc_id", "score"))
    return found


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents closest to each benchmark item, to find where its text may have come from."""
    return ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
