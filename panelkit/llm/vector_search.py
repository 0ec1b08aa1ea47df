"""Approximate nearest neighbours by inner product in a hierarchical k-means tree.

The tree is fitted on a bounded sample, then every vector is assigned to a leaf.
A search walks the tree best bin first: a priority queue holds the children of all
nodes opened so far, and the one whose centre has the largest inner product with
the query is opened next.  How many leaves a search visits is calibrated: for a
fixed set of queries the true neighbours are found over all vectors, and visits
widen until the wanted share of those neighbours lies in the leaves visited.  A search
goes on beyond that until its leaves hold enough vectors for a full answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelkit.llm.tables import materialize, read_table

NEIGHBOURS = 20
#: The tree is fitted on at most this many vectors.
SAMPLE_VECTORS = 20_000
BRANCHES = 8
#: Sending a query to a leaf costs about as much as comparing it with this many vectors.
LEAF_VECTORS = 1_024
#: The visits of a search are calibrated with at most this many queries.
CALIBRATION_QUERIES = 256
RECALL = 0.98
#: Most vectors, and most queries, that one search task compares at a time.
CELL_ROWS = 8_192
#: Vectors that a task sends on at a time, as each is copied for every leaf that has to compare it.
SENT_ROWS = 4_096
_SALTS = 64


class KMeansTree:
    """Nodes hold their children's centres; leaves are numbered from 0."""

    def __init__(self, sample: np.ndarray, leaves: int) -> None:
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []  # a node's number, or -1 - leaf
        self.leaves = 0
        self._random = np.random.default_rng(7)
        self.root = self._build(sample, max(1.0, len(sample) / leaves))

    def _build(self, points: np.ndarray, leaf_size: float) -> int:
        groups = self._split(points) if len(points) > leaf_size else []
        if len(groups) < 2:
            self.leaves += 1
            return -self.leaves
        node = len(self.centres)
        self.centres.append(np.array([points[g].mean(axis=0) for g in groups]))
        self.children.append([])
        self.children[node] = [self._build(points[g], leaf_size) for g in groups]
        return node

    def _split(self, points: np.ndarray) -> list[np.ndarray]:
        centres = points[self._random.choice(len(points), min(BRANCHES, len(points)), replace=False)]
        for _ in range(8):
            nearest = _nearest_centre(points, centres)
            centres = np.array([points[nearest == k].mean(axis=0) for k in np.unique(nearest)])
        nearest = _nearest_centre(points, centres)
        return [np.flatnonzero(nearest == k) for k in np.unique(nearest)]

    def assign(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        leaf = np.zeros(len(points), dtype=np.int64)
        todo = [(self.root, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                leaf[rows] = -1 - node
            elif len(rows):
                nearest = _nearest_centre(points[rows], self.centres[node])
                todo += [(child, rows[nearest == k]) for k, child in enumerate(self.children[node])]
        return leaf

    def visit(self, query: np.ndarray, leaves: int, sizes: dict[int, int] | None = None, vectors: int = 0) -> list[int]:
        """The leaves of a best-bin-first search: so many, and more until they hold so many vectors."""
        queue = [(0.0, self.root)]
        found: list[int] = []
        while queue and (len(found) < leaves or vectors > 0):
            _, node = heappop(queue)
            if node < 0:
                found.append(-1 - node)
                vectors -= (sizes or {}).get(-1 - node, 0)
                continue
            for score, child in zip((self.centres[node] @ query).tolist(), self.children[node]):
                heappush(queue, (-score, child))
        return found


def _nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres * centres).sum(axis=1) - 2 * points @ centres.T, axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors as rows of doubles."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 1)


def _best(queries: np.ndarray, vectors: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the rows of its largest inner products and these products."""
    for begin in range(0, len(queries), 256):
        block = queries[begin : begin + 256]
        scores = block @ vectors.T
        take = min(most, len(vectors))
        for query, row in zip(block, np.argpartition(-scores, take - 1, axis=1)[:, :take]):
            # Row by row, so that a product does not depend on what stands beside it.
            yield row, (vectors[row] * query).sum(axis=1)


def _results(queries, vectors: np.ndarray, scores: np.ndarray) -> pa.Table:
    return pa.table({"query": pa.array(queries, pa.int64()), "vector": pa.array(vectors, pa.int64()),
                     "score": pa.array(scores, pa.float64())})


def _usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Vectors that take part: of the commonest length, finite and not zero, with a digest of 128 bits."""
    kind = vectors.schema[vector_column].dataType.simpleString()
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"),
                          F.col(vector_column).cast(kind if kind == "array<float>" else "array<double>").alias("embedding")).filter(
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0))
    lengths = rows.groupBy(F.size("embedding").alias("length")).count()
    common = lengths.agg(F.max_by("length", F.struct("count", "length"))).first()[0]
    return rows.filter(F.size("embedding") == F.lit(common)).withColumns(
        {"digest": F.xxhash64("embedding"), "check": F.xxhash64(F.lit("check"), "embedding")})


def _equal_vectors(rows: DataFrame, most: int) -> DataFrame:
    """One row per different vector, known by its digest: its smallest id and its `most` smallest ids.

    Of equal vectors only those can be among a query's neighbours, since ties go
    to smaller ids.  A first pass over salted groups keeps a hot vector's rows apart.
    """
    def smallest(frame: DataFrame, *keys: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("vec_id"))
        return frame.withColumn("place", place).filter(F.col("place") <= most).drop("place")

    salted = rows.select("vec_id", "digest", "check").distinct().withColumn("salt", F.pmod(F.xxhash64("vec_id"), F.lit(_SALTS)))
    return (smallest(smallest(salted, "digest", "check", "salt"), "digest", "check").groupBy("digest", "check")
            .agg(F.min("vec_id").alias("vector"), F.sort_array(F.collect_list("vec_id")).alias("ids")))


def _visits_needed(queries: DataFrame, index: DataFrame, tree: KMeansTree, neighbours: int, recall: float) -> int:
    """How many leaves a search must visit to find the wanted share of true neighbours."""
    asked = queries.orderBy(F.xxhash64("vector"), "vector").limit(CALIBRATION_QUERIES).collect()
    if not asked:
        return 1
    ids = np.array([row.vector for row in asked])
    points = np.array([row.embedding for row in asked])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = batch.column("leaf").to_numpy()
                for query, (rows, scores) in zip(ids, _best(points, _matrix(batch.column("embedding")), neighbours)):
                    yield from _results([query] * len(rows), leaves[rows], scores).to_batches()

    near = index.select("leaf", "embedding").mapInArrow(compare, "query long, vector long, score double")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    true = near.withColumn("place", place).filter(F.col("place") <= neighbours).select("query", "vector").collect()
    order = {query: {leaf: k for k, leaf in enumerate(tree.visit(point, tree.leaves), 1)}
             for query, point in zip(ids.tolist(), points)}
    needed = sorted(order[row.query][row.vector] for row in true)
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))) - 1)]


def _search_cell(neighbours: int):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not vectors.num_rows or not queries.num_rows:
            return _results([], np.array([]), np.array([]))
        vectors, queries = vectors.combine_chunks(), queries.combine_chunks()
        ids, asked = vectors.column("vector").to_numpy(), queries.column("vector").to_numpy()
        found = list(_best(_matrix(queries.column("embedding").chunk(0)), _matrix(vectors.column("embedding").chunk(0)),
                           neighbours))
        rows = np.concatenate([row for row, _ in found])
        return _results(np.repeat(asked, [len(row) for row, _ in found]), ids[rows],
                        np.concatenate([scores for _, scores in found]))

    return search


def _by_leaf(frame: DataFrame) -> dict[int, int]:
    """How many rows each leaf has; there are as many leaves as the tree has."""
    return {row.leaf: row["count"] for row in frame.groupBy("leaf").count().collect()}


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS, recall: float = RECALL,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The vectors with the largest inner product for each query, other than the query itself.

    `queries` is a part of `vectors`.  Returns query_id, rank from 1, vec_id and
    score, the exact inner product in double precision; equal scores rank by
    vec_id.  At least the share `recall` of true neighbours is found.  Null and zero
    vectors, vectors with null or non-finite components or of another than the
    commonest length, and rows without an id take no part.
    """
    spark = vectors.sparkSession
    usable = _usable(vectors, id_column, vector_column)
    # A query may find itself, so one more neighbour is looked up.
    equal = materialize(_equal_vectors(usable, neighbours + 1), "equal-vectors")
    distinct = materialize(
        usable.join(equal.select(F.col("vector").alias("vec_id"), "digest", "check"), ["vec_id", "digest", "check"])
        .dropDuplicates(["vec_id", "digest", "check"]).select(F.col("vec_id").alias("vector"), "embedding"), "vectors")
    asked = _usable(queries, id_column, vector_column).select(F.col("vec_id").alias("query_id"), "digest", "check").distinct()
    named = materialize(asked.join(equal, ["digest", "check"]).select("query_id", "vector"), "queries")
    points = materialize(distinct.join(named.select("vector").distinct(), "vector"), "query-vectors")

    total = distinct.count()
    sample = distinct.orderBy(F.xxhash64("vector"), "vector").limit(SAMPLE_VECTORS).select("embedding").toArrow()
    sample = _matrix(sample.column(0).combine_chunks()) if total else np.zeros((1, 1))
    tree = KMeansTree(sample, max(1, min(total // LEAF_VECTORS, SAMPLE_VECTORS // 8)))
    shared = spark.sparkContext.broadcast(tree)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = shared.value.assign(_matrix(batch.column("embedding")))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=[*batch.schema.names, "leaf"])

    numbers = distinct.schema["embedding"].dataType.simpleString()
    schema = f"vector long, embedding {numbers}, leaf long"
    index = materialize(distinct.select("vector", "embedding").mapInArrow(assign, schema), "vector-index")
    visits = _visits_needed(points, index, tree, neighbours + 1, recall)
    held = _by_leaf(index)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [shared.value.visit(query, visits, held, neighbours + 1) for query in _matrix(batch.column("embedding"))]
            if leaves:
                asked = np.repeat(batch.column("vector").to_numpy(), [len(x) for x in leaves])
                yield pa.RecordBatch.from_arrays([pa.array(asked), pa.array(np.concatenate(leaves).astype(np.int64))],
                                                 names=["vector", "leaf"])

    routed = materialize(points.mapInArrow(route, "vector long, leaf long"), "routed-queries")
    cells = lambda counts: {leaf: -(-n // CELL_ROWS) for leaf, n in counts.items()}
    sizes = spark.sparkContext.broadcast((cells(held), cells(_by_leaf(routed))))

    def deal(own: int):
        """Give each row a cell of its leaf, and copy it to every cell of the other side."""
        def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaves, ids = batch.column("leaf").to_pylist(), batch.column("vector").to_pylist()
                rows, cells = [], []
                for row, (leaf, key) in enumerate(zip(leaves, ids)):
                    mine = hash(key) % sizes.value[own].get(leaf, 1)
                    for other in range(sizes.value[1 - own].get(leaf, 0)):
                        rows.append(row)
                        cells.append(f"{leaf}:{mine}:{other}" if own == 0 else f"{leaf}:{other}:{mine}")
                for begin in range(0, len(rows), SENT_ROWS):
                    part = batch.take(pa.array(rows[begin : begin + SENT_ROWS], pa.int64()))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("vector"), part.column("embedding"), pa.array(cells[begin : begin + SENT_ROWS])],
                        names=["vector", "embedding", "cell"])
        return copy

    cell = f"vector long, embedding {numbers}, cell string"
    near = (index.mapInArrow(deal(0), cell).groupBy("cell")
            .cogroup(routed.join(points, "vector").select("vector", "embedding", "leaf").mapInArrow(deal(1), cell).groupBy("cell"))
            .applyInArrow(_search_cell(neighbours + 1), "query long, vector long, score double"))
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vector"))
    found = materialize(near.withColumn("place", best).filter(F.col("place") <= neighbours + 1)
                        .select(F.col("query"), F.col("vector").alias("neighbour"), "score")
                        .join(equal.select(F.col("vector").alias("neighbour"), "ids"), "neighbour")
                        .select("query", "score", F.explode("ids").alias("vec_id")), "neighbours")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    found = found.withColumn("place", place).filter(F.col("place") <= neighbours + 1).drop("place")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (named.select("query_id", "vector").join(found, F.col("vector") == F.col("query"))
            .filter("query_id != vec_id").select("query_id", rank.alias("rank"), "vec_id", "score")
            .filter(F.col("rank") <= neighbours))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours of every embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))
