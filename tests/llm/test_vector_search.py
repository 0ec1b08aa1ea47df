import numpy as np
from pyspark.sql import functions as F

from panelkit.llm.vector_search import nearest_neighbours


def test_neighbours_against_brute_force(spark):
    random = np.random.default_rng(1)
    centres = random.normal(size=(12, 8))
    vectors = {k: (centres[k % 12] + 0.3 * random.normal(size=8)).tolist() for k in range(3_000)}
    for k in range(0, 900, 3):
        vectors[k] = vectors[0]  # a large group of equal vectors
    odd = {5_000: None, 5_001: [], 5_002: [0.0] * 8, 5_003: [float("nan")] * 8, 5_004: [1.0] * 7 + [None], 5_005: [1.0]}
    rows = spark.createDataFrame([(k, v, "x") for k, v in (vectors | odd).items()],
                                 "vec_id long, embedding array<double>, rank string")
    found = {}
    for row in nearest_neighbours(rows, rows.filter("vec_id % 20 = 0"), neighbours=10).collect():
        found.setdefault(row.query_id, {})[row.rank] = (row.vec_id, row.score)
    ids, matrix = np.array(list(vectors)), np.array(list(vectors.values()))
    hits = 0
    for query in range(0, 3_000, 20):
        scores = (matrix * matrix[query]).sum(axis=1)
        best = [k for k in np.lexsort((ids, -scores)) if k != query][:10]
        assert sorted(found[query]) == list(range(1, 11))
        assert all(abs(scores[key] - score) < 1e-12 for key, score in found[query].values())
        hits += len(set(best) & {key for key, _ in found[query].values()})
    assert set(found) == set(range(0, 3_000, 20))
    assert hits >= 0.9 * 10 * len(found)


def test_a_small_far_off_group_gets_full_answers(spark):
    random = np.random.default_rng(4)
    near = random.normal(size=(4_000, 8)) + [20, 0, 0, 0, 0, 0, 0, 0]
    far = random.normal(size=(8, 8)) * 0.01 - [20, 0, 0, 0, 0, 0, 0, 0]
    rows = spark.createDataFrame(list(enumerate(np.vstack([far, near]).tolist())), "vec_id long, embedding array<double>")
    found = nearest_neighbours(rows.union(rows.limit(100)), rows.filter("vec_id < 8 OR vec_id % 200 = 0"))
    counts = {row.query_id: (row["count"], row.different) for row in found.groupBy("query_id").agg(
        F.count("*").alias("count"), F.countDistinct("vec_id").alias("different")).collect()}
    assert counts == {k: (20, 20) for k in [*range(8), *range(200, 4_008, 200)]}


def test_few_and_no_vectors(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 2.0])], "vec_id long, embedding array<float>")
    found = [tuple(row) for row in nearest_neighbours(rows, rows.filter("vec_id = 0")).orderBy("rank").collect()]
    assert found == [(0, 1, 1, 1.0), (0, 2, 2, 0.5)]
    assert nearest_neighbours(rows.limit(0), rows.limit(0)).collect() == []
