import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from panelkit.llm.merkle_manifest import merkle_manifest, row_digest

digest = lambda text: hashlib.sha256(text.encode()).hexdigest()


def climb(nodes):
    """The root of a list of nodes, and each one's siblings on the way up, hashed one by one."""
    paths = [[] for _ in nodes]
    above = [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [list(range(b, min(b + 16, len(nodes)))) for b in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                left, right = "".join(nodes[i] for i in run if i < k), "".join(nodes[i] for i in run if i > k)
                for leaf in above[k]:
                    paths[leaf].append((left, right))
        above = [[leaf for k in run for leaf in above[k]] for run in runs]
        nodes = [digest("".join(nodes[k] for k in run)) for run in runs]
    return nodes[0], paths


def expected(rows):
    groups = defaultdict(list)
    for key, group, text in rows:
        leaf = digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (key, text)))
        groups[group].append((key is not None, key, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    found = {g: climb([leaf for *_, leaf in sorted(groups[g], key=lambda x: (x[0], x[1] or 0, x[2]))]) for g in names}
    root, upper = climb([found[g][0] for g in names])
    result = []
    for g, above in zip(names, upper):
        for (_, key, leaf), path in zip(sorted(groups[g], key=lambda x: (x[0], x[1] or 0, x[2])), found[g][1]):
            proof = digest("".join(a + b for a, b in path + above))
            result.append((key, leaf, found[g][0], root, proof))
    return result


def manifest(spark, rows, claimed=None):
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("place", F.lit("x"))
    return merkle_manifest(table, "source", "doc_id", row_digest(F.col("doc_id"), F.col("text")), claimed).collect()


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 16, "b": 17}, {None: 3, "": 2, "é": 1, "z": 40}, {"a": 256, "b": 257, "c": 4_100},
    {f"source {k}": 1 for k in range(300)}])
def test_equals_a_tree_hashed_node_by_node(spark, sizes):
    names = [name for name, n in sizes.items() for _ in range(n)]
    rows = [(7 * k % 10_007, name, None if k % 5 == 3 else f"tëxt {k}") for k, name in enumerate(names)]
    found = manifest(spark, rows)
    assert sorted(tuple(row[:5]) for row in found) == sorted(expected(rows))
    assert all(row.verified and row.folded_root == row.root for row in found)


def test_repeated_rows_and_missing_keys_are_leaves_too(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (None, "a", None), (None, None, ""), (2, None, "z" * 300_000)]
    found = manifest(spark, rows)
    order = lambda row: (row[0] or -1, *row[1:])
    assert sorted((tuple(row[:5]) for row in found), key=order) == sorted(expected(rows), key=order)


def test_only_altered_rows_fail(spark):
    rows = [(k, f"source {k % 3}", f"Text {k}") for k in range(700)]
    altered = F.when(F.col("doc_id") % 10 == 0, row_digest(F.col("doc_id"), F.lower("text")))
    found = manifest(spark, rows, altered)
    assert {row.doc_id for row in found if not row.verified} == set(range(0, 700, 10))


def test_an_empty_table_has_no_proofs(spark):
    assert manifest(spark, []) == []
