import re
from itertools import combinations

import numpy as np
import pyarrow as pa

from panelkit.llm.components import connected_components
from panelkit.llm.ngram_join import _shared, similar_documents
from tests.llm.samples import ODD_TEXTS, documents, prose


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}


def brute_force(texts):
    sets = {doc: shingles(text) for doc, text in texts.items()}
    component = {doc: doc for doc in texts}
    for a, b in combinations(sorted(texts), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
            old, new = sorted((component[a], component[b]), reverse=True)
            component = {doc: new if c == old else c for doc, c in component.items()}
    return {doc: (len(sets[doc]), component[doc]) for doc in texts}


def edited(text, places):
    words = text.split(" ")
    for place in places:
        words[place % len(words)] = f"edit{place}"
    return " ".join(words)


def test_groups_equal_brute_force(spark):
    base, other, passage = prose(1), prose(2), prose(3, 60)
    texts = ODD_TEXTS + [base, base.upper(), base, other]
    texts += [edited(base, range(k, k + k % 7)) for k in range(40)]  # near copies on both sides of the limit
    texts += [f"{prose(100 + k, 70)} {passage} {prose(200 + k, 20)}" for k in range(20)]  # one shared passage
    texts += ["one", "Two Words", "a b c d", "A B C D"]
    expected = brute_force(dict(enumerate(texts)))
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in similar_documents(documents(spark, texts)).collect()}
    assert found == expected


def test_repeated_rows_null_ids_and_empty_table(spark):
    docs = documents(spark, [prose(1), prose(2)])
    twice = docs.union(docs).union(docs.selectExpr("NULL", "text", "lang", "words", "digest", "n_tokens"))
    rows = sorted((row.doc_id is None, row.doc_id or 0, row.component_id) for row in similar_documents(twice).collect())
    assert rows == [(False, 0, 0), (False, 0, 0), (False, 1, 1), (False, 1, 1), (True, 0, None), (True, 0, None)]
    assert similar_documents(docs.limit(0)).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    found = dict(connected_components(links).collect())
    assert found == {k: 0 for k in range(1, 61)} | {101: 100}


def test_shared_shingles_of_a_bucket_are_packed_by_slice():
    docs = np.arange(1000, dtype=np.int64)
    tokens = docs // 2  # each shingle in two documents
    bucket = pa.table({
        "bucket": pa.array([3], pa.int32()), "spread": pa.array([0]), "low": [tokens.astype(np.uint32).tobytes()],
        "high": [bytes(1000)], "docs": [docs.tobytes()], "counts": [np.ones(1000, np.uint32).tobytes()]})
    found = _shared(12)(bucket)
    assert found.num_rows == 12
    pairs = [pair for row in found.to_pylist() for pair in zip(row["docs"], row["tokens"])]
    assert sorted((doc, token & (1 << 40) - 1) for doc, token in pairs) == [(k, k // 2) for k in range(1000)]
