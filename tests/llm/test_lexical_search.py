import math
import random
import re
from collections import Counter

from panelkit.llm import lexical_search
from panelkit.llm.lexical_search import ranked_documents

from tests.llm.samples import ODD_TEXTS, documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def score_all(texts, queries, best=10):
    """Every document scored against every query."""
    counted = [Counter(terms(text)) for text in texts]
    lengths = [sum(c.values()) for c in counted]
    n_docs, total = sum(n > 0 for n in lengths), sum(lengths)
    holders = Counter(term for c in counted for term in c)
    rows = []
    for item, query in enumerate(queries):
        scores = []
        for doc, (counts, n) in enumerate(zip(counted, lengths)):
            size = 25 + 75 * n * n_docs // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 8 * size)) for t in terms(query) if counts[t])
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best], 1)]
    return rows


def ranked(spark, texts, queries):
    items = spark.createDataFrame(list(enumerate(queries)), "item_id long, text string")
    return sorted(map(tuple, ranked_documents(documents(spark, texts), items).collect()))


def test_equals_scoring_every_document(spark, monkeypatch):
    pick = random.Random(5)
    texts = [prose(k % 70, pick.choice([3, 30, 200])) + " common" * (k % 4) for k in range(400)] + ODD_TEXTS * 2
    queries = [" ".join(pick.sample(prose(k).split(), 12)) + " common Common" for k in range(40)]
    queries += [None, "", "?!", "common", "nowhere else", texts[7], "ſecret k İ"]
    expected = score_all(texts, queries)
    assert ranked(spark, texts, queries) == expected
    # Small segments, blocks and query sets give the same ranks.
    for name, value in {"SEGMENT_DOCUMENTS": 50, "BLOCK_DOCUMENTS": 3, "SET_QUERIES": 20, "FIRST_DOCUMENTS": 12,
                        "SLICE_VALUES": 500}.items():
        monkeypatch.setattr(lexical_search, name, value)
    assert ranked(spark, texts, queries) == expected


def test_equal_scores_rank_by_id_and_common_terms_may_weigh_nothing(spark):
    texts = ["same words here"] * 30
    assert ranked(spark, texts, ["same words"]) == score_all(texts, ["same words"])


def test_long_texts_are_read_to_their_end(spark):
    texts = ["filler " * 700_000 + "needle", "x" * 3_000_000, "needle", "hay"]
    assert ranked(spark, texts, ["needle", "x" * 3_000_000]) == score_all(texts, ["needle", "x" * 3_000_000])


def test_empty_tables(spark):
    assert ranked(spark, [], ["a"]) == []
    assert ranked(spark, ["a"], []) == []
