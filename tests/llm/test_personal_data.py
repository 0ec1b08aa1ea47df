import random
import re

import numpy as np
import pytest

from panelkit.llm.personal_data import KINDS, find_personal_data, known_forms, made_up, train_tagger, training_windows
from panelkit.llm.tagger import MARGIN, WINDOW, Tagger

from tests.llm.samples import ODD_TEXTS, documents, prose

# Names, addresses and numbers in this file are made up for the tests.
PIECES = ["jo.ann@mail.example.com", "a@b", "@x.y", "a@@b.c", "x@y.z@w.v", "1.2.3.4", "1.2.3.4.5", "300.1.1.1", "007.1.1.1",
          "4111 1111 1111 1111", "4111-1111-1111-1112", "5500000000000004", "+1 (212) 555-0100", "+12", "+1 2", "é", "\n",
          " ", "-", ".", "+", "(", "9" * 5_000, "AKIA1234", "＠", "𝄞", "49", "7"]


def plainly(text):
    """Every pattern as a plain search, failing matches dropped afterwards."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])

    def luhn(number):
        total = 0
        for k, digit in enumerate(map(int, reversed(number))):
            total += digit if k % 2 == 0 else digit * 2 // 10 + digit * 2 % 10
        return total % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(float(x) <= 255 for x in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    return sorted((m.start(), kind, m.end()) for kind, (pattern, keep) in enumerate(rules)
                  for m in re.finditer(pattern, text) if keep(m))


def test_patterns_equal_a_plain_search():
    pick = random.Random(1)
    for _ in range(1_500):
        text = "".join(pick.choice(PIECES[:22] + PIECES[23:]) for _ in range(pick.randint(0, 12)))
        assert known_forms(text) == plainly(text), text
    assert known_forms("9" * 200_000 + "." + "a" * 200_000 + "@") == []


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(documents(spark, [prose(k) for k in range(400)] + ODD_TEXTS))


def test_unseen_notations_are_found_and_prose_is_left_alone(spark, tagger):
    pick, words = np.random.default_rng(99), prose(900).replace(".", "").split()
    hidden = [(made_up(k % 4, pick, words), k % 4) for k in range(400)]
    codes, labels = training_windows([prose(2_000 + k)[:90] for k in range(300)], least=0, seed=77)
    found = tagger._best_labels(tagger.scores(codes.T.copy())).T
    right = ((found == labels) & (labels > 0)).sum()
    assert right / (found > 0).sum() > 0.9 and right / (labels > 0).sum() > 0.9

    texts = [f"{prose(k)} {text} {prose(k + 1)}" for k, (text, _) in enumerate(hidden)]
    rows = find_personal_data(documents(spark, texts), tagger).collect()
    # Made-up card numbers mostly lack a right check digit and then do not count.
    caught = [any(s.kind == kind for s in row.spans) for row, (_, kind) in zip(sorted(rows), hidden) if kind != 2]
    assert sum(caught) / len(caught) > 0.85
    clean = find_personal_data(documents(spark, [prose(5_000 + k) for k in range(300)]), tagger)
    assert clean.filter("size(spans) > 0").count() <= 3


def test_every_row_keeps_its_known_forms(spark, tagger):
    long = "é word. " * 400_000 + "jo@mail.example.com and 10.20.30.40"
    texts = ODD_TEXTS + ["", "jo@mail.example.com", "jo@mail.example.com", long, *PIECES]
    table = documents(spark, texts)
    rows = find_personal_data(table.union(table).union(table.selectExpr("CAST(NULL AS long)", *table.columns[1:])), tagger).collect()
    assert len(rows) == 3 * len(texts)
    for row in rows:
        assert {tuple(s) for s in row.base_spans} <= {tuple(s) for s in row.spans}
        if row.doc_id is not None:
            assert [tuple(s) for s in row.base_spans] == plainly(texts[row.doc_id] or "")
    assert sum(row.doc_id is None for row in rows) == len(texts)


def test_a_span_may_cross_the_border_of_two_windows(tagger):
    text = "jo.ann@mail.example.com"
    code = lambda s: np.frombuffer(s.encode(), np.uint8)
    for shift in range(0, 2 * MARGIN, 7):
        before = ("ka lo mi ter " * WINDOW)[: WINDOW - 2 * MARGIN - shift - 1] + " "
        labels = tagger.tag(code(before + text + " ka lo mi ter un"))
        inside = labels[len(before) : len(before) + len(text)]
        assert (inside == 1 + KINDS.index("email")).mean() > 0.9


def test_best_labels_equal_trying_all():
    from itertools import product
    tagger = Tagger(3, units=4)
    random_numbers = np.random.default_rng(2)
    tagger.weights["steps"] = random_numbers.normal(0, 1, (3, 3)).astype(np.float32)
    scores = random_numbers.normal(-0.5, 1, (5, 3, 60)).astype(np.float32)
    found = tagger._best_labels(scores)
    for k in range(60):
        value = lambda row: sum(scores[t, label, k] for t, label in enumerate(row)) + sum(
            tagger.weights["steps"][a, b] for a, b in zip(row, row[1:]))
        assert value(found[:, k]) == pytest.approx(max(map(value, product(range(3), repeat=5))), abs=1e-4)


def test_an_empty_corpus(spark):
    empty = documents(spark, [])
    assert find_personal_data(empty, train_tagger(empty)).collect() == []
