"""Small documents with odd rows for the corpus operators; all texts are made up for the tests."""

import random

ODD_TEXTS = [None, "", " \t\n", "one", "two words", "ſecret K İ ǅ ß é", "tail \n", "x" * 5_000]
SCHEMA = "doc_id long, text string, lang string, words int, digest string, n_tokens string"


def prose(seed: int, words: int = 120) -> str:
    pick = random.Random(seed)
    parts = []
    for k in range(words):
        word = "".join(pick.choice(["ka", "lo", "mi", "ter", "un", "ved", "ra"]) for _ in range(pick.randint(1, 4)))
        parts.append(word + (". " if k % 9 == 8 else " ") + ("\n" if k % 40 == 39 else ""))
    return "".join(parts)


def documents(spark, texts, first_id=0):
    """A table of texts with extra columns whose names operators might use themselves."""
    rows = [(first_id + k, text, "en", k, None, "x") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
