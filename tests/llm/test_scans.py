import base64
import random
import re
import string

from pyspark.sql import functions as F

import corpus_pipeline
from panelkit.llm import license_scan, quality_rules, secret_scan
from panelkit.llm.line_dedup import common_blocks, remove_repeated_blocks
from tests.llm.samples import ODD_TEXTS, documents, prose


def made_up_secret(seed, size=45):
    """Random bytes in base64; no real credential."""
    return base64.b64encode(random.Random(seed).randbytes(size)).decode().rstrip("=")


def test_secret_spans(spark):
    texts = ODD_TEXTS + [
        'é Password: "abc123x" and token=short API_KEY = AKIA' + "Z9" * 8,
        f"{prose(1)} {made_up_secret(1)} end", "x" * 30 + " " + "keitlichen" * 4, "0123456789abcdef" * 2,
        " ".join(f"token=value{k:04d}" for k in range(500))]
    rows = {row.doc_id: row for row in secret_scan.find_secrets(documents(spark, texts)).collect()}
    said = {doc: [(secret_scan.KINDS[s.kind], texts[doc][s.start : s.end]) for s in row.spans] for doc, row in rows.items()}
    first = len(ODD_TEXTS)
    assert said[first] == [("assign", 'Password: "abc123x'), ("assign", "API_KEY = AKIA" + "Z9" * 8),
                           ("access", "AKIA" + "Z9" * 8)]
    assert said[first + 1] == [("random", made_up_secret(1))]
    assert said[first + 2] == []
    assert said[first + 3] == [("hex", texts[first + 3])]
    assert len(said[first + 4]) == 500
    assert all(said[doc] == [] for doc in range(first))


def test_short_random_keys_are_told_from_long_words(spark):
    pick = random.Random(5)
    # Random characters made up for the test; no real credentials.
    keys = ["".join(pick.choice(letters) for _ in range(size)) for size in (20, 24, 32)
            for letters in (string.ascii_letters + string.digits, string.ascii_lowercase + string.digits) for _ in range(5)]
    words = ["".join(pick.choice(["ka", "lo", "mi", "ter", "un", "ved", "ra"]) for _ in range(12)) for _ in range(50)]
    texts = [prose(k) for k in range(40)] + [f"here {value} end" for value in keys + words]
    spans = {row.doc_id: row.spans for row in secret_scan.find_secrets(documents(spark, texts)).collect()}
    found = {texts[doc][s.start : s.end] for doc, places in spans.items() for s in places}
    assert found == set(keys)


def test_no_texts_have_no_secrets(spark):
    assert secret_scan.find_secrets(documents(spark, [])).count() == 0


def test_redaction_keeps_rows_and_columns(spark):
    docs = documents(spark, ["a token=abcdef1 b", None, "plain", "password=AKIA" + "Z" * 20])
    clean = secret_scan.redact_secrets(docs)
    assert clean.columns == docs.columns
    assert [row.text for row in clean.orderBy("doc_id").collect()] == ["a [secret] b", None, "plain", "[secret]"]


def test_rows_without_an_id_are_judged_by_themselves(spark, tmp_path):
    # The passwords are made up for the test.
    texts = ["a token=abcdef1 b", "plain words here", f"{prose(1)} password=abcdef1"]
    docs = documents(spark, texts).withColumn("doc_id", F.lit(None).cast("long"))
    clean = {row.words: row.text for row in secret_scan.redact_secrets(docs).collect()}
    assert clean == {0: "a [secret] b", 1: texts[1], 2: f"{prose(1)} [secret]"}
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.reject_low_quality(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and [row.words for row in kept.collect()] == [2]


def test_license_phrases_and_changed_notices(spark):
    notice = license_scan.NOTICES[0][1].replace("free of charge, ", "").replace("files", "data files")
    texts = ODD_TEXTS + ["Under the MIT  License; under the mit-license!", "under the K mit license", notice,
                         "CC BY-NC, Apache License, Version 2.0", "mit license under the"]
    rows = {row.doc_id: row for row in license_scan.scan_licenses(documents(spark, texts)).collect()}
    for doc, text in enumerate(texts):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places, labels = [], set()
        for label, phrase in license_scan.PHRASES:
            size = len(phrase.split())
            found = [k for k in range(len(words)) if words[k : k + size] == phrase.split()]
            places += found
            labels |= {label} if found else set()
        row = rows[doc]
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(places), ",".join(sorted(labels)))
        assert (row.first_word, row.last_word) == (min(places, default=None), max(places, default=None))
    changed = rows[len(ODD_TEXTS) + 2]
    assert changed.labels == "mit" and 0.6 <= changed.score < 1


def test_notices_that_repeat_a_phrase_are_found_when_changed(spark):
    notice = license_scan.NOTICES[1][1].replace("Version 2.0", "v2.0")
    row = license_scan.scan_licenses(documents(spark, [f"{prose(1)} {notice} {prose(2)}"])).first()
    assert (row.base_labels, row.labels) == ("", "apache-2") and 0.6 <= row.score < 1


def test_quality_counts_and_cutoffs(spark):
    clean = [prose(k, 60) for k in range(3_000)]
    noisy = [re.sub(" ", "## ", prose(k, 60)) for k in range(3_000, 3_400)]
    docs = documents(spark, clean + noisy + ODD_TEXTS + ["a b c d e " * 4, "same line here now\n" * 3])
    labels = spark.createDataFrame([(k, int(k < 3_000)) for k in range(0, 3_400)], "doc_id long, quality int")
    rows = {row.doc_id: row for row in quality_rules.judge_documents(docs, labels).collect()}
    assert all(rows[k].kept for k in range(3_000))
    assert not any(rows[k].kept for k in range(3_000, 3_400))
    assert rows[3_000].n_symbols > 0 and not rows[3_000].base_failed
    repeats = rows[3_400 + len(ODD_TEXTS)]
    assert (repeats.n_words, repeats.n_repeat_words, repeats.base_failed) == (20, 20, True)
    assert rows[3_401 + len(ODD_TEXTS)].n_dup_lines == 2
    few = labels.limit(50)  # too few to prove that any cutoff is safe
    assert all(row.kept != row.base_failed for row in quality_rules.judge_documents(docs, few).collect())


def test_languages_with_few_labels_share_cutoffs(spark):
    texts = [prose(k, 30) for k in range(2_700)] + [re.sub(" ", "## ", prose(k, 30)) for k in range(300)]
    docs = documents(spark, texts).withColumn("lang", F.concat(F.lit("l"), F.col("doc_id") % 6))
    labels = spark.createDataFrame([(k, int(k < 2_700)) for k in range(3_000)], "doc_id long, quality int")
    kept = {row.doc_id: row.kept for row in quality_rules.judge_documents(docs, labels).collect()}
    assert all(kept[k] == (k < 2_700) for k in range(3_000))


def test_binomial_tail(spark):
    from math import comb, log
    tail = lambda k, n, p: log(sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)))
    cases = spark.createDataFrame([(0, 10), (3, 400), (20, 900)], "k long, n long")
    for k, n, found in cases.select("k", "n", quality_rules.log_binomial_tail(cases.k, cases.n, 0.02)).collect():
        assert abs(found - tail(k, n, 0.02)) < 1e-9


def test_repeated_passages_are_cut_from_later_documents(spark):
    passage = prose(50, 70).replace("\n", "")
    texts = ODD_TEXTS + [f"{prose(1, 40)}{passage}{prose(2, 30)}", f"{prose(3, 33)}start {passage}{prose(4, 30)}",
                         prose(5), prose(5), f"{prose(6, 50)}\nA short shared line of text.",
                         f"{prose(7, 50)}\nA short shared line of text."]
    docs = documents(spark, texts)
    found = remove_repeated_blocks(docs)
    assert found.columns == [*docs.columns, "removed_chars"]
    rows = {row.doc_id: row for row in found.collect()}
    later = len(ODD_TEXTS) + 1
    assert rows[later].text == f"{prose(3, 33)}start {prose(4, 30)}"
    assert rows[later + 2].text == ""
    assert all(row.text == texts[doc] and not row.removed_chars for doc, row in rows.items()
               if doc not in (later, later + 2))
    assert remove_repeated_blocks(docs.limit(0)).collect() == []


def test_blocks_below_the_limit_stay():
    assert common_blocks("a b c. d e f.", "a b c. d e f.", 7) == []
    assert common_blocks("x a b c. d e f.", "y a b c. d e f.", 6) == [(2, 15)]


def test_passages_are_cut_wherever_their_lines_end(spark):
    verse = "\n".join(" ".join(prose(60, 80).replace("\n", "").replace(".", "").split()[k : k + 3]) for k in range(0, 78, 3))
    inner = " ".join(prose(61, 52).replace(".", "").split())
    texts = [f"{prose(1, 40)}\n{verse}\n{prose(2, 30)}", f"{prose(3, 30)}\n{verse}\n{prose(4, 30)}",
             f"so {inner} they said", f"but {inner} we heard"]
    rows = [row.text for row in remove_repeated_blocks(documents(spark, texts)).orderBy("doc_id").collect()]
    assert rows == [texts[0], f"{prose(3, 30)}\n{prose(4, 30)}", texts[2], "but we heard"]


def test_passages_whose_parts_stand_in_other_documents_are_cut(spark):
    parts = [prose(70, 27).replace("\n", ""), prose(71, 27).replace("\n", "")]
    texts = [f"{prose(1, 40)}{parts[0]}{prose(2, 30)}", f"{prose(3, 40)}{parts[1]}{prose(4, 30)}",
             f"{prose(5, 30)}{parts[0]}{parts[1]}{prose(6, 30)}", f"{prose(7, 30)}{parts[0]}{parts[1]}{prose(8, 30)}"]
    rows = [row.text for row in remove_repeated_blocks(documents(spark, texts)).orderBy("doc_id").collect()]
    assert rows == [*texts[:3], f"{prose(7, 30)}{prose(8, 30)}"]


def test_repeated_and_reordered_passages_are_blocks():
    one, two = prose(80, 60), prose(81, 60)
    whole = lambda later, earlier: sum(end - begin for begin, end in common_blocks(later, earlier)) == len(later)
    assert whole(one, f"{one}between {one}")
    assert whole(f"{one}{one}", one)
    assert whole(f"{two}{one}", f"{one}{two}")
