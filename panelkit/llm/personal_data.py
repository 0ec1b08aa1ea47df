"""E-mail addresses, IP addresses, card numbers and phone numbers in documents.

Plainly written ones are found by patterns.  A character tagger finds those written in
other ways, such as `jo (at) mail.example` or a phone number without its plus sign.  It
is trained on excerpts of the corpus: what the patterns find there is labelled, and made-up
data in many notations is put between the words.  What the tagger marks counts only if it
keeps the rules of its kind, such as a card number's check digit.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.tables import read_table
from panelkit.llm.tagger import Tagger

KINDS = ("email", "ip", "card", "phone")
#: The tagger learns from excerpts of at most this many documents, and at most four of each.
SAMPLE_DOCUMENTS = 1_000
EXCERPT = 96
#: Few excerpts are used again with other made-up data until there are about this many windows.
LEAST_WINDOWS = 9_000
#: Texts are tagged together up to this size.
SLICE_BYTES = 4_000_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_AFTER_AT = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: A run of digits is tried only from its start, since what follows it decides.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: An address in any notation: a name, an at sign or the word, and a host with a dot or the word.
_ADDRESS = re.compile(r"\S+\s?([@＠]|[(\[\s]at[)\]\s])\s?\S+?(\.|\s?[(\[\s]dot[)\]\s]\s?)\S.*")
_NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _is_ip(text: str) -> bool:
    parts = [part.lstrip("0") for part in _NOT_DIGIT.split(text) if part]
    return len(parts) == 4 and all(len(part) < 4 and int(part or 0) <= 255 for part in parts)


def _is_card(text: str, least: int = 14) -> bool:
    digits = _NOT_DIGIT.sub("", text)
    return least <= len(digits) <= 19 and passes_luhn(digits)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in _LOCAL:
            begin -= 1
        found = _AFTER_AT.match(text, at) if begin < at else None
        if found:
            done = found.end()
            yield begin, done
        at = text.find("@", max(at + 1, done))


def known_forms(text: str) -> list[Span]:
    """What the patterns find: (start, kind, end), sorted, in code points with the end exclusive."""
    found = [(begin, 0, end) for begin, end in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if _is_ip(m[0])]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if _is_card(m[0])]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


def _codes(data: np.ndarray) -> np.ndarray:
    """The first byte of every character of UTF-8 text."""
    return data[(data & 0xC0) != 0x80]


# Training data.

def _digits(random: np.random.Generator, count: int) -> str:
    return "".join(map(str, random.integers(0, 10, count)))


def _grouped(digits: str, sizes: list[int], between: str) -> str:
    ends = np.cumsum([0, *sizes])
    return between.join(digits[a:b] for a, b in zip(ends, ends[1:]) if digits[a:b])


def made_up(kind: int, random: np.random.Generator, words: list[str]) -> str:
    """Invented personal data of a kind in one of many notations."""
    pick = lambda *choices: choices[random.integers(len(choices))]
    word = lambda: pick(*words).lower()
    if kind == 0:
        name = word() + pick("", "." + word(), "_" + word(), _digits(random, 2), "." + _digits(random, 2))
        at, dot = pick(("@", "."), (" (at) ", "."), ("(at)", "."), (" [at] ", "."), ("[at]", "[dot]"), (" at ", " dot "),
                       (" (at) ", " (dot) "), (" @ ", "."), ("＠", "."))
        return name + at + dot.join([pick(word(), "mail" + _digits(random, 1)), *pick([], [word()], ["example"]),
                                     pick("com", "org", "net", "de", "fr", "es", "io")])
    if kind == 1:
        return pick(".", ".", "[.]", "(.)", " . ").join(str(n) for n in random.integers(0, 256, 4))
    if kind == 2:
        digits = pick("4", "5", "37") + _digits(random, pick(14, 15))
        return _grouped(digits, [4, 4, 4, 9], pick("", " ", "-", ".", "/", "  "))
    area, rest = _digits(random, 3), _digits(random, pick(7, 7, 8))
    number = pick(f"({area}) ", f"{area}-", f"{area} ", f"{area}.", f"0{area}/") + _grouped(rest, [3, 5], pick("-", " ", "."))
    return pick("", "", "+1 ", "+49 ", "001 ", "0034 ", "1-") + number


def other_numbers(random: np.random.Generator) -> str:
    """Strings with digits that are not personal data."""
    pick = lambda *choices: choices[random.integers(len(choices))]
    day, month, year = random.integers(1, 29), random.integers(1, 13), random.integers(1900, 2040)
    return pick(
        f"{year}-{month:02}-{day:02}", f"{day:02}.{month:02}.{year}", f"{month}/{day}/{year}", f"{day}:{month * 4:02}",
        str(year), f"{year}-{year + 4}", f"{day},{_digits(random, 3)}.{_digits(random, 2)}", f"{day}.{month}",
        f"{day}.{month}.{random.integers(40)}", f"#{_digits(random, 6)}", f"{day} %", f"$ {_digits(random, 4)}",
        random.bytes(random.integers(6, 20)).hex(), f"AKIA{_digits(random, 4)}XQZ{_digits(random, 3)}", f"{day} at {month}",
        f"p. {day}-{day + month}", f"978-3-{_digits(random, 2)}-{_digits(random, 6)}-{_digits(random, 1)}", _digits(random, 5))


def training_windows(excerpts: list[str], least: int = LEAST_WINDOWS, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Windows of character codes with a label each: 0 outside, else 1 + kind.

    Each excerpt is used once as it is and at least three times with made-up strings in it.
    """
    random = np.random.default_rng(seed)
    copies = max(3, least // max(1, len(excerpts)))
    words = [w for text in excerpts[:200] for w in re.findall("[A-Za-z]{2,12}", text)] or ["name"]
    codes, labels = [], []
    for text in excerpts or ["\n"]:
        for copy in range(1 + copies):
            shown, spans = text, known_forms(text)
            if copy:
                at = text.find(" ", int(random.integers(EXCERPT // 2))) + 1
                kind = int(random.integers(-2, len(KINDS)))
                new = made_up(kind, random, words) if kind >= 0 else other_numbers(random)
                after = text[at:] if random.random() < 0.8 else "." + text[at:]
                shown = text[:at] + new + (" " if after[:1] != "." else "") + after
                # What is found before the place stays; text after it may be cut off, so it is dropped if it has spans.
                spans = [s for s in spans if s[2] < at]
                if any(s[2] >= at for s in known_forms(text)):
                    shown = text[:at] + new
                spans += [(at, kind, at + len(new))] * (kind >= 0)
            row, label = np.full(EXCERPT, 10, np.uint8), np.zeros(EXCERPT, np.uint8)
            found = _codes(np.frombuffer(shown.encode(), np.uint8))[:EXCERPT]
            row[: len(found)] = found
            for begin, kind, end in spans:
                label[begin:end] = 1 + kind
            codes.append(row)
            labels.append(label)
    return np.array(codes), np.array(labels)


def _excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From each text its first two places with digits or an at sign, and two places chosen by its digest."""
    for batch in batches:
        found = []
        for value in batch.column("text"):
            text = value.as_py()
            marks = [m.start() for m, _ in zip(re.finditer(r"[0-9@][^0-9@]{40}", text), range(2))]
            places = [max(0, mark - EXCERPT // 2) for mark in marks]
            places += [int(text_digest, 16) % len(text) for text_digest in _halves(text)]
            found += [text[text.find(" ", place) + 1 :][:EXCERPT] for place in places]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["excerpt"])


def _halves(text: str) -> tuple[str, str]:
    digest = hashlib.md5(text.encode()).hexdigest()
    return digest[:16], digest[16:]


def train_tagger(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> Tagger:
    """A tagger trained on excerpts of a sample of documents, chosen by the digest of their ids."""
    chosen = docs.filter("doc_id IS NOT NULL").select("doc_id").distinct().orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(sample_documents)
    sample = docs.join(F.broadcast(chosen), "doc_id", "left_semi").filter("text != ''").select("text")
    excerpts = sorted(row[0] for row in sample.mapInArrow(_excerpts, "excerpt string").limit(4 * sample_documents).collect())
    tagger = Tagger(1 + len(KINDS))
    tagger.fit(*training_windows(excerpts))
    return tagger


# Search.

def _keeps_rules(kind: int, text: str) -> bool:
    digits = len(_NOT_DIGIT.sub("", text))
    return (_ADDRESS.fullmatch(text) is not None, _is_ip(text), _is_card(text, 13), 7 <= digits <= 15)[kind]


def _added(text: str, known: list[Span], begins: np.ndarray, ends: np.ndarray, kinds: np.ndarray) -> list[Span]:
    """Of the spans that the tagger marks in a text, those that are new and keep the rules of their kind."""
    found = []
    for begin, end, kind in zip(begins.tolist(), ends.tolist(), kinds.tolist()):
        while begin < end and not (text[begin].isalnum() or text[begin] in "(+"):
            begin += 1
        while end > begin and not text[end - 1].isalnum():
            end -= 1
        if _keeps_rules(kind, text[begin:end]) and not any(a < end and begin < b for a, _, b in known):
            found.append((begin, kind, end))
    return found


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.cumsum(batch.column("n_bytes").to_numpy())
        borders = np.flatnonzero(np.diff(sizes // SLICE_BYTES, prepend=0)).tolist()
        for begin, end in zip([0, *borders], [*borders, batch.num_rows]):
            if end > begin:
                yield batch.slice(begin, end - begin)


def _search(shared):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = shared.value
        for batch in _slices(batches):
            column = batch.column("text")
            # A line break keeps neighbouring texts apart.
            codes = [_codes(np.frombuffer(text.as_buffer(), np.uint8)) for text in column]
            starts = np.cumsum([1] + [len(c) + 1 for c in codes])
            line = np.full(1, 10, np.uint8)
            labels = tagger.tag(np.concatenate([line] + [part for c in codes for part in (c, line)]))
            labels[starts - 1] = 0
            borders = np.flatnonzero(labels[1:] != labels[:-1]) + 1
            begins, ends = borders[:-1], borders[1:]
            marked = labels[begins] > 0
            begins, ends = begins[marked], ends[marked]
            first = np.searchsorted(begins, starts)
            base, spans = [], []
            for k, text in enumerate(column):
                text, own = text.as_py(), slice(first[k], first[k + 1])
                known = known_forms(text)
                base.append(known)
                spans.append(sorted(known + _added(text, known, begins[own] - starts[k], ends[own] - starts[k],
                                                   labels[begins[own]] - 1)))
            lists = [pa.array([[{"start": a, "kind": kind, "end": b} for a, kind, b in row] for row in rows], _SPANS)
                     for rows in (base, spans)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *lists], names=["doc_id", "base_spans", "spans"])

    return search


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Spans of personal data in every text: doc_id, base_spans and spans (start, kind, end).

    Places count code points from 0, ends are exclusive, and kind is a place in KINDS.
    `base_spans` has what the patterns find; `spans` also what only the tagger finds.
    One row per input row, repeated rows and rows without an id included; a null text
    counts as empty.  Texts of any length are read whole.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    span = "array<struct<start:bigint,kind:int,end:bigint>>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.octet_length(text).alias("n_bytes")).mapInArrow(
        _search(docs.sparkSession.sparkContext.broadcast(tagger)), f"doc_id long, base_spans {span}, spans {span}")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in the whole corpus, as counts and as comma-joined kind:start:end."""
    docs = read_table(spark, data_dir, "documents")
    found = find_personal_data(docs, train_tagger(docs))
    names = F.array(*map(F.lit, KINDS))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{name}") for k, name in enumerate(KINDS)),
                        F.sha2(joined(F.col("base_spans")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
