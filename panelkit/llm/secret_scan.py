"""Secrets in documents: known forms, and other strings that look random.

Assignments to names like `password`, access keys and long hexadecimal strings are
always reported.  Other long strings are tested for randomness in the alphabet that
their characters suggest (digits, hexadecimal, base32, letters and digits, base64):

* how evenly they use the alphabet (chi-squared),
* how often they change between its lower and upper half (runs),
* how far neighbouring characters depend on each other (serial correlation).

A string that fails one of these tests is not random.  For the rest, two figures bound the
probability that ordinary writing would look like it: how few of its characters are equal,
and how seldom its pairs of letters stand in the words of the corpus.  The second tells
even keys of twenty characters from words.  Among strings of similar length, the
Benjamini-Hochberg procedure sets the limit, so that at most FALSE_SHARE of what is
added at any length is expected to be ordinary.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelkit.llm.tables import materialize, read_table, text_or_empty

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LEAST_ASSIGNED = 6
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEXADECIMAL = "[0-9a-f]{24,}"
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
#: Words shorter than any candidate, from which the usual pairs of characters are counted.
WORD = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{2,19}(?![A-Za-z0-9+/_=-])"
KINDS = ("assign", "access", "hex", "random")

FALSE_SHARE = 0.05
#: A string fails the randomness tests below this probability.
NOT_RANDOM = 0.001
#: Two letters of ordinary European text are equal about this often.
TEXT_REPEATS = 0.075
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_="
#: Added to the count of a pair, on average, so that unseen pairs are rare but possible.
UNSEEN = 0.5
#: Probabilities are not told apart below e to the power of minus this.
MOST_EVIDENCE = 700
_SPANS = "array<struct<start:bigint,kind:int,end:bigint>>"


def _spans(text: Column, pattern: str, kind: str, least_group: tuple[int, int] | None = None) -> Column:
    """Places of a pattern's leftmost matches that do not overlap, in code points.

    The texts between matches and the matches themselves, in turn, add up to each place.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    sizes = F.transform(found, F.length)
    group = F.lit(True)
    if least_group:
        parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(least_group[0]))
        sizes = F.zip_with(sizes, parts, lambda size, part: F.when(F.length(part) >= least_group[1], size).otherwise(-size))
    steps = F.zip_with(F.slice(gaps, 1, F.size(found)), sizes, lambda gap, size: F.struct(
        F.length(gap).alias("gap"), size.alias("size")))

    def step(done: Column, found: Column) -> Column:
        start = done["at"] + found["gap"]
        end = start + F.abs(found["size"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(found["size"] > 0, F.array_append(done["spans"], span)).otherwise(
            done["spans"]).alias("spans"))

    none = F.array().cast(_SPANS)
    placed = F.aggregate(steps, F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans")), step)["spans"]
    return F.when(text.rlike(pattern), placed).otherwise(none)


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _tail(z: Column) -> Column:
    """An upper bound of the probability that a normal value lies at least z from 0 on one side."""
    return F.when(z > 0, 0.5 * F.exp(-z * z / 2)).otherwise(1.0)


def _codes(text: Column) -> Column:
    """The places of a text's characters in the alphabet, from 1."""
    return F.transform(F.split(text, ""), lambda c: F.instr(F.lit(_ALPHABET), c).cast("double"))


def pair_surprises(words: DataFrame) -> list[float]:
    """How unlikely each character is after each other one, as -ln of its share among distinct words.

    `words` has the column `word`.  The pair of the characters a and b is at place
    a * (alphabet + 1) + b, so the list has a fixed length of under 5,000.
    """
    size = len(_ALPHABET)
    codes = _codes(F.col("word"))
    pairs = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1),
                       lambda a, b: (a * (size + 1) + b).cast("int"))
    counts = dict(words.distinct().select(F.explode(pairs).alias("pair")).groupBy("pair").count().collect())
    places = range(size + 1)
    ends = [sum(counts.get(first * (size + 1) + then, 0) for first in places) for then in places]
    # What is added favours characters that are common after any other, half of it evenly spread.
    added = [UNSEEN * (0.5 + 0.5 * (size + 1) * (end + 1) / (sum(ends) + size + 1)) for end in ends]
    surprises = []
    for first in places:
        row = [counts.get(first * (size + 1) + then, 0) + added[then] for then in places]
        surprises += [math.log(sum(row) / count) for count in row]
    return surprises


def randomness_tests(strings: DataFrame, surprises: list[float]) -> DataFrame:
    """Add `is_random` and `text_probability` to a table with the column `value`.

    `is_random` is false when one of the three tests rejects a random source;
    `text_probability` bounds the probability that ordinary text has so few repeats or
    so unusual pairs.  A string that a random source writes r times as often as the
    words of the corpus do has a probability of at most 1 / r under the latter.
    """
    matches = lambda pattern: F.col("value").rlike(f"^{pattern}$")
    size = (F.when(matches("[0-9]+"), 10).when(matches("([0-9a-f]+|[0-9A-F]+)"), 16)
            .when(matches("[A-Z2-7]+=*"), 32).when(matches("([a-z]+|[A-Z]+)"), 26)
            .when(matches("([0-9a-z]+|[0-9A-Z]+)"), 36).when(matches("[0-9A-Za-z]+"), 62).otherwise(64))
    coded = strings.withColumn("alphabet", size.cast("double")).withColumn("codes", _codes(F.col("value"))).withColumn(
        "n", F.size("codes").cast("double"))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda done, x: done + x)
    squares = total(F.transform(F.array_distinct("codes"), lambda c: F.pow(
        F.size(F.filter("codes", lambda x: x == c)).cast("double"), F.lit(2.0))))
    middle = F.get(F.sort_array("codes"), F.floor(F.col("n") / 2).cast("int"))
    measured = coded.withColumn("squares", squares).withColumn("mean", total(F.col("codes")) / F.col("n")).withColumn(
        "upper", F.transform("codes", lambda c: (c >= middle).cast("double")))
    following = lambda name, function: total(F.zip_with(
        F.slice(name, 1, F.size(name) - 1), F.slice(name, 2, F.size(name) - 1), function))
    n, mean = F.col("n"), F.col("mean")
    measured = measured.withColumn("high", total(F.col("upper"))).withColumn(
        "runs", 1 + following("upper", lambda a, b: F.abs(a - b))).withColumn(
        "spread", total(F.transform("codes", lambda c: (c - mean) * (c - mean)))).withColumn(
        "products", following("codes", lambda a, b: (a - mean) * (b - mean)))

    free = F.col("alphabet") - 1
    chi = F.col("squares") * F.col("alphabet") / n - n
    evenness = (F.cbrt(chi / free) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
    expected = 2 * F.col("high") * (n - F.col("high")) / n + 1
    variation = F.sqrt((expected - 1) * (expected - 2) / (n - 1))
    runs = F.when(variation > 0, F.abs(F.col("runs") - expected) / variation).otherwise(F.lit(99.0))
    serial = F.when(F.col("spread") > 0, F.abs(F.col("products") / F.col("spread") * F.sqrt(n))).otherwise(F.lit(99.0))
    least = F.least(_tail(evenness), 2 * _tail(runs), 2 * _tail(serial))

    pairs = n * (n - 1) / 2
    usual = pairs * F.greatest(F.lit(TEXT_REPEATS), 1.6 / F.col("alphabet"))
    fewer = (usual - (F.col("squares") - n) / 2) / F.sqrt(2 * usual)
    usual_pairs = F.split(F.lit(",".join(f"{s:.6f}" for s in surprises)), ",").cast("array<double>")
    surprise = following("codes", lambda a, b: F.get(usual_pairs, (a * (len(_ALPHABET) + 1) + b).cast("int")))
    more_often = surprise - (n - 1) * F.ln("alphabet")
    unusual = F.exp(-F.least(F.greatest(more_often, F.lit(0.0)), F.lit(float(MOST_EVIDENCE))))
    return measured.withColumn("is_random", 3 * least >= NOT_RANDOM).withColumn(
        "text_probability", F.least(F.lit(1.0), 2 * F.least(_tail(fewer), unusual))).select(*strings.columns, "is_random", "text_probability")


def _length_class(value: Column) -> Column:
    """Lengths that differ by less than about two fifths share a class; there are at most 62."""
    return F.floor(2 * F.log2(F.length(value))).cast("int")


def _accepted(tested: DataFrame, false_share: float) -> DataFrame:
    """The random strings that the Benjamini-Hochberg procedure accepts among those of similar length.

    Probabilities are compared on a grid of 1/16 powers of e.
    """
    tested = tested.withColumn("length_class", _length_class(F.col("value"))).withColumn(
        "bar", F.floor(-16 * F.ln(F.greatest("text_probability", F.lit(math.exp(-MOST_EVIDENCE))))).cast("int"))
    counts = tested.groupBy("length_class", "bar").count()
    same_length = Window.partitionBy("length_class")
    bars = counts.select("length_class", "bar", F.sum("count").over(same_length.orderBy(F.desc("bar"))).alias("accepted"),
                         F.sum("count").over(same_length).alias("all"))
    limits = (bars.filter(F.exp(-F.col("bar") / 16) <= false_share * F.col("accepted") / F.col("all"))
              .groupBy("length_class").agg(F.min("bar").alias("least_bar")))
    # One row per class of lengths.
    return tested.join(F.broadcast(limits), "length_class").filter("is_random AND bar >= least_bar").select("value")


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """Spans of secrets in every text: doc_id, base_spans and spans (start, kind, end).

    Places count code points from 0, ends are exclusive, and kind is a place in
    KINDS.  `base_spans` has the known forms, `spans` also the random strings that
    overlap none of them.  One row per input row; a null text counts as empty.
    """
    text = F.col("text")
    # Ids may be null or repeated, so each row's strings come back to it by a stored key.
    rows = materialize(docs.select("doc_id", text_or_empty("text").alias("text")).select(
        "doc_id", F.monotonically_increasing_id().alias("row"),
        F.concat(_spans(text, ASSIGNMENT, "assign", (2, LEAST_ASSIGNED)), _spans(text, ACCESS_KEY, "access"),
                 _spans(text, HEXADECIMAL, "hex")).alias("base_spans"),
        _spans(text, CANDIDATE, "random").alias("candidates"),
        F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("values")), "secrets")
    overlaps = lambda span: F.exists("base_spans", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
    strings = rows.filter(F.size("candidates") > 0).select(
        "base_spans", F.explode(F.arrays_zip("candidates", "values")).alias("found")).filter(
        ~overlaps(F.col("found.candidates"))).select(F.col("found.values").alias("value")).distinct()
    words = docs.select(F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))).alias("word"))
    tested = materialize(randomness_tests(strings, pair_surprises(words)), "random-strings")
    random = _accepted(tested, false_share)
    # Each text's strings are matched with the accepted ones and put back beside its known forms.
    added = (
        rows.filter(F.size("candidates") > 0)
        .select("row", "base_spans", F.explode(F.arrays_zip("candidates", "values")).alias("found"))
        .filter(~overlaps(F.col("found.candidates")))
        .select("row", F.col("found.candidates").alias("span"), F.col("found.values").alias("value"))
        .join(random, "value").groupBy(F.col("row").alias("found_row")).agg(F.collect_set("span").alias("added")))
    return rows.join(materialize(added, "random-spans"), F.col("row") == F.col("found_row"), "left").select(
        "doc_id", "base_spans", F.array_sort(F.concat("base_spans", F.coalesce(
            "added", F.array().cast(_SPANS)))).alias("spans"))


def redact_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replace every secret in the column text by a mask; all rows and other columns stay."""
    columns = docs.columns
    docs = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-texts")
    found = find_secrets(docs.select(F.col("_row").alias("doc_id"), "text")).filter(F.size("spans") > 0).select(
        F.col("doc_id").alias("_found_row"), F.col("spans").alias("_spans"))
    found = materialize(found, "secrets")
    text = docs["text"]

    def step(done: Column, span: Column) -> Column:
        begin = F.greatest(done["at"], span["start"])
        before = F.substring(text, done["at"].cast("int") + 1, (begin - done["at"]).cast("int"))
        # A span that begins inside the one before only extends it.
        masked = F.when(span["start"] >= done["at"], F.concat(done["text"], before, F.lit(mask))).otherwise(done["text"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), masked.alias("text"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("text"))
    clean = F.aggregate("_spans", start, step, lambda done: F.concat(
        done["text"], F.substring(text, done["at"].cast("int") + 1, F.length(text))))
    masked = F.when(F.col("_spans").isNull(), text).otherwise(clean)
    return docs.join(found, docs["_row"] == F.col("_found_row"), "left").select(
        *(masked.alias("text") if name == "text" else docs[name] for name in columns))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the whole corpus, as counts and as comma-joined kind:start:end."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(_joined(F.col("base_spans")), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
