"""Quality rules whose cutoffs come from labelled documents with a bounded risk.

Fixed rules reject very short texts and texts made of repeats.  Further rules
reject a text when one of its shares (of symbols, capitals, repeated lines or
repeated words) reaches a cutoff.  Cutoffs are chosen per language from documents
labelled good or bad: a cutoff qualifies if an exact binomial test shows, at a
level shared by all languages and shares, that it rejects at most RISK of the good
documents.  Of those that qualify, the one that best tells bad from good is used;
where none qualifies, the rule is off.  Languages with too few labelled documents for
any such proof are tested together and share their cutoffs; the risk then holds for
them as a whole.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelkit.llm.tables import materialize, read_table, text_or_empty

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
#: Of the good documents of a language, each rule may reject this share.
RISK = 0.005
#: Probability that any of all chosen cutoffs exceeds its risk.
LEVEL = 0.05
#: A good document that a cutoff rejects counts as much as so many bad ones that it misses.
GOOD_WEIGHT = 20
SHARES = ("symbol_percent", "capital_percent", "repeated_line_percent", "repeated_word_percent")

_SPACES = r"[\x20\x09-\x0D]"


def _percent(part: Column, whole: Column) -> Column:
    return F.coalesce(F.floor(100 * part / F.when(whole > 0, whole)), F.lit(0)).cast("int")


def text_measures(docs: DataFrame, stratum_column: str = "lang") -> DataFrame:
    """Word, symbol and repetition counts of every text, and the shares that rules look at.

    A null text counts as empty.  Windows of five words are compared by their
    64-bit hashes.
    """
    texts = docs.select("doc_id", F.col(stratum_column).cast("string").alias("stratum"),
                        text_or_empty("text").alias("text"))
    words = F.filter(F.split("text", f"{_SPACES}+"), lambda word: word != "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    found = texts.select(
        "doc_id", "stratum", words.alias("words"), lines.alias("lines"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("text", "[^A-Z]+", "")).alias("capitals"))
    n_windows = F.size("words") - (WINDOW_WORDS - 1)
    window = F.transform(F.sequence(F.lit(1), n_windows), lambda i: F.xxhash64(
        *(F.element_at("words", (i + k).cast("int")) for k in range(WINDOW_WORDS))))
    hashed = found.select(
        "doc_id", "stratum", "n_symbols", "capitals", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(n_windows > 0, window).otherwise(F.array().cast("array<bigint>")).alias("windows"))
    # Only texts with an equal pair of windows need the places of those windows.
    has_repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = hashed.withColumn("ordered", F.when(has_repeats, F.sort_array(F.transform(
        "windows", lambda value, place: F.struct(value.alias("value"), place.alias("place")))))).drop("windows")
    last = F.size("ordered") - 1
    value = lambda place: F.get("ordered", place)["value"]
    places = F.sort_array(F.transform(
        F.filter(F.sequence(F.lit(0), last), lambda i: F.coalesce(value(i) == value(i - 1), F.lit(False))
                 | F.coalesce(value(i) == value(i + 1), F.lit(False))),
        lambda i: F.get("ordered", i)["place"]))
    placed = ordered.withColumn("places", F.when(F.size("ordered") > 0, places)).drop("ordered")
    covered = F.aggregate(
        "places", F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda done, place: F.struct(
            (place + WINDOW_WORDS).alias("end"),
            (done["words"] + place + WINDOW_WORDS - F.greatest(place, done["end"])).alias("words")))["words"]
    counted = placed.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    return counted.select(
        "doc_id", "stratum", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        _percent(F.col("n_symbols"), F.col("word_chars")).alias("symbol_percent"),
        _percent(F.col("capitals"), F.col("word_chars")).alias("capital_percent"),
        _percent(F.col("n_dup_lines"), F.col("n_lines")).alias("repeated_line_percent"),
        _percent(F.col("n_repeat_words"), F.col("n_words")).alias("repeated_word_percent"))


def log_binomial_tail(successes: Column, trials: Column, rate: float) -> Column:
    """Natural logarithm of the probability of at most so many successes."""
    first = trials * math.log1p(-rate)
    odds = math.log(rate) - math.log1p(-rate)

    def add(done: Column, k: Column) -> Column:
        term = done["term"] + F.log((trials - k + 1) / k) + odds
        high, low = F.greatest(term, done["total"]), F.least(term, done["total"])
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    steps = F.when(successes > 0, F.sequence(F.lit(1).cast("long"), successes)).otherwise(
        F.array().cast("array<bigint>"))
    return F.aggregate(steps, F.struct(first.alias("term"), first.alias("total")), add)["total"]


def risk_controlled_cutoffs(measures: DataFrame, labels: DataFrame, risk: float = RISK,
                            level: float = LEVEL) -> DataFrame:
    """One row per stratum with a cutoff in percent for each share, null where none is safe enough.

    Strata with too few good documents to prove any cutoff safe are one row, with is_pooled.
    """
    labelled = measures.join(labels.filter("quality IN (0, 1)").select("doc_id", "quality").distinct(), "doc_id")
    shares = F.explode(F.array(*(F.struct(F.lit(name).alias("share"), F.col(name).alias("percent"))
                                 for name in SHARES))).alias("found")
    counts = F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")
    bars = materialize(labelled.select("stratum", "quality", shares).select("stratum", "quality", "found.*")
                       .groupBy("stratum", "share", "percent").agg(*counts), "label-counts")
    # Cutoffs of one share are tested from the highest down until one fails, so only the shares of all
    # strata, and of the pooled ones together, have to divide the level.
    allowed = math.log(level / (len(SHARES) * (bars.select("stratum").distinct().count() + 1)))
    all_good = F.sum("good").over(Window.partitionBy("stratum", "share"))
    bars = bars.withColumn("is_pooled", all_good * math.log1p(-risk) > allowed).groupBy(
        "is_pooled", F.when(~F.col("is_pooled"), F.col("stratum")).alias("stratum"), "share", "percent").agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    everyone = Window.partitionBy("is_pooled", "stratum", "share")
    upwards = everyone.orderBy(F.desc("percent"))
    rejected = materialize(bars.select(
        "is_pooled", "stratum", "share", "percent", F.sum("good").over(everyone).alias("all_good"),
        F.sum("good").over(upwards).alias("good"), F.sum("bad").over(upwards).alias("bad")), "cutoffs")
    possible = (F.col("percent") > 0) & (F.col("good") <= F.col("all_good") * risk)
    is_safe = F.when(possible, log_binomial_tail(F.col("good"), F.col("all_good"), risk) <= allowed)
    gain = F.col("bad") - GOOD_WEIGHT * F.col("good")
    best = rejected.groupBy("is_pooled", "stratum", "share").agg(
        F.max_by("percent", F.when(is_safe & (gain > 0), F.struct(gain, "percent"))).alias("cutoff"))
    return best.groupBy("is_pooled", "stratum").agg(
        *(F.max(F.when(F.col("share") == name, F.col("cutoff"))).alias(f"{name}_cutoff") for name in SHARES))


def judge_documents(docs: DataFrame, labels: DataFrame, stratum_column: str = "lang", risk: float = RISK) -> DataFrame:
    """Apply all rules: doc_id, the counts of each text, base_failed and kept.

    One row per input row.  A null text has no words and is rejected.  Strata
    without enough labelled documents share their cutoffs.
    """
    measures = materialize(text_measures(docs, stratum_column), "text-measures")
    cutoffs = materialize(risk_controlled_cutoffs(measures, labels, risk), "cutoffs")
    pooled = cutoffs.filter("is_pooled").first()
    cutoffs = cutoffs.filter("not is_pooled").withColumnRenamed("stratum", "judged")
    fails = F.lit(False)
    for name in SHARES:
        shared = F.lit(pooled[f"{name}_cutoff"] if pooled else None).cast("int")
        cutoff = F.when(F.col("is_pooled").isNull(), shared).otherwise(F.col(f"{name}_cutoff"))
        fails = fails | F.coalesce(F.col(name) >= cutoff, F.lit(False))
    base_failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return measures.join(cutoffs, measures.stratum.eqNullSafe(cutoffs.judged), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & ~fails).alias("kept"), *SHARES)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every document of the corpus."""
    return judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
