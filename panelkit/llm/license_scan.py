"""License notices in documents, found by voting on diagonals.

Every run of three words of every text is joined with the places where the known
notices have it.  Matches of one notice whose places differ by the same offset lie
on one diagonal, as a copied notice's do.  A short phrase counts where a diagonal
has all of it.  For a longer notice, neighbouring diagonals are merged, so that a
copy with a few words added or left out is still one span, and spans are accepted
when they hold enough of the notice.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelkit.llm.tables import materialize, read_table, text_or_empty

GRAM_WORDS = 3
#: Phrases that name a license by themselves; all their words must stand one after the other.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
#: Openings of common notices, of which a part may be missing or changed.
NOTICES = [
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction"""),
    ("apache-2", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at"""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met"""),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation"""),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike License"),
]
#: Share of a notice's word runs that a span must hold.
LEAST_SHARE = 0.6
#: A copy may have this many words more or fewer between two matches.
MOST_SHIFT = 3
MOST_GAP = 8

_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _templates(spark: SparkSession) -> DataFrame:
    """Each notice's word runs with their places; a few hundred rows."""
    rows = []
    for number, (label, text) in enumerate(PHRASES + NOTICES):
        words = re.findall("[0-9a-z]+", text.lower())
        grams = len(words) - GRAM_WORDS + 1
        rows += [(number, label, number < len(PHRASES), grams, place, *words[place : place + GRAM_WORDS])
                 for place in range(grams)]
    values = ", ".join("({}, '{}', {}, {}, {}, '{}', '{}', '{}')".format(*row) for row in rows)
    table = spark.sql(f"SELECT * FROM VALUES {values} AS t(notice, label, is_phrase, grams, notice_place, w0, w1, w2)")
    return table.withColumn("gram", F.xxhash64("w0", "w1", "w2"))


def _texts_as_words(docs: DataFrame) -> DataFrame:
    # The only letters outside A-Z whose lower case has an ASCII letter.
    text = F.replace(F.replace(text_or_empty("text"), F.lit("K"), F.lit("é")), F.lit("İ"), F.lit("é"))
    # Breaks at both ends, so that the first and last of the split parts are always empty.
    return docs.select("doc_id", F.split(F.concat(F.lit(" "), F.lower(text), F.lit(" ")), _BREAKS).alias("words"))


def _matches(docs: DataFrame) -> DataFrame:
    """Places where a word run of a text is one of a notice."""
    word = lambda k: F.get("words", F.col("place") + k)
    places = F.sequence(F.lit(1), F.greatest(F.size("words") - GRAM_WORDS - 1, F.lit(1)))
    grams = _texts_as_words(docs).select("doc_id", "words", F.explode(places).alias("place")).withColumn(
        "text_gram", F.xxhash64(word(0), word(1), word(2)))
    templates = F.broadcast(_templates(docs.sparkSession))
    equal = ((F.col("text_gram") == F.col("gram")) & (word(0) == F.col("w0")) & (word(1) == F.col("w1"))
             & (word(2) == F.col("w2")))
    return grams.join(templates, equal).select(
        "doc_id", "notice", "label", "is_phrase", "grams", "notice_place", (F.col("place") - 1).alias("place")).distinct()


def _phrase_places(matches: DataFrame) -> DataFrame:
    """Per document the places of whole phrases: those whose diagonal has every word run."""
    diagonal = (F.col("place") - F.col("notice_place")).alias("start")
    whole = matches.filter("is_phrase").groupBy("doc_id", "notice", "label", "grams", diagonal).agg(
        F.count("*").alias("votes")).filter("votes = grams")
    return whole.groupBy("doc_id").agg(
        F.count("*").alias("n_base"), F.min("start").cast("long").alias("first_word"),
        F.max("start").cast("long").alias("last_word"), F.collect_set("label").alias("base"))


def _notice_spans(matches: DataFrame) -> DataFrame:
    """Per document the labels of notices of which a span holds enough, and the best share."""
    # Phrases that a notice repeats also match on far diagonals; those must not cut the copy's own.
    by_offset = Window.partitionBy("doc_id", "notice").orderBy("offset", "place")
    in_text = Window.partitionBy("doc_id", "notice", "diagonals").orderBy("place", "notice_place")
    breaks = lambda name, most, order: F.sum(F.coalesce(F.col(f"{name}_step") > most, F.lit(True)).cast("int")).over(order)
    step = lambda name, order: F.col(name) - F.lag(name).over(order)
    spans = (
        matches.filter("not is_phrase").withColumn("offset", F.col("place") - F.col("notice_place"))
        .withColumn("offset_step", step("offset", by_offset))
        .withColumn("diagonals", breaks("offset", MOST_SHIFT, by_offset))
        .withColumn("place_step", step("place", in_text))
        .withColumn("span", breaks("place", MOST_GAP, in_text))
        .groupBy("doc_id", "notice", "label", "grams", "diagonals", "span")
        .agg((F.count_distinct("notice_place") / F.col("grams")).alias("share")))
    return spans.filter(F.col("share") >= LEAST_SHARE).groupBy("doc_id").agg(
        F.collect_set("label").alias("more"), F.max("share").alias("share"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License labels of every text, with the places of its whole phrases.

    Returns doc_id, n_words, n_base (places of whole phrases), first_word and
    last_word (the smallest and largest such place, counted in words from 0),
    base_labels, labels (with those of longer notices) and score, the share found
    of the best notice.  One row per input row; a null text counts as empty; rows
    repeated with one doc_id and text have equal results.
    """
    matches = materialize(_matches(docs), "notice-matches")
    found = materialize(_phrase_places(matches).join(_notice_spans(matches), "doc_id", "full").withColumnRenamed(
        "doc_id", "found_id"), "notices")
    counts = _texts_as_words(docs).select("doc_id", (F.size("words") - 2).cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    base, more = F.coalesce("base", none), F.coalesce("more", none)
    joined = lambda labels: F.array_join(F.sort_array(labels), ",")
    return counts.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left").select(
        "doc_id", F.greatest("n_words", F.lit(0)).alias("n_words"), F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word", "last_word", joined(base).alias("base_labels"), joined(F.array_union(base, more)).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of the whole corpus."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
