"""License scanning by diagonal voting.

Every run of consecutive words of every document whose hash a license template
has, too, is joined to the places of that run in the templates.  Hits of one copy share the
offset between document and template (a diagonal), so counting hits per
diagonal finds copies of any length in one pass; neighbouring diagonals are
parts of one copy with words added or missing.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightwatch.llm.text import split_words, word_grams

#: ASCII characters other than letters and digits part words.
SEPARATORS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"

#: Short phrases that name a license, found only where they stand whole.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Standard sentences of common license notices, found also where words are added or missing.
NOTICES = {
    "mit-notice": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction",
        "the software is provided as is without warranty of any kind express or implied including but not limited to the "
        "warranties of merchantability fitness for a particular purpose and noninfringement",
    ),
    "apache-notice": (
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with "
        "the license you may obtain a copy of the license at",
        "unless required by applicable law or agreed to in writing software distributed under the license is distributed "
        "on an as is basis without warranties or conditions of any kind either express or implied",
    ),
    "gpl-notice": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
        "public license as published by the free software foundation",
        "this program is distributed in the hope that it will be useful but without any warranty without even the implied "
        "warranty of merchantability or fitness for a particular purpose",
    ),
    "bsd-notice": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met",
        "this software is provided by the copyright holders and contributors as is and any express or implied warranties "
        "including but not limited to the implied warranties of merchantability and fitness for a particular purpose are "
        "disclaimed",
    ),
    "mpl-notice": (
        "this source code form is subject to the terms of the mozilla public license v 2 0",
    ),
    "cc-notice": (
        "this work is licensed under a creative commons attribution 4 0 international license",
    ),
}

PHRASE_GRAM, NOTICE_GRAM = 2, 4
#: Diagonals at most this far apart belong to one copy.
MAX_SHIFT = 3
#: Share of a notice's word runs that a copy must hold.
MIN_COVERAGE = 0.5


def _grams(words: Column) -> Column:
    """Place, run length and hash of each run of two and of four words."""

    def placed(size: int) -> Column:
        return F.transform(word_grams(words, size), lambda run, at: F.struct(
            at.alias("at"), F.lit(size).alias("size"), run.alias("hash")))

    return F.concat(placed(PHRASE_GRAM), placed(NOTICE_GRAM))


def lower_words(text: Column) -> Column:
    """Lower-cased words of ``text``.

    The Kelvin sign and the dotted capital I, whose lower case holds an ASCII
    letter, become another letter first: they must not complete an ASCII word.
    """
    return split_words(F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), "[\u212a\u0130]", "\u00e9")), SEPARATORS)


def template_grams(spark, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, Iterable[str]] = NOTICES) -> DataFrame:
    """Places of the templates' word runs: template, label, whole, runs, template_at, size, hash, run."""
    listed = [(phrase, label, True, PHRASE_GRAM) for phrase, label in phrases.items()]
    listed += [(notice, label, False, NOTICE_GRAM) for label, own in notices.items() for notice in own]
    table = spark.createDataFrame(listed, "template string, label string, whole boolean, size int")
    words = F.split("template", " ")
    placed = table.select("*", (F.size(words) - F.col("size") + 1).alias("runs"), words.alias("own"),
                          F.explode(_grams(words)).alias("gram")).where("gram.size = size")
    return placed.select(F.hash("template").alias("template"), "label", "whole", "runs", F.col("gram.at").alias("template_at"),
                         "size", F.col("gram.hash").alias("hash"),
                         F.slice("own", F.col("gram.at") + 1, F.col("size")).alias("run"))


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", phrases: Mapping[str, str] = PHRASES,
                  notices: Mapping[str, Iterable[str]] = NOTICES) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    ``phrases`` (two words or more, with their labels) count where they stand
    whole, ``notices`` (labels with sentences of four words or more) also with
    changes; both in lower case without punctuation.
    ``n_base`` counts the places of phrases, ``first_word`` and
    ``last_word`` are the first and last word at which one starts; ``labels``
    adds the notices found to the phrases' labels.  ``score`` is the largest
    share of a template that the text holds: 1 for a phrase.  Null and empty
    texts have no words and no labels.
    """
    spark = docs.sparkSession
    templates = template_grams(spark, phrases, notices).withColumnsRenamed({"size": "run_size", "hash": "run_hash"})
    # As many hashes as the templates have words.
    hashes = [row[0] for row in templates.select("run_hash").distinct().collect()]
    worded = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
                         lower_words(F.col(text)).alias("words"))

    def shared(words: Column) -> Column:
        """The runs that a template may have, with their words; a text carries no others out of its row."""
        return F.transform(F.filter(_grams(words), lambda gram: gram["hash"].isin(hashes)), lambda gram: F.struct(
            gram["at"], gram["size"], gram["hash"], F.slice(words, gram["at"] + 1, gram["size"]).alias("words")))

    found = worded.select("row", "doc_id", F.size("words").alias("n_words"), shared(F.col("words")).alias("grams"))
    # A document without any such run stays in the result, with one row that no template meets.
    runs = found.select("row", "doc_id", "n_words", F.explode_outer("grams").alias("gram"))
    gram = F.col("gram")
    same = (gram["hash"] == F.col("run_hash")) & (gram["size"] == F.col("run_size")) & (gram["words"] == F.col("run"))
    hits = runs.join(F.broadcast(templates), same, "left")
    hits = hits.select("row", "doc_id", "n_words", "template", "label", "whole", "runs",
                       "template_at", (gram["at"] - F.col("template_at")).alias("diagonal")).repartition("row")

    votes = hits.groupBy("row", "doc_id", "n_words", "template", "label", "whole", "runs", "diagonal").agg(
        F.collect_set("template_at").alias("seen"))
    by_template = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(by_template)
    starts = F.when(F.col("whole") | apart.isNull() | (apart > MAX_SHIFT), 1).otherwise(0)
    copies = votes.withColumn("starts", starts).withColumn("copy", F.sum("starts").over(by_template))
    spans = copies.groupBy("row", "doc_id", "n_words", "template", "label", "whole", "runs", "copy").agg(
        F.min("diagonal").alias("start"),
        (F.size(F.array_distinct(F.flatten(F.collect_list("seen")))) / F.col("runs")).alias("coverage"))
    found = F.col("coverage") >= F.when(F.col("whole"), 1.0).otherwise(MIN_COVERAGE)
    phrase = found & F.col("whole")

    def joined(condition: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ",")

    return spans.groupBy("row", "doc_id", "n_words").agg(
        F.count(F.when(phrase, 1)).alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).cast("long").alias("last_word"),
        joined(phrase).alias("base_labels"), joined(found).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("coverage"))), F.lit(0.0)).alias("score"),
    ).select("doc_id", F.col("n_words").cast("long").alias("n_words"), "n_base", "first_word", "last_word",
             "base_labels", "labels", "score")
