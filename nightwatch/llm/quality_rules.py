"""Heuristic document quality rules, compiled from a threshold table into one projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightwatch.llm.text import let, split_words, word_grams

#: Common function words of the languages in ``LISTED_LANGUAGES``.
STOP_WORDS = (
    "the and of to in is it that for on with as was be by this from or an are at not "
    "le la les de des du et un une est que qui dans pour par sur au elle il ne pas "
    "der die das und den dem von zu mit sich auf für ist im ein eine nicht auch es "
    "el los las y en una por con para se del al lo su como más"
).split()

#: Texts said to be in any other language are not judged by their stop words.
LISTED_LANGUAGES = ("en", "fr", "de", "es")

#: (measure, smallest allowed, largest allowed); None leaves a side open.  Ratios are per word or per line.
THRESHOLDS = (
    ("mean_word_chars", 2.0, 16.0),
    ("symbol_ratio", None, 0.10),
    ("exclamation_ratio", None, 0.25),
    ("stop_word_ratio", 0.02, None),
    ("duplicate_line_ratio", None, 0.50),
)

SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a ``window``-word run that occurs at least twice in ``words``.

    Runs are compared by 64-bit hash.  Sorting (hash, position) brings equal
    runs together; the positions found are then swept once, counting each word
    under overlapping runs once.
    """

    def covered(starts: Column) -> Column:
        nothing = F.struct(F.lit(0).alias("total"), F.lit(-window).alias("last"))
        swept = F.aggregate(starts, nothing, lambda seen, at: F.struct(
            (seen["total"] + F.least(F.lit(window), at - seen["last"])).alias("total"), at.alias("last")))
        return swept["total"]

    def repeats(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda run, i: (
            (run["hash"] == F.get(ordered, i - 1)["hash"]) | (run["hash"] == F.get(ordered, i + 1)["hash"])))
        return covered(F.sort_array(F.transform(twice, lambda run: run["at"])))

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(F.sort_array(placed), repeats))

    return let(word_grams(words, window), count).cast("long")


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one struct column ``measures``: counts and ratios of the whole text (null text: no words).

    Counts: ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_lines`` (lines that have a word), ``n_dup_lines`` (those equal to an
    earlier one) and ``n_repeat_words``.  Ratios over no words are zero.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    stop_words = [form for word in STOP_WORDS for form in (word, word.capitalize())]

    def measured(words: Column) -> Column:
        n = F.size(words).cast("long")
        return F.struct(
            n.alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.size(F.split(whole, SYMBOLS)) - 1).cast("long").alias("n_symbols"),
            (F.size(F.split(whole, "!")) - 1).cast("long").alias("n_exclamations"),
            F.size(F.filter(words, lambda w: w.isin(stop_words))).cast("long").alias("n_stop_words"),
            let(lines, lambda own: F.struct(
                F.size(own).cast("long").alias("n_lines"),
                (F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"))).alias("lines"),
            repeated_words(words).alias("n_repeat_words"),
        )

    counted = docs.withColumn("measures", let(split_words(F.col(text)), measured))
    m = F.col("measures")

    def per(count: Column, total: Column) -> Column:
        return F.when(total > 0, count / total).otherwise(0.0)

    return counted.withColumn("measures", F.struct(
        m["n_words"], m["word_chars"], m["n_symbols"], m["lines"]["n_lines"], m["lines"]["n_dup_lines"],
        m["n_repeat_words"],
        per(m["word_chars"], m["n_words"]).alias("mean_word_chars"),
        per(m["n_symbols"], m["n_words"]).alias("symbol_ratio"),
        per(m["n_exclamations"], m["n_words"]).alias("exclamation_ratio"),
        per(m["n_stop_words"], m["n_words"]).alias("stop_word_ratio"),
        per(m["lines"]["n_dup_lines"], m["lines"]["n_lines"]).alias("duplicate_line_ratio"),
    ))


def within(measures: Column, thresholds=THRESHOLDS) -> Column:
    """True where every measure lies within its thresholds."""
    passed = F.lit(True)
    for name, low, high in thresholds:
        if low is not None:
            passed = passed & (measures[name] >= low)
        if high is not None:
            passed = passed & (measures[name] <= high)
    return passed


def judge_quality(docs: DataFrame, text: str = "text", thresholds=THRESHOLDS, lang: str | None = None) -> DataFrame:
    """``docs`` with ``measures``, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 20 words, and texts where more
    than 30 % of the words lie in repeated eight-word runs; ``kept`` is true for
    the others if every measure lies within ``thresholds``.  Null and empty
    texts have no words, so they fail.  ``lang`` names a column with the texts'
    languages: those without a list of stop words skip that one threshold.
    """
    m = F.col("measures")
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
    judged = text_measures(docs, text).withColumn("base_failed", failed)
    passed = within(m, thresholds)
    if lang is not None:
        unlisted = F.coalesce(~F.lower(F.col(lang)).isin(*LISTED_LANGUAGES), F.lit(False))
        passed = passed | (unlisted & within(m, [rule for rule in thresholds if rule[0] != "stop_word_ratio"]))
    return judged.withColumn("kept", ~F.col("base_failed") & passed)


def keep_good_documents(docs: DataFrame, text: str = "text", thresholds=THRESHOLDS, lang: str | None = None) -> DataFrame:
    """The rows of ``docs`` whose text passes the rules, with their own columns only."""
    own = docs.select(F.struct("*").alias("document"))
    language = F.lit(None).cast("string") if lang is None else F.col("document")[lang]
    judged = judge_quality(own.select("document", F.col("document")[text].alias("text"), language.alias("lang")), "text", thresholds, "lang")
    return judged.where("kept").select("document.*")
