"""Message templates: raw log lines grouped by the words that many of them share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_PERCENT = 1
ANY_WORD = "*"


def line_words(line: Column) -> Column:
    """Distinct words of a line in the order of their first place, each run of digits as ``#``; null for a null line."""
    words = F.split(F.regexp_replace(line, "[0-9]+", "#"), "[ \\t\\n\\r]+")
    return F.array_distinct(F.filter(words, lambda word: word != ""))


def fixed_words(lines: DataFrame, min_percent: float = MIN_PERCENT) -> list[str]:
    """Words in at least ``min_percent`` percent of ``lines`` (column words).

    There are at most ``100 / min_percent`` times as many as a line has words on average.
    """
    if min_percent <= 0:
        raise ValueError("min_percent must be above 0")
    total = lines.count()
    counted = lines.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("lines"))
    return [row.word for row in counted.where(F.col("lines") * 100 >= total * min_percent).select("word").collect()]


def with_templates(lines: DataFrame, min_percent: float = MIN_PERCENT, column: str = "line") -> DataFrame:
    """``lines`` that have a word, with ``template``: their fixed words, and ``*`` for each other word."""
    worded = lines.withColumn("words", line_words(F.col(column))).where(F.size("words") > 0)
    fixed = fixed_words(worded.select("words"), min_percent)
    kept = F.transform("words", lambda word: F.when(word.isin(fixed), word).otherwise(ANY_WORD))
    return worded.withColumn("template", F.array_join(kept, " ")).drop("words")


def template_report(lines: DataFrame) -> DataFrame:
    """Lines of each template, and when the first and the last of them came."""
    return lines.groupBy("template").agg(
        F.count(F.lit(1)).alias("lines"), F.min("ingest_time").alias("first_seen"), F.max("ingest_time").alias("last_seen"))
