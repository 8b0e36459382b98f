"""Daily threat summaries that merge: questions about any range of days are answered without the events."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightwatch.functions.time import utc_date

#: The sketch of a day's sources has 2 ** this many registers: 16 KB, and a relative error of 0.8 %.
SKETCH_BITS = 14
SPANS = (1, 7, 30)


def daily_summaries(threats: DataFrame) -> DataFrame:
    """One row per UTC day of ``threats``: threats, sources, scores and digest.

    ``sources`` is a mergeable sketch of the distinct source addresses.
    ``scores`` maps each risk score (101 at most) to its number of threats, from
    which quantiles are exact.  ``digest`` changes when any source or score of
    the day does, whatever the order of rows.
    """
    mark = F.xxhash64("partition", "offset", "source_ip", "risk_score").cast("decimal(38,0)")
    scored = threats.groupBy(utc_date(F.col("timestamp")).alias("day"), "risk_score").agg(
        F.count(F.lit(1)).alias("threats"), F.hll_sketch_agg("source_ip", SKETCH_BITS).alias("sources"), F.sum(mark).alias("digest"))
    return scored.groupBy("day").agg(
        F.sum("threats").alias("threats"), F.hll_union_agg("sources").alias("sources"),
        F.map_from_entries(F.collect_list(F.struct("risk_score", "threats"))).alias("scores"), F.sum("digest").alias("digest"))


def _quantile(scores: Column, threats: Column, share: float) -> Column:
    """Smallest score that at least ``share`` of the threats do not exceed; ``scores`` lists (risk_score, threats) in order."""
    start = F.struct(F.lit(0).cast("bigint").alias("upto"), F.lit(None).cast("int").alias("score"))
    return F.aggregate(scores, start, lambda seen, own: F.struct(
        (seen["upto"] + own["threats"]).alias("upto"),
        F.coalesce(seen["score"], F.when(seen["upto"] + own["threats"] >= threats * share, own["risk_score"])).alias("score")))["score"]


def range_summaries(summaries: DataFrame, spans: Iterable[int] = SPANS) -> DataFrame:
    """For each stored day and span, what the days of the span that ends there add up to.

    Columns: day, span_days, threats, est_sources, score_p50 and score_p95.  Only
    ``summaries`` is read.
    """
    days = F.array(*[F.lit(span) for span in dict.fromkeys(spans)])
    ends = summaries.select("day", F.explode(days).alias("span_days"))
    wanted = ends.select("day", "span_days", F.explode(F.sequence(F.date_sub("day", F.col("span_days") - 1), "day")).alias("part"))
    parts = wanted.join(summaries.withColumnRenamed("day", "part"), "part")
    ranges = parts.groupBy("day", "span_days").agg(
        F.sum("threats").alias("threats"), F.hll_sketch_estimate(F.hll_union_agg("sources")).alias("est_sources"))
    scores = parts.select("day", "span_days", F.explode("scores").alias("risk_score", "threats")).groupBy("day", "span_days", "risk_score").agg(
        F.sum("threats").alias("threats")).groupBy("day", "span_days").agg(
        F.array_sort(F.collect_list(F.struct("risk_score", "threats"))).alias("scores"))
    return ranges.join(scores, ["day", "span_days"]).select(
        "day", "span_days", "threats", F.col("est_sources").cast("bigint").alias("est_sources"),
        *[_quantile(F.col("scores"), F.col("threats"), share).alias(name) for name, share in (("score_p50", 0.5), ("score_p95", 0.95))])
