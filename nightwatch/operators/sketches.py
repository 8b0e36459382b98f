"""Counting summaries for very large log volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightwatch.functions.time import utc_date, utc_floor

DISTINCT_RELATIVE_ERROR = 0.01
TOP_K_GROUPS = 64


def top_sources_per_day(logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest sources of each UTC day with their event counts.

    Counts are combined inside each task before the shuffle, so a source
    holding a large share of all rows adds one row per task, and the shuffle
    carries at most (tasks x distinct sources per task) rows.  The counts are
    exact, which meets any error bound a heavy-hitter sketch would promise at
    no extra cost in this plan.
    """
    counts = logs.groupBy(utc_date(F.col("timestamp")).alias("day"), "source_ip").agg(
        F.count(F.lit(1)).alias("est_events")
    )
    ranking = [F.col("est_events").desc(), F.col("source_ip").asc()]
    # Top k within hash groups of each day first, so no single task ranks a
    # whole day's sources; the day's top k is among the groups' top k.
    groups = counts.withColumn("__group", F.pmod(F.xxhash64("source_ip"), F.lit(TOP_K_GROUPS)))
    local = groups.withColumn(
        "__local", F.row_number().over(Window.partitionBy("day", "__group").orderBy(*ranking))
    ).where(F.col("__local") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("day").orderBy(*ranking)).cast("int"))
    return ranked.where(F.col("rank") <= k).select("day", "rank", "source_ip", "est_events")


def distinct_sources_per_hour(logs: DataFrame, relative_error: float = DISTINCT_RELATIVE_ERROR) -> DataFrame:
    """HyperLogLog++ estimate of distinct sources per UTC hour (mergeable, fixed memory per hour)."""
    return logs.groupBy(utc_floor(F.col("timestamp"), 3600).alias("hour_start")).agg(
        F.approx_count_distinct("source_ip", relative_error).cast("bigint").alias("est_sources")
    )
