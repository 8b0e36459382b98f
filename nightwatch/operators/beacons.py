"""Beaconing: how steadily a source connects to a destination."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightwatch.functions.time import MICROS_PER_HOUR, floor_div

MIN_CONNECTIONS = 10
#: Gaps count as equal to the median if they differ by at most one part in this many.
TOLERANCE_PARTS = 5
PAIR = ["source_ip", "destination_ip"]


def connection_gaps(logs: DataFrame) -> DataFrame:
    """How often (``times``) each pair has each ``gap`` in microseconds between neighbouring connection times.

    Connections at the same microsecond count once.  Gaps are taken within
    hours, then between the hours of a pair, so a pair with very many
    connections is not sorted in one task.
    """
    at = F.unix_micros("timestamp")
    times = logs.where("destination_ip is not null and timestamp is not null").select(
        *PAIR, floor_div(at, MICROS_PER_HOUR).alias("hour"), at.alias("at")).repartition(*PAIR, "hour").distinct()
    inside = times.select(*PAIR, (F.col("at") - F.lag("at").over(Window.partitionBy(*PAIR, "hour").orderBy("at"))).alias("gap"))
    hours = times.groupBy(*PAIR, "hour").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    between = hours.select(*PAIR, (F.col("first") - F.lag("last").over(Window.partitionBy(*PAIR).orderBy("hour"))).alias("gap"))
    return inside.unionByName(between).where("gap is not null").groupBy(*PAIR, "gap").agg(F.count(F.lit(1)).alias("times"))


def beacon_scores(logs: DataFrame, min_connections: int = MIN_CONNECTIONS) -> DataFrame:
    """Pairs with at least ``min_connections`` (2 or more) connection times: connections, interval_us and steadiness.

    ``interval_us`` is the median gap, the lower one of two.  ``steadiness`` is the
    share of gaps within a fifth of it, 1 for a clock.  The distinct gaps of a
    pair add up to at most the time the logs cover, so there are at most about
    eight million of them in a year, however busy the pair is.
    """
    whole, rising = Window.partitionBy(*PAIR), Window.partitionBy(*PAIR).orderBy("gap")
    counted = connection_gaps(logs).select("*", F.sum("times").over(whole).alias("gaps"), F.sum("times").over(rising).alias("upto"))
    halfway = F.col("upto") * 2 >= F.col("gaps")
    middle = counted.where(F.col("gaps") + 1 >= min_connections).withColumn(
        "interval_us", F.min(F.when(halfway, F.col("gap"))).over(whole))
    close = F.abs(F.col("gap") - F.col("interval_us")) * TOLERANCE_PARTS <= F.col("interval_us")
    return middle.groupBy(*PAIR, (F.col("gaps") + 1).alias("connections"), "interval_us").agg(
        (F.sum(F.when(close, F.col("times")).otherwise(0)) / F.sum("times")).alias("steadiness"))
