"""Behaviour changes: days on which a source does clearly more than it ever did before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightwatch.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, hour_of_day, utc_date

MEASURES = ("events", "failures", "distinct_ports", "distinct_destinations")
MARGIN = 20


def _first_change(values: Column, peak: Column, margin: int) -> Column:
    """Struct of hour, since and excess of the first hour whose excess passes ``peak + margin``, or null.

    A cumulative sum of ``value - peak`` that starts over whenever it falls to
    zero is the largest sum of any run of hours that ends here.
    """
    nothing = F.struct(F.lit(0).cast("bigint").alias("excess"), F.lit(0).alias("since"),
                       F.lit(None).cast("struct<hour:int,since:int,excess:bigint>").alias("found"))

    def next_hour(run: Column, hour: Column) -> Column:
        excess = F.greatest(run["excess"], F.lit(0)) + F.get(values, hour) - peak
        since = F.when(run["excess"] > 0, run["since"]).otherwise(hour)
        found = F.when(excess > peak + margin, F.struct(hour.alias("hour"), since.alias("since"), excess.alias("excess")))
        return F.struct(excess.alias("excess"), since.alias("since"), F.coalesce(run["found"], found).alias("found"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(23)), nothing, next_hour)["found"]


def behavior_changes(profiles: DataFrame, margin: int = MARGIN) -> DataFrame:
    """One row per source, UTC day and measure that shifted, from hourly ``profiles``.

    A day is judged against ``peak``, the largest hourly value on the source's
    earlier days; its first day is not judged.  Hours without a profile count as
    zero.  ``found_at`` is the first hour at which the excess over the peak, added
    up from ``changed_at`` on, passes the peak by more than ``margin``.
    """
    by_hour = F.map_from_entries(F.collect_list(F.struct(hour_of_day(F.col("window_start")), F.struct(*MEASURES))))
    days = profiles.groupBy("source_ip", utc_date(F.col("window_start")).alias("day")).agg(
        by_hour.alias("hours"), *[F.max(name).alias(name) for name in MEASURES])
    past = Window.partitionBy("source_ip").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)

    def judged(name: str) -> Column:
        values = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda hour: F.coalesce(
            F.try_element_at("hours", hour)[name], F.lit(0).cast("bigint")))
        return F.struct(F.lit(name).alias("measure"), F.max(name).over(past).alias("peak"), values.alias("values"))

    measured = days.select("source_ip", "day", F.array(*map(judged, MEASURES)).alias("measures"))
    one = measured.select("source_ip", "day", F.inline("measures")).where("peak is not null")
    found = one.withColumn("found", _first_change(F.col("values"), F.col("peak"), margin)).where("found is not null")

    def start(hour: str) -> Column:
        return F.timestamp_micros(F.unix_date("day") * F.lit(MICROS_PER_DAY) + F.col(hour) * F.lit(MICROS_PER_HOUR))

    return found.select("source_ip", "day", "measure", start("found.since").alias("changed_at"), start("found.hour").alias("found_at"),
                        "peak", F.col("found.excess").alias("excess"))
