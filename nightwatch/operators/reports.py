"""Aggregate reports over detected threats and parsed logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightwatch.functions.network import is_internal_ip
from nightwatch.functions.rules import severity_band
from nightwatch.functions.time import utc_date


def daily_severity_report(threats: DataFrame) -> DataFrame:
    """Threats per UTC day, type and severity band, with distinct sources and external rows."""
    return threats.groupBy(
        utc_date(F.col("timestamp")).alias("day"),
        "threat_type",
        severity_band(F.col("risk_score")).alias("severity"),
    ).agg(
        F.count(F.lit(1)).alias("threats"),
        F.count_distinct("source_ip").alias("sources"),
        F.count(F.when(~F.col("is_internal_ip"), 1)).alias("external"),
    )


def top_targets(threats: DataFrame, k: int = 10) -> DataFrame:
    """Destinations hit by the most threats; ties by address."""
    per_target = threats.where(F.col("destination_ip").isNotNull()).groupBy("destination_ip").agg(
        F.count(F.lit(1)).alias("threats"),
        F.count_distinct("source_ip").alias("sources"),
        F.max("risk_score").alias("max_score"),
    )
    order = [F.col("threats").desc(), F.col("destination_ip").asc()]
    top = per_target.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "destination_ip",
                      "threats", "sources", "max_score")


def threat_rollup(threats: DataFrame) -> DataFrame:
    """Threat counts and score sums by type and internal flag, with type subtotals and a total."""
    rolled = threats.rollup("threat_type", "is_internal_ip").agg(
        F.count(F.lit(1)).alias("threats"),
        F.sum("risk_score").cast("bigint").alias("score_sum"),
        F.grouping_id().alias("__gid"),
    )
    level = F.when(F.col("__gid") == 0, "detail").when(F.col("__gid") == 1, "type").otherwise("total")
    return rolled.select(level.alias("level"), "threat_type", "is_internal_ip", "threats", "score_sum")


def source_activity_summary(logs: DataFrame) -> DataFrame:
    """Per source over the whole input: events, failures, first and last seen, destinations."""
    return logs.groupBy("source_ip").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("action") == "DENY", 1)).alias("failures"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count_distinct("destination_ip").alias("destinations"),
    ).withColumn("is_internal_ip", is_internal_ip(F.col("source_ip")))


def ingest_lateness(logs: DataFrame) -> DataFrame:
    """Per topic partition: how late events reach the broker, in seconds."""
    lag_us = F.unix_micros(F.col("kafka_timestamp")) - F.unix_micros(F.col("timestamp"))
    return logs.withColumn("__lag", lag_us).groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("__lag") > 60_000_000, 1)).alias("late_1m"),
        F.count(F.when(F.col("__lag") > 3_600_000_000, 1)).alias("late_1h"),
        (F.max("__lag") / F.lit(1_000_000.0)).alias("max_lag_s"),
        (F.min("__lag") / F.lit(1_000_000.0)).alias("min_lag_s"),
    )


def repeat_offenders(threats: DataFrame, history: DataFrame) -> DataFrame:
    """Sources in both the current threats and the cleaned history, with both counts.

    Both sides are reduced to one row per source by partial aggregation before
    the join, so a hot source costs one row.
    """
    now = threats.groupBy("source_ip").agg(F.count(F.lit(1)).alias("new_threats"))
    past = history.where(F.col("source_ip").isNotNull()).groupBy("source_ip").agg(
        F.count(F.lit(1)).alias("past_threats"),
        F.array_sort(F.collect_set("threat_type")).alias("past_types"),
        F.max("detected_at").alias("last_past"),
    )
    return now.join(past, "source_ip", "inner").select("source_ip", "new_threats", "past_threats", "past_types", "last_past")


def threats_by_country(history_with_country: DataFrame) -> DataFrame:
    return history_with_country.groupBy("country", "threat_type").agg(
        F.count(F.lit(1)).alias("threats"), F.count_distinct("source_ip").alias("sources")
    )


INCIDENT_GAP_SECONDS = 300
INCIDENT_BUCKET_SECONDS = 3600


def _sessions(rows: DataFrame, keys: list[str], start: str, end: str, gap_us: int, label: str) -> DataFrame:
    """Number runs of rows (ordered by ``start``) whose start is at most ``gap_us`` after the previous end."""
    order = Window.partitionBy(*keys).orderBy(F.unix_micros(start), F.unix_micros(end))
    previous_end = F.max(F.unix_micros(end)).over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(previous_end.isNull() | (F.unix_micros(start) - previous_end > gap_us), 1).otherwise(0)
    marked = rows.withColumn("__opens", opens)
    running = Window.partitionBy(*keys).orderBy(F.unix_micros(start), F.unix_micros(end)).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return marked.withColumn(label, F.sum("__opens").over(running)).drop("__opens")


def threat_incidents(threats: DataFrame, gap_seconds: int = INCIDENT_GAP_SECONDS,
                     bucket_seconds: int = INCIDENT_BUCKET_SECONDS) -> DataFrame:
    """Threat events of one source and label merged into incidents.

    An event at most ``gap_seconds`` after the previous one of the same
    source and label continues its incident.  Incidents are first found
    within hourly buckets - so a source with a great many events is spread
    over many tasks - and the partial incidents, a handful per bucket, are
    then joined across bucket edges in a second, small pass.
    """
    gap_us = gap_seconds * 1_000_000
    keys = ["source_ip", "threat_type"]
    bucketed = threats.select(
        *keys, "timestamp", "risk_score",
        F.floor(F.unix_micros("timestamp") / F.lit(bucket_seconds * 1_000_000)).cast("bigint").alias("__bucket"),
    )
    within = _sessions(bucketed, keys + ["__bucket"], "timestamp", "timestamp", gap_us, "__part")
    partial = within.groupBy(*keys, "__bucket", "__part").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("events"),
        F.max("risk_score").alias("max_score"),
    )
    merged = _sessions(partial, keys, "first_seen", "last_seen", gap_us, "__incident")
    return merged.groupBy(*keys, "__incident").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("events").cast("bigint").alias("events"),
        F.max("max_score").alias("max_score"),
    ).select(*keys, "first_seen", "last_seen", "events", "max_score")
