"""Alert outbox and its topic records.

One outbox row per risky source, label, five-minute bucket and enabled
channel target.  Threats are first reduced per (source, label, bucket, score)
so the join against the channel table - a theta join on the score threshold -
runs over a small pre-aggregate, never over raw threat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightwatch.functions.time import utc_floor, utc_iso_seconds

DEFAULT_MIN_SCORE = 70
BUCKET_SECONDS = 300
CHANNEL_BROADCAST_LIMIT = 10_000
MAX_SCORE = 100

OUTBOX_COLUMNS = [
    "source_ip", "threat_type", "bucket_start", "channel", "target", "events", "max_score", "first_seen",
    "last_seen", "payload",
]


def enabled_channels(channels: DataFrame, default_min_score: int = DEFAULT_MIN_SCORE) -> DataFrame:
    """Enabled (true or unset) channels, normalised, one row per (channel, target) with the lowest threshold."""
    return (
        channels.where(F.coalesce(F.col("enabled"), F.lit(True)))
        .select(
            F.lower(F.trim(F.col("channel"))).alias("channel"),
            F.trim(F.col("target")).alias("target"),
            F.coalesce(F.col("min_score"), F.lit(default_min_score)).alias("min_score"),
        )
        .groupBy("channel", "target")
        .agg(F.min("min_score").alias("min_score"))
    )


def bucket_threats(threats: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Threats reduced per source, label, bucket and score."""
    return threats.groupBy(
        "source_ip", "threat_type", utc_floor(F.col("timestamp"), bucket_seconds).alias("bucket_start"), "risk_score"
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def build_alerts(threats: DataFrame, channels: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """The alert outbox for ``threats`` and the channel table."""
    return outbox(bucket_threats(threats, bucket_seconds).join(channels_by_score(channels), "risk_score"))


def channels_by_score(channels: DataFrame) -> DataFrame:
    """Enabled channels once for each risk score (0 to 100) they accept, so that threats join on equal scores."""
    accepted = enabled_channels(channels).where(F.col("min_score") <= MAX_SCORE)
    scores = F.sequence(F.greatest(F.col("min_score"), F.lit(0)), F.lit(MAX_SCORE))
    targets = accepted.withColumn("risk_score", F.explode(scores))
    return F.broadcast(targets) if accepted.count() <= CHANNEL_BROADCAST_LIMIT else targets


def outbox(matched: DataFrame) -> DataFrame:
    """Aggregate (bucketed threat, channel) matches into outbox rows with message text."""
    grouped = matched.groupBy("source_ip", "threat_type", "bucket_start", "channel", "target").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.max("risk_score").cast("int").alias("max_score"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return with_payload(grouped)


def with_payload(grouped: DataFrame) -> DataFrame:
    """Add the alert message text to outbox rows."""
    payload = F.format_string(
        "%s from %s: %d events between %s and %s, max risk %d",
        F.col("threat_type"),
        F.coalesce(F.col("source_ip"), F.lit("unknown")),
        F.col("events"),
        utc_iso_seconds(F.col("first_seen")),
        utc_iso_seconds(F.col("last_seen")),
        F.col("max_score"),
    )
    return grouped.withColumn("payload", payload).select(*OUTBOX_COLUMNS)


def alert_id() -> F.Column:
    """``source|label|bucket start|channel|target``, the bucket start as UTC seconds text."""
    return F.concat_ws(
        "|", F.col("source_ip"), F.col("threat_type"), utc_iso_seconds(F.col("bucket_start")), F.col("channel"),
        F.col("target"),
    )


def alert_records(alerts: DataFrame) -> DataFrame:
    """Outbox rows as topic records: key = source address, value = JSON message."""
    value = F.to_json(
        F.struct(
            "source_ip",
            "threat_type",
            utc_iso_seconds(F.col("bucket_start")).alias("bucket_start"),
            "channel",
            "target",
            "events",
            "max_score",
        )
    )
    return alerts.select(
        alert_id().alias("alert_id"),
        F.encode(F.col("source_ip"), "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
    )


def unpublished(records: DataFrame, published: DataFrame | None) -> DataFrame:
    """Records whose ``alert_id`` is not yet in the published topic content."""
    fresh = records.dropDuplicates(["alert_id"])
    if published is None:
        return fresh
    return fresh.join(published.select("alert_id"), "alert_id", "left_anti")
