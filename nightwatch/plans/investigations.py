"""Investigations over whole log histories: attack chains, exposure, beacons, changed behaviour, coordination, and what follows from them.

Each function takes a session and the folder of stored tables.  Jobs write
their result under ``output``, or a new path under the session's shared folder,
and return it read back.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightwatch.functions.network import ipv4_number
from nightwatch.operators import beacons, behavior, chains, changes, coordination, detect, exposure, ranges, summaries, templates
from nightwatch.plans import detection
from nightwatch.schemas import RECORD_ID
from nightwatch.session import materialize, work_path
from nightwatch.sources import threat_store
from nightwatch.sources.tables import read_if_written, read_table

#: Risk score from which a source is put on the blocklist.
BLOCKED_SCORE = 70


def _stored(result: DataFrame, path: str) -> DataFrame:
    result.write.mode("overwrite").parquet(path)
    return result.sparkSession.read.schema(result.schema).parquet(path)


def attack_chain_detection(spark: SparkSession, folder: str, output: str | None = None, max_span: int = chains.MAX_SPAN,
                           bucket_seconds: int | None = None) -> DataFrame:
    """Connections that an attacker got after scanning ports and forcing logins, stored by date."""
    steps = chains.attack_steps(detection.candidate_logs(spark, folder), bucket_seconds=bucket_seconds, dedupe_by=RECORD_ID)
    found = chains.attack_chains(steps, max_span).select(
        "partition", "offset", "timestamp", "source_ip", "destination_ip", "destination_port", "scan_at", "attack_at")
    return threat_store.store_threats(found, output or work_path(spark, "attack-chains")).select(*found.columns)


def exposure_tracing(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every host that brute-force attackers could have reached by allowed connections, and when."""
    logs = materialize(detection.candidate_logs(spark, folder).select(*RECORD_ID, "timestamp", "source_ip", "destination_ip", "action"))
    attacks = detect.detect_brute_force(logs, dedupe_by=RECORD_ID)
    return _stored(exposure.trace_exposure(exposure.allowed_connections(logs), attacks), output or work_path(spark, "exposed-hosts"))


def beacon_scores(spark: SparkSession, folder: str, min_connections: int = beacons.MIN_CONNECTIONS) -> DataFrame:
    """How steadily each source connects to each destination."""
    return beacons.beacon_scores(detection.candidate_logs(spark, folder), min_connections).select(
        "source_ip", "destination_ip", "connections", "interval_us", "steadiness")


def behavior_change_detection(spark: SparkSession, folder: str, output: str | None = None, margin: int = changes.MARGIN) -> DataFrame:
    """Days on which a source did clearly more than ever before, with the hour in which that began."""
    profiles = behavior.behavior_profiles(detection.valid_logs(spark, folder))
    return _stored(changes.behavior_changes(profiles, margin), output or work_path(spark, "behavior-changes"))


def coordinated_sources(spark: SparkSession, folder: str, min_targets: int = coordination.MIN_TARGETS,
                        min_similarity: float = coordination.MIN_SIMILARITY) -> DataFrame:
    """Pairs of sources that were refused at nearly the same targets."""
    return coordination.coordinated_sources(detection.candidate_logs(spark, folder), min_targets, min_similarity)


def firewall_message_templates(spark: SparkSession, folder: str, output: str | None = None,
                               min_percent: float = templates.MIN_PERCENT) -> DataFrame:
    """Kinds of firewall message with their number of lines; ``output`` gets the template of every line_id."""
    lines = templates.with_templates(read_table(spark, folder, "firewall_lines"), min_percent)
    return templates.template_report(_stored(lines.select("line_id", "ingest_time", "template"), output or work_path(spark, "line-templates")))


def threat_range_summary(spark: SparkSession, folder: str, output: str | None = None,
                         spans: Iterable[int] = summaries.SPANS) -> DataFrame:
    """Threats, distinct sources and score quantiles of the days up to each day, from stored daily summaries.

    Only days whose threats have changed since the last run are written again.
    """
    target = output or work_path(spark, "threat-summaries")
    fresh = materialize(summaries.daily_summaries(detection.threats(spark, folder)).withColumn(threat_store.DATE_COLUMN, F.col("day")))
    stored = read_if_written(spark, target)
    changed = fresh if stored is None else fresh.join(stored.select("day", "digest"), ["day", "digest"], "left_anti").select(*fresh.columns)
    gone = [] if stored is None else stored.join(fresh, "day", "left_anti").select("day").collect()  # as many rows as days
    dates = {row.day for row in changed.select("day").collect()} | {row.day for row in gone}
    threat_store.replace_dates(changed, target, dates)
    return summaries.range_summaries(spark.read.schema(fresh.schema).parquet(target), spans)


def firewall_blocklist(spark: SparkSession, folder: str, output: str | None = None, min_score: int = BLOCKED_SCORE) -> DataFrame:
    """The fewest address blocks that hold the external sources of risky threats and nothing else.

    ``output`` gets the blocks as text, one in each line.
    """
    risky = detection.threats(spark, folder).where(~F.col("is_internal_ip") & (F.col("risk_score") >= min_score))
    sources = risky.groupBy("source_ip").agg(F.count(F.lit(1)).alias("threats"), F.max("timestamp").alias("last_seen"))
    numbered = sources.withColumn("number", ipv4_number(F.col("source_ip"))).where("number is not null").drop("source_ip")
    blocks = materialize(ranges.address_blocks(materialize(numbered)))
    blocks.select("block").write.mode("overwrite").text(output or work_path(spark, "blocklist"))
    return blocks
