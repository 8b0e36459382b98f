"""Reports that help to choose the limits of the detection rules."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightwatch.functions.rules import LabelLimits, threat_label
from nightwatch.functions.time import utc_date
from nightwatch.operators import detect
from nightwatch.plans import detection
from nightwatch.schemas import RECORD_ID

#: Limits tried by default: failures for brute force, requests for a flood, requests for a scan.
SETTINGS = tuple(product((10, 20, 50), (500, 1000), (10, 100)))


def detector_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged events that each pair of rules shares, per UTC day.

    A pair appears once, in text order; a rule paired with itself gives all
    events it flagged.  Events are counted by their set of rules before the
    sets are paired, so only a few rows per day are expanded.
    """
    flagged = detection.detect_all_rules(spark, folder)
    sets = flagged.groupBy(utc_date(F.col("timestamp")).alias("day"), "rules").agg(F.count(F.lit(1)).alias("events"))
    pairs = sets.select("day", "rules", "events", F.explode("rules").alias("rule_a")).select(
        "day", "events", "rule_a", F.explode("rules").alias("rule_b"))
    return pairs.where("rule_a <= rule_b").groupBy("day", "rule_a", "rule_b").agg(F.sum("events").alias("shared_events"))


def threshold_sweep(spark: SparkSession, folder: str, settings: Iterable[tuple[int, int, int]] = SETTINGS) -> DataFrame:
    """Threats and their sources by type under each of ``settings`` (at least one).

    The rolling counts are made once for all settings.  Rows are counted by
    source and labels before they are expanded to one row per setting.
    """
    tried = list(dict.fromkeys(settings))
    activity = detect.source_activity(detection.candidate_logs(spark, folder), dedupe_by=RECORD_ID)
    known = [F.col(c) for c in ("failed_count", "request_count", "destination_port", "hour_of_day", "is_internal_ip")]
    labels = F.array(*[
        threat_label(*known, LabelLimits(brute_force_failures=failures, flood_requests=flood, busy_requests=scan))
        for failures, flood, scan in tried])
    counted = activity.groupBy("source_ip", labels.alias("labels")).agg(F.count(F.lit(1)).alias("events"))
    limits = F.array(*[
        F.struct(F.lit(failures).alias("brute_force"), F.lit(flood).alias("ddos"), F.lit(scan).alias("port_scan"))
        for failures, flood, scan in tried])
    labelled = counted.select("source_ip", "events", F.posexplode("labels").alias("at", "threat_type")).where(
        "threat_type is not null")
    return labelled.groupBy("at", "threat_type").agg(
        F.sum("events").alias("threats"), F.count_distinct("source_ip").alias("sources")
    ).select(limits[F.col("at")].alias("limits"), "threat_type", "threats", "sources").select(
        "limits.*", "threat_type", "threats", "sources")
