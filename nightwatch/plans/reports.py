"""Report queries over detected threats, the stored threat history and locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightwatch.operators import geo, history, reports
from nightwatch.plans import detection
from nightwatch.schemas import THREAT_COLUMNS
from nightwatch.sources.tables import read_table


def stored_threats(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "threat_history")


def clean_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.dedupe_threat_history(stored_threats(spark, folder))


def geo_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "geo_ranges")


# -- stored threat history ------------------------------------------------------------


def dedupe_threat_history(spark: SparkSession, folder: str) -> DataFrame:
    return clean_history(spark, folder)


def threat_events(spark: SparkSession, folder: str) -> DataFrame:
    return history.threat_events(clean_history(spark, folder))


def recent_threats(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    return history.recent_threats(clean_history(spark, folder), limit)


def threats_by_severity(spark: SparkSession, folder: str, severity: str = "HIGH", limit: int = 100) -> DataFrame:
    return history.recent_threats(clean_history(spark, folder), limit, severity=severity)


def total_threats(spark: SparkSession, folder: str) -> DataFrame:
    return history.total_threats(stored_threats(spark, folder))


def active_threats_by_type(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return history.active_threats_by_type(clean_history(spark, folder), as_of)


def top_sources(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return history.top_sources(clean_history(spark, folder), k)


def threat_stats(spark: SparkSession, folder: str) -> DataFrame:
    return history.threat_stats(stored_threats(spark, folder), clean_history(spark, folder))


def hourly_threat_trend(spark: SparkSession, folder: str) -> DataFrame:
    return history.hourly_threat_trend(clean_history(spark, folder))


def threats_by_country(spark: SparkSession, folder: str) -> DataFrame:
    located = geo.with_country(clean_history(spark, folder), geo_ranges(spark, folder))
    return reports.threats_by_country(located)


# -- detected threats -----------------------------------------------------------------------


def daily_severity_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_severity_report(detection.threats(spark, folder))


def top_targets(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return reports.top_targets(detection.threats(spark, folder), k)


def threat_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.threat_rollup(detection.threats(spark, folder))


def repeat_offenders(spark: SparkSession, folder: str) -> DataFrame:
    return reports.repeat_offenders(detection.threats(spark, folder), clean_history(spark, folder))


def enrich_threats_geoip(spark: SparkSession, folder: str) -> DataFrame:
    located = geo.with_country(detection.threats(spark, folder), geo_ranges(spark, folder))
    return located.select(*THREAT_COLUMNS, "country")


# -- parsed logs ------------------------------------------------------------------------------


def source_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.source_activity_summary(detection.valid_logs(spark, folder))


def ingest_lateness(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ingest_lateness(detection.valid_logs(spark, folder))


def enrich_geoip(spark: SparkSession, folder: str) -> DataFrame:
    sources = detection.valid_logs(spark, folder).select("source_ip").distinct()
    located = geo.with_country(sources, geo_ranges(spark, folder), keep_number=True)
    return located.select("source_ip", "ip_number", "country")


def detect_geo_anomalies(spark: SparkSession, folder: str, max_share: float = 0.01) -> DataFrame:
    located = geo.with_country(detection.valid_logs(spark, folder), geo_ranges(spark, folder))
    found = geo.detect_geo_anomalies(located, max_share=max_share)
    return found.select("partition", "offset", "timestamp", "source_ip", "destination_ip", "country", "share", "threat_type")


def threat_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return reports.threat_incidents(detection.threats(spark, folder))
