"""Queries over raw firewall and web-server access lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightwatch.functions.network import first_ipv4, is_internal_ip
from nightwatch.functions.text import firewall_action
from nightwatch.functions.time import hour_of_day
from nightwatch.operators import detect, textlogs
from nightwatch.operators.rolling import Count, Distinct, rolling_metrics
from nightwatch.session import work_path
from nightwatch.sources.tables import read_table
from nightwatch.sources.threat_store import store_threats

WEB_LOGIN_THRESHOLD = 10
WEB_SCAN_THRESHOLD = 10


def firewall_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "firewall_lines")


def access_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "access_lines")


def extract_source_ips(spark: SparkSession, folder: str) -> DataFrame:
    return firewall_lines(spark, folder).select("line_id", first_ipv4(F.col("line")).alias("source_ip"))


def normalize_actions(spark: SparkSession, folder: str) -> DataFrame:
    return firewall_lines(spark, folder).select("line_id", firewall_action(F.col("line")).alias("action"))


def parse_firewall_logs(spark: SparkSession, folder: str) -> DataFrame:
    return textlogs.parse_firewall_lines(firewall_lines(spark, folder))


def firewall_threats(lines: DataFrame) -> DataFrame:
    """Flagship rules over firewall lines; there is no port, so the remote-access rule never fires."""
    parsed = textlogs.parse_firewall_lines(lines).where(F.col("source_ip") != "unknown")
    enriched = parsed.select(
        "line_id",
        "timestamp",
        "source_ip",
        "action",
        F.lit(None).cast("int").alias("destination_port"),
        hour_of_day(F.col("timestamp")).alias("hour_of_day"),
        is_internal_ip(F.col("source_ip")).alias("is_internal_ip"),
    )
    return detect.detect_threats(enriched).select(
        "line_id", "timestamp", "source_ip", "action", "is_internal_ip", "request_count", "failed_count",
        "threat_type", "risk_score",
    )


def firewall_threat_detection(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Threats in the firewall lines, written to the store under ``output`` and read back."""
    threats = firewall_threats(firewall_lines(spark, folder))
    return store_threats(threats, output or work_path(spark, "firewall-threats")).select(*threats.columns)


def parse_web_logs(spark: SparkSession, folder: str) -> DataFrame:
    return textlogs.parse_access_lines(access_lines(spark, folder))


def web_login_attacks(lines: DataFrame, threshold: int = WEB_LOGIN_THRESHOLD) -> DataFrame:
    """Refused requests (401/403) from sources with more than ``threshold`` of them in five minutes."""
    refused = textlogs.parse_access_lines(lines).where(F.col("timestamp").isNotNull() & (F.col("action") == "DENY"))
    counted = rolling_metrics(refused, ["source_ip"], [Count("failures_5min", 300)])
    return counted.where(F.col("failures_5min") > threshold).select(
        "line_id", "timestamp", "source_ip", "status", "failures_5min", F.lit("BRUTE_FORCE").alias("threat_type")
    )


def web_login_attack_detection(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Login attacks in the access lines, written to the store under ``output`` and read back."""
    threats = web_login_attacks(access_lines(spark, folder))
    return store_threats(threats, output or work_path(spark, "web-login-attacks")).select(*threats.columns)


def web_scans(lines: DataFrame, threshold: int = WEB_SCAN_THRESHOLD) -> DataFrame:
    """Client-error requests from sources asking for more than ``threshold`` distinct paths in a minute."""
    errors = textlogs.parse_access_lines(lines).where(
        F.col("timestamp").isNotNull() & F.col("status").between(400, 499)
    ).withColumn("path", textlogs.request_path(F.col("message")))
    counted = rolling_metrics(errors, ["source_ip"], [Distinct("distinct_paths", 60, "path")])
    return counted.where(F.col("distinct_paths") > threshold).select(
        "line_id", "timestamp", "source_ip", "path", "distinct_paths", F.lit("PORT_SCAN").alias("threat_type")
    )


def web_scan_detection(spark: SparkSession, folder: str) -> DataFrame:
    return web_scans(access_lines(spark, folder))
