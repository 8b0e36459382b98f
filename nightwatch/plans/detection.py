"""Queries over the security-log topic: parsing, rolling metrics and detectors.

Each function takes a session and the folder holding the stored tables and
returns a lazy DataFrame in its documented column order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightwatch.functions.network import is_internal_ip
from nightwatch.functions.rules import DEFAULT_LIMITS, LabelLimits, failed_attempt, risk_score, threat_label
from nightwatch.operators import dedupe, detect, parse
from nightwatch.operators.rolling import Count, Distinct, rolling_metrics
from nightwatch.schemas import PARSED_COLUMNS, RECORD_ID, THREAT_COLUMNS
from nightwatch.session import work_path
from nightwatch.sources.tables import read_table

LOG_TOPIC_TABLE = "log_records"

KEYED = ["partition", "offset", "source_ip", "timestamp"]


def log_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stored broker records as they are."""
    return read_table(spark, folder, LOG_TOPIC_TABLE)


def records_to_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Stored broker records, spread over at least as many partitions as the cluster has cores.

    Parsing the JSON payload is the most expensive step per row; a small
    table stored as few row groups would otherwise parse on a few cores.  The
    rows are spread by record identity, which is also the distribution that
    replay removal needs, so it adds no second shuffle there.  A large table
    already scans as far more partitions than cores, and is left as it is.
    """
    records = log_records(spark, folder)
    cores = spark.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() < cores:
        records = records.repartition(cores, *RECORD_ID)
    return records


def candidate_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Valid logs before replay removal; rolling stages drop copies in their own shuffle."""
    return parse.read_valid_logs(records_to_parse(spark, folder), distinct=False)


# -- envelope and parsing ----------------------------------------------------------


def decode_envelope(spark: SparkSession, folder: str) -> DataFrame:
    return parse.decode_envelope(log_records(spark, folder)).select(
        "partition", "offset", "log_key", "log_data", "kafka_timestamp"
    )


def parse_json_logs(spark: SparkSession, folder: str) -> DataFrame:
    return parse.parse_json_logs(records_to_parse(spark, folder)).select(*PARSED_COLUMNS)


def valid_logs(spark: SparkSession, folder: str) -> DataFrame:
    return parse.read_valid_logs(records_to_parse(spark, folder)).select(*PARSED_COLUMNS)


def quarantine_bad_records(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Rejected records with their reason, written to the quarantine table under ``output`` and read back."""
    rejected = parse.quarantine_bad_records(records_to_parse(spark, folder))
    target = output or work_path(spark, "quarantine")
    rejected.write.mode("overwrite").parquet(target)
    return spark.read.schema(rejected.schema).parquet(target)


def flag_failures(spark: SparkSession, folder: str) -> DataFrame:
    parsed = parse.parse_json_logs(records_to_parse(spark, folder))
    return parsed.select("partition", "offset", "action", failed_attempt(F.col("action")).alias("failed_attempts"))


def time_features(spark: SparkSession, folder: str, timezone: str = "UTC") -> DataFrame:
    parsed = parse.parse_json_logs(records_to_parse(spark, folder), timezone=timezone)
    return parsed.select("partition", "offset", "timestamp", "hour_of_day", "day_of_week")


def tag_internal_sources(spark: SparkSession, folder: str) -> DataFrame:
    parsed = parse.parse_json_logs(records_to_parse(spark, folder))
    return parsed.select("source_ip").distinct().select("source_ip", is_internal_ip(F.col("source_ip")).alias("is_internal_ip"))


# -- rolling metrics ------------------------------------------------------------------


def rolling_requests(spark: SparkSession, folder: str, length: int = 300) -> DataFrame:
    out = rolling_metrics(candidate_logs(spark, folder), ["source_ip"], [Count("request_count", length)], dedupe_by=RECORD_ID)
    return out.select(*KEYED, "request_count")


def rolling_failures(spark: SparkSession, folder: str, length: int = 300) -> DataFrame:
    out = rolling_metrics(
        candidate_logs(spark, folder),
        ["source_ip"],
        [Count("failed_count", length, when=F.col("action") == "DENY")],
        dedupe_by=RECORD_ID,
    )
    return out.select(*KEYED, "failed_count")


def rolling_pair_failures(spark: SparkSession, folder: str, length: int = 300) -> DataFrame:
    denied = candidate_logs(spark, folder).where(F.col("action") == "DENY")
    out = rolling_metrics(denied, ["source_ip", "destination_ip"], [Count("failures_5min", length)], dedupe_by=RECORD_ID)
    return out.select("partition", "offset", "source_ip", "destination_ip", "timestamp", "failures_5min")


def rolling_distinct_ports(spark: SparkSession, folder: str, length: int = 60) -> DataFrame:
    out = rolling_metrics(
        candidate_logs(spark, folder), ["source_ip"], [Distinct("unique_ports", length, "destination_port")], dedupe_by=RECORD_ID
    )
    return out.select(*KEYED, "unique_ports")


def rolling_request_rate(spark: SparkSession, folder: str, length: int = 60) -> DataFrame:
    out = rolling_metrics(candidate_logs(spark, folder), ["source_ip"], [Count("requests_per_min", length)], dedupe_by=RECORD_ID)
    return out.select(*KEYED, "requests_per_min")


# -- classifier -----------------------------------------------------------------------


def _activity(spark, folder, direction="trailing"):
    return detect.source_activity(candidate_logs(spark, folder), direction=direction, dedupe_by=RECORD_ID)


def classify_events(spark: SparkSession, folder: str) -> DataFrame:
    act = _activity(spark, folder)
    label = threat_label(
        F.col("failed_count"), F.col("request_count"), F.col("destination_port"), F.col("hour_of_day"), F.col("is_internal_ip")
    )
    return act.select(
        "partition", "offset", "failed_count", "request_count", "destination_port", "hour_of_day", "is_internal_ip",
        label.alias("threat_type"),
    )


def score_events(spark: SparkSession, folder: str) -> DataFrame:
    act = _activity(spark, folder)
    score = risk_score(F.col("failed_count"), F.col("request_count"), F.col("is_internal_ip"))
    return act.select("partition", "offset", "failed_count", "request_count", "is_internal_ip", score.alias("risk_score"))


def threats(spark: SparkSession, folder: str, direction: str = "trailing", bucket_seconds: int | None = None,
            limits: LabelLimits = DEFAULT_LIMITS) -> DataFrame:
    """Classified threats with every parsed column (the flagship result).

    ``bucket_seconds`` sets the time slice per task of the rolling stage;
    lower it when one source dominates the traffic.
    """
    found = detect.detect_threats(
        candidate_logs(spark, folder), direction=direction, dedupe_by=RECORD_ID, bucket_seconds=bucket_seconds,
        limits=limits,
    )
    return found.select(*THREAT_COLUMNS)


def detect_threats(spark: SparkSession, folder: str, bucket_seconds: int | None = None,
                   limits: LabelLimits = DEFAULT_LIMITS) -> DataFrame:
    return threats(spark, folder, bucket_seconds=bucket_seconds, limits=limits)


def detect_threats_leading(spark: SparkSession, folder: str) -> DataFrame:
    return threats(spark, folder, direction="leading")


# -- single-rule detectors ----------------------------------------------------------------


def _rule_columns(metric: str) -> list[str]:
    return PARSED_COLUMNS + [metric, "threat_type"]


def detect_brute_force(spark: SparkSession, folder: str, threshold: int = detect.BRUTE_FORCE_THRESHOLD,
        bucket_seconds: int | None = None) -> DataFrame:
    out = detect.detect_brute_force(
        candidate_logs(spark, folder), threshold=threshold, dedupe_by=RECORD_ID, bucket_seconds=bucket_seconds
    )
    return out.select(*_rule_columns("failures_5min"))


def detect_login_bursts(spark: SparkSession, folder: str, threshold: int = detect.LOGIN_BURST_THRESHOLD,
        bucket_seconds: int | None = None) -> DataFrame:
    out = detect.detect_login_bursts(
        candidate_logs(spark, folder), threshold=threshold, dedupe_by=RECORD_ID, bucket_seconds=bucket_seconds
    )
    return out.select(*_rule_columns("failures_5min"))


def detect_port_scan(spark: SparkSession, folder: str, threshold: int = detect.PORT_SCAN_THRESHOLD,
        bucket_seconds: int | None = None) -> DataFrame:
    out = detect.detect_port_scan(
        candidate_logs(spark, folder), threshold=threshold, dedupe_by=RECORD_ID, bucket_seconds=bucket_seconds
    )
    return out.select(*_rule_columns("unique_ports"))


def detect_wide_scan(spark: SparkSession, folder: str) -> DataFrame:
    out = detect.detect_wide_scan(candidate_logs(spark, folder), dedupe_by=RECORD_ID)
    return out.select(*_rule_columns("unique_ports"))


def detect_flood(spark: SparkSession, folder: str, threshold: int = detect.FLOOD_THRESHOLD,
        bucket_seconds: int | None = None) -> DataFrame:
    out = detect.detect_flood(
        candidate_logs(spark, folder), threshold=threshold, dedupe_by=RECORD_ID, bucket_seconds=bucket_seconds
    )
    return out.select(*_rule_columns("requests_per_min"))


def detect_rare_night_access(spark: SparkSession, folder: str, max_events: int = detect.RARE_SOURCE_MAX_EVENTS) -> DataFrame:
    logs = valid_logs(spark, folder)
    out = detect.detect_rare_night_access(logs, max_events=max_events)
    return out.select(*_rule_columns("baseline_events"))


def detect_all_rules(spark: SparkSession, folder: str, bucket_seconds: int | None = None) -> DataFrame:
    out = detect.detect_all_rules(candidate_logs(spark, folder), dedupe_by=RECORD_ID, bucket_seconds=bucket_seconds)
    return out.select("partition", "offset", "source_ip", "timestamp", "rules", "threat_type", "risk_score")


def suspected_breaches(spark: SparkSession, folder: str, threshold: int = detect.BRUTE_FORCE_THRESHOLD,
                       bucket_seconds: int | None = None) -> DataFrame:
    """Allowed connections right after a brute-force attack by the same source on the same destination."""
    out = detect.suspected_breaches(
        candidate_logs(spark, folder), threshold=threshold, dedupe_by=RECORD_ID, bucket_seconds=bucket_seconds
    )
    return out.select(
        "partition", "offset", "timestamp", "source_ip", "destination_ip", "destination_port", "failures_before"
    )


def dedupe_log_records(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe.drop_retries(log_records(spark, folder))
