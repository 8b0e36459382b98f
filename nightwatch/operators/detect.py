"""Threat detectors over valid security logs.

The classifier (``detect_threats``) labels and scores each event from two
trailing five-minute counts per source.  The single-rule detectors flag brute
force per source and destination, port scans by distinct ports, floods by
request rate, failure bursts per source and rare sources active at night.
``detect_all_rules`` runs them all from one shared shuffle.

Every detector accepts logs carrying ``partition``/``offset`` (or any other
identity) and passes extra columns through.  With ``dedupe_by`` the rolling
stage also removes replayed copies of a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightwatch.functions.rules import DEFAULT_LIMITS, LabelLimits, failed_attempt, risk_score, threat_label
from nightwatch.functions.time import utc_floor
from nightwatch.operators.rolling import Count, Distinct, rolling_metrics

FIVE_MINUTES = 300
ONE_MINUTE = 60

BRUTE_FORCE_THRESHOLD = 20
PORT_SCAN_THRESHOLD = 10
FLOOD_THRESHOLD = 500
LOGIN_BURST_THRESHOLD = 10
WIDE_SCAN_THRESHOLD = 100
RARE_SOURCE_MAX_EVENTS = 5
#: From the first hour up to the second, UTC.
NIGHT_HOURS = (2, 4)


def _is_deny():
    return F.col("action") == "DENY"


def classify(metrics: DataFrame, limits: LabelLimits = DEFAULT_LIMITS) -> DataFrame:
    """Add ``threat_type`` and ``risk_score`` from ``failed_count`` and ``request_count``."""
    fc, rc = F.col("failed_count"), F.col("request_count")
    internal = F.col("is_internal_ip")
    return metrics.withColumn(
        "threat_type", threat_label(fc, rc, F.col("destination_port"), F.col("hour_of_day"), internal, limits)
    ).withColumn("risk_score", risk_score(fc, rc, internal))


def source_activity(
    logs: DataFrame,
    seconds: int = FIVE_MINUTES,
    direction: str = "trailing",
    bucket_seconds: int | None = None,
    dedupe_by: list[str] | None = None,
) -> DataFrame:
    """Add ``failed_attempts``, ``request_count`` and ``failed_count`` per source."""
    return rolling_metrics(
        logs.withColumn("failed_attempts", failed_attempt(F.col("action"))),
        ["source_ip"],
        [Count("request_count", seconds), Count("failed_count", seconds, when=_is_deny())],
        direction=direction,
        bucket_seconds=bucket_seconds,
        dedupe_by=dedupe_by,
    )


def detect_threats(
    logs: DataFrame,
    seconds: int = FIVE_MINUTES,
    direction: str = "trailing",
    bucket_seconds: int | None = None,
    dedupe_by: list[str] | None = None,
    limits: LabelLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Labelled events with their rolling counts and 0-100 risk score.

    Off-hours events are threats even at score 0.  ``direction='leading'``
    counts the range ``[t, t + W]`` instead, for comparison with
    forward-looking frames.
    """
    scored = classify(source_activity(logs, seconds, direction, bucket_seconds, dedupe_by), limits)
    return scored.where(F.col("threat_type").isNotNull())


def detect_brute_force(
    logs: DataFrame,
    threshold: int = BRUTE_FORCE_THRESHOLD,
    seconds: int = FIVE_MINUTES,
    bucket_seconds: int | None = None,
    dedupe_by: list[str] | None = None,
) -> DataFrame:
    """DENY rows whose source sent more than ``threshold`` DENY rows to the same destination."""
    denied = logs.where(_is_deny())
    counted = rolling_metrics(
        denied,
        ["source_ip", "destination_ip"],
        [Count("failures_5min", seconds)],
        bucket_seconds=bucket_seconds,
        dedupe_by=dedupe_by,
    )
    return counted.where(F.col("failures_5min") > threshold).withColumn("threat_type", F.lit("BRUTE_FORCE"))


def suspected_breaches(
    logs: DataFrame,
    threshold: int = BRUTE_FORCE_THRESHOLD,
    seconds: int = FIVE_MINUTES,
    bucket_seconds: int | None = None,
    dedupe_by: list[str] | None = None,
) -> DataFrame:
    """ALLOW rows whose source had more than ``threshold`` DENY rows at the same destination just before."""
    counted = rolling_metrics(
        logs.where(F.col("action").isin("ALLOW", "DENY") & F.col("destination_ip").isNotNull()),
        ["source_ip", "destination_ip"],
        [Count("failures_before", seconds, when=_is_deny())],
        bucket_seconds=bucket_seconds,
        dedupe_by=dedupe_by,
    )
    return counted.where((F.col("action") == "ALLOW") & (F.col("failures_before") > threshold))


def detect_login_bursts(
    logs: DataFrame,
    threshold: int = LOGIN_BURST_THRESHOLD,
    seconds: int = FIVE_MINUTES,
    bucket_seconds: int | None = None,
    dedupe_by: list[str] | None = None,
) -> DataFrame:
    """DENY rows whose source sent more than ``threshold`` DENY rows to any destination."""
    counted = rolling_metrics(
        logs.where(_is_deny()),
        ["source_ip"],
        [Count("failures_5min", seconds)],
        bucket_seconds=bucket_seconds,
        dedupe_by=dedupe_by,
    )
    return counted.where(F.col("failures_5min") > threshold).withColumn("threat_type", F.lit("BRUTE_FORCE"))


def detect_port_scan(
    logs: DataFrame,
    threshold: int = PORT_SCAN_THRESHOLD,
    seconds: int = ONE_MINUTE,
    bucket_seconds: int | None = None,
    dedupe_by: list[str] | None = None,
) -> DataFrame:
    """Rows whose source touched more than ``threshold`` distinct destination ports."""
    counted = rolling_metrics(
        logs,
        ["source_ip"],
        [Distinct("unique_ports", seconds, "destination_port")],
        bucket_seconds=bucket_seconds,
        dedupe_by=dedupe_by,
    )
    return counted.where(F.col("unique_ports") > threshold).withColumn("threat_type", F.lit("PORT_SCAN"))


def detect_wide_scan(logs: DataFrame, **kwargs) -> DataFrame:
    """Port scan over more than one hundred ports in a minute."""
    kwargs.setdefault("threshold", WIDE_SCAN_THRESHOLD)
    return detect_port_scan(logs, **kwargs)


def detect_flood(
    logs: DataFrame,
    threshold: int = FLOOD_THRESHOLD,
    seconds: int = ONE_MINUTE,
    bucket_seconds: int | None = None,
    dedupe_by: list[str] | None = None,
) -> DataFrame:
    """Rows whose source sent more than ``threshold`` rows in the range, internal sources included."""
    counted = rolling_metrics(
        logs,
        ["source_ip"],
        [Count("requests_per_min", seconds)],
        bucket_seconds=bucket_seconds,
        dedupe_by=dedupe_by,
    )
    return counted.where(F.col("requests_per_min") > threshold).withColumn("threat_type", F.lit("DDOS_ATTEMPT"))


def in_night(ts: Column) -> Column:
    """Whether ``ts`` lies in the night hours."""
    time_of_day = F.unix_micros(ts) - F.unix_micros(utc_floor(ts, 86400))
    first, last = (F.lit(hour * 3600 * 1_000_000) for hour in NIGHT_HOURS)
    return (time_of_day >= first) & (time_of_day < last)


def source_counts(baseline: DataFrame) -> DataFrame:
    """Rows per source address; partial aggregation keeps a hot source cheap."""
    return baseline.groupBy("source_ip").agg(F.count(F.lit(1)).alias("baseline_events"))


def rare_sources(baseline: DataFrame, max_events: int = RARE_SOURCE_MAX_EVENTS) -> DataFrame:
    """Sources with at most ``max_events`` rows in ``baseline``, with their number."""
    return source_counts(baseline).where(F.col("baseline_events") <= max_events)


def detect_rare_night_access(
    logs: DataFrame,
    baseline: DataFrame | None = None,
    max_events: int = RARE_SOURCE_MAX_EVENTS,
) -> DataFrame:
    """Rows between 02:00 and 04:00 UTC from sources with at most ``max_events`` baseline rows.

    Only night rows are joined, and only rare sources survive the baseline
    filter, so neither join side carries a hot source.
    """
    rare = rare_sources(logs if baseline is None else baseline, max_events)
    night = logs.where(F.col("timestamp").isNotNull() & in_night(F.col("timestamp")))
    return night.join(rare, "source_ip", "inner").withColumn("threat_type", F.lit("SUSPICIOUS_TIMING"))


RULE_NAMES = ("brute_force", "classifier", "flood", "login_bursts", "port_scan", "rare_night", "wide_scan")


def detect_all_rules(
    logs: DataFrame,
    baseline: DataFrame | None = None,
    bucket_seconds: int | None = None,
    dedupe_by: list[str] | None = None,
) -> DataFrame:
    """Every rule at its defaults in one pass; ``rules`` lists the rules each flagged row hit.

    All rolling counts come from one shuffle on source and time bucket; the
    rare-night rule adds a small join against rare sources only.
    """
    deny = _is_deny()
    metrics = rolling_metrics(
        logs.withColumn("failed_attempts", failed_attempt(F.col("action"))),
        ["source_ip"],
        [
            Count("request_count", FIVE_MINUTES),
            Count("failed_count", FIVE_MINUTES, when=deny),
            Count("pair_failures", FIVE_MINUTES, when=deny, extra_keys=("destination_ip",)),
            Distinct("unique_ports", ONE_MINUTE, "destination_port"),
            Count("requests_per_min", ONE_MINUTE),
        ],
        bucket_seconds=bucket_seconds,
        dedupe_by=dedupe_by,
    )
    scored = classify(metrics)
    base = metrics if baseline is None else baseline
    rare = rare_sources(base).select(
        "source_ip", F.lit(True).alias("__rare")
    )
    is_deny = F.coalesce(deny, F.lit(False))
    hits = [
        F.when(F.col("threat_type").isNotNull(), F.lit("classifier")),
        F.when(is_deny & (F.col("pair_failures") > BRUTE_FORCE_THRESHOLD), F.lit("brute_force")),
        F.when(F.col("unique_ports") > PORT_SCAN_THRESHOLD, F.lit("port_scan")),
        F.when(F.col("requests_per_min") > FLOOD_THRESHOLD, F.lit("flood")),
        F.when(is_deny & (F.col("failed_count") > LOGIN_BURST_THRESHOLD), F.lit("login_bursts")),
        F.when(F.col("unique_ports") > WIDE_SCAN_THRESHOLD, F.lit("wide_scan")),
    ]
    # Only rows that another rule flagged, or that fall in the night, can be
    # in the result; the rest need not meet the rare sources.
    flagged = scored.withColumn("rules", F.array_compact(F.array(*hits))).where((F.size("rules") > 0) | in_night(F.col("timestamp")))
    rare_night = F.when(F.col("__rare") & in_night(F.col("timestamp")), F.array(F.lit("rare_night"))).otherwise(F.array().cast("array<string>"))
    joined = flagged.join(rare, "source_ip", "left")
    flagged = joined.withColumn("rules", F.array_sort(F.concat("rules", rare_night))).where(F.size("rules") > 0)
    is_classified = F.col("threat_type").isNotNull()
    return flagged.withColumn("risk_score", F.when(is_classified, F.col("risk_score"))).drop("__rare")
