"""Threat rules as native Column expressions.

The classifier and score read two trailing five-minute counts per source:
``failed_count`` (rows whose action is exactly ``DENY``) and ``request_count``
(all rows).  Every comparison is strict.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LabelLimits:
    """Five-minute counts per source above which the classifier gives a label."""

    brute_force_failures: int = 50
    flood_requests: int = 1000
    remote_access_failures: int = 10
    busy_requests: int = 100


DEFAULT_LIMITS = LabelLimits()
REMOTE_ACCESS_PORTS = (22, 23, 3389)  # SSH, Telnet, RDP
OFF_HOURS_BEFORE = 6  # hours 0-5
OFF_HOURS_AFTER = 22  # hour 23

# Severity bands by risk score, inclusive bounds.
SEVERITY_BANDS = (("LOW", 0, 39), ("MEDIUM", 40, 69), ("HIGH", 70, 89), ("CRITICAL", 90, 100))


def failed_attempt(action: Column) -> Column:
    """1 when the action is exactly ``DENY`` (case and blanks matter), else 0."""
    return F.when(action == "DENY", 1).otherwise(0).cast("int")


def threat_label(
    failed_count: Column,
    request_count: Column,
    destination_port: Column,
    hour: Column,
    is_internal: Column,
    limits: LabelLimits = DEFAULT_LIMITS,
) -> Column:
    """First matching label, or null.

    A null port skips only the remote-access rule; a null hour matches no
    off-hours rule.
    """
    return (
        F.when(failed_count > limits.brute_force_failures, "BRUTE_FORCE")
        .when((request_count > limits.flood_requests) & ~is_internal, "DDOS_ATTEMPT")
        .when(
            F.coalesce(destination_port.isin(*REMOTE_ACCESS_PORTS), F.lit(False))
            & (failed_count > limits.remote_access_failures),
            "SSH_RDP_ATTACK",
        )
        .when(F.coalesce((hour < OFF_HOURS_BEFORE) | (hour > OFF_HOURS_AFTER), F.lit(False)), "OFF_HOURS_ACCESS")
        .when(request_count > limits.busy_requests, "PORT_SCAN")
    )


def risk_score(failed_count: Column, request_count: Column, is_internal: Column) -> Column:
    """Additive 0-100 score: failures, request volume and an external source."""
    failures = (
        F.when(failed_count > 100, 80).when(failed_count > 50, 60).when(failed_count > 10, 30).otherwise(0)
    )
    volume = F.when(request_count > 1000, 50).when(request_count > 100, 25).otherwise(0)
    external = F.when(is_internal, 0).otherwise(20)
    return F.least(failures + volume + external, F.lit(100)).cast("int")


def severity_band(score: Column) -> Column:
    """LOW, MEDIUM, HIGH or CRITICAL; null for null or out-of-range scores."""
    band = None
    for name, low, high in SEVERITY_BANDS:
        cond = score.between(low, high)
        band = F.when(cond, name) if band is None else band.when(cond, name)
    return band
