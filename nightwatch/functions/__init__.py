"""Column expressions: pure, JVM-side building blocks used by every operator."""

from nightwatch.functions.network import first_ipv4, ipv4_number, is_internal_ip
from nightwatch.functions.rules import (
    failed_attempt,
    risk_score,
    severity_band,
    threat_label,
)
from nightwatch.functions.text import (
    firewall_action,
    normalize_threat_type,
    utf8_text,
)
from nightwatch.functions.time import (
    day_of_week,
    hour_of_day,
    utc_date,
    utc_floor,
    utc_iso_seconds,
)

__all__ = [
    "day_of_week",
    "failed_attempt",
    "firewall_action",
    "first_ipv4",
    "hour_of_day",
    "ipv4_number",
    "is_internal_ip",
    "normalize_threat_type",
    "risk_score",
    "severity_band",
    "threat_label",
    "utc_date",
    "utc_floor",
    "utc_iso_seconds",
    "utf8_text",
]
