"""Text normalisation helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(raw: Column) -> Column:
    """Binary decoded as UTF-8, invalid byte sequences replaced by U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def firewall_action(line: Column) -> Column:
    """DENY, ALLOW or UNKNOWN from the words a firewall line contains.

    Substrings count, case is ignored: ``disallowed`` is ALLOW, ``block`` and
    ``pass`` are UNKNOWN, and a null line is UNKNOWN.
    """
    lower = F.lower(line)
    return (
        F.when(lower.contains("deny") | lower.contains("drop"), "DENY")
        .when(lower.contains("allow") | lower.contains("accept"), "ALLOW")
        .otherwise("UNKNOWN")
    )


def normalize_threat_type(label: Column) -> Column:
    """Label with surrounding white space removed, upper-cased, inner blank runs turned into underscores."""
    trimmed = F.regexp_replace(label, r"^\s+|\s+$", "")
    return F.regexp_replace(F.upper(trimmed), r"\s+", "_")
