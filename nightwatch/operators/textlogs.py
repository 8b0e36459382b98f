"""Raw text logs - firewall/IDS lines and web-server access lines - as security-log records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightwatch.functions.network import first_ipv4
from nightwatch.functions.text import firewall_action

# Common Log Format, optionally followed by the Combined format's quoted referer
# and user agent: host ident user [time] "request" status size ["referer" "agent"].
_QUOTED = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
ACCESS_LINE = (
    r"^(\S++) (\S++) (\S++) \[([^\]]*+)\] " + _QUOTED + r" ([0-9]{3}) ([0-9]++|-)"
    + r"(?: " + _QUOTED + r" " + _QUOTED + r")?\z"
)
# Time inside the brackets: dd/Mon/yyyy:HH:mm:ss +hhmm
ACCESS_TIME = r"^([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-])([0-9]{2})([0-9]{2})$"
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def parse_firewall_lines(lines: DataFrame, ts: str = "ingest_time") -> DataFrame:
    """Time, source address and normalised action of each firewall line.

    The time is the collector's ``ts`` column (a line's own syslog time has
    neither year nor zone).  The source is the first IPv4-looking text,
    ``unknown`` when there is none; the action is DENY, ALLOW or UNKNOWN.
    """
    return lines.select(
        "line_id",
        F.col(ts).alias("timestamp"),
        first_ipv4(F.col("line")).alias("source_ip"),
        firewall_action(F.col("line")).alias("action"),
    )


def access_time(text: Column) -> Column:
    """Access-log time ``dd/Mon/yyyy:HH:mm:ss +hhmm`` as a UTC instant; null if impossible."""

    def part(i: int) -> Column:
        return F.regexp_extract(text, ACCESS_TIME, i)

    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), part(2)).cast("int")
    zone = F.concat(part(7), part(8), F.lit(":"), part(9))
    valid = text.rlike(ACCESS_TIME) & (month > 0) & (part(8).cast("int") <= 18) & (part(9).cast("int") < 60)
    instant = F.try_make_timestamp(
        part(3).cast("int"), month, part(1).cast("int"), part(4).cast("int"), part(5).cast("int"),
        part(6).cast("int"), zone,
    )
    return F.when(valid, instant)


def parse_access_lines(lines: DataFrame) -> DataFrame:
    """Common or Combined Log Format lines to security-log records; other lines are dropped.

    Status 401 or 403 is a refused request (DENY, level WARN); everything else
    is ALLOW at level INFO.
    """
    def g(i: int) -> Column:
        return F.regexp_extract(F.col("line"), ACCESS_LINE, i)

    matched = lines.where(F.col("line").isNotNull() & F.col("line").rlike(ACCESS_LINE))
    status = g(6).cast("int")
    deny = status.isin(401, 403)
    return matched.select(
        "line_id",
        access_time(g(4)).alias("timestamp"),
        g(1).alias("source_ip"),
        status.alias("status"),
        F.when(g(7) != "-", g(7).try_cast("bigint")).alias("bytes"),
        g(5).alias("message"),
        F.when(deny, "DENY").otherwise("ALLOW").alias("action"),
        F.when(deny, "WARN").otherwise("INFO").alias("log_level"),
    )


def request_path(message: Column) -> Column:
    """Second blank-separated word of a request line, null when absent."""
    parts = F.split(message, " ")
    return F.when(F.size(parts) >= 2, F.get(parts, 1))
