"""Time helpers computed from epoch microseconds.

They do not depend on the session time zone, so a job gives the same hours
and dates wherever it runs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _local_micros(ts: Column, timezone: str) -> Column:
    if timezone.upper() in ("UTC", "Z", "+00:00", "GMT"):
        return F.unix_micros(ts)
    # from_utc_timestamp shifts the instant so its UTC reading is the local wall time.
    return F.unix_micros(F.from_utc_timestamp(ts, timezone))


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounding toward negative infinity."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("bigint")


def hour_of_day(ts: Column, timezone: str = "UTC") -> Column:
    """Hour 0-23 of ``ts`` in ``timezone``; null when ``ts`` is null."""
    return (F.pmod(_local_micros(ts, timezone), F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast("int")


def day_of_week(ts: Column, timezone: str = "UTC") -> Column:
    """Day of week 1 (Sunday) to 7 (Saturday) of ``ts`` in ``timezone``."""
    days = floor_div(_local_micros(ts, timezone), MICROS_PER_DAY)
    # 1970-01-01 was a Thursday, day 5.
    return (F.pmod(days + 4, F.lit(7)) + 1).cast("int")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def utc_floor(ts: Column, seconds: int) -> Column:
    """``ts`` truncated down to a multiple of ``seconds`` since the epoch (UTC grid)."""
    step = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def _utc_clock(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` of ``ts`` in UTC, from epoch arithmetic (exact in any session zone)."""
    micros = F.unix_micros(ts)
    seconds_of_day = floor_div(F.pmod(micros, F.lit(MICROS_PER_DAY)), MICROS_PER_SECOND)
    clock = F.format_string(
        "%02d:%02d:%02d",
        (seconds_of_day / 3600).cast("int"),
        (F.pmod(seconds_of_day, F.lit(3600)) / 60).cast("int"),
        F.pmod(seconds_of_day, F.lit(60)).cast("int"),
    )
    return F.concat(F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit("T"), clock)


def utc_iso_seconds(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` text of ``ts`` in UTC, fraction cut."""
    return F.when(ts.isNotNull(), F.concat(_utc_clock(ts), F.lit("Z")))


def utc_iso_micros(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSSSSZ`` text of ``ts`` in UTC."""
    fraction = F.format_string("%06d", F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_SECOND)))
    return F.when(ts.isNotNull(), F.concat(_utc_clock(ts), F.lit("."), fraction, F.lit("Z")))
