"""Attack chains: a port scan, then forced logins, then an allowed connection, all by one source."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightwatch.functions.time import MICROS_PER_SECOND
from nightwatch.operators import detect
from nightwatch.operators.rolling import Count, Distinct, default_bucket_seconds, rolling_metrics, time_slices

MAX_SPAN = 3600


def attack_steps(logs: DataFrame, scan_ports: int = detect.PORT_SCAN_THRESHOLD, failures: int = detect.BRUTE_FORCE_THRESHOLD,
                 bucket_seconds: int | None = None, dedupe_by: list[str] | None = None) -> DataFrame:
    """Rows that can be a step of a chain, with ``scans``, ``forces`` and ``enters`` telling which (one row may be several)."""
    deny = F.col("action") == "DENY"
    counted = rolling_metrics(
        logs, ["source_ip"],
        [Distinct("unique_ports", detect.ONE_MINUTE, "destination_port"),
         Count("pair_failures", detect.FIVE_MINUTES, when=deny, extra_keys=("destination_ip",))],
        bucket_seconds=bucket_seconds, dedupe_by=dedupe_by)
    named = F.col("destination_ip").isNotNull()
    steps = {"scans": F.col("unique_ports") > scan_ports, "forces": deny & named & (F.col("pair_failures") > failures),
             "enters": (F.col("action") == "ALLOW") & named}
    marked = counted.withColumns({name: F.coalesce(step, F.lit(False)) for name, step in steps.items()})
    return marked.where("scans or forces or enters").drop("unique_ports", "pair_failures")


def attack_chains(steps: DataFrame, max_span: int = MAX_SPAN, bucket_seconds: int | None = None) -> DataFrame:
    """Rows of ``steps`` that end a chain, with ``scan_at`` and ``attack_at``.

    In a chain the source first scans, then forces logins on a destination, and
    then gets a connection there, each strictly later and all within ``max_span``
    seconds.  ``attack_at`` is the latest forced login before the connection and
    ``scan_at`` the latest scan before that.  If this scan is too old, so is
    every other chain of the row, hence one running maximum for each step is
    enough, and a busy source is split by time.
    """
    span_us = max_span * MICROS_PER_SECOND
    bucket_us = (bucket_seconds or default_bucket_seconds(max_span)) * MICROS_PER_SECOND
    timed = steps.where(F.col("timestamp").isNotNull()).withColumn("__ts_us", F.unix_micros("timestamp"))
    rows = time_slices(timed, ["source_ip"], span_us, bucket_us, {"source_ip", "destination_ip", "scans", "forces"})

    def before(*keys: str) -> Window:
        return Window.partitionBy("source_ip", "__bucket", *keys).orderBy("__ts_us").rangeBetween(Window.unboundedPreceding, -1)

    scanned = rows.withColumn("__scan", F.max(F.when(F.col("scans"), F.col("__ts_us"))).over(before()))
    forced = F.when(F.col("forces") & F.col("__scan").isNotNull(), F.struct(F.col("__ts_us").alias("attack"), F.col("__scan").alias("scan")))
    chained = scanned.withColumn("__chain", F.max(forced).over(before("destination_ip")))
    ends = chained.where(F.col("enters") & ~F.col("__context") & (F.col("__chain.scan") >= F.col("__ts_us") - span_us))
    return ends.select(*[c for c in steps.columns if c not in ("scans", "forces", "enters")],
                       F.timestamp_micros("__chain.scan").alias("scan_at"), F.timestamp_micros("__chain.attack").alias("attack_at"))
