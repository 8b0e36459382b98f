"""Exposure tracing: which hosts an attacker could have reached by allowed connections, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightwatch.session import materialize


def allowed_connections(logs: DataFrame) -> DataFrame:
    """Distinct ``source``, ``host`` and time ``at`` (microseconds) of allowed connections between different hosts."""
    allowed = logs.where("action = 'ALLOW' and source_ip != destination_ip and timestamp is not null")
    return allowed.select(F.col("source_ip").alias("source"), F.col("destination_ip").alias("host"),
                          F.unix_micros("timestamp").alias("at")).distinct()


def _earliest(connections: DataFrame, first: DataFrame) -> DataFrame:
    """``host`` and the earliest time ``at`` at which it is exposed, when those in ``first`` are exposed from the start."""
    exposed = newest = first
    while True:
        # Only hosts whose time has changed can expose others earlier.
        onward = newest.select(F.col("host").alias("source"), F.col("at").alias("since"))
        reached = connections.join(onward, "source").where("at > since").groupBy("host").agg(F.min("at").alias("at"))
        newest = materialize(reached.join(exposed.withColumnRenamed("at", "known"), "host", "left").where(
            "known is null or at < known").select("host", "at"))
        if newest.isEmpty():
            return exposed
        exposed = materialize(exposed.unionByName(newest).groupBy("host").agg(F.min("at").alias("at")))


def trace_exposure(connections: DataFrame, attackers: DataFrame) -> DataFrame:
    """Every exposed ``host`` with ``exposed_at`` and ``hops``, from ``attackers`` (source_ip and timestamp of their attacks).

    An attacker is exposed from its first attack on.  An allowed connection
    exposes its destination if its source was exposed strictly before, over any
    number of connections.  ``hops`` is 0 for a host whose own attack came
    first, else the fewest connections by which it was exposed at that time.
    Each round handles all hosts that the last one changed; there are as many
    rounds as the longest way on which a host's time still improved.
    """
    connections = materialize(connections)
    first = materialize(attackers.groupBy(F.col("source_ip").alias("host")).agg(F.min(F.unix_micros("timestamp")).alias("at")))
    exposed = _earliest(connections, first)
    # Connections that exposed their destination at its earliest time.
    sources = exposed.select(F.col("host").alias("source"), F.col("at").alias("since"))
    deciding = materialize(connections.join(exposed, ["host", "at"]).join(sources, "source").where("at > since").select(
        "source", "host").distinct())
    newest = found = materialize(exposed.join(first, ["host", "at"]).select("host", "at", F.lit(0).alias("hops")))
    hops = 0
    while not newest.isEmpty():
        hops += 1
        onward = deciding.join(newest.select(F.col("host").alias("source")), "source").select("host").distinct()
        newest = materialize(onward.join(found, "host", "left_anti").join(exposed, "host").select("host", "at", F.lit(hops).alias("hops")))
        found = found.unionByName(newest)
    return found.select("host", F.timestamp_micros("at").alias("exposed_at"), "hops")
