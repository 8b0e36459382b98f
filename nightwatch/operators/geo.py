"""IPv4 range lookup: attach a country to addresses.

Ranges are disjoint.  The lookup is an equi-join on the address's /16 block
plus a ``between`` test, so Spark plans a hash join instead of a nested loop:
each range is listed once per /16 block it touches.  The range table is
broadcast when its expanded size is within ``broadcast_limit`` rows (the size
is counted, not assumed); above it both sides shuffle on the block, which is
evenly spread because only distinct addresses are looked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightwatch.functions.network import ipv4_number

BLOCK_BITS = 16
BROADCAST_LIMIT = 2_000_000


def range_blocks(ranges: DataFrame) -> DataFrame:
    """One row per (range, /16 block it overlaps)."""
    first = F.shiftright(F.col("ip_start"), BLOCK_BITS)
    last = F.shiftright(F.col("ip_end"), BLOCK_BITS)
    return ranges.where(F.col("ip_start") <= F.col("ip_end")).select(
        F.explode(F.sequence(first, last)).alias("block"), "ip_start", "ip_end", "country"
    )


def _lookup(df: DataFrame, blocks: DataFrame, column: str, name: str) -> DataFrame:
    numbered = df.withColumn("__ip_number", ipv4_number(F.col(column))).withColumn(
        "__block", F.shiftright(F.col("__ip_number"), BLOCK_BITS)
    )
    right = blocks.select(
        F.col("block").alias("__r_block"), F.col("ip_start").alias("__r_start"),
        F.col("ip_end").alias("__r_end"), F.col("country").alias(name),
    )
    cond = (
        (F.col("__block") == F.col("__r_block"))
        & (F.col("__ip_number") >= F.col("__r_start"))
        & (F.col("__ip_number") <= F.col("__r_end"))
    )
    return numbered.join(right, cond, "left").drop("__block", "__r_block", "__r_start", "__r_end")


def with_country(df: DataFrame, ranges: DataFrame, column: str = "source_ip", name: str = "country",
                 broadcast_limit: int = BROADCAST_LIMIT, keep_number: bool = False) -> DataFrame:
    """Attach the country of ``column`` (and optionally ``ip_number``) to every row of ``df``.

    With a range table within ``broadcast_limit`` expanded rows, ``df`` streams
    through a broadcast hash join without being shuffled.  Otherwise distinct
    addresses are located with a shuffle on the block and joined back by
    address.
    """
    blocks = range_blocks(ranges)
    if blocks.count() <= broadcast_limit:
        out = _lookup(df, F.broadcast(blocks), column, name)
    else:
        located = _lookup(df.select(column).distinct(), blocks, column, name)
        out = df.join(located.withColumnRenamed(column, "__addr"),
                      df[column].eqNullSafe(F.col("__addr")), "left").drop("__addr")
    out = out.withColumnRenamed("__ip_number", "ip_number")
    return out if keep_number else out.drop("ip_number")


def detect_geo_anomalies(located: DataFrame, baseline: DataFrame | None = None, max_share: float = 0.01) -> DataFrame:
    """Rows whose (destination, country) pair holds under ``max_share`` of the destination's baseline.

    Rows without a country or destination are ignored.  Shares come from two
    partially aggregated counts, so only rare pairs - never a hot
    destination's full traffic - meet the rows in the final join.
    """
    keep = F.col("country").isNotNull() & F.col("destination_ip").isNotNull()
    rows = located.where(keep)
    base = rows if baseline is None else baseline.where(keep)
    pairs = base.groupBy("destination_ip", "country").agg(F.count(F.lit(1)).alias("__pair"))
    totals = base.groupBy("destination_ip").agg(F.count(F.lit(1)).alias("__total"))
    shares = pairs.join(totals, "destination_ip").select(
        "destination_ip", "country", (F.col("__pair") / F.col("__total")).alias("share")
    ).where(F.col("share") < max_share)
    return rows.join(shares, ["destination_ip", "country"], "inner").withColumn("threat_type", F.lit("GEO_ANOMALY"))
