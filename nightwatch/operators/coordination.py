"""Coordinated sources: pairs of sources whose refused connections went to nearly the same targets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightwatch.session import materialize

MIN_TARGETS = 3
MIN_SIMILARITY = 0.5
#: Bands of a signature and hashes in a band: 98.6 % of the pairs with similarity 0.5 share a band, and more of closer ones.
BANDS, BAND_HASHES = 32, 3


def denied_targets(logs: DataFrame) -> DataFrame:
    """Distinct ``source_ip`` and ``target`` (address and port) of refused connections."""
    denied = logs.where("action = 'DENY' and destination_ip is not null and destination_port is not null")
    return denied.select("source_ip", F.struct("destination_ip", "destination_port").alias("target")).distinct()


def _groups(targets: DataFrame, min_targets: int) -> DataFrame:
    """One row per source: ``size`` and ``signature`` of its targets, and ``leader``, the first source with the very same ones."""
    hashes = [F.min(F.xxhash64(F.lit(seed), "target")) for seed in range(BANDS * BAND_HASHES)]
    digest = F.struct(F.bit_xor(F.xxhash64(F.lit(-1), "target")), F.sum(F.xxhash64(F.lit(-2), "target").cast("decimal(38,0)")))
    signed = targets.groupBy("source_ip").agg(
        F.count(F.lit(1)).alias("size"), F.array(*hashes).alias("signature"), digest.alias("digest")).where(F.col("size") >= min_targets)
    signed = materialize(signed)
    leaders = signed.groupBy("size", "digest").agg(F.min("source_ip").alias("leader"))
    return materialize(signed.join(leaders, ["size", "digest"]).drop("digest"))


def _similar_leaders(targets: DataFrame, leaders: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs of leaders (``a`` before ``b``) that are similar enough, with ``shared`` and ``similarity``."""
    bands = F.array(*[F.xxhash64(F.lit(band), F.slice("signature", band * BAND_HASHES + 1, BAND_HASHES)) for band in range(BANDS)])
    banded = leaders.select("source_ip", "size", F.explode(bands).alias("band"))
    one, other = banded.toDF("a", "size_a", "band"), banded.toDF("b", "size_b", "band")
    # Sets of too different sizes cannot be similar.
    sizes = F.least("size_a", "size_b") >= F.greatest("size_a", "size_b") * min_similarity
    pairs = one.join(other, "band").where((F.col("a") < F.col("b")) & sizes).select("a", "b", "size_a", "size_b").distinct()
    of_a, of_b = targets.toDF("a", "target"), targets.toDF("b", "target")
    counted = pairs.join(of_a, "a").join(of_b, ["b", "target"]).groupBy("a", "b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("shared"))
    similarity = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return counted.select("a", "b", "shared", similarity.alias("similarity")).where(F.col("similarity") >= min_similarity)


def coordinated_sources(logs: DataFrame, min_targets: int = MIN_TARGETS, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Pairs of sources with at least ``min_targets`` targets each and a similarity of at least ``min_similarity``.

    Similarity is the number of shared targets over the number of targets of
    either.  MinHash signatures, made by partial aggregation however many
    targets a source has, name the candidates; their targets are then counted
    exactly.  Sources with the very same targets are compared once for all of
    them.  At the default similarity at most 1.4 % of the pairs on the limit are
    missed, and hardly any closer ones.
    """
    targets = materialize(denied_targets(logs))
    grouped = _groups(targets, min_targets)
    members = grouped.select("leader", "source_ip", "size")
    similar = _similar_leaders(targets, grouped.where("source_ip = leader"), min_similarity)
    across = similar.join(members.toDF("a", "one", "size_a"), "a").join(members.toDF("b", "other", "size_b"), "b").select(
        "one", "other", "shared", "similarity")
    alike = members.toDF("leader", "one", "shared").join(members.toDF("leader", "other", "size"), "leader").where(
        "one < other").select("one", "other", "shared", F.lit(1.0).alias("similarity"))
    return across.unionByName(alike).select(
        F.least("one", "other").alias("source_a"), F.greatest("one", "other").alias("source_b"),
        F.col("shared").alias("shared_targets"), "similarity")
