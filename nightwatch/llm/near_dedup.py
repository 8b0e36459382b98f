"""Near-duplicate detection: SimHash fingerprints compared exactly, tile by tile."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightwatch.llm.components import connected_components
from nightwatch.session import materialize, ship_package

SHINGLE_WORDS = 3
RADIUS = 2
#: Fingerprints in one tile, on average at most.
TILE_ROWS = 2048
#: A fingerprint's bits are counted in four parts of 16 bits; a tile holds fingerprints with the same four counts.
PARTS, PART_BITS = 4, 16
_BLOCK = 65536


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased (A-Z) text's word shingles, repeats included.

    A bit is set if it is set in over half of the shingles' 64-bit XXH64
    hashes (seed 42).  A text shorter than one shingle is one shingle; a text
    without words, or null, has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    size = min(shingle, len(words))
    runs = zip(*(words[k:] for k in range(size)))
    total, counts = 0, np.zeros(64, dtype=np.int64)
    while block := [xxhash.xxh64_intdigest(b" ".join(run), 42) for run in itertools.islice(runs, _BLOCK)]:
        bits = np.unpackbits(np.array(block, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
        total += len(block)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * counts > total))


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed number) of every row."""
    ship_package(docs.sparkSession)
    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "fingerprint"])

    return narrow.mapInArrow(hashed, f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, fingerprint bigint")


def near_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the fingerprints of two tiles as all their pairs within ``radius`` bits would.

    Every pair is compared; a densely linked group is returned as links to
    its smallest member instead of all its pairs.
    """
    rows, columns = np.nonzero(np.bitwise_count((left[:, None] ^ right[None, :]).view(np.uint64)) <= radius)
    u, v = left[rows], right[columns]
    u, v = u[u != v], v[u != v]
    if len(u) <= len(left) + len(right):
        return u, v
    nodes, ends = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = np.split(ends, 2)
    label = np.arange(len(nodes))
    while True:
        lower = label.copy()
        np.minimum.at(lower, a, label[b])
        np.minimum.at(lower, b, label[a])
        if (lower == label).all():
            return nodes[label != np.arange(len(nodes))], nodes[label[label != np.arange(len(nodes))]]
        label = lower[lower]


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``u``, ``v`` between distinct fingerprints that differ in at most ``radius`` bits.

    Distinct fingerprints are packed into tiles by the bit counts of their four
    parts.  Each differing bit changes one count by one, so tiles whose counts
    differ by more than ``radius`` in total cannot hold a link and are never
    paired; the rest are compared exactly.  Crowded counts are cut into several
    tiles, so no task holds more than two bounded tiles at a time.
    """
    spark = prints.sparkSession
    digits = 5  # bits for one count, with room for the radius on both sides
    code = F.lit(0)
    for part in range(PARTS):
        bits = F.shiftrightunsigned("fingerprint", part * PART_BITS).bitwiseAND(F.lit((1 << PART_BITS) - 1))
        code = code + F.shiftleft(F.bit_count(bits) + radius, part * digits)
    distinct = materialize(prints.select("fingerprint").distinct().withColumn("code", code))
    # At most 17 ** 4 rows, one for each combination of counts.
    slices = materialize(distinct.groupBy("code").agg(F.ceil(F.count(F.lit(1)) / tile_rows).cast("int").alias("slices")))
    cut = distinct.join(F.broadcast(slices), "code")
    cut = cut.withColumn("slice", F.pmod(F.xxhash64("fingerprint"), F.col("slices")).cast("int"))
    tiles = materialize(cut.groupBy("code", "slice").agg(F.collect_list("fingerprint").alias("tile")))

    steps = [step for step in itertools.product(range(-radius, radius + 1), repeat=PARTS)
             if sum(map(abs, step)) <= radius and step >= (0,) * PARTS]
    shifts = [sum(d << (part * digits) for part, d in enumerate(step)) for step in steps]
    near = tiles.select(F.col("code").alias("own"), F.col("slice").alias("own_slice"), F.col("tile").alias("left"),
                        F.explode(F.array(*[F.col("code") + s for s in shifts])).alias("code"))
    near = near.join(F.broadcast(slices), "code").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    pairs = near.join(tiles, ["code", "slice"]).where("own != code or own_slice <= slice").select("left", "tile")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [near_links(a.values.to_numpy(), b.values.to_numpy(), radius) for a, b in zip(*batch.columns)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(end)) for end in zip(*found)], ["u", "v"])

    ship_package(spark)
    return pairs.mapInArrow(compared, "u bigint, v bigint")


def find_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS,
                         radius: int = RADIUS) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hexadecimal digits) and component_id.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest doc_id that links lead to, itself
    included (null where no document of the group has one).
    """
    prints = materialize(fingerprints(docs, doc_id, text, shingle))
    first = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(fingerprint_links(prints, radius))
    linked = groups.join(first, groups["node"] == first["fingerprint"])
    lowest = linked.groupBy("component").agg(F.min("first_id").alias("lowest_id"))
    lowest = groups.join(lowest, "component").select(F.col("node").alias("fingerprint"), "lowest_id")
    named = materialize(first.join(lowest, "fingerprint", "left").select(
        "fingerprint", F.coalesce("lowest_id", "first_id").alias("component_id")))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS,
                         radius: int = RADIUS) -> DataFrame:
    """``docs`` with the one document of each near-duplicate group that has the smallest doc_id.

    Rows that share a doc_id are one document: they go only if none of their
    texts is kept.  Rows without a doc_id cannot be named and stay.
    """
    found = find_near_duplicates(docs, doc_id, text, shingle, radius)
    kept = F.max(F.col("doc_id") == F.col("component_id"))
    dropped = materialize(found.where("doc_id is not null").groupBy("doc_id").agg(kept.alias("kept")).where("not kept"))
    return docs.join(dropped.select(F.col("doc_id").alias(doc_id)), doc_id, "left_anti").select(docs.columns)
