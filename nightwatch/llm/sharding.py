"""Reproducible shuffling and sharding with a keyed permutation of row numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightwatch.session import materialize

ROUNDS = 4
#: Most times a number may be permuted again to get back into range.
WALKS = 32


def shuffled_position(number: Column, total: int, seed: int = 0) -> Column:
    """Place of row ``number`` (0 to ``total`` - 1) in the shuffled order: a permutation fixed by ``total`` and ``seed``.

    A four-round Feistel network permutes the ``rows x columns`` numbers of the
    smallest near-square grid that holds ``total``.  A number that leaves the
    range is permuted again until it returns.  Fewer than ``sqrt(total) + 1``
    grid cells lie outside, so ``WALKS`` steps always suffice up to 1,000 rows
    and are exceeded with a chance below 1e-48 beyond; that case is an error.
    """
    rows = max(1, math.isqrt(max(total, 1)))
    columns = max(1, -(-total // rows))

    def permuted(at: Column) -> Column:
        left, right = F.floor(at / rows).cast("long"), at % rows  # left in 0..columns-1, right in 0..rows-1
        for turn in range(ROUNDS):
            size = rows if turn % 2 else columns
            mixed = F.xxhash64(F.lit(seed), F.lit(turn), right if turn % 2 == 0 else left)
            if turn % 2 == 0:
                left = F.pmod(left + F.pmod(mixed, F.lit(size)), F.lit(size))
            else:
                right = F.pmod(right + F.pmod(mixed, F.lit(size)), F.lit(size))
        return left * rows + right

    def walk(at: Column, _: Column) -> Column:
        return F.when(at < total, at).otherwise(permuted(at))

    landed = F.aggregate(F.sequence(F.lit(1), F.lit(WALKS)), permuted(number.cast("long")), walk)
    return F.when(landed < total, landed).otherwise(F.raise_error(F.lit("permutation left its range; use another seed")))


def number_rows(rows: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """``rows`` with ``row_number`` from 0 in the given order, and how many there are.

    Rows are sorted into ranges in parallel and numbered within each; only one
    count per range is summed up in one place.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialize(sorted_rows.withColumn("place", F.monotonically_increasing_id()))
    part, within = F.shiftright("place", 33), F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    starts = materialize(sizes.select("part", before.alias("start"), "size"))
    total = starts.agg(F.sum("size")).first()[0] or 0
    numbered = placed.withColumn("part", part).join(F.broadcast(starts.drop("size")), "part")
    return numbered.withColumn("row_number", F.col("start") + within).drop("part", "start", "place"), total


def shard_documents(docs: DataFrame, shards: int = 8, seed: int = 0, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, size, text_crc32, shard and slot.

    Rows are numbered by doc_id (rows without one first, then by text), the
    numbers are shuffled by ``shuffled_position``, and place ``p`` goes to shard
    ``p % shards``, slot ``p // shards``.  Shards differ by one row at most, and
    any row's shard and slot follow from its number alone.  ``size`` is the
    text's UTF-8 length plus one; null text counts as empty.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    narrow = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(whole) + 1).cast("long").alias("size"),
        F.crc32(F.encode(whole, "UTF-8")).alias("text_crc32"),
        F.xxhash64(whole).alias("text_hash"))
    numbered, total = number_rows(narrow, "doc_id", "text_hash")
    place = numbered.withColumn("place", shuffled_position(F.col("row_number"), total, seed))
    return place.select("doc_id", "size", "text_crc32", (F.col("place") % shards).cast("int").alias("shard"),
                        F.floor(F.col("place") / shards).cast("long").alias("slot"))
