"""Labelled samples for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: Column, divisor: int) -> Column:
    """CRC-32 of the doc_id as text, modulo ``divisor``: a split that never changes (null counts as empty text)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % divisor


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """Up to ``limit`` rows of ``docs`` with their 0/1 ``label``, drawn evenly by a hash of the doc_id.

    ``labels`` has one row per labelled document; rows without a doc_id or a label do not count.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.drop("label").join(F.broadcast(drawn), "doc_id")
