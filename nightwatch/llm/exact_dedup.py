"""Exact de-duplication that splits off the texts a large share of the corpus repeats.

A Misra-Gries pass over the text digests (``DataFrame.stat.freqItems``) names
the few that may hold over ``SUPPORT`` of all rows.  Exact counts confirm them,
and the confirmed winners (at most ``1 / SUPPORT`` rows) are broadcast, so the
copies of a very common text are settled where they are read.  The other texts
are reduced to one winner each by ordinary pre-aggregation and a shuffle on the
digest, so the copies of a text never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightwatch.llm.text import SPACES
from nightwatch.session import materialize

#: Share of all rows from which a text counts as frequent.
SUPPORT = 0.001


def text_digest(text: Column) -> Column:
    """SHA-256 in hexadecimal of ``text`` with each run of white space as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " "), 256)


def frequent_winners(digests: DataFrame, support: float = SUPPORT) -> DataFrame:
    """For each frequent digest that has copies: ``digest``, ``winner`` (smallest doc_id) and ``copies``.

    ``digests`` has columns doc_id and digest.  The result has at most
    ``1 / support`` rows, whatever the input holds.
    """
    frequent = digests.stat.freqItems(["digest"], support).select(F.explode("digest_freqItems").alias("digest"))
    counted = digests.join(F.broadcast(frequent), "digest", "left_semi").groupBy("digest")
    winners = counted.agg(F.min("doc_id").alias("winner"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    return materialize(winners)


def _first_of_group() -> Column:
    return F.row_number().over(Window.partitionBy("digest").orderBy(F.col("doc_id").asc_nulls_last())) == 1


def find_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          support: float = SUPPORT) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.

    Of equal texts the row with the smallest doc_id stays.  Rows without a
    doc_id stay only if no equal text has one; of rows that share both doc_id
    and text, exactly one stays.
    """
    narrow = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
                         text_digest(F.col(text)).alias("digest"))
    digests = materialize(narrow)
    marked = digests.join(F.broadcast(frequent_winners(digests, support)), "digest", "left")
    beaten = F.col("copies").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("winner"))
    settled = marked.where(beaten).select(
        "doc_id", F.col("winner").alias("keep_id"), F.col("copies").alias("group_size"),
        F.lit(False).alias("kept"), F.col("digest").alias("text_sha256"))
    others = marked.where(~beaten)
    # One row for each text: its first document, and of rows that share that one's doc_id the first row.
    first = others.groupBy("digest").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"), F.count(F.lit(1)).alias("rows"))
    decided = others.join(first, "digest").select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), F.coalesce("copies", "rows").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"), F.col("digest").alias("text_sha256"))
    return settled.unionByName(decided)


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          support: float = SUPPORT) -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as in ``find_exact_duplicates``."""
    keyed = docs.select(F.col(doc_id).alias("doc_id"), text_digest(F.col(text)).alias("digest"),
                        F.struct("*").alias("document"))
    winners = frequent_winners(materialize(keyed.select("doc_id", "digest")), support)
    marked = keyed.join(F.broadcast(winners), "digest", "left")
    unbeaten = marked.where(F.col("copies").isNull() | F.col("doc_id").eqNullSafe(F.col("winner")))
    return unbeaten.withColumn("first", _first_of_group()).where("first").select("document.*")
