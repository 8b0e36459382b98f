"""Prepare a training corpus: drop poor texts and copies, mix sources to target weights, and encode what is left.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written
as Parquet and read again as the next stage's ``docs``.  All but the last return
the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightwatch.llm import exact_dedup, mixing, near_dedup, pieces, quality_rules
from nightwatch.llm.queries import MIXTURE, piece_model_file
from nightwatch.session import work_path
from nightwatch.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good_documents(docs, lang="lang")


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample whose sources, languages and topics have the wanted token shares."""
    return mixing.sample_mixture(docs, MIXTURE)


def encoding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of each document."""
    return pieces.encode_documents(docs, pieces.read_piece_table(piece_model_file()))


STAGES = [
    ("quality rules", quality),
    ("exact duplicates", exact_copies),
    ("near duplicates", near_copies),
    ("mixture", mixture),
    ("encoding", encoding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded corpus made of the ``documents`` table under ``folder``."""
    docs = read_table(spark, folder, "documents")
    for at, (_, stage) in enumerate(STAGES):
        written = work_path(spark, f"corpus-stage-{at}")
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
