"""Whole-table corpus queries: each reads stored tables under a folder and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightwatch.llm import centroid_clustering, decontamination, exact_dedup, lexical_search, licenses, mixing, near_dedup
from nightwatch.llm import quality_model, quality_rules, sharding, toxicity, url_filter
from nightwatch.llm.training import remainder
from nightwatch.sources.tables import read_table

#: Token shares wanted in the mixture; what a target does not name shares the rest.
MIXTURE = {
    "source": {"src0": 0.15},
    "lang": {"en": 0.57, "fr": 0.1425, "de": 0.1425, "es": 0.095},
    "topic": {"tables": 0.025, "licensed": 0.025},
}

URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

#: Score from which a text counts as toxic, or as good.
DECISION = 0.7
SHARDS = 8
#: Clusters, rounds and components of the stored embeddings, and what is put before an id to draw the first centroids.
CLUSTERS, CLUSTER_ROUNDS, COMPONENTS, CLUSTER_SEED = 8, 10, 64, "3"


def piece_model_file() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def mixing_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance to be sampled into a mixture with the wanted source, language and topic shares."""
    return mixing.mix_documents(read_table(spark, folder, "documents"), MIXTURE)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = remainder(F.col("doc_id"), 3) == 1
    model = toxicity.train_toxicity(docs, labels.where(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= DECISION).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    judged = quality_rules.judge_quality(read_table(spark, folder, "documents").select("doc_id", "text", "lang"), lang="lang")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[f"measures.{name}" for name in counts], "base_failed", "kept",
                         F.col("measures").dropFields(*counts).alias("ratios")).select("*", "ratios.*").drop("ratios")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_dedup.find_near_duplicates(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by URL rules that aliases of a page share."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document, and which one stays."""
    return exact_dedup.find_exact_duplicates(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = remainder(F.col("doc_id"), 4) == 2
    scored = quality_model.score_quality(docs, quality_model.train_quality(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= DECISION).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document after a reproducible shuffle; shards differ by one row at most."""
    placed = sharding.shard_documents(read_table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in passages shared with benchmark items, and which items these are."""
    found = decontamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    ids = F.array_distinct(F.transform("matches", lambda match: match["item_id"].cast("string")))
    named = F.array_sort(F.filter(ids, lambda name: name.isNotNull()))
    return found.select("doc_id", "n_words", "n_hit", F.size(named).cast("long").alias("n_items"),
                        F.sha2(F.array_join(named, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by its words."""
    return lexical_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster and distance of every usable embedding after a fixed number of rounds."""
    placed, centroids = centroid_clustering.cluster_vectors(
        read_table(spark, folder, "embeddings"), CLUSTERS, CLUSTER_ROUNDS, COMPONENTS, CLUSTER_SEED)
    return centroid_clustering.with_inertia(placed, centroids)
