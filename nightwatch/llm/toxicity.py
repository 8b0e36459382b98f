"""Toxicity classifier that does not react to the mere mention of a group.

A logistic model over the words of a text and their beginnings.  Training texts
that name a group are also scored with the group swapped for another one, and
any difference between the two scores is penalised.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightwatch.llm.training import labelled_sample
from nightwatch.session import materialize, ship_package

#: Words that name a group of people; each row holds words that can stand for one another.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "arab"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("femmes", "hommes"), ("frauen", "männer"), ("mujeres", "hombres"),
    ("musulmans", "chrétiens", "juifs"), ("muslime", "christen", "juden"), ("musulmanes", "cristianos", "judíos"),
)
SWAPS = {term: group[(at + 1) % len(group)] for group in IDENTITY_TERMS for at, term in enumerate(group)}

#: Labelled documents used for training, at most.
TRAINING_ROWS = 6000
#: Text features kept, by how clearly they go with the toxic label.
FEATURES = 1024
MIN_DOCUMENTS = 4
PREFIXES = (4, 5)
_WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> frozenset[int]:
    """32-bit hashes of a word and of its first four and five letters."""
    starts = {f"{word[:n]}-" for n in PREFIXES if len(word) >= n}
    return frozenset(zlib.crc32(part.encode("utf-8", "surrogatepass")) for part in {word} | starts)


def text_words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


class ToxicityModel:
    """Weights of text features; ``score`` gives the chance that a text is toxic."""

    def __init__(self, weights: dict[int, float], bias: float):
        self.weights, self.bias = weights, bias

    def score(self, words: set[str], features=word_features) -> float:
        found = frozenset().union(*map(features, words))
        total = self.bias + sum(self.weights[f] for f in found if f in self.weights)
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def telling_features(featured: DataFrame) -> list[int]:
    """The at most ``FEATURES`` features of ``featured`` (label, own) that go most clearly with label 1, in order."""
    texts = dict(featured.groupBy("label").count().collect())
    toxic, clean = F.count(F.when(F.col("label") == 1, 1)), F.count(F.when(F.col("label") != 1, 1))
    counted = featured.select("label", F.explode("own").alias("feature")).groupBy("feature").agg(toxic.alias("toxic"), clean.alias("clean"))
    odds = F.log((F.col("toxic") + 0.5) / (texts.get(1, 0) + 1)) - F.log((F.col("clean") + 0.5) / (texts.get(0, 0) + 1))
    strong = counted.where(F.col("toxic") + F.col("clean") >= MIN_DOCUMENTS).withColumn("strength", odds * F.sqrt("toxic"))
    return sorted(row.feature for row in strong.where("strength > 0").orderBy(F.desc("strength"), "feature").limit(FEATURES).collect())


def fit_toxicity(samples: list[tuple[int, np.ndarray, np.ndarray]], features: list[int], penalty: float = 1.0, rounds: int = 300,
                 shrink: float = 1e-3) -> ToxicityModel:
    """Fit weights of ``features`` (in order) on (label, features, features with groups swapped) of each text.

    Only features that speak for toxicity carry weight, so that plain words
    around an insult cannot hide it, however long the text is.
    """
    y, kept = np.array([label for label, _, _ in samples], dtype=np.float64), np.array(features, dtype=np.int64)
    if not len(y) or y.min() == y.max():
        return ToxicityModel({}, 4.0 if len(y) and y[0] else -4.0)

    def matrix(which: int) -> np.ndarray:
        found = np.concatenate([sample[which] for sample in samples])
        place = np.minimum(np.searchsorted(kept, found), max(len(kept) - 1, 0))
        hit = kept[place] == found if len(kept) else np.zeros(len(found), dtype=bool)
        out = np.zeros((len(samples), len(kept)), dtype=np.float32)
        out[np.repeat(np.arange(len(samples)), [len(sample[which]) for sample in samples])[hit], place[hit]] = 1
        return out

    x, swapped = matrix(1), matrix(2)
    changed = x - swapped
    pairs = np.flatnonzero(changed.any(axis=1))
    changed = changed[pairs]
    each = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    w, bias, speed, drift = np.zeros(len(kept)), -2.0, np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
    for turn in range(1, rounds + 1):
        off = each * (1 / (1 + np.exp(-(x @ w + bias))) - y)
        slope = np.append(x.T @ off + shrink * w, off.sum())
        if len(pairs):
            slope[:-1] += 2 * penalty / len(pairs) * (changed.T @ (changed @ w))
        drift, speed = 0.9 * drift + 0.1 * slope, 0.99 * speed + 0.01 * slope**2
        step = 0.1 * (drift / (1 - 0.9**turn)) / (np.sqrt(speed / (1 - 0.99**turn)) + 1e-8)
        w, bias = np.maximum(w - step[:-1], 0), bias - step[-1]
    return ToxicityModel({int(f): float(v) for f, v in zip(kept, w) if v > 1e-3}, float(bias))


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text",
                   limit: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``limit`` labelled documents, of which only the telling features reach the driver."""
    ship_package(docs.sparkSession)
    sample = labelled_sample(docs.select("doc_id", F.col(text).alias("text")), labels, label, limit)

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [text_words(t) for t in batch.column("text").to_pylist()]
            swapped = [{SWAPS.get(w, w) for w in own} for own in words]
            columns = [[list(frozenset().union(*map(word_features, own))) for own in side] for side in (words, swapped)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), *[pa.array(c, pa.list_(pa.int64())) for c in columns]], ["label", "own", "swapped"])

    hashed = materialize(sample.mapInArrow(featured, "label int, own array<bigint>, swapped array<bigint>"))
    features = telling_features(hashed)
    found = hashed.select("label", *[F.filter(side, lambda own: own.isin(features)).alias(side) for side in ("own", "swapped")]).toArrow()
    sides = [found.column(name).combine_chunks() for name in ("own", "swapped")]
    rows = [(y, *[np.asarray(side[i].values, dtype=np.int64) for side in sides])
            for i, y in enumerate(found.column("label").to_pylist())]
    return fit_toxicity(rows, features)


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row's whole text; null and empty texts have no words."""
    ship_package(docs.sparkSession)
    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.weights.keys()
        features = lru_cache(maxsize=200_000)(lambda word: word_features(word) & known)
        for batch in batches:
            scores = [model.score(text_words(t.as_py()), features) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return narrow.mapInArrow(scored, f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, score double")
