"""Quality classifier: a factorisation machine over words, text structure and metadata.

Every pair of features interacts through the product of two short vectors.  All
pairs are summed in linear time: half of (square of the sum minus sum of the
squares), for each vector component.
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
from nightwatch.session import ship_package

#: Labelled documents used for training, at most.
TRAINING_ROWS = 4000
BUCKETS = 1024
RANK = 8
SYMBOLS = "#*$%&|<>"
_STRUCTURE = 10


@lru_cache(maxsize=200_000)
def _bucket(word: str) -> int:
    return zlib.crc32(word.lower().encode("utf-8", "surrogatepass")) % BUCKETS


def text_features(text: str | None, n_chars: int | None) -> np.ndarray:
    """Shares of the hashed words, then structure ratios, then the stored length; all about 0 to 1."""
    text = text or ""
    words = text.split()
    n = max(len(words), 1)
    shares = np.bincount(np.fromiter(map(_bucket, words), dtype=np.int64, count=len(words)), minlength=BUCKETS) / n
    lines = [line for line in text.split("\n") if line.strip()]
    again = sum(a == b for a, b in zip(words, words[1:]))
    structure = [
        np.log1p(len(words)) / 12,
        min(len(text) / n / 20, 2),
        min(sum(map(text.count, SYMBOLS)) / n, 2),
        min(text.count("!") / n, 2),
        sum(map(str.isupper, words)) / n,
        len(set(words)) / n,
        again / n,
        1 - len(set(lines)) / max(len(lines), 1) if lines else 0,
        min(len(re.findall(r"\d", text)) / n, 2),
        np.log1p(max(n_chars if n_chars is not None else len(text), 0)) / 14,
    ]
    return np.concatenate([shares, structure]).astype(np.float32)


class FactorisationMachine:
    """``bias + x w + pairwise interactions``, through the logistic function."""

    def __init__(self, size: int, rank: int = RANK, seed: int = 0):
        self.bias, self.w = np.zeros(1), np.zeros(size)
        self.v = np.random.default_rng(seed).normal(0, 0.05, (size, rank))

    def score(self, x: np.ndarray) -> np.ndarray:
        pairs = 0.5 * ((x @ self.v) ** 2 - (x**2) @ (self.v**2)).sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.w + pairs, -30, 30)))

    def fit(self, x: np.ndarray, y: np.ndarray, rounds: int = 60, batch: int = 256, shrink: float = 1e-4,
            seed: int = 0) -> FactorisationMachine:
        """Adam on the logistic loss, both labels weighing the same."""
        each = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
        parts = [self.bias, self.w, self.v]
        drift, speed, turn = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
        draws = np.random.default_rng(seed)
        for _ in range(rounds):
            for rows in np.array_split(draws.permutation(len(y)), -(-len(y) // batch)):
                own, turn = x[rows], turn + 1
                off = each[rows] * (self.score(own) - y[rows]) / len(rows)
                summed = own @ self.v
                slopes = [off.sum(keepdims=True), own.T @ off + shrink * self.w,
                          own.T @ (off[:, None] * summed) - ((own**2).T @ off)[:, None] * self.v + shrink * self.v]
                for part, slope, d, s in zip(parts, slopes, drift, speed):
                    d += 0.1 * (slope - d)
                    s += 0.01 * (slope**2 - s)
                    part -= 0.02 * (d / (1 - 0.9**turn)) / (np.sqrt(s / (1 - 0.99**turn)) + 1e-8)
        return self


def _narrow(docs: DataFrame, text: str) -> DataFrame:
    n_chars = F.col("n_chars").try_cast("bigint") if "n_chars" in docs.columns else F.lit(None).cast("bigint")
    return docs.select("doc_id", F.col(text).alias("text"), n_chars.alias("n_chars"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    rows = [text_features(t.as_py(), n) for t, n in zip(batch.column("text"), batch.column("n_chars").to_pylist())]
    return np.stack(rows) if rows else np.zeros((0, BUCKETS + _STRUCTURE), dtype=np.float32)


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text",
                  limit: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit on at most ``limit`` labelled documents; only their feature vectors reach the driver."""
    ship_package(docs.sparkSession)

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array([row.tobytes() for row in _matrix(batch)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("label"), rows], ["label", "features"])

    found = labelled_sample(_narrow(docs, text), labels, label, limit).mapInArrow(
        featured, "label int, features binary").toArrow()
    x = np.frombuffer(b"".join(found.column("features").to_pylist()), dtype=np.float32).reshape(-1, BUCKETS + _STRUCTURE)
    y = np.array(found.column("label").to_pylist(), dtype=np.float64)
    model = FactorisationMachine(BUCKETS + _STRUCTURE)
    return model.fit(x, y) if len(y) else model


def score_quality(docs: DataFrame, model: FactorisationMachine, text: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row's whole text; null counts as empty."""
    ship_package(docs.sparkSession)
    narrow = _narrow(docs, text)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(model.score(_matrix(part)), pa.float64())], ["doc_id", "score"])

    return narrow.mapInArrow(scored, f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, score double")
