"""Centroid clustering in exact integers that skips the distances its bounds make needless.

Every vector remembers its distance to each centroid and the round in which it
was measured.  A centroid that has since moved from A to B can have come nearer
by at most the length of A - B, however it wandered in between, so the history
of centroids turns a remembered distance into a bound for today.  Only where a
bound does not settle the nearest centroid is the distance measured again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightwatch.session import materialize, ship_package

#: Components become integers of this many steps to one.
STEPS = 1024
#: Components from this size on would pass 64 bits as squared distances.
LARGEST = 1 << 17
#: Relative slack that keeps rounded bounds on the safe side.
SLACK = 1e-9


def usable(vector, size: int):
    """Whether a vector column has ``size`` components, all of them finite numbers below ``LARGEST``."""
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float(LARGEST)), F.lit(False)))
    return F.coalesce((F.size(vector) == size) & fits, F.lit(False))


def _integers(vectors: pa.ListArray, size: int) -> np.ndarray:
    return np.floor(vectors.flatten().to_numpy().astype(np.float64) * STEPS).astype(np.int64).reshape(-1, size)


def _squared(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    apart = vectors - centroid
    return np.einsum("ij,ij->i", apart, apart)


def nearest(vectors: np.ndarray, history: np.ndarray, cluster: np.ndarray, known: np.ndarray,
            measured: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Nearest centroid of each vector, with the distances known and the rounds they are from brought up to date.

    ``history`` holds the centroids of all rounds, the latest last.  ``known``
    has a distance for each vector and centroid, ``measured`` the round it is
    from, ``cluster`` the last assignment (-1: none yet).  Of equally near
    centroids the smaller number wins.  Also returns how many distances were
    measured.
    """
    now, rows = len(history) - 1, np.arange(len(vectors))
    known, measured = known.copy(), measured.copy()
    moved = np.sqrt((np.square((history - history[-1]).astype(np.float64))).sum(axis=2))
    least = (known - moved[measured, np.arange(known.shape[1])]) * (1 - SLACK) - SLACK
    own = np.maximum(cluster, 0)
    exact = np.full(known.shape, np.iinfo(np.int64).max)
    most = (known[rows, own] + moved[measured[rows, own], own]) * (1 + SLACK) + SLACK
    unsure = (least <= most[:, None]) | (cluster < 0)[:, None]
    unsure[rows, own] = False
    doubtful = unsure.any(axis=1) | (cluster < 0)
    for centroid in range(known.shape[1]):  # first the own distance, which alone settles most vectors
        again = np.flatnonzero(doubtful & (own == centroid))
        exact[again, centroid] = _squared(vectors[again], history[-1, centroid])
    most = np.where(doubtful, np.sqrt(exact[rows, own].astype(np.float64)) * (1 + SLACK) + SLACK, most)
    unsure &= (least <= most[:, None]) | (cluster < 0)[:, None]
    for centroid in range(known.shape[1]):
        again = np.flatnonzero(unsure[:, centroid])
        exact[again, centroid] = _squared(vectors[again], history[-1, centroid])
    fresh = exact < np.iinfo(np.int64).max
    known[fresh], measured[fresh] = np.sqrt(exact[fresh].astype(np.float64)), now
    return np.where(doubtful, exact.argmin(axis=1), own), known, measured, int(fresh.sum())


def first_centroids(vectors: DataFrame, count: int, seed: str) -> list[np.ndarray]:
    """The ``count`` vectors whose id, behind ``seed``, has the smallest SHA-256, in that order."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    drawn = vectors.orderBy(digest, "vector").limit(count).select("vector").toArrow().column(0).combine_chunks()
    return list(_integers(drawn, len(drawn[0]))) if len(drawn) else []


def _assigned(state: DataFrame, history: np.ndarray) -> DataFrame:
    """``state`` after one more assignment; ``changes`` has what each batch adds to every cluster's size and sums."""
    (count, size), columns = history.shape[1:], state.columns

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _integers(batch.column("vector"), size)
            before = batch.column("cluster").to_numpy()
            known = batch.column("known").flatten().to_numpy().reshape(-1, count)
            measured = batch.column("measured").flatten().to_numpy().reshape(-1, count)
            cluster, known, measured, _ = nearest(vectors, history, before, known, measured)
            changes = np.zeros((count, size + 1), dtype=np.int64)
            for centroid in range(count):
                came, left = (np.flatnonzero((a == centroid) & (b != centroid)) for a, b in ((cluster, before), (before, cluster)))
                changes[centroid, 0] = len(came) - len(left)
                changes[centroid, 1:] = vectors[came].sum(axis=0) - vectors[left].sum(axis=0)
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * count
            first = np.full(batch.num_rows + 1, changes.size, dtype=np.int32)
            first[0] = 0
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id"), batch.column("vector"), pa.array(cluster.astype(np.int32)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(known.ravel())),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(measured.ravel())),
                pa.ListArray.from_arrays(pa.array(first), pa.array(changes.ravel()))], columns)

    return state.mapInArrow(assign, state.schema)


def _summed(state: DataFrame, count: int, size: int) -> np.ndarray:
    """Changes of all batches added up, as Python integers: ``count`` rows of size and sums."""
    entries = state.where(F.size("changes") > 0).select(F.posexplode("changes").alias("at", "change"))
    total = np.zeros(count * (size + 1), dtype=object)
    for at, change in entries.groupBy("at").agg(F.sum(F.col("change").cast("decimal(38,0)"))).collect():
        total[at] = int(change)
    return total.reshape(count, size + 1)


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, size: int, seed: str = "0", vec_id: str = "vec_id",
                    vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Clusters of the vectors with ``size`` usable components, and the final centroids.

    The first result has vec_id, cluster and distance (squared, to the cluster's
    centroid).  Components count as whole steps of 1 / 1024, rounded down, so the
    result is exact and does not depend on how rows are spread.  Every round
    assigns each vector to its nearest centroid, then moves each centroid to the
    rounded-down mean of its vectors; a centroid without vectors stays.  Vectors
    of another size, or with a null, infinite or huge component, are left out.
    With fewer vectors than ``clusters`` each is a centroid; with none the result
    is empty.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    narrow = vectors.where(usable(F.col(vector), size)).select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    centroids = first_centroids(narrow, clusters, seed)
    result = T.StructType([narrow.schema["vec_id"]]).add("cluster", "integer").add("distance", "long")
    if not centroids:
        return spark.createDataFrame([], result), np.empty((0, size), dtype=np.int64)
    history, count = np.array([centroids]), len(centroids)
    state = narrow.select(
        "*", F.lit(-1).alias("cluster"), F.array_repeat(F.lit(0.0), count).alias("known"),
        F.array_repeat(F.lit(0).cast("tinyint" if rounds < 127 else "int"), count).alias("measured"),
        F.array().cast("array<bigint>").alias("changes"))
    totals, held = np.zeros((count, size + 1), dtype=object), None
    for _ in range(rounds):
        # A lost executor's part is made again from the input: a few passes over its own rows.
        state = _assigned(state, history).persist(StorageLevel.MEMORY_AND_DISK)
        totals = totals + _summed(state, count, size)
        if held is not None:
            held.unpersist()
        held = state
        moved = [[total // own[0] for total in own[1:]] if own[0] else list(last) for own, last in zip(totals, history[-1])]
        history = np.concatenate([history, np.array([moved], dtype=np.int64)])
    final = history[-1]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = batch.column("cluster").to_numpy()
            own = _integers(batch.column("vector"), size) - final[cluster]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("cluster"), pa.array(np.einsum("ij,ij->i", own, own))],
                                             ["vec_id", "cluster", "distance"])

    placed = materialize(_assigned(state, history).select("vec_id", "vector", "cluster").mapInArrow(measured, result))
    if held is not None:
        held.unpersist()
    return placed, final


def with_inertia(placed: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``placed`` with cluster_inertia and inertia (summed distances) and centroid_sha256.

    The digest is of the centroid's components in decimal, joined by commas.
    """
    spark = placed.sparkSession
    digests = [(number, hashlib.sha256(",".join(map(str, own)).encode()).hexdigest()) for number, own in enumerate(centroids.tolist())]
    # One row for each cluster.
    sums = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(
        spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    inertia = placed.agg(F.sum("distance").alias("inertia"))
    return placed.join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(inertia.first()[0]).cast("long").alias("inertia"), "centroid_sha256")
