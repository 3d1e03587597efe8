"""Clustering vectors around centroids, with exact integer arithmetic.

Most vectors stay in their cluster from one round to the next, and stored
bounds show it without comparing them with all centroids again. Each vector keeps
its distance to the second-nearest centroid from the round in which it was last
compared. All earlier centroids are kept too, so that this bound is loosened by
how far the others have moved in total since then, not by the sum of their steps.
Only where the own centroid lies farther away than the bound is the vector compared
with every centroid anew.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagecast.session import job_dir, ship_package
from wagecast.sources.tables import read_table

DIMENSION = 64
SCALE = 64
# Larger components are cut to this, so that squared distances fit into 64 bits.
LARGEST = 2 ** 27 - 1
# Relative room for rounding when bounds are compared.
ROUNDING = 1e-9


def whole_vectors(vectors: DataFrame, vector: str = "embedding", dimension: int = DIMENSION, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector) with components rounded down to multiples of 1 / ``scale``, as integers.

    Rows are left out whose vector is NULL, of another length, or holds a NULL, NaN or infinite component.
    """
    usable = (F.size(vector) == dimension) & F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    whole = F.transform(vector, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int"))
    return vectors.where(F.coalesce(usable, F.lit(False))).select("vec_id", whole.alias("vector"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors (fewer if there are no more) whose seeded ids have the smallest SHA-256, in that order."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(key.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    return np.array([row["vector"] for row in rows], np.int64)


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch as rows of one matrix."""
    return batch["vector"].flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)


def assign(vectors: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """``vectors`` with ``cluster`` and ``distance`` (squared) for the last centroids of ``history``.

    Ties go to the smaller number. ``compared`` and ``second`` hold the round of a
    vector's last comparison with all centroids and its distance to the
    second-nearest then. They are read back from an earlier result.
    """
    latest, now = history[-1], len(history) - 1
    moved = np.sqrt(((np.array(history) - latest) ** 2).sum(axis=2))
    # The farthest that any centroid but the own one has moved since each round.
    others = np.array([[np.delete(row, own).max(initial=0) for own in range(len(row))] for row in moved])

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch)
            cluster, compared, second = (batch[c].to_numpy().copy() for c in ("cluster", "compared", "second"))
            distance = ((x - latest[cluster]) ** 2).sum(axis=1)
            again = np.flatnonzero(np.sqrt(distance) * (1 + ROUNDING) >= second - others[compared, cluster])
            if len(again):
                every = np.stack([((x[again] - centroid) ** 2).sum(axis=1) for centroid in latest], axis=1)
                cluster[again] = nearest = every.argmin(axis=1)
                distance[again] = every[np.arange(len(again)), nearest]
                every[np.arange(len(again)), nearest] = np.iinfo(np.int64).max
                second[again] = np.sqrt(every.min(axis=1)) * (1 - ROUNDING)
                compared[again] = now
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], *map(pa.array, (cluster, distance, compared, second))],
                ["vec_id", "vector", "cluster", "distance", "compared", "second"])

    if now == 0:  # nothing has been compared yet
        vectors = vectors.select("vec_id", "vector", F.lit(0).alias("cluster"), F.lit(0).alias("compared"), F.lit(0.0).alias("second"))
    schema = vectors.select("vec_id", "vector", "cluster", F.lit(0).cast("long").alias("distance"), "compared", "second").schema
    return vectors.mapInArrow(update, schema)


def moved_centroids(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of each cluster, rounded down by component; clusters without vectors keep their centroid."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            cluster = batch["cluster"].to_numpy()
            order = np.argsort(cluster, kind="stable")
            present, first, members = np.unique(cluster[order], return_index=True, return_counts=True)
            if len(present):
                total[present] += np.add.reduceat(matrix(batch)[order], first)
                n[present] += members
        yield pa.RecordBatch.from_arrays([pa.array(range(len(n)), pa.int32()), pa.array(n), pa.array(total.tolist())],
                                         ["cluster", "n", "total"])

    parts = assigned.select("vector", "cluster").mapInArrow(add, "cluster int, n long, total array<long>").where("n > 0")
    sums = (parts.select("cluster", "n", F.posexplode("total").alias("at", "part"))
            .groupBy("cluster", "at").agg(F.sum("part").alias("total"), F.sum("n").alias("n")))
    result = centroids.copy()
    for row in sums.collect():
        result[row["cluster"], row["at"]] = row["total"] // row["n"]
    return result


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """((vec_id, cluster, distance) of every row, the final centroids) for the result of ``whole_vectors``.

    Each round assigns every vector to its nearest centroid and then moves the
    centroids; a last assignment follows. Repeated rows count as often as they
    stand there. An empty table has no centroids. Between rounds, the vectors
    are kept in tables beside the session's checkpoints.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    history = [first_centroids(vectors, k, seed)]
    if not len(history[0]):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), history[0]
    folder = job_dir(spark, "clusters")
    for number in range(rounds + 1):
        path = os.path.join(folder, f"assigned-{number}")
        assign(vectors, history).write.parquet(path)
        vectors = spark.read.parquet(path)
        if number < rounds:
            history.append(moved_centroids(vectors, history[-1]))
    return vectors.select("vec_id", "cluster", "distance"), history[-1]


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster, squared distance and inertia of every usable embedding."""
    assigned, centroids = cluster_vectors(whole_vectors(read_table(spark, data_dir, "embeddings")))
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    inertia = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    summary = spark.createDataFrame([(i, inertia.get(i, 0), sum(inertia.values()), digest) for i, digest in digests],
                                    "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
