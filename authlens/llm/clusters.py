"""Grouping embedding vectors around centroids, in whole numbers only.

Vectors are scaled to integers, so every distance and mean is exact and a run
gives the same result however the rows are spread.  Each round tabulates, per
dimension, the squared difference between every value that occurs and every
centroid; distances are then sums of table entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.session import Steps

LARGEST = 1 << 27  # of a component, so that a distance fits 64 bits
ROWS = 1024  # vectors looked up at once
GREATEST_LONG = (1 << 63) - 1


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the closest centroid (ties: the smaller) and squared distance to it, per vector."""
    cluster, distance = np.empty(len(vectors), np.int32), np.empty(len(vectors), np.int64)
    for at in range(0, len(vectors), ROWS):
        block = vectors[at : at + ROWS]
        total = np.zeros((len(block), len(centroids)), np.int64)
        for values, goal in zip(block.T, centroids.T):
            occurring, code = np.unique(values, return_inverse=True)
            table = (occurring[:, None] - goal) ** 2
            total += table[code]
        cluster[at : at + ROWS] = total.argmin(axis=1)
        distance[at : at + ROWS] = total.min(axis=1)
    return cluster, distance


def _vectors(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column(1).flatten().to_numpy().reshape(-1, size).astype(np.int64)


def scaled_vectors(table: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id, vector``: components times ``scale``, rounded down; only whole, finite vectors of ``size``."""
    whole = (F.size("embedding") == size) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    number = lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST))
    return table.where(whole).select("vec_id", F.transform("embedding", lambda x: number(x).cast("int")).alias("vector"))


def centroid_clusters(
    table: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2
) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` per usable vector.

    ``table`` has ``vec_id, embedding``; other columns are ignored.  Vectors of
    another length than ``size``, or with a null or non-finite component, are
    left out.  The first centroids are vectors chosen by a hash of ``seed`` and
    ``vec_id`` (a null id counts as empty; rows that share an id, by their
    components).  Every round moves each centroid to the mean of its vectors,
    rounded down; one without vectors stays.

    With fewer vectors than ``clusters`` there are as many centroids as
    vectors, and an empty table gives no rows.  Repeated rows count each time.
    Scaled components beyond 2**27 count as 2**27, and inertias beyond a BIGINT
    as the greatest BIGINT.
    """
    steps = Steps(table.sparkSession, "clusters")
    vectors = steps.write(scaled_vectors(table, size, scale))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = vectors.orderBy(order, "vector").select("vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, size)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), size), np.int64)
        for batch in batches:
            found = _vectors(batch, size)
            cluster, _ = nearest(found, centroids)
            count += np.bincount(cluster, minlength=len(centroids))
            np.add.at(total, cluster, found)
        used = np.flatnonzero(count)
        columns = [pa.array(used.astype(np.int32)), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["cluster", "n", "total"])

    for _ in range(rounds if first else 0):
        parts = vectors.mapInArrow(sums, "cluster int, n long, total array<long>").groupBy("cluster")
        moved = parts.agg(F.sum("n").alias("n"), F.array(*(F.sum(F.get("total", F.lit(i))) for i in range(size))).alias("total"))
        changed = centroids.copy()
        for row in moved.collect():  # one row per centroid
            changed[row.cluster] = [t // row.n for t in row.total]
        centroids = changed

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_vectors(batch, size), centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    assigned = steps.write(vectors.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"))
    spread = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20, 0)")).alias("s")).collect()
    within = {r.cluster: int(r.s) for r in spread}
    inertia = min(sum(within.values()), GREATEST_LONG)
    facts = [
        (k, min(s, GREATEST_LONG), inertia, hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest())
        for k, s in within.items()
    ]
    facts = table.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    columns = ("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
    return assigned.join(F.broadcast(facts), "cluster").select(*columns)
