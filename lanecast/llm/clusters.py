"""Centroid clustering in exact integer arithmetic.

The nearer of two centroids is a question of sides: their bisecting plane has
an integer normal and threshold, and the sign of one linear form tells on which
side a vector lies.  Each vector runs through a tournament.  The winner so far
meets the next centroid, so k - 1 sign tests leave the nearest one, and only
its distance is computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.llm.tables import stored

# Scaled components stay below this, so that no sum over one vector leaves 64 bits.
LARGEST = 1 << 27


def bisectors(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normals ``[j, i]`` and thresholds ``[j, i]`` of the planes between centroids i and j.

    A vector x is nearer to j than to i where ``normal @ x > threshold``.
    """
    squares = (centroids**2).sum(1)
    return 2 * (centroids[:, None] - centroids[None]), squares[:, None] - squares[None]


def nearest(points: np.ndarray, normals: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Number of the nearest centroid of each point; of equally near ones the smallest."""
    winner = np.zeros(len(points), np.int64)
    for rival in range(1, len(thresholds)):
        side = np.einsum("nd,nd->n", points, normals[rival][winner]) - thresholds[rival][winner]
        # On the plane itself the side is zero and the smaller number stays.
        winner[side > 0] = rival
    return winner


def _points(batch: pa.RecordBatch, length: int, rows: int = 1 << 14) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for at in range(0, len(batch), rows):
        piece = batch.slice(at, rows)
        yield piece, piece.column("point").flatten().to_numpy().astype(np.int64).reshape(-1, length)


def clustered(vectors: DataFrame, k: int = 40, rounds: int = 5, length: int = 64, scale: int = 256, salt: str = "2:") -> DataFrame:
    """Lloyd's clustering of ``vectors(vec_id, embedding)`` with a result that never depends on row order.

    Components become integers, ``floor(scale * x)``.  The first centroids are
    the ``k`` vectors whose ``salt`` and id have the smallest SHA-256.  Each of
    the ``rounds`` assigns every vector to its nearest centroid (the smaller
    number where two are equally near) and moves each centroid that has
    vectors to the floor of their mean.  A last assignment gives ``vec_id``,
    ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster and over all) and ``centroid``.

    Vectors that are null, have another length than ``length`` or hold a null,
    NaN or infinite component are left out; without any other the result is
    empty.  With fewer than ``k`` vectors each is a centroid.  Repeated rows
    count as often as they occur.  A null id is allowed and is drawn last.  A
    scaled component of 2**27 or more is an error: distances would not fit 64
    bits.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    wide = F.transform("embedding", lambda x: x.cast("double"))
    # Not-null and finite; comparisons with null give null, which forall doesn't take for true.
    finite = F.forall("wide", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    kept = vectors.select("vec_id", wide.alias("wide")).where((F.size("wide") == length) & finite)
    whole = F.transform("wide", lambda x: F.floor(x * float(scale)))
    safe = F.when(F.forall("point", lambda x: F.abs(x) < LARGEST), F.col("point").cast("array<int>"))
    points = kept.select("vec_id", whole.alias("point")).select("vec_id", F.coalesce(safe, F.raise_error(F.lit("a vector component is too large to cluster"))).alias("point"))
    points = stored(points, "points")

    order = F.sha2(F.concat(F.lit(salt), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(order.asc_nulls_last(), "point").limit(k).select("point").collect()
    if not first:
        return points.selectExpr("vec_id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia", "cast(point as array<long>) centroid")
    centroids = np.array([row.point for row in first], np.int64)

    for _ in range(rounds):
        centroids = _moved(points, centroids, length)

    planes = bisectors(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, values in _points(batch, length):
                cluster = nearest(values, *planes)
                distance = ((values - centroids[cluster]) ** 2).sum(1)
                yield pa.record_batch({"vec_id": piece.column("vec_id"), "cluster": pa.array(cluster, pa.int32()), "distance": distance})

    id_type = points.schema["vec_id"].dataType.simpleString()
    assigned = stored(points.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"), "assigned")
    # One row per cluster: as small as k, whatever the number of vectors.
    sums = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    rows = [(i, total, sum(sums.values()), centroids[i].tolist()) for i, total in sums.items()]
    totals = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def _moved(points: DataFrame, centroids: np.ndarray, length: int) -> np.ndarray:
    """The centroids after one round: floors of the means of the vectors nearest to each.

    Every task adds its vectors up first, so what is shuffled, and what comes
    to the driver, grows with the centroids and not with the vectors.
    """
    planes = bisectors(centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for _, values in _points(batch, length):
                cluster = nearest(values, *planes)
                np.add.at(sums, cluster, values)
                counts += np.bincount(cluster, minlength=len(counts))
        met = np.flatnonzero(counts)
        place = np.tile(np.arange(length), len(met))
        yield pa.record_batch({"cluster": np.repeat(met, length), "place": place, "n": np.repeat(counts[met], length), "total": sums[met].ravel()})

    parts = points.mapInArrow(add, "cluster long, place long, n long, total long")
    total = F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    moved = centroids.copy()
    for row in parts.groupBy("cluster", "place").agg(F.sum("n").alias("n"), total).collect():
        moved[row.cluster, row.place] = int(row.total) // row.n
    return moved
