"""Nearest vectors by permutation index.

A vector is described by the order in which it sees a fixed set of pivots.
Near vectors see them in nearly the same order.  Every block of vectors has an
inverted file per pivot with the rank it has for each vector; a query adds up
the lists of its own pivots, which ranks the block by footrule distance, and
the best are scored again on the vectors themselves.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy() for c in column.chunks]).reshape(-1, width) if len(column) else np.zeros((0, width))


def _ranks(vectors: np.ndarray, pivots: np.ndarray, kept: int) -> np.ndarray:
    """Rank of each pivot for each vector; those beyond the nearest ``kept`` share the last."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :kept]
    ranks = np.full((len(vectors), len(pivots)), kept, np.int16)
    np.put_along_axis(ranks, order, np.arange(kept, dtype=np.int16)[None], 1)
    return ranks


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 5, pivots: int = 128, kept: int = 64, rerank: float = 0.1, least: int = 1000, block: int = 20_000, chunk: int = 4096
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest of ``vectors`` for each query.

    Both tables have ``vec_id`` and ``embedding`` (an array of numbers).  The
    score is the cosine in double precision; ties go to the smaller id, and a
    vector isn't its own neighbour.  Every vector is indexed, in blocks of
    about ``block``; in each, a query scores the share ``rerank`` with the
    smallest footrule distance, and at least ``least``.  The ``pivots`` are
    vectors drawn by a hash of their id.

    Rows without an id, and vectors that are null, zero, of another length
    than most or hold a null or non-finite number take no part.
    Rows that repeat an id and its vector count once.  With fewer than ``k``
    candidates all are returned.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        values = F.col("embedding").cast("array<double>")
        fine = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
        return df.where("vec_id is not null and embedding is not null").where(fine).select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("embedding"))

    rows, asked = usable(vectors), usable(queries)
    usual = rows.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = usual.width
    drawn = rows.where(F.size("embedding") == width).orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots)
    sights = np.array([r.embedding for r in drawn.collect()])
    sights = sights / np.linalg.norm(sights, axis=1, keepdims=True)
    kept = min(kept, len(sights))
    rows, asked = (df.where(F.size("embedding") == width).dropDuplicates(["vec_id", "embedding"]) for df in (rows, asked))
    blocks, chunks = max(1, math.ceil(rows.count() / block)), max(1, math.ceil(asked.count() / chunk))
    spread = lambda n, m: F.pmod(F.xxhash64("vec_id", F.lit(n)), F.lit(m)).cast("int")
    stored_rows = rows.select(spread(1, blocks).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"), "vec_id", "embedding", F.lit(False).alias("asks"))
    asked_rows = asked.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), spread(2, chunks).alias("chunk"), "vec_id", "embedding", F.lit(True).alias("asks"))

    def search(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids, values = table.column("vec_id").to_numpy(), _matrix(table.column("embedding"), width)
        values = values / np.linalg.norm(values, axis=1, keepdims=True)
        order = np.flatnonzero(~asks)[np.argsort(ids[~asks], kind="stable")]
        mine, held = ids[order], values[order]
        ranks = _ranks(held, sights, kept)
        lists = [np.flatnonzero(ranks[:, p] < kept) for p in range(len(sights))]
        posted = [ranks[at, p] for p, at in enumerate(lists)]
        take = min(len(mine), max(least, math.ceil(rerank * len(mine))) + 1)
        found: list[tuple[int, int, float]] = []
        for q, seen in zip(np.flatnonzero(asks), _ranks(values[asks], sights, kept), strict=True):
            # Footrule distance falls by twice this for every pivot that both see.
            near = np.zeros(len(mine), np.int32)
            for p in np.flatnonzero(seen < kept):
                near[lists[p]] += kept - np.maximum(posted[p], seen[p])
            # The order of ids breaks ties, also at the cut.
            best = np.argsort(-near, kind="stable")[:take]
            best = np.sort(best[mine[best] != ids[q]])
            scores = held[best] @ values[q]
            for i in np.argsort(-scores, kind="stable")[:k]:
                found.append((int(ids[q]), int(mine[best[i]]), float(scores[i])))
        return pa.table({"query_id": pa.array([f[0] for f in found], pa.int64()), "vec_id": pa.array([f[1] for f in found], pa.int64()), "score": pa.array([f[2] for f in found], pa.float64())})

    found = stored_rows.union(asked_rows).groupBy("block", "chunk").applyInArrow(search, "query_id long, vec_id long, score double")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
