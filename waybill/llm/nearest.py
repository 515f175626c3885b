"""Exact nearest vectors by inner product, from sorted lists read in order only."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 256
NEIGHBOURS = 5
CANDIDATE_BLOCK, QUERY_BLOCK = 4096, 1024


def finite(vectors: DataFrame) -> DataFrame:
    """The rows whose ``embedding`` is not empty and has only finite components."""
    return vectors.filter("vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(double(x)) < double('infinity'))")


def no_random_access(queries: np.ndarray, vectors: np.ndarray, barred: np.ndarray, k: int) -> list[np.ndarray]:
    """For each query the vectors that can be among its ``k`` best, ties included; all others are ruled out.

    Every component has a list of its values in order.  A query reads the list
    from the top where its own component is positive and from the bottom where
    it is negative.  A vector's score is at most what its components read so far
    give, with the last value read for the rest, and at least the same with the
    far end of the list.  Reading stops for a query once few vectors can still
    reach the k-th best lower bound; else it goes on to twice the depth.
    """
    n = len(vectors)
    lists = np.sort(vectors, axis=0)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    out: list[np.ndarray] = [np.arange(n)[~barred[i]] for i in range(len(queries))]
    open_ = np.arange(len(queries))
    depth = max(k + 1, n // 4)
    while depth < n and len(open_) and n > 8 * k:
        top, bottom = lists[n - depth], lists[depth - 1]
        high = up[open_] @ np.maximum(vectors, top).T + down[open_] @ np.minimum(vectors, bottom).T
        low = up[open_] @ np.where(vectors >= top, vectors, lists[0]).T + down[open_] @ np.where(vectors <= bottom, vectors, lists[-1]).T
        low[barred[open_]] = -np.inf
        can = (high >= np.partition(low, n - k, axis=1)[:, n - k, None]) & ~barred[open_]
        few = can.sum(axis=1) <= n // 16
        for i, q in enumerate(open_):
            out[q] = np.flatnonzero(can[i])
        open_ = open_[~few]
        depth *= 2
    return out


def _best(candidates: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of a block for each query of a block."""
    found = []
    if len(candidates) and len(queries):
        ids = candidates["vec_id"].to_numpy()
        x, q = (np.floor(SCALE * np.stack(side["embedding"].to_numpy()).astype(float)) for side in (candidates, queries))
        left = no_random_access(q, x, queries["vec_id"].to_numpy()[:, None] == ids, k)
        for query, components, rows in zip(queries["vec_id"], q, left):
            score = x[rows] @ components
            if len(rows) > k:
                near = score >= np.partition(score, len(rows) - k)[len(rows) - k]
                rows, score = rows[near], score[near]
            best = np.lexsort((ids[rows], -score))[:k]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[rows[best]], "score": score[best].astype(np.int64)}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best rows of ``vectors`` for each row of ``queries``, both ``(vec_id, embedding)``.

    Components count as ``floor(256 * x)``; scores are exact while they stay
    below 2**53.  Ties go to the smaller ``vec_id``.  A query never finds its own
    id, only vectors of its own length.  Vectors that are null, empty or hold
    null or non-finite components take no part.  Repeated rows count once.

    Both sides are dealt into blocks, and each pair of blocks is one task's
    work, so memory is bounded however many rows there are.
    """
    sides = []
    for side in (vectors, queries):
        side = finite(side.select(F.col("vec_id").cast("long"), "embedding")).dropDuplicates(["vec_id"])
        sides.append(side.withColumn("length", F.size("embedding")))
    blocks = [max(1, -(-side.count() // size)) for side, size in zip(sides, (CANDIDATE_BLOCK, QUERY_BLOCK))]
    own = [F.pmod(F.xxhash64("vec_id"), F.lit(b)) for b in blocks]
    every = [F.explode(F.sequence(F.lit(0).cast("long"), F.lit(b - 1).cast("long"))) for b in blocks]
    candidates = sides[0].withColumn("c", own[0]).withColumn("q", every[1]).groupBy("length", "c", "q")
    asked = sides[1].withColumn("c", every[0]).withColumn("q", own[1]).groupBy("length", "c", "q")
    found = candidates.cogroup(asked).applyInPandas(lambda a, b: _best(a, b, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest(vectors, vectors.filter("vec_id % 50 = 0"))
