"""Exact largest inner products by pivot-table elimination.

Vectors get one more component that brings them all to the same length, so that a larger inner
product with a query is a smaller distance to it. Distances of all vectors to some pivots are
tabulated. By the triangle inequality, a vector is at least as far from a query as their distances
to any pivot differ; the largest such difference is its bound. Vectors are evaluated in order of
their bounds, until no bound allows a score as good as the k-th best.

Vectors are packed into blocks where they lie; a block of queries meets every block of vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.llm.arrow import map_batches

PIVOTS = 32
QUERY_BLOCK = 2048
STEP = 256


def augmented(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with a component that makes their squared length `longest`."""
    return np.column_stack([vectors, np.sqrt(np.maximum(longest - np.einsum("ij,ij->i", vectors, vectors), 0))])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = np.einsum("ij,ij->i", a, a)[:, None] + np.einsum("ij,ij->i", b, b) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, pivots: np.ndarray, longest: float, k: int) -> list[tuple[int, int, int]]:
    """(query number, vector number, score) of each query's k best vectors of a block."""
    table = distances(augmented(vectors.astype(float), longest), pivots)
    plain = queries.astype(float)
    to_pivots = distances(np.column_stack([plain, np.zeros(len(plain))]), pivots)
    squares = np.einsum("ij,ij->i", plain, plain)
    found = []
    for i, query in enumerate(queries):
        bound = np.abs(table - to_pivots[i]).max(axis=1)
        # Slack for rounding keeps the bound safe.
        highest = (squares[i] + longest - bound**2) / 2 + 1e-6 * (squares[i] + longest) + 1
        order = np.argsort(-highest)
        best: list[tuple[int, int, int]] = []
        for start in range(0, len(order), STEP):
            part = order[start : start + STEP]
            if len(best) == k and highest[part[0]] < -best[-1][0]:
                break
            scores = vectors[part] @ query
            near = (ids[part] != query_ids[i]) & (scores >= (-best[-1][0] if len(best) == k else np.iinfo(np.int64).min))
            best = sorted([*best, *((-int(s), int(ids[j]), int(j)) for s, j in zip(scores[near], part[near], strict=True))])[:k]
        found += [(i, j, -score) for score, _, j in best]
    return found


def top_inner_products(vectors: DataFrame, queries, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256, k: int = 5) -> DataFrame:
    """The k vectors with the largest inner product for every row that meets the condition `queries`.

    Components x count as floor(scale * x). A vector is no neighbour of its own id. Ties go to the
    smaller id. Returns query_id, rank (from 1), the id and score. Null ids, null vectors, vectors
    with null or non-finite components and vectors whose length is not the most common one take no
    part. Values must stay below 2^31 once scaled.
    """
    x = F.col(vector_col)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(x.isNotNull() & finite & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("v"), queries.alias("query")
    )
    output = "query_id long, rank int, id long, score long"
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None or not common.n:
        return vectors.sparkSession.createDataFrame([], output).withColumnRenamed("id", id_col)
    rows = rows.where(F.size("v") == common.n)
    square = F.aggregate("v", F.lit(0).cast("long"), lambda a, v: a + v * v)
    longest, asked = rows.agg(F.max(square), F.count_if("query")).first()
    sample = np.array([r.v for r in rows.orderBy(F.xxhash64("id")).limit(20 * PIVOTS).collect()], float)
    points = augmented(sample, longest)
    chosen = [0]
    nearest = distances(points, points[:1])[:, 0]
    while len(chosen) < min(PIVOTS, len(points)):  # the next pivot is the point farthest from the others
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(points, points[chosen[-1:]])[:, 0])
    pivots = vectors.sparkSession.sparkContext.broadcast(points[chosen])
    width = common.n

    def pack(batch: pa.RecordBatch) -> dict:
        return {"ids": pa.array([batch["id"].to_numpy().tobytes()]), "vectors": pa.array([batch["v"].flatten().to_numpy().astype(np.int32).tobytes()])}

    def search(batch: pa.RecordBatch) -> dict:
        out = []
        for row in batch.to_pylist():
            ids, query_ids = (np.frombuffer(row[c], np.int64) for c in ("ids", "query_ids"))
            points, asked = (np.frombuffer(row[c], np.int32).reshape(-1, width).astype(np.int64) for c in ("vectors", "queries"))
            out += [(int(query_ids[i]), int(ids[j]), s) for i, j, s in search_block(asked, query_ids, points, ids, pivots.value, float(longest), k)]
        return {name: pa.array([r[n] for r in out], pa.int64()) for n, name in enumerate(("query_id", "id", "score"))}

    blocks = map_batches(rows.select("id", "v"), pack, "ids binary, vectors binary")
    asked_rows = rows.where("query").select("id", "v").repartition(math.ceil(asked / QUERY_BLOCK) or 1, "id")
    questions = map_batches(asked_rows, pack, "ids binary, vectors binary").toDF("query_ids", "queries")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (
        map_batches(blocks.crossJoin(questions), search, "query_id long, id long, score long")
        .withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
