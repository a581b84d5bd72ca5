"""Exact nearest neighbours of a query set by a block matrix join.

Queries and candidates are packed in blocks, and every query block meets every
candidate block in one task.  A tile first multiplies int8 versions of the
vectors; the known rounding error of each vector bounds the true distance from
both sides.  Only candidates whose lower bound does not exceed the k-th
smallest upper bound are recomputed on the original vectors in double
precision.  Heaps merge the tiles of a task, and a ranked window merges tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverwise.llm.runtime import start
from coverwise.llm.vectors import pack, unpack, usable

BLOCK_BYTES = 2 << 20
QUERY_BLOCK_ROWS = 512
HELD_QUERIES = 100_000  # queries whose heaps one task holds before it hands them on


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each query by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the
    distance), nearest first, ties to the smaller id; all candidates if there
    are fewer than ``k``.  Vectors that are null, zero or hold null or
    non-finite components take no part, nor do null ids or vectors of another
    length than the query.  Repeated ids count as one vector (the smallest
    embedding of the id).  Other columns are ignored.
    """
    spark = start(vectors.sparkSession)
    rows = vectors.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.groupBy("id", "asks").agg(F.min("vector").alias("vector"))
    candidates = _blocks(rows, None).checkpoint()
    queries = _blocks(rows.filter("asks"), QUERY_BLOCK_ROWS).checkpoint()
    # Each candidate block belongs to one lane and every query block is repeated
    # in all lanes, so the tiles spread over all tasks and candidates move once.
    lanes = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    tiles = candidates.select("dim", F.pmod(F.xxhash64("block"), F.lit(lanes)).alias("lane"), "ids", "data")
    asked = queries.select("dim", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)).cast("array<long>")).alias("lane"),
                           F.col("ids").alias("q_ids"), F.col("data").alias("q_data"))
    found = tiles.join(asked, ["dim", "lane"]).mapInArrow(
        lambda batches: _search(batches, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _blocks(rows: DataFrame, most: int | None) -> DataFrame:
    """Blocks of vectors of one length: about BLOCK_BYTES each, or at most ``most`` rows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held: dict[int, list] = {}

        def block(dim: int) -> pa.RecordBatch:
            nonlocal number
            number += 1
            ids, parts = zip(*held.pop(dim))
            return pa.RecordBatch.from_pydict({
                "block": pa.array([number], pa.int64()), "dim": pa.array([dim], pa.int32()),
                "ids": pa.array([[i for part in ids for i in part]]), "data": pa.array([b"".join(parts)], pa.binary())})

        for batch in batches:
            for at, matrix in usable(batch.column("vector")):
                dim = matrix.shape[1]
                size = most or max(1, BLOCK_BYTES // (8 * dim))
                ids = batch.column("id").take(pa.array(at)).to_pylist()
                while ids:
                    room = size - sum(len(i) for i, _ in held.get(dim, []))
                    held.setdefault(dim, []).append((ids[:room], pack(matrix[:room])))
                    full, ids, matrix = len(ids) >= room, ids[room:], matrix[room:]
                    if full:
                        yield block(dim)
        for dim in list(held):
            yield block(dim)

    return rows.select("id", "vector").mapInArrow(
        cut, "block long, dim int, ids array<long>, data binary")


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    best: dict = {}
    for batch in batches:
        for tile in batch.to_pylist():
            q_ids, ids = tile["q_ids"], np.array(tile["ids"])
            queries, vectors = unpack(tile["q_data"], len(q_ids)), unpack(tile["data"], len(ids))
            for row, close in enumerate(_survivors(queries, vectors, k + 1)):
                gap = vectors[close] - queries[row]
                _keep_nearest(best.setdefault(q_ids[row], []), k, q_ids[row], ids[close],
                              np.sqrt((gap * gap).sum(axis=1)))
            if len(best) > HELD_QUERIES:
                yield _flat(best)
                best = {}
    if best:
        yield _flat(best)


def _keep_nearest(heap: list, k: int, query, ids: np.ndarray, score: np.ndarray) -> None:
    """Merge candidates into a heap whose root is the farthest kept one (ties: the larger id)."""
    for entry in zip((-score).tolist(), (-ids).tolist()):
        if -entry[1] == query:
            continue
        if len(heap) < k:
            heapq.heappush(heap, entry)
        elif entry > heap[0]:
            heapq.heapreplace(heap, entry)


def _flat(best: dict) -> pa.RecordBatch:
    rows = [(query, -name, -far) for query, heap in best.items() for far, name in heap]
    query_id, vec_id, score = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_pydict({
        "query_id": pa.array(query_id, pa.int64()), "vec_id": pa.array(vec_id, pa.int64()),
        "score": pa.array(score, pa.float64())})


def _survivors(queries: np.ndarray, vectors: np.ndarray, k: int) -> list[np.ndarray]:
    """Candidates that may be among each query's ``k`` nearest, from int8 products and their error bounds."""
    q8, q_scale = _int8(queries)
    v8, v_scale = _int8(vectors)
    q_near, v_near = q8 * q_scale, v8 * v_scale
    q_error, v_error = np.linalg.norm(queries - q_near, axis=1), np.linalg.norm(vectors - v_near, axis=1)
    q_norm, v_norm = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    # int8 products are exact integers in float32 up to about a thousand dimensions
    exact = "f4" if queries.shape[1] <= 1024 else "f8"
    product = (q8.astype(exact) @ v8.astype(exact).T).astype("f8") * q_scale * v_scale.T
    slack = q_error[:, None] * v_norm + np.linalg.norm(q_near, axis=1)[:, None] * v_error
    slack = slack * (1 + 1e-9) + 1e-12 * q_norm[:, None] * v_norm
    square = q_norm[:, None] ** 2 + v_norm ** 2 - 2 * product
    spare = 2 * slack + 1e-12 * (q_norm[:, None] ** 2 + v_norm ** 2)
    if len(vectors) <= k:
        return [np.arange(len(vectors))] * len(queries)
    bound = np.partition(square + spare, k - 1, axis=1)[:, k - 1]
    return [np.flatnonzero(row) for row in square - spare <= bound[:, None]]


def _int8(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    scale = np.abs(matrix).max(axis=1, keepdims=True) / 127
    return np.rint(matrix / scale).astype("i1"), scale
