"""Pack documents into batches of near-equal length with optimal length buckets.

Documents longer than the context are cut into pieces.  A histogram of all
piece lengths goes through a dynamic program that places the bucket
boundaries where the padding, summed over the corpus, is smallest.  Inside a
bucket every piece is padded to the boundary, so a batch is a fixed number of
pieces and the token budget is never exceeded.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverwise.llm.mixing import count_words
from coverwise.llm.runtime import start

CONTEXT = 4096
BUCKETS = 16
BATCH_TOKENS = 32_768
SHARD_BATCHES = 16  # full batches that one group of pieces makes, about; its last batch may be part full


def length_buckets(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Boundaries, ascending, of at most ``buckets`` buckets with the least padding in total.

    ``lengths`` are distinct and ascending.  Padding is ``boundary x pieces -
    tokens``, and tokens are given, so the program minimises the padded size.
    """
    n = len(lengths)
    below = np.concatenate([[0], np.cumsum(counts, dtype="f8")])
    cost = np.concatenate([[0.0], np.full(n, np.inf)])
    choice = []
    for _ in range(min(buckets, n)):
        best, start_at = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        best[0] = 0
        # the best first length of the last bucket never moves back as lengths grow, so halves can be searched apart
        todo = [(1, n, 0, n - 1)]
        while todo:
            lo, hi, first, last = todo.pop()
            if lo > hi:
                continue
            mid = (lo + hi) // 2
            options = np.arange(first, min(mid - 1, last) + 1)
            total = cost[options] + lengths[mid - 1] * (below[mid] - below[options])
            at = int(total.argmin())
            best[mid], start_at[mid] = total[at], options[at]
            todo += [(lo, mid - 1, first, int(options[at])), (mid + 1, hi, int(options[at]), last)]
        cost = best
        choice.append(start_at)
    bounds, end = [], n
    for start_at in reversed(choice):
        if end:
            bounds.append(int(lengths[end - 1]))
            end = int(start_at[end])
    return bounds[::-1]


def pack_documents(docs: DataFrame, length: Column | None = None, context: int = CONTEXT, buckets: int = BUCKETS,
                   batch_tokens: int = BATCH_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: ``doc_id, first, length, bucket_length, batch_id``.

    ``length`` counts the tokens of a row (by default, words separated by
    white space).  A piece covers tokens ``first`` to ``first + length`` of its
    document and is padded to ``bucket_length``; the pieces of a batch share it
    and need at most ``batch_tokens`` together.  Pieces cover every token
    once.  Documents without tokens have one row of length 0 without a bucket
    or batch.  Repeated rows are packed each; null ids are kept.
    """
    start(docs.sparkSession)
    if batch_tokens < context:
        raise ValueError("a batch must hold one piece of full context")
    size = F.coalesce(count_words(F.col(text_col)) if length is None else length, F.lit(0)).cast("long")
    sized = docs.select(F.col(id_col).alias("doc_id"), size.alias("size"), F.xxhash64(id_col, text_col).alias("mark"))
    pieces = sized.select("doc_id", "size", "mark", F.explode(F.sequence(
        F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(context).cast("long"))).alias("first")).select(
        "doc_id", "first", F.least(F.lit(context), F.col("size") - F.col("first")).alias("length"),
        F.xxhash64("mark", "first").alias("mark")).checkpoint()
    # at most one row per length up to the context
    histogram = pieces.filter("length > 0").groupBy("length").agg(F.count(F.lit(1)).alias("n")).orderBy("length").collect()
    if not histogram:
        none = F.lit(None).cast("long")
        return pieces.select("doc_id", "first", "length", none.alias("bucket_length"), none.alias("batch_id"))
    lengths, counts = np.array([r.length for r in histogram]), np.array([r.n for r in histogram])
    bounds = length_buckets(lengths, counts, buckets)
    inside = np.add.reduceat(counts, np.searchsorted(lengths, [0, *[b + 1 for b in bounds[:-1]]]))
    per_batch = [batch_tokens // b for b in bounds]
    shards = [max(1, round(n / (p * SHARD_BATCHES))) for n, p in zip(inside.tolist(), per_batch)]

    longs = lambda values: F.array(*[F.lit(v).cast("long") for v in values])
    number = F.size(F.filter(longs(bounds), lambda b: b < F.col("length"))) + 1
    placed = pieces.withColumn("bucket", F.when(F.col("length") > 0, number)).withColumn(
        "shard", F.when(F.col("length") > 0, F.pmod("mark", F.element_at(longs(shards), F.col("bucket")))).otherwise(
            F.pmod("mark", F.lit(max(shards)))))
    order = Window.partitionBy("bucket", "shard").orderBy("mark", "doc_id", "first")
    batch = F.floor((F.row_number().over(order) - 1) / F.element_at(longs(per_batch), F.col("bucket")))
    batch_id = F.shiftleft(F.col("bucket").cast("long"), 56) + F.shiftleft(F.col("shard"), 16) + batch
    return placed.select(
        "doc_id", "first", "length", F.element_at(longs(bounds), F.col("bucket")).alias("bucket_length"),
        batch_id.alias("batch_id"))
