"""Ranked search for words: the highest-scoring documents of each query, exactly.

Scores weigh rare terms and frequent use in short documents (BM25 in integers).
A document is a sparse vector over the terms that are asked for; each task puts
its documents into ball trees and searches these for every query, so no
document vector is ever shuffled.  Queries come in blocks of a bounded number of
terms, and each block reads all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverwise.llm.ball_tree import BallTree, SparseRows
from coverwise.llm.runtime import start

TOP = 50
QUERY_TERMS = 200_000  # terms of one block of queries, about; the driver and each task hold them
TREE_DOCS = 8192
MERGERS = 32

# letters of any script, digits and all that is not ASCII make up terms; only A-Z are lower-cased
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_PART = 1 << 20


def terms_of(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text in lists, of which a very long text has several."""
    folded, at = (text or "").encode().translate(_FOLD), 0
    while at < len(folded):
        end = folded.find(b" ", at + _PART)
        yield folded[at:end if end > 0 else len(folded)].split()
        at = end if end > 0 else len(folded)


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text",
                   query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score`` of the ``top`` highest scores above 0 for each query, best first.

    With N documents that have terms, L terms in them all and n in this one, a
    term that df documents hold and this one holds tf times scores
    ``floor(1000 ln((2N+2)/(2df+1))) x (10^9 tf div (1000 tf + 20 m))``, where
    ``m = 50 + 50 n N div L``; each term of a query counts once.  Equal scores
    are ranked by ascending document id, null first.  Rows that share a query id
    are one query; repeated documents are ranked each.  Null and empty texts
    have no terms: such documents are not counted, such queries find nothing.
    """
    spark = start(docs.sparkSession)
    kinds = dict(queries.dtypes)[query_col], dict(docs.dtypes)[id_col]
    given = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_col).alias("item_id"), F.col(query_text_col).alias("text")).mapInArrow(
        _query_terms, f"item_id {kinds[0]}, term binary").distinct().checkpoint()
    blocks = math.ceil(asked.count() / QUERY_TERMS)
    found = [_rank_block(given, asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b), top, kinds)
             for b in range(blocks)]
    return reduce(DataFrame.unionAll, found) if found else spark.createDataFrame(
        [], f"item_id {kinds[0]}, rank int, doc_id {kinds[1]}, score long")


def _rank_block(docs: DataFrame, asked: DataFrame, top: int, kinds: tuple[str, str]) -> DataFrame:
    """The ranking for queries whose terms fit in memory."""
    items: dict = {}
    number: dict[bytes, int] = {}
    table = asked.toArrow()
    for item, term in zip(table.column("item_id").to_pylist(), table.column("term").to_pylist()):
        items.setdefault(item, []).append(number.setdefault(term, len(number)))
    vectors = docs.mapInArrow(lambda batches: _count_terms(batches, number),
                              f"doc_id {kinds[1]}, n long, terms array<int>, uses array<int>").checkpoint()
    n_docs, n_terms = vectors.agg(F.count(F.lit(1)), F.sum("n")).first()
    held = np.zeros(len(number), "i8")
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], "i8")
    wanted = [(pa.array([item], table.schema.field("item_id").type), np.sort(np.array(terms))) for item, terms in items.items()]
    scored = vectors.filter(F.size("terms") > 0).mapInArrow(
        lambda batches: _search(batches, wanted, weights, n_docs, n_terms, top),
        f"item_id {kinds[0]}, doc_id {kinds[1]}, score long")
    best = (F.col("score").desc(), F.col("doc_id").asc_nulls_first())
    # first among the results of some tasks, then among these winners
    part = scored.withColumn("part", F.spark_partition_id() % MERGERS)
    for keys in (["item_id", "part"], ["item_id"]):
        part = part.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).filter(F.col("rank") <= top)
    return part.select("item_id", "rank", "doc_id", "score")


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, text in enumerate(batch.column("text").to_pylist()):
            for terms in terms_of(text):
                own = list(set(terms))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item_id").take(pa.array([i] * len(own), pa.int64())), pa.array(own, pa.binary())],
                    ["item_id", "term"])


def _count_terms(batches: Iterator[pa.RecordBatch], number: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Documents that have terms, with their size and how often they use each numbered term."""
    for batch in batches:
        rows, sizes, terms, uses = [], [], [], []
        for i, text in enumerate(batch.column("text").to_pylist()):
            size, counts = 0, Counter()
            for part in terms_of(text):
                size += len(part)
                counts.update(map(number.get, part))
            if size:
                counts.pop(None, None)
                rows.append(i)
                sizes.append(size)
                terms.append(list(counts))
                uses.append(list(counts.values()))
        ints = pa.list_(pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(sizes, pa.int64()), pa.array(terms, ints),
             pa.array(uses, ints)], ["doc_id", "n", "terms", "uses"])


def _trees(batches: Iterator[pa.RecordBatch], weights: np.ndarray, docs: int, all_terms: int) -> Iterator[tuple[pa.Array, BallTree]]:
    """Ball trees over all documents of a task, about TREE_DOCS in each, with the ids of their documents."""
    held, rows = [], 0
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(batch)
            rows += batch.num_rows
        if rows and (batch is None or rows >= TREE_DOCS):
            table = pa.Table.from_batches(held).combine_chunks()
            terms, uses = (table.column(c).combine_chunks() for c in ("terms", "uses"))
            lengths = uses.value_lengths().to_numpy()
            tf = uses.flatten().to_numpy().astype("i8")
            m = np.repeat(50 + 50 * table.column("n").to_numpy() * docs // all_terms, lengths)
            values = 1_000_000_000 * tf // (1000 * tf + 20 * m)
            yield table.column("doc_id").combine_chunks(), BallTree(
                SparseRows(terms.flatten().to_numpy(), values, lengths), weights)
            held, rows = [], 0


def _search(batches: Iterator[pa.RecordBatch], wanted: list[tuple[pa.Array, np.ndarray]], weights: np.ndarray, docs: int,
            all_terms: int, top: int) -> Iterator[pa.RecordBatch]:
    """The best documents of a task for each query."""
    best: list[list[tuple]] = [[] for _ in wanted]  # (-score, id is not null, id), in order
    kind = pa.null()
    for ids, tree in _trees(batches, weights, docs, all_terms):
        kind = ids.type
        for q, (_, terms) in enumerate(wanted):
            least = -best[q][-1][0] if len(best[q]) == top else 1
            found = tree.search(terms, least, top)
            if found:
                best[q] = sorted([*best[q], *[(-score, ids[i].is_valid, ids[i].as_py()) for i, score in found]])[:top]
    for (item, _), rows in zip(wanted, best):
        if rows:
            yield pa.RecordBatch.from_arrays([
                item.take(pa.array([0] * len(rows), pa.int64())), pa.array([r[2] for r in rows], kind),
                pa.array([-r[0] for r in rows], pa.int64())], ["item_id", "doc_id", "score"])
