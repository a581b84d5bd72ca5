"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors within cosine ``t`` of each other are at most
``sqrt(2 - 2 t)`` apart.  Vectors are projected on leading principal
directions, put in grid cells of that width, sorted by cell and cut into
sequence blocks.  Blocks meet only in grid cells that both may reach, and those
whose bounding boxes are provably farther apart are never joined; the others
are joined recursively, halving both sequences and skipping distant halves,
down to small matrix products in double precision.

Each block pair returns link counts and one star of links per cluster, never
its pairs, so a large group of copies costs arithmetic but no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverwise.llm.linking import smallest_member
from coverwise.llm.runtime import runs_of, start
from coverwise.llm.vectors import pack, unit, unpack, usable
from coverwise.operators.components import connected_components

GRID_DIMS = 6  # leading principal directions that order and bound the blocks
MEETING_DIMS = 2  # of these, the directions whose cells two blocks must share to be compared
LEAST_CELL = 0.25  # bounds the cells of a block, as coordinates of unit vectors lie between -1 and 1
BLOCK_ROWS = 1024
LEAF_ROWS = 512
FIT_ROWS = 4096  # vectors that the directions are fitted on; they affect speed, never results


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    Returns one row per id: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable by links) and ``kept``
    (the vector is its component's smallest).  Vectors with a null label, and
    vectors that are null, zero or hold null or non-finite components link
    with nothing.  Vectors of different length never link.  Repeated ids
    count as one vector (the smallest label and embedding of the id);
    null ids are left out.  Other columns are ignored.
    """
    start(vectors.sparkSession)
    rows = vectors.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.min(F.struct(F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))).alias("row")
    ).select("id", "row.label", "row.vector")
    axes = _directions(vectors.select(F.col(vector_col).alias("vector")))
    blocks = _blocks(rows, axes, float(np.sqrt(2 - 2 * threshold))).checkpoint()
    found = _join_blocks(blocks, threshold).checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    edges = found.select(F.col("id").alias("src"), F.col("low").alias("dst"))
    groups = connected_components(links.select("id"), edges)
    ids = vectors.select(F.col(id_col).alias("id")).filter(F.col("id").isNotNull()).distinct()
    component = F.coalesce("component", "id")
    return ids.join(links.join(groups, "id"), "id", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"),
    )


def _directions(rows: DataFrame) -> np.ndarray:
    """Leading principal directions of up to FIT_ROWS vectors of the commonest length."""
    table = rows.limit(FIT_ROWS).toArrow()
    best = max((m for _, m in usable(table.column("vector"))), key=len, default=np.zeros((1, 1)))
    sample = unit(best) if best.any() else best
    sample = sample - sample.mean(axis=0)
    _, axes = np.linalg.eigh(sample.T @ sample)
    return np.ascontiguousarray(axes[:, ::-1][:, :GRID_DIMS])


def _blocks(rows: DataFrame, axes: np.ndarray, eps: float) -> DataFrame:
    """Sequence blocks: at most BLOCK_ROWS vectors of one label, next to each other in grid order."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, matrix in usable(batch.column("vector")):
                matrix = unit(matrix)
                spots = _project(matrix, axes)
                cells = np.floor(spots / eps).astype("i4")
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id").take(pa.array(at)), "label": batch.column("label").take(pa.array(at)),
                    "dim": pa.array(np.full(len(at), matrix.shape[1], "i4")),
                    **{f"c{k}": pa.array(cells[:, k]) for k in range(GRID_DIMS)},
                    "unit": pa.array([pack(v) for v in matrix], pa.binary()),
                })

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for run in runs_of(batches, ["label", "dim"]):
            for first in range(0, run.num_rows, BLOCK_ROWS):
                part = run.slice(first, BLOCK_ROWS)
                data = b"".join(part.column("unit").to_pylist())
                spots = _project(unpack(data, part.num_rows), axes)
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([number], pa.int64()), "label": part.column("label").slice(0, 1).combine_chunks(),
                    "dim": part.column("dim").slice(0, 1).combine_chunks(),
                    "low": pa.array([spots.min(axis=0).tolist()], pa.list_(pa.float64())),
                    "high": pa.array([spots.max(axis=0).tolist()], pa.list_(pa.float64())),
                    "ids": pa.array([part.column("id").to_pylist()], pa.list_(part.column("id").type)),
                    "data": pa.array([data], pa.binary()),
                })
                number += 1

    kinds = dict(rows.dtypes)
    cells = [f"c{k}" for k in range(GRID_DIMS)]
    order = ["label", "dim", *cells, "id"]
    placed = rows.filter(F.col("label").isNotNull()).mapInArrow(
        place, f"id {kinds['id']}, label {kinds['label']}, dim int, {', '.join(c + ' int' for c in cells)}, unit binary"
    )
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        cut, f"block long, label {kinds['label']}, dim int, low array<double>, high array<double>, "
             f"ids array<{kinds['id']}>, data binary"
    )


def _project(matrix: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Coordinates on the fitted directions, or on the leading axes for vectors of another length."""
    if matrix.shape[1] == axes.shape[0]:
        spots = matrix @ axes
    else:
        spots = matrix[:, :GRID_DIMS]
    return np.pad(spots, ((0, 0), (0, GRID_DIMS - spots.shape[1])))


def _near_blocks(blocks: DataFrame, reach: float) -> DataFrame:
    """Pairs of blocks of one label whose bounding boxes are at most ``sqrt(reach)`` apart, each pair once.

    One box of a pair is widened by that distance.  The boxes then overlap,
    and the pair is taken in the cell of their overlap's lowest corner.
    """
    gap = float(np.sqrt(reach)) + 1e-6
    width = max(gap, LEAST_CELL)

    def in_cells(side: str, margin: float) -> DataFrame:
        first = [F.floor((F.col("low")[k] - margin) / width) for k in range(MEETING_DIMS)]
        last = [F.floor((F.col("high")[k] + margin) / width) for k in range(MEETING_DIMS)]
        rows = blocks.select(
            "label", "dim", *[F.col(c).alias(f"{side}_{c}") for c in ("block", "low", "high")],
            *[x.alias(f"{side}_first{k}") for k, x in enumerate(first)],
            *[F.sequence(x, y).alias(f"cell{k}") for k, (x, y) in enumerate(zip(first, last))])
        for k in range(MEETING_DIMS):
            rows = rows.withColumn(f"cell{k}", F.explode(f"cell{k}"))
        return rows

    met = in_cells("a", gap).join(in_cells("b", 0.0), ["label", "dim", *[f"cell{k}" for k in range(MEETING_DIMS)]])
    apart = sum(
        F.pow(F.greatest(F.lit(0.0), F.col("a_low")[k] - F.col("b_high")[k], F.col("b_low")[k] - F.col("a_high")[k]), 2)
        for k in range(GRID_DIMS)
    )
    for k in range(MEETING_DIMS):
        met = met.filter(F.col(f"cell{k}") == F.greatest(f"a_first{k}", f"b_first{k}"))
    return met.filter((F.col("a_block") <= F.col("b_block")) & (apart <= reach)).select("a_block", "b_block")


def _join_blocks(blocks: DataFrame, threshold: float) -> DataFrame:
    """Link counts and cluster stars of every pair of blocks that may hold links."""
    kind = dict(blocks.dtypes)["ids"][6:-1]
    reach = 2 - 2 * threshold + 1e-9
    pairs = _near_blocks(blocks, reach)
    left = blocks.select(F.col("block").alias("a_block"), F.col("ids").alias("a_ids"), F.col("data").alias("a_data"))
    right = blocks.select(F.col("block").alias("b_block"), F.col("ids").alias("b_ids"), F.col("data").alias("b_data"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                ids_a, ids_b = np.array(pair["a_ids"]), np.array(pair["b_ids"])
                one, two = unpack(pair["a_data"], len(ids_a)), unpack(pair["b_data"], len(ids_b))
                for ids, links, low in _join_sequences(ids_a, one, ids_b, two, pair["a_block"] == pair["b_block"],
                                                       threshold, reach):
                    yield pa.RecordBatch.from_pydict({
                        "id": pa.array(ids), "links": pa.array(links, pa.int64()), "low": pa.array(low)})

    return pairs.join(left, "a_block").join(right, "b_block").mapInArrow(link, f"id {kind}, links long, low {kind}")


def _join_sequences(ids_a, one, ids_b, two, same: bool, threshold: float, reach: float):
    """Halve both sequences until they are small, skipping halves whose bounding boxes are too far apart."""
    if not same:
        gap = np.maximum(0, np.maximum(one.min(axis=0) - two.max(axis=0), two.min(axis=0) - one.max(axis=0)))
        if gap @ gap > reach:
            return
    if max(len(one), len(two)) > LEAF_ROWS:
        half_a, half_b = (len(one) + 1) // 2, (len(two) + 1) // 2
        parts_a = [(ids_a[:half_a], one[:half_a]), (ids_a[half_a:], one[half_a:])]
        parts_b = [(ids_b[:half_b], two[:half_b]), (ids_b[half_b:], two[half_b:])]
        for i, (ids_x, x) in enumerate(parts_a):
            for j, (ids_y, y) in enumerate(parts_b):
                if len(x) and len(y) and not (same and i > j):
                    yield from _join_sequences(ids_x, x, ids_y, y, same and i == j, threshold, reach)
        return
    linked = one @ two.T >= threshold
    if same:
        np.fill_diagonal(linked, False)
    rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    if not rows.size:
        return
    linked = linked[np.ix_(rows, columns)]
    if same:
        ids, graph, links = ids_a[rows], linked, linked.sum(axis=1)
    else:
        ids = np.concatenate([ids_a[rows], ids_b[columns]])
        links = np.concatenate([linked.sum(axis=1), linked.sum(axis=0)])
        graph = np.zeros((len(ids), len(ids)), bool)
        graph[:len(rows), len(rows):] = linked
        graph[len(rows):, :len(rows)] = linked.T
    yield ids, links, smallest_member(graph, ids.tolist())
