"""Session settings and Arrow helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.session import ensure_checkpoint_dir, prepare

# Rows may hold whole documents or blocks of vectors, so Arrow batches are
# limited by bytes, not only by rows.
BATCH_BYTES = "8m"
BROADCAST_ROWS = 50_000


def start(spark: SparkSession) -> SparkSession:
    """Apply the job settings, the Arrow batch limit and the shared checkpoint folder."""
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    ensure_checkpoint_dir(spark)
    return spark


def broadcast_small(rows: DataFrame) -> DataFrame:
    """Broadcast a table of short rows if it has at most BROADCAST_ROWS; else leave the join to Spark."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def runs_of(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of consecutive rows with equal ``keys``, across batch borders.

    Rows must arrive sorted by the keys.  Only the run being read is held.
    """
    held: list[pa.RecordBatch] = []
    held_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_pylist() for k in keys]
        rows = list(zip(*columns))
        start_row = 0
        for i in range(len(rows) + 1):
            if i < len(rows) and i > start_row and rows[i] == rows[start_row]:
                continue
            if i == start_row:
                continue
            if held and held_key != rows[start_row]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start_row, i - start_row))
            held_key = rows[start_row]
            start_row = i
    if held:
        yield pa.Table.from_batches(held)
