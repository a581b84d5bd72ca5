"""Near-duplicate texts by a chosen-path join on word shingles.

A run gives every text a path of sampled shingles: the shingle with the
smallest value under the run's first hash function, then under its second.
Two texts with Jaccard similarity ``s`` share a sampled shingle with
probability ``s``.  Texts that share the first step form a bucket; a bucket
that is too large is split by the second step.  Buckets are compared in full,
and runs repeat until a link at the threshold is found with the wanted recall.

Exact copies are folded into one text first.  A pair is counted only in the
first run whose bucket holds it, and a bucket whose members all met in one
earlier bucket is skipped.  Large buckets are compared tile by tile in many
tasks.  Tiles return link counts and one star per cluster, never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverwise.llm.linking import smallest_member
from coverwise.llm.runtime import runs_of, start
from coverwise.llm.shingles import mix, shingles
from coverwise.operators.components import connected_components

DEPTH = 2
SMALL_BUCKET = 64
TILE_ROWS = 256
COLUMN_CHUNK = 4096
WORD = r"[^\x20\x09-\x0D]"


def near_duplicate_texts(docs: DataFrame, threshold: float = 0.8, recall: float = 0.9995, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Group texts whose sets of five-word shingles have Jaccard similarity of ``threshold`` or more.

    Returns one row per input row: ``doc_id``, ``text_key`` (16-byte digest of
    the text), ``n_links`` (other rows with a linked or equal text),
    ``class_id`` (smallest id among the texts reachable by links) and
    ``kept`` (true for exactly one row-id and text of each class, that of the
    smallest id; exact repeats of that row share the mark).

    Links are checked exactly; each link at the threshold is found with
    probability ``recall`` at least.  Null and empty texts, and texts without
    words, link with nothing: their ``text_key`` is null and their class is
    their own id.  Null ids take part; a class id is null only if all its ids
    are.  Other columns are ignored.
    """
    spark = start(docs.sparkSession)
    runs = math.ceil(math.log(1 - recall) / math.log(1 - threshold ** DEPTH))
    keyed = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumn(
        "text_key", F.unhex(F.md5("text")))
    texts = _sample_paths(keyed, runs).groupBy("text_key").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("path").alias("path")
    ).checkpoint()
    tiles = _tiles(texts, runs)
    found = _compare(keyed, texts, tiles, threshold, spark).checkpoint()
    links = found.groupBy("text_key").agg(F.sum("links").alias("links"))
    groups = connected_components(
        links.select(F.col("text_key").alias("id")),
        found.select(F.col("text_key").alias("src"), F.col("low").alias("dst")),
    ).withColumnRenamed("id", "text_key")
    return _labelled(keyed, texts, links.join(groups, "text_key"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row of each class of :func:`near_duplicate_texts`, with all columns; rows without words all stay."""
    found = near_duplicate_texts(docs, id_col=id_col, text_col=text_col, **options).filter("text_key is not null and kept")
    heads = found.groupBy("doc_id", "text_key").agg(F.count(F.lit(1)).alias("_rows")).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "_rows").checkpoint()
    wordless = docs.filter(~F.coalesce(F.col(text_col), F.lit("")).rlike(WORD))
    kept = docs.filter(F.col(text_col).rlike(WORD)).join(
        heads, F.unhex(F.md5(text_col)).eqNullSafe(F.col("_key")) & F.col(id_col).eqNullSafe(F.col("_id")))
    once = kept.filter("_rows = 1").select(*docs.columns)
    repeated = kept.filter("_rows > 1").dropDuplicates(["_key"]).select(*docs.columns)
    return once.union(repeated).union(wordless)


def _labelled(keyed: DataFrame, texts: DataFrame, linked: DataFrame) -> DataFrame:
    """Spread the class of each text to all its rows."""
    members = linked.join(texts.select("text_key", "first_id"), "text_key").select(
        "text_key", "links", "component", "first_id")
    # the class keeps its smallest id; of texts that share that id, the one with the smallest digest
    head = members.groupBy("component").agg(
        F.min(F.struct(F.col("first_id").isNull().alias("unnamed"), "first_id", "text_key")).alias("head"))
    members = members.join(head, "component").select(
        "text_key", "links", F.col("head.first_id").alias("class_id"), F.col("head.text_key").alias("head_key"))
    texts = texts.select("text_key", "copies", "first_id").join(members, "text_key", "left").select(
        "text_key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "first_id",
        F.when(F.col("head_key").isNull(), F.col("first_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce(F.col("head_key") == F.col("text_key"), F.lit(True)).alias("heads")
    ).checkpoint()  # both sides of the next join are then shuffled for it, so a text with very many copies is split
    rows = keyed.select("doc_id", "text_key").join(texts, "text_key", "left")
    known = F.col("heads").isNotNull()
    return rows.select(
        "doc_id", F.when(known, F.col("text_key")).alias("text_key"),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.when(known, F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"),
        F.when(known, F.col("heads") & F.col("doc_id").eqNullSafe(F.col("first_id"))).otherwise(True).alias("kept"),
    )


def _sample_paths(keyed: DataFrame, runs: int) -> DataFrame:
    """The sampled shingles of every text with words: DEPTH per run."""
    seeds = mix(np.arange(1, runs * DEPTH + 1, dtype="u8"))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, starts in shingles(batch.column("text")):
                rows = np.flatnonzero(np.diff(starts))
                if not rows.size:
                    continue
                path = np.empty((len(rows), len(seeds)), "u8")
                for k, seed in enumerate(seeds):
                    value = (hashes ^ seed) * (seed | np.uint64(1))
                    value ^= value >> np.uint64(32)
                    path[:, k] = np.minimum.reduceat(value, starts[rows])
                at = pa.array(rows + first)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").take(at), "text_key": batch.column("text_key").take(at),
                    "path": pa.FixedSizeListArray.from_arrays(pa.array(path.view("i8").ravel()), len(seeds))
                    .cast(pa.list_(pa.int64()))})

    return keyed.mapInArrow(sample, f"doc_id {dict(keyed.dtypes)['doc_id']}, text_key binary, path array<long>")


def _tiles(texts: DataFrame, runs: int) -> DataFrame:
    """Where each text is compared: (text_key, run, bucket, tile_a, tile_b, part, met), several rows a text."""
    steps = F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda run: F.struct(
        run.alias("run"), F.xxhash64(run, F.get("path", run * DEPTH)).alias("wide"),
        F.xxhash64(run, F.get("path", run * DEPTH), F.get("path", run * DEPTH + 1)).alias("narrow")))
    steps = texts.select("text_key", F.inline(steps))
    size = F.count(F.lit(1))
    shared = steps.groupBy("wide").agg(size.alias("n")).filter("n > 1")
    steps = steps.join(shared, "wide").select(
        "text_key", "run", F.when(F.col("n") <= SMALL_BUCKET, F.col("wide")).otherwise(F.col("narrow")).alias("bucket"))
    # Each text carries its buckets of all runs, so that a later run can tell which pairs have met before.
    met = steps.groupBy("text_key").agg(F.map_from_entries(F.collect_list(F.struct("run", "bucket"))).alias("by_run"))
    members = met.select("text_key", F.transform(
        F.sequence(F.lit(0), F.lit(runs - 1)), lambda run: F.col("by_run")[run]
    ).alias("met")).select("text_key", "met", F.posexplode("met").alias("run", "bucket")).filter("bucket is not null")
    together = [
        (F.col("run") > run) & (F.count(F.col("met")[run]) == size) & (F.min(F.col("met")[run]) == F.max(F.col("met")[run]))
        for run in range(runs - 1)
    ]
    seen_before = together[0] if together else F.lit(False)
    for case in together[1:]:
        seen_before = seen_before | case
    buckets = members.groupBy("bucket", "run").agg(size.alias("n"), seen_before.alias("seen")).filter("n > 1 and not seen")
    members = members.join(buckets, ["bucket", "run"]).withColumn("parts", F.ceil(F.col("n") / TILE_ROWS)).withColumn(
        "part", F.pmod(F.xxhash64("text_key"), "parts"))
    return members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(
        "text_key", "run", "bucket", F.least("part", "other").alias("tile_a"), F.greatest("part", "other").alias("tile_b"),
        "part", "met")


def _compare(keyed: DataFrame, texts: DataFrame, tiles: DataFrame, threshold: float, spark) -> DataFrame:
    """Link counts and cluster stars of every tile, from the exact shingle sets."""
    places = tiles.groupBy("text_key").agg(
        F.first("met").alias("met"),
        F.collect_list(F.struct("run", "bucket", "tile_a", "tile_b", "part")).alias("places"))
    places = places.join(texts.select("text_key", "copies"), "text_key")
    unique = keyed.groupBy("text_key").agg(F.first("text").alias("text"))

    keys = ["run", "bucket", "tile_a", "tile_b"]
    # the texts travel, as they take less room than their shingle sets
    placed = places.join(unique, "text_key").select("text_key", "copies", "met", "text", F.inline("places"))
    return placed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        lambda batches: _link_tiles(batches, keys, threshold), "text_key binary, links long, low binary")


def _link_tiles(batches: Iterator[pa.RecordBatch], keys: list[str], threshold: float) -> Iterator[pa.RecordBatch]:
    held: tuple[list, list, list] = ([], [], [])
    for tile in runs_of(batches, keys):
        if tile.num_rows < 2:
            continue
        run, a, b = (tile.column(c)[0].as_py() for c in ("run", "tile_a", "tile_b"))
        sets = [np.unique(hashes[i:j]) for _, hashes, starts in shingles(tile.column("text").cast(pa.large_string()).combine_chunks())
                for i, j in zip(starts[:-1], starts[1:])]
        linked = _similar(sets, threshold)
        if a != b:  # members of one part met in their own tile
            part = tile.column("part").to_numpy()
            linked &= part[:, None] != part
        np.fill_diagonal(linked, False)
        rows = np.flatnonzero(linked.any(axis=1))
        if not rows.size:
            continue
        linked = linked[np.ix_(rows, rows)]
        met = tile.column("met").to_pylist()
        for earlier in range(run):
            marks = [met[i][earlier] for i in rows]
            codes = np.unique([0 if m is None else m for m in marks], return_inverse=True)[1]
            known = np.array([m is not None for m in marks])
            linked &= ~((codes[:, None] == codes) & known)
        names = [tile.column("text_key")[int(i)].as_py() for i in rows]
        copies = tile.column("copies").to_numpy()[rows]
        for column, values in zip(held, (names, (linked @ copies).tolist(), smallest_member(linked, names))):
            column.extend(values)
        if len(held[0]) > 5000:
            yield _found(held)
            held = ([], [], [])
    if held[0]:
        yield _found(held)


def _found(held: tuple[list, list, list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "text_key": pa.array(held[0], pa.binary()), "links": pa.array(held[1], pa.int64()),
        "low": pa.array(held[2], pa.binary())})


def _similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of sorted sets reach the Jaccard threshold, from exact intersection sizes."""
    size = np.array([len(s) for s in sets])
    if len(sets) == 2:
        shared = size.sum() - len(np.union1d(*sets))
        both = np.array([[size[0], shared], [shared, size[1]]], "f8")
    else:
        values, column = np.unique(np.concatenate(sets), return_inverse=True)
        often = np.bincount(column) > 1  # a shingle of one set adds nothing to an intersection
        row, column = np.repeat(np.arange(len(sets)), size)[often[column]], (np.cumsum(often) - 1)[column[often[column]]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        both = np.zeros((len(sets), len(sets)))
        for first in range(0, int(often.sum()), COLUMN_CHUNK):
            lo, hi = np.searchsorted(column, [first, first + COLUMN_CHUNK])
            present = np.zeros((len(sets), COLUMN_CHUNK), "f4")
            present[row[lo:hi], column[lo:hi] - first] = 1
            both += present @ present.T
    return both >= threshold * (size[:, None] + size - both) - 1e-9
