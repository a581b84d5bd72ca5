"""Repair conversations so that user and assistant take turns, and audit every edit.

Blank turns and repeats of an earlier turn are faults that must go; a turn that
does not end like a sentence is a fault that may stay at a price.  Spark finds
the faults and orders the turns; :mod:`turn_alignment` chooses the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverwise.llm import turn_alignment
from coverwise.llm.runtime import runs_of, start
from coverwise.llm.turn_alignment import ASSISTANT, CUT_OFF, MUST_GO, OTHER, SYSTEM, USER
from coverwise.operators.keys import join_null_safe

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
ROWS_A_BATCH = 65_536
_INITIALS = {"u": USER, "a": ASSISTANT, "s": SYSTEM}
_NAMES = {USER: "user", ASSISTANT: "assistant"}
_MADE = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
         "place long, role string, mark binary")
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_align_short = lru_cache(maxsize=50_000)(turn_alignment.align_turns)


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """``(audits, repaired)``: what was wrong with each conversation, and its repaired turns.

    ``audits`` has one row for each conversation: ``conv_id``; ``gaps``, turn
    numbers missing between the first and the last; turns by their first fault,
    ``blank``, ``duplicate`` or ``truncated``; ``illegal``, neighbours whose roles
    may not follow each other; and the ``cost`` and ``audit`` of the cheapest
    edits (see :func:`turn_alignment.align_turns`).  ``repaired`` has the columns
    ``conv_id, place, role, text``, with places from 0; inserted turns have an
    empty text, and a conversation that loses all turns has no rows.

    Turns are taken by number, null first; those that share one, by role and
    text.  Null roles and texts count as one space.  Rows with a null
    conversation are one conversation.  Other columns are ignored.  One task
    holds some 50 bytes for each turn of its largest conversation, never texts.
    """
    start(turns.sparkSession)
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in (role_col, text_col))
    given = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"),
                         text.alias("text"))
    mark = F.unhex(F.md5(F.concat_ws("\0", "role", "text")))
    bare = F.rtrim("text", F.lit(WHITE_SPACE))
    copies = Window.partitionBy("conv_id", "mark").orderBy(F.col("turn").asc_nulls_first())
    faults = given.select(
        "conv_id", "turn", "role", F.substring("text", 1, 32).alias("head"), mark.alias("mark"),
        F.when(bare == "", "b").when(~F.substring(bare, -1, 1).isin(*SENTENCE_ENDS), "t").otherwise("").alias("fault")
    ).withColumn("fault", F.when((F.col("fault") != "b") & (F.row_number().over(copies) > 1), "d").otherwise(F.col("fault")))
    conv = dict(given.dtypes)["conv_id"]
    made = faults.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "head", "mark").select(
        "conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault", "mark").mapInArrow(
        _repair, f"conv_id {conv}, {_MADE}").checkpoint()
    audits = made.filter("place is null").select("conv_id", *COUNTS, "audit")
    texts = given.select("conv_id", mark.alias("mark"), F.col("role").alias("own_role"), "text").groupBy(
        "conv_id", "mark").agg(F.first("own_role").alias("own_role"), F.first("text").alias("text"))
    placed = made.filter("place is not null").select("conv_id", "place", "role", "mark")
    repaired = join_null_safe(placed, texts, ["conv_id", "mark"]).select(
        "conv_id", "place", F.coalesce("role", "own_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return audits, repaired


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each conversation, one row with its audit and one for each repaired turn."""
    for table in runs_of(batches, ["conv_id"]):
        conv, n = table.column("conv_id")[0], table.num_rows
        initials, faults = table.column("initial").to_pylist(), table.column("fault").to_pylist()
        code = bytes(_INITIALS.get(r, OTHER) | (MUST_GO if f in ("b", "d") else CUT_OFF if f else 0)
                     for r, f in zip(initials, faults))
        cost, audit = (_align_short if n <= 64 else turn_alignment.align_turns)(code)
        role = np.frombuffer(code, np.uint8) & 3
        before, after = role[:-1], role[1:]
        legal = (after == USER) & (before != USER) & (before != OTHER) | (after == ASSISTANT) & (before == USER)
        numbers = np.unique(table.column("turn").drop_null().to_numpy())
        counts = {"gaps": int(numbers[-1] - numbers[0]) + 1 - len(numbers) if len(numbers) else 0,
                  "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
                  "illegal": int((~legal).sum()), "cost": cost}
        yield _rows(conv, 1, table.schema, {**{k: [v] for k, v in counts.items()}, "audit": [audit]})
        turns = turn_alignment.repaired_roles(code, audit)
        marks = table.column("mark")
        for first in range(0, len(turns), ROWS_A_BATCH):
            part = turns[first:first + ROWS_A_BATCH]
            yield _rows(conv, len(part), table.schema, {
                "place": list(range(first, first + len(part))),
                "role": [_NAMES.get(r) if i < 0 or code[i] & 3 != r else None for i, r in part],
                "mark": marks.take(pa.array([i if i >= 0 else None for i, _ in part], pa.int64())).combine_chunks()})


def _rows(conv: pa.Scalar, n: int, given: pa.Schema, columns: dict) -> pa.RecordBatch:
    kinds = {**dict.fromkeys(COUNTS, pa.int64()), "audit": pa.string(), "place": pa.int64(), "role": pa.string(),
             "mark": given.field("mark").type}
    made = [pa.array([conv.as_py()] * n, conv.type)]
    for name, kind in kinds.items():
        values = columns.get(name)
        made.append(pa.nulls(n, kind) if values is None else values if isinstance(values, pa.Array) else pa.array(values, kind))
    return pa.RecordBatch.from_arrays(made, ["conv_id", *kinds])


def digest_conversations(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of the lines ``role:text`` of each conversation, joined by newlines.

    Texts stream through the hash in order, so a conversation may be of any length.
    """
    start(repaired.sparkSession)
    conv = dict(repaired.dtypes)["conv_id"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, state = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "role", "text")]):
                if state is None or conv_id != name:
                    if state is not None:
                        done.append((name, state.hexdigest()))
                    name, state = conv_id, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            kind = batch.schema.field("conv_id").type
            yield pa.RecordBatch.from_arrays(
                [pa.array([c for c, _ in done], kind), pa.array([d for _, d in done], pa.string())], ["conv_id", "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([name], kind), pa.array([state.hexdigest()])], ["conv_id", "sha256"])

    return repaired.select("conv_id", "place", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", "place").mapInArrow(digest, f"conv_id {conv}, sha256 string")


def conversation_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, edits and a digest of the repaired text of each conversation.

    ``conversations`` may name, in ``conv_id``, conversations that must have a
    row even if none of their turns is left: zeros, an empty audit and the
    digest of the empty text.
    """
    audits, repaired = repair_conversations(turns)
    report = join_null_safe(audits, digest_conversations(repaired), ["conv_id"])
    if conversations is not None:
        report = join_null_safe(conversations.select("conv_id").distinct(), report, ["conv_id"])
    return report.select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS],
                         F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
