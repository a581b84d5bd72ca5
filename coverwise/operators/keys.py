"""Key-level operators: repeat flags, top row per group, null-safe joins.

They are written as aggregate-then-join rather than as unbounded windows:
a window sends every row of a key to one task and sorts it there, while an
aggregate combines map-side first, and the join back lets adaptive execution
split a hot key across tasks (or broadcast the per-key side when it turns out
small).  Null keys form one group, as they would in a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the key columns appear once."""
    renamed = right
    for i, k in enumerate(keys):
        renamed = renamed.withColumnRenamed(k, f"__key{i}")
    cond = [left[k].eqNullSafe(renamed[f"__key{i}"]) for i, k in enumerate(keys)]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__key{i}" for i in range(len(keys))])


def flag_repeated(df: DataFrame, keys: Sequence[str], flag: str) -> DataFrame:
    """Add boolean ``flag``: more than one row shares this key (NULLs one group)."""
    counts = df.groupBy(*keys).agg((F.count(F.lit(1)) > 1).alias(flag))
    return join_null_safe(df, counts, keys, "left")


def latest_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str],
                     earliest: bool = False) -> DataFrame:
    """One row per group of ``keys``: the row with the largest ``order`` values.

    ``order`` expressions are compared left to right (put a not-null test
    first to rank NULLs last); ``columns`` are returned and also break ties,
    which makes the choice deterministic.  ``earliest`` takes the smallest
    instead.  Implemented as ``max``/``min`` over a struct, so each map task
    keeps only its best row per group before the shuffle, which keeps hot
    groups cheap.
    """
    order_fields = [o.alias(f"__o{i}") for i, o in enumerate(order)]
    pick = F.min if earliest else F.max
    best = pick(F.struct(*order_fields, *[F.col(c) for c in columns])).alias("__best")
    return df.groupBy(*[F.col(k).alias(f"__g{i}") for i, k in enumerate(keys)]).agg(best).select(
        *[F.col("__best").getField(c).alias(c) for c in columns]
    )
