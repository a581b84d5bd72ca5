"""Slowly changing dimension (type 2) validity intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverwise.operators.keys import join_null_safe
from coverwise.operators.sequences import next_point


def scd2_intervals(df: DataFrame, key: str, changed_at: str, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Add ``valid_from``, ``valid_to`` and ``is_current`` per ``key``.

    Versions are ordered by ``changed_at`` ascending with NULLs first; a
    version is valid until the next version's change time and is current when
    there is none.  Among versions with the same change time (ordered by
    ``tie_breakers``, which must tell them apart), all but the last are valid
    until that same time.

    Computed without a window over a whole key: the last version of each
    (key, time) group comes from an aggregate, and the next change time from
    a day-bucketed ordered scan, so a key holding a large share of the rows
    (such as a NULL key) is still spread over many tasks.
    """
    ties = F.struct(*[F.col(c) for c in tie_breakers]) if tie_breakers else F.lit(0)
    last = df.groupBy(key, changed_at).agg(F.max(ties).alias("__last"))
    nxt = next_point(last.select(key, changed_at), key, changed_at)
    per_time = join_null_safe(last, nxt, [key, changed_at], "left")
    joined = join_null_safe(df, per_time, [key, changed_at], "left")
    is_last = ties == F.col("__last")
    valid_to = F.when(is_last, F.col(f"next_{changed_at}")).otherwise(F.col(changed_at))
    return joined.select(
        *df.columns,
        F.col(changed_at).alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )
