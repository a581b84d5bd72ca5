"""Ordered operations per key that stay parallel when one key is huge.

A plain ``lag`` or running sum over ``Window.partitionBy(key)`` puts every
row of a key into one task.  Here each key's timeline is cut into hourly
buckets: the ordered window runs per (key, hour), and what crosses a bucket
boundary (the last time of the previous hour, the latest trip start) is
carried by a second window over the per-hour summaries, which has at most one
row per hour of history.  So a device label shared by many vehicles, sending
a third of all readings, is still spread over as many tasks as it has hours.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverwise.operators.keys import join_null_safe


def _bucket(ts: str) -> Column:
    """Bucket of the ordered scans: the hour of the time."""
    return F.date_trunc("hour", F.col(ts))


def previous_point(points: DataFrame, key: str, ts: str, values: Mapping[str, str]) -> DataFrame:
    """For each distinct (key, ts) point, the previous point of the same key.

    ``points`` must hold one row per (key, ts).  Adds ``prev_<ts>`` and
    ``prev_<value>`` for each column named in ``values``; NULL for the first
    point of a key.
    """
    pts = points.withColumn("__hour", _bucket(ts))
    w_hour = Window.partitionBy(key, "__hour").orderBy(ts)
    local = pts.select(
        "*",
        F.lag(ts).over(w_hour).alias(f"prev_{ts}"),
        *[F.lag(v).over(w_hour).alias(f"prev_{v}") for v in values],
    )
    last_of_hour = pts.groupBy(key, "__hour").agg(
        F.max_by(F.struct(F.col(ts).alias("t"), *[F.col(v).alias(v) for v in values]), F.col(ts)).alias("__last")
    )
    carried = last_of_hour.select(
        key, "__hour", F.lag("__last").over(Window.partitionBy(key).orderBy("__hour")).alias("__carry")
    )
    joined = join_null_safe(local, carried, [key, "__hour"], "left")
    first_in_hour = F.col(f"prev_{ts}").isNull()
    return joined.select(
        *[c for c in points.columns],
        F.when(first_in_hour, F.col("__carry.t")).otherwise(F.col(f"prev_{ts}")).alias(f"prev_{ts}"),
        *[
            F.when(first_in_hour, F.col(f"__carry.{v}")).otherwise(F.col(f"prev_{v}")).alias(f"prev_{v}")
            for v in values
        ],
    )


def session_start(points: DataFrame, key: str, ts: str, gap_seconds: int) -> DataFrame:
    """Label each distinct (key, ts) point with the start time of its session.

    A session is a maximal run of points in which each is at most
    ``gap_seconds`` after the previous one.  Adds column ``session_start``.
    """
    with_prev = previous_point(points, key, ts, {})
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(F.col(f"prev_{ts}"))
    starts = with_prev.withColumn(
        "__start", F.when(F.col(f"prev_{ts}").isNull() | (gap > gap_seconds * 1_000_000), F.col(ts))
    ).withColumn("__hour", _bucket(ts))
    w_local = Window.partitionBy(key, "__hour").orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    local = starts.withColumn("__local", F.max("__start").over(w_local))
    per_hour = starts.groupBy(key, "__hour").agg(F.max("__start").alias("__hour_start"))
    w_hours = Window.partitionBy(key).orderBy("__hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_hour.select(key, "__hour", F.max("__hour_start").over(w_hours).alias("__carry"))
    return join_null_safe(local, carried, [key, "__hour"], "left").select(
        *points.columns, F.coalesce(F.col("__local"), F.col("__carry")).alias("session_start")
    )


def count_in_span(daily: DataFrame, key: str, day: str, count: str, span_days: int) -> DataFrame:
    """Add ``in_span``: events of a key within the ``span_days`` days that begin with each row's day.

    ``daily`` has one row per key and day with the number of events in
    ``count``, so the ordered window runs over at most one row per calendar
    day of a key, however many events it has.
    """
    span = Window.partitionBy(key).orderBy(F.unix_date(day)).rangeBetween(0, span_days - 1)
    return daily.withColumn("in_span", F.sum(count).over(span))


def next_point(points: DataFrame, key: str, ts: str) -> DataFrame:
    """For each distinct (key, ts) point, the time of the next point of the same key.

    NULL times order first, so the next point after a NULL time is the key's
    earliest time.  Adds ``next_<ts>``; NULL for the last point of a key.
    """
    timed = points.filter(F.col(ts).isNotNull()).withColumn("__hour", _bucket(ts))
    w_hour = Window.partitionBy(key, "__hour").orderBy(ts)
    local = timed.withColumn("__next", F.lead(ts).over(w_hour))
    first_of_hour = timed.groupBy(key, "__hour").agg(F.min(ts).alias("__first"))
    carried = first_of_hour.select(
        key, "__hour", F.lead("__first").over(Window.partitionBy(key).orderBy("__hour")).alias("__carry")
    )
    with_next = join_null_safe(local, carried, [key, "__hour"], "left").select(
        key, ts, F.coalesce("__next", "__carry").alias(f"next_{ts}")
    )
    earliest = timed.groupBy(key).agg(F.min(ts).alias(f"next_{ts}"))
    untimed = points.filter(F.col(ts).isNull()).select(key, ts)
    return with_next.unionByName(join_null_safe(untimed, earliest, [key], "left"))


def running_total(rows: DataFrame, key: str, ts: str, tie: str, value: str, total: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` over the rows of a key up to each row, by ``ts`` and then ``tie``.

    ``ts`` is never NULL, and (key, ts, tie) differs from row to row.  Sums run
    inside each hour of a key and start from the sum of its earlier hours.
    """
    timed = rows.withColumn("__hour", _bucket(ts))
    in_hour = Window.partitionBy(key, "__hour").orderBy(ts, tie).rowsBetween(Window.unboundedPreceding, 0)
    hours = timed.groupBy(key, "__hour").agg(F.sum(value).alias("__sum"))
    earlier = Window.partitionBy(key).orderBy("__hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(key, "__hour", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__carry"))
    return join_null_safe(timed.withColumn("__local", F.sum(value).over(in_hour)), carried, [key, "__hour"]).select(
        *rows.columns, (F.col("__carry") + F.col("__local")).alias(total))
