"""Exact within-group ranks without sorting a whole group in one task.

Rows are first counted per distinct (group, value), so repeated values
collapse map-side.  Each group's value range is cut at approximate quantiles
into buckets; distinct values are ranked inside their (group, bucket) and
offset by the row counts of the lower buckets.  The result is exact, and a
single group is spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverwise.operators.keys import join_null_safe


def count_lower_in_group(df: DataFrame, groups: Sequence[str], value: str, buckets: int = 64) -> DataFrame:
    """Add ``lower_count`` (rows of the group with a strictly smaller ``value``)
    and ``group_size`` (rows of the group) to every row; NULL groups are one group."""
    ranked = ranked_values(df, groups, value, buckets)
    return join_null_safe(df, ranked, [*groups, value], "left").select(*df.columns, "lower_count", "group_size")


def ranked_values(df: DataFrame, groups: Sequence[str], value: str, buckets: int = 64) -> DataFrame:
    """Each distinct (group, value) with its ``lower_count`` and ``group_size``."""
    groups = list(groups)
    per_value = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("__n"))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = per_value.groupBy(*groups).agg(
        F.percentile_approx(value, probs, 1000).alias("__bounds"), F.sum("__n").alias("group_size")
    )
    tagged = join_null_safe(per_value, bounds, groups, "left").withColumn(
        "__b", F.size(F.filter("__bounds", lambda b: b < F.col(value)))
    ).drop("__bounds")
    per_bucket = tagged.groupBy(*groups, "__b").agg(F.sum("__n").alias("__bn"))
    w_offset = Window.partitionBy(*groups).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*groups, "__b", F.coalesce(F.sum("__bn").over(w_offset), F.lit(0)).alias("__off"))
    w_local = Window.partitionBy(*groups, "__b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("__below", F.coalesce(F.sum("__n").over(w_local), F.lit(0)))
    return join_null_safe(local, offsets, [*groups, "__b"], "left").select(
        *groups, value, (F.col("__off") + F.col("__below")).cast("long").alias("lower_count"), "group_size"
    )
