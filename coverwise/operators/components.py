"""Connected components of an edge list by alternating star contractions.

Each round rewires the edges twice.  The large star links every larger
neighbour of a node to the smallest node of its neighbourhood; the small star
does the same for the smaller neighbours and the node itself.  Both keep the
components and shorten paths by a constant factor, so even a long path is
reduced to one star in a few dozen rounds.  The loop ends only when a round
changes nothing.

Rounds are minimum aggregations (combined map-side) and joins that adaptive
execution can split, so a node with very many neighbours never meets in one
task.  Lineage is cut each round with a checkpoint in the shared folder; two
numbers per round reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverwise.session import ensure_checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has column ``id``; ``edges`` has columns ``src`` and ``dst``
    (undirected, of the same orderable type).  Returns ``id``, ``component``.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    stars = edges.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).distinct().checkpoint()
    seen = _fingerprint(stars)
    while seen[0]:
        stars = _small_star(_large_star(stars)).checkpoint()
        now = _fingerprint(stars)
        if now == seen:
            break
        seen = now
    return nodes.select("id").distinct().join(stars.withColumnRenamed("src", "id"), "id", "left").select(
        "id", F.coalesce("dst", "id").alias("component")
    )


def _apart(lowest: DataFrame) -> DataFrame:
    """The same rows, with ``src`` computed anew from ``low <= src``.

    Spark then no longer takes the aggregate's partitions for the join's, but
    shuffles both sides for the join, and only such a join has its hot keys split.
    """
    return lowest.select(F.greatest("src", "low").alias("src"), "low")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    lowest = both.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low"))
    return both.filter(F.col("dst") > F.col("src")).join(_apart(lowest), "src").select(
        F.col("dst").alias("src"), F.col("low").alias("dst")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("src").agg(F.min("dst").alias("low"))
    moved = edges.join(_apart(lowest), "src").filter(F.col("dst") != F.col("low")).select(
        F.col("dst").alias("src"), F.col("low").alias("dst")
    )
    return moved.union(lowest).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Edge count and an order-free 128-bit digest of the edge set."""
    one, two = F.xxhash64("src", "dst"), F.xxhash64(F.lit(1), "dst", "src")
    row = edges.agg(
        F.count(F.lit(1)), F.sum(one.cast("decimal(20,0)")), F.sum(two.cast("decimal(20,0)"))
    ).first()
    return tuple(row)
