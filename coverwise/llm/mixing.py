"""Mix sources to target weights with hash-threshold histograms.

Every document has a fixed place on a hash line.  A source that gives less than
its size takes the documents below a threshold on that line; one that gives
more takes all documents once or more, and those below the threshold once
again.  Thresholds come from histograms of words per source and hash bucket;
only the bucket in which the budget ends is divided further.  No document is
sorted, and a smaller budget always takes a subset of a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverwise.llm.runtime import broadcast_small, start

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
LEVELS = 3
LEVEL_BITS = 12
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _place(id_col: str, text_col: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(id_col, text_col), 64 - LEVELS * LEVEL_BITS)


def source_budgets(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS,
                   id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """Measured documents, and what the mix takes from each source.

    Sources in code point order, null last, have ``weights`` in turn.  They
    share the words of all documents by weight; a source gives at most
    ``most_repeats`` times its size, and the excess is shared again by weight.

    Returns ``doc_id, source, size, place`` per row and ``source, source_size,
    target, repeats, threshold`` per source: each document is taken
    ``repeats`` times, and once more if its ``place`` is below ``threshold``.
    """
    start(docs.sparkSession)
    measured = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), count_words(F.col(text_col)).alias("size"),
        _place(id_col, text_col).alias("place")).checkpoint()
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    sizes = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most_repeats))
    # Sources reach their caps in order of cap per weight.  The first one that
    # its fair share of the rest does not fill sets the rate for all after it.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    rate = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    sizes = sizes.withColumn("rate", rate)
    fair = F.min(F.when(F.col("rate") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "rate"))
                 ).over(Window.partitionBy())["rate"]
    budgets = sizes.withColumn("fair", fair).withColumn(
        "target", F.least("cap", F.coalesce(F.col("fair") * F.col("weight"), F.col("cap")))
    ).withColumn("repeats", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))).select(
        "source", F.col("source_size").cast("long").alias("source_size"), "target", "repeats",
        (F.col("target") - F.col("repeats") * F.col("source_size")).alias("rest"), F.lit(0).cast("long").alias("threshold")
    ).checkpoint()
    for level in range(1, LEVELS + 1):
        budgets = _refine(measured, budgets, level).checkpoint()
    return measured, budgets.drop("rest")


def _refine(measured: DataFrame, budgets: DataFrame, level: int) -> DataFrame:
    """Move each threshold to the start of the bucket, one level finer, in which the budget ends."""
    here, above = (LEVELS - level) * LEVEL_BITS, (LEVELS - level + 1) * LEVEL_BITS
    open_budgets = budgets.select(F.col("source").alias("of"), "threshold", "rest")
    inside = measured.join(broadcast_small(open_budgets), F.col("source").eqNullSafe(F.col("of")) & (
        F.shiftright("place", above) == F.shiftright("threshold", above)))
    histogram = inside.groupBy("of", F.shiftright("place", here).alias("bucket")).agg(
        F.sum("size").alias("words"), F.first("rest").alias("rest"))
    order = Window.partitionBy("of").orderBy("bucket")
    histogram = histogram.withColumn("upto", F.sum("words").over(order))
    ends = F.col("upto") > F.col("rest")
    last = level == LEVELS
    # In the last level the document at the border is taken if that comes nearer to the target.
    nearer = (F.col("upto") - F.col("rest") < F.col("rest") - (F.col("upto") - F.col("words"))) if last else F.lit(False)
    border = histogram.groupBy("of").agg(
        F.min(F.when(ends, F.struct(
            F.shiftleft(F.col("bucket") + nearer.cast("long"), here).alias("threshold"),
            (F.col("rest") - (F.col("upto") - F.col("words"))).alias("rest")))).alias("found"),
        F.max("upto").alias("all"))
    end_of_bucket = F.shiftleft(F.shiftright("threshold", above) + 1, above)
    nothing_inside, all_taken = F.col("all").isNull(), F.col("found").isNull()
    return budgets.join(border, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "source_size", "target", "repeats",
        F.when(nothing_inside, F.col("rest")).when(all_taken, F.col("rest") - F.col("all")).otherwise(
            F.col("found.rest")).alias("rest"),
        F.when(nothing_inside, F.col("threshold")).when(all_taken, end_of_bucket).otherwise(
            F.col("found.threshold")).alias("threshold"))


def mixed_sizes(docs: DataFrame, **options) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` of every row: ``taken`` counts words with repeats.

    Takes the options of :func:`source_budgets`.  Null and empty texts have
    size 0.  Repeated rows share their place, so the mix takes all or none.
    """
    measured, budgets = source_budgets(docs, **options)
    times = F.col("repeats") + (F.col("place") < F.col("threshold")).cast("long")
    return measured.join(broadcast_small(budgets.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  **options) -> DataFrame:
    """The mix itself: all columns of the taken documents, one row for each time a document is taken."""
    _, budgets = source_budgets(docs, id_col=id_col, text_col=text_col, source_col=source_col, **options)
    plan = broadcast_small(budgets.select(F.col("source").alias("_of"), "repeats", F.col("threshold").alias("_threshold")).withColumnRenamed("repeats", "_repeats"))
    times = F.col("_repeats") + (_place(id_col, text_col) < F.col("_threshold")).cast("long")
    return docs.join(plan, F.col(source_col).eqNullSafe(F.col("_of"))).withColumn("_times", times).filter("_times > 0").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_times"))).select(*docs.columns)
