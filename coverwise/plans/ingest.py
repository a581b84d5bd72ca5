"""Load JSON-lines feeds into the bronze tables, with text identifiers and unreadable lines set aside."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from coverwise.config import DEFAULT_RULES, Rules
from coverwise.plans import bronze
from coverwise.plans.layers import BRONZE_OF_FEED
from coverwise.sources.feeds import RAW_SCHEMAS, read_feed
from coverwise.sources.tables import TableStore

UNREADABLE = "_corrupt_record"
# The column that refers to another feed, and that feed, which has a column of the same name.
PARENTS = {"policies": ("customer_id", "policyholders"), "claims": ("policy_id", "policies"), "payouts": ("claim_id", "claims"),
           "iot_telematics": ("policy_id", "policies")}


def text_id_schema(feed: str) -> StructType:
    """The declared schema of a feed with text identifiers, and a column for the text of unreadable lines."""
    fields = [StructField(f.name, StringType() if isinstance(f.dataType, LongType) else f.dataType) for f in RAW_SCHEMAS[feed]]
    return StructType([*fields, StructField(UNREADABLE, StringType())])


def ingest_json_feeds(spark: SparkSession, raw_dir: str, store: TableStore, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Write the five bronze tables, and a table ``<bronze table>_unreadable`` with the full text of each malformed line.

    Returns one row per feed: all lines, typed rows, malformed lines, and the
    typed rows whose parent is known (null for the feed without a parent).
    """
    for feed, table in BRONZE_OF_FEED.items():
        lines = read_feed(spark, raw_dir, feed, "json", text_id_schema(feed))
        typed = getattr(bronze, table)(lines.filter(F.col(UNREADABLE).isNull()), rules)
        store.write(typed, table, bronze.COMMENTS[table])
        store.write(lines.filter(F.col(UNREADABLE).isNotNull()), f"{table}_unreadable", f"Lines of {feed} that are not valid JSON")
    tables = {feed: store.read(table) for feed, table in BRONZE_OF_FEED.items()}
    parts = []
    for feed, table in BRONZE_OF_FEED.items():
        parts += [_count(tables[feed], feed, "typed_rows"), _count(store.read(f"{table}_unreadable"), feed, "malformed_lines")]
        if feed in PARENTS:
            key, parent = PARENTS[feed]
            parts.append(_linked(tables[feed], tables[parent], key, feed))
    number = lambda name: F.sum(F.when(F.col("what") == name, F.col("n"))).alias(name)
    return reduce(DataFrame.union, parts).groupBy("feed").agg(
        number("typed_rows"), number("malformed_lines"), number("linked_rows")).select(
        "feed", (F.col("typed_rows") + F.col("malformed_lines")).alias("lines"), "typed_rows", "malformed_lines", "linked_rows")


def _count(rows: DataFrame, feed: str, what: str) -> DataFrame:
    return rows.agg(F.count(F.lit(1)).alias("n")).select(F.lit(feed).alias("feed"), F.lit(what).alias("what"), "n")


def _linked(rows: DataFrame, parents: DataFrame, key: str, feed: str) -> DataFrame:
    """Rows whose ``key`` occurs in the parent table, counted per key before the join."""
    known = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).join(parents.select(key), key, "left_semi")
    return known.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).select(F.lit(feed).alias("feed"), F.lit("linked_rows").alias("what"), "n")
