"""Customer records across all tables: one master per person, and erasure on request."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.config import DEFAULT_RULES, Rules
from coverwise.functions.text import name_key
from coverwise.operators.components import connected_components
from coverwise.plans.refresh import refresh_all_layers
from coverwise.session import computed_once
from coverwise.sources.feeds import FEEDS, feed_path, read_feed
from coverwise.sources.tables import TableStore

COMMENTS = {
    "customer_master_ids": "Every customer id with the master id of its person",
    "mastered_policies": "Typed policies under master customer ids",
    "mastered_claims": "Typed claims under master customer ids",
}


def master_ids(customers: DataFrame) -> DataFrame:
    """``customer_id, master_customer_id``: ids are one person's if they share a name and birth date, also by way of others."""
    ids = customers.filter(F.col("customer_id").isNotNull())
    people = ids.filter((name_key("name") != "") & F.col("dob").isNotNull()).select(
        F.col("customer_id").alias("id"), name_key("name").alias("name"), "dob").distinct()
    first = people.groupBy("name", "dob").agg(F.min("id").alias("dst"), F.count(F.lit(1)).alias("ids")).filter("ids > 1")
    edges = people.join(first, ["name", "dob"]).select(F.col("id").alias("src"), "dst")
    return connected_components(ids.select(F.col("customer_id").alias("id")), edges).select(
        F.col("id").alias("customer_id"), F.col("component").alias("master_customer_id"))


def under_master_ids(rows: DataFrame, masters: DataFrame) -> DataFrame:
    """The same rows and columns, each customer id replaced by its master; unknown and NULL ids stay."""
    return rows.join(masters, "customer_id", "left").withColumn(
        "customer_id", F.coalesce("master_customer_id", "customer_id")).select(*rows.columns)


def customer_master(customers: DataFrame, policies: DataFrame, claims: DataFrame, store: TableStore,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per person with its latest known details and its policies and claims.

    Publishes the map from customer ids to master ids, and the typed policies
    and claims under master ids, from which fact tables can be built that lose
    no policy to a second customer id.
    """
    store.write(master_ids(customers), "customer_master_ids", COMMENTS["customer_master_ids"])
    masters = store.read("customer_master_ids")
    for name, rows in (("mastered_policies", policies), ("mastered_claims", claims)):
        store.write(under_master_ids(rows, masters), name, COMMENTS[name])
    score = F.when(F.col("credit_score").between(rules.credit_score_min, rules.credit_score_max), F.col("credit_score"))
    details = {"name": F.col("name"), "dob": F.col("dob"), "credit_score": score, "state": F.col("address_struct.state")}
    latest = [F.max(F.when(value.isNotNull(), F.struct("updated_at", value.alias("value"))))["value"].alias(name)
              for name, value in details.items()]
    people = customers.join(masters, "customer_id").groupBy("master_customer_id").agg(
        F.count_distinct("customer_id").alias("merged_ids"), *latest)
    counts = [store.read(table).select(F.col("customer_id").alias("master_customer_id"), key).filter(
        F.col(key).isNotNull()).distinct().groupBy("master_customer_id").agg(F.count(F.lit(1)).alias(name))
        for table, key, name in (("mastered_policies", "policy_id", "policies"), ("mastered_claims", "claim_id", "claims"))]
    joined = reduce(lambda left, right: left.join(right, "master_customer_id", "left"), counts, people)
    return joined.select("master_customer_id", "merged_ids", *details,
                         *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("policies", "claims")])


# Columns of the feeds and layer tables that hold ids of each kind.
ID_COLUMNS = {"customer": ("customer_id", "policy_customer_id"), "policy": ("policy_id",), "claim": ("claim_id",)}


def erase_customers(spark: SparkSession, raw_dir: str, customers: DataFrame, store: TableStore, feeds_dir: str,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Erase customers with their policies, claims, payments and readings; returns row counts per feed.

    ``customers`` holds the ``customer_id`` of each. The feeds without them are
    written to the new folder ``feeds_dir``, and all layer tables are built anew
    from there into ``store``.  Every written feed and table is then searched for
    erased ids; if one is left, the job fails.  Older versions of tables and
    the old feeds are not touched: they have to be removed where they lie.
    """
    raw = {feed: read_feed(spark, raw_dir, feed) for feed in FEEDS}
    known = {"customer": computed_once(customers.select(F.col("customer_id").alias("id")).filter("id is not null").distinct())}
    known["policy"] = computed_once(_carrying(raw["policies"], known).select(F.col("policy_id").alias("id")).filter(
        "id is not null").distinct())
    known["claim"] = computed_once(_carrying(raw["claims"], known).select(F.col("claim_id").alias("id")).filter(
        "id is not null").distinct())
    counts = []
    for feed, rows in raw.items():
        path = feed_path(feeds_dir, feed)
        _carrying(rows, known, erased=False).write.parquet(path)
        before, left = rows.count(), spark.read.parquet(path).count()
        counts.append((feed, before, before - left, left))
    tables = [name for name, _ in refresh_all_layers(spark, feeds_dir, store, rules).collect()]
    written = {**{f"feed {f}": read_feed(spark, feeds_dir, f) for f in FEEDS}, **{t: store.read(t) for t in tables}}
    found = [name for name, rows in written.items() if _id_columns(rows, known) and not _carrying(rows, known).isEmpty()]
    if found:
        raise RuntimeError(f"erased ids are left in {', '.join(found)}")
    return spark.createDataFrame(counts, "feed string, rows_before long, rows_erased long, rows_left long")


def _id_columns(rows: DataFrame, known: dict[str, DataFrame]) -> list[tuple[str, str]]:
    return [(kind, column) for kind in known for column in ID_COLUMNS[kind] if column in rows.columns]


def _carrying(rows: DataFrame, known: dict[str, DataFrame], erased: bool = True) -> DataFrame:
    """Rows that carry an erased id in any column, or those that carry none."""
    marks = []
    marked = rows
    for kind, column in _id_columns(rows, known):
        marks.append(f"__{column}")
        ids = known[kind].select(F.col("id").alias(column), F.lit(True).alias(marks[-1]))
        marked = marked.join(ids, column, "left")
    hit = reduce(or_, [F.col(m).isNotNull() for m in marks])
    return marked.filter(hit if erased else ~hit).select(*rows.columns)
