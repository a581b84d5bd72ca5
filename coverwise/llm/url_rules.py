"""Judge URLs by host and path rules with a sort-merge range join.

A host is keyed by its labels in reverse (``www.example.org`` becomes
``org.example.www.``), which makes a rule's host and all its subdomains one
interval of keys.  Distinct hosts and the borders of the rules' intervals are
sorted together.  A sweep over the sorted keys carries the stack of rules whose
nested intervals are open; each host takes the stack at its place.  The longest
rule of the stack whose path begins the URL's path then decides.

Hosts are swept in even slices of the sorted keys; each slice begins with the
stack that the slices before it left open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverwise.llm.runtime import start

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), CAPITALS, CAPITALS.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains if the URL's path starts with the rule's.  The longest rule
    (host and path together) wins, of equally long ones the longer host, then
    the smaller verdict.  ``rule`` is the winner's host and path; without one
    it is null and the verdict is ``default``.  Null URLs and URLs without
    ``://`` have an empty host and path.  Rules with a null or empty host are
    ignored, and a null path is an empty one.  Other columns are ignored.
    """
    start(pages.sparkSession)
    urls = pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"),
                        path_of(F.col(url_col)).alias("path"))
    rules = rules.filter("host != ''").select(
        F.translate("host", CAPITALS, CAPITALS.lower()).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    stacks = _sweep(urls.filter("host != ''").select("host").distinct(), _borders(rules))
    fits = F.filter("stack", lambda r: F.col("path").startswith(r["path"]))
    winner = F.array_max(F.transform(fits, lambda r: F.struct(
        (F.length(r["host"]) + F.length(r["path"])).alias("size"), F.length(r["host"]).alias("host_size"),
        (r["verdict"] == "allow").alias("allows"), r.alias("rule"))))["rule"]
    return urls.join(stacks, "host", "left").withColumn("winner", winner).select(
        "page_id", "host", "path", F.concat("winner.host", "winner.path").alias("rule"),
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"))


def _key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _borders(rules: DataFrame) -> DataFrame:
    """Where the stack changes: ``key, kind, stack`` at the start and after the end of each rule host's interval."""
    labels = F.split("host", r"\.")
    hosts = rules.select("host").distinct()
    enclosing = hosts.select("host", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("outer"))
    rule = F.struct("host", "path", "verdict")
    by_host = rules.groupBy(F.col("host").alias("outer")).agg(F.collect_set(rule).alias("own"))
    stacks = enclosing.join(by_host, "outer").groupBy("host").agg(
        F.flatten(F.collect_list("own")).alias("inner"),
        F.flatten(F.collect_list(F.when(F.col("outer") != F.col("host"), F.col("own")))).alias("around"))
    key = _key(F.col("host"))
    # the interval of "org." ends before "org/", as "/" follows "." in code point order
    end = F.concat(F.expr("substring(key, 1, length(key) - 1)"), F.lit("/"))
    stacks = stacks.withColumn("key", key)
    return stacks.select("key", F.lit(1).alias("kind"), F.col("inner").alias("stack")).union(
        stacks.select(end, F.lit(0), "around"))


def _sweep(hosts: DataFrame, borders: DataFrame) -> DataFrame:
    """The open rules of every host."""
    points = hosts.select("host", _key(F.col("host")).alias("key"), F.lit(2).alias("kind"),
                          F.lit(None).cast(dict(borders.dtypes)["stack"]).alias("stack"))
    points = points.unionByName(borders, allowMissingColumns=True)
    # the slice of each row is kept in the shared folder, so that a lost task cannot cut the keys anew
    points = points.repartitionByRange("key", "kind").withColumn("slice", F.spark_partition_id()).checkpoint()
    left_open = points.filter("stack is not null").groupBy("slice").agg(F.max_by("stack", F.struct("key", "kind")).alias("last"))
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = points.select("slice").distinct().join(left_open, "slice", "left").select(
        "slice", F.last("last", ignorenulls=True).over(before).alias("carried"))
    so_far = Window.partitionBy("slice").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = points.withColumn("open", F.last("stack", ignorenulls=True).over(so_far)).filter("kind = 2")
    return swept.join(slices, "slice").select("host", F.coalesce("open", "carried").alias("stack"))
