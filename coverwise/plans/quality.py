"""Data-quality reports over the raw feeds and their bronze outputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverwise.functions.business import month_start
from coverwise.sources.tables import TableStore

# Quality flag columns of each feed's bronze table, in table order.
FEED_FLAGS = {
    "policyholders": ["is_duplicate_customer", "invalid_credit_score", "invalid_dob", "invalid_address_json"],
    "policies": ["is_duplicate_policy", "invalid_premium_amount", "invalid_coverage_limit", "invalid_policy_dates",
                 "has_overlapping_policies"],
    "claims": ["is_duplicate_claim", "invalid_claim_amount", "invalid_incident_date"],
    "payouts": ["invalid_amount_paid", "invalid_payment_date"],
    "iot_telematics": ["invalid_speed", "invalid_mileage", "invalid_timestamp"],
}


def flag_counts(bronze: DataFrame, feed: str, flags: list[str]) -> DataFrame:
    """One pass over a bronze table counting true, false and NULL per flag."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for f in flags:
        aggs += [F.count_if(F.col(f)).alias(f"{f}__t"), F.count_if(~F.col(f)).alias(f"{f}__f")]
    wide = bronze.agg(*aggs)
    stacked = wide.select(
        "total_rows",
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("flag"), F.col(f"{f}__t").alias("t"), F.col(f"{f}__f").alias("f"))
            for f in flags
        ])).alias("x"),
    )
    return stacked.select(
        F.lit(feed).alias("feed"), F.col("x.flag").alias("flag"), "total_rows",
        F.col("x.t").alias("true_rows"), F.col("x.f").alias("false_rows"),
        (F.col("total_rows") - F.col("x.t") - F.col("x.f")).alias("null_rows"),
        (F.col("x.t") / F.col("total_rows")).alias("flagged_share"),
    )


def feed_quality_report(bronze_tables: dict[str, DataFrame]) -> DataFrame:
    """Flagged, clear and unknown row counts for every quality flag of every feed."""
    parts = [flag_counts(bronze_tables[feed], feed, flags) for feed, flags in FEED_FLAGS.items()]
    return reduce(DataFrame.unionByName, parts)


FEED_KEYS = {"policyholders": "customer_id", "policies": "policy_id", "claims": "claim_id", "payouts": "payment_id"}


def key_repeats(raw: DataFrame, feed: str, key: str) -> DataFrame:
    """Repeated and conflicting keys of one raw feed.

    A key conflicts when its rows are not all identical; comparing the
    smallest and largest whole-row struct decides that exactly with map-side
    combining, so a hot key never gathers its rows in one place.
    """
    row = F.struct(*[F.col(c) for c in raw.columns])
    per_key = raw.groupBy(key).agg(F.count(F.lit(1)).alias("n"), (F.min(row) != F.max(row)).alias("conflict"))
    present = F.col(key).isNotNull()
    return per_key.agg(
        F.count_if(present).alias("keys"),
        F.count_if(present & (F.col("n") > 1)).alias("repeated_keys"),
        F.count_if(present & F.col("conflict")).alias("conflicting_keys"),
        (F.coalesce(F.sum(F.when(present, F.col("n"))), F.lit(0)) - F.count_if(present)).alias("extra_rows"),
        F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)).alias("null_key_rows"),
    ).select(F.lit(feed).alias("feed"), "keys", "repeated_keys", "conflicting_keys", "extra_rows", "null_key_rows")


def duplicate_key_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Per feed key: distinct keys, repeated keys, conflicting keys, extra and null-key rows."""
    return reduce(DataFrame.unionByName, [key_repeats(raw[f], f, k) for f, k in FEED_KEYS.items()])


def _dangling(referring: DataFrame, ref: str, target: DataFrame, key: str, check: str) -> DataFrame:
    """Values of ``ref`` absent from ``target.key``, with the referring row count.

    Referring rows are counted per value first (map-side combined), so the
    anti-join only sees one row per referenced value.
    """
    counts = referring.filter(F.col(ref).isNotNull()).groupBy(F.col(ref).alias("missing_id")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    known = target.select(F.col(key).alias("missing_id")).filter(F.col("missing_id").isNotNull()).distinct()
    return counts.join(known, "missing_id", "left_anti").select(F.lit(check).alias("check"), "missing_id", "rows")


def orphan_records_report(raw: dict[str, DataFrame], dim: DataFrame) -> DataFrame:
    """Every dangling reference across the feeds, with how many rows carry it."""
    policies, holders = raw["policies"], raw["policyholders"]
    parts = [
        _dangling(policies, "customer_id", holders, "customer_id", "policy_customer"),
        _dangling(raw["claims"], "policy_id", policies, "policy_id", "claim_policy"),
        _dangling(raw["payouts"], "claim_id", raw["claims"], "claim_id", "payout_claim"),
        _dangling(raw["iot_telematics"], "policy_id", policies, "policy_id", "reading_policy"),
    ]
    current = dim.filter(F.col("is_current")).select("customer_id").distinct()
    known = holders.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    without_current = (
        policies.filter(F.col("policy_id").isNotNull() & F.col("customer_id").isNotNull())
        .join(known, "customer_id", "left_semi")
        .join(current, "customer_id", "left_anti")
        .groupBy(F.col("policy_id").alias("missing_id")).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("policy_without_current_customer").alias("check"), "missing_id", "rows")
    )
    return reduce(DataFrame.unionByName, parts + [without_current])


RECORD_IDS = {**FEED_KEYS, "iot_telematics": "policy_id"}


def with_reasons(bronze: DataFrame) -> DataFrame:
    """Add ``reasons``: the names of a row's true ``invalid_`` flags, in alphabetical order; empty for a clean row."""
    flags = sorted(c for c in bronze.columns if c.startswith("invalid_"))
    return bronze.withColumn("reasons", F.concat_ws(",", *[F.when(F.col(f), F.lit(f)) for f in flags]))


def quarantine_invalid_rows(bronze_tables: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Split each feed into ``<feed>_clean`` and ``<feed>_quarantine`` tables; returns the quarantined rows, counted.

    A row is quarantined if one of its ``invalid_`` flags is true; unknown
    flags and repeated keys do not matter.  Both tables together hold exactly
    the rows given.
    """
    parts = []
    for feed, bronze in bronze_tables.items():
        checked = with_reasons(bronze)
        store.write(checked.filter("reasons = ''").drop("reasons"), f"{feed}_clean", f"Rows of {feed} without invalid values")
        store.write(checked.filter("reasons != ''"), f"{feed}_quarantine", f"Rows of {feed} with invalid values, and the reasons")
        parts.append(store.read(f"{feed}_quarantine").groupBy(F.col(RECORD_IDS[feed]).alias("record_id"), "reasons").agg(
            F.count(F.lit(1)).alias("rows")).select(F.lit(feed).alias("feed"), "record_id", "reasons", "rows"))
    return reduce(DataFrame.unionByName, parts)


def _steps(measure: str, raw: DataFrame, raw_amount: str, fact: DataFrame, amount: str, selected: Column, day: str,
           loss_ratio: DataFrame, published: str) -> DataFrame:
    """Rows and amount of one measure in the feed, the fact table, the report's selection and the report."""
    fed = raw.agg(F.count(raw_amount).alias("rows"), F.sum(raw_amount).alias("amount")).select(F.lit("RAW").alias("stage"), "rows", "amount")
    monthly = fact.filter(F.col(amount).isNotNull()).groupBy(F.when(selected, month_start(day)).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(amount).alias("amount"))
    monthly = monthly.join(loss_ratio.select("month", F.lit(True).alias("reported"), F.col(published).alias("published")), "month", "full")
    stages = {"JOINED": F.lit(True), "SELECTED": F.col("month").isNotNull(), "REPORTED": F.col("reported")}
    totals = monthly.agg(
        F.coalesce(F.sum("published"), F.lit(0.0)).alias("published"),
        *[F.struct(F.lit(stage).alias("stage"), F.coalesce(F.sum(F.when(inside, F.col("rows"))), F.lit(0)).alias("rows"),
                   F.coalesce(F.sum(F.when(inside, F.col("amount"))), F.lit(0.0)).alias("amount")).alias(stage)
          for stage, inside in stages.items()])
    agrees = F.abs(F.col("REPORTED.amount") - F.col("published")) <= 1e-6 * F.greatest(F.lit(1.0), F.abs("published"))
    checked = F.when(agrees, F.array(*stages)).otherwise(
        F.raise_error(F.lit(f"the loss ratio report does not add up to the {measure} amounts of its source")))
    return fed.union(totals.select(F.inline(checked))).select(
        F.lit(measure).alias("measure"), "stage", "rows", F.coalesce("amount", F.lit(0.0)).alias("amount"))


def loss_ratio_reconciliation(policies: DataFrame, claims: DataFrame, payouts: DataFrame, risk: DataFrame, lifecycle: DataFrame,
                              loss_ratio: DataFrame) -> DataFrame:
    """How much premium, payments and reserves remain from the feeds to the monthly loss ratio, step by step.

    Fails if the amounts of the last step are not the totals of ``loss_ratio``.
    """
    status = F.col("status")
    return reduce(DataFrame.union, [
        _steps("premium", policies, "premium_amount", risk, "premium_amount", F.lit(True), "start_date",
               loss_ratio, "total_premiums_collected"),
        _steps("paid", payouts, "amount_paid", lifecycle, "total_amount_paid", status == "CLOSED", "last_payment_date",
               loss_ratio, "total_claims_paid"),
        _steps("reserved", claims, "claim_amount", lifecycle, "claim_amount", status.isin("OPEN", "REOPENED"), "filed_date",
               loss_ratio, "claims_reserved"),
    ])
