"""Claims and payments analytics over the bronze feeds and the lifecycle fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverwise.config import REPORT_AS_OF
from coverwise.functions.business import month_start
from coverwise.operators.keys import latest_per_group
from coverwise.operators.quantiles import quantile
from coverwise.operators.sequences import count_in_span
from coverwise.session import computed_once

PAYMENT_COLUMNS = ["payment_id", "claim_id", "payment_date", "amount_paid", "payment_method", "received_at"]


def distinct_payments(payouts: DataFrame) -> DataFrame:
    """One row per payment id: its earliest-received row.

    Exact repeats and resends of a payment differ at most in arrival time, so
    this counts every payment once.
    """
    return latest_per_group(
        payouts.filter(F.col("payment_id").isNotNull()), ["payment_id"], [F.col("received_at")],
        PAYMENT_COLUMNS, earliest=True,
    )


def claims_development_triangle(claims: DataFrame, payouts: DataFrame) -> DataFrame:
    """Paid-loss triangle: payments by accident month and months of development."""
    accident = claims.filter(F.col("claim_id").isNotNull() & F.col("incident_date").isNotNull()).groupBy(
        "claim_id"
    ).agg(month_start(F.min("incident_date")).alias("accident_month"))
    paid = distinct_payments(payouts.filter(F.col("payment_date").isNotNull() & F.col("amount_paid").isNotNull()))
    rows = paid.join(accident, "claim_id", "inner").select(
        "accident_month",
        F.greatest(
            F.lit(0),
            (F.year("payment_date") - F.year("accident_month")) * 12
            + F.month("payment_date") - F.month("accident_month"),
        ).alias("dev_month"),
        "amount_paid",
    )
    cells = rows.groupBy("accident_month", "dev_month").agg(
        F.sum("amount_paid").alias("paid_in_period"), F.count(F.lit(1)).alias("payment_count")
    )
    grid = cells.groupBy("accident_month").agg(F.max("dev_month").alias("last_dev")).select(
        "accident_month", F.explode(F.sequence(F.lit(0), F.col("last_dev"))).alias("dev_month")
    )
    dense = grid.join(cells, ["accident_month", "dev_month"], "left").select(
        "accident_month",
        F.col("dev_month").cast("int").alias("dev_month"),
        F.coalesce("paid_in_period", F.lit(0.0)).alias("paid_in_period"),
        F.coalesce("payment_count", F.lit(0)).cast("long").alias("payment_count"),
    )
    w = Window.partitionBy("accident_month").orderBy("dev_month").rowsBetween(Window.unboundedPreceding, 0)
    return dense.select(
        "accident_month", "dev_month", "paid_in_period",
        F.sum("paid_in_period").over(w).alias("cumulative_paid"), "payment_count",
    )


def ultimate_claims_cost(claims: DataFrame, payouts: DataFrame, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """What the claims of each accident month will finally cost, by the chain ladder method.

    Payments known in the month of ``as_of`` are developed by the average
    growth that older accident months showed at the same age.  ``paid_later``
    holds what was paid after that month, to compare.
    """
    age = (as_of.year - F.year("accident_month")) * 12 + as_of.month - F.month("accident_month")
    cells = computed_once(claims_development_triangle(claims, payouts).select(
        "accident_month", age.alias("age"), "dev_month", "paid_in_period", "payment_count").filter("age >= 0"))
    known = F.col("dev_month") <= F.col("age")
    months = cells.groupBy("accident_month", "age").agg(
        F.sum(F.when(known, F.col("paid_in_period"))).alias("paid_to_date"),
        F.coalesce(F.sum(F.when(~known, F.col("paid_in_period"))), F.lit(0.0)).alias("paid_later"),
        F.sum(F.when(known, F.col("payment_count"))).alias("payments"),
    ).filter("payments > 0")
    in_order = Window.partitionBy("accident_month").orderBy("dev_month")
    grid = months.select("accident_month", "age", F.explode(F.sequence(F.lit(0), F.col("age"))).alias("dev_month")).join(
        cells.select("accident_month", "dev_month", "paid_in_period"), ["accident_month", "dev_month"], "left")
    paid = grid.withColumn("paid", F.sum(F.coalesce("paid_in_period", F.lit(0.0))).over(
        in_order.rowsBetween(Window.unboundedPreceding, 0))).withColumn("paid_next", F.lead("paid").over(in_order))
    growth = paid.filter(F.col("dev_month") < F.col("age")).groupBy("dev_month").agg(
        F.sum("paid").alias("paid"), F.sum("paid_next").alias("paid_next"))
    factor = F.when((F.col("paid") > 0) & (F.col("paid_next") > 0), F.col("paid_next") / F.col("paid")).otherwise(1.0)
    # one row per month of development, so a single ordered window is small at any data size
    still_ahead = growth.select(F.col("dev_month").alias("age"), factor.alias("factor")).select(
        "age", F.product("factor").over(Window.orderBy(F.desc("age"))).alias("growth"))
    ultimate = F.col("paid_to_date") * F.coalesce("growth", F.lit(1.0))
    return months.join(still_ahead, "age", "left").select(
        "accident_month", "paid_to_date", ultimate.alias("ultimate_cost"),
        F.round(ultimate - F.col("paid_to_date"), 2).alias("still_to_pay"), "paid_later")


def claim_aging_open(lifecycle: DataFrame, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Open and reopened claims filed by ``as_of``, by claim type and age bucket."""
    day = F.lit(as_of)
    open_rows = lifecycle.filter(F.col("status").isin("OPEN", "REOPENED") & (F.col("filed_date") <= day))
    per_claim = open_rows.groupBy("claim_type", "claim_id").agg(
        F.max("claim_amount").alias("claim_amount"), F.min("filed_date").alias("filed_date")
    )
    age = F.datediff(day, F.col("filed_date"))
    bucket = F.when(age <= 30, "0-30").when(age <= 60, "31-60").when(age <= 90, "61-90").when(
        age <= 180, "91-180").otherwise("181+")
    return per_claim.groupBy("claim_type", bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("open_claims"),
        F.coalesce(F.sum("claim_amount"), F.lit(0.0)).alias("reserved_amount"),
        F.min("filed_date").alias("oldest_filed_date"),
    )


def overpaid_claims(claims: DataFrame, payouts: DataFrame) -> DataFrame:
    """Claims whose distinct payments add up to more than the amount claimed."""
    claimed = claims.filter(F.col("claim_id").isNotNull() & F.col("claim_amount").isNotNull()).groupBy(
        "claim_id"
    ).agg(F.min("policy_id").alias("policy_id"), F.max("claim_amount").alias("claim_amount"))
    paid = distinct_payments(payouts.filter(F.col("claim_id").isNotNull() & F.col("amount_paid").isNotNull()))
    totals = paid.groupBy("claim_id").agg(
        F.sum("amount_paid").alias("total_paid"), F.count(F.lit(1)).alias("payment_count")
    )
    return (
        claimed.join(totals, "claim_id", "inner")
        .filter(F.col("total_paid") > F.col("claim_amount"))
        .select("claim_id", "policy_id", "claim_amount", "total_paid", "payment_count",
                (F.col("total_paid") - F.col("claim_amount")).alias("excess"))
    )


def paid_claims_outside_cover(lifecycle: DataFrame) -> DataFrame:
    """Claims paid although the incident lies outside the policy's cover."""
    reason = (
        F.when(F.col("incident_date").isNull(), "NO_INCIDENT_DATE")
        .when(F.col("start_date").isNull(), "NO_START_DATE")
        .when(F.col("incident_date") < F.col("start_date"), "BEFORE_START")
        .otherwise("AFTER_END")
    )
    return lifecycle.filter(~F.col("is_valid_claim") & (F.col("total_amount_paid") > 0)).select(
        "claim_id", "policy_id", "incident_date", "start_date", "end_date", "total_amount_paid",
        reason.alias("reason"),
    ).distinct()


def approx_claim_amount_quantiles(claims: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Sketch-based median, 90th and 99th percentile claim per claim type."""
    per_claim = claims.filter(F.col("claim_id").isNotNull() & F.col("claim_amount").isNotNull()).groupBy(
        "claim_type", "claim_id"
    ).agg(F.max("claim_amount").alias("amount"))
    return per_claim.groupBy("claim_type").agg(
        F.count(F.lit(1)).alias("claims"),
        F.percentile_approx("amount", 0.5, accuracy).alias("p50"),
        F.percentile_approx("amount", 0.9, accuracy).alias("p90"),
        F.percentile_approx("amount", 0.99, accuracy).alias("p99"),
    )


def claim_reporting_delay(claims: DataFrame) -> DataFrame:
    """Days from incident to filing per claim type (exact median and 90th percentile)."""
    dated = claims.filter(
        F.col("claim_id").isNotNull() & F.col("incident_date").isNotNull() & F.col("filed_date").isNotNull()
    )
    first = latest_per_group(
        dated, ["claim_id"], [F.col("filed_date"), F.col("incident_date")],
        ["claim_id", "claim_type", "filed_date", "incident_date"], earliest=True,
    ).withColumn("delay", F.datediff("filed_date", "incident_date"))
    return first.groupBy("claim_type").agg(
        F.count(F.lit(1)).alias("claims"),
        F.avg("delay").alias("avg_delay_days"),
        quantile("delay", 0.5, exact=True).cast("int").alias("median_delay_days"),
        quantile("delay", 0.9, exact=True).cast("int").alias("p90_delay_days"),
        F.count_if(F.col("delay") < 0).alias("negative_delays"),
    )


def repeat_claimants(lifecycle: DataFrame, min_claims: int = 3, span_days: int = 365) -> DataFrame:
    """Policyholders with ``min_claims`` or more incidents inside one ``span_days`` span."""
    per_claim = lifecycle.filter(
        F.col("policy_customer_id").isNotNull() & F.col("incident_date").isNotNull()
    ).groupBy(F.col("policy_customer_id").alias("customer_id"), "claim_id").agg(
        F.min("incident_date").alias("incident_date"), F.max("total_amount_paid").alias("total_amount_paid")
    )
    daily = per_claim.groupBy("customer_id", "incident_date").agg(
        F.count(F.lit(1)).alias("claims"), F.sum("total_amount_paid").alias("paid"))
    return count_in_span(daily, "customer_id", "incident_date", "claims", span_days).groupBy("customer_id").agg(
        F.max("in_span").alias("max_claims_in_365_days"),
        F.sum("claims").alias("total_claims"),
        F.min("incident_date").alias("first_incident"),
        F.max("incident_date").alias("last_incident"),
        F.sum("paid").alias("total_paid"),
    ).filter(F.col("max_claims_in_365_days") >= min_claims)


def payment_method_monthly(payouts: DataFrame) -> DataFrame:
    """Monthly payments and amount by method, each payment counted once."""
    paid = distinct_payments(payouts.filter(F.col("payment_date").isNotNull()))
    return paid.groupBy(month_start("payment_date").alias("month"), "payment_method").agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("amount_paid"), F.lit(0.0)).alias("amount"),
        F.count_if(F.col("amount_paid") < 0).alias("reversals"),
    )


STORM_MONTHS = ("2022-05", "2023-08", "2024-04")


def claims_by_storm_event(claims: DataFrame, payouts: DataFrame, storm_months: tuple[str, ...] = STORM_MONTHS) -> DataFrame:
    """Claim counts, amounts and payout speed of storm months against all normal months, by claim type."""
    month = F.date_format("incident_date", "yyyy-MM")
    per_claim = claims.groupBy("claim_id", F.trim("claim_type").alias("claim_type")).agg(
        F.min("incident_date").alias("incident_date"), F.min("filed_date").alias("filed_date"),
        F.max("claim_amount").alias("claim_amount"),
    ).filter(F.col("incident_date").isNotNull()).withColumn("month", month).withColumn(
        "event", F.when(F.col("month").isin(*storm_months), F.col("month")).otherwise("NORMAL"))
    paid = distinct_payments(payouts).groupBy("claim_id").agg(
        F.sum("amount_paid").alias("paid"), F.max("payment_date").alias("last_payment_date"))
    days = F.datediff("last_payment_date", "filed_date")
    rows = per_claim.join(paid, "claim_id", "left").withColumn("days", F.when(days >= 0, days))
    months = per_claim.groupBy("event").agg(F.count_distinct("month").alias("months"))
    return rows.groupBy("event", "claim_type").agg(
        F.count(F.lit(1)).alias("claims"), F.coalesce(F.sum("claim_amount"), F.lit(0.0)).alias("total_claim_amount"),
        F.avg("claim_amount").alias("avg_claim_amount"), F.coalesce(F.sum("paid"), F.lit(0.0)).alias("total_paid"),
        F.avg("days").alias("avg_processing_days"), F.count_if(F.col("days") <= 30).alias("paid_within_30_days"),
    ).join(months, "event").select(
        "event", "claim_type", "claims", (F.col("claims") / F.col("months")).alias("claims_per_month"), "total_claim_amount",
        "avg_claim_amount", "total_paid", "avg_processing_days", "paid_within_30_days")


def adjuster_note_keywords(claims: DataFrame, min_letters: int = 4) -> DataFrame:
    """Claims and claimed amounts by word of the adjuster notes, to see what drives cost.

    A keyword is a whole run of ``min_letters`` or more letters, in lower case.
    """
    words = F.regexp_extract_all("notes", F.lit(rf"([\p{{L}}\p{{M}}]{{{min_letters},}})"), F.lit(1))
    mentioned = claims.select("claim_id", F.explode(F.array_distinct(F.transform(words, F.lower))).alias("keyword")).distinct()
    amounts = claims.groupBy("claim_id").agg(F.max("claim_amount").alias("amount"))
    # Both sides grow with the claims but look small in compressed files, so neither may be broadcast.
    return mentioned.join(amounts.hint("merge"), "claim_id").groupBy("keyword").agg(
        F.count(F.lit(1)).alias("claims"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_claim_amount"),
        F.avg("amount").alias("avg_claim_amount"))
