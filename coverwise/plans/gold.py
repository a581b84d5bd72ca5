"""Gold layer: monthly KPIs over the two fact tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverwise.config import DEFAULT_RULES, Rules
from coverwise.functions.business import (
    expected_premium,
    loss_ratio_flag,
    month_start,
    pricing_recommendation,
    ratio_pct,
)
from coverwise.operators.keys import join_null_safe
from coverwise.operators.quantiles import exact_quantiles, quantile

COMMENTS = {
    "kpi_loss_ratio": "Monthly loss ratio: paid plus reserved claims over premiums written, with a severity band",
    "kpi_claim_processing_lag": "Monthly days from filing to last payment for closed claims",
    "kpi_premium_leakage_analysis": "Active high-risk policies priced low against their policy type",
    "kpi_frequency_severity": "Claims per 1,000 new policies and mean and median claim by month and policy type",
    "kpi_monthly_dashboard": "One row per month: loss ratio, claims processed and claim frequency",
}


def loss_measures(risk: DataFrame, lifecycle: DataFrame, key_premium, key_paid, key_reserved) -> DataFrame:
    """Premium, paid and reserved amounts as one tall (key, measure, amount) frame.

    Each fact table is scanned once; a claim row yields a paid and a reserved
    candidate and keeps the one its status selects, so one aggregation can
    combine all three measures without joins.
    """
    premiums = risk.filter(F.col("premium_amount").isNotNull()).select(
        key_premium.alias("k"), F.lit("premium").alias("measure"), F.col("premium_amount").alias("amount")
    )
    status = F.col("status")
    claims = lifecycle.select(
        F.explode(
            F.array(
                F.struct(key_paid.alias("k"), F.lit("paid").alias("measure"),
                         F.col("total_amount_paid").alias("amount"), (status == "CLOSED").alias("keep")),
                F.struct(key_reserved.alias("k"), F.lit("reserved").alias("measure"),
                         F.col("claim_amount").alias("amount"), status.isin("OPEN", "REOPENED").alias("keep")),
            )
        ).alias("m")
    ).filter(F.col("m.keep")).select("m.k", "m.measure", "m.amount")
    return premiums.unionByName(claims)


def _sum_measure(name: str):
    return F.sum(F.when(F.col("measure") == name, F.col("amount")))


def _has_measure(name: str):
    return F.max(F.col("measure") == name)


def kpi_loss_ratio(risk: DataFrame, lifecycle: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Monthly premiums (by start month), closed-claim payments (by last payment
    month) and open/reopened reserves (by filing month) with the loss ratio.

    Months without premiums are dropped unless ``keep_claim_only_months``.
    """
    tall = loss_measures(
        risk.filter(F.col("start_date").isNotNull()),
        lifecycle,
        month_start("start_date"),
        month_start("last_payment_date"),
        month_start("filed_date"),
    ).filter(F.col("k").isNotNull())
    monthly = tall.groupBy(F.col("k").alias("month")).agg(
        _sum_measure("premium").alias("total_premiums_collected"),
        F.coalesce(_sum_measure("paid"), F.lit(0.0)).alias("total_claims_paid"),
        F.coalesce(_sum_measure("reserved"), F.lit(0.0)).alias("claims_reserved"),
        _has_measure("premium").alias("has_premium"),
    )
    if not rules.keep_claim_only_months:
        monthly = monthly.filter(F.col("has_premium"))
    claims = F.col("total_claims_paid") + F.col("claims_reserved")
    ratio = ratio_pct(claims, F.col("total_premiums_collected"), None if rules.keep_claim_only_months else 0.0)
    return monthly.select(
        "month",
        "total_premiums_collected",
        "total_claims_paid",
        "claims_reserved",
        ratio.alias("loss_ratio_percentage"),
    ).withColumn("loss_ratio_flag", loss_ratio_flag("loss_ratio_percentage", rules))


def kpi_claim_processing_lag(lifecycle: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Closed claims by filing month: days from filing to last payment."""
    days = F.datediff("last_payment_date", "filed_date")
    closed = (
        lifecycle.filter((F.col("status") == "CLOSED") & F.col("filed_date").isNotNull()
                         & F.col("last_payment_date").isNotNull())
        .select(month_start("filed_date").alias("month"), days.alias("processing_days"))
        .filter(F.col("processing_days") >= 0)
    )
    return closed.groupBy("month").agg(
        F.count(F.lit(1)).alias("total_claims_processed"),
        F.avg("processing_days").alias("avg_processing_days"),
        quantile("processing_days", 0.5).cast("int").alias("median_processing_days"),
        F.count_if(F.col("processing_days") <= rules.lag_fast_days).alias("claims_processed_within_30_days"),
        F.count_if(F.col("processing_days") > rules.lag_slow_days).alias("claims_processed_over_60_days"),
    )


def active_joined(risk: DataFrame, dim: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Policy rows in force after ``as_of`` (today when None), once per current
    version of their customer."""
    day = F.lit(as_of) if as_of is not None else F.current_date()
    active = risk.filter(F.col("end_date").isNull() | (F.col("end_date") > day))
    current = dim.filter(F.col("is_current")).select("customer_id")
    return active.join(current, "customer_id", "inner")


def premium_gap(active: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Expected premium of the risk band, shortfall and recommendation."""
    midpoint = expected_premium("risk_category", rules)
    return active.withColumn("expected_premium_midpoint", midpoint).withColumn(
        "premium_leakage_amount", F.col("expected_premium_midpoint") - F.col("premium_amount")
    ).withColumn("recommendation", pricing_recommendation("premium_leakage_amount"))


def kpi_premium_leakage_analysis(risk: DataFrame, dim: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Active policies that are HIGH risk and priced at or below their type's
    lower quartile, or score above the floor with a premium under the floor."""
    active = active_joined(risk, dim, rules.as_of)
    if rules.exact_percentiles:
        quartiles = exact_quantiles(active, ["policy_type"], "premium_amount", rules.leakage_percentile, "__p25")
    else:
        quartiles = active.groupBy("policy_type").agg(
            quantile("premium_amount", rules.leakage_percentile).alias("__p25"))
    with_p25 = join_null_safe(active, quartiles, ["policy_type"], "left")
    premium = F.col("premium_amount")
    underpriced = ((F.col("risk_category") == "HIGH") & (premium <= F.col("__p25"))) | (
        (F.col("risk_score") > rules.leakage_score_floor) & (premium < rules.leakage_premium_floor)
    )
    return premium_gap(with_p25.filter(underpriced), rules).select(
        "policy_id", "customer_id", "risk_score", "risk_category", "premium_amount",
        "premium_leakage_amount", "expected_premium_midpoint", "recommendation",
    )


def premium_gap_all_active(risk: DataFrame, dim: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Expected premium, shortfall and recommendation for every active policy row."""
    return premium_gap(active_joined(risk, dim, rules.as_of), rules).select(
        "policy_id", "customer_id", "policy_type", "risk_score", "risk_category", "premium_amount",
        "premium_leakage_amount", "expected_premium_midpoint", "recommendation",
    )


def monthly_exposure(risk: DataFrame) -> DataFrame:
    """Distinct new policies by start month and policy type."""
    return (
        risk.filter(F.col("start_date").isNotNull() & F.col("policy_type").isNotNull())
        .groupBy(month_start("start_date").alias("month"), "policy_type")
        .agg(F.count_distinct("policy_id").alias("total_policies"))
    )


def monthly_severity(lifecycle: DataFrame) -> DataFrame:
    """Valid claims by incident month and policy type: count, mean and median amount."""
    return (
        lifecycle.filter(F.col("is_valid_claim") & F.col("incident_date").isNotNull()
                         & F.col("policy_type").isNotNull())
        .groupBy(month_start("incident_date").alias("month"), "policy_type")
        .agg(
            F.count(F.lit(1)).alias("total_claims"),
            F.avg("claim_amount").alias("avg_claim_amount"),
            quantile("claim_amount", 0.5).alias("median_claim_amount"),
        )
    )


def kpi_frequency_severity(risk: DataFrame, lifecycle: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Claim frequency per 1,000 new policies and severity, by month and type.

    Only groups with new policies are kept unless ``keep_claim_only_months``.
    """
    how = "full" if rules.keep_claim_only_months else "left"
    joined = monthly_exposure(risk).join(monthly_severity(lifecycle), ["month", "policy_type"], how)
    policies = F.coalesce(F.col("total_policies"), F.lit(0)).cast("long")
    claims = F.coalesce(F.col("total_claims"), F.lit(0)).cast("long")
    per_1000 = F.when(policies > 0, claims / policies * 1000)
    if not rules.keep_claim_only_months:
        per_1000 = per_1000.otherwise(F.lit(0.0))
    return joined.select(
        "month",
        "policy_type",
        policies.alias("total_policies"),
        claims.alias("total_claims"),
        F.coalesce(F.col("avg_claim_amount"), F.lit(0.0)).alias("avg_claim_amount"),
        F.coalesce(F.col("median_claim_amount"), F.lit(0.0)).alias("median_claim_amount"),
        per_1000.alias("claims_per_1000_policies"),
    )


def monthly_kpi_dashboard(loss_ratio: DataFrame, lag: DataFrame, frequency: DataFrame) -> DataFrame:
    """One wide row per month from the three monthly KPI tables."""
    freq = frequency.groupBy("month").agg(
        F.sum("total_policies").alias("total_policies"), F.sum("total_claims").alias("total_claims")
    )
    joined = (
        loss_ratio.select("month", "total_premiums_collected", "loss_ratio_percentage", "loss_ratio_flag")
        .join(lag.select("month", "total_claims_processed"), "month", "full")
        .join(freq, "month", "full")
    )
    policies = F.coalesce(F.col("total_policies"), F.lit(0)).cast("long")
    claims = F.coalesce(F.col("total_claims"), F.lit(0)).cast("long")
    return joined.select(
        "month",
        "total_premiums_collected",
        "loss_ratio_percentage",
        "loss_ratio_flag",
        F.coalesce(F.col("total_claims_processed"), F.lit(0)).cast("long").alias("total_claims_processed"),
        policies.alias("total_policies"),
        claims.alias("total_claims"),
        F.when(policies > 0, claims / policies * 1000).alias("claims_per_1000_policies"),
    )
