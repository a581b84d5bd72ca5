"""Premiums by vehicle, and loss ratios that hold for small segments too."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverwise.config import DEFAULT_RULES, Rules
from coverwise.functions.business import expected_premium
from coverwise.plans.claims import distinct_payments
from coverwise.plans.telematics import fleet_exposure_report
from coverwise.session import computed_once


def fleet_premium_allocation(policies: DataFrame, readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each fleet policy's premium, shared over its devices by miles and the premium their risk calls for.

    Shares are whole cents that add up to the premium: each is rounded down, and
    the cents left over go to the largest remainders.  Ordering runs over the
    devices of a policy, never over its readings.
    """
    devices = fleet_exposure_report(policies, readings, rules).select(
        "policy_id", "device_id", "miles", "risk_score", "risk_category",
        expected_premium("risk_category", rules).alias("expected_premium_midpoint"))
    premiums = policies.filter(F.col("premium_amount") > 0).groupBy("policy_id").agg(
        F.round(F.round(F.max("premium_amount"), 2) * 100).cast("long").alias("cents"))
    of_policy = Window.partitionBy("policy_id")
    weight = F.coalesce("miles", F.lit(0.0)) * F.col("expected_premium_midpoint")
    shares = devices.join(premiums, "policy_id", "left").withColumn("weight", weight).withColumn(
        "all_weights", F.sum("weight").over(of_policy)).withColumn(
        "share", F.when(F.col("all_weights") > 0, F.col("cents") * (F.col("weight") / F.col("all_weights")))).withColumn(
        "whole", F.floor("share"))
    place = F.row_number().over(of_policy.orderBy((F.col("share") - F.col("whole")).desc(), "device_id"))
    left_over = F.col("cents") - F.sum("whole").over(of_policy)
    allocated = (F.col("whole") + F.when(place <= left_over, 1).otherwise(0)) / 100
    return shares.withColumn("allocated_premium", allocated).select(
        "policy_id", "device_id", "miles", "risk_score", "risk_category", "expected_premium_midpoint", "allocated_premium",
        (F.col("expected_premium_midpoint") - F.col("allocated_premium")).alias("premium_leakage_amount"))


def segment_years(risk: DataFrame, claims: DataFrame, payouts: DataFrame, unknown: str = DEFAULT_RULES.unknown) -> DataFrame:
    """Premiums and losses by state, policy type and start year, each policy and payment counted once."""
    named = lambda c: F.min(F.coalesce(F.trim(c), F.lit(unknown))).alias(c)
    per_policy = risk.filter(
        F.col("policy_id").isNotNull() & F.col("start_date").isNotNull() & F.col("premium_amount").isNotNull()
    ).groupBy("policy_id").agg(
        named("state"), named("policy_type"), F.min(F.year("start_date")).alias("year"), F.max("premium_amount").alias("premiums"))
    claimed = claims.filter(F.col("claim_id").isNotNull()).groupBy("claim_id").agg(F.min("policy_id").alias("policy_id"))
    losses = distinct_payments(payouts.filter(F.col("amount_paid").isNotNull())).join(claimed, "claim_id").groupBy(
        "policy_id").agg(F.sum("amount_paid").alias("losses"))
    return per_policy.join(losses, "policy_id", "left").groupBy("state", "policy_type", "year").agg(
        F.sum("premiums").alias("premiums"), F.coalesce(F.sum("losses"), F.lit(0.0)).alias("losses"))


def credibility_loss_ratios(cells: DataFrame) -> DataFrame:
    """Loss ratio of each state and policy type, drawn towards the whole book as far as chance explains it.

    ``cells`` holds the premiums and losses of each segment and year.  The
    Bühlmann-Straub model estimates how much the ratios of one segment vary from
    year to year, and how much the segments really differ.  A segment with much
    premium keeps its own ratio; a small one gets nearly that of all.
    """
    segment = ["state", "policy_type"]
    ratio = lambda losses, premiums: F.when(F.col(premiums) != 0, F.col(losses) / F.col(premiums))
    cells = computed_once(cells)
    segments = cells.groupBy(*segment).agg(
        F.sum("premiums").alias("W"), F.sum("losses").alias("L"), F.count(F.lit(1)).alias("years")
    ).withColumn("X", ratio("L", "W"))
    within = cells.join(segments, segment).agg(
        F.sum(F.col("premiums") * (ratio("losses", "premiums") - F.col("X")) ** 2).alias("spread")).first().spread or 0.0
    book = segments.agg(F.sum("W").alias("V"), F.sum("L").alias("L"), F.sum(F.col("W") ** 2).alias("squares"),
                        F.count(F.lit(1)).alias("n"), F.sum(F.col("years") - 1).alias("freedom")).first()
    mean = book.L / book.V if book.V else None
    noise = within / book.freedom if book.freedom else 0.0
    between = segments.agg(F.sum(F.col("W") * (F.col("X") - F.lit(mean)) ** 2).alias("spread")).first().spread or 0.0
    scale = book.V - book.squares / book.V if book.V else 0.0
    signal = max((between - (book.n - 1) * noise) / scale, 0.0) if scale else 0.0
    own = F.col("W") / (F.col("W") + noise / signal) if signal else F.lit(0.0)
    rated = segments.withColumn("Z", own)
    if signal:
        centre = rated.agg(F.sum(F.col("Z") * F.col("X")) / F.sum("Z")).first()[0]
    else:
        centre = mean
    drawn = F.coalesce(F.col("Z") * F.col("X"), F.lit(0.0)) + (1 - F.col("Z")) * F.lit(centre)
    return rated.select(*segment, F.col("W").alias("premiums"), (F.col("X") * 100).alias("raw_loss_ratio_percentage"),
                        F.col("Z").alias("credibility"), (drawn * 100).alias("loss_ratio_percentage"))
