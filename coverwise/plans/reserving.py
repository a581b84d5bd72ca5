"""How long claims stay open, and what the reinsurer of large claims owes."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverwise.config import BOOK_AS_OF
from coverwise.operators.keys import latest_per_group
from coverwise.operators.sequences import running_total

OPEN_STATUSES = ("OPEN", "REOPENED", "PENDING")


def claim_settlement_survival(claims: DataFrame, payouts: DataFrame, as_of: dt.date = BOOK_AS_OF) -> DataFrame:
    """Share of claims still unsettled after so many days, by claim type (Kaplan-Meier estimate).

    A claim that is open on ``as_of`` says only that it lasts longer than it
    has been open: it is at risk up to that age and never counts as settled.
    Claims are counted per type and age before anything is ordered, so a type
    has one row per day of age at most, however many claims it has.
    """
    day = F.lit(as_of)
    status = F.trim("status")
    per_claim = claims.groupBy("claim_id", F.trim("claim_type").alias("claim_type")).agg(
        F.min("filed_date").alias("filed"),
        F.bool_and(F.coalesce(status == "CLOSED", F.lit(False))).alias("closed"),
        F.bool_or(status.isNull() | status.isin(*OPEN_STATUSES)).alias("open"),
    ).filter(F.col("filed") <= day)
    last_paid = payouts.filter(F.col("payment_date").isNotNull()).groupBy("claim_id").agg(
        F.max("payment_date").alias("settled_on"))
    known = per_claim.filter("closed or open").join(last_paid, "claim_id", "left")
    is_open = F.col("open") | (F.col("settled_on") > day)
    ages = known.filter(F.col("open") | (F.col("settled_on") >= F.col("filed"))).select(
        "claim_type", F.datediff(F.when(is_open, day).otherwise(F.col("settled_on")), "filed").alias("days"),
        (~is_open).alias("settled"),
    ).groupBy("claim_type", "days").agg(F.count(F.lit(1)).alias("claims"), F.count_if("settled").alias("settled"))
    by_age = Window.partitionBy("claim_type").orderBy("days")
    at_risk = F.sum("claims").over(by_age.rowsBetween(0, Window.unboundedFollowing))
    return ages.withColumn("at_risk", at_risk).filter("settled > 0").select(
        "claim_type", "days", "at_risk", "settled",
        F.product(1 - F.col("settled") / F.col("at_risk")).over(
            by_age.rowsBetween(Window.unboundedPreceding, 0)).alias("unsettled_share"))


@dataclass(frozen=True)
class ExcessLayer:
    """Reinsurance of each claim's cost above ``retention``, up to ``limit`` a claim and ``yearly_limit`` an accident year."""

    retention: int = 10_000
    limit: int = 40_000
    yearly_limit: int = 80_000


def reinsurance_recoveries(claims: DataFrame, payouts: DataFrame, layer: ExcessLayer = ExcessLayer()) -> DataFrame:
    """What the reinsurer owes or gets back with each payment that changes a claim's covered cost.

    Payments are taken as they arrive; amounts are added in whole cents, so that
    a year's recoveries add up to its last ``recovered_to_date`` exactly.
    Running totals are cut by the hour, so a claim or year with very many
    payments is spread over many tasks.
    """
    years = claims.filter(F.col("claim_id").isNotNull()).groupBy("claim_id").agg(
        F.year(F.min("incident_date")).alias("accident_year")).filter(F.col("accident_year").isNotNull())
    rows = payouts.filter(F.col("payment_id").isNotNull() & F.col("amount_paid").isNotNull()).join(years, "claim_id").select(
        "payment_id", "claim_id", "accident_year", "received_at",
        F.round(F.round("amount_paid", 2) * 100).cast("long").alias("cents"))
    paid = latest_per_group(rows, ["payment_id"], [F.col("received_at")], rows.columns, earliest=True)

    def covered(cents):
        return F.greatest(F.lit(0), F.least(F.lit(layer.limit * 100), cents - layer.retention * 100))

    per_claim = running_total(paid, "claim_id", "received_at", "payment_id", "cents", "paid_to_date")
    changes = per_claim.withColumn(
        "change", covered(F.col("paid_to_date")) - covered(F.col("paid_to_date") - F.col("cents"))).filter("change != 0")
    per_year = running_total(changes, "accident_year", "received_at", "payment_id", "change", "covered_to_date")
    most = F.lit(layer.yearly_limit * 100)
    now, before = (F.least(most, c) for c in (F.col("covered_to_date"), F.col("covered_to_date") - F.col("change")))
    return per_year.select(
        "payment_id", "claim_id", "accident_year", "received_at", (F.col("change") / 100).alias("covered_change"),
        ((now - before) / 100).alias("recovery"), (now / 100).alias("recovered_to_date"))
