"""Renewal offers for policies that are about to end."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverwise.config import DEFAULT_RULES, REPORT_AS_OF, Rules
from coverwise.functions.business import expected_premium
from coverwise.operators.keys import latest_per_group
from coverwise.sources.tables import TableStore

OFFERS = "renewal_offers"
NOTICE_DAYS = 60
RENEWED_BEFORE, RENEWED_AFTER = 30, 31  # days around the end of a policy in which its successor starts


def due_renewals(risk: DataFrame, policies: DataFrame, as_of: dt.date = REPORT_AS_OF, notice_days: int = NOTICE_DAYS,
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Policies that end within ``notice_days``, with an offer that asks at least the premium their risk calls for.

    Cancelled policies and those that have a successor already are left out.
    Successors are looked up by the day they start, so a fleet whose thousands
    of policies share one customer and vehicle is never joined with itself.
    """
    columns = ["policy_id", "customer_id", "vehicle_id", "end_date", "premium_amount", "risk_category"]
    terms = risk.filter(F.col("policy_id").isNotNull() & (F.col("end_date") >= F.col("start_date")))
    last = latest_per_group(terms, ["policy_id"], [F.col(c) for c in ("end_date", "premium_amount", "customer_id")], columns)
    due = last.filter(F.col("end_date").between(F.date_add(F.lit(as_of), 1), F.date_add(F.lit(as_of), notice_days)))
    cancelled = policies.filter(F.upper(F.trim("status")).isin("CANCELLED", "CANCELED")).select("policy_id")
    vehicle = ["customer_id", "vehicle_id", "start_date"]
    starts = policies.filter(F.col("policy_id").isNotNull()).groupBy(*vehicle).agg(
        F.min("policy_id").alias("one"), F.max("policy_id").alias("other"))
    renewed = due.select("policy_id", "customer_id", "vehicle_id", F.explode(F.sequence(
        F.date_sub("end_date", RENEWED_BEFORE), F.date_add("end_date", RENEWED_AFTER))).alias("start_date")).join(
        starts, vehicle).filter((F.col("one") != F.col("policy_id")) | (F.col("other") != F.col("policy_id"))).select("policy_id")
    expected = expected_premium("risk_category", rules)
    return due.join(cancelled.union(renewed).distinct(), "policy_id", "left_anti").select(
        "policy_id", "customer_id", "end_date", "risk_category", "premium_amount", expected.alias("expected_premium"),
        F.greatest("premium_amount", expected.cast("double")).alias("offered_premium"))


def publish_offers(due: DataFrame, store: TableStore) -> DataFrame:
    """Add the offers to the table of all offers, except for terms that have one already; returns the table."""
    if store.exists(OFFERS):
        made = store.read(OFFERS)
        due = made.unionByName(due.join(made, ["policy_id", "end_date"], "left_anti"))
    store.write(due, OFFERS, "Renewal offers, one for each policy and end date")
    return store.read(OFFERS)
