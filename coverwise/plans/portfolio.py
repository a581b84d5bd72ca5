"""Customer and policy portfolio analytics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverwise.functions.business import ratio_pct
from coverwise.functions.text import name_key
from coverwise.operators.components import connected_components
from coverwise.operators.keys import join_null_safe, latest_per_group
from coverwise.operators.ranking import count_lower_in_group
from coverwise.plans.claims import distinct_payments
from coverwise.plans.gold import loss_measures


def customer_360(dim: DataFrame, risk: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """One summary row per current customer: policies, premium, claims, payments, risk."""
    customers = dim.filter(F.col("is_current")).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("current_versions")
    )
    per_policy = risk.filter(F.col("policy_id").isNotNull()).groupBy("customer_id", "policy_id").agg(
        F.max("premium_amount").alias("premium"), F.max("risk_score").alias("risk_score")
    )
    policies = per_policy.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("policy_count"),
        F.coalesce(F.sum("premium"), F.lit(0.0)).alias("total_premium"),
        F.max("risk_score").alias("max_risk_score"),
    )
    per_claim = lifecycle.groupBy(F.col("policy_customer_id").alias("customer_id"), "claim_id").agg(
        F.max("is_valid_claim").alias("valid"), F.max("total_amount_paid").alias("paid")
    )
    claims = per_claim.groupBy("customer_id").agg(
        F.count_distinct("claim_id").alias("claim_count"),
        F.count_if(F.col("valid") & F.col("claim_id").isNotNull()).alias("valid_claim_count"),
        F.coalesce(F.sum("paid"), F.lit(0.0)).alias("total_paid"),
    )
    joined = customers.join(policies, "customer_id", "left").join(claims, "customer_id", "left")
    premium = F.coalesce(F.col("total_premium"), F.lit(0.0))
    paid = F.coalesce(F.col("total_paid"), F.lit(0.0))
    return joined.select(
        "customer_id", "current_versions",
        F.coalesce("policy_count", F.lit(0)).cast("long").alias("policy_count"),
        premium.alias("total_premium"),
        "max_risk_score",
        F.coalesce("claim_count", F.lit(0)).cast("long").alias("claim_count"),
        F.coalesce("valid_claim_count", F.lit(0)).cast("long").alias("valid_claim_count"),
        paid.alias("total_paid"),
        F.when(premium != 0, paid / premium * 100).alias("loss_ratio_pct"),
    )


def loss_ratio_by(risk: DataFrame, lifecycle: DataFrame, key_risk: Column, key_claims: Column, name: str) -> DataFrame:
    """Whole-period premiums, paid and reserved amounts and loss ratio per key."""
    tall = loss_measures(
        risk, lifecycle.filter((F.col("status") != "OPEN") & (F.col("status") != "REOPENED")
                               | F.col("claim_amount").isNotNull()),
        key_risk, key_claims, key_claims,
    )
    sums = tall.groupBy(F.col("k").alias(name)).agg(
        *[F.coalesce(F.sum(F.when(F.col("measure") == m, F.col("amount"))), F.lit(0.0)).alias(a)
          for m, a in (("premium", "total_premiums_collected"), ("paid", "total_claims_paid"),
                       ("reserved", "claims_reserved"))]
    )
    return sums.withColumn(
        "loss_ratio_percentage",
        ratio_pct(F.col("total_claims_paid") + F.col("claims_reserved"), F.col("total_premiums_collected")),
    )


def loss_ratio_by_risk_category(risk: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Loss ratio and claim rate per telematics risk band."""
    ratios = loss_ratio_by(risk, lifecycle, F.col("risk_category"), F.col("risk_category"), "risk_category")
    policies = risk.groupBy("risk_category").agg(F.count_distinct("policy_id").alias("policies"))
    claims = lifecycle.groupBy("risk_category").agg(F.count_distinct("claim_id").alias("claims"))
    joined = policies.join(ratios, "risk_category", "left").join(claims, "risk_category", "left")
    n_claims = F.coalesce("claims", F.lit(0)).cast("long")
    return joined.select(
        "risk_category", "policies",
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("total_premiums_collected", "total_claims_paid", "claims_reserved")],
        "loss_ratio_percentage", n_claims.alias("claims"),
        (n_claims / F.col("policies") * 1000).alias("claims_per_1000_policies"),
    )


def earned_premium_monthly(policies: DataFrame) -> DataFrame:
    """Premium earned per calendar month, spread evenly over each term's days.

    Terms are expanded per covered month, not per day, and each month earns
    the daily rate times its covered days.
    """
    terms = policies.filter(
        F.col("policy_id").isNotNull() & F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
        & (F.col("end_date") >= F.col("start_date")) & (F.col("premium_amount") > 0)
    )
    chosen = latest_per_group(
        terms, ["policy_id"],
        [F.col("premium_amount"), F.col("end_date"), -F.unix_date("start_date")],
        ["policy_id", "policy_type", "start_date", "end_date", "premium_amount"],
    )
    daily = F.col("premium_amount") / (F.datediff("end_date", "start_date") + 1)
    months = chosen.select(
        "policy_id", "policy_type", "start_date", "end_date", daily.alias("daily"),
        F.explode(F.sequence(F.trunc("start_date", "month"), F.trunc("end_date", "month"),
                             F.expr("INTERVAL 1 MONTH"))).alias("m"),
    )
    covered = F.datediff(F.least("end_date", F.last_day("m")), F.greatest("start_date", "m")) + 1
    return months.groupBy(F.col("m").cast("timestamp").alias("month"), "policy_type").agg(
        F.sum(F.col("daily") * covered).alias("earned_premium"),
        F.count_distinct("policy_id").alias("policies_earning"),
    )


def policies_in_force_monthly(policies: DataFrame, first: dt.date = dt.date(2021, 1, 1),
                              last: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    """Policies in force on each month's last day, by policy type."""
    rows = policies.filter(
        F.col("policy_id").isNotNull() & F.col("start_date").isNotNull() & F.col("policy_type").isNotNull()
        & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
    )
    end = F.col("end_date")
    last_month = F.when(end.isNull(), F.lit(last)).when(end == F.last_day(end), F.trunc(end, "month")).otherwise(
        F.add_months(F.trunc(end, "month"), -1)
    )
    lo = F.greatest(F.trunc("start_date", "month"), F.lit(first))
    hi = F.least(last_month, F.lit(last))
    months = rows.select(
        "policy_id", "policy_type", F.when(F.col("premium_amount") > 0, F.col("premium_amount")).alias("premium"),
        F.explode(F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).otherwise(F.array())).alias("m"),
    )
    per_policy = months.groupBy("m", "policy_type", "policy_id").agg(F.max("premium").alias("premium"))
    return per_policy.groupBy(F.col("m").cast("timestamp").alias("month"), "policy_type").agg(
        F.count(F.lit(1)).alias("policies_in_force"),
        F.coalesce(F.sum("premium"), F.lit(0.0)).alias("premium_in_force"),
    )


def multi_identity_customers(customers: DataFrame) -> DataFrame:
    """People appearing under several customer ids with one name key and birth date."""
    named = customers.filter(
        F.col("customer_id").isNotNull() & F.col("name").isNotNull() & F.col("dob").isNotNull()
    ).withColumn("name_key", name_key("name"))
    return named.groupBy("name_key", "dob").agg(
        F.count_distinct("customer_id").alias("id_count"),
        F.count(F.lit(1)).alias("row_count"),
        F.min("customer_id").alias("first_customer_id"),
        F.max("customer_id").alias("last_customer_id"),
    ).filter(F.col("id_count") >= 2)


def _star_edges(memberships: DataFrame) -> DataFrame:
    """Edges linking every id of a key to the key's smallest id (a star, not all pairs)."""
    hubs = memberships.groupBy("key").agg(F.min("id").alias("hub"))
    return memberships.join(hubs, "key").select(F.col("id").alias("src"), F.col("hub").alias("dst"))


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """Customer ids grouped into parties by shared name and birth date or full address."""
    ids = customers.filter(F.col("customer_id").isNotNull())
    by_name = ids.filter(F.col("name").isNotNull() & F.col("dob").isNotNull()).select(
        F.col("customer_id").alias("id"),
        F.concat_ws("\u0001", F.lit("n"), name_key("name"), F.col("dob").cast("string")).alias("key"),
    )
    addr = F.col("address_struct")
    parts = [F.lower(F.trim(addr.getField(f))) for f in ("street", "city", "state", "zip")]
    full = F.lit(True)
    for p in parts:
        full = full & p.isNotNull()
    by_address = ids.filter(addr.isNotNull() & full).select(
        F.col("customer_id").alias("id"), F.concat_ws("\u0001", F.lit("a"), *parts).alias("key")
    )
    edges = _star_edges(by_name.union(by_address).distinct())
    labels = connected_components(ids.select(F.col("customer_id").alias("id")), edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("id").alias("customer_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def renewal_terms(policies: DataFrame) -> DataFrame:
    """One term per policy id: its earliest start and, among rows with that
    start, its latest end (an open end counts as latest)."""
    rows = policies.filter(
        F.col("policy_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("vehicle_id").isNotNull()
        & F.col("start_date").isNotNull()
    )
    return latest_per_group(
        rows, ["policy_id"],
        [-F.unix_date("start_date"), F.col("end_date").isNull(), F.col("end_date")],
        ["policy_id", "customer_id", "vehicle_id", "start_date", "end_date", "policy_type"],
    )


RENEWAL_KEYS = ["customer_id", "vehicle_id"]
BEFORE_DAYS, AFTER_DAYS = 30, 31  # a renewal starts this long before or after the end of the old term


def renewal_days(terms: DataFrame) -> DataFrame:
    """One row per customer, vehicle and day on which terms start or end.

    ``successors`` counts the terms that start in the renewal window of a term
    that ends that day, ``successor`` is the first of them, ``starter`` the
    smallest id that starts that day, ``window_end`` the earliest end whose
    window holds the day, and ``previous`` the last start before it.  The
    terms of a fleet are counted per day before they are put in order.
    """
    number = lambda c: F.unix_date(c).cast("long").alias("day")
    starts = terms.select(*RENEWAL_KEYS, number("start_date"), "policy_id", F.lit(False).alias("ends"))
    ends = terms.filter(F.col("end_date").isNotNull()).select(
        *RENEWAL_KEYS, number("end_date"), F.lit(None).cast("long").alias("policy_id"), F.lit(True).alias("ends"))
    days = starts.union(ends).groupBy(*RENEWAL_KEYS, "day").agg(
        F.min("policy_id").alias("starter"), F.count("policy_id").alias("starting"), F.max("ends").alias("ends"))
    in_order = Window.partitionBy(*RENEWAL_KEYS).orderBy("day")
    window = in_order.rangeBetween(-BEFORE_DAYS, AFTER_DAYS)
    start = F.when(F.col("starter").isNotNull(), F.struct("day", "starter"))
    return days.select(
        *RENEWAL_KEYS, "day", "starter", F.sum("starting").over(window).alias("successors"), F.min(start).over(window).alias("successor"),
        F.min(F.when(F.col("ends"), F.col("day"))).over(in_order.rangeBetween(-AFTER_DAYS, BEFORE_DAYS)).alias("window_end"),
        F.last(start, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("previous"))


def renewal_links(terms: DataFrame) -> DataFrame:
    """Links (src, dst) that connect each term with all terms that start in its renewal window.

    A term is linked to the first start in its window, starts of one day to
    each other, and each start to the one before it if one window holds both.
    That is at most three links per term, however many share a window.
    """
    days = renewal_days(terms)
    in_a_row = days.filter(F.col("starter").isNotNull() & (F.col("window_end") <= F.col("previous.day") + BEFORE_DAYS)).select(
        F.col("previous.starter").alias("src"), F.col("starter").alias("dst"))

    def on_day(date: str, other: Column) -> DataFrame:
        at = terms.select("policy_id", *RENEWAL_KEYS, F.unix_date(date).cast("long").alias("day"))
        return at.join(days, [*RENEWAL_KEYS, "day"]).select(F.col("policy_id").alias("src"), other.alias("dst"))

    same_day = on_day("start_date", F.when(F.col("window_end").isNotNull(), F.col("starter")))
    return in_a_row.union(same_day).union(on_day("end_date", F.col("successor.starter"))).filter("src != dst")


def policy_renewal_chains(policies: DataFrame) -> DataFrame:
    """Successive terms on one customer and vehicle linked into renewal chains."""
    nodes = renewal_terms(policies)
    edges = renewal_links(nodes)
    labels = connected_components(nodes.select(F.col("policy_id").alias("id")), edges)
    chained = nodes.join(labels.withColumnRenamed("id", "policy_id"), "policy_id").withColumn(
        "start_day", F.unix_date("start_date").cast("double")
    ).withColumn("policy_key", F.col("policy_id").cast("double"))
    # Position = chain members starting earlier + members starting the same day
    # with a smaller id + 1; both counts come from bucketed exact ranks, so a
    # very long chain (such as a fleet label shared by many vehicles) is not
    # sorted in one task.
    by_start = count_lower_in_group(chained, ["component"], "start_day").withColumnRenamed(
        "lower_count", "earlier").withColumnRenamed("group_size", "chain_length")
    by_id = count_lower_in_group(by_start, ["component", "start_date"], "policy_key").withColumnRenamed(
        "lower_count", "same_day_before")
    return by_id.select(
        "policy_id", "customer_id", "vehicle_id", "start_date", F.col("component").alias("chain_id"),
        F.col("chain_length").cast("long").alias("chain_length"),
        (F.col("earlier") + F.col("same_day_before") + 1).cast("int").alias("chain_position"),
    )


_OPEN_END = dt.date(9999, 12, 31)


def _cover_intervals(policies: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and start day: the furthest end (open end as far future) and row count."""
    return policies.groupBy(*keys, "start_date").agg(
        F.max(F.coalesce("end_date", F.lit(_OPEN_END))).alias("max_end"), F.count(F.lit(1)).alias("n")
    )


def coverage_gaps(policies: DataFrame) -> DataFrame:
    """Uncovered day runs of a customer's vehicle between two covered periods.

    Intervals are first reduced to one per (customer, vehicle, start day), so
    the ordered window runs over at most one row per start day of a vehicle.
    """
    keys = ["customer_id", "vehicle_id"]
    valid = policies.filter(
        F.col("customer_id").isNotNull() & F.col("vehicle_id").isNotNull() & F.col("start_date").isNotNull()
        & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
    )
    spans = _cover_intervals(valid, keys)
    w = Window.partitionBy(*keys).orderBy("start_date").rowsBetween(Window.unboundedPreceding, -1)
    reach = spans.withColumn("covered_to", F.max("max_end").over(w))
    gaps = reach.filter(F.col("covered_to").isNotNull() & (F.col("start_date") > F.date_add("covered_to", 1)))
    return gaps.select(
        "customer_id", "vehicle_id", F.date_add("covered_to", 1).alias("gap_start"),
        F.date_sub("start_date", 1).alias("gap_end"),
        (F.datediff("start_date", "covered_to") - 1).cast("int").alias("gap_days"),
    )


def policy_overlaps_by_interval(policies: DataFrame) -> DataFrame:
    """Flag rows whose cover shares a day with another row of the same customer and vehicle.

    A row overlaps an earlier-starting row when the furthest end among earlier
    start days reaches its start, a later-starting row when the next start day
    is within its cover, and any row with the same start day.  Computed over
    one row per start day per group, then joined back null-safely.
    """
    keys = ["customer_id", "vehicle_id"]
    covering = policies.filter(
        F.col("start_date").isNotNull() & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
    )
    spans = _cover_intervals(covering, keys)
    w_before = Window.partitionBy(*keys).orderBy("start_date").rowsBetween(Window.unboundedPreceding, -1)
    w_next = Window.partitionBy(*keys).orderBy("start_date")
    per_start = spans.select(
        *keys, "start_date", "n",
        F.max("max_end").over(w_before).alias("reach_before"),
        F.lead("start_date").over(w_next).alias("next_start"),
    )
    flagged = join_null_safe(policies, per_start, [*keys, "start_date"], "left")
    end = F.coalesce("end_date", F.lit(_OPEN_END))
    covers = F.col("start_date").isNotNull() & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
    overlap = covers & (
        (F.col("n") > 1) | (F.col("reach_before") >= F.col("start_date")) | (F.col("next_start") <= end)
    )
    return flagged.select(
        "policy_id", "customer_id", "vehicle_id", "start_date", "end_date",
        F.coalesce(overlap, F.lit(False)).alias("has_overlapping_policies"),
    )


def policy_customer_as_of_start(policies: DataFrame, dim: DataFrame) -> DataFrame:
    """Each policy row with the customer version valid at midnight of its start date."""
    rows = policies.filter(F.col("customer_id").isNotNull() & F.col("start_date").isNotNull()).select(
        "policy_id", "customer_id", "start_date"
    )
    versions = dim.select(
        F.col("customer_id").alias("v_customer_id"), "name", "state", "credit_score", "valid_from", "valid_to"
    )
    at = F.col("start_date").cast("timestamp")
    cond = (
        (F.col("customer_id") == F.col("v_customer_id")) & (F.col("valid_from") <= at)
        & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    )
    return rows.join(versions, cond, "left").select(
        "policy_id", "customer_id", "start_date", "name", "state", "credit_score", "valid_from"
    )



def earned_loss_ratio_monthly(policies: DataFrame, payouts: DataFrame) -> DataFrame:
    """Monthly payments against premium earned in the month.

    The written-premium loss ratio books a whole term's premium in its start
    month; here premium is earned day by day over the cover, and each payment
    counts once in the month it was paid.
    """
    earned = earned_premium_monthly(policies).groupBy("month").agg(F.sum("earned_premium").alias("earned_premium"))
    paid = distinct_payments(payouts.filter(F.col("payment_date").isNotNull() & F.col("amount_paid").isNotNull()))
    monthly_paid = paid.groupBy(F.date_trunc("month", "payment_date").alias("month")).agg(
        F.sum("amount_paid").alias("claims_paid"), F.count(F.lit(1)).alias("payments")
    )
    joined = earned.join(monthly_paid, "month", "full")
    premium = F.coalesce("earned_premium", F.lit(0.0))
    claims_paid = F.coalesce("claims_paid", F.lit(0.0))
    return joined.select(
        "month", premium.alias("earned_premium"), claims_paid.alias("claims_paid"),
        F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
        F.when(premium > 0, claims_paid / premium * 100).alias("earned_loss_ratio_percentage"),
    )


def policy_lapse_rates(policies: DataFrame) -> DataFrame:
    """Terms ending each month, by policy type, and the share not renewed.

    A term is renewed when another term of the same customer and vehicle
    starts within its renewal window.  Only terms whose window has closed
    before the latest start date in the book are judged.
    """
    terms = renewal_terms(policies)
    horizon = terms.agg(F.max("start_date")).first()[0]
    ended = terms.filter(F.col("end_date").isNotNull() & (F.date_add("end_date", AFTER_DAYS) <= F.lit(horizon)))
    own_start = F.datediff("start_date", "end_date").between(-BEFORE_DAYS, AFTER_DAYS)  # a short term starts in its own window
    judged = ended.withColumn("day", F.unix_date("end_date").cast("long")).join(
        renewal_days(terms), [*RENEWAL_KEYS, "day"]).withColumn("renewed", F.col("successors") > own_start.cast("long"))
    return judged.groupBy(F.date_trunc("month", "end_date").alias("month"), "policy_type").agg(
        F.count(F.lit(1)).alias("ended"),
        F.count_if("renewed").alias("renewed"),
    ).select(
        "month", "policy_type", "ended", "renewed", (F.col("ended") - F.col("renewed")).alias("lapsed"),
        ((F.col("ended") - F.col("renewed")) / F.col("ended")).alias("lapse_rate"),
    )
