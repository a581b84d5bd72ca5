"""Telematics analytics over the typed readings and the risk profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverwise.config import DEFAULT_RULES, Rules
from coverwise.functions.business import month_start, risk_category, risk_score
from coverwise.operators.ranking import count_lower_in_group
from coverwise.operators.sequences import previous_point, session_start
from coverwise.session import computed_once

READING_COLUMNS = ["policy_id", "device_id", "timestamp", "speed", "mileage", "hard_braking_event", "received_at"]


def approx_distinct_devices_monthly(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Readings per month with HyperLogLog estimates of distinct devices and policies."""
    return readings.filter(F.col("timestamp").isNotNull()).groupBy(month_start("timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("device_id", rsd).cast("double").alias("devices_est"),
        F.approx_count_distinct("policy_id", rsd).cast("double").alias("policies_est"),
    )


def top_reading_policies(readings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` policies with the most readings.

    Counts are exact: a map-side combined count per policy, then a top-k that
    keeps only ``k`` rows per partition before the final merge.
    """
    counts = readings.filter(F.col("policy_id").isNotNull()).groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    top = counts.orderBy(F.col("n").desc(), F.col("policy_id").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("policy_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "policy_id", F.col("n").cast("double").alias("readings_est"))


def telematics_policy_summary(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Driving summary and rule-based risk for every policy id in the feed."""
    summary = readings.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("readings"),
        (F.max("mileage") - F.min("mileage")).alias("total_miles_driven"),
        F.count_if(F.col("hard_braking_event")).alias("hard_braking_count"),
        F.count_if(F.col("speed") > rules.speeding_mph).alias("speeding_events_count"),
        F.min("timestamp").alias("first_reading"),
        F.max("timestamp").alias("last_reading"),
        F.count_distinct("device_id").alias("devices"),
    )
    scored = summary.withColumn(
        "risk_score", risk_score("hard_braking_count", "speeding_events_count", "total_miles_driven", rules)
    ).withColumn("risk_category", risk_category("risk_score", rules))
    return scored.select(
        "policy_id", "readings", "total_miles_driven", "hard_braking_count", "speeding_events_count",
        "risk_score", "risk_category", "first_reading", "last_reading", "devices",
    )


def telematics_daily_driving(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Daily readings, distance, speeds and harsh events per policy and device."""
    valid = readings.filter(F.col("policy_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        *READING_COLUMNS, F.to_date("timestamp").alias("day")
    )
    # Partitioning by the group key also satisfies the de-duplication, so
    # repeats are removed and days aggregated after a single shuffle.
    distinct = valid.repartition("policy_id", "device_id", "day").dropDuplicates()
    miles = F.when(F.col("mileage") >= 0, F.col("mileage"))
    speed = F.when(F.col("speed") >= 0, F.col("speed"))
    return distinct.groupBy("policy_id", "device_id", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        (F.max(miles) - F.min(miles)).alias("miles"),
        F.max(speed).alias("max_speed"),
        F.avg(speed).alias("avg_speed"),
        F.count_if(F.col("hard_braking_event")).alias("braking_events"),
        F.count_if(F.col("speed") > rules.speeding_mph).alias("speeding_readings"),
    )


def odometer_rollbacks(readings: DataFrame) -> DataFrame:
    """Readings whose odometer is below the device's previous reading."""
    valid = computed_once(readings.filter(F.col("timestamp").isNotNull() & F.col("mileage").isNotNull()).select(
        "device_id", "policy_id", "timestamp", "mileage"
    ).distinct())
    points = valid.groupBy("device_id", "timestamp").agg(F.max("mileage").alias("top_mileage"))
    prev = previous_point(points, "device_id", "timestamp", {"top_mileage": "max"})
    return (
        valid.join(prev.select("device_id", "timestamp", "prev_top_mileage"), ["device_id", "timestamp"])
        .filter(F.col("mileage") < F.col("prev_top_mileage"))
        .select("device_id", "policy_id", "timestamp", "mileage",
                F.col("prev_top_mileage").alias("previous_mileage"),
                (F.col("prev_top_mileage") - F.col("mileage")).alias("drop_miles"))
    )


def device_reporting_gaps(readings: DataFrame, min_gap_seconds: int = 7 * 24 * 3600) -> DataFrame:
    """Silences longer than ``min_gap_seconds`` between consecutive device readings."""
    points = computed_once(readings.filter(F.col("timestamp").isNotNull()).groupBy("device_id", "timestamp").agg(
        F.min("policy_id").alias("policy_id")
    ))
    prev = previous_point(points, "device_id", "timestamp", {"policy_id": "min"})
    seconds = F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")
    return prev.filter(seconds > min_gap_seconds * 1_000_000).select(
        "device_id",
        F.col("prev_timestamp").alias("gap_start"),
        F.col("timestamp").alias("gap_end"),
        (seconds / 3_600_000_000).alias("gap_hours"),
        F.col("prev_policy_id").alias("policy_id"),
    )


def speeding_by_hour_of_day(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Share of speeding and hard-braking readings per UTC hour of day."""
    return readings.filter(F.col("timestamp").isNotNull()).groupBy(
        F.hour("timestamp").alias("hour_of_day")
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("speed") > rules.speeding_mph).alias("speeding_readings"),
        F.count_if(F.col("hard_braking_event")).alias("braking_events"),
    ).select(
        "hour_of_day", "readings", "speeding_readings", "braking_events",
        (F.col("speeding_readings") / F.col("readings")).alias("speeding_share"),
        (F.col("braking_events") / F.col("readings")).alias("braking_share"),
    )


def trip_sessions(readings: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Trips per device: maximal runs of readings at most ``gap_seconds`` apart.

    The readings are scanned once and summed per device and time; the ordered
    steps, which read their input several times, work on these sums.
    """
    return summed_trips(session_start(computed_once(reading_points(readings)), "device_id", "timestamp", gap_seconds))


def reading_points(readings: DataFrame) -> DataFrame:
    """Distinct readings with a known time, summed per device and time."""
    miles = F.when(F.col("mileage") >= 0, F.col("mileage"))
    return readings.filter(F.col("timestamp").isNotNull()).select(*READING_COLUMNS).dropDuplicates().groupBy(
        "device_id", "timestamp"
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("policy_id").alias("policy_id"),
        F.min(miles).alias("min_miles"),
        F.max(miles).alias("max_miles"),
        F.max(F.when(F.col("speed") >= 0, F.col("speed"))).alias("max_speed"),
        F.count_if(F.col("hard_braking_event")).alias("braking_events"),
    )


def summed_trips(points: DataFrame) -> DataFrame:
    """One row per trip from :func:`reading_points` that know their ``session_start``."""
    return points.groupBy("device_id", F.col("session_start").alias("trip_start")).agg(
        F.max("timestamp").alias("trip_end"),
        F.sum("readings").alias("readings"),
        F.min("policy_id").alias("policy_id"),
        (F.max("max_miles") - F.min("min_miles")).alias("distance"),
        F.max("max_speed").alias("max_speed"),
        F.sum("braking_events").alias("braking_events"),
    )


def reading_lateness_profile(readings: DataFrame) -> DataFrame:
    """How late readings arrive after they were taken, by reading month."""
    delay = F.unix_micros("received_at") - F.unix_micros("timestamp")
    minute, hour, day = 60_000_000, 3_600_000_000, 86_400_000_000
    bucket = (
        F.when(F.col("timestamp").isNull(), "UNKNOWN")
        .when(delay < 0, "EARLY")
        .when(delay < 5 * minute, "UNDER_5_MIN")
        .when(delay < hour, "UNDER_1_HOUR")
        .when(delay < day, "UNDER_1_DAY")
        .when(delay < 7 * day, "UNDER_7_DAYS")
        .otherwise("7_DAYS_PLUS")
    )
    return readings.groupBy(month_start("timestamp").alias("month"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("readings"), (F.max(delay) / hour).alias("max_delay_hours")
    )


def top_risky_policies(risk: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` policies with the highest risk score (ties by policy id)."""
    per_policy = risk.groupBy("policy_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.max("risk_score").alias("risk_score"),
        F.max("total_miles_driven").alias("total_miles_driven"),
        F.max("hard_braking_count").alias("hard_braking_count"),
        F.max("speeding_events_count").alias("speeding_events_count"),
    )
    order = [F.col("risk_score").desc(), F.col("policy_id").asc()]
    top = per_policy.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "policy_id", "customer_id", "risk_score",
        "total_miles_driven", "hard_braking_count", "speeding_events_count",
    )


def premium_per_mile(risk: DataFrame) -> DataFrame:
    """Premium per 1,000 miles for each policy with telematics, ranked within its type."""
    rated = risk.filter((F.col("total_miles_driven") > 0) & F.col("premium_amount").isNotNull())
    per_policy = rated.groupBy("policy_id").agg(
        F.max_by(F.struct("premium_amount", "policy_type"), F.struct(F.col("premium_amount"), F.col("policy_type")))
        .alias("top"),
        F.max("total_miles_driven").alias("total_miles_driven"),
        F.max("risk_category").alias("risk_category"),
    ).select(
        "policy_id", F.col("top.policy_type").alias("policy_type"), F.col("top.premium_amount").alias("premium_amount"),
        "total_miles_driven", "risk_category",
        (F.col("top.premium_amount") / F.col("total_miles_driven") * 1000).alias("premium_per_1000_miles"),
    )
    ranked = count_lower_in_group(per_policy, ["policy_type"], "premium_per_1000_miles")
    return ranked.select(
        *per_policy.columns, (F.col("lower_count") / F.col("group_size")).alias("type_rank_pct")
    )


def fleet_exposure_report(policies: DataFrame, readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Readings, miles and risk of each device on fleet policies, to price a fleet by vehicle.

    A policy is a fleet's if any of its rows insures a vehicle labelled
    ``FLEET``.  Repeats are removed over whole readings, so a large fleet is
    spread over all tasks before its devices are summed.
    """
    fleets = policies.filter(
        F.col("policy_id").isNotNull() & F.upper(F.trim("vehicle_id")).startswith("FLEET")).select("policy_id").distinct()
    distinct = readings.select("policy_id", *READING_COLUMNS[1:]).join(fleets, "policy_id", "left_semi").dropDuplicates()
    miles = F.when(F.col("mileage") > 0, F.col("mileage"))
    devices = distinct.groupBy("policy_id", "device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct(F.to_date("timestamp")).alias("active_days"),
        (F.max(miles) - F.min(miles)).alias("miles"),
        F.count_if(F.col("hard_braking_event")).alias("braking_events"),
        F.count_if(F.col("speed") > rules.speeding_mph).alias("speeding_readings"),
    )
    events = F.col("braking_events") + F.col("speeding_readings")
    return devices.withColumn(
        "risk_score", F.when(F.col("miles") > 0, events / (F.col("miles") / 100)).otherwise(F.lit(0.0))
    ).withColumn("risk_category", risk_category("risk_score", rules))


def claim_incident_telematics(claims: DataFrame, readings: DataFrame) -> DataFrame:
    """Each claim beside its policy's readings on the day of the incident, and the nearest readings around it.

    Readings are summed per policy and day first, so the ordered window sees
    at most one row for each day of a policy.
    """
    keys = ["claim_id", "policy_id", "incident_date", "claim_type"]
    reported = claims.filter(F.col("policy_id").isNotNull() & F.col("incident_date").isNotNull()).select(*keys).distinct()
    speed = F.when(F.col("speed") >= 0, F.col("speed"))
    days = readings.filter(F.col("policy_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        *READING_COLUMNS).dropDuplicates().groupBy("policy_id", F.to_date("timestamp").alias("incident_date")).agg(
        F.count(F.lit(1)).alias("day_readings"), F.count_if(F.col("hard_braking_event")).alias("day_braking_events"),
        F.max(speed).alias("day_max_speed"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    days = days.join(reported.select("policy_id", "incident_date").distinct(), ["policy_id", "incident_date"], "full")
    order = Window.partitionBy("policy_id").orderBy("incident_date")
    around = days.select(
        "policy_id", "incident_date", F.coalesce("day_readings", F.lit(0)).alias("day_readings"),
        F.coalesce("day_braking_events", F.lit(0)).alias("day_braking_events"), "day_max_speed",
        F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("last_reading_before"),
        F.min("first").over(order.rowsBetween(1, Window.unboundedFollowing)).alias("first_reading_after"))
    monitored = (F.col("day_readings") > 0) | F.col("last_reading_before").isNotNull() | F.col("first_reading_after").isNotNull()
    return reported.join(around.filter(monitored), ["policy_id", "incident_date"]).select(
        *keys, "day_readings", "day_braking_events", "day_max_speed", "last_reading_before", "first_reading_after")
