"""Bronze layer: type each raw feed and add quality flags, dropping no row.

Flags annotate rows; no later step filters on them implicitly.  A flag that
tests a value is NULL (unknown) when that value is missing or unparseable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverwise.config import DEFAULT_RULES, Rules
from coverwise.functions.parsing import (
    is_json_object,
    parse_address,
    parse_date,
    parse_flag,
    parse_number,
    parse_timestamp,
    parse_whole_number,
    strict_address,
)
from coverwise.operators.keys import flag_repeated

COMMENTS = {
    "bronze_customers": "Customer change feed, typed, with duplicate, credit score, birth date and address flags",
    "bronze_policies": "Policy feed, typed, with duplicate, amount, date and overlap flags",
    "bronze_claims": "Claims feed, typed and upper-cased, with duplicate, amount and incident date flags",
    "bronze_payouts": "Payout feed, typed and upper-cased, with amount and payment date flags",
    "bronze_iot_telematics": "Telematics readings, typed, with speed, mileage and time flags; nothing aggregated",
}


def type_customers(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Typed customer columns, before any flag."""
    return raw.select(
        "customer_id",
        "name",
        parse_date("dob", rules.date_formats).alias("dob"),
        parse_timestamp("updated_at", rules.update_time_formats).alias("updated_at"),
        parse_whole_number("credit_score").alias("credit_score"),
        "occupation",
        "address",
        "source_system",
        parse_address("address").alias("address_struct"),
    )


def bronze_customers(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    typed = type_customers(raw, rules)
    flagged = flag_repeated(typed, ["customer_id"], "is_duplicate_customer")
    return flagged.select(
        *typed.columns,
        "is_duplicate_customer",
        ((F.col("credit_score") < rules.credit_score_min) | (F.col("credit_score") > rules.credit_score_max)).alias(
            "invalid_credit_score"
        ),
        (F.col("dob").isNull() & F.col("updated_at").isNotNull()).alias("invalid_dob"),
        (F.col("address_struct").isNull() & F.col("address").isNotNull()).alias("invalid_address_json"),
    )


def bronze_customers_strict_address(raw: DataFrame) -> DataFrame:
    """Address check that flags every text that is not a well-formed JSON object."""
    return raw.select(
        "customer_id",
        "address",
        strict_address("address").alias("address_struct"),
        (~is_json_object("address")).alias("invalid_address_json"),
    )


def type_policies(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Typed policy columns, before any flag."""
    return raw.select(
        "policy_id",
        "customer_id",
        "vehicle_id",
        F.upper("policy_type").alias("policy_type"),
        parse_date("start_date", rules.date_formats).alias("start_date"),
        parse_date("end_date", rules.date_formats).alias("end_date"),
        parse_number("premium_amount").alias("premium_amount"),
        parse_number("coverage_limit").alias("coverage_limit"),
        "status",
    )


def bronze_policies(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    typed = type_policies(raw, rules)
    flagged = flag_repeated(typed, ["policy_id"], "is_duplicate_policy")
    flagged = flag_repeated(flagged, ["customer_id", "vehicle_id"], "has_overlapping_policies")
    start, end = F.col("start_date"), F.col("end_date")
    return flagged.select(
        *typed.columns,
        "is_duplicate_policy",
        (F.col("premium_amount") < 0).alias("invalid_premium_amount"),
        (F.col("coverage_limit") < 0).alias("invalid_coverage_limit"),
        (start.isNull() | (end.isNotNull() & (start > end))).alias("invalid_policy_dates"),
        "has_overlapping_policies",
    )


def type_claims(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Typed claim columns, before any flag."""
    return raw.select(
        "claim_id",
        "policy_id",
        "customer_id",
        parse_date("incident_date", rules.incident_date_formats).alias("incident_date"),
        parse_date("filed_date", rules.date_formats).alias("filed_date"),
        parse_number("claim_amount").alias("claim_amount"),
        F.upper("status").alias("status"),
        F.upper("claim_type").alias("claim_type"),
        "notes",
    )


def bronze_claims(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    typed = type_claims(raw, rules)
    flagged = flag_repeated(typed, ["claim_id"], "is_duplicate_claim")
    return flagged.select(
        *typed.columns,
        "is_duplicate_claim",
        (F.col("claim_amount") < 0).alias("invalid_claim_amount"),
        (F.col("incident_date").isNull() & F.col("filed_date").isNotNull()).alias("invalid_incident_date"),
    )


def bronze_payouts(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return raw.select(
        "payment_id",
        "claim_id",
        parse_date("payment_date", rules.date_formats).alias("payment_date"),
        parse_number("amount_paid").alias("amount_paid"),
        F.upper("payment_method").alias("payment_method"),
        "received_at",
    ).select(
        "*",
        (F.col("amount_paid") < 0).alias("invalid_amount_paid"),
        F.col("payment_date").isNull().alias("invalid_payment_date"),
    )


def bronze_iot_telematics(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return raw.select(
        "policy_id",
        "device_id",
        parse_timestamp("timestamp", rules.reading_time_formats).alias("timestamp"),
        F.col("speed").cast("double").alias("speed"),
        F.col("mileage").cast("double").alias("mileage"),
        parse_flag("hard_braking_event").alias("hard_braking_event"),
        "received_at",
    ).select(
        "*",
        (F.col("speed") < 0).alias("invalid_speed"),
        (F.col("mileage") < 0).alias("invalid_mileage"),
        F.col("timestamp").isNull().alias("invalid_timestamp"),
    )
