"""Business-rule boundaries on tiny hand-built rows (all values made up for the test)."""

import dataclasses
import datetime as dt


from coverwise.config import DEFAULT_RULES
from coverwise.functions.business import loss_ratio_flag
from coverwise.plans import bronze, gold
from coverwise.sources.feeds import RAW_SCHEMAS

D = dt.date


def raw(spark, feed, rows):
    names = RAW_SCHEMAS[feed].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_SCHEMAS[feed])


def test_rows_with_null_ids_are_both_duplicates(spark):
    rows = [{"customer_id": None, "name": "A"}, {"customer_id": None, "name": "B"}, {"customer_id": 1, "name": "C"}]
    b = bronze.bronze_customers(raw(spark, "policyholders", rows)).orderBy("name").collect()
    assert [r.is_duplicate_customer for r in b] == [True, True, False]


def test_loss_ratio_bands(spark):
    df = spark.createDataFrame([(150.0,), (150.01,), (300.0,), (300.01,), (None,)], "r double")
    assert [r[0] for r in df.select(loss_ratio_flag("r", DEFAULT_RULES)).collect()] == [
        "NORMAL", "HIGH", "HIGH", "EXTREME", None]


def test_lag_buckets(spark):
    rows = [(D(2024, 1, 1), D(2024, 1, 1) + dt.timedelta(days=n)) for n in (30, 31, 60, 61)]
    df = spark.createDataFrame([("CLOSED", f, p) for f, p in rows], "status string, filed_date date, "
                                                                    "last_payment_date date")
    r = gold.kpi_claim_processing_lag(df).first()
    assert (r.total_claims_processed, r.claims_processed_within_30_days, r.claims_processed_over_60_days) == (4, 1, 1)


def test_active_policy_and_leakage_screen(spark):
    rules = dataclasses.replace(DEFAULT_RULES, as_of=D(2024, 6, 30))
    cols = "policy_id long, customer_id long, policy_type string, end_date date, premium_amount double, " \
           "risk_score double, risk_category string"
    risk = spark.createDataFrame([
        (1, 9, "AUTO", D(2024, 6, 30), 100.0, 9.0, "HIGH"),   # ends on the evaluation day: not active
        (2, 9, "AUTO", None, 300.0, 9.0, "HIGH"),              # equals the quartile: kept
        (3, 9, "AUTO", None, 499.0, 4.0, "MEDIUM"),            # score not above 5: not kept
        (4, 9, "AUTO", None, 900.0, 9.0, "HIGH"),
        (5, 9, "AUTO", None, 1000.0, 9.0, "HIGH"),
        (6, 9, "AUTO", None, None, 9.0, "HIGH"),               # no premium: never kept
        (7, 9, "HOME", None, 499.0, 5.5, "HIGH"),              # above the quartile but below 500
        (8, 9, "HOME", None, 400.0, 5.5, "HIGH"),
        (9, 9, "HOME", None, 500.0, 5.5, "HIGH"),
    ], cols)
    dim = spark.createDataFrame([(9, True)], "customer_id long, is_current boolean")
    kept = sorted(r.policy_id for r in gold.kpi_premium_leakage_analysis(risk, dim, rules).collect())
    assert kept == [2, 7, 8]
