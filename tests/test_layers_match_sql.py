"""Each layer table and report equals independent DuckDB SQL over the same raw feeds."""

import inspect

import pytest

from coverwise import jobs
from coverwise.plans import expected_sql
from tests.compare import diff
from tests.conftest import data_dir

CHECKED = [
    "bronze_customers", "bronze_policies", "bronze_claims", "bronze_payouts", "bronze_iot_telematics",
    "dim_customers", "fact_policy_risk_profile", "fact_claims_lifecycle",
    "kpi_loss_ratio", "kpi_loss_ratio_all_months", "kpi_claim_processing_lag",
    "kpi_claim_processing_lag_no_reopen", "kpi_premium_leakage_analysis", "kpi_premium_leakage_exact",
    "premium_gap_all_active_policies", "kpi_frequency_severity", "kpi_frequency_severity_all_months",
]

ANALYTICS = [
    "monthly_kpi_dashboard",
    "claims_development_triangle",
    "claim_aging_open",
    "overpaid_claims",
    "paid_claims_outside_cover",
    "claim_reporting_delay",
    "repeat_claimants",
    "payment_method_monthly",
    "approx_top_reading_policies",
    "telematics_policy_summary",
    "telematics_daily_driving",
    "odometer_rollbacks",
    "device_reporting_gaps",
    "speeding_by_hour_of_day",
    "trip_sessions",
    "reading_lateness_profile",
    "top_risky_policies",
    "premium_per_mile",
    "customer_360",
    "loss_ratio_by_policy_type",
    "loss_ratio_by_state",
    "loss_ratio_by_credit_band",
    "loss_ratio_by_risk_category",
    "earned_premium_monthly",
    "policies_in_force_monthly",
    "earned_loss_ratio_monthly",
    "policy_lapse_rates",
    "multi_identity_customers",
    "coverage_gaps",
    "policy_overlaps_by_interval",
    "policy_customer_as_of_start",
    "feed_quality_report",
    "duplicate_key_report",
    "orphan_records_report",
    "loss_ratio_reconciliation",
    "ultimate_claims_cost",
    "claim_settlement_survival",
    "reinsurance_recoveries",
    "fleet_premium_allocation",
    "credibility_loss_ratios",
    "customer_master",
    "renewal_run",
]

# Jobs that write tables, merge batches or run streams, checked on their final tables.
STATEFUL = [
    "bronze_customers_strict_address",
    "bronze_claims_month_day_dates",
    "dim_customers_full_history",
    "upsert_dim_customers",
    "merge_claims_lifecycle_incremental",
    "stream_bronze_iot_telematics",
    "stream_bronze_payouts",
    "stream_speeding_windows_hourly",
    "stream_late_arrival_monitor",
    "stream_trip_sessions",
    "stream_payout_totals",
    "stream_policy_risk_running",
    "refresh_all_layers",
    "quarantine_invalid_rows",
]


def run_job(spark, name, raw_dir):
    fn = getattr(jobs, name)
    kwargs = {"write": False} if "write" in inspect.signature(fn).parameters else {}
    return fn(spark, raw_dir, **kwargs)


@pytest.mark.parametrize("name", CHECKED)
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_table_matches_sql(spark, name, sf):
    raw = data_dir(sf)
    assert diff(run_job(spark, name, raw), getattr(expected_sql, name.upper()), raw) == ""


@pytest.mark.parametrize("name", ANALYTICS)
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_report_matches_sql(spark, name, sf):
    raw = data_dir(sf)
    assert diff(run_job(spark, name, raw), getattr(expected_sql, name.upper()), raw) == ""


@pytest.mark.parametrize("name", STATEFUL)
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_final_table_matches_sql(spark, name, sf):
    raw = data_dir(sf)
    assert diff(run_job(spark, name, raw), getattr(expected_sql, name.upper()), raw) == ""
