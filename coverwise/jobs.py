"""Runnable jobs: each takes a session and a landing directory of raw feeds.

A job prepares the session (UTC clock, adaptive execution), builds the plan
it needs from the raw feeds and returns the result as a DataFrame.  Batch jobs
also take a ``TableStore`` in place of the directory, and then start from the
tables that ``refresh_all_layers`` has published there.  Jobs that
publish a table write it to the table store in the shared work folder
(``spark.checkpoint.dir``) and return what was written.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.config import BOOK_AS_OF, DEFAULT_RULES, INCIDENT_DATE_FORMATS_MONTH_DAY, REPORT_AS_OF, Rules
from coverwise.functions.business import credit_band
from coverwise.plans import (
    bronze,
    claims,
    customers,
    gold,
    incremental,
    ingest,
    models,
    portfolio,
    pricing,
    quality,
    refresh,
    renewals,
    reserving,
    silver,
    telematics,
)
from coverwise.plans.layers import BRONZE_OF_FEED, BRONZE_TABLES, COMMENTS, SILVER_TABLES, Layers
from coverwise.session import computed_once, prepare, work_root
from coverwise.sources.feeds import FEEDS
from coverwise.sources.tables import TableStore
from coverwise.streaming import jobs as streaming

# Rules of the reproducible reports: the "active policy" screen is evaluated
# on a fixed day instead of the run date.
REPORT_RULES = dataclasses.replace(DEFAULT_RULES, as_of=REPORT_AS_OF)


# Silver tables a job reads more than once, checkpointed so each is built once.
RISK = frozenset({"fact_policy_risk_profile"})
RISK_AND_CLAIMS = frozenset({"fact_policy_risk_profile", "fact_claims_lifecycle"})
DIM_AND_RISK = frozenset({"dim_customers", "fact_policy_risk_profile"})


def layers(spark: SparkSession, source: str | TableStore, rules: Rules = REPORT_RULES,
           materialize: bool | frozenset[str] = False, flags: bool = True) -> Layers:
    """All layers over one landing directory, or over the tables published in a store.

    ``materialize`` checkpoints the silver tables (all, or the named ones) for
    jobs that read them more than once; ``flags`` adds the quality flags.  From
    a store, bronze and silver tables are read as published and no feed is parsed.
    """
    prepare(spark)
    if not isinstance(source, TableStore):
        return Layers(spark, source, rules, materialize=materialize, flags=flags)
    published = [name for name in (*BRONZE_TABLES, *SILVER_TABLES) if source.exists(name)]
    if rules.reopen_after_days != REPORT_RULES.reopen_after_days:  # published claims carry the usual status
        published = [name for name in published if name != "fact_claims_lifecycle"]
    return Layers(spark, None, rules, overrides={name: source.read(name) for name in published},
                  materialize=materialize, flags=flags)


def _report_layers(spark: SparkSession, source: str | TableStore, rules: Rules = REPORT_RULES,
                   materialize: bool | frozenset[str] = False) -> Layers:
    """Layers for reports that use no quality flag."""
    return layers(spark, source, rules, materialize, flags=False)


def _publish(spark: SparkSession, df: DataFrame, name: str, store: TableStore | None, write: bool) -> DataFrame:
    if not write:
        return df
    store = store or TableStore.in_work_root(spark)
    store.write(df, name, COMMENTS.get(name, ""))
    return store.read(name)


# Bronze ---------------------------------------------------------------------

def bronze_customers(spark, raw_dir, store=None, write=True):
    """Typed customer change feed with four quality flags; every row kept."""
    return _publish(spark, layers(spark, raw_dir).bronze_customers, "bronze_customers", store, write)


def bronze_policies(spark, raw_dir, store=None, write=True):
    """Typed policy feed with five quality flags; every row kept."""
    return _publish(spark, layers(spark, raw_dir).bronze_policies, "bronze_policies", store, write)


def bronze_claims(spark, raw_dir, store=None, write=True):
    """Typed claims feed with three quality flags; every row kept."""
    return _publish(spark, layers(spark, raw_dir).bronze_claims, "bronze_claims", store, write)


def bronze_payouts(spark, raw_dir, store=None, write=True):
    """Typed payout feed with two quality flags; every row kept."""
    return _publish(spark, layers(spark, raw_dir).bronze_payouts, "bronze_payouts", store, write)


def bronze_iot_telematics(spark, raw_dir, store=None, write=True):
    """Typed telematics readings with three quality flags; nothing aggregated."""
    return _publish(spark, layers(spark, raw_dir).bronze_iot_telematics, "bronze_iot_telematics", store, write)


def bronze_customers_strict_address(spark, raw_dir):
    """Customer addresses checked as complete, well-formed JSON objects."""
    return bronze.bronze_customers_strict_address(layers(spark, raw_dir).raw("policyholders"))


def bronze_claims_month_day_dates(spark, raw_dir):
    """Claim incident dates reading dashed month-day-year text as month then day of month."""
    rules = dataclasses.replace(REPORT_RULES, incident_date_formats=INCIDENT_DATE_FORMATS_MONTH_DAY)
    typed = bronze.type_claims(layers(spark, raw_dir).raw("claims"), rules)
    return typed.select(
        "claim_id", "policy_id", "incident_date", "filed_date",
        (F.col("incident_date").isNull() & F.col("filed_date").isNotNull()).alias("invalid_incident_date"),
    )


# Silver ---------------------------------------------------------------------

def dim_customers(spark, raw_dir, store=None, write=True):
    """Versioned customer dimension (one version per person and birth date)."""
    return _publish(spark, _report_layers(spark, raw_dir).dim_customers, "dim_customers", store, write)


def dim_customers_full_history(spark, raw_dir):
    """Customer dimension keeping every distinct change of each customer id."""
    return silver.dim_customers(_report_layers(spark, raw_dir).bronze_customers, REPORT_RULES, full_history=True)


def fact_policy_risk_profile(spark, raw_dir, store=None, write=True):
    """Policies with their current customer, driving summary and risk band."""
    return _publish(spark, layers(spark, raw_dir).fact_policy_risk_profile, "fact_policy_risk_profile", store, write)


def fact_claims_lifecycle(spark, raw_dir, store=None, write=True):
    """Claims with policy risk profile, payout totals, validity and status."""
    return _publish(spark, layers(spark, raw_dir).fact_claims_lifecycle, "fact_claims_lifecycle", store, write)


# Gold -----------------------------------------------------------------------

def kpi_loss_ratio(spark, raw_dir, store=None, write=True):
    """Monthly loss ratio with severity band."""
    return _publish(spark, _report_layers(spark, raw_dir, materialize=RISK).kpi_loss_ratio, "kpi_loss_ratio", store, write)


def kpi_loss_ratio_all_months(spark, raw_dir):
    """Monthly loss ratio keeping months with claims but no new premiums."""
    rules = dataclasses.replace(REPORT_RULES, keep_claim_only_months=True)
    return _report_layers(spark, raw_dir, rules, materialize=RISK).kpi_loss_ratio


def kpi_claim_processing_lag(spark, raw_dir, store=None, write=True):
    """Monthly filing-to-payment lag of closed claims."""
    return _publish(spark, _report_layers(spark, raw_dir).kpi_claim_processing_lag, "kpi_claim_processing_lag", store, write)


def kpi_claim_processing_lag_no_reopen(spark, raw_dir):
    """Processing lag with the REOPENED relabel switched off."""
    rules = dataclasses.replace(REPORT_RULES, reopen_after_days=None)
    return _report_layers(spark, raw_dir, rules).kpi_claim_processing_lag


def kpi_premium_leakage_analysis(spark, raw_dir, store=None, write=True, as_of=REPORT_AS_OF):
    """High-risk policies active on ``as_of`` (None: today) and priced low for their type."""
    rules = dataclasses.replace(REPORT_RULES, as_of=as_of)
    return _publish(
        spark, _report_layers(spark, raw_dir, rules, materialize=DIM_AND_RISK).kpi_premium_leakage_analysis, "kpi_premium_leakage_analysis", store, write
    )


def kpi_premium_leakage_exact(spark, raw_dir, as_of=REPORT_AS_OF):
    """Premium leakage list using the exact lower-quartile premium per type."""
    rules = dataclasses.replace(REPORT_RULES, exact_percentiles=True, as_of=as_of)
    return _report_layers(spark, raw_dir, rules, materialize=DIM_AND_RISK).kpi_premium_leakage_analysis


def premium_gap_all_active_policies(spark, raw_dir, as_of=REPORT_AS_OF):
    """Expected premium, shortfall and recommendation for every policy row active on ``as_of`` (None: today)."""
    rules = dataclasses.replace(REPORT_RULES, as_of=as_of)
    lay = _report_layers(spark, raw_dir, rules, materialize=DIM_AND_RISK)
    return gold.premium_gap_all_active(lay.fact_policy_risk_profile, lay.dim_customers, rules)


def kpi_frequency_severity(spark, raw_dir, store=None, write=True):
    """Claim frequency per 1,000 new policies and severity by month and type."""
    return _publish(spark, _report_layers(spark, raw_dir, materialize=RISK).kpi_frequency_severity, "kpi_frequency_severity", store, write)


def kpi_frequency_severity_all_months(spark, raw_dir):
    """Frequency and severity keeping groups with claims but no new policies."""
    rules = dataclasses.replace(REPORT_RULES, keep_claim_only_months=True)
    return _report_layers(spark, raw_dir, rules, materialize=RISK).kpi_frequency_severity


def monthly_kpi_dashboard(spark, raw_dir, store=None, write=True):
    """One wide row per month from loss ratio, processing lag and frequency."""
    lay = _report_layers(spark, raw_dir, materialize=RISK_AND_CLAIMS)
    df = gold.monthly_kpi_dashboard(lay.kpi_loss_ratio, lay.kpi_claim_processing_lag, lay.kpi_frequency_severity)
    return _publish(spark, df, "kpi_monthly_dashboard", store, write)


# Claims and payments ---------------------------------------------------------

def claims_development_triangle(spark, raw_dir):
    """Paid-loss development triangle by accident month."""
    lay = _report_layers(spark, raw_dir)
    return claims.claims_development_triangle(lay.bronze_claims, lay.bronze_payouts)


def claim_aging_open(spark, raw_dir, as_of=REPORT_AS_OF):
    """Open claims by type and age bucket on ``as_of`` (None: today)."""
    return claims.claim_aging_open(_report_layers(spark, raw_dir).fact_claims_lifecycle, as_of or dt.date.today())


def ultimate_claims_cost(spark, raw_dir, as_of=REPORT_AS_OF):
    """Final cost of each accident month's claims, projected from the payments known on ``as_of`` (None: today)."""
    lay = _report_layers(spark, raw_dir)
    return claims.ultimate_claims_cost(lay.bronze_claims, lay.bronze_payouts, as_of or dt.date.today())


def claims_by_storm_event(spark, raw_dir):
    """Storm months against normal months, by claim type."""
    lay = _report_layers(spark, raw_dir)
    return claims.claims_by_storm_event(lay.bronze_claims, lay.bronze_payouts)


def adjuster_note_keywords(spark, raw_dir):
    """Claims and amounts by word of the adjuster notes."""
    return claims.adjuster_note_keywords(_report_layers(spark, raw_dir).bronze_claims)


def fleet_exposure_report(spark, raw_dir):
    """Readings, miles and risk of each device on fleet policies."""
    lay = _report_layers(spark, raw_dir)
    return telematics.fleet_exposure_report(lay.bronze_policies, lay.bronze_iot_telematics)


def fleet_premium_allocation(spark, raw_dir):
    """Fleet premiums shared over the devices by miles and risk."""
    lay = _report_layers(spark, raw_dir)
    return pricing.fleet_premium_allocation(lay.bronze_policies, lay.bronze_iot_telematics)


def claim_incident_telematics(spark, raw_dir):
    """Claims beside their policy's readings around the incident."""
    lay = _report_layers(spark, raw_dir)
    return telematics.claim_incident_telematics(lay.bronze_claims, lay.bronze_iot_telematics)


def overpaid_claims(spark, raw_dir):
    """Claims paid more than claimed, each payment counted once."""
    lay = _report_layers(spark, raw_dir)
    return claims.overpaid_claims(lay.bronze_claims, lay.bronze_payouts)


def paid_claims_outside_cover(spark, raw_dir):
    """Paid claims whose incident lies outside the cover, with the reason."""
    return claims.paid_claims_outside_cover(_report_layers(spark, raw_dir).fact_claims_lifecycle)


def approx_claim_amount_quantiles(spark, raw_dir):
    """Sketch-based claim amount quantiles per claim type."""
    return claims.approx_claim_amount_quantiles(_report_layers(spark, raw_dir).bronze_claims)


def claim_reporting_delay(spark, raw_dir):
    """Incident-to-filing delay per claim type."""
    return claims.claim_reporting_delay(_report_layers(spark, raw_dir).bronze_claims)


def repeat_claimants(spark, raw_dir):
    """Policyholders with three or more incidents within one year."""
    return claims.repeat_claimants(_report_layers(spark, raw_dir).fact_claims_lifecycle)


def payment_method_monthly(spark, raw_dir):
    """Monthly payout volume and amount by payment method."""
    return claims.payment_method_monthly(_report_layers(spark, raw_dir).bronze_payouts)


def claim_settlement_survival(spark, raw_dir, as_of=BOOK_AS_OF):
    """How long claims of each type stay unsettled, as known on ``as_of`` (None: today)."""
    lay = _report_layers(spark, raw_dir)
    return reserving.claim_settlement_survival(lay.bronze_claims, lay.bronze_payouts, as_of or dt.date.today())


def reinsurance_recoveries(spark, raw_dir):
    """What an excess-of-loss reinsurer owes, payment by payment."""
    lay = _report_layers(spark, raw_dir)
    return reserving.reinsurance_recoveries(lay.bronze_claims, lay.bronze_payouts)


# Telematics ------------------------------------------------------------------

def approx_distinct_devices_monthly(spark, raw_dir):
    """Monthly readings with distinct device and policy estimates."""
    return telematics.approx_distinct_devices_monthly(_report_layers(spark, raw_dir).bronze_iot_telematics)


def approx_top_reading_policies(spark, raw_dir):
    """The twenty policies sending the most readings."""
    return telematics.top_reading_policies(_report_layers(spark, raw_dir).bronze_iot_telematics, 20)


def telematics_policy_summary(spark, raw_dir):
    """Driving summary and rule-based risk for every policy id in the feed."""
    return telematics.telematics_policy_summary(_report_layers(spark, raw_dir).bronze_iot_telematics)


def telematics_daily_driving(spark, raw_dir):
    """Daily driving per policy and device."""
    return telematics.telematics_daily_driving(_report_layers(spark, raw_dir).bronze_iot_telematics)


def odometer_rollbacks(spark, raw_dir):
    """Readings whose odometer went backwards."""
    return telematics.odometer_rollbacks(_report_layers(spark, raw_dir).bronze_iot_telematics)


def device_reporting_gaps(spark, raw_dir):
    """Silences of more than seven days per device."""
    return telematics.device_reporting_gaps(_report_layers(spark, raw_dir).bronze_iot_telematics)


def speeding_by_hour_of_day(spark, raw_dir):
    """Speeding and hard-braking shares per hour of day."""
    return telematics.speeding_by_hour_of_day(_report_layers(spark, raw_dir).bronze_iot_telematics)


def trip_sessions(spark, raw_dir):
    """Device trips split by thirty minutes of silence."""
    return telematics.trip_sessions(_report_layers(spark, raw_dir).bronze_iot_telematics)


def reading_lateness_profile(spark, raw_dir):
    """Arrival delay of readings by reading month."""
    return telematics.reading_lateness_profile(_report_layers(spark, raw_dir).bronze_iot_telematics)


def top_risky_policies(spark, raw_dir):
    """The 100 policies with the highest telematics risk score."""
    return telematics.top_risky_policies(_report_layers(spark, raw_dir).fact_policy_risk_profile, 100)


def premium_per_mile(spark, raw_dir):
    """Premium per 1,000 miles driven, ranked within policy type."""
    return telematics.premium_per_mile(_report_layers(spark, raw_dir, materialize=RISK).fact_policy_risk_profile)


# Portfolio -------------------------------------------------------------------

def customer_360(spark, raw_dir):
    """One summary row per current customer."""
    lay = _report_layers(spark, raw_dir, materialize=DIM_AND_RISK)
    return portfolio.customer_360(lay.dim_customers, lay.fact_policy_risk_profile, lay.fact_claims_lifecycle)


def _loss_ratio_by(spark, raw_dir, risk_key, claim_key, name):
    lay = _report_layers(spark, raw_dir, materialize=RISK)
    return portfolio.loss_ratio_by(lay.fact_policy_risk_profile, lay.fact_claims_lifecycle, risk_key, claim_key, name)


def loss_ratio_by_policy_type(spark, raw_dir):
    """Whole-period loss ratio per policy type."""
    return _loss_ratio_by(spark, raw_dir, F.col("policy_type"), F.col("policy_type"), "policy_type")


def loss_ratio_by_state(spark, raw_dir):
    """Whole-period loss ratio per customer state."""
    return _loss_ratio_by(spark, raw_dir, F.col("state"), F.col("state"), "state")


def loss_ratio_by_credit_band(spark, raw_dir):
    """Whole-period loss ratio per credit-score band."""
    return _loss_ratio_by(spark, raw_dir, credit_band("credit_score"), credit_band("credit_score"), "credit_band")


def loss_ratio_by_risk_category(spark, raw_dir):
    """Loss ratio and claim rate per telematics risk band."""
    lay = _report_layers(spark, raw_dir, materialize=RISK_AND_CLAIMS)
    return portfolio.loss_ratio_by_risk_category(lay.fact_policy_risk_profile, lay.fact_claims_lifecycle)


def credibility_loss_ratios(spark, raw_dir):
    """Loss ratios by state and policy type, drawn towards the whole book where they are uncertain."""
    lay = _report_layers(spark, raw_dir)
    return pricing.credibility_loss_ratios(
        pricing.segment_years(lay.fact_policy_risk_profile, lay.bronze_claims, lay.bronze_payouts))


def earned_premium_monthly(spark, raw_dir):
    """Premium earned per calendar month and policy type."""
    return portfolio.earned_premium_monthly(_report_layers(spark, raw_dir).bronze_policies)


def earned_loss_ratio_monthly(spark, raw_dir):
    """Monthly payments against premium earned day by day over each cover."""
    lay = _report_layers(spark, raw_dir)
    return portfolio.earned_loss_ratio_monthly(lay.bronze_policies, lay.bronze_payouts)


def policies_in_force_monthly(spark, raw_dir):
    """Policies in force at each month end, by policy type."""
    return portfolio.policies_in_force_monthly(_report_layers(spark, raw_dir).bronze_policies)


def multi_identity_customers(spark, raw_dir):
    """People under several customer ids with one name and birth date."""
    return portfolio.multi_identity_customers(_report_layers(spark, raw_dir).bronze_customers)


def customer_identity_clusters(spark, raw_dir):
    """Customer ids grouped into parties by name and birth date or address."""
    return portfolio.customer_identity_clusters(_report_layers(spark, raw_dir).bronze_customers)


def customer_master(spark, raw_dir, store=None):
    """One master record per person; publishes policies and claims under master ids."""
    lay = layers(spark, raw_dir)
    return customers.customer_master(lay.bronze_customers, lay.bronze_policies, lay.bronze_claims,
                                     store or TableStore.in_work_root(spark))


def renewal_run(spark, raw_dir, store=None, as_of=REPORT_AS_OF):
    """Offers for policies that end soon after ``as_of`` (None: today); each is published once, however often the job runs."""
    lay = _report_layers(spark, raw_dir)
    due = computed_once(renewals.due_renewals(lay.fact_policy_risk_profile, lay.bronze_policies, as_of or dt.date.today()))
    renewals.publish_offers(due, store or TableStore.in_work_root(spark))
    return due


def policy_renewal_chains(spark, raw_dir):
    """Successive policy terms linked into renewal chains."""
    return portfolio.policy_renewal_chains(_report_layers(spark, raw_dir).bronze_policies)


def policy_lapse_rates(spark, raw_dir):
    """Monthly terms ended and the share not renewed, by policy type."""
    return portfolio.policy_lapse_rates(_report_layers(spark, raw_dir).bronze_policies)


def coverage_gaps(spark, raw_dir):
    """Uncovered periods between two covered periods of a vehicle."""
    return portfolio.coverage_gaps(_report_layers(spark, raw_dir).bronze_policies)


def policy_overlaps_by_interval(spark, raw_dir):
    """Policies whose cover dates really overlap another of the same vehicle."""
    return portfolio.policy_overlaps_by_interval(_report_layers(spark, raw_dir).bronze_policies)


def policy_customer_as_of_start(spark, raw_dir):
    """Each policy with the customer version valid on its start date."""
    lay = _report_layers(spark, raw_dir)
    return portfolio.policy_customer_as_of_start(lay.bronze_policies, lay.dim_customers)


# Data quality ----------------------------------------------------------------

def feed_quality_report(spark, raw_dir):
    """Flagged, clear and unknown counts per feed and quality flag."""
    lay = layers(spark, raw_dir)
    return quality.feed_quality_report({
        "policyholders": lay.bronze_customers, "policies": lay.bronze_policies, "claims": lay.bronze_claims,
        "payouts": lay.bronze_payouts, "iot_telematics": lay.bronze_iot_telematics,
    })


def duplicate_key_report(spark, raw_dir):
    """Repeated and conflicting keys per raw feed."""
    lay = layers(spark, raw_dir)
    return quality.duplicate_key_report({f: lay.raw(f) for f in quality.FEED_KEYS})


def orphan_records_report(spark, raw_dir):
    """Every dangling reference across the feeds."""
    lay = _report_layers(spark, raw_dir)
    return quality.orphan_records_report({f: lay.raw(f) for f in FEEDS}, lay.dim_customers)


def quarantine_invalid_rows(spark, raw_dir, store=None):
    """Publish a clean and a quarantine table of each typed feed; returns the quarantined rows, counted by reason."""
    lay = layers(spark, raw_dir)
    return quality.quarantine_invalid_rows(
        {feed: getattr(lay, table) for feed, table in BRONZE_OF_FEED.items()}, store or TableStore.in_work_root(spark))


def loss_ratio_reconciliation(spark, raw_dir):
    """Premium, payments and reserves from the feeds to the monthly loss ratio, step by step."""
    lay = _report_layers(spark, raw_dir, materialize=RISK_AND_CLAIMS)
    return quality.loss_ratio_reconciliation(lay.bronze_policies, lay.bronze_claims, lay.bronze_payouts,
                                             lay.fact_policy_risk_profile, lay.fact_claims_lifecycle, lay.kpi_loss_ratio)


def ingest_json_feeds(spark, raw_dir, store=None):
    """Load a folder of JSON-lines feeds with text identifiers into bronze tables; returns line counts per feed."""
    prepare(spark)
    return ingest.ingest_json_feeds(spark, raw_dir, store or _run_store(spark, "ingest_json_feeds"), REPORT_RULES)


# Incremental and whole-stack jobs ----------------------------------------------

def _run_store(spark: SparkSession, label: str) -> TableStore:
    """A table store of its own for one run, inside the shared work folder and outside the catalog."""
    return TableStore(spark, f"{work_root(spark)}/{label}/{uuid.uuid4().hex}", register=False)


def refresh_all_layers(spark, raw_dir, store=None, rules=REPORT_RULES):
    """Rebuild the twelve layer tables in dependency order; returns row counts."""
    prepare(spark)
    return refresh.refresh_all_layers(spark, raw_dir, store or TableStore.in_work_root(spark), rules)


def erase_customers(spark, raw_dir, asked, store=None, feeds_dir=None):
    """Erase the customers whose ids are in ``asked`` from all feeds and tables; returns row counts per feed.

    By default the clean feeds and tables get a new folder in the shared work folder.
    """
    prepare(spark)
    store = store or _run_store(spark, "erase_customers")
    return customers.erase_customers(spark, raw_dir, asked, store, feeds_dir or f"{store.root}/feeds", REPORT_RULES)


UPSERT_CUTOFF = "2023-07-01 00:00:00"
MERGE_CUTOFF = "2024-01-01 00:00:00"


def upsert_dim_customers(spark, raw_dir, store=None):
    """Build the dimension from changes before the cutoff, then merge the rest."""
    lay = layers(spark, raw_dir)
    store = store or _run_store(spark, "upsert_dim_customers")
    cutoff = F.to_timestamp(F.lit(UPSERT_CUTOFF))
    early = F.col("updated_at").isNull() | (F.col("updated_at") < cutoff)
    changes = lay.bronze_customers
    store.write(silver.dim_customers(changes.filter(early), REPORT_RULES), "dim_customers",
                silver.COMMENTS["dim_customers"])
    incremental.upsert_dim_customers(store, changes.filter(~early), REPORT_RULES)
    return incremental.upsert_dim_customers(store, changes.filter(~early), REPORT_RULES)


def merge_claims_lifecycle_incremental(spark, raw_dir, store=None):
    """Build the claims fact from the first batch, then merge the second (twice)."""
    lay = layers(spark, raw_dir, materialize=RISK)
    store = store or _run_store(spark, "merge_claims_lifecycle")
    cutoff = F.to_timestamp(F.lit(MERGE_CUTOFF))
    claims_first = F.col("filed_date").isNull() | (F.col("filed_date").cast("timestamp") < cutoff)
    paid_first = F.col("received_at") < cutoff
    risk = lay.fact_policy_risk_profile
    claim_rows, payouts = lay.bronze_claims, lay.bronze_payouts
    incremental.start_claims_lifecycle(store, claim_rows.filter(claims_first), risk, payouts.filter(paid_first),
                                       "first")
    incremental.merge_claims_lifecycle(store, claim_rows.filter(~claims_first), risk, payouts.filter(~paid_first),
                                       "second")
    merged = incremental.merge_claims_lifecycle(store, claim_rows.filter(~claims_first), risk,
                                                payouts.filter(~paid_first), "second")
    return merged.select("claim_id", "policy_id", "status", "total_amount_paid", "last_payment_date",
                         "is_valid_claim")


# Streaming ------------------------------------------------------------------------

# Each job keeps its table, state and progress in ``folder`` and goes on from
# there when it is given the same folder again.  Without one, it starts anew in
# a folder of its own under the shared work folder.

def _stream_dirs(spark: SparkSession, label: str, folder: str | None) -> tuple[str, str]:
    """Output and checkpoint folders of one stream."""
    base = folder.rstrip("/") if folder else f"{work_root(spark)}/{label}/{uuid.uuid4().hex}"
    return f"{base}/table", f"{base}/checkpoint"


def stream_bronze_iot_telematics(spark, raw_dir, folder=None):
    """Append-only stream of typed telematics readings into the bronze table."""
    out, ckpt = _stream_dirs(prepare(spark), "stream_bronze_iot_telematics", folder)
    return streaming.ingest_bronze(spark, raw_dir, "iot_telematics", out, ckpt)


def stream_bronze_payouts(spark, raw_dir, folder=None):
    """Append-only stream of typed payouts into the bronze table."""
    out, ckpt = _stream_dirs(prepare(spark), "stream_bronze_payouts", folder)
    return streaming.ingest_bronze(spark, raw_dir, "payouts", out, ckpt)


def stream_speeding_windows_hourly(spark, raw_dir, folder=None):
    """Hourly per-policy counts from the reading stream, readings up to a day late."""
    out, ckpt = _stream_dirs(prepare(spark), "stream_speeding_windows_hourly", folder)
    return streaming.stream_speeding_windows_hourly(spark, raw_dir, out, ckpt)


def stream_late_arrival_monitor(spark, raw_dir, folder=None):
    """Per arrival hour feed-health counts from the reading stream."""
    out, ckpt = _stream_dirs(prepare(spark), "stream_late_arrival_monitor", folder)
    return streaming.stream_late_arrival_monitor(spark, raw_dir, out, ckpt)


def stream_trip_sessions(spark, raw_dir, folder=None):
    """Per-device trips from the reading stream, readings up to two hours late."""
    out, ckpt = _stream_dirs(prepare(spark), "stream_trip_sessions", folder)
    return streaming.stream_trip_sessions(spark, raw_dir, out, ckpt)


def stream_payout_totals(spark, raw_dir, folder=None):
    """Per-claim payout totals kept current from the payment stream."""
    out, ckpt = _stream_dirs(prepare(spark), "stream_payout_totals", folder)
    return streaming.stream_payout_totals(spark, raw_dir, out, ckpt)


def stream_policy_risk_running(spark, raw_dir, folder=None):
    """Running per-policy driving summary and risk from the reading stream."""
    out, ckpt = _stream_dirs(prepare(spark), "stream_policy_risk_running", folder)
    return streaming.stream_policy_risk_running(spark, raw_dir, out, ckpt)


# Learned models ---------------------------------------------------------------------

def claim_frequency_model(spark, raw_dir):
    """Expected annual claim count per policy from a Poisson model."""
    lay = _report_layers(spark, raw_dir, materialize=RISK_AND_CLAIMS)
    return models.claim_frequency_model(lay.fact_policy_risk_profile, lay.fact_claims_lifecycle)


def driving_style_clusters(spark, raw_dir):
    """Policies grouped into driving styles by k-means on daily driving."""
    return models.driving_style_clusters(
        telematics.telematics_daily_driving(_report_layers(spark, raw_dir).bronze_iot_telematics))


def open_claim_cost_model(spark, raw_dir):
    """Expected cost of open claims, learned from settled ones."""
    lay = _report_layers(spark, raw_dir)
    return models.open_claim_cost_model(lay.bronze_claims, lay.bronze_payouts)
