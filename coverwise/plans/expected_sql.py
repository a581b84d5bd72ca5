"""Independent DuckDB SQL for the layer tables, used to check the Spark plans.

Each constant is one SELECT over the raw feeds registered as views under
their feed names (policyholders, policies, claims, payouts, iot_telematics).
It restates each table's rules in plain SQL: every date layout is guarded by
a regular expression for its exact shape, numbers by a regular expression for
a signed decimal, and ties are broken in the same column order as the plans.
"""

from __future__ import annotations

import re

# Date and time layouts in order of precedence.
DATES = ("%Y-%m-%d", "%d-%m-%Y", "%m/%d/%Y", "%Y/%m/%d", "%d/%m/%Y")
INCIDENT_DATES = ("%Y-%m-%d", "%d-%m-%Y", "%m-%j-%Y", "%m/%d/%Y", "%Y/%m/%d", "%d/%m/%Y")
MONTH_DAY_DATES = ("%Y-%m-%d", "%d-%m-%Y", "%m-%d-%Y", "%m/%d/%Y", "%Y/%m/%d", "%d/%m/%Y")
UPDATE_TIMES = (
    "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d %H:%M:%S.%g", "%Y-%m-%dT%H:%M:%S.%g", "%d-%m-%Y %H:%M:%S",
    "%m/%d/%Y %H:%M:%S", "%Y/%m/%d %H:%M:%S", "%d/%m/%Y %H:%M:%S", "%Y-%m-%d %H:%M", "%d-%m-%Y %H:%M", "%m/%d/%Y %H:%M",
    "%Y/%m/%d %H:%M", "%d/%m/%Y %H:%M")
READING_TIMES = ("%Y-%m-%d %H:%M:%S", "%d-%m-%Y %H:%M:%S", "%m/%d/%Y %H:%M:%S", "%Y/%m/%d %H:%M:%S", "%d/%m/%Y %H:%M:%S",
                 "%Y-%m-%dT%H:%M:%S")
ISO_TIME = r"\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?"
NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def _shape(layout: str) -> str:
    """The exact digits and signs of a text in this layout."""
    digits = {"%Y": r"\d{4}", "%g": r"\d{3}", ".": r"\."}
    return re.sub(r"%\w|\.", lambda part: digits.get(part[0], r"\d{2}"), layout)


def _one_date(col: str, layout: str) -> str:
    if layout == "%m-%j-%Y":
        # Month, then day of the year: valid only if that day falls in the month.
        parts = f"regexp_extract({col}, '^(\\d{{2}})-(\\d{{2,3}})-(\\d{{4}})$', ['m', 'doy', 'y'])"
        day = f"(make_date(CAST({parts}.y AS INTEGER), 1, 1) + CAST({parts}.doy AS INTEGER) - 1)"
        return (f"CASE WHEN regexp_full_match({col}, '\\d{{2}}-\\d{{2,3}}-\\d{{4}}') AND CAST({parts}.doy AS INTEGER) >= 1 "
                f"AND month({day}) = CAST({parts}.m AS INTEGER) AND year({day}) = CAST({parts}.y AS INTEGER) THEN {day} END")
    return f"CASE WHEN regexp_full_match({col}, '{_shape(layout)}') THEN CAST(try_strptime({col}, '{layout}') AS DATE) END"


def date_sql(col: str, formats=DATES) -> str:
    return "coalesce(" + ", ".join(_one_date(col, f) for f in formats) + ")"


def timestamp_sql(col: str, formats) -> str:
    attempts = [
        f"CASE WHEN regexp_full_match({col}, '{_shape(f)}') "
        f"THEN try_strptime({col}, '{f}') END"
        for f in formats
    ]
    zoned = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)"
    attempts.append(
        f"CASE WHEN regexp_full_match({col}, '{ISO_TIME}') THEN "
        f"CASE WHEN regexp_full_match({col}, '{zoned}') "
        f"THEN timezone('UTC', try_cast({col} AS TIMESTAMPTZ)) "
        f"ELSE try_cast({col} AS TIMESTAMP) END END"
    )
    return "coalesce(" + ", ".join(attempts) + ")"


def number_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}), '{NUMBER}') "
            f"THEN try_cast(trim({col}) AS DOUBLE) END")


def flag_sql(col: str) -> str:
    return (f"CASE WHEN lower(trim({col})) IN ('true', 't', 'yes', 'y', '1') THEN true "
            f"WHEN lower(trim({col})) IN ('false', 'f', 'no', 'n', '0') THEN false END")


def initcap_sql(col: str) -> str:
    return (f"array_to_string(list_transform(string_split(lower({col}), ' '), "
            f"lambda w: upper(w[1:1]) || w[2:]), ' ')")


def address_sql(col: str) -> str:
    fields = ", ".join(
        f"{k} := CASE WHEN json_valid({col}) AND json_type({col}) = 'OBJECT' "
        f"THEN json_extract_string({col}, '$.{k}') END"
        for k in ("street", "city", "state", "zip")
    )
    return f"CASE WHEN {col} IS NULL OR trim({col}) = '' THEN NULL ELSE struct_pack({fields}) END"


BRONZE_CTES = f"""
bronze_customers_typed AS (
  SELECT customer_id, name, {date_sql('dob')} AS dob,
    {timestamp_sql('updated_at', UPDATE_TIMES)} AS updated_at,
    try_cast(trunc({number_sql('credit_score')}) AS INTEGER) AS credit_score,
    occupation, address, source_system, {address_sql('address')} AS address_struct
  FROM policyholders),
bronze_customers AS (
  SELECT *, count(*) OVER (PARTITION BY customer_id) > 1 AS is_duplicate_customer,
    (credit_score < 300 OR credit_score > 850) AS invalid_credit_score,
    (dob IS NULL AND updated_at IS NOT NULL) AS invalid_dob,
    (address_struct IS NULL AND address IS NOT NULL) AS invalid_address_json
  FROM bronze_customers_typed),
bronze_policies_typed AS (
  SELECT policy_id, customer_id, vehicle_id, upper(policy_type) AS policy_type,
    {date_sql('start_date')} AS start_date, {date_sql('end_date')} AS end_date,
    {number_sql('premium_amount')} AS premium_amount, {number_sql('coverage_limit')} AS coverage_limit, status
  FROM policies),
bronze_policies AS (
  SELECT *, count(*) OVER (PARTITION BY policy_id) > 1 AS is_duplicate_policy,
    premium_amount < 0 AS invalid_premium_amount, coverage_limit < 0 AS invalid_coverage_limit,
    (start_date IS NULL OR (end_date IS NOT NULL AND start_date > end_date)) AS invalid_policy_dates,
    count(*) OVER (PARTITION BY customer_id, vehicle_id) > 1 AS has_overlapping_policies
  FROM bronze_policies_typed),
bronze_claims_typed AS (
  SELECT claim_id, policy_id, customer_id, {date_sql('incident_date', INCIDENT_DATES)} AS incident_date,
    {date_sql('filed_date')} AS filed_date, {number_sql('claim_amount')} AS claim_amount,
    upper(status) AS status, upper(claim_type) AS claim_type, notes
  FROM claims),
bronze_claims AS (
  SELECT *, count(*) OVER (PARTITION BY claim_id) > 1 AS is_duplicate_claim,
    claim_amount < 0 AS invalid_claim_amount,
    (incident_date IS NULL AND filed_date IS NOT NULL) AS invalid_incident_date
  FROM bronze_claims_typed),
bronze_payouts AS (
  SELECT *, amount_paid < 0 AS invalid_amount_paid, payment_date IS NULL AS invalid_payment_date
  FROM (SELECT payment_id, claim_id, {date_sql('payment_date')} AS payment_date,
          {number_sql('amount_paid')} AS amount_paid, upper(payment_method) AS payment_method,
          timezone('UTC', received_at) AS received_at FROM payouts)),
bronze_iot_telematics AS (
  SELECT *, speed < 0 AS invalid_speed, mileage < 0 AS invalid_mileage, "timestamp" IS NULL AS invalid_timestamp
  FROM (SELECT policy_id, device_id, {timestamp_sql('"timestamp"', READING_TIMES)} AS "timestamp",
          CAST(speed AS DOUBLE) AS speed, CAST(mileage AS DOUBLE) AS mileage,
          {flag_sql('hard_braking_event')} AS hard_braking_event, timezone('UTC', received_at) AS received_at
        FROM iot_telematics))"""

SILVER_CTES = BRONZE_CTES + f""",
dim_clean AS (
  SELECT customer_id, name, dob,
    coalesce(address_struct.street, 'UNKNOWN') AS street, coalesce(address_struct.city, 'UNKNOWN') AS city,
    coalesce(address_struct.state, 'UNKNOWN') AS state, coalesce(address_struct.zip, 'UNKNOWN') AS zip_code,
    CASE WHEN credit_score BETWEEN 300 AND 850 THEN credit_score END AS credit_score,
    coalesce({initcap_sql('trim(occupation)')}, 'UNKNOWN') AS occupation_clean,
    coalesce(updated_at, CAST(dob AS TIMESTAMP)) AS updated_at, lower(trim(name)) AS name_key
  FROM bronze_customers WHERE name IS NOT NULL),
dim_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY name_key, dob ORDER BY updated_at DESC NULLS LAST,
      customer_id DESC NULLS LAST, name DESC NULLS LAST, dob DESC NULLS LAST, street DESC NULLS LAST,
      city DESC NULLS LAST, state DESC NULLS LAST, zip_code DESC NULLS LAST, credit_score DESC NULLS LAST,
      occupation_clean DESC NULLS LAST) AS rn
    FROM dim_clean) WHERE rn = 1),
dim_customers AS (
  SELECT customer_id, name, dob, street, city, state, zip_code, credit_score, occupation_clean,
    updated_at AS valid_from, valid_to, valid_to IS NULL AS is_current
  FROM (SELECT *, lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at ASC NULLS FIRST,
          name ASC NULLS FIRST, dob ASC NULLS FIRST, street ASC NULLS FIRST, city ASC NULLS FIRST,
          state ASC NULLS FIRST, zip_code ASC NULLS FIRST, credit_score ASC NULLS FIRST,
          occupation_clean ASC NULLS FIRST) AS valid_to
        FROM dim_latest)),
telematics_summary AS (
  SELECT policy_id, max(mileage) - min(mileage) AS total_miles_driven,
    count(*) FILTER (WHERE hard_braking_event) AS hard_braking_count,
    count(*) FILTER (WHERE speed > 80) AS speeding_events_count
  FROM bronze_iot_telematics GROUP BY policy_id),
fact_policy_risk_profile AS (
  SELECT *, CASE WHEN risk_score <= 2 THEN 'LOW' WHEN risk_score <= 5 THEN 'MEDIUM' ELSE 'HIGH' END AS risk_category
  FROM (
    SELECT p.policy_id, p.customer_id, p.vehicle_id, p.policy_type, p.start_date, p.end_date,
      CASE WHEN p.premium_amount > 0 THEN p.premium_amount END AS premium_amount,
      CASE WHEN p.coverage_limit > 0 THEN p.coverage_limit END AS coverage_limit,
      p.status, p.is_duplicate_policy, p.invalid_premium_amount, p.invalid_coverage_limit,
      p.invalid_policy_dates, p.has_overlapping_policies,
      d.name, d.dob, d.street, d.city, d.state, d.zip_code, d.credit_score, d.occupation_clean,
      d.valid_from, d.valid_to, d.is_current,
      t.total_miles_driven, CAST(coalesce(t.hard_braking_count, 0) AS BIGINT) AS hard_braking_count,
      CAST(coalesce(t.speeding_events_count, 0) AS BIGINT) AS speeding_events_count,
      CASE WHEN t.total_miles_driven > 0
        THEN (coalesce(t.hard_braking_count, 0) + coalesce(t.speeding_events_count, 0)) / (t.total_miles_driven / 100)
        ELSE 0.0 END AS risk_score
    FROM bronze_policies p
    JOIN (SELECT * FROM dim_customers WHERE is_current) d ON p.customer_id = d.customer_id
    LEFT JOIN telematics_summary t ON p.policy_id = t.policy_id)),
payout_totals AS (
  SELECT claim_id, sum(amount_paid) AS total_amount_paid, max(payment_date) AS last_payment_date
  FROM bronze_payouts GROUP BY claim_id),
fact_claims_lifecycle AS (
  SELECT c.claim_id, c.policy_id, c.customer_id, c.incident_date, c.filed_date, c.claim_amount,
    coalesce(CASE WHEN c.status = 'CLOSED' AND t.last_payment_date > c.filed_date THEN 'REOPENED'
                  ELSE c.status END, 'OPEN') AS status,
    c.claim_type, c.notes, c.is_duplicate_claim, c.invalid_claim_amount, c.invalid_incident_date,
    r.customer_id AS policy_customer_id, r.vehicle_id, r.policy_type, r.start_date, r.end_date,
    r.premium_amount, r.coverage_limit, r.status AS policy_status, r.is_duplicate_policy,
    r.invalid_premium_amount, r.invalid_coverage_limit, r.invalid_policy_dates, r.has_overlapping_policies,
    r.name, r.dob, r.street, r.city, r.state, r.zip_code, r.credit_score, r.occupation_clean,
    r.valid_from, r.valid_to, r.is_current, r.total_miles_driven, r.hard_braking_count,
    r.speeding_events_count, r.risk_score, r.risk_category,
    coalesce(t.total_amount_paid, 0.0) AS total_amount_paid, t.last_payment_date,
    coalesce(c.incident_date >= r.start_date AND (r.end_date IS NULL OR c.incident_date <= r.end_date), false)
      AS is_valid_claim
  FROM bronze_claims c
  JOIN fact_policy_risk_profile r ON c.policy_id = r.policy_id
  LEFT JOIN payout_totals t ON c.claim_id = t.claim_id)"""

BRONZE_CUSTOMERS = f"WITH {BRONZE_CTES}\nSELECT * FROM bronze_customers"
BRONZE_POLICIES = f"WITH {BRONZE_CTES}\nSELECT * FROM bronze_policies"
BRONZE_CLAIMS = f"WITH {BRONZE_CTES}\nSELECT * FROM bronze_claims"
BRONZE_PAYOUTS = f"WITH {BRONZE_CTES}\nSELECT * FROM bronze_payouts"
BRONZE_IOT_TELEMATICS = f"WITH {BRONZE_CTES}\nSELECT * FROM bronze_iot_telematics"
DIM_CUSTOMERS = f"WITH {SILVER_CTES}\nSELECT * FROM dim_customers"
FACT_POLICY_RISK_PROFILE = f"WITH {SILVER_CTES}\nSELECT * FROM fact_policy_risk_profile"
FACT_CLAIMS_LIFECYCLE = f"WITH {SILVER_CTES}\nSELECT * FROM fact_claims_lifecycle"

_MONTH = "CAST(date_trunc('month', {}) AS TIMESTAMP)"

LOSS_RATIO_CTES = SILVER_CTES + f""",
premiums AS (
  SELECT {_MONTH.format('start_date')} AS month, sum(premium_amount) AS total_premiums_collected
  FROM fact_policy_risk_profile WHERE start_date IS NOT NULL AND premium_amount IS NOT NULL GROUP BY 1),
paid AS (
  SELECT {_MONTH.format('last_payment_date')} AS month, sum(total_amount_paid) AS total_claims_paid
  FROM fact_claims_lifecycle WHERE status = 'CLOSED' AND last_payment_date IS NOT NULL GROUP BY 1),
reserved AS (
  SELECT {_MONTH.format('filed_date')} AS month, sum(claim_amount) AS claims_reserved
  FROM fact_claims_lifecycle WHERE status IN ('OPEN', 'REOPENED') AND filed_date IS NOT NULL GROUP BY 1)"""

KPI_LOSS_RATIO = f"""WITH {LOSS_RATIO_CTES},
base AS (
  SELECT p.month, p.total_premiums_collected, coalesce(pd.total_claims_paid, 0.0) AS total_claims_paid,
    coalesce(r.claims_reserved, 0.0) AS claims_reserved
  FROM premiums p LEFT JOIN paid pd ON p.month = pd.month LEFT JOIN reserved r ON p.month = r.month),
ratio AS (
  SELECT *, CASE WHEN total_premiums_collected > 0
    THEN (total_claims_paid + claims_reserved) / total_premiums_collected * 100 ELSE 0.0 END AS loss_ratio_percentage
  FROM base)
SELECT *, CASE WHEN loss_ratio_percentage > 300 THEN 'EXTREME' WHEN loss_ratio_percentage > 150 THEN 'HIGH'
  ELSE 'NORMAL' END AS loss_ratio_flag
FROM ratio"""

KPI_LOSS_RATIO_ALL_MONTHS = f"""WITH {LOSS_RATIO_CTES},
months AS (SELECT month FROM premiums UNION SELECT month FROM paid UNION SELECT month FROM reserved),
base AS (
  SELECT m.month, p.total_premiums_collected, coalesce(pd.total_claims_paid, 0.0) AS total_claims_paid,
    coalesce(r.claims_reserved, 0.0) AS claims_reserved
  FROM months m LEFT JOIN premiums p ON m.month = p.month LEFT JOIN paid pd ON m.month = pd.month
  LEFT JOIN reserved r ON m.month = r.month),
ratio AS (
  SELECT *, CASE WHEN total_premiums_collected > 0
    THEN (total_claims_paid + claims_reserved) / total_premiums_collected * 100 END AS loss_ratio_percentage
  FROM base)
SELECT *, CASE WHEN loss_ratio_percentage > 300 THEN 'EXTREME' WHEN loss_ratio_percentage > 150 THEN 'HIGH'
  WHEN loss_ratio_percentage IS NOT NULL THEN 'NORMAL' END AS loss_ratio_flag
FROM ratio"""


def _lag_sql(lifecycle: str) -> str:
    return f"""
SELECT month, count(*) AS total_claims_processed, avg(processing_days) AS avg_processing_days,
  CAST(quantile_disc(processing_days, 0.5) AS INTEGER) AS median_processing_days,
  count(*) FILTER (WHERE processing_days <= 30) AS claims_processed_within_30_days,
  count(*) FILTER (WHERE processing_days > 60) AS claims_processed_over_60_days
FROM (SELECT {_MONTH.format('filed_date')} AS month,
        CAST(date_diff('day', filed_date, last_payment_date) AS INTEGER) AS processing_days
      FROM {lifecycle}
      WHERE status = 'CLOSED' AND filed_date IS NOT NULL AND last_payment_date IS NOT NULL)
WHERE processing_days >= 0
GROUP BY month"""


KPI_CLAIM_PROCESSING_LAG = f"WITH {SILVER_CTES}" + _lag_sql("fact_claims_lifecycle")

KPI_CLAIM_PROCESSING_LAG_NO_REOPEN = f"""WITH {SILVER_CTES},
lifecycle_no_reopen AS (
  SELECT c.claim_id, coalesce(c.status, 'OPEN') AS status, c.filed_date, t.last_payment_date
  FROM bronze_claims c JOIN fact_policy_risk_profile r ON c.policy_id = r.policy_id
  LEFT JOIN payout_totals t ON c.claim_id = t.claim_id)""" + _lag_sql("lifecycle_no_reopen")

_ACTIVE = """
active AS (
  SELECT r.* FROM fact_policy_risk_profile r
  JOIN (SELECT customer_id FROM dim_customers WHERE is_current) c ON r.customer_id = c.customer_id
  WHERE r.end_date IS NULL OR r.end_date > DATE '2024-06-30'),
gap AS (
  SELECT *, CASE risk_category WHEN 'LOW' THEN 400 WHEN 'MEDIUM' THEN 650 ELSE 1150 END AS expected_premium_midpoint,
    (CASE risk_category WHEN 'LOW' THEN 400 WHEN 'MEDIUM' THEN 650 ELSE 1150 END) - premium_amount
      AS premium_leakage_amount
  FROM active)"""

KPI_PREMIUM_LEAKAGE_ANALYSIS = f"""WITH {SILVER_CTES},{_ACTIVE},
p25 AS (SELECT policy_type, quantile_disc(premium_amount, 0.25) AS p25 FROM active GROUP BY policy_type)
SELECT g.policy_id, g.customer_id, g.risk_score, g.risk_category, g.premium_amount, g.premium_leakage_amount,
  g.expected_premium_midpoint,
  CASE WHEN g.premium_leakage_amount > 0 THEN 'Increase Premium on Renewal' ELSE 'Review Policy' END AS recommendation
FROM gap g LEFT JOIN p25 q ON g.policy_type IS NOT DISTINCT FROM q.policy_type
WHERE (g.risk_category = 'HIGH' AND g.premium_amount <= q.p25) OR (g.risk_score > 5 AND g.premium_amount < 500)"""

KPI_PREMIUM_LEAKAGE_EXACT = KPI_PREMIUM_LEAKAGE_ANALYSIS

PREMIUM_GAP_ALL_ACTIVE_POLICIES = f"""WITH {SILVER_CTES},{_ACTIVE}
SELECT policy_id, customer_id, policy_type, risk_score, risk_category, premium_amount, premium_leakage_amount,
  expected_premium_midpoint,
  CASE WHEN premium_leakage_amount > 0 THEN 'Increase Premium on Renewal' ELSE 'Review Policy' END AS recommendation
FROM gap"""

FREQUENCY_CTES = SILVER_CTES + f""",
exposure AS (
  SELECT {_MONTH.format('start_date')} AS month, policy_type, count(DISTINCT policy_id) AS total_policies
  FROM fact_policy_risk_profile WHERE start_date IS NOT NULL AND policy_type IS NOT NULL GROUP BY 1, 2),
severity AS (
  SELECT {_MONTH.format('incident_date')} AS month, policy_type, count(*) AS total_claims,
    avg(claim_amount) AS avg_claim_amount, quantile_disc(claim_amount, 0.5) AS median_claim_amount
  FROM fact_claims_lifecycle WHERE is_valid_claim AND incident_date IS NOT NULL AND policy_type IS NOT NULL
  GROUP BY 1, 2)"""

KPI_FREQUENCY_SEVERITY = f"""WITH {FREQUENCY_CTES}
SELECT e.month, e.policy_type, e.total_policies, coalesce(s.total_claims, 0) AS total_claims,
  coalesce(s.avg_claim_amount, 0.0) AS avg_claim_amount, coalesce(s.median_claim_amount, 0.0) AS median_claim_amount,
  CASE WHEN e.total_policies > 0 THEN coalesce(s.total_claims, 0) / e.total_policies * 1000 ELSE 0.0 END
    AS claims_per_1000_policies
FROM exposure e LEFT JOIN severity s ON e.month = s.month AND e.policy_type = s.policy_type"""

KPI_FREQUENCY_SEVERITY_ALL_MONTHS = f"""WITH {FREQUENCY_CTES}
SELECT coalesce(e.month, s.month) AS month, coalesce(e.policy_type, s.policy_type) AS policy_type,
  coalesce(e.total_policies, 0) AS total_policies, coalesce(s.total_claims, 0) AS total_claims,
  coalesce(s.avg_claim_amount, 0.0) AS avg_claim_amount, coalesce(s.median_claim_amount, 0.0) AS median_claim_amount,
  CASE WHEN e.total_policies > 0 THEN coalesce(s.total_claims, 0) / e.total_policies * 1000 END
    AS claims_per_1000_policies
FROM exposure e FULL JOIN severity s ON e.month = s.month AND e.policy_type = s.policy_type"""

MONTHLY_KPI_DASHBOARD = f"""WITH {FREQUENCY_CTES},
loss_base AS (
  SELECT p.month, p.total_premiums_collected,
    CASE WHEN p.total_premiums_collected > 0 THEN (coalesce(pd.total_claims_paid, 0.0)
      + coalesce(r.claims_reserved, 0.0)) / p.total_premiums_collected * 100 ELSE 0.0 END AS loss_ratio_percentage
  FROM (SELECT {_MONTH.format('start_date')} AS month, sum(premium_amount) AS total_premiums_collected
        FROM fact_policy_risk_profile WHERE start_date IS NOT NULL AND premium_amount IS NOT NULL GROUP BY 1) p
  LEFT JOIN (SELECT {_MONTH.format('last_payment_date')} AS month, sum(total_amount_paid) AS total_claims_paid
        FROM fact_claims_lifecycle WHERE status = 'CLOSED' AND last_payment_date IS NOT NULL GROUP BY 1) pd
    ON p.month = pd.month
  LEFT JOIN (SELECT {_MONTH.format('filed_date')} AS month, sum(claim_amount) AS claims_reserved
        FROM fact_claims_lifecycle WHERE status IN ('OPEN', 'REOPENED') AND filed_date IS NOT NULL GROUP BY 1) r
    ON p.month = r.month),
loss AS (
  SELECT *, CASE WHEN loss_ratio_percentage > 300 THEN 'EXTREME' WHEN loss_ratio_percentage > 150 THEN 'HIGH'
    ELSE 'NORMAL' END AS loss_ratio_flag FROM loss_base),
lag AS ({_lag_sql('fact_claims_lifecycle')}),
freq AS (
  SELECT e.month, sum(e.total_policies) AS total_policies, sum(coalesce(s.total_claims, 0)) AS total_claims
  FROM exposure e LEFT JOIN severity s ON e.month = s.month AND e.policy_type = s.policy_type GROUP BY e.month),
months AS (SELECT month FROM loss UNION SELECT month FROM lag UNION SELECT month FROM freq)
SELECT m.month, l.total_premiums_collected, l.loss_ratio_percentage, l.loss_ratio_flag,
  CAST(coalesce(g.total_claims_processed, 0) AS BIGINT) AS total_claims_processed,
  CAST(coalesce(f.total_policies, 0) AS BIGINT) AS total_policies,
  CAST(coalesce(f.total_claims, 0) AS BIGINT) AS total_claims,
  CASE WHEN coalesce(f.total_policies, 0) > 0 THEN coalesce(f.total_claims, 0) / f.total_policies * 1000 END
    AS claims_per_1000_policies
FROM months m LEFT JOIN loss l ON m.month = l.month LEFT JOIN lag g ON m.month = g.month
LEFT JOIN freq f ON m.month = f.month"""

_FIRST_PAYMENTS = """
first_payments AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY received_at) AS rn
                 FROM bronze_payouts WHERE {cond}) WHERE rn = 1)"""

CLAIMS_DEVELOPMENT_TRIANGLE = f"""WITH {BRONZE_CTES},
{_FIRST_PAYMENTS.format(cond='payment_date IS NOT NULL AND amount_paid IS NOT NULL').strip()},
accident AS (
  SELECT claim_id, {_MONTH.format('min(incident_date)')} AS accident_month
  FROM bronze_claims WHERE claim_id IS NOT NULL AND incident_date IS NOT NULL GROUP BY claim_id),
cells AS (
  SELECT a.accident_month,
    greatest(0, (year(p.payment_date) - year(a.accident_month)) * 12 + month(p.payment_date)
      - month(a.accident_month)) AS dev_month,
    sum(p.amount_paid) AS paid_in_period, count(*) AS payment_count
  FROM first_payments p JOIN accident a ON p.claim_id = a.claim_id GROUP BY 1, 2),
grid AS (
  SELECT accident_month, unnest(generate_series(0, max(dev_month))) AS dev_month FROM cells GROUP BY accident_month)
SELECT g.accident_month, CAST(g.dev_month AS INTEGER) AS dev_month, coalesce(c.paid_in_period, 0.0) AS paid_in_period,
  sum(coalesce(c.paid_in_period, 0.0)) OVER (PARTITION BY g.accident_month ORDER BY g.dev_month
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_paid,
  CAST(coalesce(c.payment_count, 0) AS BIGINT) AS payment_count
FROM grid g LEFT JOIN cells c ON g.accident_month = c.accident_month AND g.dev_month = c.dev_month"""

CLAIM_AGING_OPEN = f"""WITH {SILVER_CTES},
per_claim AS (
  SELECT claim_type, claim_id, max(claim_amount) AS claim_amount, min(filed_date) AS filed_date
  FROM fact_claims_lifecycle WHERE status IN ('OPEN', 'REOPENED') AND filed_date <= DATE '2024-06-30'
  GROUP BY claim_type, claim_id),
aged AS (
  SELECT *, date_diff('day', filed_date, DATE '2024-06-30') AS age FROM per_claim)
SELECT claim_type, CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90'
    WHEN age <= 180 THEN '91-180' ELSE '181+' END AS age_bucket,
  count(*) AS open_claims, coalesce(sum(claim_amount), 0.0) AS reserved_amount, min(filed_date) AS oldest_filed_date
FROM aged GROUP BY 1, 2"""

OVERPAID_CLAIMS = f"""WITH {BRONZE_CTES},
{_FIRST_PAYMENTS.format(cond='claim_id IS NOT NULL AND amount_paid IS NOT NULL').strip()},
claimed AS (
  SELECT claim_id, min(policy_id) AS policy_id, max(claim_amount) AS claim_amount
  FROM bronze_claims WHERE claim_id IS NOT NULL AND claim_amount IS NOT NULL GROUP BY claim_id),
totals AS (SELECT claim_id, sum(amount_paid) AS total_paid, count(*) AS payment_count FROM first_payments GROUP BY 1)
SELECT c.claim_id, c.policy_id, c.claim_amount, t.total_paid, t.payment_count, t.total_paid - c.claim_amount AS excess
FROM claimed c JOIN totals t ON c.claim_id = t.claim_id WHERE t.total_paid > c.claim_amount"""

PAID_CLAIMS_OUTSIDE_COVER = f"""WITH {SILVER_CTES}
SELECT DISTINCT claim_id, policy_id, incident_date, start_date, end_date, total_amount_paid,
  CASE WHEN incident_date IS NULL THEN 'NO_INCIDENT_DATE' WHEN start_date IS NULL THEN 'NO_START_DATE'
    WHEN incident_date < start_date THEN 'BEFORE_START' ELSE 'AFTER_END' END AS reason
FROM fact_claims_lifecycle WHERE NOT is_valid_claim AND total_amount_paid > 0"""

CLAIM_REPORTING_DELAY = f"""WITH {BRONZE_CTES},
firsts AS (
  SELECT * FROM (SELECT claim_id, claim_type, filed_date, incident_date,
      row_number() OVER (PARTITION BY claim_id ORDER BY filed_date, incident_date, claim_type NULLS FIRST) AS rn
    FROM bronze_claims WHERE claim_id IS NOT NULL AND incident_date IS NOT NULL AND filed_date IS NOT NULL)
  WHERE rn = 1)
SELECT claim_type, count(*) AS claims, avg(delay) AS avg_delay_days,
  CAST(quantile_disc(delay, 0.5) AS INTEGER) AS median_delay_days,
  CAST(quantile_disc(delay, 0.9) AS INTEGER) AS p90_delay_days,
  count(*) FILTER (WHERE delay < 0) AS negative_delays
FROM (SELECT *, date_diff('day', incident_date, filed_date) AS delay FROM firsts) GROUP BY claim_type"""

REPEAT_CLAIMANTS = f"""WITH {SILVER_CTES},
per_claim AS (
  SELECT policy_customer_id AS customer_id, claim_id, min(incident_date) AS incident_date,
    max(total_amount_paid) AS total_amount_paid
  FROM fact_claims_lifecycle WHERE policy_customer_id IS NOT NULL AND incident_date IS NOT NULL GROUP BY 1, 2),
spans AS (
  SELECT a.customer_id, a.claim_id, count(*) AS in_span
  FROM per_claim a JOIN per_claim b ON a.customer_id = b.customer_id
    AND b.incident_date >= a.incident_date AND b.incident_date <= a.incident_date + 364
  GROUP BY 1, 2),
best AS (SELECT customer_id, max(in_span) AS m FROM spans GROUP BY 1)
SELECT b.customer_id, CAST(b.m AS BIGINT) AS max_claims_in_365_days, count(*) AS total_claims,
  min(p.incident_date) AS first_incident, max(p.incident_date) AS last_incident, sum(p.total_amount_paid) AS total_paid
FROM best b JOIN per_claim p ON b.customer_id = p.customer_id WHERE b.m >= 3 GROUP BY b.customer_id, b.m"""

PAYMENT_METHOD_MONTHLY = f"""WITH {BRONZE_CTES},
{_FIRST_PAYMENTS.format(cond='payment_date IS NOT NULL').strip()}
SELECT {_MONTH.format('payment_date')} AS month, payment_method, count(*) AS payments,
  coalesce(sum(amount_paid), 0.0) AS amount, count(*) FILTER (WHERE amount_paid < 0) AS reversals
FROM first_payments GROUP BY 1, 2"""

APPROX_TOP_READING_POLICIES = f"""WITH {BRONZE_CTES}
SELECT CAST(row_number() OVER (ORDER BY n DESC, policy_id) AS INTEGER) AS rank, policy_id,
  CAST(n AS DOUBLE) AS readings_est
FROM (SELECT policy_id, count(*) AS n FROM bronze_iot_telematics WHERE policy_id IS NOT NULL GROUP BY 1)
QUALIFY row_number() OVER (ORDER BY n DESC, policy_id) <= 20"""

TELEMATICS_POLICY_SUMMARY = f"""WITH {BRONZE_CTES},
s AS (
  SELECT policy_id, count(*) AS readings, max(mileage) - min(mileage) AS total_miles_driven,
    count(*) FILTER (WHERE hard_braking_event) AS hard_braking_count,
    count(*) FILTER (WHERE speed > 80) AS speeding_events_count,
    min("timestamp") AS first_reading, max("timestamp") AS last_reading, count(DISTINCT device_id) AS devices
  FROM bronze_iot_telematics GROUP BY policy_id),
r AS (SELECT *, CASE WHEN total_miles_driven > 0
        THEN (hard_braking_count + speeding_events_count) / (total_miles_driven / 100) ELSE 0.0 END AS risk_score
      FROM s)
SELECT policy_id, readings, total_miles_driven, hard_braking_count, speeding_events_count, risk_score,
  CASE WHEN risk_score <= 2 THEN 'LOW' WHEN risk_score <= 5 THEN 'MEDIUM' ELSE 'HIGH' END AS risk_category,
  first_reading, last_reading, devices
FROM r"""

_DISTINCT_READINGS = """
distinct_readings AS (
  SELECT DISTINCT policy_id, device_id, "timestamp", speed, mileage, hard_braking_event
  FROM bronze_iot_telematics WHERE {cond})"""

TELEMATICS_DAILY_DRIVING = f"""WITH {BRONZE_CTES},
{_DISTINCT_READINGS.format(cond='policy_id IS NOT NULL AND "timestamp" IS NOT NULL').strip()}
SELECT policy_id, device_id, CAST("timestamp" AS DATE) AS day, count(*) AS readings,
  max(CASE WHEN mileage >= 0 THEN mileage END) - min(CASE WHEN mileage >= 0 THEN mileage END) AS miles,
  max(CASE WHEN speed >= 0 THEN speed END) AS max_speed, avg(CASE WHEN speed >= 0 THEN speed END) AS avg_speed,
  count(*) FILTER (WHERE hard_braking_event) AS braking_events, count(*) FILTER (WHERE speed > 80) AS speeding_readings
FROM distinct_readings GROUP BY 1, 2, 3"""

ODOMETER_ROLLBACKS = f"""WITH {BRONZE_CTES},
valid AS (SELECT DISTINCT device_id, policy_id, "timestamp", mileage FROM bronze_iot_telematics
          WHERE "timestamp" IS NOT NULL AND mileage IS NOT NULL),
pts AS (SELECT device_id, "timestamp", max(mileage) AS m FROM valid GROUP BY 1, 2),
prev AS (SELECT device_id, "timestamp", lag(m) OVER (PARTITION BY device_id ORDER BY "timestamp") AS previous_mileage
         FROM pts)
SELECT v.device_id, v.policy_id, v."timestamp", v.mileage, p.previous_mileage, p.previous_mileage - v.mileage AS drop_miles
FROM valid v JOIN prev p ON v.device_id = p.device_id AND v."timestamp" = p."timestamp"
WHERE v.mileage < p.previous_mileage"""

DEVICE_REPORTING_GAPS = f"""WITH {BRONZE_CTES},
pts AS (SELECT device_id, "timestamp", min(policy_id) AS policy_id FROM bronze_iot_telematics
        WHERE "timestamp" IS NOT NULL GROUP BY 1, 2),
seq AS (SELECT device_id, lag("timestamp") OVER w AS gap_start, "timestamp" AS gap_end, lag(policy_id) OVER w AS policy_id
        FROM pts WINDOW w AS (PARTITION BY device_id ORDER BY "timestamp"))
SELECT device_id, gap_start, gap_end, epoch_us(gap_end - gap_start) / 3600000000.0 AS gap_hours, policy_id
FROM seq WHERE gap_start IS NOT NULL AND epoch_us(gap_end - gap_start) > 604800000000"""

SPEEDING_BY_HOUR_OF_DAY = f"""WITH {BRONZE_CTES}
SELECT CAST(hour("timestamp") AS INTEGER) AS hour_of_day, count(*) AS readings,
  count(*) FILTER (WHERE speed > 80) AS speeding_readings, count(*) FILTER (WHERE hard_braking_event) AS braking_events,
  count(*) FILTER (WHERE speed > 80) / count(*) AS speeding_share,
  count(*) FILTER (WHERE hard_braking_event) / count(*) AS braking_share
FROM bronze_iot_telematics WHERE "timestamp" IS NOT NULL GROUP BY 1"""

TRIP_SESSIONS = f"""WITH {BRONZE_CTES},
{_DISTINCT_READINGS.format(cond='"timestamp" IS NOT NULL').strip()},
pts AS (SELECT DISTINCT device_id, "timestamp" FROM distinct_readings),
flagged AS (
  SELECT device_id, "timestamp",
    CASE WHEN lag("timestamp") OVER w IS NULL
      OR epoch_us("timestamp" - lag("timestamp") OVER w) > 1800000000 THEN 1 ELSE 0 END AS new_trip
  FROM pts WINDOW w AS (PARTITION BY device_id ORDER BY "timestamp")),
numbered AS (
  SELECT device_id, "timestamp", sum(new_trip) OVER (PARTITION BY device_id ORDER BY "timestamp"
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip_no FROM flagged)
SELECT r.device_id, min(r."timestamp") AS trip_start, max(r."timestamp") AS trip_end, count(*) AS readings,
  min(r.policy_id) AS policy_id,
  max(CASE WHEN r.mileage >= 0 THEN r.mileage END) - min(CASE WHEN r.mileage >= 0 THEN r.mileage END) AS distance,
  max(CASE WHEN r.speed >= 0 THEN r.speed END) AS max_speed, count(*) FILTER (WHERE r.hard_braking_event) AS braking_events
FROM distinct_readings r JOIN numbered n ON r.device_id = n.device_id AND r."timestamp" = n."timestamp"
GROUP BY r.device_id, n.trip_no"""

READING_LATENESS_PROFILE = f"""WITH {BRONZE_CTES},
d AS (SELECT CAST(date_trunc('month', "timestamp") AS TIMESTAMP) AS month,
        epoch_us(received_at) - epoch_us("timestamp") AS delay, "timestamp" IS NULL AS unknown
      FROM bronze_iot_telematics)
SELECT month, CASE WHEN unknown THEN 'UNKNOWN' WHEN delay < 0 THEN 'EARLY' WHEN delay < 300000000 THEN 'UNDER_5_MIN'
    WHEN delay < 3600000000 THEN 'UNDER_1_HOUR' WHEN delay < 86400000000 THEN 'UNDER_1_DAY'
    WHEN delay < 604800000000 THEN 'UNDER_7_DAYS' ELSE '7_DAYS_PLUS' END AS bucket,
  count(*) AS readings, max(delay) / 3600000000.0 AS max_delay_hours
FROM d GROUP BY 1, 2"""

TOP_RISKY_POLICIES = f"""WITH {SILVER_CTES},
p AS (SELECT policy_id, min(customer_id) AS customer_id, max(risk_score) AS risk_score,
        max(total_miles_driven) AS total_miles_driven, max(hard_braking_count) AS hard_braking_count,
        max(speeding_events_count) AS speeding_events_count
      FROM fact_policy_risk_profile GROUP BY policy_id)
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, policy_id) AS INTEGER) AS rank, policy_id, customer_id,
  risk_score, total_miles_driven, hard_braking_count, speeding_events_count
FROM p QUALIFY row_number() OVER (ORDER BY risk_score DESC, policy_id) <= 100"""

PREMIUM_PER_MILE = f"""WITH {SILVER_CTES},
pp AS (
  SELECT policy_id, (array_agg(policy_type ORDER BY premium_amount DESC, policy_type DESC NULLS LAST))[1]
      AS policy_type,
    max(premium_amount) AS premium_amount, max(total_miles_driven) AS total_miles_driven,
    max(risk_category) AS risk_category
  FROM fact_policy_risk_profile WHERE total_miles_driven > 0 AND premium_amount IS NOT NULL
  GROUP BY policy_id),
r AS (SELECT *, premium_amount / total_miles_driven * 1000 AS premium_per_1000_miles FROM pp)
SELECT a.policy_id, a.policy_type, a.premium_amount, a.total_miles_driven, a.risk_category, a.premium_per_1000_miles,
  (SELECT count(*) FILTER (WHERE b.premium_per_1000_miles < a.premium_per_1000_miles) / count(*)
   FROM r b WHERE b.policy_type IS NOT DISTINCT FROM a.policy_type) AS type_rank_pct
FROM r a"""

CUSTOMER_360 = f"""WITH {SILVER_CTES},
cust AS (SELECT customer_id, count(*) AS current_versions FROM dim_customers WHERE is_current GROUP BY 1),
pol AS (SELECT customer_id, count(*) AS policy_count, coalesce(sum(premium), 0.0) AS total_premium,
          max(risk_score) AS max_risk_score
        FROM (SELECT customer_id, policy_id, max(premium_amount) AS premium, max(risk_score) AS risk_score
              FROM fact_policy_risk_profile WHERE policy_id IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
clm AS (SELECT customer_id, count(DISTINCT claim_id) AS claim_count,
          count(*) FILTER (WHERE valid AND claim_id IS NOT NULL) AS valid_claim_count,
          coalesce(sum(paid), 0.0) AS total_paid
        FROM (SELECT policy_customer_id AS customer_id, claim_id, bool_or(is_valid_claim) AS valid,
                max(total_amount_paid) AS paid FROM fact_claims_lifecycle GROUP BY 1, 2) GROUP BY 1)
SELECT c.customer_id, c.current_versions, coalesce(p.policy_count, 0) AS policy_count,
  coalesce(p.total_premium, 0.0) AS total_premium, p.max_risk_score, coalesce(k.claim_count, 0) AS claim_count,
  coalesce(k.valid_claim_count, 0) AS valid_claim_count, coalesce(k.total_paid, 0.0) AS total_paid,
  CASE WHEN coalesce(p.total_premium, 0.0) <> 0 THEN coalesce(k.total_paid, 0.0) / p.total_premium * 100 END
    AS loss_ratio_pct
FROM cust c LEFT JOIN pol p ON c.customer_id = p.customer_id LEFT JOIN clm k ON c.customer_id = k.customer_id"""


def _loss_ratio_by_sql(key_expr: str, name: str) -> str:
    return f"""WITH {SILVER_CTES},
m AS (
  SELECT {key_expr} AS k, 'premium' AS measure, premium_amount AS amount FROM fact_policy_risk_profile
    WHERE premium_amount IS NOT NULL
  UNION ALL SELECT {key_expr}, 'paid', total_amount_paid FROM fact_claims_lifecycle WHERE status = 'CLOSED'
  UNION ALL SELECT {key_expr}, 'reserved', claim_amount FROM fact_claims_lifecycle
    WHERE status IN ('OPEN', 'REOPENED') AND claim_amount IS NOT NULL),
s AS (
  SELECT k AS {name}, coalesce(sum(amount) FILTER (WHERE measure = 'premium'), 0.0) AS total_premiums_collected,
    coalesce(sum(amount) FILTER (WHERE measure = 'paid'), 0.0) AS total_claims_paid,
    coalesce(sum(amount) FILTER (WHERE measure = 'reserved'), 0.0) AS claims_reserved
  FROM m GROUP BY k)
SELECT *, CASE WHEN total_premiums_collected > 0
  THEN (total_claims_paid + claims_reserved) / total_premiums_collected * 100 END AS loss_ratio_percentage
FROM s"""


LOSS_RATIO_BY_POLICY_TYPE = _loss_ratio_by_sql("policy_type", "policy_type")
LOSS_RATIO_BY_STATE = _loss_ratio_by_sql("state", "state")
LOSS_RATIO_BY_CREDIT_BAND = _loss_ratio_by_sql(
    "CASE WHEN credit_score IS NULL THEN 'UNKNOWN' WHEN credit_score < 580 THEN 'POOR' WHEN credit_score < 670 "
    "THEN 'FAIR' WHEN credit_score < 740 THEN 'GOOD' WHEN credit_score < 800 THEN 'VERY_GOOD' ELSE 'EXCELLENT' END",
    "credit_band",
)

LOSS_RATIO_BY_RISK_CATEGORY = f"""WITH {SILVER_CTES},
m AS (
  SELECT risk_category AS k, 'premium' AS measure, premium_amount AS amount FROM fact_policy_risk_profile
    WHERE premium_amount IS NOT NULL
  UNION ALL SELECT risk_category, 'paid', total_amount_paid FROM fact_claims_lifecycle WHERE status = 'CLOSED'
  UNION ALL SELECT risk_category, 'reserved', claim_amount FROM fact_claims_lifecycle
    WHERE status IN ('OPEN', 'REOPENED') AND claim_amount IS NOT NULL),
s AS (
  SELECT k AS risk_category, coalesce(sum(amount) FILTER (WHERE measure = 'premium'), 0.0) AS premiums,
    coalesce(sum(amount) FILTER (WHERE measure = 'paid'), 0.0) AS paid,
    coalesce(sum(amount) FILTER (WHERE measure = 'reserved'), 0.0) AS reserved
  FROM m GROUP BY k),
pol AS (SELECT risk_category, count(DISTINCT policy_id) AS policies FROM fact_policy_risk_profile GROUP BY 1),
cl AS (SELECT risk_category, count(DISTINCT claim_id) AS claims FROM fact_claims_lifecycle GROUP BY 1)
SELECT p.risk_category, p.policies, coalesce(s.premiums, 0.0) AS total_premiums_collected,
  coalesce(s.paid, 0.0) AS total_claims_paid, coalesce(s.reserved, 0.0) AS claims_reserved,
  CASE WHEN s.premiums > 0 THEN (s.paid + s.reserved) / s.premiums * 100 END AS loss_ratio_percentage,
  coalesce(c.claims, 0) AS claims, coalesce(c.claims, 0) / p.policies * 1000 AS claims_per_1000_policies
FROM pol p LEFT JOIN s ON p.risk_category = s.risk_category LEFT JOIN cl c ON p.risk_category = c.risk_category"""

EARNED_PREMIUM_MONTHLY = f"""WITH {BRONZE_CTES},
terms AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY premium_amount DESC, end_date DESC, start_date ASC,
      policy_type DESC NULLS LAST) AS rn
    FROM bronze_policies WHERE policy_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
      AND end_date >= start_date AND premium_amount > 0) WHERE rn = 1),
days AS (
  SELECT policy_id, policy_type, premium_amount / (date_diff('day', start_date, end_date) + 1) AS daily,
    unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS day
  FROM terms)
SELECT CAST(date_trunc('month', day) AS TIMESTAMP) AS month, policy_type, sum(daily) AS earned_premium,
  count(DISTINCT policy_id) AS policies_earning
FROM days GROUP BY 1, 2"""

POLICIES_IN_FORCE_MONTHLY = f"""WITH {BRONZE_CTES},
month_ends AS (SELECT unnest(generate_series(DATE '2021-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS m),
rows AS (SELECT * FROM bronze_policies WHERE policy_id IS NOT NULL AND start_date IS NOT NULL AND policy_type IS NOT NULL
           AND (end_date IS NULL OR end_date >= start_date)),
inforce AS (
  SELECT CAST(e.m AS TIMESTAMP) AS month, r.policy_type, r.policy_id,
    max(CASE WHEN r.premium_amount > 0 THEN r.premium_amount END) AS premium
  FROM month_ends e JOIN rows r ON r.start_date <= last_day(e.m) AND (r.end_date IS NULL OR r.end_date >= last_day(e.m))
  GROUP BY 1, 2, 3)
SELECT month, policy_type, count(*) AS policies_in_force, coalesce(sum(premium), 0.0) AS premium_in_force
FROM inforce GROUP BY 1, 2"""

MULTI_IDENTITY_CUSTOMERS = f"""WITH {BRONZE_CTES}
SELECT lower(trim(name)) AS name_key, dob, count(DISTINCT customer_id) AS id_count, count(*) AS row_count,
  min(customer_id) AS first_customer_id, max(customer_id) AS last_customer_id
FROM bronze_customers WHERE customer_id IS NOT NULL AND name IS NOT NULL AND dob IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT customer_id) >= 2"""

COVERAGE_GAPS = f"""WITH {BRONZE_CTES},
v AS (SELECT customer_id, vehicle_id, start_date, coalesce(end_date, DATE '9999-12-31') AS e FROM bronze_policies
      WHERE customer_id IS NOT NULL AND vehicle_id IS NOT NULL AND start_date IS NOT NULL
        AND (end_date IS NULL OR end_date >= start_date)),
r AS (SELECT *, max(e) OVER (PARTITION BY customer_id, vehicle_id ORDER BY start_date, e
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_to FROM v)
SELECT DISTINCT customer_id, vehicle_id, covered_to + 1 AS gap_start, start_date - 1 AS gap_end,
  CAST(date_diff('day', covered_to, start_date) - 1 AS INTEGER) AS gap_days
FROM r WHERE covered_to IS NOT NULL AND start_date > covered_to + 1"""

POLICY_OVERLAPS_BY_INTERVAL = f"""WITH {BRONZE_CTES},
p AS (SELECT row_number() OVER () AS rid, * FROM bronze_policies),
c AS (SELECT * FROM p WHERE start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date))
SELECT policy_id, customer_id, vehicle_id, start_date, end_date,
  EXISTS (SELECT 1 FROM c b WHERE b.rid <> a.rid AND a.rid IN (SELECT rid FROM c)
    AND b.customer_id IS NOT DISTINCT FROM a.customer_id AND b.vehicle_id IS NOT DISTINCT FROM a.vehicle_id
    AND b.start_date <= coalesce(a.end_date, DATE '9999-12-31')
    AND a.start_date <= coalesce(b.end_date, DATE '9999-12-31')) AS has_overlapping_policies
FROM p a"""

POLICY_CUSTOMER_AS_OF_START = f"""WITH {SILVER_CTES}
SELECT p.policy_id, p.customer_id, p.start_date, d.name, d.state, d.credit_score, d.valid_from
FROM bronze_policies p LEFT JOIN dim_customers d ON p.customer_id = d.customer_id
  AND d.valid_from <= CAST(p.start_date AS TIMESTAMP)
  AND (d.valid_to IS NULL OR d.valid_to > CAST(p.start_date AS TIMESTAMP))
WHERE p.customer_id IS NOT NULL AND p.start_date IS NOT NULL"""


def _flag_rows_sql(feed: str, table: str, flags: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{feed}' AS feed, '{f}' AS flag, count(*) AS total_rows, count(*) FILTER (WHERE {f}) AS true_rows, "
        f"count(*) FILTER (WHERE NOT {f}) AS false_rows, count(*) FILTER (WHERE {f} IS NULL) AS null_rows, "
        f"count(*) FILTER (WHERE {f}) / count(*) AS flagged_share FROM {table}"
        for f in flags
    )


FEED_QUALITY_REPORT = f"WITH {BRONZE_CTES}\n" + " UNION ALL ".join([
    _flag_rows_sql("policyholders", "bronze_customers",
                   ["is_duplicate_customer", "invalid_credit_score", "invalid_dob", "invalid_address_json"]),
    _flag_rows_sql("policies", "bronze_policies",
                   ["is_duplicate_policy", "invalid_premium_amount", "invalid_coverage_limit", "invalid_policy_dates",
                    "has_overlapping_policies"]),
    _flag_rows_sql("claims", "bronze_claims", ["is_duplicate_claim", "invalid_claim_amount", "invalid_incident_date"]),
    _flag_rows_sql("payouts", "bronze_payouts", ["invalid_amount_paid", "invalid_payment_date"]),
    _flag_rows_sql("iot_telematics", "bronze_iot_telematics", ["invalid_speed", "invalid_mileage", "invalid_timestamp"]),
])


def _dup_sql(feed: str, key: str) -> str:
    return f"""SELECT '{feed}' AS feed, count(*) AS keys, count(*) FILTER (WHERE n > 1) AS repeated_keys,
  count(*) FILTER (WHERE distinct_rows > 1) AS conflicting_keys, coalesce(sum(n), 0) - count(*) AS extra_rows,
  (SELECT count(*) FROM {feed} WHERE {key} IS NULL) AS null_key_rows
FROM (SELECT {key}, count(*) AS n, count(DISTINCT t) AS distinct_rows
      FROM (SELECT {key}, {feed} AS t FROM {feed}) WHERE {key} IS NOT NULL GROUP BY {key})"""


DUPLICATE_KEY_REPORT = " UNION ALL ".join(
    f"SELECT * FROM ({_dup_sql(f, k)})"
    for f, k in (("policyholders", "customer_id"), ("policies", "policy_id"), ("claims", "claim_id"),
                 ("payouts", "payment_id"))
)


def _orphan_sql(check: str, feed: str, ref: str, target: str, key: str) -> str:
    return (f"SELECT '{check}' AS \"check\", {ref} AS missing_id, count(*) AS rows FROM {feed} "
            f"WHERE {ref} IS NOT NULL AND {ref} NOT IN (SELECT {key} FROM {target} WHERE {key} IS NOT NULL) "
            f"GROUP BY {ref}")


ORPHAN_RECORDS_REPORT = f"WITH {SILVER_CTES}\n" + " UNION ALL ".join([
    _orphan_sql("policy_customer", "policies", "customer_id", "policyholders", "customer_id"),
    _orphan_sql("claim_policy", "claims", "policy_id", "policies", "policy_id"),
    _orphan_sql("payout_claim", "payouts", "claim_id", "claims", "claim_id"),
    _orphan_sql("reading_policy", "iot_telematics", "policy_id", "policies", "policy_id"),
    "SELECT 'policy_without_current_customer', policy_id, count(*) FROM policies WHERE policy_id IS NOT NULL "
    "AND customer_id IN (SELECT customer_id FROM policyholders WHERE customer_id IS NOT NULL) "
    "AND customer_id NOT IN (SELECT customer_id FROM dim_customers WHERE is_current AND customer_id IS NOT NULL) "
    "GROUP BY policy_id",
])

BRONZE_CUSTOMERS_STRICT_ADDRESS = """
WITH c AS (
  SELECT customer_id, address,
    CASE WHEN json_valid(address) THEN CASE WHEN json_type(CASE WHEN json_valid(address) THEN address END) = 'OBJECT'
      THEN true ELSE false END ELSE false END AS is_object
  FROM policyholders)
SELECT customer_id, address,
  CASE WHEN is_object THEN struct_pack(
    street := json_extract_string(CASE WHEN is_object THEN address END, '$.street'),
    city := json_extract_string(CASE WHEN is_object THEN address END, '$.city'),
    state := json_extract_string(CASE WHEN is_object THEN address END, '$.state'),
    zip := json_extract_string(CASE WHEN is_object THEN address END, '$.zip')) END AS address_struct,
  CASE WHEN address IS NOT NULL THEN NOT is_object END AS invalid_address_json
FROM c"""

BRONZE_CLAIMS_MONTH_DAY_DATES = f"""
SELECT claim_id, policy_id, incident_date, filed_date,
  incident_date IS NULL AND filed_date IS NOT NULL AS invalid_incident_date
FROM (SELECT claim_id, policy_id,
        {date_sql('incident_date', MONTH_DAY_DATES)}
          AS incident_date,
        {date_sql('filed_date')} AS filed_date
      FROM claims)"""

DIM_CUSTOMERS_FULL_HISTORY = f"""WITH {SILVER_CTES},
full_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY name DESC NULLS LAST,
      dob DESC NULLS LAST, street DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST,
      zip_code DESC NULLS LAST, credit_score DESC NULLS LAST, occupation_clean DESC NULLS LAST) AS rn
    FROM dim_clean) WHERE rn = 1)
SELECT customer_id, name, dob, street, city, state, zip_code, credit_score, occupation_clean,
  updated_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM (SELECT *, lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at ASC NULLS FIRST,
        name ASC NULLS FIRST, dob ASC NULLS FIRST, street ASC NULLS FIRST, city ASC NULLS FIRST,
        state ASC NULLS FIRST, zip_code ASC NULLS FIRST, credit_score ASC NULLS FIRST,
        occupation_clean ASC NULLS FIRST) AS valid_to
      FROM full_latest)"""

UPSERT_DIM_CUSTOMERS = DIM_CUSTOMERS

MERGE_CLAIMS_LIFECYCLE_INCREMENTAL = f"""WITH {SILVER_CTES}
SELECT claim_id, policy_id, status, total_amount_paid, last_payment_date, is_valid_claim FROM fact_claims_lifecycle"""

STREAM_BRONZE_IOT_TELEMATICS = BRONZE_IOT_TELEMATICS
STREAM_BRONZE_PAYOUTS = BRONZE_PAYOUTS

STREAM_SPEEDING_WINDOWS_HOURLY = f"""WITH {BRONZE_CTES},
r AS (SELECT *, date_trunc('hour', "timestamp") AS window_start FROM bronze_iot_telematics
      WHERE policy_id IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT policy_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS readings,
  count(*) FILTER (WHERE speed > 80) AS speeding_readings, count(*) FILTER (WHERE hard_braking_event) AS braking_events,
  max(speed) AS max_speed
FROM r WHERE received_at <= window_start + INTERVAL 25 HOUR
GROUP BY policy_id, window_start"""

STREAM_LATE_ARRIVAL_MONITOR = f"""WITH {BRONZE_CTES}
SELECT date_trunc('hour', received_at) AS arrival_hour, count(*) AS readings,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us("timestamp") > 3600000000) AS late_readings,
  count(*) FILTER (WHERE "timestamp" IS NULL) AS unknown_time,
  max(epoch_us(received_at) - epoch_us("timestamp")) / 3600000000.0 AS max_delay_hours
FROM bronze_iot_telematics GROUP BY 1"""

STREAM_TRIP_SESSIONS = TRIP_SESSIONS.replace(
    """WHERE "timestamp" IS NOT NULL)""",
    """WHERE "timestamp" IS NOT NULL AND received_at <= "timestamp" + INTERVAL 2 HOUR)""",
)

STREAM_PAYOUT_TOTALS = f"""WITH {BRONZE_CTES},
{_FIRST_PAYMENTS.format(cond='claim_id IS NOT NULL').strip()}
SELECT claim_id, sum(amount_paid) AS total_paid, count(*) AS payments, max(payment_date) AS last_payment_date,
  max(received_at) AS last_received_at
FROM first_payments GROUP BY claim_id"""

STREAM_POLICY_RISK_RUNNING = TELEMATICS_POLICY_SUMMARY

REFRESH_ALL_LAYERS = f"""WITH {FREQUENCY_CTES},{_ACTIVE},
p25 AS (SELECT policy_type, quantile_disc(premium_amount, 0.25) AS p25 FROM active GROUP BY policy_type),
leakage AS (
  SELECT g.policy_id FROM gap g LEFT JOIN p25 q ON g.policy_type IS NOT DISTINCT FROM q.policy_type
  WHERE (g.risk_category = 'HIGH' AND g.premium_amount <= q.p25) OR (g.risk_score > 5 AND g.premium_amount < 500))
SELECT * FROM (VALUES
  ('bronze_customers', (SELECT count(*) FROM bronze_customers)),
  ('bronze_policies', (SELECT count(*) FROM bronze_policies)),
  ('bronze_claims', (SELECT count(*) FROM bronze_claims)),
  ('bronze_payouts', (SELECT count(*) FROM bronze_payouts)),
  ('bronze_iot_telematics', (SELECT count(*) FROM bronze_iot_telematics)),
  ('dim_customers', (SELECT count(*) FROM dim_customers)),
  ('fact_policy_risk_profile', (SELECT count(*) FROM fact_policy_risk_profile)),
  ('fact_claims_lifecycle', (SELECT count(*) FROM fact_claims_lifecycle)),
  ('kpi_loss_ratio', (SELECT count(DISTINCT {_MONTH.format('start_date')}) FROM fact_policy_risk_profile
                      WHERE start_date IS NOT NULL AND premium_amount IS NOT NULL)),
  ('kpi_claim_processing_lag', (SELECT count(DISTINCT {_MONTH.format('filed_date')}) FROM fact_claims_lifecycle
      WHERE status = 'CLOSED' AND filed_date IS NOT NULL AND last_payment_date IS NOT NULL
        AND last_payment_date >= filed_date)),
  ('kpi_premium_leakage_analysis', (SELECT count(*) FROM leakage)),
  ('kpi_frequency_severity', (SELECT count(*) FROM exposure))
) AS t(table_name, row_count)"""

EARNED_LOSS_RATIO_MONTHLY = f"""WITH {BRONZE_CTES},
terms AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY premium_amount DESC, end_date DESC, start_date ASC,
      policy_type DESC NULLS LAST) AS rn
    FROM bronze_policies WHERE policy_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
      AND end_date >= start_date AND premium_amount > 0) WHERE rn = 1),
days AS (
  SELECT premium_amount / (date_diff('day', start_date, end_date) + 1) AS daily,
    unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS day
  FROM terms),
earned AS (SELECT CAST(date_trunc('month', day) AS TIMESTAMP) AS month, sum(daily) AS earned_premium FROM days GROUP BY 1),
{_FIRST_PAYMENTS.format(cond='payment_date IS NOT NULL AND amount_paid IS NOT NULL').strip()},
paid AS (SELECT {_MONTH.format('payment_date')} AS month, sum(amount_paid) AS claims_paid, count(*) AS payments
         FROM first_payments GROUP BY 1)
SELECT coalesce(e.month, p.month) AS month, coalesce(e.earned_premium, 0.0) AS earned_premium,
  coalesce(p.claims_paid, 0.0) AS claims_paid, coalesce(p.payments, 0) AS payments,
  CASE WHEN coalesce(e.earned_premium, 0.0) > 0 THEN coalesce(p.claims_paid, 0.0) / e.earned_premium * 100 END
    AS earned_loss_ratio_percentage
FROM earned e FULL JOIN paid p ON e.month = p.month"""

POLICY_LAPSE_RATES = f"""WITH {BRONZE_CTES},
terms AS (
  SELECT * FROM (
    SELECT policy_id, customer_id, vehicle_id, start_date, end_date, policy_type,
      row_number() OVER (PARTITION BY policy_id ORDER BY start_date ASC, end_date IS NULL DESC, end_date DESC,
        customer_id DESC, vehicle_id DESC, policy_type DESC NULLS LAST) AS rn
    FROM bronze_policies WHERE policy_id IS NOT NULL AND customer_id IS NOT NULL AND vehicle_id IS NOT NULL
      AND start_date IS NOT NULL) WHERE rn = 1),
horizon AS (SELECT max(start_date) AS h FROM terms),
judged AS (
  SELECT a.*, EXISTS (SELECT 1 FROM terms b WHERE b.policy_id <> a.policy_id AND b.customer_id = a.customer_id
      AND b.vehicle_id = a.vehicle_id AND b.start_date BETWEEN a.end_date - 30 AND a.end_date + 31) AS renewed
  FROM terms a, horizon WHERE a.end_date IS NOT NULL AND a.end_date + 31 <= horizon.h)
SELECT CAST(date_trunc('month', end_date) AS TIMESTAMP) AS month, policy_type, count(*) AS ended,
  count(*) FILTER (WHERE renewed) AS renewed, count(*) - count(*) FILTER (WHERE renewed) AS lapsed,
  (count(*) - count(*) FILTER (WHERE renewed)) / count(*) AS lapse_rate
FROM judged GROUP BY 1, 2"""


def _quarantine_sql(feed: str, table: str, key: str, flags: list[str]) -> str:
    names = ", ".join(f"CASE WHEN {f} THEN '{f}' END" for f in flags)
    return f"""SELECT '{feed}' AS feed, {key} AS record_id, concat_ws(',', {names}) AS reasons, count(*) AS rows
FROM {table} WHERE {" OR ".join(flags)} GROUP BY ALL"""


QUARANTINE_INVALID_ROWS = f"WITH {BRONZE_CTES}\n" + " UNION ALL ".join([
    _quarantine_sql("policyholders", "bronze_customers", "customer_id", ["invalid_address_json", "invalid_credit_score", "invalid_dob"]),
    _quarantine_sql("policies", "bronze_policies", "policy_id",
                    ["invalid_coverage_limit", "invalid_policy_dates", "invalid_premium_amount"]),
    _quarantine_sql("claims", "bronze_claims", "claim_id", ["invalid_claim_amount", "invalid_incident_date"]),
    _quarantine_sql("payouts", "bronze_payouts", "payment_id", ["invalid_amount_paid", "invalid_payment_date"]),
    _quarantine_sql("iot_telematics", "bronze_iot_telematics", "policy_id", ["invalid_mileage", "invalid_speed", "invalid_timestamp"]),
])

LOSS_RATIO_RECONCILIATION = f"""WITH {LOSS_RATIO_CTES},
amounts AS (
  SELECT 'premium' AS measure, premium_amount AS amount, start_date AS day, TRUE AS chosen FROM fact_policy_risk_profile
  UNION ALL SELECT 'paid', total_amount_paid, last_payment_date, status = 'CLOSED' FROM fact_claims_lifecycle
  UNION ALL SELECT 'reserved', claim_amount, filed_date, status IN ('OPEN', 'REOPENED') FROM fact_claims_lifecycle),
steps AS (
  SELECT 'premium' AS measure, 'RAW' AS stage, premium_amount AS amount FROM bronze_policies
  UNION ALL SELECT 'paid', 'RAW', amount_paid FROM bronze_payouts
  UNION ALL SELECT 'reserved', 'RAW', claim_amount FROM bronze_claims
  UNION ALL SELECT measure, 'JOINED', amount FROM amounts
  UNION ALL SELECT measure, 'SELECTED', CASE WHEN chosen AND day IS NOT NULL THEN amount END FROM amounts
  UNION ALL SELECT measure, 'REPORTED', CASE WHEN chosen AND {_MONTH.format('day')} IN (SELECT month FROM premiums) THEN amount END
    FROM amounts)
SELECT measure, stage, count(amount) AS rows, coalesce(sum(amount), 0.0) AS amount FROM steps GROUP BY measure, stage"""

ULTIMATE_CLAIMS_COST = f"""WITH triangle AS ({CLAIMS_DEVELOPMENT_TRIANGLE}),
aged AS (
  SELECT *, 2024 * 12 + 6 - year(accident_month) * 12 - month(accident_month) AS n FROM triangle),
months AS (
  SELECT accident_month, n, sum(paid_in_period) FILTER (WHERE dev_month <= n) AS paid_to_date,
    coalesce(sum(paid_in_period) FILTER (WHERE dev_month > n), 0.0) AS paid_later
  FROM aged WHERE n >= 0 GROUP BY accident_month, n HAVING sum(payment_count) FILTER (WHERE dev_month <= n) > 0),
ages AS (SELECT unnest(generate_series(0, (SELECT max(n) FROM months) - 1)) AS d),
factors AS (
  SELECT d, sum(t.paid_in_period) FILTER (WHERE t.dev_month <= d + 1) AS later,
    sum(t.paid_in_period) FILTER (WHERE t.dev_month <= d) AS sooner
  FROM ages JOIN months m ON m.n > d JOIN triangle t ON t.accident_month = m.accident_month GROUP BY d),
growth AS (SELECT d, CASE WHEN later > 0 AND sooner > 0 THEN later / sooner ELSE 1.0 END AS f FROM factors),
final AS (
  SELECT m.*, m.paid_to_date * coalesce((SELECT product(f) FROM growth WHERE d >= m.n), 1.0) AS ultimate_cost FROM months m)
SELECT accident_month, paid_to_date, ultimate_cost, round(ultimate_cost - paid_to_date, 2) AS still_to_pay, paid_later FROM final"""


CLAIM_SETTLEMENT_SURVIVAL = f"""WITH {BRONZE_CTES},
per_claim AS (
  SELECT claim_id, trim(claim_type) AS claim_type, min(filed_date) AS filed, DATE '2025-12-31' AS as_of,
    count(*) FILTER (WHERE trim(status) = 'CLOSED') = count(*) AS closed,
    count(*) FILTER (WHERE status IS NULL OR trim(status) IN ('OPEN', 'REOPENED', 'PENDING')) > 0 AS open
  FROM bronze_claims GROUP BY 1, 2),
dated AS (
  SELECT c.*, (SELECT max(payment_date) FROM bronze_payouts p WHERE p.claim_id = c.claim_id) AS paid FROM per_claim c),
lives AS (
  SELECT claim_type, CASE WHEN open OR paid > as_of THEN as_of - filed ELSE paid - filed END AS days,
    NOT (open OR paid > as_of) AS settled
  FROM dated WHERE filed <= as_of AND (open OR (closed AND paid >= filed))),
deaths AS (SELECT claim_type, days, count(*) AS settled FROM lives WHERE settled GROUP BY 1, 2),
risk AS (
  SELECT d.*, (SELECT count(*) FROM lives l WHERE l.claim_type IS NOT DISTINCT FROM d.claim_type AND l.days >= d.days) AS at_risk
  FROM deaths d)
SELECT claim_type, CAST(days AS INTEGER) AS days, at_risk, settled,
  product(1 - settled / at_risk) OVER (PARTITION BY claim_type ORDER BY days) AS unsettled_share FROM risk"""

REINSURANCE_RECOVERIES = f"""WITH {BRONZE_CTES},
years AS (SELECT claim_id, year(min(incident_date)) AS accident_year FROM bronze_claims WHERE claim_id IS NOT NULL
          GROUP BY 1 HAVING min(incident_date) IS NOT NULL),
{_FIRST_PAYMENTS.format(cond='amount_paid IS NOT NULL AND payment_id IS NOT NULL AND claim_id IN (SELECT claim_id FROM years)').strip()},
sums AS (
  SELECT payment_id, claim_id, accident_year, received_at, CAST(round(amount_paid * 100) AS BIGINT) AS cents,
    sum(CAST(round(amount_paid * 100) AS BIGINT)) OVER (PARTITION BY claim_id ORDER BY received_at, payment_id
      ROWS UNBOUNDED PRECEDING) AS total
  FROM first_payments JOIN years USING (claim_id)),
covered AS (
  SELECT *, least(greatest(total - 1000000, 0), 4000000) - least(greatest(total - cents - 1000000, 0), 4000000) AS change FROM sums),
yearly AS (
  SELECT *, sum(change) OVER (PARTITION BY accident_year ORDER BY received_at, payment_id ROWS UNBOUNDED PRECEDING) AS year_total
  FROM covered WHERE change <> 0)
SELECT payment_id, claim_id, CAST(accident_year AS INTEGER) AS accident_year, received_at, CAST(change / 100 AS DOUBLE) AS covered_change,
  CAST((least(year_total, 8000000) - least(year_total - change, 8000000)) / 100 AS DOUBLE) AS recovery,
  CAST(least(year_total, 8000000) / 100 AS DOUBLE) AS recovered_to_date FROM yearly"""

FLEET_PREMIUM_ALLOCATION = f"""WITH {BRONZE_CTES},
fleets AS (SELECT policy_id, round(max(premium_amount) FILTER (WHERE premium_amount > 0) * 100) AS cents FROM bronze_policies
           GROUP BY 1 HAVING bool_or(upper(trim(vehicle_id)) LIKE 'FLEET%')),
readings AS (SELECT DISTINCT * EXCLUDE (received_at, invalid_speed, invalid_mileage, invalid_timestamp) FROM bronze_iot_telematics),
driven AS (
  SELECT policy_id, device_id, any_value(cents) AS cents,
    max(mileage) FILTER (WHERE mileage > 0) - min(mileage) FILTER (WHERE mileage > 0) AS miles,
    count(*) FILTER (WHERE hard_braking_event) + count(*) FILTER (WHERE speed > 80) AS events
  FROM readings JOIN fleets USING (policy_id) GROUP BY 1, 2),
scored AS (SELECT *, CASE WHEN miles > 0 THEN events / (miles / 100) ELSE 0.0 END AS risk_score FROM driven),
rated AS (
  SELECT *, CASE WHEN risk_score <= 2 THEN 'LOW' WHEN risk_score <= 5 THEN 'MEDIUM' ELSE 'HIGH' END AS risk_category,
    CASE WHEN risk_score <= 2 THEN 400 WHEN risk_score <= 5 THEN 650 ELSE 1150 END AS expected FROM scored),
shares AS (
  SELECT *, cents * (coalesce(miles, 0) * expected / nullif(sum(coalesce(miles, 0) * expected) OVER (PARTITION BY policy_id), 0)) AS share
  FROM rated),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY share - floor(share) DESC, device_id) AS place,
    cents - sum(floor(share)) OVER (PARTITION BY policy_id) AS left_over FROM shares),
paid AS (SELECT *, (floor(share) + CASE WHEN place <= left_over THEN 1 ELSE 0 END) / 100 AS allocated FROM ranked)
SELECT policy_id, device_id, miles, risk_score, risk_category, expected AS expected_premium_midpoint,
  allocated AS allocated_premium, expected - allocated AS premium_leakage_amount FROM paid"""

CREDIBILITY_LOSS_RATIOS = f"""WITH {SILVER_CTES},
book AS (
  SELECT policy_id, min(coalesce(trim(state), 'UNKNOWN')) AS state, min(coalesce(trim(policy_type), 'UNKNOWN')) AS policy_type,
    min(year(start_date)) AS t, max(premium_amount) AS w
  FROM fact_policy_risk_profile WHERE policy_id IS NOT NULL AND start_date IS NOT NULL AND premium_amount IS NOT NULL GROUP BY 1),
{_FIRST_PAYMENTS.format(cond='amount_paid IS NOT NULL AND payment_id IS NOT NULL').strip()},
losses AS (
  SELECT c.policy_id, sum(amount_paid) AS loss
  FROM first_payments JOIN (SELECT claim_id, min(policy_id) AS policy_id FROM bronze_claims GROUP BY 1) c USING (claim_id) GROUP BY 1),
cells AS (
  SELECT state, policy_type, t, sum(w) AS w, sum(coalesce(loss, 0)) / nullif(sum(w), 0) AS x
  FROM book LEFT JOIN losses USING (policy_id) GROUP BY 1, 2, 3),
segments AS (
  SELECT state, policy_type, sum(w) AS bw, sum(w * x) / nullif(sum(w), 0) AS bx, count(*) AS years FROM cells GROUP BY 1, 2),
whole AS (SELECT sum(bw) AS v, sum(bw * bx) / sum(bw) AS m, sum(bw * bw) AS squares, count(*) AS n, sum(years - 1) AS freedom FROM segments),
noise AS (SELECT coalesce(sum(w * (x - bx) ** 2) / nullif(any_value(freedom), 0), 0) AS s
          FROM cells JOIN segments USING (state, policy_type), whole),
signal AS (
  SELECT s, greatest(coalesce((sum(bw * (bx - m) ** 2) - (any_value(n) - 1) * s) / nullif(any_value(v - squares / v), 0), 0), 0) AS a
  FROM segments, whole, noise GROUP BY s),
weighed AS (SELECT *, CASE WHEN a = 0 THEN 0.0 ELSE bw / (bw + s / a) END AS z FROM segments, whole, signal),
centred AS (SELECT *, CASE WHEN a = 0 THEN m ELSE sum(z * bx) OVER () / sum(z) OVER () END AS centre FROM weighed)
SELECT state, policy_type, bw AS premiums, 100 * bx AS raw_loss_ratio_percentage, z AS credibility,
  100 * (z * bx + (1 - z) * centre) AS loss_ratio_percentage FROM centred"""

CUSTOMER_MASTER = f"""WITH RECURSIVE {BRONZE_CTES},
people AS (
  SELECT DISTINCT customer_id AS id, lower(trim(name)) AS name, dob FROM bronze_customers
  WHERE customer_id IS NOT NULL AND trim(name) <> '' AND dob IS NOT NULL),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM people a JOIN people b ON a.name = b.name AND a.dob = b.dob),
reached AS (SELECT DISTINCT customer_id AS id, customer_id AS r FROM bronze_customers WHERE customer_id IS NOT NULL
            UNION SELECT reached.id, links.b FROM reached JOIN links ON links.a = reached.r),
masters AS (SELECT id AS customer_id, min(r) AS master_customer_id FROM reached GROUP BY id),
scored AS (SELECT *, CASE WHEN credit_score BETWEEN 300 AND 850 THEN credit_score END AS score, address_struct.state AS state
           FROM bronze_customers JOIN masters USING (customer_id))
SELECT master_customer_id, count(DISTINCT customer_id) AS merged_ids,
  first(name ORDER BY updated_at DESC NULLS LAST, name DESC) FILTER (WHERE name IS NOT NULL) AS name,
  first(dob ORDER BY updated_at DESC NULLS LAST, dob DESC) FILTER (WHERE dob IS NOT NULL) AS dob,
  first(score ORDER BY updated_at DESC NULLS LAST, score DESC) FILTER (WHERE score IS NOT NULL) AS credit_score,
  first(state ORDER BY updated_at DESC NULLS LAST, state DESC) FILTER (WHERE state IS NOT NULL) AS state,
  (SELECT count(DISTINCT policy_id) FROM bronze_policies p JOIN masters m USING (customer_id)
   WHERE m.master_customer_id = scored.master_customer_id) AS policies,
  (SELECT count(DISTINCT claim_id) FROM bronze_claims c JOIN masters m USING (customer_id)
   WHERE m.master_customer_id = scored.master_customer_id) AS claims
FROM scored GROUP BY master_customer_id"""

RENEWAL_RUN = f"""WITH {SILVER_CTES},
last_terms AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_id
      ORDER BY end_date DESC, premium_amount DESC NULLS LAST, customer_id DESC) AS rn
    FROM fact_policy_risk_profile WHERE policy_id IS NOT NULL AND end_date >= start_date) WHERE rn = 1),
priced AS (
  SELECT *, CASE risk_category WHEN 'LOW' THEN 400 WHEN 'MEDIUM' THEN 650 ELSE 1150 END AS expected_premium FROM last_terms
  WHERE end_date BETWEEN DATE '2024-07-01' AND DATE '2024-08-29')
SELECT policy_id, customer_id, end_date, risk_category, premium_amount, expected_premium,
  greatest(premium_amount, CAST(expected_premium AS DOUBLE)) AS offered_premium
FROM priced d
WHERE NOT EXISTS (SELECT 1 FROM bronze_policies p WHERE p.policy_id = d.policy_id AND upper(trim(p.status)) IN ('CANCELLED', 'CANCELED'))
  AND NOT EXISTS (SELECT 1 FROM bronze_policies p WHERE p.policy_id <> d.policy_id AND p.customer_id = d.customer_id
    AND p.vehicle_id = d.vehicle_id AND p.start_date BETWEEN d.end_date - 30 AND d.end_date + 31)"""
