"""A small hand-worked book of business, from JSON-lines feeds to the four KPIs.

All rows are made up for the test.  Customer ids 1-6, policy ids 101-109 and
claim ids 201-209 stand for customers C1-C6, policies P1-P9 and claims K1-K9.
"""

import dataclasses
import datetime as dt
import json
import os

import pytest

from coverwise.config import DEFAULT_RULES
from coverwise.plans.layers import Layers
from coverwise.sources.feeds import read_feed

FEEDS = {
    "policyholders": [
        {"customer_id": 1, "name": "Ann Lee", "dob": "1980-01-15", "updated_at": "2024-01-01 10:00:00",
         "credit_score": 700, "occupation": "nurse"},
        {"customer_id": 1, "name": "ann lee ", "dob": "15-01-1980", "updated_at": "2024-06-01T10:00:00",
         "credit_score": 900, "address": "{oops"},
        {"customer_id": 2, "name": "Bo Kim", "dob": "03/04/1975", "updated_at": "2024-02-01 09:00",
         "credit_score": 300, "address": ""},
        {"customer_id": 2, "name": "Bo Kim-Ray", "dob": "1975/03/04", "updated_at": "2024/05/01 09:00:00",
         "credit_score": 850, "occupation": " bus DRIVER ",
         "address": "{\"street\":\"1 Elm\",\"city\":\"Ames\",\"state\":\"IA\",\"zip\":\"50010\"}"},
        {"customer_id": 3, "dob": "soon", "updated_at": "2024-01-01"},
        {"customer_id": 4, "name": "Cy Poe", "dob": "25/12/1990", "updated_at": "2024-01-01"},
        {"customer_id": 5, "name": "Cy Poe", "dob": "1990-12-25", "updated_at": "2024-03-01"},
        {"customer_id": 6, "name": "Di Fox", "dob": "1988-07-23"},
    ],
    "policies": [
        {"policy_id": 101, "customer_id": 1, "vehicle_id": "V1", "policy_type": "auto", "start_date": "2024-01-10",
         "end_date": "2024-12-31", "premium_amount": 400, "coverage_limit": 10000},
        {"policy_id": 102, "customer_id": 1, "vehicle_id": "V1", "policy_type": "Auto", "start_date": "2025-01-01",
         "premium_amount": 1000},
        {"policy_id": 103, "customer_id": 2, "vehicle_id": "V2", "policy_type": "auto", "start_date": "15-01-2024",
         "premium_amount": "300"},
        {"policy_id": 104, "customer_id": 2, "vehicle_id": "V3", "policy_type": "home", "start_date": "2024-02-01",
         "end_date": "2024-01-01", "premium_amount": -50, "coverage_limit": -1},
        {"policy_id": 105, "customer_id": 4, "vehicle_id": "V4", "policy_type": "auto", "start_date": "2024-01-20",
         "premium_amount": 900},
        {"policy_id": 106, "customer_id": 6, "vehicle_id": "V5", "policy_type": "home", "start_date": "02/05/2024",
         "premium_amount": 600},
    ],
    "claims": [
        {"claim_id": 201, "policy_id": 101, "incident_date": "2024-01-12", "filed_date": "2024-01-20",
         "claim_amount": 500, "status": "closed", "claim_type": "glass"},
        {"claim_id": 202, "policy_id": 101, "incident_date": "01-15-2024", "filed_date": "2024-01-25",
         "claim_amount": 900, "status": "Closed"},
        {"claim_id": 203, "policy_id": 103, "incident_date": "2024-01-05", "filed_date": "2024-02-03",
         "claim_amount": 2400},
        {"claim_id": 204, "policy_id": 106, "incident_date": "02-20-2024", "filed_date": "2024-03-02",
         "claim_amount": 200, "status": "open"},
        {"claim_id": 205, "policy_id": 109, "incident_date": "2024-01-05", "filed_date": "2024-01-06",
         "claim_amount": -10, "status": "open"},
    ],
    "payouts": [
        {"payment_id": 1, "claim_id": 201, "payment_date": "2024-01-20", "amount_paid": 450, "payment_method": "ach",
         "received_at": "2024-01-21T00:00:00Z"},
        {"payment_id": 2, "claim_id": 202, "payment_date": "10-02-2024", "amount_paid": 300,
         "received_at": "2024-02-11T00:00:00Z"},
        {"payment_id": 3, "claim_id": 202, "payment_date": "2024/04/01", "amount_paid": 400,
         "received_at": "2024-04-02T00:00:00Z"},
        {"payment_id": 4, "claim_id": 209, "payment_date": "n/a", "amount_paid": -5,
         "received_at": "2024-04-02T00:00:00Z"},
    ],
    "iot_telematics": [
        {"policy_id": 101, "device_id": "D1", "timestamp": "2024-02-01 08:00:00", "mileage": 1000, "speed": 80,
         "hard_braking_event": False, "received_at": "2024-02-01T08:01:00Z"},
        {"policy_id": 101, "device_id": "D1", "timestamp": "2024-02-02T08:00:00", "mileage": 1100, "speed": 81,
         "hard_braking_event": True, "received_at": "2024-02-02T08:01:00Z"},
        {"policy_id": 102, "device_id": "D2", "mileage": 2000, "speed": 120, "hard_braking_event": True,
         "received_at": "2024-02-02T08:01:00Z"},
        {"policy_id": 103, "device_id": "D3", "timestamp": "25/02/2024 08:00:00", "mileage": 500, "speed": 90,
         "hard_braking_event": "yes", "received_at": "2024-02-25T08:01:00Z"},
        {"policy_id": 103, "device_id": "D3", "timestamp": "bad", "mileage": 550, "speed": 85,
         "hard_braking_event": 1, "received_at": "2024-02-25T09:01:00Z"},
        {"policy_id": 106, "device_id": "D6", "timestamp": "2024-03-01 08:00:00", "mileage": 0, "speed": 95,
         "hard_braking_event": True, "received_at": "2024-03-01T08:01:00Z"},
        {"policy_id": 106, "device_id": "D6", "timestamp": "2024-03-02 08:00:00", "mileage": 40, "speed": -1,
         "hard_braking_event": False, "received_at": "2024-03-02T08:01:00Z"},
    ],
}

RULES = dataclasses.replace(DEFAULT_RULES, as_of=dt.date(2024, 6, 30))
M = dt.datetime


@pytest.fixture(scope="module")
def book(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("landing")
    for feed, rows in FEEDS.items():
        os.makedirs(root / feed)
        with open(root / feed / "part-0.json", "w") as out:
            out.write("\n".join(json.dumps(r) for r in rows))
    return Layers(spark, str(root), RULES, fmt="json")


def test_every_bronze_row_is_kept(book):
    for name, feed in (("bronze_customers", "policyholders"), ("bronze_policies", "policies"),
                       ("bronze_claims", "claims"), ("bronze_payouts", "payouts"),
                       ("bronze_iot_telematics", "iot_telematics")):
        assert getattr(book, name).count() == len(FEEDS[feed])


def test_dimension(book):
    got = sorted((r.customer_id, r.name, r.valid_from, r.valid_to, r.is_current)
                 for r in book.dim_customers.collect())
    assert got == [
        (1, "ann lee ", M(2024, 6, 1, 10), None, True),
        (2, "Bo Kim", M(2024, 2, 1, 9), M(2024, 5, 1, 9), False),
        (2, "Bo Kim-Ray", M(2024, 5, 1, 9), None, True),
        (5, "Cy Poe", M(2024, 3, 1), None, True),
        (6, "Di Fox", M(1988, 7, 23), None, True),
    ]
    streets = {r.customer_id: (r.street, r.occupation_clean) for r in book.dim_customers.collect() if r.is_current}
    assert streets[1] == ("UNKNOWN", "UNKNOWN") and streets[2] == ("1 Elm", "Bus Driver")


def test_risk_profile(book):
    got = sorted((r.policy_id, r.premium_amount, r.total_miles_driven, r.risk_score, r.risk_category)
                 for r in book.fact_policy_risk_profile.collect())
    assert got == [(101, 400.0, 100.0, 2.0, "LOW"), (102, 1000.0, 0.0, 0.0, "LOW"), (103, 300.0, 50.0, 8.0, "HIGH"),
                   (104, None, None, 0.0, "LOW"), (106, 600.0, 40.0, 5.0, "MEDIUM")]


def test_claims_lifecycle(book):
    got = sorted((r.claim_id, r.total_amount_paid, r.last_payment_date, r.is_valid_claim, r.status)
                 for r in book.fact_claims_lifecycle.collect())
    assert got == [(201, 450.0, dt.date(2024, 1, 20), True, "CLOSED"),
                   (202, 700.0, dt.date(2024, 4, 1), True, "REOPENED"),
                   (203, 0.0, None, False, "OPEN"), (204, 0.0, None, False, "OPEN")]


def test_kpis(book, spark):
    loss = sorted(tuple(r) for r in book.kpi_loss_ratio.collect())
    assert [(m, p, c, r, f) for m, p, c, r, _, f in loss] == [
        (M(2024, 1, 1), 700.0, 450.0, 900.0, "HIGH"), (M(2024, 2, 1), 600.0, 0.0, 2400.0, "EXTREME"),
        (M(2025, 1, 1), 1000.0, 0.0, 0.0, "NORMAL")]
    assert [round(r[4], 6) for r in loss] == [192.857143, 400.0, 0.0]
    assert [tuple(r) for r in book.kpi_claim_processing_lag.collect()] == [(M(2024, 1, 1), 1, 0.0, 0, 1, 0)]
    no_reopen = Layers(spark, book.raw_dir, dataclasses.replace(RULES, reopen_after_days=None), fmt="json")
    assert [tuple(r) for r in no_reopen.kpi_claim_processing_lag.collect()] == [(M(2024, 1, 1), 2, 33.5, 0, 1, 1)]
    assert [tuple(r) for r in book.kpi_premium_leakage_analysis.collect()] == [
        (103, 2, 8.0, "HIGH", 300.0, 850.0, 1150, "Increase Premium on Renewal")]
    assert sorted(tuple(r) for r in book.kpi_frequency_severity.collect()) == [
        (M(2024, 1, 1), "AUTO", 2, 2, 700.0, 500.0, 1000.0), (M(2024, 2, 1), "HOME", 2, 0, 0.0, 0.0, 0.0),
        (M(2025, 1, 1), "AUTO", 1, 0, 0.0, 0.0, 0.0)]


def test_malformed_json_line_is_kept_as_nulls(spark, tmp_path):
    # The second line is deliberately broken, as a sender's truncated record would be.
    os.makedirs(tmp_path / "payouts")
    (tmp_path / "payouts" / "part-0.json").write_text(
        '{"payment_id": 1, "claim_id": 2, "amount_paid": "5"}\n{"payment_id": 3, "claim_\n')
    rows = read_feed(spark, str(tmp_path), "payouts", fmt="json").collect()
    assert len(rows) == 2
    assert rows[0].payment_id == 1 and all(v is None for v in rows[1])
