"""Reports on a few made-up rows, with expected values worked out by hand."""

import datetime as dt

import pytest

from coverwise.plans import claims, quality, telematics
from coverwise.sources.tables import TableStore

D, T = dt.date, dt.datetime
READINGS = ("policy_id long, device_id string, timestamp timestamp, speed double, mileage double, "
            "hard_braking_event boolean, received_at timestamp")


def _readings(spark, rows):
    return spark.createDataFrame([(*r, T(2024, 1, 9)) for r in rows], READINGS)


def test_fleet_devices_are_priced_apart(spark):
    policies = spark.createDataFrame([(1, " fleet-7"), (1, "fleet-7"), (2, "VH1"), (None, "FLEET"), (3, None)],
                                     "policy_id long, vehicle_id string")
    readings = _readings(spark, [
        (1, "a", T(2024, 1, 1, 8), 90.0, 100.0, True), (1, "a", T(2024, 1, 1, 8), 90.0, 100.0, True),  # a repeat
        (1, "a", T(2024, 1, 2, 8), 50.0, 150.0, False), (1, "a", None, 81.0, 0.0, None),
        (1, "b", T(2024, 1, 1, 8), 99.0, None, True), (2, "c", T(2024, 1, 1), 1.0, 1.0, False)])
    got = {r.device_id: tuple(r)[2:] for r in telematics.fleet_exposure_report(policies, readings).collect()}
    assert got == {"a": (3, 2, 50.0, 1, 2, 6.0, "HIGH"), "b": (1, 1, None, 1, 1, 0.0, "LOW")}


def test_claims_meet_the_readings_around_them(spark):
    filed = spark.createDataFrame([
        (1, 1, D(2024, 1, 2), "THEFT"), (1, 1, D(2024, 1, 2), "THEFT"), (2, 1, D(2024, 1, 5), None), (3, 9, D(2024, 1, 2), "FIRE"),
        (4, 1, None, "FIRE")], "claim_id long, policy_id long, incident_date date, claim_type string")
    readings = _readings(spark, [
        (1, "a", T(2024, 1, 1, 8), 5.0, 1.0, False), (1, "a", T(2024, 1, 2, 9), -1.0, 1.0, True), (1, "b", T(2024, 1, 2, 10), 30.0, 1.0, None),
        (1, "b", T(2024, 1, 3, 7), 30.0, 1.0, True)])
    got = sorted(tuple(r)[:1] + tuple(r)[4:] for r in telematics.claim_incident_telematics(filed, readings).collect())
    assert got == [(1, 2, 1, 30.0, T(2024, 1, 1, 8), T(2024, 1, 3, 7)), (2, 0, 0, None, T(2024, 1, 3, 7), None)]


def test_storm_months_stand_against_normal_ones(spark):
    rows = [(1, "STORM ", D(2022, 5, 3), D(2022, 5, 10), 100.0), (1, "STORM", D(2022, 5, 4), None, 300.0),
            (2, "STORM", D(2022, 6, 1), D(2022, 6, 1), None), (3, "STORM", D(2022, 7, 1), D(2022, 7, 1), 50.0),
            (4, None, D(2022, 8, 1), None, 10.0), (5, "STORM", None, D(2022, 6, 1), 9.0)]
    filed = spark.createDataFrame(rows, "claim_id long, claim_type string, incident_date date, filed_date date, claim_amount double")
    early, late = T(2022, 7, 1), T(2022, 9, 1)
    paid = spark.createDataFrame([
        (1, 1, D(2022, 6, 9), 250.0, "ACH", early), (1, 1, D(2022, 6, 30), 250.0, "ACH", late), (2, 2, D(2022, 7, 11), 5.0, "ACH", early),
        (3, 3, D(2022, 6, 1), 7.0, "ACH", early)],
        "payment_id long, claim_id long, payment_date date, amount_paid double, payment_method string, received_at timestamp")
    got = {(r.event, r.claim_type): tuple(r)[2:] for r in claims.claims_by_storm_event(filed, paid).collect()}
    assert got == {("2022-05", "STORM"): (1, 1.0, 300.0, 300.0, 250.0, 30.0, 1), ("NORMAL", "STORM"): (2, 2 / 3, 50.0, 50.0, 12.0, 40.0, 0),
                   ("NORMAL", None): (1, 1 / 3, 10.0, 10.0, 0.0, None, 0)}


def test_keywords_count_each_claim_once(spark):
    notes = spark.createDataFrame([
        (1, "Wasser-Schäden; WASSER, x2wasser_dach", 10.0), (1, None, 30.0), (2, "wasser été rot", None), (3, "", 5.0)],
        "claim_id long, notes string, claim_amount double")
    got = {r.keyword: tuple(r)[1:] for r in claims.adjuster_note_keywords(notes).collect()}
    assert got == {"wasser": (2, 30.0, 30.0), "schäden": (1, 30.0, 30.0), "dach": (1, 30.0, 30.0), "été": (1, 0.0, None)}


def test_ultimate_cost_follows_older_months(spark):
    filed = spark.createDataFrame([(1, D(2024, 1, 5)), (2, D(2024, 2, 10)), (3, D(2024, 3, 1)), (4, D(2024, 4, 1))],
                                  "claim_id long, incident_date date")
    days = [(1, D(2024, 1, 9), 100.0), (1, D(2024, 2, 9), 100.0), (1, D(2024, 3, 9), 50.0), (2, D(2024, 2, 11), 40.0),
            (2, D(2024, 3, 1), 20.0), (2, D(2024, 4, 1), 30.0), (3, D(2024, 3, 5), 10.0), (4, D(2024, 4, 5), 9.0)]
    paid = spark.createDataFrame(
        [(i, *row, "ACH", T(2024, 9, 1)) for i, row in enumerate(days)],
        "payment_id long, claim_id long, payment_date date, amount_paid double, payment_method string, received_at timestamp")
    got = {r.accident_month.month: (r.paid_to_date, round(r.ultimate_cost, 4), r.still_to_pay, r.paid_later)
           for r in claims.ultimate_claims_cost(filed, paid, D(2024, 3, 15)).collect()}
    # growth after the first month: 260 / 140; after the second: 250 / 200
    assert got == {1: (250.0, 250.0, 0.0, 0.0), 2: (60.0, 75.0, 15.0, 30.0), 3: (10.0, 23.2143, 13.21, 0.0)}


def test_quarantine_names_every_reason(spark, scratch_dir):
    paid = spark.createDataFrame([(1, True, True), (1, True, True), (2, None, False), (None, False, True), (3, False, False)],
                                 "payment_id long, invalid_payment_date boolean, invalid_amount_paid boolean")
    store = TableStore(spark, scratch_dir, register=False)
    got = {tuple(r) for r in quality.quarantine_invalid_rows({"payouts": paid}, store).collect()}
    assert got == {("payouts", 1, "invalid_amount_paid,invalid_payment_date", 2), ("payouts", None, "invalid_amount_paid", 1)}
    assert sorted(r.payment_id for r in store.read("payouts_clean").collect()) == [2, 3]
    assert store.read("payouts_quarantine").columns == [*paid.columns, "reasons"]


def test_reconciliation_refuses_a_report_that_does_not_add_up(spark):
    policies = spark.createDataFrame([(10.0, D(2024, 1, 3)), (5.0, None), (None, D(2024, 1, 3))], "premium_amount double, start_date date")
    filed = spark.createDataFrame([], "claim_amount double, total_amount_paid double, status string, filed_date date, last_payment_date date")
    paid = spark.createDataFrame([(7.0,), (None,)], "amount_paid double")
    report = spark.createDataFrame([(T(2024, 1, 1), 10.0, 0.0, 0.0)],
                                   "month timestamp, total_premiums_collected double, total_claims_paid double, claims_reserved double")
    got = {(r.measure, r.stage): (r.rows, r.amount)
           for r in quality.loss_ratio_reconciliation(policies, filed, paid, policies, filed, report).collect()}
    assert len(got) == 12
    assert [got["premium", s] for s in ("RAW", "JOINED", "SELECTED", "REPORTED")] == [(2, 15.0), (2, 15.0), (1, 10.0), (1, 10.0)]
    assert got["paid", "RAW"] == (1, 7.0) and got["reserved", "REPORTED"] == (0, 0.0)
    wrong = report.withColumn("total_premiums_collected", report.total_premiums_collected + 1)
    with pytest.raises(Exception, match="does not add up"):
        quality.loss_ratio_reconciliation(policies, filed, paid, policies, filed, wrong).collect()
