"""Survival, reinsurance, fleet shares and credibility against plain calculations on made-up rows."""

import datetime as dt
import random

import numpy as np
import pytest

from coverwise.plans import pricing, reserving
from coverwise.plans.reserving import ExcessLayer

D, T = dt.date, dt.datetime
CLAIMS = "claim_id long, claim_type string, status string, incident_date date, filed_date date"
PAYOUTS = ("payment_id long, claim_id long, payment_date date, amount_paid double, payment_method string, received_at timestamp")


def test_survival_counts_open_claims_only_as_long_as_they_are_open(spark):
    day = D(2024, 1, 1)
    rows = [(1, "FIRE", "CLOSED"), (1, "FIRE", "CLOSED "), (2, "FIRE", "CLOSED"), (3, "FIRE", "OPEN"), (4, "FIRE", None),
            (5, "FIRE", "DENIED"), (6, "FIRE", "CLOSED"), (7, "FIRE", "CLOSED"), (8, None, "CLOSED"), (9, "FIRE", "CLOSED"), (9, "FIRE", "OPEN")]
    filed = {3: D(2024, 2, 25), 9: D(2024, 2, 20)}
    claims = spark.createDataFrame([(i, t, s, day, filed.get(i, day)) for i, t, s in rows] + [(10, "FIRE", "OPEN", day, None)], CLAIMS)
    paid = {1: 10, 2: 20, 6: 400, 8: 0, 9: 60}  # claim 6 is settled after the day of the report, claim 7 has no payment
    payouts = spark.createDataFrame(
        [(i, i, day + dt.timedelta(d), 1.0, "ACH", T(2024, 1, 1)) for i, d in paid.items()] + [(99, 1, None, 1.0, "ACH", T(2024, 1, 1))], PAYOUTS)
    got = sorted(map(tuple, reserving.claim_settlement_survival(claims, payouts, D(2024, 3, 1)).collect()), key=repr)
    # ages: 10 and 20 settled; 5, 60, 60 and 10 days still open
    assert got == [("FIRE", 10, 5, 1, 0.8), ("FIRE", 20, 3, 1, pytest.approx(0.8 * 2 / 3)), (None, 0, 1, 1, 0.0)]


@pytest.mark.parametrize("hot", [False, True])
def test_recoveries_equal_a_loop_over_the_payments(spark, hot):
    rng = random.Random(hot)
    layer = ExcessLayer(100, 4000, 9000)
    year = {c: None if c == 5 else 2023 if hot and c != 6 else 2020 + c % 3 for c in range(12)}
    claims = spark.createDataFrame([(c, None, None, y and D(y, 5, 1), None) for c, y in year.items()] + [(3, None, None, D(2024, 1, 1), None)], CLAIMS)
    start = T(2024, 1, 1)
    rows = [(p, rng.choice([*year, 77]), None, rng.choice([None, -150.25, 33.335, 80.1, 250.0, 700.0]), "ACH",
             start + dt.timedelta(minutes=rng.randrange(0, 40_000, 20))) for p in range(400)]
    resent = [(*r[:5], r[5] + dt.timedelta(3)) for r in rows[:50]]
    covered, totals, years, expected = {}, {}, {}, []
    for p, c, _, amount, _, at in sorted(rows, key=lambda r: (r[5], r[0])):
        if amount is None or not year.get(c):
            continue
        totals[c] = totals.get(c, 0) + int(round(round(amount + 1e-9, 2) * 100))
        now = min(max(totals[c] - 10_000, 0), 400_000)
        change, covered[c] = now - covered.get(c, 0), now
        if change:
            before = years.get(year[c], 0)
            years[year[c]] = before + change
            capped = min(years[year[c]], 900_000)
            expected.append((p, c, year[c], at, change / 100, (capped - min(before, 900_000)) / 100, capped / 100))
    got = reserving.reinsurance_recoveries(claims, spark.createDataFrame(rows + resent, PAYOUTS), layer).collect()
    assert sorted(map(tuple, got)) == sorted(expected) and len(expected) > 50


def test_fleet_shares_add_up_to_the_cent(spark):
    policies = spark.createDataFrame(
        [(1, "FLEET-1", 100.0), (1, "FLEET-1", -5.0), (2, "FLEET-2", None), (3, "FLEET-3", 50.0), (4, "VH1", 70.0)],
        "policy_id long, vehicle_id string, premium_amount double")
    rows = [(p, d, T(2024, 1, 1 + n), 50.0, 10.0 + n * miles, False, T(2024, 2, 1))
            for p, d, miles in [(1, "a", 5.0), (1, "b", 5.0), (1, "c", 5.0), (1, "d", 0.0), (2, "a", 5.0), (3, "a", 0.0), (4, "a", 9.0)]
            for n in (0, 1)]
    readings = spark.createDataFrame(rows + rows[:3], "policy_id long, device_id string, timestamp timestamp, speed double, "
                                                      "mileage double, hard_braking_event boolean, received_at timestamp")
    got = {(r.policy_id, r.device_id): (r.allocated_premium, r.premium_leakage_amount and round(r.premium_leakage_amount, 2))
           for r in pricing.fleet_premium_allocation(policies, readings).collect()}
    assert got == {(1, "a"): (33.34, 366.66), (1, "b"): (33.33, 366.67), (1, "c"): (33.33, 366.67), (1, "d"): (0.0, 400.0),
                   (2, "a"): (None, None), (3, "a"): (None, None)}


CELLS = "state string, policy_type string, year int, premiums double, losses double"


def test_credibility_worked_by_hand(spark):
    cells = [("A", "AUTO", 2021, 100.0, 50.0), ("A", "AUTO", 2022, 100.0, 70.0), ("B", "AUTO", 2021, 50.0, 50.0), ("B", "AUTO", 2022, 50.0, 60.0)]
    got = {r.state: tuple(r)[2:] for r in pricing.credibility_loss_ratios(spark.createDataFrame(cells, CELLS)).collect()}
    s = (100 * 0.1 ** 2 * 2 + 50 * 0.1 ** 2 * 2) / 2
    m = 230 / 300
    a = (200 * (0.6 - m) ** 2 + 100 * (1.1 - m) ** 2 - s) / (300 - 50_000 / 300)
    z = [w / (w + s / a) for w in (200, 100)]
    centre = (z[0] * 0.6 + z[1] * 1.1) / sum(z)
    assert got["A"] == pytest.approx((200, 60, z[0], 100 * (z[0] * 0.6 + (1 - z[0]) * centre)))
    assert got["B"] == pytest.approx((100, 110, z[1], 100 * (z[1] * 1.1 + (1 - z[1]) * centre)))


def test_credibility_without_variation_or_data(spark):
    frame = lambda rows: spark.createDataFrame(rows, CELLS)
    alone = pricing.credibility_loss_ratios(frame([("A", "AUTO", 2021, 100.0, 50.0)])).first()
    assert tuple(alone)[2:] == (100.0, 50.0, 0.0, 50.0)
    unpaid = pricing.credibility_loss_ratios(frame([("A", "AUTO", 2021, 0.0, 5.0), ("B", "AUTO", 2021, 10.0, 5.0)])).collect()
    assert {r.state: r.loss_ratio_percentage for r in unpaid if r.state == "B"}.keys() == {"B"}
    assert pricing.credibility_loss_ratios(frame([])).count() == 0


def test_credible_ratios_predict_unseen_years_better_than_raw_ones(spark):
    rng = np.random.default_rng(8)
    true = {f"S{i}": rng.normal(0.7, 0.1) for i in range(60)}
    size = {s: 10 ** rng.uniform(0, 3) for s in true}
    cells = [(s, "AUTO", y, size[s], size[s] * float(rng.normal(true[s], 1 / size[s] ** 0.5))) for s in true for y in range(4)]
    rows = pricing.credibility_loss_ratios(spark.createDataFrame([tuple(map(lambda v: float(v) if isinstance(v, np.floating) else v, c)) for c in cells], CELLS)).collect()
    error = lambda column: sum((r[column] / 100 - true[r.state]) ** 2 for r in rows)
    assert error("loss_ratio_percentage") < error("raw_loss_ratio_percentage") / 3
