"""Master records, erasure and renewal offers on small made-up tables."""

import datetime as dt

from coverwise import jobs
from coverwise.plans import customers, renewals
from coverwise.sources.feeds import RAW_SCHEMAS, read_feed
from coverwise.sources.tables import TableStore
from tests.conftest import data_dir

D, T = dt.date, dt.datetime
CUSTOMERS = ("customer_id long, name string, dob date, updated_at timestamp, credit_score int, address_struct struct<state: string>")


def test_one_record_per_person(spark, scratch_dir):
    day = D(1980, 1, 1)
    people = spark.createDataFrame([
        (5, " Ann Ray", day, T(2024, 1, 1), 900, ("TX",)), (3, "ann ray ", day, None, 700, None), (3, "Ann Lee", day, T(2023, 1, 1), None, ("NY",)),
        (9, "ANN LEE", day, T(2022, 1, 1), 650, (None,)), (7, "Ann Lee", None, None, None, None), (8, "", day, None, None, None),
        (6, " ", day, None, None, None), (None, "Ann Lee", day, None, None, None)], CUSTOMERS)
    rows = lambda key: spark.createDataFrame(
        [(1, 5, "x"), (1, 9, "x"), (2, 3, "x"), (2, 3, "x"), (None, 3, "x"), (4, 77, "x"), (5, None, "x"), (6, 7, "x")], f"{key} long, customer_id long, note string")
    store = TableStore(spark, scratch_dir, register=False)
    got = {r.master_customer_id: tuple(r)[1:] for r in customers.customer_master(people, rows("policy_id"), rows("claim_id"), store).collect()}
    assert got == {3: (3, " Ann Ray", day, 650, "TX", 2, 2), 7: (1, "Ann Lee", None, None, None, 1, 1), 8: (1, "", day, None, None, 0, 0),
                   6: (1, " ", day, None, None, 0, 0)}
    moved = store.read("mastered_policies")
    assert moved.columns == ["policy_id", "customer_id", "note"]
    assert sorted(map(tuple, moved.collect()), key=repr) == sorted(
        [(1, 3, "x"), (1, 3, "x"), (2, 3, "x"), (2, 3, "x"), (None, 3, "x"), (4, 77, "x"), (5, None, "x"), (6, 7, "x")], key=repr)


def test_erasure_leaves_no_trace_and_can_be_repeated(spark, scratch_dir):
    raw = data_dir("sf0.001")
    asked = read_feed(spark, raw, "policyholders").filter("customer_id % 20 = 0").select("customer_id")
    first = {r.feed: r for r in jobs.erase_customers(spark, raw, asked, feeds_dir=f"{scratch_dir}/feeds").collect()}
    assert set(first) == set(RAW_SCHEMAS) and first["policyholders"].rows_erased > 0
    assert all(r.rows_before == r.rows_erased + r.rows_left == read_feed(spark, raw, f).count() for f, r in first.items())
    again = jobs.erase_customers(spark, f"{scratch_dir}/feeds", asked).collect()
    assert {(r.feed, r.rows_erased, r.rows_left) for r in again} == {(f, 0, r.rows_left) for f, r in first.items()}


def test_erasure_follows_policies_to_claims_and_payments(spark):
    frame = lambda rows, columns: spark.createDataFrame(rows, columns)
    known = {"customer": frame([(1,)], "id long"), "policy": frame([(10,)], "id long"), "claim": frame([(100,)], "id long")}
    claims = frame([(100, 11, 2), (101, 10, None), (102, None, 1), (103, 11, None), (None, None, None)], "claim_id long, policy_id long, customer_id long")
    assert sorted(r.claim_id for r in customers._carrying(claims, known).collect()) == [100, 101, 102]
    assert [r.claim_id for r in customers._carrying(claims, known, erased=False).orderBy("claim_id").collect()] == [None, 103]


def test_due_policies_get_one_offer(spark, scratch_dir):
    end = D(2024, 7, 15)
    risk = [(1, 1, "V1", D(2023, 7, 1), end, 300.0, "LOW"), (1, 1, "V1", D(2022, 7, 1), D(2023, 7, 1), 999.0, "LOW"),
            (2, 1, "V2", D(2023, 7, 1), end, 900.0, "MEDIUM"), (3, 1, "V3", D(2023, 7, 1), end, None, "HIGH"),
            (4, 1, "V4", D(2023, 7, 1), D(2024, 6, 30), 1.0, "LOW"), (5, 1, "V5", D(2023, 7, 1), D(2024, 8, 29), 1.0, "LOW"),
            (6, 1, None, D(2023, 7, 1), D(2024, 8, 30), 1.0, "LOW"), (7, 1, "V7", D(2024, 9, 1), end, 1.0, "LOW"), (8, 1, "V8", D(2023, 7, 1), end, 1.0, "LOW")]
    policies = [(1, 1, "V1", D(2024, 7, 1), "ACTIVE"), (12, 1, "V2", D(2024, 8, 15), None), (13, 1, "V3", D(2024, 8, 16), None),
                (8, 1, "V8", D(2023, 7, 1), " canceled "), (8, 1, "V8", D(2023, 7, 1), "active")]
    due = renewals.due_renewals(
        spark.createDataFrame(risk, "policy_id long, customer_id long, vehicle_id string, start_date date, end_date date, premium_amount double, risk_category string"),
        spark.createDataFrame(policies, "policy_id long, customer_id long, vehicle_id string, start_date date, status string"), D(2024, 6, 30))
    assert {r.policy_id: (r.expected_premium, r.offered_premium) for r in due.collect()} == {1: (400, 400.0), 3: (1150, 1150.0), 5: (400, 400.0)}
    store = TableStore(spark, scratch_dir, register=False)
    renewals.publish_offers(due.filter("policy_id <> 5"), store)
    later = renewals.publish_offers(due.withColumn("offered_premium", due.offered_premium + 1), store).collect()
    assert {r.policy_id: r.offered_premium for r in later} == {1: 400.0, 3: 1150.0, 5: 401.0} and len(later) == 3
