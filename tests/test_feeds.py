"""Feeds read with a schema of the caller's."""

import os

from coverwise import jobs
from coverwise.plans.layers import Layers
from coverwise.sources.feeds import read_feed
from coverwise.sources.tables import TableStore

POLICIES = ("policy_id string, customer_id string, vehicle_id string, policy_type string, start_date string, end_date string, "
            "premium_amount string, coverage_limit string, status string, _corrupt_record string")


def test_text_identifiers_and_unreadable_lines_are_kept(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/policies")
    with open(f"{scratch_dir}/policies/part.json", "w") as out:
        # the second line is broken on purpose
        out.write('{"policy_id": "P-17", "policy_type": "auto", "start_date": "2024-01-02"}\n{"policy_id": "P-18", \n')
    rows = read_feed(spark, scratch_dir, "policies", schema=POLICIES).collect()
    assert {(r.policy_id, r._corrupt_record) for r in rows} >= {("P-17", None)}
    assert [r._corrupt_record for r in rows if r._corrupt_record] == ['{"policy_id": "P-18", ']
    typed = Layers(spark, scratch_dir, schemas={"policies": POLICIES}).bronze_policies
    assert ("P-17", "AUTO") in {(r.policy_id, r.policy_type) for r in typed.collect()}


def test_json_lines_load_with_text_ids(spark, scratch_dir):
    lines = {  # two lines are broken on purpose
        "policyholders": ['{"customer_id":"C1","name":"A"}', '{"customer_id":"C1"}', '{"customer_id":"C2"', "{}"],
        "policies": ['{"policy_id":"P1","customer_id":"C1"}', '{"policy_id":"P2","customer_id":"C2"}', '{"policy_id":"P3"}'],
        "claims": ["no json"],
        "payouts": ['{"payment_id":"Y1","claim_id":"L1","received_at":"2024-01-01T00:00:00Z"}'],
        "iot_telematics": ['{"policy_id":"P1","speed":1.5}', '{"policy_id":"P1"}'],
    }
    for feed, rows in lines.items():
        spark.createDataFrame([(r,) for r in rows], "line string").write.text(f"{scratch_dir}/raw/{feed}")
    store = TableStore(spark, f"{scratch_dir}/tables", register=False)
    got = {r.feed: tuple(r)[1:] for r in jobs.ingest_json_feeds(spark, f"{scratch_dir}/raw", store).collect()}
    assert got == {"policyholders": (4, 3, 1, None), "policies": (3, 3, 0, 1), "claims": (1, 0, 1, 0), "payouts": (1, 1, 0, 0),
                   "iot_telematics": (2, 2, 0, 2)}
    assert [r._corrupt_record for r in store.read("bronze_customers_unreadable").collect()] == ['{"customer_id":"C2"']
    assert store.read("bronze_policies").schema["policy_id"].dataType.simpleString() == "string"
