"""Reports read each feed once, and none at all when the layers are published."""

import datetime as dt
import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from coverwise import jobs
from coverwise.plans import telematics
from coverwise.sources.tables import TableStore
from tests.compare import rows_match
from tests.conftest import data_dir


def plan_of(df) -> str:
    text = io.StringIO()
    with redirect_stdout(text):
        df.explain("formatted")
    return text.getvalue()


def scans(df, feed: str) -> int:
    return sum("Location" in line and f"{feed}.parquet" in line for line in plan_of(df).splitlines())


@pytest.mark.parametrize("name", ["claim_aging_open", "repeat_claimants", "paid_claims_outside_cover", "top_risky_policies"])
def test_reports_without_flags_scan_policies_and_claims_once(spark, name):
    report = getattr(jobs, name)(spark, data_dir("sf0.001"))
    assert scans(report, "policies") == 1 and scans(report, "claims") <= 1


def test_keywords_of_many_claims_are_not_broadcast(spark):
    assert "Broadcast" not in plan_of(jobs.adjuster_note_keywords(spark, data_dir("sf0.001")))


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("tables")), register=False)
    jobs.refresh_all_layers(spark, data_dir("sf0.001"), store=store)
    return store


@pytest.mark.parametrize("name", [
    "claim_aging_open", "loss_ratio_by_state", "kpi_claim_processing_lag_no_reopen", "kpi_premium_leakage_exact", "trip_sessions"])
def test_reports_read_published_tables(spark, published, name):
    from_tables = getattr(jobs, name)(spark, published)
    from_feeds = getattr(jobs, name)(spark, data_dir("sf0.001"))
    assert rows_match([tuple(r) for r in from_tables.collect()], [tuple(r) for r in from_feeds.collect()])
    assert data_dir("sf0.001") not in plan_of(from_tables)


def test_raw_checks_need_raw_feeds(spark, published):
    with pytest.raises(ValueError, match="raw feed"):
        jobs.duplicate_key_report(spark, published)


def test_trips_of_a_label_shared_by_most_devices(spark):
    start = dt.datetime(2024, 1, 1)
    columns = "policy_id long, device_id string, timestamp timestamp, speed double, mileage double, hard_braking_event boolean, received_at timestamp"
    shared = [(1, "shared", start + dt.timedelta(minutes=40 * i + j), 10.0 * j, float(i), j == 1, start)
              for i in range(200) for j in range(3)]
    lone = [(2, "lone", start, 5.0, 1.0, None, start)] * 2
    trips = telematics.trip_sessions(spark.createDataFrame(shared + lone, columns))
    found = {(r.device_id, r.readings, r.max_speed, r.braking_events): r.n for r in trips.groupBy(
        "device_id", "readings", "max_speed", "braking_events").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert found == {("shared", 3, 20.0, 1): 200, ("lone", 1, 5.0, 0): 1}
