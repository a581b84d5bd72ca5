"""Streams stopped and restarted between micro-batches equal their batch results."""

import os
import time

import pytest
from pyspark.sql import functions as F

from coverwise import jobs
from coverwise.plans import bronze, claims, telematics
from coverwise.sources.feeds import RAW_SCHEMAS, read_feed
from coverwise.streaming import jobs as streaming
from tests.compare import rows_match
from tests.conftest import data_dir

CHUNKS = 4


def rows(df):
    return [tuple(r) for r in df.collect()]


def land(spark, feed, landing, chunks):
    """Write a feed into ``landing/<feed>/`` as arrival-ordered files, one write per chunk."""
    raw = read_feed(spark, data_dir("sf0.01"), feed)
    bounds = raw.select(F.percentile_approx("received_at", [i / CHUNKS for i in range(1, CHUNKS)]).alias("b")).first().b
    edges = [None, *bounds, None]
    for i in chunks:
        lo, hi = edges[i], edges[i + 1]
        part = raw
        if lo is not None:
            part = part.filter(F.col("received_at") >= F.lit(lo))
        if hi is not None:
            part = part.filter(F.col("received_at") < F.lit(hi))
        part.coalesce(1).write.mode("append").parquet(os.path.join(landing, feed))


def run_twice(spark, feed, scratch, start):
    """Run a stream over the first half of the files, stop, land the rest, run again."""
    landing = os.path.join(scratch, "landing")
    land(spark, feed, landing, range(0, CHUNKS // 2))
    start(landing, first_run=True)
    land(spark, feed, landing, range(CHUNKS // 2, CHUNKS))
    return start(landing, first_run=False)


def test_bronze_ingest_survives_restart(spark, scratch_dir):
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    result = run_twice(spark, "payouts", scratch_dir, lambda src, first_run: streaming.ingest_bronze(
        spark, src, "payouts", out, ckpt, max_files_per_trigger=1))
    expected = bronze.bronze_payouts(read_feed(spark, data_dir("sf0.01"), "payouts"))
    assert rows_match(rows(result), rows(expected))


def test_hourly_windows_survive_restart(spark, scratch_dir):
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    result = run_twice(spark, "iot_telematics", scratch_dir, lambda src, first_run: (
        streaming.stream_speeding_windows_hourly(spark, src, out, ckpt, max_files_per_trigger=1)))
    readings = bronze.bronze_iot_telematics(read_feed(spark, data_dir("sf0.01"), "iot_telematics"))
    expected = streaming.hourly_policy_windows(readings)
    assert rows_match(rows(result), rows(expected))


def test_arrival_monitor_survives_restart(spark, scratch_dir):
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    result = run_twice(spark, "iot_telematics", scratch_dir, lambda src, first_run: (
        streaming.stream_late_arrival_monitor(spark, src, out, ckpt, max_files_per_trigger=1, drain=not first_run)))
    readings = bronze.bronze_iot_telematics(read_feed(spark, data_dir("sf0.01"), "iot_telematics"))
    assert rows_match(rows(result), rows(streaming.arrival_hour_health(readings)))


def test_trips_survive_restart(spark, scratch_dir):
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    result = run_twice(spark, "iot_telematics", scratch_dir, lambda src, first_run: (
        streaming.stream_trip_sessions(spark, src, out, ckpt, max_files_per_trigger=1)))
    readings = bronze.bronze_iot_telematics(read_feed(spark, data_dir("sf0.01"), "iot_telematics"))
    expected = telematics.trip_sessions(streaming.trip_input(readings))
    assert rows_match(rows(result), rows(expected))


def _reading(policy_id, taken, received, mileage="10"):
    """A made-up telematics reading."""
    row = {"policy_id": policy_id, "device_id": f"D{policy_id}", "timestamp": taken, "received_at": received,
           "speed": "90", "mileage": mileage, "hard_braking_event": "true"}
    return row


def _land_readings(spark, folder, readings):
    """Write one file for each list of readings."""
    schema = RAW_SCHEMAS["iot_telematics"]
    for part in readings:
        strings = spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in part],
                                        ", ".join(f"{f.name} string" for f in schema))
        strings.select(*[F.col(f.name).cast(f.dataType) for f in schema]).coalesce(1).write.mode("append").parquet(
            f"{folder}/iot_telematics")
        time.sleep(0.05)  # files are read by their time of change


def test_files_out_of_order_write_no_window_twice(spark, scratch_dir):
    first = _reading(1, "2024-01-01 10:05:00", "2024-01-01 10:06:00")
    ahead = _reading(2, "2024-09-01 00:00:00", "2024-01-01 10:07:00")  # stamped months ahead: closes nothing
    later = _reading(3, "2024-03-01 08:00:00", "2024-03-01 08:01:00")
    stray = _reading(1, "2024-01-01 10:55:00", "2024-01-01 10:56:00")  # arrived in time, but its file lands last
    _land_readings(spark, scratch_dir, [[first, ahead], [dict(first, speed="20")], [later], [later], [stray]])
    found = rows(streaming.stream_speeding_windows_hourly(
        spark, scratch_dir, f"{scratch_dir}/out", f"{scratch_dir}/ckpt", max_files_per_trigger=1))
    assert sorted((r[0], r[3], r[4]) for r in found) == [(1, 2, 1), (2, 1, 1), (3, 2, 2)]


def test_trips_end_after_more_than_the_gap(spark, scratch_dir):
    times = ["10:00:00", "10:30:00", "11:00:01", "11:30:01"]
    readings = [_reading(1, f"2024-01-01 {t}", "2024-01-01 11:40:00", str(i)) for i, t in enumerate(times)]
    _land_readings(spark, scratch_dir, [[*readings, readings[0]], [readings[1]]])
    found = rows(streaming.stream_trip_sessions(
        spark, scratch_dir, f"{scratch_dir}/out", f"{scratch_dir}/ckpt", max_files_per_trigger=1))
    assert sorted((f"{r[1]:%H:%M:%S}", f"{r[2]:%H:%M:%S}", r[3], r[5]) for r in found) == [
        ("10:00:00", "10:30:00", 2, 1.0), ("11:00:01", "11:30:01", 2, 1.0)]


def test_payout_totals_survive_restart(spark, scratch_dir):
    log_dir, ckpt = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "ckpt")
    result = run_twice(spark, "payouts", scratch_dir, lambda src, first_run: streaming.stream_payout_totals(
        spark, src, log_dir, ckpt, max_files_per_trigger=1))
    payouts = bronze.bronze_payouts(read_feed(spark, data_dir("sf0.01"), "payouts"))
    first = claims.distinct_payments(payouts.filter(F.col("claim_id").isNotNull()))
    expected = first.groupBy("claim_id").agg(
        F.sum("amount_paid").alias("total_paid"), F.count(F.lit(1)).alias("payments"),
        F.max("payment_date").alias("last_payment_date"), F.max("received_at").alias("last_received_at"),
    )
    assert rows_match(rows(result.select(*expected.columns)), rows(expected))


@pytest.mark.parametrize("replay", [False, True])
def test_policy_risk_survives_restart_and_replay(spark, scratch_dir, replay):
    log_dir, ckpt = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "ckpt")
    result = run_twice(spark, "iot_telematics", scratch_dir, lambda src, first_run: (
        streaming.stream_policy_risk_running(spark, src, log_dir, ckpt, max_files_per_trigger=1)))
    readings = bronze.bronze_iot_telematics(read_feed(spark, data_dir("sf0.01"), "iot_telematics"))
    if replay:
        # A batch replayed after a failure rewrites its own changes, nothing more.
        logged = spark.read.parquet(log_dir).filter(F.col("batch") == 0).drop("batch")
        first = spark.createDataFrame(logged.collect(), logged.schema)
        streaming.write_changes(log_dir, first, 0, streaming.SUMMARY_KEYS)
        log = spark.read.parquet(log_dir)
        result = streaming.policy_risk_view(
            streaming.latest_rows(log, streaming.SUMMARY_KEYS, streaming.SUMMARY_COLUMNS))
    assert rows_match(rows(result), rows(telematics.telematics_policy_summary(readings)))


def test_change_log_is_read_from_its_last_whole_table(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(streaming, "WHOLE_TABLE_EVERY", 3)
    log_dir, expected = f"{scratch_dir}/log", {}
    for batch in range(8):
        changed = {batch: batch, 0: batch * 10, None: -batch}
        expected |= changed
        for _ in range(2):  # the second time is a replay
            streaming.write_changes(log_dir, spark.createDataFrame(list(changed.items()), "k long, v long"), batch, ["k"])
    log = streaming.read_changes(spark, log_dir)
    assert log.agg(F.min("batch")).first()[0] == 6
    assert {r.k: r.v for r in streaming.latest_rows(log, ["k"], ["k", "v"]).collect()} == expected


@pytest.mark.parametrize("name", [
    "stream_bronze_payouts", "stream_speeding_windows_hourly", "stream_late_arrival_monitor", "stream_trip_sessions",
    "stream_payout_totals", "stream_policy_risk_running"])
def test_a_job_goes_on_in_its_folder(spark, scratch_dir, name):
    raw = data_dir("sf0.001")
    first = rows(getattr(jobs, name)(spark, raw, folder=scratch_dir))
    assert first and rows_match(first, rows(getattr(jobs, name)(spark, raw, folder=scratch_dir)))


@pytest.mark.parametrize("name, feed", [
    ("stream_bronze_iot_telematics", "iot_telematics"),
    ("stream_bronze_payouts", "payouts"),
    ("stream_late_arrival_monitor", "iot_telematics"),
    ("stream_payout_totals", "payouts"),
    ("stream_policy_risk_running", "iot_telematics"),
    ("stream_speeding_windows_hourly", "iot_telematics"),
    ("stream_trip_sessions", "iot_telematics"),
])
def test_a_feed_may_be_a_folder_of_files(spark, scratch_dir, name, feed):
    raw = data_dir("sf0.001")
    read_feed(spark, raw, feed).repartition(3).write.parquet(f"{scratch_dir}/{feed}.parquet")
    found = rows(getattr(jobs, name)(spark, scratch_dir))
    assert found and rows_match(found, rows(getattr(jobs, name)(spark, raw)))


def test_continuous_ingestion_returns_the_running_query(spark, scratch_dir):
    query = streaming.ingest_bronze(spark, data_dir("sf0.001"), "payouts", f"{scratch_dir}/out", f"{scratch_dir}/ckpt",
                                    available_now=False)
    try:
        assert query.isActive
    finally:
        query.stop()
