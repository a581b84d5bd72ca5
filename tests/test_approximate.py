"""Sketch-based queries stay within their stated error of the exact answer."""

import math

from pyspark.sql import functions as F

from coverwise import jobs
from tests.conftest import data_dir


def test_distinct_estimates_within_five_percent(spark):
    raw = data_dir("sf0.1")
    est = {r.month: r for r in jobs.approx_distinct_devices_monthly(spark, raw).collect()}
    readings = jobs.layers(spark, raw).bronze_iot_telematics.filter(F.col("timestamp").isNotNull())
    exact = readings.groupBy(F.date_trunc("month", "timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("device_id").alias("d"), F.count_distinct("policy_id").alias("p"))
    for r in exact.collect():
        e = est[r.month]
        assert e.readings == r.n
        assert abs(e.devices_est - r.d) <= 0.05 * r.d
        assert abs(e.policies_est - r.p) <= 0.05 * max(r.p, 1)


def test_quantiles_within_one_percent_rank(spark):
    raw = data_dir("sf0.01")
    got = {r.claim_type: r for r in jobs.approx_claim_amount_quantiles(spark, raw).collect()}
    claims = jobs.layers(spark, raw).bronze_claims.filter(F.col("claim_amount").isNotNull())
    per_claim = claims.groupBy("claim_type", "claim_id").agg(F.max("claim_amount").alias("a"))
    groups = {}
    for r in per_claim.collect():
        groups.setdefault(r.claim_type, []).append(r.a)
    for claim_type, values in groups.items():
        values.sort()
        n = len(values)
        row = got[claim_type]
        assert row.claims == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= math.ceil(0.01 * n)


def test_top_reading_policies_are_exact(spark):
    raw = data_dir("sf0.01")
    got = [(r.rank, r.policy_id, r.readings_est) for r in jobs.approx_top_reading_policies(spark, raw).collect()]
    readings = jobs.layers(spark, raw).bronze_iot_telematics.filter(F.col("policy_id").isNotNull())
    counts = sorted(((-r.n, r.policy_id) for r in readings.groupBy("policy_id").agg(F.count(F.lit(1)).alias("n"))
                     .collect()))[:20]
    assert sorted(got) == [(i + 1, p, float(-n)) for i, (n, p) in enumerate(counts)]
