"""Properties: ANSI independence, row preservation, chained intervals, parser round trips."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coverwise import jobs
from coverwise.functions.parsing import parse_number
from coverwise.plans import bronze
from coverwise.sources.feeds import read_feed
from tests.compare import rows_match
from tests.conftest import data_dir


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_same_results_with_ansi_on_and_off(spark):
    raw = data_dir("odd")
    results = []
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            results.append((rows(jobs.kpi_loss_ratio(spark, raw, write=False)),
                            rows(jobs.bronze_customers(spark, raw, write=False)),
                            rows(jobs.bronze_policies(spark, raw, write=False))))
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")
    for a, b in zip(*results):
        assert rows_match(a, b)


def test_bronze_keeps_every_row(spark):
    raw = data_dir("sf0.01")
    lay = jobs.layers(spark, raw)
    for table, feed in (("bronze_customers", "policyholders"), ("bronze_policies", "policies"),
                        ("bronze_claims", "claims"), ("bronze_payouts", "payouts"),
                        ("bronze_iot_telematics", "iot_telematics")):
        assert getattr(lay, table).count() == read_feed(spark, raw, feed).count()


def test_results_ignore_input_partitioning(spark):
    raw = data_dir("sf0.01")
    shuffled = read_feed(spark, raw, "policies").repartition(7, "vehicle_id")
    assert rows_match(rows(bronze.bronze_policies(shuffled)), rows(jobs.bronze_policies(spark, raw, write=False)))


def test_version_intervals_chain(spark):
    dim = jobs.dim_customers(spark, data_dir("sf0.01"), write=False).filter(F.col("customer_id").isNotNull())
    by_id = {}
    for r in dim.collect():
        by_id.setdefault(r.customer_id, []).append(r)
    for versions in by_id.values():
        versions.sort(key=lambda r: (r.valid_from is not None, r.valid_from))
        for a, b in zip(versions, versions[1:]):
            assert a.valid_to == b.valid_from and not a.is_current
        assert versions[-1].is_current and versions[-1].valid_to is None


def test_default_processing_lag_is_zero(spark):
    lag = jobs.kpi_claim_processing_lag(spark, data_dir("sf0.1"), write=False)
    assert lag.filter((F.col("avg_processing_days") != 0) | (F.col("median_processing_days") != 0)
                      | (F.col("claims_processed_over_60_days") != 0)).count() == 0
    assert lag.count() > 0


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, width=64), min_size=1, max_size=20))
def test_number_text_round_trips(spark, values):
    texts = [repr(v) for v in values]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert [r[0] for r in df.select(parse_number("s")).collect()] == [float(t) for t in texts]
