"""Incremental merges equal a full rebuild; published tables are all-or-nothing."""

import pytest
from pyspark.sql import functions as F

from coverwise import jobs
from coverwise.plans import incremental
from coverwise.plans.layers import ALL_TABLES, COMMENTS
from coverwise.sources.tables import TableStore
from tests.compare import rows_match
from tests.conftest import data_dir


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_upsert_equals_rebuild_and_is_idempotent(spark, scratch_dir):
    raw = data_dir("sf0.01")
    store = TableStore(spark, scratch_dir)
    merged = jobs.upsert_dim_customers(spark, raw, store=store)
    full = jobs.dim_customers(spark, raw, write=False)
    assert rows_match(rows(merged), rows(full))
    again = incremental.upsert_dim_customers(store, jobs.layers(spark, raw).bronze_customers.filter(
        F.col("updated_at") >= F.to_timestamp(F.lit(jobs.UPSERT_CUTOFF))))
    assert rows_match(rows(again), rows(full))


def test_claims_merge_equals_rebuild(spark, scratch_dir):
    raw = data_dir("odd")
    merged = jobs.merge_claims_lifecycle_incremental(spark, raw, store=TableStore(spark, scratch_dir))
    full = jobs.fact_claims_lifecycle(spark, raw, write=False).select(*merged.columns)
    assert rows_match(rows(merged), rows(full))


@pytest.mark.parametrize("finished_writes", [0, 1, 2])
def test_claims_merge_can_be_repeated_after_a_crash(spark, scratch_dir, finished_writes):
    raw = data_dir("sf0.001")
    lay = jobs.layers(spark, raw, materialize=jobs.RISK)
    store = TableStore(spark, scratch_dir, register=False)
    cutoff = F.to_timestamp(F.lit(jobs.MERGE_CUTOFF))
    early_claim = F.col("filed_date").isNull() | (F.col("filed_date").cast("timestamp") < cutoff)
    early_pay = F.col("received_at") < cutoff
    claims, paid, risk = lay.bronze_claims, lay.bronze_payouts, lay.fact_policy_risk_profile
    incremental.start_claims_lifecycle(store, claims.filter(early_claim), risk, paid.filter(early_pay), "first")
    write, left = store.write, [finished_writes]

    def crash_later(*args, **kwargs):
        if not left[0]:
            raise ConnectionError("the cluster is gone")
        left[0] -= 1
        return write(*args, **kwargs)

    store.write = crash_later
    with pytest.raises(ConnectionError):
        incremental.merge_claims_lifecycle(store, claims.filter(~early_claim), risk, paid.filter(~early_pay), "second")
    store.write = write
    for _ in range(2):
        merged = incremental.merge_claims_lifecycle(
            store, claims.filter(~early_claim), risk, paid.filter(~early_pay), "second")
    full = lay.fact_claims_lifecycle.select(*merged.columns)
    assert rows_match(rows(merged), rows(full))


def test_refresh_writes_every_table_with_comments(spark, scratch_dir):
    raw = data_dir("sf0.001")
    store = TableStore(spark, scratch_dir)
    first = dict(rows(jobs.refresh_all_layers(spark, raw, store=store)))
    assert set(first) == set(ALL_TABLES)
    for name in ALL_TABLES:
        assert store.read(name).count() == first[name]
        assert store.comment(name) == COMMENTS[name]
    second = dict(rows(jobs.refresh_all_layers(spark, raw, store=store)))
    assert second == first
    assert rows_match(rows(store.read("kpi_loss_ratio")), rows(jobs.kpi_loss_ratio(spark, raw, write=False)))


def test_unfinished_version_is_never_read(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.write(spark.range(3), "t")
    # A newer version folder without the commit marker, as a crashed writer leaves it.
    crashed = f"{scratch_dir}/t/v_99999999T999999999999_crashed"
    spark.range(10).write.parquet(crashed)
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(crashed + "/_SUCCESS")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(marker, False)
    assert store.read("t").count() == 3
    assert len(store.versions("t")) == 1
