"""The command line runs one job or the whole refresh."""

import os

from coverwise import jobs
from coverwise.__main__ import main
from coverwise.sources.tables import TableStore
from tests.compare import rows_match
from tests.conftest import data_dir


def test_run_writes_the_job_result(spark, scratch_dir):
    raw, out = data_dir("sf0.001"), os.path.join(scratch_dir, "out")
    main(["run", "claim_reporting_delay", raw, out])
    expected = [tuple(r) for r in jobs.claim_reporting_delay(spark, raw).collect()]
    assert rows_match([tuple(r) for r in spark.read.parquet(out).collect()], expected)


def test_refresh_publishes_every_table(spark, scratch_dir):
    tables = os.path.join(scratch_dir, "tables")
    main(["refresh", data_dir("sf0.001"), "--as-of", "2024-06-30", "--tables", tables])
    store = TableStore(spark, tables)
    assert store.read("kpi_premium_leakage_analysis").count() == jobs.kpi_premium_leakage_analysis(
        spark, data_dir("sf0.001"), write=False).count()
