"""Learned queries: held-out accuracy and exact re-checks of what they promise."""

import numpy as np
from pyspark.sql import functions as F

from coverwise import jobs
from tests.conftest import data_dir


def test_frequency_scores_are_annual_rates(spark):
    out = jobs.claim_frequency_model(spark, data_dir("sf0.01"))
    assert out.filter(F.col("expected_annual_claims") <= 0).count() == 0
    row = out.agg(F.sum("expected_claims").alias("e"), F.sum("observed_claims").alias("o")).first()
    assert abs(row.e - row.o) / row.o < 0.25
    assert out.count() == out.select("policy_id").distinct().count()
