"""Rebuild every layer table from the raw feeds, in dependency order.

Each layer is written to the table store and the next layer reads the
written tables, which cuts the lineage at every layer boundary: a lost
executor recomputes from the last written table, not from the raw feeds, and
each table is built once however many consumers it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverwise.config import DEFAULT_RULES, Rules
from coverwise.plans import bronze, gold, silver
from coverwise.plans.layers import BRONZE_TABLES, COMMENTS, GOLD_TABLES, SILVER_TABLES
from coverwise.sources.feeds import read_feed
from coverwise.sources.tables import TableStore


def refresh_all_layers(spark: SparkSession, raw_dir: str, store: TableStore, rules: Rules = DEFAULT_RULES,
                       fmt: str = "parquet") -> DataFrame:
    """Write the twelve layer tables; returns (table_name, row_count) per table."""
    def raw(feed: str) -> DataFrame:
        return read_feed(spark, raw_dir, feed, fmt)

    builders = {
        "bronze_customers": lambda: bronze.bronze_customers(raw("policyholders"), rules),
        "bronze_policies": lambda: bronze.bronze_policies(raw("policies"), rules),
        "bronze_claims": lambda: bronze.bronze_claims(raw("claims"), rules),
        "bronze_payouts": lambda: bronze.bronze_payouts(raw("payouts"), rules),
        "bronze_iot_telematics": lambda: bronze.bronze_iot_telematics(raw("iot_telematics"), rules),
        "dim_customers": lambda: silver.dim_customers(store.read("bronze_customers"), rules),
        "fact_policy_risk_profile": lambda: silver.fact_policy_risk_profile(
            store.read("bronze_policies"), store.read("bronze_iot_telematics"), store.read("dim_customers"), rules),
        "fact_claims_lifecycle": lambda: silver.fact_claims_lifecycle(
            store.read("bronze_claims"), store.read("fact_policy_risk_profile"), store.read("bronze_payouts"), rules),
        "kpi_loss_ratio": lambda: gold.kpi_loss_ratio(
            store.read("fact_policy_risk_profile"), store.read("fact_claims_lifecycle"), rules),
        "kpi_claim_processing_lag": lambda: gold.kpi_claim_processing_lag(store.read("fact_claims_lifecycle"), rules),
        "kpi_premium_leakage_analysis": lambda: gold.kpi_premium_leakage_analysis(
            store.read("fact_policy_risk_profile"), store.read("dim_customers"), rules),
        "kpi_frequency_severity": lambda: gold.kpi_frequency_severity(
            store.read("fact_policy_risk_profile"), store.read("fact_claims_lifecycle"), rules),
    }
    counts = []
    for name in (*BRONZE_TABLES, *SILVER_TABLES, *GOLD_TABLES):
        store.write(builders[name](), name, COMMENTS[name])
        counts.append((name, store.read(name).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
