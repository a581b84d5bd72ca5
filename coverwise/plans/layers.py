"""Lazy view of every layer built from one landing directory.

Each property is a DataFrame plan; nothing runs until an action.  A query
that needs several tables composes them into one plan, so Spark prunes the
columns and the shuffles it does not need and reuses identical exchanges.

With ``materialize`` (True for all, or a set of table names) the named silver
tables are computed once and cut from their lineage with a reliable checkpoint
in the shared checkpoint folder.  Reports
that read the fact tables several times then scan the telematics feed once
instead of once per consumer, and a lost executor recomputes from the
checkpoint rather than from the raw feeds.

Quality flags need a join per repeated key.  Without ``flags`` the tables
lack these columns, and reports that do not use them scan each feed once.
``schemas`` may replace the declared schema of a feed, by its name.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coverwise.config import DEFAULT_RULES, Rules
from coverwise.plans import bronze, gold, silver
from coverwise.session import ensure_checkpoint_dir
from coverwise.sources.feeds import FEEDS, read_feed


class Layers:
    def __init__(self, spark: SparkSession, raw_dir: str | None, rules: Rules = DEFAULT_RULES, fmt: str | None = None,
                 overrides: dict[str, DataFrame] | None = None, materialize: bool | frozenset[str] = False,
                 flags: bool = True, schemas: Mapping[str, StructType | str] | None = None):
        self.spark = spark
        self.raw_dir = raw_dir
        self.rules = rules
        self.fmt = fmt
        self.materialize = materialize
        self.flags = flags
        self.schemas = schemas or {}
        for name, df in (overrides or {}).items():
            self.__dict__[name] = df

    def raw(self, feed: str) -> DataFrame:
        if self.raw_dir is None:
            raise ValueError(f"the raw feed {feed} is needed, but only published tables were given")
        return read_feed(self.spark, self.raw_dir, feed, self.fmt, self.schemas.get(feed))

    @cached_property
    def bronze_customers(self) -> DataFrame:
        build = bronze.bronze_customers if self.flags else bronze.type_customers
        return build(self.raw("policyholders"), self.rules)

    @cached_property
    def bronze_policies(self) -> DataFrame:
        build = bronze.bronze_policies if self.flags else bronze.type_policies
        return build(self.raw("policies"), self.rules)

    @cached_property
    def bronze_claims(self) -> DataFrame:
        build = bronze.bronze_claims if self.flags else bronze.type_claims
        return build(self.raw("claims"), self.rules)

    @cached_property
    def bronze_payouts(self) -> DataFrame:
        return bronze.bronze_payouts(self.raw("payouts"), self.rules)

    @cached_property
    def bronze_iot_telematics(self) -> DataFrame:
        return bronze.bronze_iot_telematics(self.raw("iot_telematics"), self.rules)

    def _settle(self, df: DataFrame, name: str) -> DataFrame:
        wanted = self.materialize if isinstance(self.materialize, bool) else name in self.materialize
        if not wanted:
            return df
        ensure_checkpoint_dir(self.spark)
        return df.checkpoint(eager=True)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return self._settle(silver.dim_customers(self.bronze_customers, self.rules), "dim_customers")

    @cached_property
    def fact_policy_risk_profile(self) -> DataFrame:
        return self._settle(silver.fact_policy_risk_profile(
            self.bronze_policies, self.bronze_iot_telematics, self.dim_customers, self.rules
        ), "fact_policy_risk_profile")

    @cached_property
    def fact_claims_lifecycle(self) -> DataFrame:
        return self._settle(silver.fact_claims_lifecycle(
            self.bronze_claims, self.fact_policy_risk_profile, self.bronze_payouts, self.rules
        ), "fact_claims_lifecycle")

    @cached_property
    def kpi_loss_ratio(self) -> DataFrame:
        return gold.kpi_loss_ratio(self.fact_policy_risk_profile, self.fact_claims_lifecycle, self.rules)

    @cached_property
    def kpi_claim_processing_lag(self) -> DataFrame:
        return gold.kpi_claim_processing_lag(self.fact_claims_lifecycle, self.rules)

    @cached_property
    def kpi_premium_leakage_analysis(self) -> DataFrame:
        return gold.kpi_premium_leakage_analysis(self.fact_policy_risk_profile, self.dim_customers, self.rules)

    @cached_property
    def kpi_frequency_severity(self) -> DataFrame:
        return gold.kpi_frequency_severity(self.fact_policy_risk_profile, self.fact_claims_lifecycle, self.rules)


BRONZE_TABLES = ("bronze_customers", "bronze_policies", "bronze_claims", "bronze_payouts", "bronze_iot_telematics")
BRONZE_OF_FEED = dict(zip(FEEDS, BRONZE_TABLES))
SILVER_TABLES = ("dim_customers", "fact_policy_risk_profile", "fact_claims_lifecycle")
GOLD_TABLES = ("kpi_loss_ratio", "kpi_claim_processing_lag", "kpi_premium_leakage_analysis", "kpi_frequency_severity")
ALL_TABLES = BRONZE_TABLES + SILVER_TABLES + GOLD_TABLES
COMMENTS = {**bronze.COMMENTS, **silver.COMMENTS, **gold.COMMENTS}
