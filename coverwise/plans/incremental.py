"""Incremental maintenance of the customer dimension and the claims fact.

Without a transactional table format, a merge computes only the changed rows
(the groups and keys a batch touches) and publishes the result as a new table
version, carrying untouched rows over unchanged.  Both merges are idempotent:
the dimension merge because picking the best row per group is, the claims
merge because batches are numbered and every version of the fact carries the
number of the last batch in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverwise.config import DEFAULT_RULES, Rules
from coverwise.functions.text import name_key
from coverwise.operators.history import scd2_intervals
from coverwise.operators.keys import join_null_safe, latest_per_group
from coverwise.plans import silver
from coverwise.session import ensure_checkpoint_dir
from coverwise.sources.tables import TableStore

_DIM_VERSION = silver.VERSION_COLUMNS


def merge_customer_changes(dim: DataFrame, changes: DataFrame, rules: Rules = DEFAULT_RULES,
                           with_changed_ids: bool = False):
    """The dimension after adding a batch of bronze customer rows.

    Only (name key, birth date) groups present in ``changes`` can get a new
    surviving row, and only customers that gain or lose a surviving row need
    their validity intervals recomputed; every other row is kept as it is.
    """
    ensure_checkpoint_dir(dim.sparkSession)
    clean = silver.clean_customers(changes, rules).drop("name_key")
    survivors = dim.select(*_DIM_VERSION, F.col("valid_from").alias("updated_at"))
    # The batch's rows and what they touch are read by several branches below;
    # checkpointing them computes each once (their size follows the batch).
    keyed_new = clean.withColumn("__nk", name_key("name")).checkpoint()
    keyed_old = survivors.withColumn("__nk", name_key("name"))
    groups = keyed_new.select("__nk", "dob").distinct()
    touched_old = join_null_safe(keyed_old, groups, ["__nk", "dob"], "left_semi").checkpoint()
    ts = F.col("updated_at")
    best = latest_per_group(
        touched_old.unionByName(keyed_new), ["__nk", "dob"], [ts.isNotNull(), ts], [*_DIM_VERSION, "updated_at"]
    ).checkpoint()
    row_id = F.struct(*[F.col(c) for c in [*_DIM_VERSION, "updated_at"]])
    old_ids = touched_old.select(row_id.alias("__r"), "customer_id")
    new_ids = best.select(row_id.alias("__r"), "customer_id")
    changed_ids = (
        old_ids.join(new_ids, "__r", "left_anti").select("customer_id")
        .union(new_ids.join(old_ids, "__r", "left_anti").select("customer_id"))
        .distinct()
        .checkpoint()
    )
    untouched_groups = join_null_safe(keyed_old, groups, ["__nk", "dob"], "left_anti").drop("__nk")
    all_survivors = untouched_groups.unionByName(best)
    affected = join_null_safe(all_survivors, changed_ids, ["customer_id"], "left_semi")
    rebuilt = scd2_intervals(affected, "customer_id", "updated_at", tie_breakers=_DIM_VERSION[1:]).select(
        *silver.DIM_COLUMNS
    )
    kept = join_null_safe(dim, changed_ids, ["customer_id"], "left_anti")
    merged = kept.unionByName(rebuilt)
    return (merged, changed_ids) if with_changed_ids else merged


def upsert_dim_customers(store: TableStore, changes: DataFrame, rules: Rules = DEFAULT_RULES,
                         table: str = "dim_customers") -> DataFrame:
    """Merge ``changes`` into the stored dimension and publish the new version.

    When no customer gains or loses a version (for example a batch merged a
    second time), nothing is written.
    """
    merged, changed_ids = merge_customer_changes(store.read(table), changes, rules, with_changed_ids=True)
    if changed_ids.limit(1).count() == 0:
        return store.read(table)
    store.write(merged, table, silver.COMMENTS["dim_customers"])
    return store.read(table)


def _combine_totals(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per-claim payout totals after adding the totals of a new batch."""
    joined = old.alias("o").join(new.alias("n"), "claim_id", "full")
    paid = F.when(F.col("o.total_amount_paid").isNull(), F.col("n.total_amount_paid")).when(
        F.col("n.total_amount_paid").isNull(), F.col("o.total_amount_paid")
    ).otherwise(F.col("o.total_amount_paid") + F.col("n.total_amount_paid"))
    return joined.select(
        "claim_id", paid.alias("total_amount_paid"),
        F.greatest("o.last_payment_date", "n.last_payment_date").alias("last_payment_date"),
    )


LOG_TABLE = "claims_lifecycle_merge_log"
TOTALS_TABLE = "claim_payout_totals"
TOTALS_COMMENT = "Per-claim payout totals applied to the claims lifecycle"


def start_claims_lifecycle(store: TableStore, claims: DataFrame, risk: DataFrame, payouts: DataFrame,
                           batch_id: str, rules: Rules = DEFAULT_RULES, table: str = "fact_claims_lifecycle") -> None:
    """Build the lifecycle fact from a first batch and record its payout totals."""
    store.write(silver.payout_totals(payouts), TOTALS_TABLE, TOTALS_COMMENT, tag=0)
    _log_batch(store, None, batch_id, 0)
    store.write(silver.fact_claims_lifecycle(claims, risk, payouts, rules, totals=store.read(TOTALS_TABLE, tag=0)), table,
                silver.COMMENTS["fact_claims_lifecycle"], tag=0)


def _log_batch(store: TableStore, applied: DataFrame | None, batch_id: str, number: int) -> None:
    entry = store.spark.createDataFrame([(batch_id, number)], "batch_id string, number long")
    store.write(entry if applied is None else applied.unionByName(entry), LOG_TABLE, "Merge batches by number")


def merge_claims_lifecycle(store: TableStore, claims: DataFrame, risk: DataFrame, payouts: DataFrame,
                           batch_id: str, rules: Rules = DEFAULT_RULES,
                           table: str = "fact_claims_lifecycle") -> DataFrame:
    """Merge a batch of new claims and payments into the stored lifecycle fact.

    Claims whose payments changed get new totals, last payment date and
    status; new claims are added with totals over every payment seen so far.
    Writing the fact, as version ``number``, is what applies a batch.  Totals
    and log are written before it and count only up to the fact's number, so a
    merge that broke off anywhere is simply repeated, and a batch that the
    fact includes is skipped.
    """
    current = store.current_tag(table)
    number = current + 1
    applied = store.read(LOG_TABLE).filter(F.col("number") <= current)
    if applied.filter(F.col("batch_id") == batch_id).limit(1).count() > 0:
        return store.read(table)
    fact = store.read(table)
    batch_totals = silver.payout_totals(payouts)
    totals = _combine_totals(store.read(TOTALS_TABLE, tag=current), batch_totals)
    store.write(totals, TOTALS_TABLE, TOTALS_COMMENT, tag=number)
    totals = store.read(TOTALS_TABLE, tag=number)
    _log_batch(store, applied, batch_id, number)

    changed = batch_totals.select("claim_id")
    stale = fact.join(changed, "claim_id", "left_semi")
    kept = fact.join(changed, "claim_id", "left_anti")
    new_totals = totals.select("claim_id", F.col("total_amount_paid").alias("__paid"),
                               F.col("last_payment_date").alias("__last"))
    status = F.col("status")
    refreshed = stale.join(new_totals, "claim_id", "left").withColumn(
        "status",
        F.when((status == "CLOSED") & (F.col("__last") > F.date_add("filed_date", rules.reopen_after_days)),
               F.lit("REOPENED")).otherwise(status)
        if rules.reopen_after_days is not None else status,
    ).withColumn("total_amount_paid", F.coalesce("__paid", F.lit(0.0))).withColumn(
        "last_payment_date", F.col("__last")
    ).select(*fact.columns)
    added = silver.fact_claims_lifecycle(claims, risk, payouts, rules, totals=totals).select(*fact.columns)
    store.write(kept.unionByName(refreshed).unionByName(added), table, silver.COMMENTS["fact_claims_lifecycle"], tag=number)
    return store.read(table)
