"""Streaming jobs: ingestion, watermarked windows, sessions and running upserts.

Every job keeps its progress in a checkpoint folder and can be stopped and
restarted between micro-batches:

* append-only ingestion writes through Spark's file sink, whose commit log
  makes each batch land exactly once;
* hourly windows, trips and known payments live in Spark's state store, which
  a watermark keeps bounded; each window or trip is written once, when final;
* running tables are change logs written with ``foreachBatch``: a batch names
  its own folder, so a batch replayed after a failure changes nothing.

The watermark of windows and trips follows arrival time (the latest
``received_at`` seen), not reading time: some readings carry times far ahead
of their arrival, which would close other windows early.  With
``available_now`` a job processes everything present and stops; what is still
open then is read from the state store and returned alongside the final rows.
Otherwise it returns the running query, which the caller may stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from coverwise.config import DEFAULT_RULES, Rules
from coverwise.functions.business import risk_category, risk_score
from coverwise.operators.keys import latest_per_group
from coverwise.plans import bronze, telematics
from coverwise.sources.feeds import RAW_SCHEMAS, is_dir, stream_feed


def _hour():
    return F.expr("INTERVAL 1 HOUR")


def _run(writer, available_now: bool = True, processing_time: str | None = None):
    """Start a query; with ``available_now`` wait until the input is drained."""
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        query = writer.trigger(processingTime=processing_time or "1 minute").start()
    return query


# Append-only ingestion ------------------------------------------------------------

def ingest_bronze(spark: SparkSession, source_dir: str, feed: str, out_dir: str, checkpoint: str,
                  rules: Rules = DEFAULT_RULES, available_now: bool = True,
                  max_files_per_trigger: int | None = None) -> DataFrame | StreamingQuery:
    """Stream a raw feed through its row-level bronze typing into Parquet files.

    Supported for feeds whose bronze flags look at one row only (payouts,
    telematics).  Returns the written table once the input is processed.
    """
    typing = {"payouts": bronze.bronze_payouts, "iot_telematics": bronze.bronze_iot_telematics}[feed]
    typed = typing(stream_feed(spark, source_dir, feed, max_files_per_trigger), rules)
    writer = typed.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
    query = _run(writer, available_now)
    if not available_now:
        return query
    return spark.read.parquet(out_dir)


# Watermarked windows ------------------------------------------------------------------

def _typed_readings(spark: SparkSession, source_dir: str, rules: Rules, max_files: int | None) -> DataFrame:
    return bronze.bronze_iot_telematics(stream_feed(spark, source_dir, "iot_telematics", max_files), rules)


def _closed_by_arrival(rows: DataFrame, arrivals: DataFrame, tolerance_minutes: int) -> DataFrame:
    """Rows with a watermark on ``closes_at`` that moves with the latest ``received_at`` of ``arrivals``.

    Spark takes the lower of two watermarks.  The second comes from the arrival
    times, whose own rows are dropped behind it, so a ``closes_at`` far in the
    future closes nothing.  Files may land out of order by the tolerance.
    """
    delay = f"{tolerance_minutes} minutes"
    clock = arrivals.select(*[
        (F.col("received_at") if name == "closes_at" else F.lit(None)).cast(kind).alias(name) for name, kind in rows.dtypes
    ]).withWatermark("closes_at", delay).filter(F.col("closes_at") < F.lit("0001-01-01").cast("timestamp"))
    return rows.withWatermark("closes_at", delay).unionByName(clock)


def _final_and_open(spark: SparkSession, out_dir: str, checkpoint: str, schema: StructType) -> DataFrame:
    """Rows written by an aggregating stream, and those that its state still holds."""
    columns = [StructField(f.name, f.dataType) for f in schema]  # written columns may all be null
    state = spark.read.format("statestore").load(checkpoint)
    # State values are named after their functions, some alike, so they are taken by place; the key holds what they lack.
    keys = len(columns) - len(state.schema["value"].dataType)
    still_open = state.select(
        *[F.col("key")[f.name].alias(f.name) for f in columns[:keys]],
        F.col("value").cast(StructType(columns[keys:])).alias("value")).select(*[f.name for f in columns[:keys]], "value.*")
    if not is_dir(spark, out_dir):
        return still_open
    return spark.read.schema(StructType(columns)).parquet(out_dir).unionByName(still_open)


def hourly_policy_windows(readings: DataFrame, lateness_hours: int = 24, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per policy and hour of reading time: readings, speeding, braking, top speed.

    A reading counts only if it arrived at most ``lateness_hours`` after its
    window closed; this rule is applied on arrival time, so the result does
    not depend on how the input was cut into micro-batches.
    """
    return _window_counts(_window_input(readings, lateness_hours), rules).select(*WINDOW_COLUMNS)


def _window_input(readings: DataFrame, lateness_hours: int) -> DataFrame:
    """Readings that count, with their hour and the time until which it takes readings."""
    valid = readings.filter(F.col("policy_id").isNotNull() & F.col("timestamp").isNotNull())
    start = F.date_trunc("hour", F.col("timestamp"))
    return valid.select(
        "policy_id", "speed", "hard_braking_event", "received_at", start.alias("window_start"),
        (start + _hour()).alias("window_end"), (start + _hour() + F.expr(f"INTERVAL {lateness_hours} HOURS")).alias("closes_at"),
    ).filter("received_at <= closes_at")


def _window_counts(counted: DataFrame, rules: Rules) -> DataFrame:
    return counted.groupBy("policy_id", "window_start", "window_end", "closes_at").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("speed") > rules.speeding_mph).alias("speeding_readings"),
        F.count_if(F.col("hard_braking_event")).alias("braking_events"),
        F.max("speed").alias("max_speed"),
    )


WINDOW_COLUMNS = ["policy_id", "window_start", "window_end", "readings", "speeding_readings", "braking_events",
                  "max_speed"]


def stream_speeding_windows_hourly(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                                   lateness_hours: int = 24, tolerance_minutes: int = 60,
                                   rules: Rules = DEFAULT_RULES, available_now: bool = True,
                                   max_files_per_trigger: int | None = None) -> DataFrame | StreamingQuery:
    """Hourly per-policy reading counts, each window written once when final.

    Returns the final windows plus, for a finite input, the windows still
    open when the input ended.
    """
    readings = _typed_readings(spark, source_dir, rules, max_files_per_trigger)
    counts = _window_counts(_closed_by_arrival(_window_input(readings, lateness_hours), readings, tolerance_minutes), rules)
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", out_dir).option(
        "checkpointLocation", checkpoint)
    query = _run(writer, available_now)
    if not available_now:
        return query
    return _final_and_open(spark, out_dir, checkpoint, counts.schema).select(*WINDOW_COLUMNS)


def arrival_hour_health(readings: DataFrame) -> DataFrame:
    """Per arrival hour: readings, late readings (over 1 hour), unknown times, worst delay."""
    delay = F.unix_micros("received_at") - F.unix_micros("timestamp")
    return readings.groupBy(F.window("received_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(delay > 3_600_000_000).alias("late_readings"),
        F.count_if(F.col("timestamp").isNull()).alias("unknown_time"),
        (F.max(delay) / 3_600_000_000).alias("max_delay_hours"),
    ).select(F.col("w.start").alias("arrival_hour"), "readings", "late_readings", "unknown_time", "max_delay_hours")


def stream_late_arrival_monitor(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                                rules: Rules = DEFAULT_RULES, available_now: bool = True,
                                max_files_per_trigger: int | None = None, drain: bool = True) -> DataFrame | StreamingQuery:
    """Feed-health counts per arrival hour, each hour written once when complete."""
    readings = _typed_readings(spark, source_dir, rules, max_files_per_trigger).withWatermark(
        "received_at", "1 hour")
    writer = arrival_hour_health(readings).writeStream.outputMode("append").format("parquet").option(
        "path", out_dir).option("checkpointLocation", checkpoint)
    query = _run(writer, available_now)
    if not available_now:
        return query
    final = spark.read.parquet(out_dir)
    if not drain:
        return final
    # Hours are written in order, so those after the last written one are still open.
    written = final.agg(F.max("arrival_hour") + _hour()).first()[0]
    batch = bronze.bronze_iot_telematics(_batch_feed(spark, source_dir, "iot_telematics"), rules)
    if written is not None:
        batch = batch.filter(F.col("received_at") >= F.lit(written))
    return final.unionByName(arrival_hour_health(batch))


def _batch_feed(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    """The same input as the stream, read as a batch."""
    folder = f"{source_dir.rstrip('/')}/{feed}"
    reader = spark.read.schema(RAW_SCHEMAS[feed])
    if is_dir(spark, folder):
        return reader.parquet(folder)
    return reader.parquet(f"{source_dir.rstrip('/')}/{feed}.parquet")


# Trips ------------------------------------------------------------------------------------

def trip_input(readings: DataFrame, lateness_hours: int = 2) -> DataFrame:
    """Readings a trip may use: known time, arrived within the lateness limit."""
    return readings.filter(
        F.col("timestamp").isNotNull()
        & (F.col("received_at") <= F.col("timestamp") + F.expr(f"INTERVAL {lateness_hours} HOURS"))
    ).select(*telematics.READING_COLUMNS)


TRIP_COLUMNS = ["device_id", "trip_start", "trip_end", "readings", "policy_id", "distance", "max_speed",
                "braking_events"]


def stream_trip_sessions(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                         gap_seconds: int = 1800, lateness_hours: int = 2, tolerance_minutes: int = 60,
                         rules: Rules = DEFAULT_RULES, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> DataFrame | StreamingQuery:
    """Per-device trips closed by ``gap_seconds`` of silence, each written once when closed.

    Exact repeats are dropped while a copy may still arrive.  An open trip is
    one row of sums in the state store, however many readings it has.  Returns
    the closed trips plus, for a finite input, the trips still open when the
    input ended.
    """
    readings = _typed_readings(spark, source_dir, rules, max_files_per_trigger)
    usable = trip_input(readings, lateness_hours).withColumn(
        "closes_at", F.col("timestamp") + F.expr(f"INTERVAL {lateness_hours} HOURS"))
    distinct = _closed_by_arrival(usable, readings, tolerance_minutes).dropDuplicates()
    miles = F.when(F.col("mileage") >= 0, F.col("mileage"))
    trips = distinct.groupBy("device_id", F.session_window("closes_at", f"{gap_seconds} seconds").alias("open")).agg(
        F.min("timestamp").alias("trip_start"),
        F.max("timestamp").alias("trip_end"),
        F.count(F.lit(1)).alias("readings"),
        F.min("policy_id").alias("policy_id"),
        F.min(miles).alias("min_miles"),
        F.max(miles).alias("max_miles"),
        F.max(F.when(F.col("speed") >= 0, F.col("speed"))).alias("max_speed"),
        F.count_if(F.col("hard_braking_event")).alias("braking_events"),
    )
    writer = trips.writeStream.outputMode("append").format("parquet").option("path", out_dir).option(
        "checkpointLocation", checkpoint)
    query = _run(writer, available_now)
    if not available_now:
        return query
    return _final_and_open(spark, out_dir, checkpoint, trips.schema).withColumn(
        "distance", F.col("max_miles") - F.col("min_miles")).select(*TRIP_COLUMNS)


# Running upserts -----------------------------------------------------------------------------

PAYOUT_COLUMNS = ["claim_id", "total_paid", "payments", "last_payment_date", "last_received_at"]


def first_payments(payouts: DataFrame) -> DataFrame:
    """Each payment's earliest-received row, and the times of the first and last batch that brought it."""
    # current_timestamp is one fixed time in each micro-batch, also when it is replayed
    known = payouts.filter(F.col("claim_id").isNotNull() & F.col("payment_id").isNotNull()).withColumn(
        "batch_time", F.current_timestamp())
    return known.groupBy("payment_id").agg(
        F.min(F.struct(F.col("received_at").isNull().alias("unknown"), "received_at", "claim_id", "amount_paid",
                       "payment_date")).alias("first"),
        F.min("batch_time").alias("first_batch"), F.max("batch_time").alias("last_batch"))


def payout_totals_batch(log_dir: str, payments: DataFrame, batch_id: int) -> None:
    """Add the payments that a micro-batch brought for the first time to the totals of their claims.

    Only these claims are written.
    """
    totals = [F.sum("total_paid").alias("total_paid"), F.sum("payments").alias("payments"),
              F.max("last_payment_date").alias("last_payment_date"), F.max("last_received_at").alias("last_received_at")]
    counted = payments.filter("first_batch = last_batch").select("first.*").select(
        "claim_id", F.col("amount_paid").alias("total_paid"), F.lit(1).cast("long").alias("payments"),
        F.col("payment_date").alias("last_payment_date"), F.col("received_at").alias("last_received_at"),
    ).groupBy("claim_id").agg(*totals).persist()
    changed = counted
    earlier = read_changes(payments.sparkSession, log_dir, before=batch_id)
    if earlier is not None:
        touched = earlier.join(counted.select("claim_id"), "claim_id", "left_semi")
        changed = counted.unionByName(latest_rows(touched, ["claim_id"], counted.columns)).groupBy("claim_id").agg(*totals)
    write_changes(log_dir, changed, batch_id, ["claim_id"])
    counted.unpersist()


def stream_payout_totals(spark: SparkSession, source_dir: str, log_dir: str, checkpoint: str,
                         rules: Rules = DEFAULT_RULES, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> DataFrame | StreamingQuery:
    """Per-claim payout totals kept current from the payment stream.

    Each payment id counts once with its first-received row: the state store
    remembers the payments seen, and later rows of them change nothing.
    """
    typed = bronze.bronze_payouts(stream_feed(spark, source_dir, "payouts", max_files_per_trigger), rules)
    writer = first_payments(typed).writeStream.outputMode("update").foreachBatch(
        lambda payments, batch_id: payout_totals_batch(log_dir, payments, batch_id)).option("checkpointLocation", checkpoint)
    query = _run(writer, available_now)
    if not available_now:
        return query
    return latest_rows(read_changes(spark, log_dir), ["claim_id"], PAYOUT_COLUMNS)


def policy_summary_aggregates(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Running aggregates per policy and device, kept by Spark's state store in a stream.

    Every state row has a fixed size, however many devices a fleet policy has;
    :func:`policy_risk_view` sums the devices of a policy.
    """
    return readings.groupBy("policy_id", "device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.max("mileage").alias("max_mileage"),
        F.min("mileage").alias("min_mileage"),
        F.count_if(F.col("hard_braking_event")).alias("hard_braking_count"),
        F.count_if(F.col("speed") > rules.speeding_mph).alias("speeding_events_count"),
        F.min("timestamp").alias("first_reading"),
        F.max("timestamp").alias("last_reading"),
    )


WHOLE_TABLE_EVERY = 50  # batches


def write_changes(log_dir: str, changed: DataFrame, batch_id: int, keys: list[str]) -> None:
    """Append a batch's changed rows to a change log.

    Every WHOLE_TABLE_EVERY-th batch holds the whole current table, so readers
    never go further back.  A replayed batch overwrites its own folder with
    the same rows, so the log holds every batch exactly once.
    """
    if batch_id % WHOLE_TABLE_EVERY == 0:
        earlier = read_changes(changed.sparkSession, log_dir, before=batch_id)
        if earlier is not None:
            rows = earlier.unionByName(changed.withColumn("batch", F.lit(batch_id)))
            changed = latest_rows(rows, keys, changed.columns)
    changed.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{log_dir}/batch={batch_id:012d}")


def read_changes(spark: SparkSession, log_dir: str, before: int | None = None) -> DataFrame | None:
    """Rows of a change log since its last whole table, up to the batch ``before``; None if there are none."""
    if before == 0 or not is_dir(spark, log_dir):
        return None
    log = spark.read.parquet(log_dir)
    last = before - 1 if before is not None else log.agg(F.max("batch")).first()[0] or 0
    whole = last - last % WHOLE_TABLE_EVERY
    return log.filter(F.col("batch").between(whole, last))


def latest_rows(log: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """The current table of a change log: each key's row from its latest batch."""
    return latest_per_group(log, keys, [F.col("batch")], columns)


SUMMARY_KEYS = ["policy_id", "device_id"]
SUMMARY_COLUMNS = [*SUMMARY_KEYS, "readings", "max_mileage", "min_mileage", "hard_braking_count",
                   "speeding_events_count", "first_reading", "last_reading"]


def policy_risk_view(summary: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each policy's driving over all its devices, with distance, risk score and band."""
    per_policy = summary.groupBy("policy_id").agg(
        F.sum("readings").alias("readings"),
        (F.max("max_mileage") - F.min("min_mileage")).alias("total_miles_driven"),
        F.sum("hard_braking_count").alias("hard_braking_count"),
        F.sum("speeding_events_count").alias("speeding_events_count"),
        F.min("first_reading").alias("first_reading"),
        F.max("last_reading").alias("last_reading"),
        F.count("device_id").alias("devices"),
    )
    scored = per_policy.withColumn(
        "risk_score", risk_score("hard_braking_count", "speeding_events_count", "total_miles_driven", rules)
    ).withColumn("risk_category", risk_category("risk_score", rules))
    return scored.select("policy_id", "readings", "total_miles_driven", "hard_braking_count",
                         "speeding_events_count", "risk_score", "risk_category", "first_reading", "last_reading",
                         "devices")


def stream_policy_risk_running(spark: SparkSession, source_dir: str, log_dir: str, checkpoint: str,
                               rules: Rules = DEFAULT_RULES, available_now: bool = True,
                               max_files_per_trigger: int | None = None) -> DataFrame | StreamingQuery:
    """Each policy's driving summary and risk, kept current as readings stream in.

    The running aggregates live in the stream's state store; each batch
    appends only the devices it changed to a change log, and the current
    summary adds up the latest row of each device of a policy.
    """
    readings = _typed_readings(spark, source_dir, rules, max_files_per_trigger)
    writer = policy_summary_aggregates(readings, rules).writeStream.outputMode("update").foreachBatch(
        lambda changed, batch_id: write_changes(log_dir, changed, batch_id, SUMMARY_KEYS)).option("checkpointLocation", checkpoint)
    query = _run(writer, available_now)
    if not available_now:
        return query
    return policy_risk_view(latest_rows(read_changes(spark, log_dir), SUMMARY_KEYS, SUMMARY_COLUMNS), rules)
