"""Raw landing-zone feeds, read with declared schemas.

A declared schema keeps every raw value as the sender typed it (no inference
pass over the data, no silently dropped or retyped columns) and lets Spark
prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, D, T = StringType(), LongType(), DoubleType(), TimestampType()

RAW_SCHEMAS: dict[str, StructType] = {
    "policyholders": _schema(
        ("customer_id", L), ("name", S), ("dob", S), ("updated_at", S),
        ("credit_score", S), ("occupation", S), ("address", S), ("source_system", S),
    ),
    "policies": _schema(
        ("policy_id", L), ("customer_id", L), ("vehicle_id", S), ("policy_type", S),
        ("start_date", S), ("end_date", S), ("premium_amount", S),
        ("coverage_limit", S), ("status", S),
    ),
    "claims": _schema(
        ("claim_id", L), ("policy_id", L), ("customer_id", L), ("incident_date", S),
        ("filed_date", S), ("claim_amount", S), ("status", S), ("claim_type", S),
        ("notes", S),
    ),
    "payouts": _schema(
        ("payment_id", L), ("claim_id", L), ("payment_date", S), ("amount_paid", S),
        ("payment_method", S), ("received_at", T),
    ),
    "iot_telematics": _schema(
        ("policy_id", L), ("device_id", S), ("timestamp", S), ("speed", D),
        ("mileage", D), ("hard_braking_event", S), ("received_at", T),
    ),
}

FEEDS = tuple(RAW_SCHEMAS)


def feed_path(raw_dir: str, feed: str, fmt: str = "parquet") -> str:
    """Location of one feed under a landing directory."""
    return f"{raw_dir.rstrip('/')}/{feed}.{fmt}" if fmt == "parquet" else f"{raw_dir.rstrip('/')}/{feed}"


def read_feed(spark: SparkSession, raw_dir: str, feed: str, fmt: str | None = None,
              schema: StructType | str | None = None) -> DataFrame:
    """Batch read of one raw feed with its declared schema.

    ``fmt`` is ``parquet`` (``<raw_dir>/<feed>.parquet``) or ``json``
    (a directory of JSON lines ``<raw_dir>/<feed>``).  By default it is JSON if
    only that directory exists.  ``schema`` replaces the declared one, for
    example where identifiers are text; JSON lines that cannot be read keep
    their text in its column ``_corrupt_record``, if it has one.
    """
    if fmt is None:
        fmt = "parquet" if exists(spark, feed_path(raw_dir, feed)) or not is_dir(spark, feed_path(raw_dir, feed, "json")) else "json"
    reader = spark.read.schema(schema or RAW_SCHEMAS[feed])
    path = feed_path(raw_dir, feed, fmt)
    return reader.parquet(path) if fmt == "parquet" else reader.json(path)


def exists(spark: SparkSession, path: str) -> bool:
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def is_dir(spark: SparkSession, path: str) -> bool:
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def stream_feed(spark: SparkSession, raw_dir: str, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one raw Parquet feed with its declared schema.

    Files arriving in ``<raw_dir>/<feed>/`` are picked up in arrival order;
    without that folder, ``<raw_dir>/<feed>.parquet`` is the input, be it one
    file or a folder of files.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[feed])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for folder in (f"{raw_dir.rstrip('/')}/{feed}", feed_path(raw_dir, feed)):
        if is_dir(spark, folder):
            return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{feed}.parquet").parquet(raw_dir)
