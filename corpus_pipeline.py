"""From raw documents to training batches, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  All but
the last return the columns of ``documents`` (doc_id, text, lang, source,
n_chars); :func:`run` writes each result as Parquet in the shared folder and
reads it again as input of the next stage, so a lost executor never costs more
than the stage it was in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.llm import jaccard_join, language_id, mixing, packing, secret_scan
from coverwise.llm.runtime import start
from coverwise.session import work_root

LEAST_LANGUAGE_SCORE = 0.1  # share of a text's letter n-grams that its language must contain
SHORT_TEXT = 40  # characters below which that share says too little to reject a text


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no known language: without letters, or with mostly unknown letter sequences.

    Without labelled documents no language is known to judge by, so all stay.
    """
    known = language_id.fit_language_filter(docs)
    if not known.languages:
        return docs
    told = (F.col("score") >= LEAST_LANGUAGE_SCORE) | (F.length("text") < SHORT_TEXT)
    return language_id.identify_language(docs, known).filter(
        (F.col("lang_pred") != language_id.UNKNOWN) & told).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near or exact copies."""
    return jaccard_join.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep every document, with its passwords, keys and tokens masked."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"]))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents until the sources have their target weights."""
    return mixing.mix_documents(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign every piece of every document to a training batch."""
    return packing.pack_documents(docs)


STAGES = [
    ("language ID", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed batches."""
    folder = f"{work_root(start(spark))}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
