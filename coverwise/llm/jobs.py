"""Corpus jobs over a folder of tables; each takes ``(spark, data_dir)`` and returns its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.llm import (byte_tokens, html_text, jaccard_join, language_id, lexical_search, mixing,
                           nearest, packing, secret_scan, url_rules, vector_dedup, warc)
from coverwise.llm.runtime import start
from coverwise.session import work_root

URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return start(spark).read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of one label that nearly coincide, to keep one of each group."""
    return vector_dedup.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def document_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training batches of all documents with little padding."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest.nearest_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    return mixing.mixed_sizes(_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents"))
    base = [r.kind for r in secret_scan.BASE_RULES]

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    of_base = F.filter("spans", lambda s: s["kind"].isin(base))
    return found.select("doc_id", *[count(k) for k in base], F.sha2(joined(of_base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)).alias("held_out"))
    known = language_id.fit_language_filter(docs.filter(~F.col("held_out")))
    return language_id.identify_language(docs.drop("lang"), known).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return jaccard_join.near_duplicate_texts(_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links", "kept")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the URL rules allow or block."""
    rules = start(spark).createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, data_dir, "pages"), rules)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives in the shared folder, and list the records read back."""
    pages = _table(spark, data_dir, "pages")
    folder = warc.new_folder(work_root(spark))
    warc.write_archives(pages, folder)
    number = dict(pages.dtypes)["page_id"]
    return warc.read_archives(spark, folder).select(
        F.col("record_id").cast(number).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(number).alias("refers_to"), "error")


def document_tokens(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token ids of every whole document, decoded again; digests stand for both."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    tokens = byte_tokens.encode_texts(docs, rank_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"))
    return byte_tokens.decode_tokens(tokens, rank_file).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that answer best to the words of each benchmark item."""
    return lexical_search.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
