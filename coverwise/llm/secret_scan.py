"""Secret scans over every version of a text, with an incremental blob ledger.

Texts are addressed by content: equal versions are one blob, scanned once.
The ledger records which rules, in which version, have read a blob and what
they found.  A scan reads only blobs with a rule version they have not met,
appends the findings to the ledger, and joins the ledger back to all rows.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverwise.llm.runtime import start
from coverwise.session import work_root

SPANS = "array<struct<start: int, rank: int, kind: string, end: int>>"
BROADCAST_SPANS = 200_000


@dataclass(frozen=True)
class Rule:
    """Leftmost non-overlapping matches whose ``group`` has ``least`` or more characters.

    ``hints`` are lower-case ASCII words of which one is in every matching text.
    """

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    any_case: bool = False
    hints: tuple[str, ...] = ()
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, True,
         ("password", "passwd", "secret", "token", "api")),
    Rule("access", r"AKIA[A-Z0-9]+", 20, hints=("akia",)),
    # a run of 24 or more is the whole of a maximal run, so shorter runs need not be matched and dropped
    Rule("hex", r"[0-9a-f]{24,}"),
)
_KEY_BEGIN, _KEY_END = (rf"-----{side} [A-Z ]*PRIVATE KEY-----" for side in ("BEGIN", "END"))
RULES = (
    *BASE_RULES,
    # up to the END line, whatever is between; without one, header lines and base64 with plain or escaped line ends
    Rule("private_key", rf"{_KEY_BEGIN}(?:[^-]*+(?:-(?!----BEGIN\x20|{_KEY_END[1:]})[^-]*+)*+{_KEY_END}"
                        r"|(?:(?:\s|\\+[nr])*+[A-Za-z][A-Za-z0-9-]*+:[^\r\n\\]*+)*+[A-Za-z0-9+/=\\\s]*+)",
         hints=("private key-----",), version=2),
    # only from the start of a run of its characters, so that no run is read twice
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+", hints=("eyj",), version=2),
)


def blob_of(text: Column) -> Column:
    """Content address of a text; a null text is the empty one."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def scan_texts(texts: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES,
               text_col: str = "text") -> DataFrame:
    """Bring the ledger up to date with all texts, and return it: ``blob``, ``spans``.

    One row per blob that the ledger knows, with the spans that ``rules`` found
    in it, by start and then in the order of the rules; positions count code
    points and ends are exclusive.  ``ledger`` is a folder that later scans can
    be given again; without it, the scan has a new one in the shared folder.
    """
    spark = start(texts.sparkSession)
    ledger = ledger or f"{work_root(spark)}/secret-ledger-{uuid.uuid4().hex}"
    schema = f"blob binary, scanned array<string>, spans {SPANS}"
    spark.createDataFrame([], schema).write.mode("ignore").parquet(ledger)
    wanted = F.array(*[F.lit(r.name) for r in rules])
    seen = spark.read.schema(schema).parquet(ledger).groupBy("blob").agg(
        F.flatten(F.collect_set("scanned")).alias("scanned"))
    blobs = texts.select(blob_of(F.col(text_col)).alias("blob"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    unseen = blobs.groupBy("blob").agg(F.first("text").alias("text")).join(seen, "blob", "left").select(
        "blob", "text", F.array_except(wanted, F.coalesce("scanned", F.array().cast("array<string>"))).alias("scanned")
    ).filter(F.size("scanned") > 0)
    unseen.mapInArrow(lambda batches: _scan(batches, rules), schema).write.mode("append").parquet(ledger)

    def current(span: Column) -> Column:
        """Found by one of the rules, not by an older version of it."""
        return reduce(or_, [(span["kind"] == r.kind) & F.array_contains("scanned", r.name) for r in rules])

    return spark.read.schema(schema).parquet(ledger).filter(F.arrays_overlap("scanned", wanted)).groupBy("blob").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.filter("spans", current))))).alias("spans"))


def _findings(docs: DataFrame, ledger: str | None, rules: tuple[Rule, ...], text_col: str) -> DataFrame:
    """Blobs with findings, to join to all rows.

    Rows stay where they are while the findings fit in memory.  Beyond that
    both sides are shuffled, and adaptive execution splits a blob with very
    many copies.
    """
    found = scan_texts(docs, ledger, rules, text_col).filter(F.size("spans") > 0).checkpoint()
    few = (found.agg(F.sum(F.size("spans"))).first()[0] or 0) <= BROADCAST_SPANS
    return F.broadcast(found) if few else found


def find_secrets(docs: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` of every row: repeated rows and copies each have their findings.

    Null and empty texts have no spans.  Other columns are ignored.
    """
    found = _findings(docs, ledger, rules, text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), blob_of(F.col(text_col)).alias("blob"))
    return rows.join(found, "blob", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def redact_secrets(docs: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES, text_col: str = "text",
                   mask: str = "[secret]") -> DataFrame:
    """All rows and columns, with every found span of the text replaced by ``mask``; overlapping spans become one."""
    found = _findings(docs, ledger, rules, text_col).withColumnsRenamed({"blob": "_blob", "spans": "_spans"})
    text = F.col(text_col)
    clean = F.aggregate(
        "_spans", F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda kept, s: F.struct(
            F.when(s["start"] >= kept["at"], F.concat(
                kept["done"], F.substring(text, kept["at"] + 1, s["start"] - kept["at"]), F.lit(mask)
            )).otherwise(kept["done"]).alias("done"),
            F.greatest(kept["at"], s["end"]).alias("at")),
        lambda kept: F.concat(kept["done"], F.substring(text, kept["at"] + 1, F.length(text))))
    return docs.withColumn("_blob", blob_of(text)).join(found, "_blob", "left").withColumn(
        text_col, F.when(F.col("_spans").isNull(), text).otherwise(clean)).select(*docs.columns)


def _scan(batches: Iterator[pa.RecordBatch], rules: tuple[Rule, ...]) -> Iterator[pa.RecordBatch]:
    ready = [(rank, rule, re.compile(rule.pattern, re.ASCII | re.IGNORECASE if rule.any_case else re.ASCII),
              [h.encode() for h in rule.hints]) for rank, rule in enumerate(rules)]
    for batch in batches:
        spans = []
        for text, scanned in zip(batch.column("text").to_pylist(), batch.column("scanned").to_pylist()):
            found = []
            lowered = text.encode().lower()
            for rank, rule, pattern, hints in ready:
                if rule.name not in scanned or hints and not any(h in lowered for h in hints):
                    continue
                found += [{"start": m.start(), "rank": rank, "kind": rule.kind, "end": m.end()}
                          for m in pattern.finditer(text) if len(m[rule.group]) >= rule.least]
            spans.append(found)
        yield pa.RecordBatch.from_arrays([
            batch.column("blob"), batch.column("scanned"),
            pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("kind", pa.string()),
                                                ("end", pa.int32())])))], ["blob", "scanned", "spans"])
