"""Write and read web archives of Zstandard-compressed WARC records.

An archive begins with a skippable frame that holds the compression
dictionary; every record follows as a frame of its own, so a reader can decode
any record alone.  Payloads that occur more than once are stored once, and the
other records revisit them.

Spark's text writer stores the frames: it commits files atomically on any file
system.  Its separator between rows is an empty skippable frame, which every
Zstandard reader passes over.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.llm.runtime import broadcast_small, start

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
DICTIONARY_BYTES = 64 << 10
SAMPLE_PAGES = 2000  # pages, and the leading characters of each, that the dictionary is trained on
SAMPLE_CHARS = 8192
READ_BYTES = 16 << 10
ARCHIVE_BYTES = 64 << 20  # payload of one archive, about
FRAME_START = zstandard.FRAME_HEADER
RECORD = ("offset long, warc_id string, record_id string, record_type string, uri string, payload_digest string, refers_to string, "
          "payload_bytes long, payload binary, error string")


def new_folder(root: str) -> str:
    """A name for a folder of archives that no other run uses."""
    return f"{root}/web-archives-{uuid.uuid4().hex}"


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = 0, id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html") -> None:
    """Write one record per row to new archives in the folder ``path``.

    The payload is the page in UTF-8 (null: empty).  Of records with equal
    payloads of ``least_revisit_bytes`` or more, the one with the largest id is
    a response and the others revisit it; rows that repeat this id are
    responses too.  Null ids count as smallest.
    """
    spark = start(pages.sparkSession)
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("order"),
                        F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    rows = rows.withColumn("sha1", F.unhex(F.sha1("html")))
    first = rows.groupBy("sha1").agg(F.max("order").alias("first"), F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("html")).alias("bytes")).checkpoint()
    archives = max(1, round((first.agg(F.sum("bytes")).first()[0] or 0) / ARCHIVE_BYTES))
    dictionary = _train([r.html for r in rows.select(F.substring("html", 1, SAMPLE_CHARS).alias("html")).limit(SAMPLE_PAGES).collect()])
    repeated = broadcast_small(first.filter("n > 1").select("sha1", "first", "n"))
    revisits = F.col("n").isNotNull() & (F.octet_length("html") >= least_revisit_bytes) & ~F.col("order").eqNullSafe(F.col("first"))
    rows = rows.join(repeated, "sha1", "left").select("id", "url", "html", "sha1", F.when(revisits, F.col("first").cast("string")).alias("refers_to"))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        pack = zstandard.ZstdCompressor(dict_data=shared, write_checksum=True)
        begun = not dictionary
        for batch in batches:
            out = [] if begun else [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]
            begun = True
            out += [pack.compress(_record(**row)) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pydict({"frame": pa.array(out, pa.binary())})

    files = max(archives, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows.repartition(files, "id", "sha1").mapInArrow(frames, "frame binary").select(F.col("frame").cast("string")).write.option(
        "lineSep", EMPTY_FRAME).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in a folder: ``archive`` and the columns of RECORD.

    Any archive of Zstandard frames with one record each can be read, with or
    without a dictionary.  ``record_type`` is that of the record; the payload of
    an HTTP message is its body, free of chunks, and of any other record its
    whole block.  ``warc_id`` is the record's own id, ``record_id`` and
    ``refers_to`` the page ids that :func:`write_archives` stores.

    Records are checked: version line, headers, content length, closing line
    ends, and the SHA-1 digest of a full payload.  A damaged record is a row with
    its ``offset`` and ``error``, and reading goes on at the next one.  For a
    revisit, ``payload_bytes`` is the length of the page it refers to, where it
    is known, and ``payload`` is null.  Empty files have no records.  An archive
    passes through a task in one piece, and so has less than 2 GB.
    """
    start(spark)
    files = spark.read.format("binaryFile").load(path).select("path", "content")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("warc_id", pa.string()), ("record_id", pa.string()), ("record_type", pa.string()),
                           ("uri", pa.string()), ("payload_digest", pa.string()), ("refers_to", pa.string()),
                           ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("error", pa.string())])
        for batch in batches:
            for archive, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                held, size = [], 0
                for record in parse_archive(content.as_buffer()):
                    held.append({"archive": archive, **record})
                    size += len(record.get("payload") or b"")
                    if size > 4 << 20 or len(held) >= 1000:
                        yield pa.RecordBatch.from_pylist(held, kinds)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, kinds)

    return files.mapInArrow(records, f"archive string, {RECORD}")


def parse_archive(data) -> Iterator[dict]:
    """Records of one archive held in memory, in order."""
    view, at = memoryview(data), 0
    reader = zstandard.ZstdDecompressor()
    damaged = False  # from the last fault on, up to the next good frame
    while at < len(view):
        magic = int.from_bytes(view[at:at + 4], "little")
        size = int.from_bytes(view[at + 4:at + 8], "little")
        if magic in SKIPPABLE and at + 8 + size <= len(view):
            if at == 0 and magic == DICTIONARY_MAGIC:
                dictionary = bytes(view[8:8 + size])
                if dictionary[:4] == FRAME_START:  # the dictionary itself may be compressed
                    dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
            at += 8 + size
            continue
        try:
            record, end = _decode(reader, view, at)
        except (zstandard.ZstdError, ValueError) as fault:
            if not damaged:
                yield {"offset": at, "error": str(fault)}
            damaged = True
            at = _next_frame(view, at + 1)
            continue
        damaged = False
        try:
            yield {"offset": at, **_parse(record)}
        except (ValueError, KeyError) as fault:
            yield {"offset": at, "error": f"{type(fault).__name__}: {fault}"}
        at = end


def _decode(reader: zstandard.ZstdDecompressor, view: memoryview, at: int) -> tuple[bytes, int]:
    """Content of the frame that begins at ``at``, and its end."""
    frame, parts, end = reader.decompressobj(), [], at
    while not frame.eof:
        if end >= len(view):
            raise ValueError("the frame is cut off")
        parts.append(frame.decompress(view[end:end + READ_BYTES]))
        end = min(end + READ_BYTES, len(view))
    return b"".join(parts), end - len(frame.unused_data)


def _next_frame(view: memoryview, at: int) -> int:
    """Where the next frame may begin; its first bytes can also occur by chance inside another."""
    while at < len(view):
        piece = bytes(view[at:at + READ_BYTES + 3])
        found = piece.find(FRAME_START)
        if found >= 0:
            return at + found
        at += READ_BYTES
    return len(view)


def _train(pages: list[str]) -> bytes:
    samples = [p.encode() for p in pages if p]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few pages for a dictionary
        return b""


def _digest(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def _record(id: str | None, url: str | None, html: str, sha1: bytes, refers_to: str | None) -> bytes:
    payload = html.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{id}')}>",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{_digest(sha1)}"]
    if id is not None:
        lines.append(f"X-Page-ID: {id}")
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"X-Refers-To-Page: {refers_to}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(head: bytes, strict: bool = True) -> tuple[str, dict[str, str]]:
    """First line and fields.  Web servers send all kinds of lines, of which those without a colon say nothing."""
    first, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            if strict:
                raise ValueError(f"a header line without a colon: {line[:80]}")
            continue
        fields[name.strip().lower()] = value.strip()
    return first, fields


def _without_chunks(body: bytes) -> bytes:
    """An HTTP body that was sent in chunks, in one piece."""
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        size = int(body[at:line].partition(b";")[0], 16) if line >= 0 else -1
        if size < 0 or len(body) < line + 2 + size:
            raise ValueError("a chunk of the page is cut off")
        if size == 0:
            return b"".join(parts)
        parts.append(body[line + 2:line + 2 + size])
        at = line + 4 + size


def _same_digest(digest: str, payload: bytes) -> bool:
    """Whether a digest fits; one that is no SHA-1 in base 32 or 16 cannot be told."""
    kind, _, value = digest.rpartition(":")
    if kind.lower() not in ("sha1", "") or len(value) not in (32, 40):
        return True
    own = hashlib.sha1(payload)
    return value.upper() == (_digest(own.digest()) if len(value) == 32 else own.hexdigest().upper())


def _parse(record: bytes) -> dict:
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, fields = _headers(head)
    if not gap or not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"content length is {size}, but the block has {len(rest) - 4} bytes")
    kind, digest = fields["warc-type"], fields.get("warc-payload-digest", "")
    row = {"warc_id": fields.get("warc-record-id"), "record_id": fields.get("x-page-id"), "record_type": kind,
           "uri": fields.get("warc-target-uri"), "payload_digest": digest.rpartition(":")[2] or None,
           "refers_to": fields.get("x-refers-to-page")}
    sent, http = rest[:size], {}
    if fields.get("content-type", "").lower().startswith("application/http"):
        lines, _, sent = sent.partition(b"\r\n\r\n")
        http = _headers(lines, strict=False)[1]
    if kind == "revisit":
        length = http.get("content-length", "")
        return row | {"payload_bytes": int(length) if length.isdecimal() else None}
    payload = _without_chunks(sent) if http.get("transfer-encoding", "").lower() == "chunked" else sent
    # some writers take the digest of the chunks
    if digest and not fields.get("warc-truncated") and not _same_digest(digest, payload) and not _same_digest(digest, sent):
        raise ValueError("the payload does not match its digest")
    return row | {"payload": payload, "payload_bytes": len(payload),
                  "payload_digest": row["payload_digest"] or _digest(hashlib.sha1(payload).digest())}
