"""Byte-level BPE: texts to token ids and back to the very same bytes.

Ids come from a rank file, one line of base64 token and rank each, and are
those that ``tiktoken`` gives for the whole text.  Its split pattern recurses
over white space, so a very long text is first cut where no match can span the
cut: before white space, and before punctuation that follows a letter or digit.
A long run of white space is one match by itself and is encoded as such.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, StructField, StructType

from coverwise.llm.runtime import start

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
PART = 16_384  # characters above which a text is cut

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # Unicode white space
# all but the last character: that one may belong to the word after it
_LONG_SPACE = re.compile(rf"(?<![{_SPACE}])[{_SPACE}]{{1024,}}(?=[{_SPACE}][^{_SPACE}]|\Z)")
_CUT = re.compile(rf"(?<=[^{_SPACE}])(?=[{_SPACE}])|(?<=[0-9A-Za-zぁ-ゖァ-ヺ一-龥가-힣])(?=[!-/:-@\[-`{{-~、。，])")


def default_rank_file() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def safe_parts(text: str, part: int = PART) -> Iterator[tuple[str, bool]]:
    """``text`` in parts that can be encoded one by one, and whether a part is one match of the split pattern."""
    at = 0
    for run in [*_LONG_SPACE.finditer(text), None]:
        end = run.start() if run else len(text)
        while at < end:
            cut = _CUT.search(text, at + part, end) if end - at > part else None
            yield text[at:cut.start() if cut else end], False
            at = cut.start() if cut else end
        if run:
            yield run[0], True
            at = run.end()


class ByteTokenizer:
    """Encodes whole texts of any length, without special tokens."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self._by_pattern = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})
        self._whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=table, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if len(text) <= PART:
            return self._by_pattern.encode_ordinary(text)
        return [token for part, one_match in safe_parts(text)
                for token in (self._whole if one_match else self._by_pattern).encode_ordinary(part)]

    def decode(self, ids: list[int]) -> bytes:
        return self._by_pattern.decode_bytes(ids)


@lru_cache(maxsize=4)
def _tokenizer(ranks: bytes, pattern: str) -> ByteTokenizer:
    """One for each Python worker, which serves many tasks."""
    return ByteTokenizer(ranks, pattern)


def _add_column(rows: DataFrame, read: str, add: str, kind: DataType, convert) -> DataFrame:
    """``rows`` with column ``add`` made by ``convert`` from each list of values of column ``read``."""
    start(rows.sparkSession)
    others = rows.drop(add)
    names = [*others.columns, add]
    given = rows.select(*names) if read == add else others
    source = given.columns.index(read)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = convert(batch.column(source).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(names) - 1], made], names)

    return given.mapInArrow(work, StructType([*others.schema, StructField(add, kind)]))


def encode_texts(docs: DataFrame, rank_file: str | None = None, pattern: str = SPLIT_PATTERN, text_col: str = "text",
                 ids_col: str = "ids") -> DataFrame:
    """All rows and columns, with the token ids of the whole text in ``ids_col``.

    Null and empty texts have no ids.  A column that is called ``ids_col``
    already is replaced.  The driver reads the rank file, by default
    :func:`default_rank_file`, and sends it to the tasks.
    """
    ranks = _read(rank_file)

    def convert(texts: list[str | None]) -> pa.Array:
        encode = _tokenizer(ranks, pattern).encode
        return pa.array([encode(text or "") for text in texts], pa.list_(pa.int32()))

    return _add_column(docs, text_col, ids_col, ArrayType(IntegerType()), convert)


def decode_tokens(tokens: DataFrame, rank_file: str | None = None, ids_col: str = "ids",
                  bytes_col: str = "decoded") -> DataFrame:
    """All rows and columns, with the bytes that the ids stand for in ``bytes_col``; null ids give no bytes.

    Bytes, as any part of a list of ids may begin or end inside a character.
    """
    ranks = _read(rank_file)

    def convert(lists: list[list[int] | None]) -> pa.Array:
        decode = _tokenizer(ranks, SPLIT_PATTERN).decode
        return pa.array([decode(ids or []) for ids in lists], pa.binary())

    return _add_column(tokens, ids_col, bytes_col, BinaryType(), convert)


def _read(rank_file: str | None) -> bytes:
    with open(rank_file or default_rank_file(), "rb") as file:
        return file.read()
