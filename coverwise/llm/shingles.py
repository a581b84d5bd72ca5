"""Word shingles of Arrow text columns as 64-bit hashes, without a Python loop per word.

Words are runs of characters other than ASCII white space, compared without
regard to the case of A-Z.  A shingle is five consecutive words; a text of one
to four words has one shingle, the whole text.  A text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS = 5
CHUNK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_LOWER = np.arange(256, dtype="u8")
_LOWER[65:91] += _U(32)
_BYTE_CODE = mix(_LOWER + _U(1))
_WORD_CODE = mix(np.arange(1, WORDS + 1, dtype="u8")) | _U(1)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, extended as texts grow."""

    up = down = np.ones(1, "u8")

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            steps = np.full(size, _BASE, "u8")
            steps[0] = 1
            back = np.full(size, pow(_BASE, -1, 1 << 64), "u8")
            back[0] = 1
            cls.up, cls.down = np.cumprod(steps), np.cumprod(back)
        return cls.up, cls.down


def shingles(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, hashes, starts) for consecutive rows of a string column.

    Row ``first + i`` has ``hashes[starts[i]:starts[i + 1]]``, in text order.
    Rows are taken together up to CHUNK_BYTES of text, which bounds memory by
    that size or the longest text.  A null is a text without words.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, "i8")[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, "u1") if data is not None else np.empty(0, "u1")
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield (first, *_chunk(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]))
        first = last


def _chunk(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    filled = ~_IS_SPACE[text]
    edge = np.zeros(len(text) + 1, bool)  # a word starts or ends at a border between texts too
    edge[offsets] = True
    before = np.concatenate([[False], filled])
    after = np.concatenate([filled, [False]])
    begin = np.flatnonzero(after & (~before | edge))
    end = np.flatnonzero(before & (~after | edge))
    up, down = _Powers.upto(len(text) + 1)
    total = np.concatenate([np.zeros(1, "u8"), np.cumsum(_BYTE_CODE[text] * up[:len(text)])])
    words = mix((total[end] - total[begin]) * down[begin])

    border = np.searchsorted(begin, offsets)
    n_words = np.diff(border)
    count = np.where(n_words > 0, np.maximum(n_words - WORDS + 1, 1), 0)
    starts = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(starts[-1]) + np.repeat(border[:-1] - starts[:-1], count)
    stop = np.repeat(border[1:], count)
    words = np.concatenate([words, np.zeros(WORDS, "u8")])
    found = np.zeros(len(at), "u8")
    for k in range(WORDS):
        found += np.where(at + k < stop, words[at + k], _U(0)) * _WORD_CODE[k]
    return mix(found), starts
