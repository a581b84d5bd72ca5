"""Embedding columns as NumPy matrices, and blocks of vectors as rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def usable(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, float64 matrix) for each vector length in an Arrow list column.

    Vectors that are null, empty, all zero, or hold null or non-finite
    components are left out.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    length = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False).astype("f8"), nan=0).astype("i8")
    flat = column.flatten().to_numpy(zero_copy_only=False).astype("f8")
    first = np.cumsum(length) - length
    for dim in np.unique(length[length > 0]):
        rows = np.flatnonzero(length == dim)
        matrix = flat[first[rows][:, None] + np.arange(dim)]
        ok = np.isfinite(matrix).all(axis=1) & (matrix != 0).any(axis=1)
        if ok.any():
            yield rows[ok], matrix[ok]


def unit(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaling by the largest component first avoids overflow."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def pack(matrix: np.ndarray) -> bytes:
    return np.ascontiguousarray(matrix, "f8").tobytes()


def unpack(data: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(data, "f8").reshape(rows, -1)
