"""Handing whole texts to Python tasks in portions of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; a single longer text is a portion by itself.
PORTION = 4 << 20


def portions(batches: Iterator[pa.RecordBatch], column: str, size: int = PORTION) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices that hold about ``size`` bytes in ``column``."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64)
        portion = np.cumsum(lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def one_by_one(column: pa.Array) -> Iterator[str | None]:
    """The texts of a column, each a Python string only while it is its turn."""
    return (value.as_py() for value in column)


def as_bytes(column: pa.Array) -> list[bytes]:
    """The texts of a column in UTF-8; a null is an empty text."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after the other, and where each begins (and the last ends)."""
    edges = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=edges[1:])
    return np.frombuffer(b"".join(texts), np.uint8), edges
