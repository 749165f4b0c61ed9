"""Cutting Arrow batches of documents into segments of bounded text size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def segments(batches: Iterable[pa.RecordBatch], text: str = "text",
             max_bytes: int = 2 << 20, max_rows: int = 1 << 15) -> Iterator[pa.RecordBatch]:
    """Slices of up to ``max_rows`` consecutive rows and ``max_bytes`` of text.

    A text longer than that gets a slice of its own; no text is cut.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(ends):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            last = min(last, first + max_rows)
            yield batch.slice(first, last - first)
            first = last


def texts(batch: pa.RecordBatch, text: str = "text") -> list[bytes]:
    """The texts of a slice as UTF-8 bytes; NULL is empty."""
    return pc.fill_null(batch.column(text).cast(pa.binary()), b"").to_pylist()


def word_hashes(words: list[list[bytes]]) -> np.ndarray:
    """64-bit hashes of all words of several texts, one after another."""
    flat = np.empty(sum(map(len, words)), object)
    flat[:] = list(chain.from_iterable(words))
    codes, distinct = pd.factorize(flat)
    return pd.util.hash_array(distinct, categorize=False)[codes] if len(flat) else np.zeros(0, np.uint64)


def pack(*arrays: np.ndarray) -> bytes:
    """Several arrays as one compressed value."""
    head = np.array([len(arrays), *(x for a in arrays for x in (ord(a.dtype.char), len(a)))], np.int64)
    data = b"".join([head.tobytes(), *(a.tobytes() for a in arrays)])
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpack(value: bytes) -> list[np.ndarray]:
    """The arrays that ``pack`` was given."""
    data = pa.decompress(value[8:], int.from_bytes(value[:8], "little"), "zstd", asbytes=True)
    n = int(np.frombuffer(data, np.int64, 1)[0])
    head, at, arrays = np.frombuffer(data, np.int64, 2 * n, 8), 8 + 16 * n, []
    for kind, length in head.reshape(-1, 2):
        arrays.append(np.frombuffer(data, chr(kind), length, at))
        at += arrays[-1].nbytes
    return arrays
