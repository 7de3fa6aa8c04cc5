"""Hashed character n-gram vectors of whole texts."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
_STEP = np.uint32(0x9E3779B1)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that what a task makes of
    one batch stays small."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def text_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes of several texts at a time, and where each begins and ends;
    a null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1, first + 1)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def ngram_vectors(texts: pa.Array, classes: np.ndarray, longest: int, size: int) -> Iterator[np.ndarray]:
    """Square roots of each text's n-gram counts in ``size`` (a power of two)
    cells, at length 1. ``classes`` maps each byte before it is counted."""
    shift = np.uint32(32 - (size.bit_length() - 1))
    for data, bounds in text_blocks(texts):
        data = classes[data].astype(np.uint32)
        cells, grams = [], np.zeros(len(data), np.uint32)
        for n in range(longest):
            grams = grams[: len(data) - n] * np.uint32(0x01000193) + data[n:] + np.uint32(1)
            cells.append((((grams ^ (grams >> np.uint32(15))) * _STEP) >> shift).astype(np.int32))
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            counts = np.zeros(size)
            for n, found in enumerate(cells):
                counts += np.bincount(found[start : max(end - n, start)], minlength=size)
            vector = np.sqrt(counts)
            yield vector / max(float(np.linalg.norm(vector)), 1.0)


def packed(vector: np.ndarray) -> bytes:
    """The vector for a table that is to be collected. Most cells are empty, so
    that it takes a fraction of its length."""
    return zlib.compress(vector.tobytes(), 1)


def sorted_vectors(sample: pa.Table, kind: type, size: int, wanted: type) -> tuple[np.ndarray, list]:
    """One matrix of a table's packed vectors, which hold numbers of one ``kind``,
    and their labels, in the order of label and vector. Each vector is let go
    as soon as it has its row."""
    labels, vectors = (column.to_pylist() for column in sample.columns)
    found = sorted(zip(labels, map(zlib.decompress, vectors), strict=True), reverse=True)
    labels.sort()
    rows = np.empty((len(found), size), wanted)
    for row in rows:
        row[:] = np.frombuffer(found.pop()[1], kind)
    return rows, labels
