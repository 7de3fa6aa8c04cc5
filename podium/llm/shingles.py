"""Word shingles of whole texts as 64-bit hashes, computed per Arrow batch.

Words are maximal runs of characters other than space, tab and the ASCII line
breaks, with A-Z lower-cased. A text's set holds the hashes of its distinct
runs of ``width`` words; a shorter text gives one hash for its whole word
sequence, a text without words (or a null) gives an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WIDTH = 5
BLOCK_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(20240611).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_tables: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, count: int) -> np.ndarray:
    """base**0 ... base**(count - 1), modulo 2**64."""
    table = _tables.get(int(base))
    if table is None or len(table) < count:
        table = np.full(max(count, 2 * BLOCK_BYTES), base, np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if len(table) <= 2 * BLOCK_BYTES:
            _tables[int(base)] = table
    return table[:count]


def word_hashes(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word in the joined UTF-8 bytes of several texts."""
    inside = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[text_starts] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | cut[1:-1]
    last[:-1] &= ~inside[1:] | cut[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return run_hashes(_BYTE_VALUES[data], starts, ends), starts


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of runs of a sequence of 64-bit values; equal runs hash equally
    wherever they stand."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(values) + 1)[starts])


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1, first + 1)
        bounds = offsets[first : last + 1] - offsets[first]
        words, starts = word_hashes(data[offsets[first] : offsets[last]], bounds)
        yield from _sets(words, np.searchsorted(starts, bounds), width)
        first = last


def _sets(words: np.ndarray, bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    runs = np.full(max(len(words) - width + 1, 0), width, np.uint64)
    for k in range(width):
        runs = (runs ^ (runs >> np.uint64(29))) * _BASE + words[k : k + len(runs)]
    runs = mix(runs)
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - start >= width:
            found = np.sort(runs[start : end - width + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif end > start:
            yield _short(words[start:end])
        else:
            yield words[:0]


def _short(words: np.ndarray) -> np.ndarray:
    """One hash for a sequence shorter than the width; its length is part of it."""
    total = np.full(1, len(words), np.uint64)
    for word in words:
        total = (total ^ (total >> np.uint64(29))) * _BASE + word
    return mix(total)
