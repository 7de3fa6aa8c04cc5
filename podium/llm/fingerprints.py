"""Document fingerprints that survive insertions, deletions and moves.

A rolling hash of the last 32 bytes decides where a text is cut, so that edits
only change the chunks around them. Cuts are rarer before a chunk's intended
length than after it, which keeps lengths close to each other. A fingerprint
lists the distinct chunks in order of their digest, 16 hexadecimal digits each:
12 of the digest and 4 of the length in bytes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from podium.llm.features import text_blocks
from podium.llm.shingles import run_hashes

SHORTEST, INTENDED, LONGEST = 32, 64, 256
# Leading zero bits that make a cut before and after the intended length.
STRICT_BITS, LOOSE_BITS = 7, 5

_GEAR = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)
_VALUES = np.random.default_rng(8).integers(1, 2**63, 256, dtype=np.uint64)
_LENGTH = np.uint64(0xFFFF)


def rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Gear hash of the 32 bytes up to each place: older bytes shift out."""
    hashes = _GEAR[data]
    for width in (1, 2, 4, 8, 16):
        older = hashes[:-width] << np.uint32(width)
        hashes[width:] += older
    return hashes


def chunk_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct chunks: digest and, in the last 16 bits, length."""
    for data, bounds in text_blocks(texts):
        hashes = rolling_hashes(data)
        strict = (np.flatnonzero(hashes >> np.uint32(32 - STRICT_BITS) == 0) + 1).tolist()
        loose = (np.flatnonzero(hashes >> np.uint32(32 - LOOSE_BITS) == 0) + 1).tolist()
        strict.append(len(data) + LONGEST)
        loose.append(len(data) + LONGEST)
        cuts, counts = [], []
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            first = len(cuts)
            while start < end:
                cut = strict[bisect_left(strict, start + SHORTEST)]
                if cut >= start + INTENDED:
                    cut = loose[bisect_left(loose, start + INTENDED)]
                start = min(cut, start + LONGEST, end)
                cuts.append(start)
            counts.append(len(cuts) - first)
        ends, sizes = np.array(cuts, np.int64), np.array(counts)
        starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
        chunks = run_hashes(_VALUES[data], starts, ends) & ~_LENGTH | (ends - starts).astype(np.uint64)
        last = 0
        for size in sizes:
            yield np.unique(chunks[last : last + size])
            last += size


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint of a text column; equal texts have equal ones, and that of an
    empty or null text is empty."""
    return pa.array([chunks.astype(">u8").tobytes().hex() for chunks in chunk_sets(texts)], pa.string())


def _likeness(a: str | None, b: str | None) -> float:
    if not a or not b:
        return float((a or "") == (b or ""))
    x, y = (np.frombuffer(bytes.fromhex(f), ">u8").astype(np.uint64) for f in (a, b))
    weight = [int((c & _LENGTH).sum()) for c in (np.intersect1d(x, y, assume_unique=True), x, y)]
    return weight[0] / min(weight[1:])


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """How much of the shorter text the longer one contains, from 0 to 1, by the
    length of the chunks in both fingerprints. Two empty texts are alike."""
    return pa.array(map(_likeness, a.to_pylist(), b.to_pylist()), pa.float64())
