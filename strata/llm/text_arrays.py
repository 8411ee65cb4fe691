"""Arrow text columns as numpy arrays: words, and hashes of any stretch of them.

Hashes of stretches come from prefix sums, so hashing every word or every window costs the same
few operations per byte or word whatever the stretch's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
_IS_WHITE = np.isin(np.arange(256), list(WHITE_SPACE))
_BASES = (0x9E3779B97F4A7C15 | 5, 0xC2B2AE3D27D4EB4F & ~7 | 5)
LONG_WORD = 64
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}
#: A random 64-bit value for every byte.
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def text_slices(column: pa.Array, limit: int = 4_000_000) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column without nulls into runs of rows of about `limit` bytes.

    Yields (first row, row after the last, bytes, bounds): row `first + i` holds
    `bytes[bounds[i]:bounds[i + 1]]`. A single longer text makes a slice of its own.
    """
    column = column.cast(pa.large_string())
    n = len(column)
    _, where, data = column.buffers()
    bounds = np.frombuffer(where, np.int64, n + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield first, last, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def find_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words (runs of bytes other than ASCII white space) of the texts in a slice.

    Returns (starts, ends, firsts): byte positions of each word, and for each text the number of
    words before it, with the total at the end. A word never spans two texts.
    """
    solid = ~_IS_WHITE[data]
    begins, finishes = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    finishes[:-1] &= ~solid[1:]
    at = bounds[:-1][bounds[:-1] < len(data)]
    begins[at] = solid[at]
    at = bounds[1:][bounds[1:] > 0] - 1
    finishes[at] = solid[at]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, bounds)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(n: int, which: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of a base and of its inverse, modulo 2**64."""
    up, down = _POWERS.get(which, (np.empty(0), np.empty(0)))
    if len(up) < n:
        size = 1 << max(16, (n - 1).bit_length())
        made = []
        for base in (_BASES[which], pow(_BASES[which], -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        up, down = made
        if size <= 1 << 23:
            _POWERS[which] = (up, down)
    return up[:n], down[:n]


def stretch_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, which: int = 0) -> np.ndarray:
    """A 64-bit hash of each stretch `values[start:end]` of 64-bit values.

    Equal stretches get equal hashes wherever they stand. `which` picks one of two independent
    hash functions; both together make 128 bits.
    """
    up, down = _powers(len(values) + 1, which)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of a slice.

    Different long words of a certain pattern would share a sum of powers, so words over
    `LONG_WORD` bytes are hashed by themselves.
    """
    hashes = stretch_hashes(BYTE_VALUES[data], starts, ends)
    for k in np.flatnonzero(ends - starts > LONG_WORD):
        hashes[k] = xxhash.xxh3_64_intdigest(data[starts[k]:ends[k]].tobytes())
    return hashes
