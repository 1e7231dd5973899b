"""Vectorised hashing of words and word shingles over Arrow text columns.

All functions work on a *slice*: the UTF-8 bytes of some whole texts, one after
another, with the offsets where each begins (one more than there are texts).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

#: Bytes that separate words: the ASCII white space characters.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: 64-bit words of a set's parity bits; enough to tell apart sets of up to about 1000 elements.
PARITY_WORDS = 8

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {"n": 0}


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets)`` of runs of whole texts; NULL counts as empty.

    A run ends at ``slice_bytes``; only a single text longer than that exceeds it.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, places, values = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if _powers["n"] < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
        _powers["n"] = size
    return _powers["up"][:n], _powers["down"][:n]


def hash_words(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, A-Z lower-cased, and the offsets of each text's words."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    data = LOWER[data]
    inside = ~space[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    heads = offsets[:-1][offsets[:-1] < n]
    first[heads] = inside[heads]
    tails = heads[heads > 0] - 1
    last[tails] = inside[tails]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])
    return mix((sums[end] - sums[begin]) * down[begin]), np.searchsorted(begin, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``k`` consecutive words of each text, and their offsets.

    A text of fewer words, but not none, has one shingle: its whole sequence.
    """
    factors = mix(np.arange(1, k + 1, dtype=np.uint64)) | np.uint64(1)
    counts = np.diff(offsets)
    made = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(made)])
    if not ends[-1]:
        return np.zeros(0, np.uint64), ends
    padded = np.concatenate([words, np.zeros(k, np.uint64)])
    total = np.zeros(len(words), np.uint64)
    for j in range(k):
        total += padded[j : j + len(words)] * factors[j]
    at = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], made)
    out = total[at]
    short = np.flatnonzero((counts > 0) & (counts < k))
    if len(short):
        alone = np.zeros(len(short), np.uint64)
        for j in range(k - 1):
            alone += np.where(j < counts[short], padded[offsets[short] + j], 0).astype(np.uint64) * factors[j]
        out[ends[short]] = alone
    return mix(out), ends


def distinct_by_text(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct hashes of each text, and their offsets."""
    parts = [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    ends = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)]).astype(np.int64)
    return (np.concatenate(parts) if parts else hashes[:0]), ends


def min_hashes(hashes: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """MinHash coordinates, one row per text and ``n`` columns of 32 bits; zeros for texts without shingles."""
    out = np.zeros((len(offsets) - 1, n), np.int64)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        at = offsets[full]
        factors = mix(np.arange(1000, 1000 + n, dtype=np.uint64)) | np.uint64(1)
        for i in range(n):
            mixed = (hashes ^ (hashes >> np.uint64(29))) * factors[i]
            mixed = (mixed ^ (mixed >> np.uint64(32))) * factors[-i - 1]
            out[full, i] = np.minimum.reduceat(mixed, at) >> np.uint64(32)
    return out


def parity_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``PARITY_WORDS`` numbers per set of distinct hashes: each hash flips one of their bits."""
    out = np.zeros((len(offsets) - 1, PARITY_WORDS), np.uint64)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        bit = np.uint64(1) << (hashes & np.uint64(63))
        word = (hashes >> np.uint64(6)) % np.uint64(PARITY_WORDS)
        for i in range(PARITY_WORDS):
            out[full, i] = np.bitwise_xor.reduceat(np.where(word == i, bit, np.uint64(0)), offsets[full])
    return out


def parity_lists(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """:func:`parity_bits` as an Arrow column of lists."""
    bits = parity_bits(hashes, offsets)
    return pa.ListArray.from_arrays(np.arange(len(bits) + 1, dtype=np.int32) * PARITY_WORDS, bits.view(np.int64).ravel())
