"""Vectorised word splitting and hashing over the bytes of whole Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

# Lower case for A-Z; every other byte is itself.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
# Word bytes: digits, a-z, and every byte of a character beyond ASCII.
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[ord("0") : ord("9") + 1] = True
_IS_WORD[ord("a") : ord("z") + 1] = True
_IS_WORD[128:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, limit: int = 1 << 21) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows with about `limit` bytes: first row, end row, bytes, row offsets.

    Nulls are empty. One longer text makes a run of its own, so memory follows
    the longest text and not the batch.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield at, end, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial sums of the bytes, and the powers that undo a shift by a start."""
    n = len(data)
    powers = np.full(n + 1, _BASE, dtype=np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:n], out=sums[1:])
    undo = np.full(n + 1, _BASE_INVERSE, dtype=np.uint64)
    undo[0] = 1
    np.cumprod(undo, out=undo)
    return sums, undo


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each lower-cased word, and each row's offsets into them.

    A word is a maximal run of digits, letters a-z and characters beyond ASCII.
    """
    if len(data) == 0:
        return np.empty(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    data = _LOWER[data]
    inside = _IS_WORD[data]
    breaks = np.zeros(len(data) + 1, dtype=bool)
    breaks[offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~breaks[:-1]
    after = np.concatenate((inside[1:], [False])) & ~breaks[1:]
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    sums, undo = prefix_hashes(data)
    return mix((sums[ends] - sums[starts]) * undo[starts]), np.searchsorted(starts, offsets)


def grams(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hashes of every k consecutive words; the last k-1 entries are left out."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.full(n, np.uint64(k), dtype=np.uint64)
    for j in range(k):
        out = out * _BASE + hashes[j : j + n]
    return mix(out)


def shingle_sets(hashes: np.ndarray, offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct k-word shingles, sorted, and the rows' offsets into them.

    A row of fewer than k words, but not none, has one shingle: all its words.
    """
    counts = np.diff(offsets)
    row = np.repeat(np.arange(len(counts)), counts)
    all_grams = grams(hashes, k)
    whole = np.arange(len(all_grams)) + k <= offsets[1:][row[: len(all_grams)]]
    rows, values = [row[: len(all_grams)][whole]], [all_grams[whole]]
    for short in np.flatnonzero((counts > 0) & (counts < k)):
        rows.append(np.array([short]))
        values.append(grams(hashes[offsets[short] : offsets[short + 1]], int(counts[short])))
    row, value = np.concatenate(rows), np.concatenate(values)
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    first = np.ones(len(row), dtype=bool)
    first[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    row, value = row[first], value[first]
    return value, np.searchsorted(row, np.arange(len(counts) + 1))
