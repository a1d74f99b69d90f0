"""Numpy helpers over Arrow text columns: row bytes, 64-bit hashes of byte segments, hash lookups."""

from __future__ import annotations

import functools
import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 20
#: Bytes of the longest segment that is hashed by sums.
LONG = 32
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the output."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of _BASE and their inverses modulo 2 ** 64."""
    tables = []
    for base in (int(_BASE), pow(int(_BASE), -1, 1 << 64)):
        table = np.full(size, base, np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tuple(tables)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string or binary column and the n + 1 offsets of its rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, places, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(places, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets.astype(np.int64) - offsets[0]


def hash_segments(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each segment data[start:end]; segments ascend and don't overlap or lie empty.

    Sums of powers are fast, but long segments can be made up that have equal ones. So those of more than
    LONG bytes, which are rare, get a cryptographic hash.
    """
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = int(starts[first])
        last = max(int(np.searchsorted(ends, base + PIECE, "right")), first + 1)
        begin, lengths, size = starts[first:last] - base, ends[first:last] - starts[first:last], int(ends[last - 1]) - base
        power, inverse = _powers(max(PIECE, 1 << (size - 1).bit_length()))
        # Each byte counts by its place in the piece, which the inverse of the first one's power takes back.
        values = _CODES[data[base : base + size]]
        values *= power[:size]
        if (begin[1:] != ends[first : last - 1] - base).any():
            edge = np.zeros(size + 1, np.int8)
            edge[begin] += 1
            edge[begin + lengths] -= 1
            values *= np.cumsum(edge[:-1], dtype=np.int8).view(np.uint8)
        out[first:last] = mix(np.add.reduceat(values, begin) * inverse[begin] + lengths.astype(np.uint64))
        first = last
    for i in np.flatnonzero(ends - starts > LONG).tolist():
        out[i] = digest(data[starts[i] : ends[i]])[0]
    return out


def digest(values: np.ndarray) -> np.ndarray:
    """Two 64-bit numbers that no other array is known to have."""
    return np.frombuffer(hashlib.blake2b(values.tobytes(), digest_size=16).digest(), np.uint64)


class HashIndex:
    """An open-addressing table from non-zero 64-bit keys to row numbers, for whole arrays at a time."""

    def __init__(self, bits: int):
        self.mask = np.uint64((1 << bits) - 1)
        self.capacity = 1 << (bits - 1)
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(int(self.mask) + 1, np.uint64)
        self.rows = np.zeros(int(self.mask) + 1, np.int32)
        self.size = 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, or -1."""
        out = np.full(len(keys), -1, np.int32)
        left, place = None, keys & self.mask
        while len(place):
            there = self.keys[place]
            wanted = keys if left is None else keys[left]
            hit = there == wanted
            if left is None:
                out[hit] = self.rows[place[hit]]
                left = np.flatnonzero(~hit & (there != 0))
                place = (place[left] + np.uint64(1)) & self.mask
            else:
                out[left[hit]] = self.rows[place[hit]]
                on = ~hit & (there != 0)
                left, place = left[on], (place[on] + np.uint64(1)) & self.mask
        return out

    def add(self, keys: np.ndarray, rows: np.ndarray) -> None:
        """Add distinct keys that are not in the table."""
        self.size += len(keys)
        place = keys & self.mask
        while len(keys):
            free = self.keys[place] == 0
            self.keys[place[free]] = keys[free]
            won = self.keys[place] == keys
            self.rows[place[won]] = rows[won]
            keys, rows, place = keys[~won], rows[~won], (place[~won] + np.uint64(1)) & self.mask


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every span, one span after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)
