"""Sets of word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from runledger.llm.arrays import hash_segments, mix, text_bytes

_RUN_BYTES = 2 << 20
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 0x20
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def _joined(words: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros(len(first), np.uint64)
    for k in range(width):
        out = out * _FACTOR + words[first + k]
    return mix(out + np.uint64(width))


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct ``width``-word shingles of each text.

    Words are runs of other characters than blanks, tabs and line breaks, with A-Z in lower case. A
    text of fewer words has one shingle, the whole sequence; one without words, or null, has none.
    """
    data, offsets = text_bytes(column)
    row = 0
    while row < len(column):
        last = max(int(np.searchsorted(offsets, offsets[row] + _RUN_BYTES, "right")) - 1, row + 1)
        part, places = _LOWER[data[offsets[row] : offsets[last]]], offsets[row : last + 1] - offsets[row]
        blank = np.ones(len(part) + 1, bool)
        blank[:-1] = _BLANK[part]
        begins = ~blank[:-1]
        begins[1:] &= blank[:-2]
        begins[places[:-1][places[:-1] < len(part)]] |= ~blank[places[:-1][places[:-1] < len(part)]]
        starts = np.flatnonzero(begins)
        stops = np.append(np.flatnonzero(blank), len(part))
        ends = stops[np.searchsorted(stops, starts)]
        ends[:-1] = np.minimum(ends[:-1], starts[1:])  # a word ends with its text
        words = hash_segments(part, starts, ends)
        bounds = np.searchsorted(starts, places)
        shingles = _joined(words, np.arange(max(len(words) - width + 1, 0)), width)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a > width:
                found = shingles[a : b - width + 1]
                found.sort()
                new = found[1:] != found[:-1]
                yield found if new.all() else found[np.append(True, new)]
            elif b > a:
                yield _joined(words, np.array([a]), b - a)
            else:
                yield np.zeros(0, np.uint64)
        row = last
