"""Static range asymmetric numeral coding of token ids with one shared frequency table.

A block is coded by LANES interleaved coder states that take its ids in turn. At checkpoints the
block keeps all states and the place in its words, so the parts between checkpoints decode
independently; many blocks and parts are coded at once as rows of one array.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LANES = 64
#: Steps (ids per lane) from one checkpoint to the next.
CHECKPOINT_STEPS = 512
#: Frequencies add up to 2 ** PRECISION, which bounds the vocabulary.
PRECISION = 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_P = np.uint64(PRECISION)
_SLOTS = np.uint64((1 << PRECISION) - 1)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to add up to 2 ** PRECISION, at least 1 for every id that occurs."""
    used = counts > 0
    room = (1 << PRECISION) - int(used.sum())
    if room < 0:
        raise ValueError(f"more than {1 << PRECISION} distinct ids")
    if not used.any():
        return np.zeros(len(counts), np.int64)
    out = np.where(used, 1 + np.floor(counts * (room / counts.sum())).astype(np.int64), 0)
    out[np.argmax(out)] += (1 << PRECISION) - out.sum()
    return out


@dataclass
class Block:
    """One coded run of ids: its words, and at each checkpoint the states and the place in the words."""

    words: np.ndarray
    states: np.ndarray
    places: np.ndarray
    size: int


class RangeCoder:
    def __init__(self, frequencies: np.ndarray):
        self.frequency = frequencies.astype(np.uint64)
        self.start = (np.cumsum(frequencies) - frequencies).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(frequencies), dtype=np.int32), frequencies)
        self.limit = self.frequency << np.uint64(63 - PRECISION)
        self.step = np.uint64(1 << PRECISION) - self.frequency
        self.filler = int(np.argmax(frequencies)) if len(frequencies) else 0

    def encode(self, blocks: list[np.ndarray]) -> list[Block]:
        order = sorted(range(len(blocks)), key=lambda i: -len(blocks[i]))
        steps = np.array([-(-len(blocks[i]) // LANES) for i in order], np.int64)
        most = int(steps.max()) if len(steps) else 0
        ids = np.full((most, len(blocks), LANES), self.filler, np.int32)
        for k, i in enumerate(order):
            row = np.full(int(steps[k]) * LANES, self.filler, np.int32)
            row[: len(blocks[i])] = blocks[i]
            ids[: steps[k], k] = row.reshape(-1, LANES)
        words = np.zeros(ids.shape, np.uint32)
        written = np.zeros(ids.shape, bool)
        states = np.full((len(blocks), LANES), _LOW, np.uint64)
        kept = np.zeros((-(-most // CHECKPOINT_STEPS), len(blocks), LANES), np.uint64)
        for t in range(most - 1, -1, -1):
            n = int(np.searchsorted(-steps, -t))
            x, s = states[:n], ids[t, :n]
            full = x >= self.limit[s]
            words[t, :n] = x
            written[t, :n] = full
            x = np.where(full, x >> _WORD, x)
            # The quotient moves up by PRECISION bits and the remainder into the id's slots.
            states[:n] = x // self.frequency[s] * self.step[s] + x + self.start[s]
            if t % CHECKPOINT_STEPS == 0:
                kept[t // CHECKPOINT_STEPS, :n] = states[:n]
        out: list[Block] = [None] * len(blocks)
        for k, i in enumerate(order):
            n = int(steps[k])
            mask = written[:n, k]
            before = np.append(0, np.cumsum(mask.sum(axis=1)))
            out[i] = Block(
                words[:n, k][mask],
                kept[: -(-n // CHECKPOINT_STEPS), k].reshape(-1),
                before[: n or 0 : CHECKPOINT_STEPS].astype(np.int64),
                len(blocks[i]),
            )
        return out

    def decode(self, blocks: list[Block]) -> list[np.ndarray]:
        """The ids of each block; all parts between checkpoints are decoded side by side."""
        parts = []  # steps, block, part
        for i, b in enumerate(blocks):
            steps = -(-b.size // LANES)
            parts += [(min(CHECKPOINT_STEPS, steps - p * CHECKPOINT_STEPS), i, p) for p in range(len(b.places))]
        parts.sort(key=lambda x: -x[0])
        if not parts:
            return [np.zeros(0, np.int32) for _ in blocks]
        words = np.concatenate([b.words for b in blocks] + [np.zeros(1, np.uint32)]).astype(np.uint64)
        base = np.cumsum([0] + [len(b.words) for b in blocks])
        place = np.array([base[i] + blocks[i].places[p] for _, i, p in parts], np.int64)
        x = np.stack([blocks[i].states[p * LANES : (p + 1) * LANES] for _, i, p in parts])
        steps = np.array([s for s, _, _ in parts])
        ids = np.zeros((int(steps[0]), len(parts), LANES), np.int32)
        for t in range(int(steps[0])):
            n = int(np.searchsorted(-steps, -t))
            now = x[:n]
            slot = now & _SLOTS
            s = self.symbol[slot]
            ids[t, :n] = s
            now = self.frequency[s] * (now >> _P) + slot - self.start[s]
            low = now < _LOW
            taken = np.cumsum(low, axis=1)
            now[low] = (now[low] << _WORD) | words[(place[:n, None] + taken - 1)[low]]
            place[:n] += taken[:, -1]
            x[:n] = now
        out = [np.empty(-(-b.size // LANES) * LANES, np.int32) for b in blocks]
        for k, (n, i, p) in enumerate(parts):
            at = p * CHECKPOINT_STEPS * LANES
            out[i][at : at + n * LANES] = ids[:n, k].reshape(-1)
        return [x[: b.size] for x, b in zip(out, blocks)]
