"""Byte-level BPE over Arrow text columns with the tokenizers library.

A text is cut where a split of the byte-level pattern is certain (before the blank that starts a
word, around a lone line break, between a letter and a closing sign), so its ids are the ids of its
pieces. A worker encodes each distinct piece once and looks the others up, which gives the same ids
as encoding whole texts at a fraction of the time.
"""

from __future__ import annotations

import base64
import functools
import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, pre_tokenizers

from runledger.llm.arrays import LONG, HashIndex, digest, mix, spans, text_bytes

#: Split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts are encoded in runs of about this many bytes, which bounds a worker's memory.
RUN_BYTES = 1 << 20
_SPACE, _BREAK = 0x20, 0x0A
_LETTER = np.zeros(256, bool)
_LETTER[ord("a") : ord("z") + 1] = _LETTER[ord("A") : ord("Z") + 1] = True
_CLOSING = np.zeros(256, bool)
_CLOSING[[ord(c) for c in ".,;:!?"]] = True
# First bytes of characters that are surely not white space.
_SOLID = np.zeros(256, bool)
_SOLID[0x21:0x7F] = True
_SOLID[0xC3:0xE0] = True
_SOLID[0xE4:0xEA] = True
_ASCII_SOLID = np.zeros(256, bool)
_ASCII_SOLID[0x21:0x7F] = True
#: Bytes of a piece that its key tells apart from all others so short.
SHORT = 7
# Masks of the first 0 to 8 bytes of a number.
_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the characters from U+0100 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


_SHOWN = dict(enumerate(byte_characters()))


def _letters(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to a letter of ASCII or Latin-1; other letters count as not."""
    out = _LETTER[data]
    first = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7))
    out[first] = out[first + 1] = True
    return out


def read_text(spark: SparkSession, path: str) -> str:
    """A vocabulary file's text; the path may be local to the submitting machine or a Spark path."""
    if os.path.exists(path):
        with open(path, encoding="utf-8") as file:
            return file.read()
    return "\n".join(r.value for r in spark.read.text(path).collect())


def _parts(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The parts of a token before its last merge, by merging the lowest-ranked pair each time."""
    parts, limit = [token[i : i + 1] for i in range(len(token))], ranks[token]
    while len(parts) > 2:
        rank, i = min((ranks.get(a + b, limit), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= limit:
            break
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


@functools.lru_cache(maxsize=4)
def tokenizer_json_from_ranks(lines: str, pattern: str = SPLIT_PATTERN) -> str:
    """A tokenizers definition equal to a rank file (lines of base64 token and rank) under a pattern."""
    ranks = {base64.b64decode(t): int(r) for t, r in map(str.split, filter(None, lines.splitlines()))}
    shown = byte_characters()
    text = lambda token: "".join(shown[b] for b in token)
    merges = []
    for token in sorted((t for t in ranks if len(t) > 1), key=ranks.get):
        parts = _parts(token, ranks)
        if len(parts) == 2:
            merges.append((text(parts[0]), text(parts[1])))
    model = models.BPE({text(t): r for t, r in ranks.items()}, merges, ignore_merges=True)
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(pattern), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer.to_str()


@functools.lru_cache(maxsize=4)
def load_tokenizer(definition: str) -> Tokenizer:
    """One tokenizer per worker process; strings of special tokens in a text are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer


@functools.lru_cache(maxsize=4)
def token_bytes(definition: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The byte table reversed: all tokens' bytes in id order, and each id's start and length in them."""
    spec = json.loads(definition)
    back = {c: b for b, c in enumerate(byte_characters())}
    added = {t["id"]: t["content"].encode() for t in spec.get("added_tokens", [])}
    by_id = {i: bytes(back[c] for c in t) for t, i in spec["model"]["vocab"].items() if i not in added} | added
    tokens = [by_id.get(i, b"") for i in range(max(by_id, default=-1) + 1)]
    lengths = np.array([len(t) for t in tokens], np.int64)
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths


def decode(ids: np.ndarray, definition: str) -> bytes:
    """The exact bytes that ids stand for; a character split over several tokens comes out whole."""
    data, starts, lengths = token_bytes(definition)
    return data[spans(starts[ids], lengths[ids])].tobytes()


def decode_text(ids: np.ndarray, definition: str) -> str:
    """The text of ids; a character cut by the end of the ids becomes U+FFFD."""
    return decode(ids, definition).decode("utf-8", "replace")


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number; zeros follow the end."""
    return np.ndarray(len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,))


def piece_keys(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A non-zero key for each piece. Pieces of up to SHORT bytes never share one with each other."""
    eights, wide = _eights(data), sizes.astype(np.uint64)
    keys = mix(eights[starts] & _FIRST[np.minimum(sizes, 8)] ^ wide << np.uint64(56))
    for at in range(8, LONG, 8):
        more = np.flatnonzero(sizes > at)
        keys[more] = mix(keys[more] ^ eights[starts[more] + at] & _FIRST[np.minimum(sizes[more] - at, 8)])
    for i in np.flatnonzero(sizes > LONG).tolist():
        keys[i] = digest(data[starts[i] : starts[i] + sizes[i]])[0]
    keys[keys == 0] = 1
    return keys


def _stored(sizes: np.ndarray) -> np.ndarray:
    """How many bytes are kept of pieces of these sizes."""
    return np.where(sizes > SHORT, sizes, 0)


def _with_room(values: np.ndarray, size: int) -> np.ndarray:
    while size > len(values):
        values = np.concatenate([values, np.zeros_like(values)])
    return values


class PieceEncoder:
    """Encodes text columns, keeping the ids of pieces seen before. A full table forgets those that didn't recur."""

    def __init__(self, definition: str, bits: int = 20):
        self.tokenizer = load_tokenizer(definition)
        self.index = HashIndex(bits)
        self.clear()

    def clear(self) -> None:
        self.index.clear()
        self.pool = np.zeros(1 << 16, np.int32)
        self.used = 0
        self.starts = np.zeros(self.index.capacity + 1, np.int64)
        self.lengths = np.zeros(self.index.capacity + 1, np.int32)
        # The bytes of the longer pieces themselves, and the sizes of all.
        self.text = np.zeros(1 << 16, np.uint8)
        self.text_used = 0
        self.text_starts = np.zeros(self.index.capacity + 1, np.int64)
        self.text_lengths = np.zeros(self.index.capacity + 1, np.int32)
        self.recurred = np.zeros(self.index.capacity + 1, bool)

    def encode(self, column: pa.Array):
        """Yield (first row, ids, ids per row) for runs of rows of a text column; null is empty."""
        data, offsets = text_bytes(column)
        first = 0
        while first < len(column):
            last = max(int(np.searchsorted(offsets, offsets[first] + RUN_BYTES, "right")) - 1, first + 1)
            yield first, *self._run(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            first = last

    def _run(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = len(offsets) - 1
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(rows, np.int64)
        cut = np.zeros(len(data) + 1, bool)
        before, here = data[:-1], data[1:]
        solid = _SOLID[here]
        cut[1:-2] |= (here[:-1] == _SPACE) & solid[1:]
        broke = (here[:-1] == _BREAK) & solid[1:] & _ASCII_SOLID[before[:-1]]
        cut[1:-2] |= broke
        cut[2:-1] |= broke
        cut[1:-1] |= _CLOSING[here] & _LETTER[before]
        cut[offsets[:-1]] = True
        cut[-1] = False
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        found = self._find(data, starts, ends)
        if found is None:
            self._forget()
            found = self._find(data, starts, ends)
        if found is None:
            self.clear()
            found = self._find(data, starts, ends)
        if found is None:  # more distinct pieces in one run than the table holds
            return self._whole(data, offsets)
        if not self._same(data, starts, ends - starts, found):
            return self._whole(data, offsets)  # two pieces have the same key
        counts = self.lengths[found].astype(np.int64)
        ids = self.pool[spans(self.starts[found], counts)]
        bounds = np.append(0, np.cumsum(counts))
        return ids, np.diff(bounds[np.searchsorted(starts, offsets)])

    def _same(self, data, starts, sizes, found) -> bool:
        """Whether all pieces are those that were found for them."""
        if (self.text_lengths[found] != sizes).any():
            return False
        longer = np.flatnonzero(sizes > SHORT)
        starts, sizes, known = starts[longer], sizes[longer], self.text_starts[found[longer]]
        return np.array_equal(data[spans(starts, sizes)], self.text[spans(known, sizes)])

    def _find(self, data, starts, ends):
        keys = piece_keys(data, starts, ends - starts)
        found = self.index.find(keys)
        missing = np.flatnonzero(found < 0)
        self.recurred[found] = True  # -1 marks the last row, which stays unused
        if len(missing):
            new, where = np.unique(keys[missing], return_index=True)
            if self.index.size + len(new) > self.index.capacity:
                return None
            self._learn(data, new, starts[missing[where]], ends[missing[where]])
            found[missing] = self.index.find(keys[missing])
        return found

    def _learn(self, data, keys, starts, ends) -> None:
        """Encode new pieces: single words by the model itself, the others by the whole tokenizer."""
        other = np.append(0, np.cumsum(~_letters(data)))
        begin = starts + (data[starts] == _SPACE)
        word = (other[ends] == other[begin]) & (ends > begin)
        raw = data.tobytes()
        pieces = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        tokenize = self.tokenizer.model.tokenize
        words, rest = np.flatnonzero(word), np.flatnonzero(~word)
        found = [[t.id for t in tokenize(pieces[i].decode("latin-1").translate(_SHOWN))] for i in words]
        for i in range(0, len(rest), 2000):
            some = [pieces[j].decode("utf-8", "replace") for j in rest[i : i + 2000]]
            found += [e.ids for e in self.tokenizer.encode_batch(some, add_special_tokens=False)]
        order = np.concatenate([words, rest])
        counts = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.int32, int(counts.sum()))
        self._store(keys[order], ids, counts, data[spans(starts[order], _stored((ends - starts)[order]))], (ends - starts)[order])

    def _store(self, keys, ids, counts, text, sizes) -> None:
        """Add pieces: their ids, and the bytes of the longer ones, one piece after another."""
        rows = np.arange(self.index.size, self.index.size + len(keys))
        self.pool = _with_room(self.pool, self.used + len(ids))
        self.pool[self.used : self.used + len(ids)] = ids
        self.starts[rows] = self.used + np.cumsum(counts) - counts
        self.lengths[rows] = counts
        self.used += len(ids)
        self.text = _with_room(self.text, self.text_used + len(text))
        self.text[self.text_used : self.text_used + len(text)] = text
        self.text_starts[rows] = self.text_used + np.cumsum(_stored(sizes)) - _stored(sizes)
        self.text_lengths[rows] = sizes
        self.text_used += len(text)
        self.index.add(keys, rows.astype(np.int32))

    def _forget(self) -> None:
        """Keep only the pieces that came again since the table was last full."""
        places = np.flatnonzero(self.index.keys)
        places = places[self.recurred[self.index.rows[places]]]
        keys, rows = self.index.keys[places], self.index.rows[places]
        counts, sizes = self.lengths[rows].astype(np.int64), self.text_lengths[rows].astype(np.int64)
        ids, text = self.pool[spans(self.starts[rows], counts)], self.text[spans(self.text_starts[rows], _stored(sizes))]
        self.clear()
        self._store(keys, ids, counts, text, sizes)

    def _whole(self, data, offsets):
        raw = data.tobytes()
        texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(offsets, offsets[1:])]
        ids = [np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, np.int32) for t in texts]
        return np.concatenate(ids), np.array([len(x) for x in ids], np.int64)


@functools.lru_cache(maxsize=2)
def piece_encoder(definition: str) -> PieceEncoder:
    """The worker's encoder, kept from task to task."""
    return PieceEncoder(definition)
