"""Removal of passages that repeat across a corpus, found as windows of lines and of words.

Windows of three lines find what repeats line by line, also where lines are short. Windows of RUN words
find passages inside long lines, or broken into other lines: of every RUN successive ones that with the
least hash is taken, so equal passages of 2 * RUN - 1 words or more share one, wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from runledger.llm.arrays import LONG, PIECE, _powers, digest, hash_segments, mix, text_bytes
from runledger.llm.similarity_join import HashBits
from runledger.llm.storage import bounded_batches, saved

#: Consecutive lines that make up a window.
WINDOW = 3
#: Words of a window that doesn't depend on lines.
RUN = 26
#: A window counts as common if more than one in so many rows of repeated windows is it.
SPREAD = 1000
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of UTF-8 texts start and end, and which of them end a line.

    In scripts without blanks every character is a word.
    """
    next_ = np.append(data[1:], np.uint8(0))
    filled = data > 0x20
    single = ((data >= 0xE3) & (data <= 0xED)) | ((data == 0xE0) & (next_ >= 0xB8) & (next_ <= 0xBB))
    start = np.zeros(len(data) + 3, bool)
    start[1 : len(data)] = ~filled[:-1]
    start[offsets[:-1]] = True
    start[: len(data)] |= single
    start[3:] |= single
    starts = np.flatnonzero(start[: len(data)] & filled)
    # A word goes on to the next blank, the next word or the end of its text.
    stop = np.append(~filled | start[: len(data)], True)
    stops = np.flatnonzero(stop)
    ends = stops[np.searchsorted(stops, starts, "right")]
    breaks = np.append(0, np.cumsum(data == 0x0A))
    text = np.searchsorted(offsets, starts, "right")
    closes = np.append((breaks[starts[1:]] > breaks[ends[:-1]]) | (text[1:] != text[:-1]), True)[: len(starts)]
    return starts, ends, closes


def _extreme(x: np.ndarray, of) -> np.ndarray:
    """The least or greatest (by ``of``) of every RUN successive values."""
    n, size = len(x) - RUN + 1, 1
    while 2 * size <= RUN:
        x, size = of(x[:-size], x[size:]), 2 * size
    return of(x[:n], x[RUN - size : RUN - size + n])


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """The windows of some texts: number of the text, hashes of 64 and 32 bits, first byte and end in the text."""
    starts, ends, closes = _words(data, offsets)
    n = len(starts)
    if not n:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int32, np.int32, np.int32))
    text = np.searchsorted(offsets, starts, "right") - 1
    power, inverse = _powers(max(PIECE, 1 << (n - 1).bit_length()))
    word = hash_segments(data, starts, ends)
    sums = [np.append(np.uint64(0), np.cumsum(mix(word + np.uint64(salt)) * power[:n])) for salt in (0, 1)]
    hashed = lambda k, first, end: mix((sums[k][end] - sums[k][first]) * inverse[first] + (end - first).astype(np.uint64))

    close = np.flatnonzero(closes)
    open_ = np.append(0, close[:-1] + 1)
    whole = np.flatnonzero(text[close[: 1 - WINDOW]] == text[close[WINDOW - 1 :]]) if len(close) >= WINDOW else np.zeros(0, np.int64)
    # A text of fewer lines is one window.
    edge = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    edge_end = np.append(edge[1:], n)
    few = np.diff(np.append(0, np.cumsum(closes))[np.append(edge, n)]) < WINDOW

    # Room between the texts keeps them apart, and lets the first and last run of each be taken.
    at = np.arange(n - RUN + 1) if n >= RUN else np.zeros(0, np.int64)
    at = at[text[at] == text[at + RUN - 1]]
    room = at + (text[at] + 1) * RUN
    keys = np.full(n + (len(offsets) + 1) * RUN, _NONE)
    keys[room] = hashed(0, at, at + RUN)
    least = _extreme(_extreme(keys, np.minimum), np.maximum)
    taken = at[least[room - RUN + 1] == keys[room]]

    first = np.concatenate([open_[whole], edge[few], taken])
    end = np.concatenate([close[whole + WINDOW - 1] + 1, edge_end[few], taken + RUN])
    own = text[first]
    h1, h2 = hashed(0, first, end), hashed(1, first, end)
    # As for long segments, sums could be made equal.
    for i in np.flatnonzero(end - first > LONG).tolist():
        h1[i], h2[i] = digest(word[first[i] : end[i]])
    return (
        own,
        h1.view(np.int64),
        (h2 >> np.uint64(32)).astype(np.uint32).view(np.int32),
        (starts[first] - offsets[own]).astype(np.int32),
        (ends[end - 1] - offsets[own]).astype(np.int32),
    )


def _all_windows(rows: DataFrame, wanted: HashBits | None = None) -> DataFrame:
    """``key``, ``h1``, ``h2``, ``first`` and ``last`` (the byte after it) of all windows of the texts.

    With ``wanted``, most windows whose ``h1`` isn't among those hashes are left out.
    """
    kinds = {"h1": T.LongType(), "h2": T.IntegerType(), "first": T.IntegerType(), "last": T.IntegerType()}
    schema = T.StructType([rows.schema["key"], *(T.StructField(name, kind) for name, kind in kinds.items())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            begin = 0
            while begin < batch.num_rows:  # a part holds few long texts
                end = max(int(np.searchsorted(offsets, offsets[begin] + PIECE, "right")) - 1, begin + 1)
                part = offsets[begin : end + 1]
                own, *found = _windows(data[part[0] : part[-1]], part - part[0])
                if wanted is not None:
                    use = wanted.has(found[0].view(np.uint64))
                    own, found = own[use], [column[use] for column in found]
                keys = batch.column("key").take(pa.array(own + begin))
                yield pa.RecordBatch.from_arrays([keys, *map(pa.array, found)], schema=arrow)
                begin = end

    return rows.select("key", "text").where(F.length("text") > 0).mapInArrow(run, schema)


def _without(text: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
    kept, removed = [], []
    for t, first, last in zip(text, firsts, lasts):
        if t is None:
            kept.append(None)
            removed.append(None)
            continue
        data = t.encode()
        change = np.zeros(len(data) + 1, np.int32)
        np.add.at(change, np.asarray(first), 1)
        np.add.at(change, np.asarray(last), -1)
        gone = np.cumsum(change) > 0
        lines, numbers, at = [], [], 0
        for i, line in enumerate(data.split(b"\n")):
            cut = gone[at : at + max(len(line), 1)]
            if cut.any():
                numbers.append(i)
                edges = np.flatnonzero(np.diff(np.concatenate([[True], cut[: len(line)], [True]]))).tolist()
                rest = [part for a, b in zip(edges[::2], edges[1::2]) if (part := line[a:b].strip())]
                if rest:
                    lines.append(b" ".join(rest))
            else:
                lines.append(line)
            at += len(line) + 1
        kept.append(b"\n".join(lines).decode())
        removed.append(np.array(numbers, np.int32))
    return pd.DataFrame({"text": kept, "removed": removed})


def _matched(windows: DataFrame, repeated: DataFrame) -> DataFrame:
    """Each window with the place of its first occurrence; rows of a common window are spread over all tasks."""
    parts = int(windows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = repeated.agg(F.sum("n")).first()[0] or 0
    # At most SPREAD windows make up so large a share.
    common = F.col("n") > total / SPREAD
    hot = repeated.where(common).select("h1", "h2", F.lit(parts).alias("parts"))
    salt = F.coalesce(F.pmod(F.xxhash64("key", "first"), "parts"), F.lit(0).cast("long"))
    salts = F.sequence(F.lit(0).cast("long"), F.when(common, parts - 1).otherwise(0).cast("long"))
    return (
        windows.join(F.broadcast(hot), ["h1", "h2"], "left")
        .withColumn("salt", salt)
        .join(repeated.select("h1", "h2", "kept", F.explode(salts).alias("salt")), ["h1", "h2", "salt"])
    )


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with all their columns in ``doc`` (a struct), their ``text`` without repeated
    passages, and the numbers of the lines that they were ``removed`` from (null if none).

    A window is three consecutive lines, a whole text of fewer, or a run of words; the blanks and line
    breaks between words don't count. Of equal windows in the whole corpus the first stays, by
    document id (nulls first) and place; the words that the others cover go, along with blank lines
    between them. The first occurrence of a passage always stays, so nothing is lost. No text keeps a
    run of over 50 words that an earlier one holds. Empty and null texts stay as they are. Rows that
    are equal in id and text count as one document and keep equal texts.
    """
    bounded_batches(docs.sparkSession)
    rows = docs.select(
        F.struct("*").alias("doc"), F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("hash")).alias("key"), F.col(text_col).alias("text")
    )
    repeated = (
        _all_windows(rows).groupBy("h1", "h2")
        .agg(F.min(F.struct("key", "first")).alias("kept"), F.count("*").alias("n"))
        .where("n > 1")
    )
    repeated = saved(repeated, "repeated")
    # Most windows are unique; they needn't move a second time.
    later = _matched(_all_windows(rows, HashBits(repeated, "h1")), repeated).where(F.struct("key", "first") > F.col("kept"))
    spans = later.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("spans")).withColumnRenamed("key", "in")
    found = rows.drop("text").join(spans, F.col("key.id").eqNullSafe(F.col("in.id")) & F.col("key.hash").eqNullSafe(F.col("in.hash")), "left")
    text = F.col("doc").getField(text_col)
    hit = F.when(F.col("spans").isNotNull(), text)
    # Otherwise each later filter and column would run the function again.
    without = F.pandas_udf(_without, "struct<text: string, removed: array<int>>").asNondeterministic()
    return found.withColumn("out", without(hit, F.col("spans.first"), F.col("spans.last"))).select(
        "doc", F.coalesce("out.text", text).alias("text"), F.col("out.removed").alias("removed")
    )
