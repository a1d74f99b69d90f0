"""Byte-level BPE encoding and decoding of document tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from runledger.llm.arrays import text_bytes
from runledger.llm.storage import bounded_batches
from runledger.llm.tokens import decode, piece_encoder, token_bytes


def binary_rows(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A binary column whose rows hold the next ``counts`` values each."""
    offsets = np.append(0, np.cumsum(counts * values.itemsize))
    if offsets[-1] < 1 << 31:
        return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values)])
    raise ValueError("one run of rows holds more than 2 GB")


def token_offsets(ids: np.ndarray, counts: np.ndarray, text: np.ndarray, definition: str) -> np.ndarray:
    """For each id, the number of the character in its text that holds the id's first byte.

    ``text`` holds the bytes of the texts one after another. Ids that split a character share its
    number.
    """
    _, _, lengths = token_bytes(definition)
    sizes = lengths[ids]
    begin = np.cumsum(sizes) - sizes
    characters = np.cumsum((text & 0xC0) != 0x80) - 1 if len(text) else np.zeros(0, np.int64)
    at = characters[begin]
    filled = counts > 0
    first = (np.cumsum(counts) - counts)[filled]
    return (at - np.repeat(at[first], counts[filled])).astype("<u4")


def encode_documents(
    docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", offsets: bool = False, checked: bool = False
) -> DataFrame:
    """One row per document: its id, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit).

    Whole texts are encoded, strings of special tokens as ordinary text. A null or empty text has no
    ids. Repeated rows and null document ids stay as they are; other columns are left out. With
    ``offsets``, a column of that name holds the character at which each id starts. With ``checked``,
    ids that don't decode to their text raise an error.
    """
    bounded_batches(docs.sparkSession)
    rows = docs.select(id_col, F.col(text_col).alias("__text"))
    fields = [rows.schema[0], T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())]
    schema = T.StructType(fields + [T.StructField("offsets", T.BinaryType())] * offsets)
    arrow = to_arrow_schema(schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(definition)
        for batch in batches:
            data, places = text_bytes(batch.column(1)) if offsets or checked else (None, None)
            for first, ids, counts in encoder.encode(batch.column(1)):
                out = [batch.column(0).slice(first, len(counts)), pa.array(counts), binary_rows(ids.astype("<u4"), counts)]
                if checked and decode(ids, definition) != data[places[first] : places[first + len(counts)]].tobytes():
                    raise ValueError("ids don't decode to their text")
                if offsets:
                    text = data[places[first] : places[first + len(counts)]]
                    out.append(binary_rows(token_offsets(ids, counts, text, definition), counts))
                yield pa.RecordBatch.from_arrays(out, schema=arrow)

    return rows.mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, definition: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Adds ``decoded``, the exact bytes that each row's ids stand for; null ids decode to no bytes.

    Bytes are put together before anything reads them as text, so characters that are split over
    several ids come out whole.
    """
    bounded_batches(encoded.sparkSession)
    schema = T.StructType(encoded.schema.fields + [T.StructField("decoded", T.BinaryType())])
    arrow = to_arrow_schema(schema)
    at = encoded.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, _, lengths = token_bytes(definition)
        for batch in batches:
            data, places = text_bytes(batch.column(at))
            first = 0
            while first < batch.num_rows:
                last = max(int(np.searchsorted(places, places[first] + (4 << 20), "right")) - 1, first + 1)
                ids = np.frombuffer(data[places[first] : places[last]].tobytes(), "<u4")
                ends = np.append(0, np.cumsum(lengths[ids]))[(places[first : last + 1] - places[first]) // 4]
                text = np.frombuffer(decode(ids, definition), np.uint8)
                out = [c.slice(first, last - first) for c in batch.columns] + [binary_rows(text, np.diff(ends))]
                yield pa.RecordBatch.from_arrays(out, schema=arrow)
                first = last

    return encoded.mapInArrow(run, schema)
