"""Token ids of a corpus in compact files: entropy-coded blocks that decode in parallel.

A token file is a folder with two Parquet tables. ``frequencies`` holds the frequency table that all
blocks share. ``blocks`` holds one row per block of whole documents in ascending order of their id:
coded words, checkpoints, the documents and their sizes, and a checksum. A lost or damaged block
leaves the others readable, and any task can decode any block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runledger.llm.range_coding import Block, RangeCoder, scaled_frequencies
from runledger.llm.storage import bounded_batches, saved, sent_if_few
from runledger.llm.tokens import piece_encoder

#: A block ends with the document that brings it to this many ids.
BLOCK_IDS = 1 << 16
#: Blocks coded side by side.
GROUP_IDS = 1 << 22


def _with_ends(ids: np.ndarray, counts: np.ndarray, end_id: int | None) -> tuple[np.ndarray, np.ndarray]:
    if end_id is None:
        return ids, counts
    out = np.full(len(ids) + len(counts), end_id, np.int32)
    out[np.arange(len(ids)) + np.repeat(np.arange(len(counts)), counts)] = ids
    return out, counts + 1


def _count_ids(definition: str, end_id: int | None):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, total = piece_encoder(definition), np.zeros(0, np.int64)
        for batch in batches:
            for _, ids, counts in encoder.encode(batch.column(0)):
                more = np.bincount(_with_ends(ids, counts, end_id)[0])
                if len(more) > len(total):
                    more[: len(total)] += total
                    total = more
                else:
                    total[: len(more)] += more
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    return count


def _write_blocks(definition: str, end_id: int | None, frequencies: np.ndarray, schema: pa.Schema):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, coder = piece_encoder(definition), RangeCoder(frequencies)
        shard, number, first = TaskContext.get().partitionId(), 0, 0
        open_ids, open_docs, open_sizes, open_n = [], [], [], 0
        ready, waiting = [], 0

        def coded() -> pa.RecordBatch:
            nonlocal number, first
            rows = []
            for (ids, docs, sizes), b in zip(ready, coder.encode([r[0] for r in ready])):
                check = zlib.crc32(ids.astype("<u4").tobytes())
                rows.append(
                    (shard, number, first, docs, sizes, b.words.tobytes(), b.states.tobytes(), b.places.tobytes(), check)
                )
                number, first = number + 1, first + len(ids)
            ready.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

        for batch in batches:
            docs = batch.column(0).to_pylist()
            for row, ids, counts in encoder.encode(batch.column(1)):
                ids, counts = _with_ends(ids, counts, end_id)
                ends = np.cumsum(counts)
                done = 0
                while done < len(counts):  # as many documents as fill the open block
                    reach = (ends[done - 1] if done else 0) + BLOCK_IDS - open_n
                    upto = min(int(np.searchsorted(ends, reach)) + 1, len(counts))
                    part = ids[ends[done - 1] if done else 0 : ends[upto - 1]]
                    open_ids.append(part)
                    open_docs += docs[row + done : row + upto]
                    open_sizes += counts[done:upto].tolist()
                    open_n += len(part)
                    done = upto
                    if open_n >= BLOCK_IDS:
                        ready.append((np.concatenate(open_ids), open_docs, open_sizes))
                        waiting += open_n
                        open_ids, open_docs, open_sizes, open_n = [], [], [], 0
                    if waiting >= GROUP_IDS:
                        yield coded()
                        waiting = 0
        if open_docs:
            ready.append((np.concatenate(open_ids), open_docs, open_sizes))
        if ready:
            yield coded()

    return write


def write_token_file(
    docs: DataFrame,
    path: str,
    definition: str,
    end_id: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every whole text and write the ids to ``path`` in ascending order of the document id.

    ``definition`` is a tokenizers definition (JSON). A null text counts as empty and yields just the
    end id, if one is asked for. Rows without an id come first; rows that share an id are ordered by
    text. An empty table yields a readable file without blocks. Other columns are ignored.
    """
    spark = docs.sparkSession
    bounded_batches(spark)
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    counts = (
        rows.select("text")
        .mapInArrow(_count_ids(definition, end_id), "id long, n long")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
        .collect()  # one row per id of the vocabulary at most
    )
    total = np.zeros(1 + max((r.id for r in counts), default=-1), np.int64)
    total[[r.id for r in counts]] = [r.n for r in counts]
    frequencies = scaled_frequencies(total)
    spark.createDataFrame([(frequencies.tolist(),)], "frequencies array<long>").write.parquet(f"{path}/frequencies")

    doc_type = rows.schema["doc"].dataType
    schema = T.StructType(
        [
            T.StructField("shard", T.IntegerType()),
            T.StructField("block", T.IntegerType()),
            T.StructField("first", T.LongType()),
            T.StructField("docs", T.ArrayType(doc_type)),
            T.StructField("sizes", T.ArrayType(T.LongType())),
            T.StructField("words", T.BinaryType()),
            T.StructField("states", T.BinaryType()),
            T.StructField("places", T.BinaryType()),
            T.StructField("checksum", T.LongType()),
        ]
    )
    from pyspark.sql.pandas.types import to_arrow_schema

    (
        rows.repartitionByRange("doc")
        .sortWithinPartitions("doc", "text")
        .mapInArrow(_write_blocks(definition, end_id, frequencies, to_arrow_schema(schema)), schema)
        .write.option("compression", "none")
        .parquet(f"{path}/blocks")
    )


def _read_blocks(frequencies: np.ndarray, schema: pa.Schema):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RangeCoder(frequencies)
        for batch in batches:
            for at in range(0, batch.num_rows, GROUP_IDS // BLOCK_IDS):
                part = batch.slice(at, GROUP_IDS // BLOCK_IDS)
                get = {n: part.column(n) for n in part.schema.names}
                sizes = get["sizes"].to_pylist()
                blocks = [
                    Block(np.frombuffer(w, np.uint32), np.frombuffer(s, np.uint64), np.frombuffer(p, np.int64), sum(n))
                    for w, s, p, n in zip(*(get[k].to_pylist() for k in ("words", "states", "places")), sizes)
                ]
                starts = np.concatenate([f + np.cumsum(n) - n for f, n in zip(get["first"].to_pylist(), sizes)])
                data = []
                for ids, check, shard, block in zip(
                    coder.decode(blocks), *(get[k].to_pylist() for k in ("checksum", "shard", "block"))
                ):
                    raw = ids.astype("<u4").tobytes()
                    if zlib.crc32(raw) != check:
                        raise ValueError(f"block {block} of shard {shard} is damaged")
                    data.append(raw)
                counts = np.concatenate([np.array(n, np.int64) for n in sizes])
                offsets = np.append(0, np.cumsum(counts * 4))
                ids = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(data))]
                ).cast(pa.binary())
                shards = np.repeat(get["shard"].to_numpy(), [len(n) for n in sizes])
                yield pa.RecordBatch.from_arrays(
                    [get["docs"].flatten(), pa.array(shards), pa.array(starts), pa.array(counts), ids], schema=schema
                )

    return read


def read_token_file(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document: its id, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids`` (little-endian unsigned 32-bit). Raises an error on a block that fails its checksum."""
    bounded_batches(spark)
    frequencies = np.array(spark.read.parquet(f"{path}/frequencies").first()[0], np.int64)
    blocks = spark.read.parquet(f"{path}/blocks")
    doc_type = blocks.schema["docs"].dataType.elementType
    schema = T.StructType(
        [
            T.StructField(id_col, doc_type),
            T.StructField("shard", T.IntegerType()),
            T.StructField("local_start", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )
    from pyspark.sql.pandas.types import to_arrow_schema

    # One row per written file: its ids, and those of the files before it.
    totals = (
        blocks.select("shard", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
        .groupBy("shard")
        .agg(F.sum("n").alias("n"))
        .withColumn("before", F.expr("sum(n) over (order by shard) - n"))
        .select("shard", "before")
    )
    return (
        blocks.mapInArrow(_read_blocks(frequencies, to_arrow_schema(schema)), schema)
        .join(sent_if_few(saved(totals, "offsets")), "shard")
        .select(id_col, (F.col("before") + F.col("local_start")).alias("start"), "n_tokens", "ids")
    )
