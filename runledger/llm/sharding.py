"""Deals documents into shards of nearly equal bytes, on a consistent-hash ring with bounded loads.

A document's id gives its place on a ring, where every shard has many points. It belongs to the shard of
the next point clockwise. Where that shard is full, it goes on to the next point of one that is not. So no
shard exceeds its share by more than SLACK, and a new shard moves few documents besides its own.
"""

from __future__ import annotations

import bisect
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Places on the ring. Documents of one place stay together.
PLACES = 1 << 16
#: Points of each shard on the ring.
POINTS = 128
#: By how much a shard may exceed its equal share.
SLACK = 0.0005
#: Bytes of text in a file of a shard.
FILE_BYTES = 64 << 20


def deal_places(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """The shard of each place, given the bytes at each place.

    Places are dealt by falling size, so that the small ones fill what is left. A place that fits nowhere
    goes to the emptiest shard.
    """
    points = sorted((zlib.crc32(f"shard {shard} point {k}".encode()), shard) for shard in range(shards) for k in range(POINTS))
    room = [sum(sizes.values()) * (1 + SLACK) / shards] * shards
    dealt = {}
    for place in sorted(sizes, key=lambda p: (-sizes[p], p)):
        first = bisect.bisect_left(points, (place * (1 << 32) // PLACES, -1))
        clockwise = (points[(first + k) % len(points)][1] for k in range(len(points)))
        shard = next((s for s in clockwise if sizes[place] <= room[s]), None)
        if shard is None:
            shard = max(range(shards), key=lambda s: (room[s], -s))
        dealt[place] = shard
        room[shard] -= sizes[place]
    return dealt


def _plan(spark: SparkSession, places: list, shards: int) -> DataFrame:
    """``place``, ``shard``, ``file`` and the ``first`` slot of that file, from rows of place, bytes and n_docs."""
    dealt = deal_places({p.place: p.bytes for p in places}, shards)
    filled, slots, firsts, plan = [0] * shards, [0] * shards, {}, []
    for p in sorted(places, key=lambda p: p.place):
        shard = dealt[p.place]
        file = filled[shard] // FILE_BYTES
        plan.append((p.place, shard, file, firsts.setdefault((shard, file), slots[shard])))
        filled[shard] += p.bytes
        slots[shard] += p.n_docs
    return spark.createDataFrame(plan, "place int, shard int, file long, first long")


def write_shards(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the documents as Parquet files below ``shard=0``, ``shard=1`` and so on.

    Each row holds all columns of a document in ``doc`` (a struct), its ``size`` (bytes of its text and
    one more; a null text has none) and its ``slot``, from 0 in each shard without gaps. Documents without an id
    are placed by their text. Rows equal in id go to one shard, so a table that mostly repeats one id
    can't be balanced. An empty table gives no files of rows.
    """
    # At most PLACES rows, whatever the size of the corpus.
    text, id_ = F.col(text_col), F.col(id_col)
    place = F.pmod(F.when(id_.isNull(), F.xxhash64(text)).otherwise(F.xxhash64(id_)), F.lit(PLACES)).cast("int")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    placed = docs.select(F.struct("*").alias("doc"), place.alias("place"), size.alias("size"))
    places = placed.groupBy("place").agg(F.sum("size").alias("bytes"), F.count("*").alias("n_docs")).collect()
    plan = F.broadcast(_plan(docs.sparkSession, places, shards))
    order = W.partitionBy("shard", "file").orderBy("place", f"doc.{id_col}", F.xxhash64(f"doc.{text_col}"))
    slot = F.col("first") + F.row_number().over(order) - 1
    placed.join(plan, "place").select("doc", "size", "shard", slot.alias("slot")).write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, docs_schema) -> DataFrame:
    """``doc``, ``size``, ``slot`` and ``shard`` of all written documents; ``docs_schema`` is that of the documents."""
    schema = f"doc {docs_schema.simpleString()}, size long, slot long, shard int"
    return spark.read.schema(schema).parquet(path)
