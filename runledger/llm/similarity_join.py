"""Exact Jaccard similarity join of documents as points of a metric space.

Sets of word shingles lie at Jaccard distance 1 - |both| / |either|, which is a metric; documents link
when they are at most ``1 - threshold`` apart. The space is cut twice by pivots.

First, each shingle is a pivot, as a set of its own. A document is as near to one of its shingles as
to any other, and ties go to the rarer one, then to the smaller hash. Two linked documents differ in
few shingles, so replicating each document to its first few pivots brings them together in several
regions. Most regions hold two or three documents; those that meet often enough are compared at once.

Regions of common shingles hold groups of near copies. There the least document is the next pivot, and
the others are laid out by their distance from it. By the triangle inequality, linked documents have
almost equal distances, so each shell of distances is joined by itself, with the documents near its
border replicated, and documents within half the link distance of the pivot need no comparison with
each other. Large shells are joined block by block. Only links that connect leave a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from runledger.llm.arrays import mix
from runledger.llm.components import connected_components
from runledger.llm.shingles import shingle_sets
from runledger.llm.storage import bounded_batches, saved

#: Documents that share a shingle in the part of the sets looked at, from which it counts as common.
COMMON = 16
#: Regions of up to this many documents are compared pair by pair.
SMALL_REGION = 64
#: Linked documents share at least this many of their first shingles, or all of a smaller overlap.
SHARED = 3
#: Documents of a block.
BLOCK = 1000
#: Common shingles and needed sets are told apart by one bit for each value of this many hash bits. More
#: of them than bits makes the join slower, not wrong.
BITS = 25


def class_key(shingles: np.ndarray) -> int:
    """One number for all documents with equal sets, as a signed 64-bit integer."""
    return int(mix(np.array([shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


class HashBits:
    """Which of the 2 ** BITS leading bit patterns occur in a column of 64-bit hashes."""

    def __init__(self, rows: DataFrame | None = None, column: str = "hash"):
        self.words = np.zeros(1 << (BITS - 6), np.uint64)
        if rows is not None:
            found = (
                rows.select(F.shiftrightunsigned(column, 64 - BITS).alias("bit"))
                .select(F.shiftright("bit", 6).alias("word"), F.expr("shiftleft(1L, cast(bit & 63 as int))").alias("bits"))
                .groupBy("word")
                .agg(F.bit_or("bits").alias("bits"))
                .toPandas()  # 2 ** (BITS - 6) rows at most
            )
            self.words[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)

    def __or__(self, other: HashBits) -> HashBits:
        both = HashBits()
        both.words = self.words | other.words
        return both

    def has(self, hashes: np.ndarray) -> np.ndarray:
        bit = hashes >> np.uint64(64 - BITS)
        return (self.words[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


@dataclass(frozen=True)
class Threshold:
    """The least similarity of a link, as a fraction."""

    numerator: int
    denominator: int

    @property
    def reach(self) -> float:
        return 1 - self.numerator / self.denominator

    def prefix(self, n: int) -> int:
        """How many first shingles a document of n needs to share SHARED of them with every linked one."""
        return min(n, n + (-self.numerator * n) // self.denominator + SHARED)

    def links(self, both: np.ndarray, either: np.ndarray) -> np.ndarray:
        return self.denominator * both >= self.numerator * either


class SimilarityJoin:
    """The join of a table with one column, the texts."""

    def __init__(self, texts: DataFrame, width: int, threshold: Threshold):
        self.texts, self.width, self.threshold = texts, width, threshold

    def _scan(self, rows_of: Callable[[np.ndarray], tuple | None], schema: str) -> DataFrame:
        """Rows that ``rows_of`` makes, as arrays, from the shingles of each text that has any."""
        width = self.width
        arrow = to_arrow_schema(T._parse_datatype_string(schema))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def flush(parts: list) -> pa.RecordBatch:
                columns = (pa.array(np.concatenate(c)).cast(t) if t != pa.binary() else pa.array([x for y in c for x in y], t) for c, t in zip(zip(*parts), arrow.types))
                return pa.RecordBatch.from_arrays(list(columns), schema=arrow)

            for batch in batches:
                parts, size = [], 0
                for shingles in shingle_sets(batch.column(0), width):
                    rows = rows_of(shingles) if len(shingles) else None
                    if rows is not None:
                        parts.append(rows)
                        size += len(shingles)
                    if size > 1 << 20:
                        yield flush(parts)
                        parts, size = [], 0
                if parts:
                    yield flush(parts)

        return self.texts.mapInArrow(scan, schema)

    def _common(self) -> HashBits:
        """Bits of the shingles that many documents hold, as far as they could be among the first ones.

        All documents count their first shingles by hash, twice as many as they need. Those that are
        left with too few rare ones count the rest too.
        """
        threshold, bits = self.threshold, HashBits()
        for first in (True, False):

            def counted(shingles: np.ndarray, bits=bits, first=first) -> tuple | None:
                need = threshold.prefix(len(shingles))
                if first:
                    return (shingles[: 2 * need].view(np.int64),)
                if len(shingles) <= 2 * need or (~bits.has(shingles[: 2 * need])).sum() >= need:
                    return None
                return (shingles[2 * need :].view(np.int64),)

            rows = self._scan(counted, "shingle long")
            often = rows.groupBy("shingle").agg(F.count("*").alias("n")).where(F.col("n") >= COMMON)
            bits = bits | HashBits(often, "shingle")
        return bits

    def _members(self, common: HashBits, regions: HashBits | None) -> DataFrame:
        """Each document class in the regions of its first shingles, at its place among its shingles."""
        threshold = self.threshold

        def member(shingles: np.ndarray) -> tuple | None:
            need, often = threshold.prefix(len(shingles)), common.has(shingles)
            first = shingles[~often][:need]
            if len(first) < need:
                first = np.concatenate([first, shingles[often][: need - len(first)]])
            place = np.arange(len(first), dtype=np.int32)
            if regions is not None:
                shared = regions.has(first)
                first, place = first[shared], place[shared]
            if not len(first):
                return None
            same = np.full(len(first), class_key(shingles))
            return first.view(np.int64), same, np.full(len(first), len(shingles), np.int32), place

        return self._scan(member, "shingle long, class long, size int, place int")

    def _sets(self, needed: HashBits) -> DataFrame:
        """The shingles of the classes whose bits are set, once each."""

        def set_of(shingles: np.ndarray) -> tuple | None:
            key = np.array([class_key(shingles)])
            return (key, [shingles.tobytes()]) if needed.has(key.view(np.uint64))[0] else None

        return self._scan(set_of, "class long, shingles binary").dropDuplicates(["class"])

    def class_links(self) -> DataFrame:
        """Links (a, b) between document classes that connect the same classes as all links do."""
        common = self._common()
        regions = (
            self._members(common, None)
            .groupBy("shingle")
            .agg(F.min("class").alias("pivot"), F.max("class").alias("other"), F.count("*").alias("n"))
            .where("pivot < other")
            .select("shingle", "pivot", "n")
        )
        regions = saved(regions, "regions")
        members = saved(
            self._members(common, HashBits(regions, "shingle")).dropDuplicates(["shingle", "class"]).join(regions, "shingle"), "members"
        )

        t, a, b = self.threshold, F.col("a"), F.col("b")
        small = members.where(F.col("n") <= SMALL_REGION).select("shingle", F.struct("class", "size", "place").alias("a"))
        low, high = F.least(a["size"], b["size"]), F.greatest(a["size"], b["size"])
        # At their first common shingle, what is left of both sets must hold the needed overlap.
        left = F.least(a["size"] - a["place"], b["size"] - b["place"])
        overlap = F.ceil((low + high) * t.numerator / (t.numerator + t.denominator) - 1e-9)
        pairs = (
            small.join(small.withColumnRenamed("a", "b"), "shingle")
            .where((a["class"] < b["class"]) & (low * t.denominator >= high * t.numerator))
            .groupBy(a["class"].alias("a"), b["class"].alias("b"))
            .agg(F.count("*").alias("shared"), F.max(left >= overlap).alias("near"), F.max(F.least(F.lit(SHARED), overlap)).alias("least"))
            .where(F.col("near") & (F.col("shared") >= F.col("least")))
            .select("a", "b", F.lit(False).alias("pivot"))
        )
        around = members.where((F.col("n") > SMALL_REGION) & (F.col("class") != F.col("pivot")))
        pairs = pairs.unionByName(around.select(F.col("pivot").alias("a"), F.col("class").alias("b"), F.lit(True).alias("pivot")))
        pairs = saved(pairs.groupBy("a", "b").agg(F.max("pivot").alias("pivot")), "pairs")

        ends = pairs.select(F.col("a").alias("class")).union(pairs.select("b"))
        sets = self._sets(HashBits(ends, "class"))
        measured = saved(self._measured(pairs, sets), "measured")
        linked = measured.where(F.col("linked")).select("a", "b")
        return linked.union(self._shell_links(measured.where("pivot"), sets))

    def _measured(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Adds the distance of each pair and whether it is a link."""
        links = self.threshold.links

        @F.pandas_udf("struct<distance: double, linked: boolean>")
        def compare(a: pd.Series, b: pd.Series) -> pd.DataFrame:
            both, sizes = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
            for i, (x, y) in enumerate(zip(a, b)):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                merged = np.concatenate([x, y])
                merged.sort(kind="stable")
                both[i], sizes[i] = (merged[1:] == merged[:-1]).sum(), len(merged)
            either = sizes - both
            return pd.DataFrame({"distance": 1 - both / either, "linked": links(both, either)})

        side = lambda name: sets.select(F.col("class").alias(name), F.col("shingles").alias(f"{name}_set"))
        return (
            pairs.join(side("a"), "a").join(side("b"), "b").withColumn("m", compare("a_set", "b_set")).select("a", "b", "pivot", "m.*")
        )

    def _shell_links(self, measured: DataFrame, sets: DataFrame) -> DataFrame:
        """Links between the documents around each pivot, shell by shell of their distance from it."""
        reach, links = self.threshold.reach, self.threshold.links
        width = 2 * reach
        shell = F.floor(F.col("distance") / width).cast("int")
        border = (shell > 0) & (F.col("distance") - shell * width <= reach + 1e-9)
        laid = measured.select(
            F.col("a").alias("pivot"),
            F.col("b").alias("class"),
            (F.col("distance") <= reach / 2 - 1e-9).alias("inner"),
            F.explode(F.when(border, F.array(shell, shell - 1)).otherwise(F.array(shell))).alias("shell"),
        )
        blocks = lambda inner: F.ceil(F.count(F.when(F.col("inner") == inner, 1)) / BLOCK).cast("int")
        counts = laid.groupBy("pivot", "shell").agg(blocks(False).alias("outer_blocks"), blocks(True).alias("inner_blocks"))
        part = lambda n: F.pmod(F.xxhash64("class"), F.col(n)).cast("int")
        block = F.when(F.col("inner"), F.col("outer_blocks") + part("inner_blocks")).otherwise(part("outer_blocks"))
        partners = F.when(F.col("inner"), F.col("outer_blocks")).otherwise(F.col("outer_blocks") + F.col("inner_blocks"))
        dealt = (
            laid.join(counts.where("outer_blocks > 0"), ["pivot", "shell"])
            .withColumns({"block": block, "partner": F.explode(F.sequence(F.lit(0), partners - 1))})
            .select("pivot", "shell", F.least("block", "partner").alias("x"), F.greatest("block", "partner").alias("y"), "class")
        )

        def join(group: pd.DataFrame) -> pd.DataFrame:
            keys = group["class"].to_numpy()
            both = overlaps([np.frombuffer(s, np.uint64) for s in group["shingles"]])
            size = both.diagonal()
            linked = links(both, size[:, None] + size[None, :] - both)
            a, b = spanning_links(linked)
            return pd.DataFrame({"a": keys[a], "b": keys[b]})

        return dealt.join(sets, "class").groupBy("pivot", "shell", "x", "y").applyInPandas(join, "a long, b long")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The sizes of all intersections, as a matrix."""
    lengths = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), lengths)
    _, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(n > 1) - 1
    shared = n[column] > 1
    row, column = row[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.int64)
    for first in range(0, int(number[-1]) + 1, 2048):
        a, b = np.searchsorted(column, [first, first + 2048])
        held = np.zeros((len(sets), 2048), np.float32)
        held[row[a:b], column[a:b] - first] = 1
        both += np.rint(held @ held.T).astype(np.int64)
    np.fill_diagonal(both, lengths)
    return both


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of all links in a square matrix, enough to connect what they connect."""
    open_, a, b = np.ones(len(linked), bool), [], []
    for start in range(len(linked)):
        if not open_[start]:
            continue
        open_[start], stack = False, [start]
        while stack:
            at = stack.pop()
            new = np.flatnonzero(linked[at] & open_)
            open_[new] = False
            a += [at] * len(new)
            b += new.tolist()
            stack += new.tolist()
    return np.array(a, int), np.array(b, int)


def similar_groups(
    docs: DataFrame, width: int = 5, numerator: int = 8, denominator: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_shingles``, and ``component_id``, the least id that links reach.

    Documents link when their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``numerator / denominator``, to the last document. Words are lower-cased runs of characters other
    than white space. A text with fewer words has one shingle, its whole sequence. Texts without words,
    empty and null ones link with nothing and form a component of their own. Equal texts always link.
    Rows without an id keep a null one, and a component whose documents all lack an id has a null
    component. Shingles are compared by 64-bit hashes.
    """
    bounded_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("n_shingles", T.LongType()), T.StructField("class", T.LongType())])
    arrow = to_arrow_schema(schema)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), class_key(s) if len(s) else None) for s in shingle_sets(batch.column(1), width)]
            sizes, keys = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())], schema=arrow)

    classes = saved(rows.mapInArrow(classify, schema), "classes")
    links = SimilarityJoin(rows.select("text"), width, Threshold(numerator, denominator)).class_links()
    groups = connected_components(links)
    named = classes.join(groups.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    least = named.where(F.col("class").isNotNull()).groupBy("component").agg(F.min("id").alias("component_id"))
    return named.join(least, "component", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.when(F.col("class").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")
    )
