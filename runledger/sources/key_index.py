"""Which dates of a table hold a key, so that an upsert opens only what its keys need.

The index lies in the table's own folder, split into ranges of the keys' hashes. An upsert of k keys
reads at most k ranges, each of bounded size, however large the table is. Entries are added before the
rows that they point to and removed after them, so a write that stops halfway never leaves a row that
the index doesn't know.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.sources import sinks

FOLDER = "_keys"
READY = "_ready"
#: A new index has ranges of this size; once they hold four times as many entries they are split.
RANGE_ROWS = 1_000_000
#: Ranges of more files are written anew.
MOST_FILES = 16


@dataclass(frozen=True)
class KeyIndex:
    spark: SparkSession
    path: str
    key: str
    partition_col: str
    bits: int

    @property
    def ddl(self) -> str:
        return f"key STRING, {self.partition_col} DATE, range INT"

    def entries(self, rows: DataFrame) -> DataFrame:
        """Distinct ``key``, date and ``range`` of table rows."""
        key = F.col(self.key)
        top = F.shiftrightunsigned(F.xxhash64(key), 64 - self.bits) if self.bits else F.lit(0)
        return rows.select(key.alias("key"), self.partition_col, top.cast("int").alias("range")).distinct()

    def read(self, ranges: list[int]) -> DataFrame:
        """Entries of some ranges; only their folders are opened."""
        found = sinks.read_partitions(self.spark, self.path, "range", ranges, self.ddl)
        return self.spark.createDataFrame([], self.ddl) if found is None else found.select("key", self.partition_col, "range")

    def add(self, entries: DataFrame) -> None:
        entries.hint("rebalance", "range").write.mode("append").partitionBy("range").parquet(self.path)

    def tidy(self, ranges: list[int], stale: DataFrame) -> None:
        """Take out stale entries, and join the files of ranges that have many."""
        crowded = {r for r in ranges if len(sinks.list_names(self.spark, f"{self.path}/range={r}")) > MOST_FILES}
        rewritten = sorted(crowded | {row[0] for row in stale.select("range").distinct().collect()})
        if rewritten:
            kept = self.read(rewritten).join(stale, ["key", self.partition_col, "range"], "left_anti")
            sinks.replace_partitions(kept.distinct(), self.path, rewritten, "range")


def indexes(spark: SparkSession, table: str, partition_col: str = "date") -> dict[str, KeyIndex]:
    """The finished indexes of a table by key column, each with its most ranges."""
    found = {}
    for name in sinks.list_names(spark, f"{table}/{FOLDER}"):
        key, _, bits = name.rpartition("-")
        path = f"{table}/{FOLDER}/{name}"
        if sinks.table_exists(spark, f"{path}/{READY}") and (key not in found or found[key].bits < int(bits)):
            found[key] = KeyIndex(spark, path, key, partition_col, int(bits))
    return found


def _build(spark: SparkSession, table: str, entries: DataFrame, key: str, partition_col: str, count: int) -> KeyIndex:
    bits = max(count // RANGE_ROWS, 1).bit_length() - 1
    index = KeyIndex(spark, f"{table}/{FOLDER}/{key}-{bits}", key, partition_col, bits)
    split = index.entries(entries).hint("rebalance", "range")
    split.write.mode("overwrite").partitionBy("range").parquet(index.path)
    sinks.create_marker(spark, f"{index.path}/{READY}")
    return index


def index_of(spark: SparkSession, table: str, stored: DataFrame, key: str, partition_col: str = "date") -> KeyIndex:
    """The table's index over ``key``, built from the ``stored`` rows if there is none."""
    index = indexes(spark, table, partition_col).get(key)
    if index is None:
        return _build(spark, table, stored, key, partition_col, stored.count())
    sinks.finish_replacements(spark, index.path, "range")
    return index


def split_if_full(index: KeyIndex, table: str, ranges: list[int]) -> None:
    """Build an index of more ranges once those just used hold too many entries; its size doubles at least."""
    held = index.read(ranges).count() / max(len(ranges), 1)
    if held > 4 * RANGE_ROWS:
        entries = index.read(list(range(1 << index.bits))).withColumnRenamed("key", index.key)
        _build(index.spark, table, entries, index.key, index.partition_col, int(held) << index.bits)
