"""Writers of date-partitioned Parquet tables: append, replace dates, and upsert by key.

There is no table format with MERGE here, so an upsert is: find the dates it touches, read only
those partitions, drop rows whose key is being replaced, add the new rows, save the result beside
the table, and overwrite exactly those date partitions from there. Dates not touched are never
rewritten. Each step is idempotent, and a write that was stopped halfway is completed by the next.
"""

from __future__ import annotations

import functools
import operator
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runledger.sources.runs import distinct_dates

#: Folder in a table's folder that holds the rows of replacements under way.
REPLACEMENTS = "_replacements"

def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "upserts materialize their result there before replacing partitions"
        )
    return base.rstrip("/")


def new_shared_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder, unique to this call."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and cut its lineage (survives executor loss)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _file(spark: SparkSession, path: str):
    """The file system of a path, and the path as that file system takes it."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _file(spark, path)
    return fs.exists(jpath)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, sorted; none if it is absent."""
    fs, jpath = _file(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath)) if fs.exists(jpath) else []


def create_marker(spark: SparkSession, path: str) -> None:
    """An empty file whose presence says something."""
    fs, jpath = _file(spark, path)
    fs.createNewFile(jpath)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A date-partitioned table, or an empty one of ``schema`` when absent."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    return spark.createDataFrame([], schema)


def _writer(df: DataFrame, partition_col: str):
    # Rows of one date are gathered so each date gets few, large files; the rebalance hint lets
    # adaptive execution split a date that holds a large share of the rows across tasks.
    return df.hint("rebalance", partition_col).write.partitionBy(partition_col)


def append_partitioned(df: DataFrame, path: str, partition_col: str = "date") -> None:
    """Add rows. If the table has an index of keys, ``df`` is read twice."""
    from runledger.sources import key_index

    finish_replacements(df.sparkSession, path, partition_col)
    for index in key_index.indexes(df.sparkSession, path, partition_col).values():
        index.add(index.entries(df))
    _writer(df, partition_col).mode("append").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str = "date") -> None:
    """Replace exactly the partitions present in ``df``; other partitions are left alone.

    For rows derived from elsewhere, which a rerun makes again if this write is interrupted.
    """
    (
        _writer(df, partition_col)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(path)
    )


def replace_partitions(df: DataFrame, path: str, touched, partition_col: str = "date") -> None:
    """Replace the ``touched`` partitions by ``df``, which may be read from the table itself.

    Partitions left without a row get an empty file. The new rows are first saved beside the table
    (Spark doesn't read folders that begin with an underscore). If this process stops while
    partitions are being replaced, the next write completes the work from there.
    """
    spark = df.sparkSession
    folder = f"{path.rstrip('/')}/{REPLACEMENTS}/{uuid.uuid4().hex}"
    df.write.parquet(f"{folder}/rows")
    saved = spark.read.parquet(f"{folder}/rows")
    filled = {str(row[0]) for row in saved.select(partition_col).distinct().collect()}
    for value in {str(d) for d in touched} - filled:
        create_marker(spark, f"{folder}/emptied/{value}")
    create_marker(spark, f"{folder}/ready")
    _replace_from(spark, folder, path, partition_col)
    fs, ready = _file(spark, f"{folder}/ready")
    fs.delete(ready, False)
    fs.delete(ready.getParent(), True)


def replace_table(df: DataFrame, path: str, partition_col: str = "date") -> None:
    """Replace the whole table by ``df``; partitions that it doesn't hold are emptied."""
    from runledger.sources import key_index

    spark, mark = df.sparkSession, f"{partition_col}="
    finish_replacements(spark, path, partition_col)
    for index in key_index.indexes(spark, path, partition_col).values():
        index.add(index.entries(df))
    held = [n.removeprefix(mark) for n in list_names(spark, path) if n.startswith(mark)]
    replace_partitions(df, path, held, partition_col)


def _replace_from(spark: SparkSession, folder: str, path: str, partition_col: str) -> None:
    rows = spark.read.parquet(f"{folder}/rows")
    empty = rows.where(F.lit(False)).drop(partition_col).coalesce(1)
    for value in list_names(spark, f"{folder}/emptied"):
        empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition_col}={value}")
    overwrite_partitions(rows, path, partition_col)


def finish_replacements(spark: SparkSession, path: str, partition_col: str = "date") -> None:
    """Complete replacements that a stopped process left half done; their saved rows stay on disk.

    Call it before reading a table in order to rewrite it. One process at a time may write a table.
    """
    base = f"{path.rstrip('/')}/{REPLACEMENTS}"
    for name in list_names(spark, base):
        folder = f"{base}/{name}"
        if table_exists(spark, f"{folder}/ready") and not table_exists(spark, f"{folder}/done"):
            _replace_from(spark, folder, path, partition_col)
            create_marker(spark, f"{folder}/done")


def collect_dates(dates: DataFrame) -> list:
    """Distinct dates as a Python list: at most one value per calendar day."""
    return sorted(r["date"] for r in distinct_dates(dates).collect())


def upsert_by_key(
    spark: SparkSession,
    new_rows: DataFrame,
    path: str,
    schema: StructType,
    key: str,
    partition_col: str = "date",
) -> int:
    """Upsert ``new_rows`` (one row per key) into the table at ``path``.

    Every key of ``new_rows`` ends up exactly once, as its new row, wherever older copies lived;
    rows of other keys stay unchanged, repeats included. An index tells which dates hold the keys, so
    only those are read and written. Returns the number of rows written.
    """
    from runledger.sources import key_index

    cols = schema.fieldNames()
    finish_replacements(spark, path, partition_col)
    staged = materialize(new_rows.select(*cols))
    n = staged.count()
    if n == 0:
        return 0
    new_keys = staged.select(key).distinct()
    if not table_exists(spark, path):
        append_partitioned(staged, path, partition_col)
        return n
    index = key_index.index_of(spark, path, spark.read.schema(schema).parquet(path), key, partition_col)
    new = materialize(index.entries(staged))
    ranges = [row[0] for row in new.select("range").distinct().collect()]
    known = materialize(index.read(ranges).join(new.select("key").distinct(), "key", "left_semi"))
    same = ["key", partition_col, "range"]
    index.add(new.join(known, same, "left_anti"))
    touched = collect_dates(new.unionByName(known).select(F.col(partition_col).alias("date")))
    stored = read_partitions(spark, path, partition_col, touched, schema)
    rows = staged
    if stored is not None:
        rows = stored.select(*cols).join(new_keys, key, "left_anti").unionByName(staged)
    replace_partitions(rows, path, touched, partition_col)
    index.tidy(ranges, known.join(new, same, "left_anti"))
    key_index.split_if_full(index, path, ranges)
    return n


def merge_rows(spark: SparkSession, rows: DataFrame, path: str, keys: list[str], partition_col: str = "date") -> None:
    """Put ``rows`` in place of those that a small table holds under the same keys (nulls being equal).

    The keys include the partition column; only the partitions of ``rows`` are read and written.
    """
    finish_replacements(spark, path, partition_col)
    new = materialize(rows)
    touched = collect_dates(new.select(F.col(partition_col).alias("date")))
    held = read_partitions(spark, path, partition_col, touched, rows.schema)
    if held is None:
        overwrite_partitions(new, path, partition_col)
        return
    known = new.select(*[F.col(k).alias(f"_{k}") for k in keys])
    same = functools.reduce(operator.and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    replace_partitions(held.select(*rows.columns).join(known, same, "left_anti").unionByName(new), path, touched, partition_col)


def write_batch_part(df: DataFrame, path: str, partition_col: str, batch_id: int) -> None:
    """Write one stream batch's state under ``{partition_col}=v/batch_id=N``.

    Only the (value, batch) partitions present are replaced, so a replayed batch overwrites its
    own earlier output instead of adding to it.
    """
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col, "batch_id")
        .parquet(path)
    )


def read_partitions(
    spark: SparkSession,
    path: str,
    partition_col: str,
    values,
    schema: StructType | None = None,
    check: bool = True,
) -> DataFrame | None:
    """Read only the listed partitions of a table (only their folders are listed).

    With ``check`` false the caller knows every listed partition exists. Returns None when none
    of them exists.
    """
    paths = [f"{path.rstrip('/')}/{partition_col}={v}" for v in values]
    if check:
        paths = [p for p in paths if table_exists(spark, p)]
    if not paths:
        return None
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*paths)
