"""Store maintenance: remove repeated rows, merge stores, quarantine unreadable runs."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger import config, schemas
from runledger.functions import names, payload
from runledger.functions.times import epoch_micros
from runledger.operators.ingest import extract_evaluations
from runledger.operators.ranking import first_per_group
from runledger.operators.validation import split_bad_runs
from runledger.sources import sinks
from runledger.sources.exports import read_run_lines


def newest_copy_per_store(evaluations: DataFrame) -> DataFrame:
    """One row per store and run: the latest ``created_at``, ties to the lowest ``id``."""
    return first_per_group(
        evaluations, ["store", "run_id"], [F.col("created_at").desc(), F.col("id").asc()]
    )


def compact_evaluations(spark: SparkSession, path: str) -> int:
    """Remove repeats from a date-partitioned evaluations table (with ``store`` and ``id``).

    Only the date partitions holding a repeated (store, run_id) are rewritten; all copies of a
    repeated key live in those partitions, so each keeps exactly its newest copy. Running it
    again finds no repeats and writes nothing. Returns the number of rows removed.
    """
    sinks.finish_replacements(spark, path)
    stored = spark.read.parquet(path)
    cols = stored.columns
    repeated = (
        stored.groupBy("store", "run_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    )
    touched = sinks.collect_dates(
        stored.select("store", "run_id", "date").join(repeated, ["store", "run_id"], "left_semi")
    )
    if not touched:
        return 0
    part = stored.where(F.col("date").isin(touched))
    before = part.count()
    sinks.replace_partitions(newest_copy_per_store(part).select(*cols), path, touched)
    return before - spark.read.parquet(path).where(F.col("date").isin(touched)).count()


def _store_rank(store_col, priority=config.STORE_PRIORITY):
    rank = F.lit(len(priority))
    for i, name in reversed(list(enumerate(priority))):
        rank = F.when(store_col == name, F.lit(i)).otherwise(rank)
    return rank


def merge_stores(evaluations: DataFrame, priority=config.STORE_PRIORITY) -> DataFrame:
    """One row per run across all stores: the latest ``created_at``; ties by store priority,
    then the lowest ``id``. The ``store`` column is dropped; nothing is merged across rows."""
    ranked = evaluations.withColumn("_store_rank", _store_rank(F.col("store"), priority))
    best = first_per_group(
        ranked,
        ["run_id"],
        [F.col("created_at").desc(), F.col("_store_rank").asc(), F.col("id").asc()],
    )
    return best.drop("_store_rank", "store")


def write_merged_store(spark: SparkSession, evaluations: DataFrame, path: str) -> int:
    """Write the merged store partitioned by date, in place of what ``path`` holds.

    Returns the number of rows at ``path`` afterwards.
    """
    sinks.replace_table(merge_stores(evaluations), path)
    return spark.read.parquet(path).count()


def rebuilt_history(log: DataFrame, stored: DataFrame, legacy: DataFrame) -> DataFrame:
    """One evaluation per run from the log's evaluations and all stores, and legacy rows nothing else covers.

    Excluded experiments are left out and quality aliases rewritten everywhere. The log wins over the
    stores. Among copies in the log the latest start wins, among stored ones the latest write (ties to
    the lowest id). A legacy row stays, repeats included, if no run has its date, ticket and experiment,
    nulls being equal. ``source`` is ``log``, ``store`` or ``legacy``.
    """
    columns = schemas.history_schema().fieldNames()
    quality = payload.normalize_quality(F.col("quality"))
    stored = names.exclude_experiments(stored).withColumn("quality", quality)
    legacy = names.exclude_experiments(legacy).withColumn("quality", quality)

    def ranked(rows: DataFrame, source: str, newest: str, id_: Column) -> DataFrame:
        rank = F.struct(F.lit(source), -epoch_micros(F.col(newest)), id_.cast("bigint"))
        return rows.withColumn("source", F.lit(source)).select(*columns, rank.alias("_rank"))

    # "log" sorts before "store".
    copies = ranked(log, "log", "start_time", F.lit(0)).unionByName(ranked(stored, "store", "created_at", F.col("id")))
    runs = first_per_group(copies, ["run_id"], [F.col("_rank"), *map(F.col, columns)]).drop("_rank")
    same = ("date", "ticket_id", "experiment_name")
    known = runs.select(*[F.col(c).alias(f"_{c}") for c in same])
    match = functools.reduce(operator.and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in same])
    rest = legacy.join(known, match, "left_anti").select("date", "ticket_id", "quality", "experiment_name")
    return runs.unionByName(rest.withColumn("source", F.lit("legacy")), allowMissingColumns=True).select(*columns)


def rebuild_store(spark: SparkSession, runs: DataFrame, stored: DataFrame, legacy: DataFrame, path: str) -> DataFrame:
    """Write the rebuilt history partitioned by date, in place of what ``path`` holds, and return it."""
    sinks.replace_table(rebuilt_history(extract_evaluations(runs), stored, legacy), path)
    return sinks.read_table(spark, path, schemas.history_schema())


def load_run_export(spark: SparkSession, export: str, side_table: str) -> DataFrame:
    """Read a run log exported as JSON lines; broken lines go to ``side_table`` with their reason.

    Returns a row per line: the runs, and broken lines with nulls in the run's columns.
    """
    lines = read_run_lines(spark, export)
    lines.where(F.col("reason").isNotNull()).select("reason", "line").write.mode("overwrite").parquet(side_table)
    return lines


def quarantine_bad_runs(spark: SparkSession, runs: DataFrame, side_table: str) -> DataFrame:
    """Write unreadable rows with their reason to ``side_table``; return the other rows.

    Whether a row is bad depends on that row alone, so both outputs can be read on their own.
    """
    clean, bad = split_bad_runs(runs)
    bad.write.mode("overwrite").parquet(side_table)
    return clean
