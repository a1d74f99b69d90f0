"""Syncs: exported runs into the evaluations and latest-experiments stores.

A sync reads the runs of a project in a date range (or on a list of dates), turns the accepted
evaluator runs into evaluations stamped ``created_at = now``, and writes two date-partitioned
tables. The accepted batch is materialized once and feeds both writes.

``mode="upsert"`` (the default) replaces stored rows by ``run_id`` and keeps one latest
experiment per date and family, so overlapping or repeated syncs converge to the same store.
``mode="append"`` adds every accepted row and every winner again, as plain inserts would.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from runledger import config, schemas
from runledger.functions import names
from runledger.functions.times import date_range, ntz_lit, to_day, to_instant
from runledger.operators import ingest, reports
from runledger.operators.ranking import first_per_group
from runledger.sources import sinks
from runledger.sources.runs import scan_runs, scan_runs_for_dates


@dataclass(frozen=True)
class StorePaths:
    """Locations of the two date-partitioned tables a sync maintains."""

    evaluations: str
    latest_experiments: str


@dataclass
class SyncReport:
    evaluations_written: int = 0
    experiments_written: int = 0
    undated_runs: int = 0
    start_date: dt.date | None = None
    end_date: dt.date | None = None
    runs_per_date: dict = field(default_factory=dict)


def read_evaluations(spark: SparkSession, paths: StorePaths) -> DataFrame:
    return sinks.read_table(spark, paths.evaluations, schemas.evaluations_schema())


def read_latest_experiments(spark: SparkSession, paths: StorePaths) -> DataFrame:
    return sinks.read_table(spark, paths.latest_experiments, schemas.latest_experiments_schema())


def new_evaluations(
    scoped_runs: DataFrame, now, project: str = config.PROJECT
) -> DataFrame:
    return ingest.extract_evaluations(scoped_runs, project).withColumn(
        "created_at", ntz_lit(now)
    )


def batch_winners(batch: DataFrame, now) -> DataFrame:
    """Latest experiment per date and family of one sync's accepted runs, stamped ``now``."""
    return ingest.latest_experiment_per_family(ingest.extract_experiment_runs(batch)).withColumn(
        "updated_at", ntz_lit(now)
    )


def merge_latest_experiments(
    spark: SparkSession, winners: DataFrame, path: str
) -> int:
    """Merge new per-family winners into the stored latest experiments, by date and family.

    For each date and family of ``winners`` one row remains: the latest start_time among the new
    row and the stored rows of that date and family, a tie going to the new row. Stored rows of
    other families, and rows whose name has no family, stay as they are, repeats included. Only
    the dates of ``winners`` are rewritten.
    """
    cols = list(schemas.LATEST_EXPERIMENT_COLUMNS)
    sinks.finish_replacements(spark, path)
    new = sinks.materialize(winners.select("family", *cols))
    if not sinks.table_exists(spark, path):
        sinks.append_partitioned(new.select(*cols), path)
        return new.count()
    touched = sinks.collect_dates(new.select("date"))
    if not touched:
        return 0
    stored = (
        spark.read.schema(schemas.latest_experiments_schema())
        .parquet(path)
        .select(*cols)
        .where(F.col("date").isin(touched))
        .withColumn("family", names.experiment_family(F.col("experiment_name")))
    )
    keys = new.select("date", "family").distinct()
    contested = stored.join(keys, ["date", "family"], "left_semi")
    untouched = stored.join(keys, ["date", "family"], "left_anti")
    candidates = contested.withColumn("_new", F.lit(0)).unionByName(new.withColumn("_new", F.lit(1)))
    best = first_per_group(
        candidates,
        ["date", "family"],
        [
            F.col("start_time").desc(),
            F.col("_new").desc(),
            F.col("updated_at").desc(),
            F.col("experiment_name").asc(),
        ],
    )
    sinks.replace_partitions(untouched.select(*cols).unionByName(best.select(*cols)), path, touched)
    return new.count()


def store_evaluations(
    spark: SparkSession, batch: DataFrame, path: str, mode: str = "upsert"
) -> int:
    """Write a sync's evaluations (with ``created_at``) to the date-partitioned store.

    ``upsert`` keeps one row per run (one accepted copy of each new run replaces every stored
    copy); ``append`` adds every row. Returns the number of rows written.
    """
    if mode == "append":
        rows = batch.select(*schemas.STORED_EVALUATION_COLUMNS)
        sinks.append_partitioned(rows, path)
        return rows.count()
    return sinks.upsert_by_key(
        spark, batch.dropDuplicates(["run_id"]), path, schemas.evaluations_schema(), "run_id"
    )


def store_experiments(
    spark: SparkSession, winners: DataFrame, path: str, mode: str = "upsert"
) -> int:
    """Write a sync's latest experiments: merged by date and family, or appended."""
    if mode == "append":
        w = sinks.materialize(winners.select(*schemas.LATEST_EXPERIMENT_COLUMNS))
        sinks.append_partitioned(w, path)
        return w.count()
    return merge_latest_experiments(spark, winners, path)


def sync_scoped_runs(
    spark: SparkSession,
    scoped_runs: DataFrame,
    paths: StorePaths,
    now=None,
    mode: str = "upsert",
    project: str = config.PROJECT,
    count_per_date: bool = False,
) -> SyncReport:
    """Sync runs already limited to the dates being loaded.

    With ``count_per_date`` the report also holds the distinct runs written per date (one
    value per calendar day).
    """
    if mode not in ("upsert", "append"):
        raise ValueError(f"unknown sync mode {mode!r}")
    now = to_instant(now)
    batch = sinks.materialize(new_evaluations(scoped_runs, now, project))
    report = SyncReport()
    if batch.isEmpty():
        return report
    written = batch
    if mode == "upsert":
        written = batch.dropDuplicates(["run_id"])
        if count_per_date:  # the copies counted are those written
            written = sinks.materialize(written)
    if count_per_date:
        report.runs_per_date = {
            r["date"]: r["n"]
            for r in written.groupBy("date").agg(F.count_distinct("run_id").alias("n")).collect()
        }
    report.evaluations_written = store_evaluations(spark, written, paths.evaluations, mode)
    report.experiments_written = store_experiments(
        spark, batch_winners(batch, now), paths.latest_experiments, mode
    )
    return report


def sync_runs(
    spark: SparkSession,
    runs: DataFrame,
    paths: StorePaths,
    start_date=None,
    end_date=None,
    now=None,
    mode: str = "upsert",
    project: str = config.PROJECT,
) -> SyncReport:
    """Sync the runs of ``project`` with start_time in [start_date, end_date + 1 day).

    The range ends today, and starts REPORT_DAYS before its end, unless dates are given.
    """
    start, end = date_range(start_date, end_date, config.REPORT_DAYS)
    if start > end:
        return SyncReport(start_date=start, end_date=end)
    # One scan reads the range and counts the undated runs on the way.
    seen, undated = Observation("runs"), F.col("start_time").isNull()
    scoped = scan_runs(runs, start, end, project, undated=True).observe(seen, F.count_if(undated).alias("undated"))
    report = sync_scoped_runs(spark, scoped.where(~undated), paths, now, mode, project)
    report.undated_runs, report.start_date, report.end_date = seen.get["undated"], start, end
    return report


def incremental_range(
    spark: SparkSession,
    paths: StorePaths,
    today=None,
    fallback_start=None,
    lookback_days: int = 0,
) -> tuple[dt.date, dt.date]:
    """From the day after the latest stored date (less ``lookback_days``) to ``today``.

    With an empty store the range starts at ``fallback_start``, or REPORT_DAYS before today. The high-water mark is a single
    value read from the store.
    """
    latest = reports.latest_date(read_evaluations(spark, paths)).first()["latest_date"]
    if latest is None:
        start, _ = date_range(fallback_start, today, config.REPORT_DAYS)
    else:
        start = latest + dt.timedelta(days=1 - lookback_days)
    return start, to_day(today)


def sync_incremental(
    spark: SparkSession,
    runs: DataFrame,
    paths: StorePaths,
    today=None,
    now=None,
    fallback_start=None,
    lookback_days: int = 0,
    project: str = config.PROJECT,
) -> SyncReport:
    """Load only what is newer than the store; a start after ``today`` loads nothing."""
    start, end = incremental_range(spark, paths, today, fallback_start, lookback_days)
    return sync_runs(spark, runs, paths, start, end, now, "upsert", project)


@dataclass
class RefreshReport:
    sync: SyncReport
    row_counts: list
    recent_dates: list


def refresh_rolling(
    spark: SparkSession,
    runs: DataFrame,
    paths: StorePaths,
    today=None,
    now=None,
    days: int = config.REFRESH_DAYS,
    project: str = config.PROJECT,
) -> RefreshReport:
    """Re-sync ``today - days`` to ``today`` so late runs are picked up, then check the store."""
    end = to_day(today)
    sync = sync_runs(spark, runs, paths, end - dt.timedelta(days=days), end, now, "upsert", project)
    evaluations = read_evaluations(spark, paths)
    latest = read_latest_experiments(spark, paths)
    counts = [tuple(r) for r in reports.table_row_counts(evaluations, latest).collect()]
    recent = [tuple(r) for r in reports.recent_dates(evaluations).collect()]
    return RefreshReport(sync, counts, recent)


def backfill_missing_dates(
    spark: SparkSession,
    runs: DataFrame,
    paths: StorePaths,
    target_dates: DataFrame,
    now=None,
    project: str = config.PROJECT,
) -> DataFrame:
    """Load the target dates the store lacks whose runs are processable.

    Returns one row per distinct target: ``date, was_missing, status, rows_loaded`` (distinct
    runs written for that date). The list of dates is bounded by the targets, so it is collected.
    """
    from runledger.operators import audit

    targets = sinks.distinct_dates(target_dates)
    sinks.finish_replacements(spark, paths.evaluations)
    stored = read_evaluations(spark, paths)
    missing = audit.missing_dates(stored, targets).withColumn("was_missing", F.lit(True))
    status = audit.diagnose_dates(
        audit.run_funnel(scan_runs_for_dates(runs, targets, project), targets)
    )
    plan = sinks.materialize(
        targets.join(missing, "date", "left")
        .join(status, "date", "left")
        .select("date", F.coalesce("was_missing", F.lit(False)).alias("was_missing"), "status")
    )
    to_load = plan.where(
        F.col("was_missing") & (F.col("status") == config.STATUS_PROCESSABLE)
    ).select("date")
    report = SyncReport()
    if to_load.count() > 0:
        report = sync_scoped_runs(
            spark, scan_runs_for_dates(runs, to_load, project), paths, now, "upsert", project,
            count_per_date=True,
        )
    loaded = spark.createDataFrame(
        [(d, int(n)) for d, n in report.runs_per_date.items()], "date DATE, rows_loaded BIGINT"
    )
    return plan.join(loaded, "date", "left").select(
        "date",
        "was_missing",
        "status",
        F.coalesce("rows_loaded", F.lit(0).cast("bigint")).alias("rows_loaded"),
    )
