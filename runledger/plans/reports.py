"""Report tables for the reporting views, built in one job and swapped in together.

The store is read once, into a small table of totals that four of the reports are made from; a refresh
after a load need read only the dates that changed. Each refresh writes a new version folder,
named by the time, and marks it once all five tables are there. Readers take the newest marked
version, so they see either the old five or the new five, never a mix or nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger import config
from runledger.functions.times import to_day, utc_now
from runledger.operators import reports
from runledger.sources.sinks import create_marker, list_names, table_exists

#: Marks a version whose reports are all written.
COMPLETE = "complete"
TOTALS = "totals"
REPORTS = ("summary", "daily", "quality", "ticket_types", "experiments")


def build_reports(
    evaluations: DataFrame,
    latest_experiments: DataFrame,
    today=None,
    days: int = config.REPORT_DAYS,
) -> dict[str, DataFrame]:
    """The five reports, from evaluations or their totals. The experiment exclusion reaches only ``summary`` and ``experiments``."""
    end = to_day(today)
    return {
        "summary": reports.display_summary(evaluations),
        "daily": reports.daily_breakdown(evaluations, end - dt.timedelta(days=days), end),
        "quality": reports.quality_distribution(evaluations),
        "ticket_types": reports.ticket_type_distribution(evaluations),
        "experiments": reports.list_experiments(latest_experiments),
    }


def materialize_reports(
    spark: SparkSession,
    evaluations: DataFrame,
    latest_experiments: DataFrame,
    out_dir: str,
    today=None,
    days: int = config.REPORT_DAYS,
    changed_dates: list | None = None,
) -> DataFrame:
    """Write the five reports as a new version under ``out_dir``; returns ``report, row_count``.

    With ``changed_dates``, the totals of all other dates are those of the current version.
    """
    version = f"{out_dir.rstrip('/')}/v-{utc_now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex}"
    if changed_dates is None:
        totals = reports.evaluation_totals(evaluations)
    else:
        changed = F.col("date").isin([to_day(d) for d in changed_dates])
        kept = read_report(spark, out_dir, TOTALS).where(~changed)
        totals = kept.unionByName(reports.evaluation_totals(evaluations.where(changed)))
    totals.write.parquet(f"{version}/{TOTALS}")
    counts = []
    for name, df in build_reports(spark.read.parquet(f"{version}/{TOTALS}"), latest_experiments, today, days).items():
        df.write.parquet(f"{version}/{name}")
        counts.append((name, spark.read.parquet(f"{version}/{name}").count()))
    create_marker(spark, f"{version}/{COMPLETE}")
    return spark.createDataFrame(counts, "report STRING, row_count BIGINT")


def current_version(spark: SparkSession, out_dir: str) -> str:
    """The folder of the newest complete version."""
    for name in reversed(list_names(spark, out_dir)):
        version = f"{out_dir.rstrip('/')}/{name}"
        if table_exists(spark, f"{version}/{COMPLETE}"):
            return version
    raise FileNotFoundError(f"no complete reports in {out_dir}")


def read_report(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The current version of one report."""
    return spark.read.parquet(f"{current_version(spark, out_dir)}/{name}")
