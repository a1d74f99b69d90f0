"""Scans of the run log: by project and date range, or by a list of dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger import config
from runledger.functions.times import day_start, next_day_start

#: Ranges of dates that a scan is given at most.
MOST_RANGES = 50


def scan_runs(
    runs: DataFrame,
    start_date,
    end_date,
    project: str = config.PROJECT,
    undated: bool = False,
) -> DataFrame:
    """Runs of one project with start_time in [start_date 00:00, end_date + 1 day), and ``undated`` ones if wanted.

    The bounds are TIMESTAMP_NTZ literals, so both reach the Parquet scan as pushed filters and
    a run at 23:59:59.5 on the end date is in. Copies stay.
    """
    start = F.col("start_time")
    wanted = (start >= day_start(start_date)) & (start < next_day_start(end_date))
    return runs.where((F.col("project") == project) & (wanted | start.isNull() if undated else wanted))


def distinct_dates(dates: DataFrame) -> DataFrame:
    return dates.select(F.col("date").cast("date").alias("date")).where(F.col("date").isNotNull()).distinct()


def date_ranges(dates: list[dt.date], most: int = MOST_RANGES) -> list[tuple[dt.date, dt.date]]:
    """Neighbouring dates joined into ranges (first and last day), the closest ones too if there are more than ``most``."""
    days = sorted(set(dates))
    gaps = sorted((b - a for a, b in zip(days, days[1:])), reverse=True)
    widest = max(gaps[most - 1], dt.timedelta(days=1)) if len(gaps) >= most else dt.timedelta(days=1)
    ranges: list[tuple[dt.date, dt.date]] = []
    for day in days:
        if ranges and day - ranges[-1][1] <= widest:
            ranges[-1] = (ranges[-1][0], day)
        else:
            ranges.append((day, day))
    return ranges


def scan_runs_for_dates(
    runs: DataFrame,
    target_dates: DataFrame,
    project: str = config.PROJECT,
) -> DataFrame:
    """Runs of one project whose UTC day of start_time is one of the target dates.

    The dates (one value per calendar day) become ranges of start_time that reach the Parquet scan, so
    the time between distant targets isn't read. Each run comes once, however often its date is listed.
    """
    days = [row["date"] for row in distinct_dates(target_dates).collect()]
    start = F.col("start_time")
    in_ranges = F.lit(False)
    for first, last in date_ranges(days):
        in_ranges |= (start >= day_start(first)) & (start < next_day_start(last))
    return runs.where((F.col("project") == project) & in_ranges & F.to_date(start).isin(days))
