"""Sync properties: upsert replays converge, append doubles, merges keep one winner."""

import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from runledger import schemas
from runledger.plans import sync
from runledger.sources import key_index, sinks
from tests.runs_fixture import GOLDEN, dates_df, raw_run, run, runs_df

def D(day):
    return dt.date(2025, 8, day)


def paths(scratch):
    return sync.StorePaths(f"{scratch}/evaluations", f"{scratch}/latest")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_twice_equals_once_and_append_doubles(spark, scratch):
    runs = runs_df(spark, GOLDEN + GOLDEN[:3])  # repeated copies of three runs
    up, ap = paths(scratch + "/u"), paths(scratch + "/a")
    sync.sync_runs(spark, runs, up, D(14), D(18), now="2025-08-19")
    once = rows(sync.read_evaluations(spark, up))
    sync.sync_runs(spark, runs, up, D(14), D(18), now="2025-08-19")
    assert rows(sync.read_evaluations(spark, up)) == once
    assert len(once) == 8
    sync.sync_runs(spark, runs, ap, D(14), D(18), mode="append")
    assert sync.read_evaluations(spark, ap).count() == 11
    sync.sync_runs(spark, runs, ap, D(14), D(18), mode="append")
    assert sync.read_evaluations(spark, ap).count() == 22
    assert sync.read_latest_experiments(spark, ap).count() == 6


def test_upsert_replaces_by_run_and_keeps_other_rows(spark, scratch):
    p = paths(scratch)
    old = spark.createDataFrame(
        [
            (D(14), 1, "management", "low_quality", None, 0.0, "x", "r01", dt.datetime(2025, 8, 14, 9), "k", dt.datetime(2025, 8, 1)),
            (D(14), 1, "management", "low_quality", None, 0.0, "x", "r01", dt.datetime(2025, 8, 14, 9), "k", dt.datetime(2025, 8, 2)),
            (D(13), 7, None, "good", None, None, None, "old", dt.datetime(2025, 8, 13, 9), "k", dt.datetime(2025, 8, 1)),
            (D(13), 7, None, "good", None, None, None, "old", dt.datetime(2025, 8, 13, 9), "k", dt.datetime(2025, 8, 1)),
        ],
        schemas.evaluations_schema(),
    )
    sinks.append_partitioned(old, p.evaluations)
    sync.sync_runs(spark, runs_df(spark, GOLDEN), p, D(14), D(18))
    got = sync.read_evaluations(spark, p)
    assert got.where(F.col("run_id") == "r01").count() == 1
    assert got.where(F.col("run_id") == "r01").first().quality == "high_quality"
    assert got.where(F.col("run_id") == "old").count() == 2
    assert got.count() == 10


def test_undated_runs_are_counted(spark, scratch):
    runs = runs_df(spark, GOLDEN + [run("u1", None, None, {"quality": "x"})])
    report = sync.sync_runs(spark, runs, paths(scratch), D(14), D(18))
    assert report.undated_runs == 1


def test_latest_merge_prefers_later_start_and_new_rows_on_ties(spark, scratch):
    p = paths(scratch)
    stored = spark.createDataFrame(
        [
            (D(14), "management", "management-pay-later", dt.datetime(2025, 8, 14, 23), 5, dt.datetime(2025, 8, 1)),
            (D(14), "homeowner", "homeowner-pay-same", dt.datetime(2025, 8, 14, 12), 9, dt.datetime(2025, 8, 1)),
            (D(14), None, "pilot-x", dt.datetime(2025, 8, 14, 1), 1, dt.datetime(2025, 8, 1)),
            (D(14), None, "pilot-x", dt.datetime(2025, 8, 14, 1), 1, dt.datetime(2025, 8, 1)),
            (D(10), "management", "management-pay-old", dt.datetime(2025, 8, 10, 1), 2, dt.datetime(2025, 8, 1)),
        ],
        schemas.latest_experiments_schema(),
    )
    sinks.append_partitioned(stored, p.latest_experiments)
    sync.sync_runs(spark, runs_df(spark, GOLDEN), p, D(14), D(18))
    got = {(r.date, r.experiment_name): r for r in sync.read_latest_experiments(spark, p).collect()}
    assert (D(14), "management-pay-later") in got
    assert (D(14), "management-pay-evaluation-2025-08-14-bb") not in got
    # same start_time as the stored row: the new row wins
    assert (D(14), "homeowner-pay-evaluation-20250814") in got
    assert (D(14), "homeowner-pay-same") not in got
    assert (D(10), "management-pay-old") in got
    assert sum(1 for k in got if k == (D(14), "pilot-x")) == 1
    assert sync.read_latest_experiments(spark, p).where(F.col("experiment_name") == "pilot-x").count() == 2
    assert (D(15), "management-pay-implementation") in got


def test_incremental_range(spark, scratch):
    p = paths(scratch)
    assert sync.incremental_range(spark, p, today=D(20), fallback_start=D(1)) == (D(1), D(20))
    sync.sync_runs(spark, runs_df(spark, GOLDEN), p, D(14), D(18))
    assert sync.incremental_range(spark, p, today=D(20)) == (D(17), D(20))
    assert sync.incremental_range(spark, p, today=D(16))[0] > D(16)
    report = sync.sync_incremental(spark, runs_df(spark, GOLDEN), p, today=D(16))
    assert report.evaluations_written == 0


def test_backfill_loads_missing_processable_dates(spark, scratch):
    p = paths(scratch)
    runs = runs_df(spark, GOLDEN)
    sync.sync_runs(spark, runs, p, D(15), D(15))
    targets = dates_df(spark, [D(14), D(15), D(16), D(17), D(18), D(14)])
    got = {r.date: tuple(r)[1:] for r in sync.backfill_missing_dates(spark, runs, p, targets).collect()}
    assert got == {
        D(14): (True, "processable", 5),
        D(15): (False, "processable", 0),
        D(16): (True, "no_experiments", 0),
        D(17): (True, "no_outputs", 0),
        D(18): (True, "no_runs", 0),
    }
    assert sync.read_evaluations(spark, p).where(F.col("date") == D(14)).count() == 5


def test_sync_writes_date_partitions(spark, scratch):
    p = paths(scratch)
    sync.sync_runs(spark, runs_df(spark, GOLDEN), p, D(14), D(18))
    parts = sorted(d for d in os.listdir(p.evaluations) if d.startswith("date="))
    assert parts == ["date=2025-08-14", "date=2025-08-15", "date=2025-08-16"]


@pytest.mark.parametrize("mode", ["bogus"])
def test_unknown_mode_raises(spark, scratch, mode):
    with pytest.raises(ValueError):
        sync.sync_runs(spark, runs_df(spark, GOLDEN), paths(scratch), D(14), D(18), mode=mode)


def one_run(spark, start):
    return runs_df(spark, [raw_run("only", start, '{"ticket_id": 1}', '{"quality": "x"}', None)])


def test_run_that_changes_date_is_stored_once(spark, scratch):
    p = paths(scratch)
    sync.sync_runs(spark, one_run(spark, "2025-08-14T09:00:00"), p, D(14), D(18))
    sync.sync_runs(spark, one_run(spark, "2025-08-16T09:00:00"), p, D(14), D(18))
    assert [r.date for r in sync.read_evaluations(spark, p).collect()] == [D(16)]


def test_next_write_completes_a_stopped_replacement(spark, scratch, monkeypatch):
    p = paths(scratch)
    sync.sync_runs(spark, runs_df(spark, GOLDEN), p, D(14), D(18))
    before = {r.run_id for r in sync.read_evaluations(spark, p).collect()}

    def stop(spark, folder, path, partition_col):
        # The old partition is gone and the new one isn't there yet.
        shutil.rmtree(f"{path}/date=2025-08-14")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(sinks, "_replace_from", stop)
        sync.sync_runs(spark, one_run(spark, "2025-08-14T09:00:00"), p, D(14), D(18))
    assert sync.read_evaluations(spark, p).where(F.col("date") == D(14)).count() == 0

    sync.sync_runs(spark, one_run(spark, "2025-08-16T09:00:00"), p, D(14), D(18))
    got = [(r.run_id, r.date) for r in sync.read_evaluations(spark, p).collect()]
    assert {run_id for run_id, _ in got} == before | {"only"}
    assert len(got) == len(before) + 1 and ("only", D(16)) in got


def test_refresh_loads_the_last_days_of_the_clock(spark, scratch, monkeypatch):
    from runledger.functions import times

    monkeypatch.setattr(times, "utc_now", lambda: dt.datetime(2025, 8, 20, 7))
    p = paths(scratch)
    runs = one_run(spark, "2025-08-13T09:00:00")
    report = sync.refresh_rolling(spark, runs, p)
    assert (report.sync.start_date, report.sync.end_date) == (D(13), D(20))
    assert sync.read_evaluations(spark, p).count() == 1


def spoil(folder):
    """Make files unreadable, so that opening one fails."""
    for path in glob.glob(f"{folder}/**/*.parquet", recursive=True):
        with open(path, "wb") as file:
            file.write(b"not Parquet")
        for checksum in glob.glob(f"{os.path.dirname(path)}/.*.crc"):
            os.remove(checksum)


def test_upsert_opens_only_the_dates_and_key_ranges_it_needs(spark, scratch, monkeypatch):
    monkeypatch.setattr(key_index, "RANGE_ROWS", 10)
    p = paths(scratch)
    # A made-up month with ten runs a day.
    runs = [raw_run(f"{d}-{i}", f"2025-08-{d:02}T09:00:00", None, '{"quality": "x"}', None) for d in range(1, 31) for i in range(10)]
    sync.sync_runs(spark, runs_df(spark, runs), p, D(1), D(30))
    moved = runs_df(spark, [raw_run("3-3", "2025-08-20T09:00:00", None, '{"quality": "new"}', None)])
    sync.sync_runs(spark, runs_df(spark, runs[:1]), p, D(1), D(30))  # builds the index
    index = key_index.indexes(spark, p.evaluations)["run_id"]
    assert index.bits == 4
    own = index.entries(moved.withColumnsRenamed({"id": "run_id"}).withColumn("date", F.to_date("start_time"))).first()["range"]
    for d in range(1, 31):
        if d not in (3, 20):
            spoil(f"{p.evaluations}/date=2025-08-{d:02}")
    for r in range(16):
        if r != own:
            spoil(f"{index.path}/range={r}")
    sync.sync_runs(spark, moved, p, D(1), D(30))
    stored = sync.read_evaluations(spark, p)
    assert stored.where(F.col("date") == D(3)).count() == 9
    assert [r.date for r in stored.where(F.col("date").isin(D(3), D(20)) & (F.col("quality") == "new")).collect()] == [D(20)]
    # The run's old date is forgotten.
    assert [r.date for r in index.read([own]).where("key = '3-3'").collect()] == [D(20)]


def test_index_knows_appended_rows_and_grows(spark, scratch, monkeypatch):
    p = paths(scratch)
    sync.sync_runs(spark, runs_df(spark, GOLDEN), p, D(14), D(18))
    sync.sync_runs(spark, runs_df(spark, GOLDEN), p, D(14), D(18))
    sync.sync_runs(spark, one_run(spark, "2025-08-14T09:00:00"), p, D(14), D(18), mode="append")
    monkeypatch.setattr(key_index, "RANGE_ROWS", 2)
    monkeypatch.setattr(key_index, "MOST_FILES", 0)
    sync.sync_runs(spark, one_run(spark, "2025-08-15T09:00:00"), p, D(14), D(18))
    assert key_index.indexes(spark, p.evaluations)["run_id"].bits == 2
    sync.sync_runs(spark, one_run(spark, "2025-08-16T09:00:00"), p, D(14), D(18))
    stored = sync.read_evaluations(spark, p)
    assert [r.date for r in stored.where("run_id = 'only'").collect()] == [D(16)] and stored.count() == 9
