"""Store discovery by folder and the global newest-runs listing."""

import datetime as dt

from runledger.operators.ingest import newest_runs
from runledger.sources.runs import date_ranges, scan_runs_for_dates
from tests.runs_fixture import GOLDEN, dates_df, run, runs_df


def test_newest_runs_matches_sorting(spark):
    extra = [run("z1", "2025-08-17T08:00:00"), run("a0", "2025-08-17T08:00:00"), run("u", None)]
    df = runs_df(spark, GOLDEN + extra)
    got = [r.id for r in newest_runs(df, 4).collect()]
    rows = sorted((r for r in GOLDEN + extra if r[3] is not None), key=lambda r: (-r[3].timestamp(), r[0]))
    assert got == [r[0] for r in rows[:4]]


def test_replayed_batch_state_overwrites(spark, scratch):
    from runledger.sources import sinks

    path = f"{scratch}/state"
    d1, d2 = dt.date(2025, 8, 14), dt.date(2025, 8, 15)
    part = spark.createDataFrame([(d1, "a"), (d1, "b"), (d2, "c")], "date DATE, v STRING")
    sinks.write_batch_part(part, path, "date", 0)
    sinks.write_batch_part(part, path, "date", 0)  # the same batch replayed
    sinks.write_batch_part(part.where("v = 'c'"), path, "date", 1)
    got = sinks.read_partitions(spark, path, "date", [d1, d2])
    assert got.count() == 4
    assert got.where("batch_id = 0").count() == 3
    assert sinks.read_partitions(spark, path, "date", [dt.date(2025, 8, 16)]) is None


def test_distant_dates_do_not_read_the_time_between(spark, scratch):
    runs = runs_df(spark, [run(str(i), f"{year}-08-14T23:59:59.5") for i, year in enumerate((2023, 2024, 2025))])
    for year in (2023, 2024, 2025):
        runs.where(f"year(start_time) = {year}").coalesce(1).write.mode("append").parquet(f"{scratch}/runs")
    targets = dates_df(spark, [dt.date(2025, 8, 14), dt.date(2023, 8, 14), dt.date(2023, 8, 14), None])
    found = scan_runs_for_dates(spark.read.schema(runs.schema).parquet(f"{scratch}/runs"), targets)
    assert sorted(r.id for r in found.collect()) == ["0", "2"]
    pushed = found._jdf.queryExecution().executedPlan().toString().split("PushedFilters")[1]
    assert "Or(And(GreaterThanOrEqual(start_time,2023-08-14" in pushed
    assert scan_runs_for_dates(runs, targets.limit(0)).count() == 0


def test_date_ranges():
    day = lambda n: dt.date(2025, 1, 1) + dt.timedelta(days=n)
    days = [day(n) for n in (3, 1, 2, 9, 20, 21, 3)]
    assert date_ranges(days) == [(day(1), day(3)), (day(9), day(9)), (day(20), day(21))]
    assert date_ranges(days, 2) == [(day(1), day(9)), (day(20), day(21))]
    assert date_ranges(days, 1) == [(day(1), day(21))] and date_ranges([]) == []
