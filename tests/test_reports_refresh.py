"""Report tables are written as a new version and swapped in together."""

import datetime as dt

from pyspark.sql import functions as F

from runledger import testing
from runledger.plans import reports as report_plan
from runledger.sources import sinks
from runledger.sources.tables import TableSet
from tests.test_sync import spoil


def test_refresh_swaps_all_reports(spark, data_root, scratch):
    t = TableSet(spark, f"{data_root}/sf0.001")
    ev, le = t.primary_evaluations(), t.latest_experiments()
    out = f"{scratch}/reports"
    first = {r.report: r.row_count for r in report_plan.materialize_reports(spark, ev, le, out).collect()}
    assert set(first) == set(report_plan.REPORTS)
    v1 = report_plan.current_version(spark, out)
    smaller = ev.where(F.col("quality") == "high_quality")
    second = {r.report: r.row_count for r in report_plan.materialize_reports(spark, smaller, le, out).collect()}
    v2 = report_plan.current_version(spark, out)
    assert v1 != v2
    assert report_plan.read_report(spark, out, "quality").count() == second["quality"] == 1
    assert spark.read.parquet(f"{v1}/quality").count() == first["quality"]
    for name in report_plan.REPORTS:
        assert report_plan.read_report(spark, out, name).count() == second[name]


def test_store_is_read_once_and_only_where_it_changed(spark, data_root, scratch, monkeypatch):
    t = TableSet(spark, f"{data_root}/sf0.001")
    store, out, today = f"{scratch}/store", f"{scratch}/reports", "2025-06-01"
    rows, latest, changed = t.primary_evaluations(), t.latest_experiments(), dt.date(2025, 5, 20)
    sinks.append_partitioned(rows, store)
    build = report_plan.build_reports

    def build_without_store(*args):
        spoil(store)
        return build(*args)

    with monkeypatch.context() as patch:
        patch.setattr(report_plan, "build_reports", build_without_store)
        report_plan.materialize_reports(spark, spark.read.parquet(store), latest, out, today)

    more = rows.where(F.col("date") == changed).withColumn("quality", F.lit("skipped"))
    sinks.overwrite_partitions(more, store)
    report_plan.materialize_reports(spark, spark.read.schema(rows.schema).parquet(store), latest, out, today, changed_dates=[changed])
    expected = build(rows.where(F.col("date") != changed).unionByName(more), latest, today)
    for name in report_plan.REPORTS:
        got = report_plan.read_report(spark, out, name)
        assert got.columns == expected[name].columns and got.count() > 0
        assert not testing.diff(got.collect(), expected[name].collect())
