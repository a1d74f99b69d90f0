"""Properties: results do not depend on how the input is partitioned; date filters prune."""

import pytest

from runledger import testing
from runledger.operators import analytics, audit, ingest, reports
from runledger.sources import sinks
from runledger.sources.tables import TableSet


@pytest.mark.parametrize("parts", [1, 7])
def test_repartitioning_changes_nothing(spark, data_root, parts):
    t = TableSet(spark, f"{data_root}/odd")
    base = t.runs()
    shuffled = base.repartition(parts)
    for op in (
        lambda r: ingest.latest_experiment_per_family(ingest.extract_experiment_runs(ingest.extract_evaluations(r))),
        lambda r: analytics.verdict_transitions(ingest.extract_evaluations(r)),
        lambda r: analytics.ticket_verdict_history(ingest.extract_evaluations(r)),
        lambda r: audit.run_funnel_by_date(r),
        lambda r: ingest.cap_runs(r, 3),
    ):
        assert testing.normalize(op(base).collect()) == testing.normalize(op(shuffled).collect())


def test_date_filter_prunes_stored_partitions(spark, data_root, scratch):
    path = f"{scratch}/evaluations"
    sinks.append_partitioned(TableSet(spark, f"{data_root}/sf0.001").primary_evaluations(), path)
    stored = spark.read.parquet(path)
    daily = reports.daily_breakdown(stored, "2025-04-01", "2025-04-30")
    plan = daily._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    assert "2025-04-01" in plan.split("PartitionFilters")[1][:300] or "20179" in plan.split("PartitionFilters")[1][:300]


@pytest.mark.parametrize(
    "name",
    ["extract_evaluations", "hourly_run_volume", "ticket_verdict_history", "scan_runs",
     "latest_experiment_per_family", "cap_runs", "list_experiments"],
)
def test_session_time_zone_changes_nothing(spark, data_root, name):
    from runledger import jobs

    d = f"{data_root}/odd"
    utc = testing.normalize(getattr(jobs, name)(spark, d).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = testing.normalize(getattr(jobs, name)(spark, d).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
