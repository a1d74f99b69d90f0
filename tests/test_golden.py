"""Twelve hand-written runs with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from runledger.operators import audit, ingest, reports
from runledger.plans.sync import StorePaths, read_evaluations, read_latest_experiments, sync_runs
from tests.runs_fixture import GOLDEN, GOLDEN_TARGETS, dates_df, runs_df

def D(day):
    return dt.date(2025, 8, day)


@pytest.fixture(scope="module")
def golden(spark):
    return runs_df(spark, GOLDEN)


@pytest.fixture(scope="module")
def evaluations(golden):
    return ingest.extract_evaluations(golden).cache()


def test_extract(evaluations):
    rows = {r.run_id: r for r in evaluations.collect()}
    assert sorted(rows) == ["r01", "r02", "r03", "r04", "r05", "r09", "r10", "r11"]
    assert rows["r01"].quality == "high_quality"
    assert (rows["r04"].ticket_id, rows["r04"].ticket_type) == (4, None)


def test_daily_breakdown(evaluations):
    got = [tuple(r) for r in reports.daily_breakdown(evaluations, D(14), D(18)).collect()]
    assert got == [
        (D(16), "homeowner", 1, 1, 0, 0, 0.125),
        (D(15), "implementation", 1, 0, 0, 0, None),
        (D(15), "management", 1, 0, 0, 1, 0.0),
        (D(14), None, 1, 1, 0, 0, 0.75),
        (D(14), "homeowner", 1, 0, 0, 0, None),
        (D(14), "management", 3, 1, 1, 1, 0.5),
    ]


def test_latest_experiment_per_family(evaluations):
    got = ingest.latest_experiment_per_family(ingest.extract_experiment_runs(evaluations))
    rows = sorted(
        (r.date, r.experiment_type, r.experiment_name, r.run_count) for r in got.collect()
    )
    assert rows == [
        (D(14), "homeowner", "homeowner-pay-evaluation-20250814", 1),
        (D(14), "management", "management-pay-evaluation-2025-08-14-bb", 3),
        (D(15), "implementation", "management-pay-implementation", 1),
    ]


def test_funnel_and_diagnosis(spark, golden):
    targets = dates_df(spark, GOLDEN_TARGETS + [D(14)])  # a date listed twice
    funnel = audit.run_funnel(audit_scoped(golden, targets), targets)
    got = {
        r.date: (r.total_runs, r.detailed_eval_runs, r.detailed_with_outputs, r.unique_experiments)
        for r in funnel.collect()
    }
    assert got == {
        D(14): (8, 7, 6, 5),
        D(15): (2, 2, 2, 2),
        D(16): (1, 1, 1, 0),
        D(17): (1, 1, 0, 1),
        D(18): (0, 0, 0, 0),
    }
    status = {r.date: r.status for r in audit.diagnose_dates(funnel).collect()}
    assert status == {
        D(14): "processable",
        D(15): "processable",
        D(16): "no_experiments",
        D(17): "no_outputs",
        D(18): "no_runs",
    }
    (rec,) = audit.backfill_recommendation(audit.diagnose_dates(funnel)).collect()
    assert rec.recommendation == "check_ingest"
    matches = {
        (r.date, r.experiment_name): r.matches
        for r in audit.name_matches_date(audit_scoped(golden, targets)).collect()
    }
    assert [k for k, v in matches.items() if not v and k[0] == D(14)] == [(D(14), "pilot-homeowner")]
    assert not any(v for (d, _), v in matches.items() if d > D(14))


def audit_scoped(golden, targets):
    from runledger.sources.runs import scan_runs_for_dates

    return scan_runs_for_dates(golden, targets)


def test_reports(spark, evaluations):
    summary = reports.evaluation_summary(evaluations).collect()
    assert len(summary) == 6 and all(r.eval_count == 1 for r in summary)
    shown = reports.display_summary(evaluations).where(F.col("avg_score") == 0.12).count()
    assert shown == 1
    q = {r.quality: (r.eval_count, r.percentage) for r in reports.quality_distribution(evaluations).collect()}
    assert q == {
        "high_quality": (3, 42.86),
        "low_quality": (1, 14.29),
        "needs_review": (1, 14.29),
        "skipped": (1, 14.29),
        "unknown": (1, 14.29),
    }
    t = [tuple(r) for r in reports.ticket_type_distribution(evaluations).collect()]
    assert t == [("management", 4, 57.14), ("homeowner", 2, 28.57), ("implementation", 1, 14.29)]
    daily = reports.daily_breakdown(evaluations, D(14), D(18))
    (m,) = reports.key_metrics(daily).collect()
    assert (m.total_evaluations, m.good_count, m.bad_ugly_count) == (8, 3, 3)
    assert m.avg_score == pytest.approx(0.34375)
    assert reports.quality_trend(daily).count() == 18
    assert reports.latest_date(evaluations).first()[0] == D(16)


def test_key_metrics_on_empty_range(evaluations):
    daily = reports.daily_breakdown(evaluations, D(1), D(2))
    assert tuple(reports.key_metrics(daily).first()) == (0, None, 0, 0)


def test_sync_then_missing_dates(spark, golden, scratch):
    paths = StorePaths(f"{scratch}/evaluations", f"{scratch}/latest")
    report = sync_runs(spark, golden, paths, D(14), D(18))
    assert report.evaluations_written == 8
    stored = read_evaluations(spark, paths)
    assert stored.count() == 8
    targets = dates_df(spark, GOLDEN_TARGETS)
    assert sorted(r.date for r in audit.missing_dates(stored, targets).collect()) == [D(17), D(18)]
    assert read_latest_experiments(spark, paths).count() == 3


def test_experiment_names_by_date(spark, golden):
    targets = dates_df(spark, GOLDEN_TARGETS)
    got = {r.date: (r.unique_experiments, r.experiment_names)
           for r in audit.experiment_names_by_date(audit_scoped(golden, targets)).collect()}
    assert got[D(14)] == (5, "homeowner-pay-evaluation-20250814, management-pay-evaluation-2025-08-14-aa, "
                              "management-pay-evaluation-2025-08-14-bb, pilot-homeowner, zendesk-evaluation-2025-08-14")
    assert got[D(16)] == (0, "")
