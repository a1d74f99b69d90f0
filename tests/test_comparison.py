"""Comparisons of experiments, on evaluations made up for the tests."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from runledger import schemas
from runledger.operators import comparison

PAY, NEW, HOME = "management-pay-evaluation-a", "management-pay-evaluation-b", "homeowner-pay-evaluation"


def evaluation(ticket, quality, experiment, hour=0, run="r", comment=None, score=None):
    start = dt.datetime(2025, 5, 1, hour)
    return (start.date(), ticket, None, quality, comment, score, experiment, run, start, "e", start)


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.evaluations_schema())


def test_regressions(spark):
    good, bad = "high_quality", "low_quality"
    rows = [
        evaluation(1, good, PAY, 1), evaluation(1, bad, NEW, 2, comment="worse"), evaluation(1, bad, NEW, 2, comment="worse"),
        # The older verdict of an experiment doesn't count.
        evaluation(2, bad, PAY, 1), evaluation(2, good, PAY, 2), evaluation(2, good, NEW, 3), evaluation(2, bad, NEW, 4),
        # Another family, a single experiment, no ticket, no quality, no family.
        evaluation(3, good, HOME, 1), evaluation(3, bad, NEW, 2), evaluation(None, good, PAY, 1), evaluation(None, bad, NEW, 2),
        evaluation(4, good, PAY, 1), evaluation(4, None, NEW, 2), evaluation(5, good, PAY, 1), evaluation(5, bad, "pilot", 2),
        # The same time: the later name is the newer experiment. Of one experiment the lowest run id counts.
        evaluation(6, good, PAY, 1), evaluation(6, bad, NEW, 1, run="a"), evaluation(6, good, NEW, 1, run="b"),
        # Better again since.
        evaluation(7, good, PAY, 1), evaluation(7, bad, NEW, 2), evaluation(7, good, "management-pay-c", 3),
    ]
    got = {tuple(r) for r in comparison.ticket_regressions(frame(spark, rows)).collect()}
    at = lambda hour: dt.datetime(2025, 5, 1, hour)
    assert got == {
        (1, "management-pay", NEW, at(2), "worse", PAY),
        (2, "management-pay", NEW, at(4), None, PAY),
        (6, "management-pay", NEW, at(1), None, PAY),
    }


def test_comment_terms(spark):
    texts = [("high_quality", "Good, good cafe\u0301!"), ("high_quality", ""), ("low_quality", "GOOD १२३ x_y"), ("low_quality", None), ("skipped", "good")]
    rows = [evaluation(1, quality, PAY, comment=text) for quality, text in texts]
    got = {r.word: (r.good_count, r.bad_count, round(r.odds_ratio, 6)) for r in comparison.comment_terms(frame(spark, rows)).collect()}
    only_bad = (0, 1, round((1.5 / 0.5) / (0.5 / 2.5), 6))
    assert got == {
        "good": (1, 1, 3.0),
        "cafe\u0301": (1, 0, round((0.5 / 1.5) / (1.5 / 1.5), 6)),
        "१२३": only_bad, "x": only_bad, "y": only_bad,
    }


@pytest.mark.parametrize("shift", [0.0, 5.0])
def test_adjusted_scores_solve_the_whole_problem(spark, shift):
    rng = np.random.default_rng(1)
    n, experiments, tickets = 4000, 12, 300
    # One experiment has a third of the rows, and the hard tickets go to the last ones.
    e = np.where(rng.random(n) < 0.33, 0, rng.integers(0, experiments, n))
    t = np.minimum((rng.random(n) * tickets * (1 + e) / experiments).astype(int), tickets - 1)
    score = np.round(rng.random(n) + e / 10 - t / 500, 3)
    rows = [evaluation(int(b), None, f"x{a}", score=float(s + shift)) for a, b, s in zip(e, t, score)]
    rows += [evaluation(None, None, "x1", score=9.0), evaluation(1, None, "", score=9.0), evaluation(1, None, None, score=9.0), evaluation(1, None, "x1")]
    design = np.zeros((n, experiments + tickets))
    design[np.arange(n), e] = design[np.arange(n), experiments + t] = 1
    effects = np.linalg.solve(design.T @ design + np.eye(experiments + tickets), design.T @ (score - score.mean()))
    got = {r.experiment_name: r for r in comparison.experiment_adjusted_scores(frame(spark, rows)).collect()}
    assert sorted(got) == sorted(f"x{i}" for i in range(experiments))
    for i in range(experiments):
        row = got[f"x{i}"]
        assert row.adjusted_score == pytest.approx(score.mean() + shift + effects[i], abs=1e-5)
        assert (row.eval_count, row.ticket_count) == ((e == i).sum(), len(set(t[e == i])))
        assert row.avg_score == pytest.approx(score[e == i].mean() + shift)


def test_adjusted_scores_of_nothing(spark):
    rows = frame(spark, [evaluation(None, None, None)])
    assert comparison.experiment_adjusted_scores(rows).count() == 0
    assert comparison.experiment_adjusted_scores(rows.where(F.lit(False))).count() == 0


def test_sign_test_is_exact(spark):
    splits = [(0, 0), (1, 0), (5, 5), (1, 9), (30, 12), (2000, 1800), (0, 3000)]
    rows = spark.createDataFrame(splits, "b BIGINT, w BIGINT")
    for r in rows.withColumn("p", comparison.sign_test(F.col("b"), F.col("w"))).collect():
        n, k = r.b + r.w, min(r.b, r.w)
        assert r.p == pytest.approx(min(1.0, 2 * sum(math.comb(n, i) for i in range(k + 1)) / 2**n), rel=1e-9, abs=1e-300)


def test_compare_with_baseline(spark):
    rows = [evaluation(t, None, PAY, score=0.5) for t in range(20)]
    rows += [evaluation(t, None, "better", score=0.75) for t in range(5, 25)]
    rows += [evaluation(t, None, "mixed", score=0.25 if t % 2 else 0.75) for t in range(10)] + [evaluation(99, None, "alone", score=1.0)]
    # Of two scores at the same time that of the lowest run id counts, of two such the higher.
    rows += [evaluation(0, None, "one", run="b", score=0.9), evaluation(0, None, "one", run="a", score=0.1), evaluation(0, None, "one", run="a", score=0.5)]
    got = {r.experiment_name: tuple(r)[1:] for r in comparison.compare_with_baseline(frame(spark, rows + rows[:30]), PAY).collect()}
    assert got.pop("better") == (15, 15, 0, 0.75, 0.5, pytest.approx(2 / 2**15), True)
    assert got.pop("mixed") == (10, 5, 5, 0.5, 0.5, 1.0, False)
    assert got == {"one": (1, 0, 0, 0.5, 0.5, 1.0, False)}
    assert comparison.compare_with_baseline(frame(spark, rows), "none").count() == 0
