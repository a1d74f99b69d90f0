"""Approximate queries stay within their stated error bounds on the sample tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from runledger import jobs
from runledger.operators import ingest
from runledger.sources.tables import TableSet


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_tickets(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    ev = ingest.extract_evaluations(TableSet(spark, d).runs()).where(F.col("ticket_id").isNotNull())
    exact = {r.date: (r.n, r.c) for r in ev.groupBy("date").agg(F.count_distinct("ticket_id").alias("n"), F.count("*").alias("c")).collect()}
    for r in jobs.distinct_tickets_approx(spark, d).collect():
        n, c = exact[r.date]
        assert r.eval_count == c
        assert abs(r.tickets_estimate - n) <= (2 if n < 40 else 0.05 * n)
    assert len(exact) == jobs.distinct_tickets_approx(spark, d).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_experiments(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    names = [r.experiment_name for r in jobs.extract_experiment_runs(spark, d).collect()]
    counts, n = Counter(names), len(names)
    got = {r.experiment_name: r.share_estimate for r in jobs.heavy_experiments_approx(spark, d).collect()}
    for name, c in counts.items():
        if c / n >= 0.01:
            assert name in got
        if c / n < 0.009:
            assert name not in got
    for name, share in got.items():
        assert abs(share - counts[name] / n) <= 0.001


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_score_quantiles(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    st = TableSet(spark, d).primary_evaluations().where(F.col("score").isNotNull())
    groups = {}
    for r in st.select("ticket_type", "score").collect():
        groups.setdefault(r.ticket_type, []).append(r.score)
    for r in jobs.score_quantiles_approx(spark, d).collect():
        scores = groups[r.ticket_type]
        assert r.n_scores == len(scores)
        for q, x in ((0.5, r.p50), (0.9, r.p90)):
            below = sum(s < x for s in scores)
            at_or_below = sum(s <= x for s in scores)
            assert x in scores
            assert below <= (q + 0.01) * len(scores) and at_or_below >= (q - 0.01) * len(scores)
