"""Experiments that judge the same tickets, against a plain count over all pairs."""

import datetime as dt
from collections import Counter
from itertools import combinations

from runledger.operators import analytics


def test_busy_ticket_in_blocks_matches_plain_count(spark):
    # One ticket judged by 30 experiments, and some by a few.
    verdicts = {(t, f"e{e:02}"): "ab"[(t + e * e) % 2] for t, n in ((1, 30), (2, 3), (3, 1)) for e in range(n)}
    rows = [(t, e, v, dt.datetime(2025, 8, 14), f"{t}{e}") for (t, e), v in verdicts.items()]
    df = spark.createDataFrame(rows, "ticket_id long, experiment_name string, quality string, start_time timestamp_ntz, run_id string")

    shared, equal = Counter(), Counter()
    for ticket in (1, 2, 3):
        judged = sorted(e for t, e in verdicts if t == ticket)
        for pair in combinations(judged, 2):
            shared[pair] += 1
            equal[pair] += verdicts[ticket, pair[0]] == verdicts[ticket, pair[1]]

    for block in (4, 256):
        got = analytics.experiment_agreement(df, block).collect()
        assert {(r.experiment_a, r.experiment_b): (r.shared_tickets, r.agreeing_tickets) for r in got} == {
            pair: (n, equal[pair]) for pair, n in shared.items()
        }
        assert len(got) == len(shared)
