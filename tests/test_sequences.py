"""Consecutive pairs against a brute-force version, with a hot group and ties."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from runledger.functions.times import hour_of
from runledger.operators.sequences import consecutive_pairs


def brute(rows):
    by = {}
    for g, t, r, v in rows:
        by.setdefault(g, []).append((t, r, v))
    out = Counter()
    for items in by.values():
        items.sort()
        for a, b in zip(items, items[1:]):
            out[(a[2], b[2])] += 1
    return out


def test_matches_brute_force(spark):
    rnd = random.Random(7)
    base = dt.datetime(2025, 3, 3)
    rows = []
    for i in range(3000):
        g = 1 if i % 3 == 0 else rnd.randint(2, 60)  # group 1 holds a third of all rows
        t = base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 4))
        rows.append((g, t, f"r{rnd.randint(0, 999):04d}", rnd.choice("abcd")))
    rows += [rows[0], rows[0]]  # exact copies
    df = spark.createDataFrame(rows, "g BIGINT, t TIMESTAMP_NTZ, r STRING, v STRING")
    got = consecutive_pairs(df, "g", ["t", "r"], "v", hour_of(F.col("t")))
    counted = Counter((x.prev_value, x.value) for x in got.collect())
    assert counted == brute(rows)
