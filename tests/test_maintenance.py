"""Compaction, store merging and findings: idempotent and exact."""

import datetime as dt

from pyspark.sql import functions as F

from runledger import schemas
from runledger.plans import maintenance
from runledger.sources import sinks

T = dt.datetime


def store_rows(spark):
    ddl = "id BIGINT, " + schemas.EVALUATIONS_DDL + ", store STRING"

    def r(i, day, run, q, created, store):
        return (
            i, dt.date(2025, 8, day), 1, "t", q, None, 0.5, "e", run, T(2025, 8, day, 9), "k",
            created, store,
        )

    rows = [
        r(1, 14, "a", "good", T(2025, 9, 1), "primary"),
        r(2, 14, "a", "bad", T(2025, 9, 2), "primary"),
        r(3, 14, "a", "bad", T(2025, 9, 2), "primary"),
        r(4, 15, "b", "good", T(2025, 9, 1), "primary"),
        r(5, 14, "a", "ugly", T(2025, 9, 2), "merged"),
        r(6, 16, "c", None, T(2025, 9, 1), "backfill"),
        r(7, 16, "c", None, T(2025, 9, 1), "merged"),
    ]
    return spark.createDataFrame(rows, ddl)


def test_compact_keeps_newest_copy_and_is_idempotent(spark, scratch):
    path = f"{scratch}/evaluations"
    sinks.append_partitioned(store_rows(spark), path)
    assert maintenance.compact_evaluations(spark, path) == 2
    ids = sorted(r.id for r in spark.read.parquet(path).collect())
    assert ids == [2, 4, 5, 6, 7]
    assert maintenance.compact_evaluations(spark, path) == 0


def test_merge_stores_priority_and_idempotence(spark):
    merged = maintenance.merge_stores(store_rows(spark))
    assert sorted(r.id for r in merged.collect()) == [2, 4, 7]
    again = maintenance.merge_stores(merged.withColumn("store", F.lit("merged")))
    assert sorted(r.id for r in again.collect()) == [2, 4, 7]


def test_merging_again_drops_dates_that_no_store_holds_any_more(spark, scratch):
    path, rows = f"{scratch}/merged", store_rows(spark)
    assert maintenance.write_merged_store(spark, rows, path) == 3
    assert maintenance.write_merged_store(spark, rows.where("run_id != 'b'"), path) == 2


def test_rebuilt_history(spark, scratch):
    day, start = dt.date(2025, 8, 14), T(2025, 8, 14, 9)

    def evaluation(run, quality, hour=9, name="e", ticket=1, comment=None):
        return (day, ticket, "t", quality, comment, 0.5, name, run, T(2025, 8, 14, hour), "k")

    log = spark.createDataFrame(
        [
            evaluation("a", "old"), evaluation("a", "new", 10), evaluation("b", "x", comment="b"), evaluation("b", "x", comment=None),
            evaluation("n", "x", name=None, ticket=None),
        ],
        schemas.EVALUATIONS_DDL.removesuffix(", created_at TIMESTAMP_NTZ"),
    )
    stored = store_rows(spark).withColumn("experiment_name", F.when(F.col("id") == 4, "zendesk-1").otherwise(F.col("experiment_name")))
    legacy = spark.createDataFrame(
        [
            (1, day, 1, "e", "copy_paste", "s"), (2, day, None, None, "x", "s"),  # both known, nulls being equal
            (3, day, None, "e", "copy_paste", "s"), (4, day, 1, None, "x", "s"), (5, dt.date(2025, 8, 13), 1, "e", None, "s"),
            (6, day, 2, "e", "x", "s"), (7, day, 2, "e", "x", "s"), (8, day, 3, "zendesk", "x", "s"),
        ],
        "id BIGINT, date DATE, ticket_id BIGINT, experiment_name STRING, quality STRING, store STRING",
    )
    path = f"{scratch}/history"
    sinks.replace_table(maintenance.rebuilt_history(log, stored, legacy), path)
    got = {(r.source, r.run_id, r.ticket_id, r.experiment_name, r.quality): (r.comment, r.start_time) for r in sinks.read_table(spark, path, schemas.history_schema()).collect()}
    assert got == {
        ("log", "a", 1, "e", "new"): (None, T(2025, 8, 14, 10)),
        ("log", "b", 1, "e", "x"): (None, start),
        ("log", "n", None, None, "x"): (None, start),
        ("store", "c", 1, "e", None): (None, T(2025, 8, 16, 9)),
        ("legacy", None, None, "e", "high_quality"): (None, None),
        ("legacy", None, 1, None, "x"): (None, None),
        ("legacy", None, 1, "e", None): (None, None),
        ("legacy", None, 2, "e", "x"): (None, None),
    }
    assert spark.read.parquet(path).count() == 9 and spark.read.parquet(path).where("date = '2025-08-13'").count() == 1
