"""Consecutive pairs within ordered groups, split so that a hot group spreads over many tasks.

Pairing each row with its predecessor is a ``lag`` over the group. A single window over a group
that holds a third of all rows would run in one task, so rows are first cut into time buckets
(an hour by default, monotone in the sort order): pairs inside a bucket come from a window over
(group, bucket), and the pair across each bucket boundary from the last row of one bucket and the
first row of the next, found with a window over the per-bucket summaries (one row per bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_pairs(
    df: DataFrame,
    group: str,
    order: list[str],
    value: str,
    bucket: Column,
) -> DataFrame:
    """Rows ``(group, prev_value, value)`` for each row after the first of its group.

    Rows sort ascending by ``order``, then by ``value``; ``bucket`` must not decrease along that
    order (e.g. the hour of the first order column).
    """
    rows = df.select(group, *order, value).withColumn("_bucket", bucket)
    # Rows equal on every order column are ordered by the value, as the bucket ends are.
    w = Window.partitionBy(group, "_bucket").orderBy(*[F.col(c).asc() for c in (*order, value)])
    inner = (
        rows.withColumn("_pos", F.row_number().over(w))
        .withColumn("_prev", F.lag(value).over(w))
        .where(F.col("_pos") > 1)
        .select(group, F.col("_prev").alias("prev_value"), F.col(value).alias("value"))
    )
    key = F.struct(*[F.col(c) for c in order], F.col(value))
    ends = rows.groupBy(group, "_bucket").agg(
        F.min(key).alias("_first"), F.max(key).alias("_last")
    )
    wb = Window.partitionBy(group).orderBy("_bucket")
    across = (
        ends.withColumn("_prev_last", F.lag("_last").over(wb))
        .where(F.col("_prev_last").isNotNull())
        .select(
            group,
            F.col("_prev_last")[value].alias("prev_value"),
            F.col("_first")[value].alias("value"),
        )
    )
    return inner.unionByName(across)
