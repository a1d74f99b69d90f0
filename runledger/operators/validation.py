"""Validation of raw runs: rows that cannot be read are set aside with a reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions import payload


def _not_object(c: str) -> Column:
    return F.col(c).isNotNull() & payload.top_level(c).isNull()


def quarantine_reason(runs: DataFrame) -> Column:
    """First failed check, or null. A null payload, ``{}`` or unknown keys pass."""
    return (
        F.when(F.col("start_time").isNull(), F.lit("no_start_time"))
        .when(_not_object("inputs"), F.lit("bad_inputs"))
        .when(_not_object("outputs"), F.lit("bad_outputs"))
        .when(_not_object("metadata"), F.lit("bad_metadata"))
    )


def split_bad_runs(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean runs, rejected rows with ``id, start_time, reason``); copies included."""
    tagged = runs.withColumn("_reason", quarantine_reason(runs))
    clean = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).select(
        "id", "start_time", F.col("_reason").alias("reason")
    )
    return clean, bad
