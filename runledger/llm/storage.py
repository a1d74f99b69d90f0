"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows up to which a table of short rows is sent to every task.
FEW = 100_000


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path under ``spark.checkpoint.dir``; only local Spark may do without that setting."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor reaches")
        base = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def bounded_batches(spark: SparkSession, rows: int = 500) -> None:
    """Let Python workers get few rows at a time from now on: whole texts are long, and memory is shared."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, rows)


def sent_if_few(df: DataFrame, rows: int = FEW) -> DataFrame:
    """A saved table of short rows, to be joined without moving the other side unless it has too many rows."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def saved(df: DataFrame, name: str) -> DataFrame:
    """Keep a table's rows in the shared folder, so later steps and lost executors don't make them anew.

    Where ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set, Spark removes the files once the
    table is out of use.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_path(df.sparkSession, name).rpartition("/")[0])
    return df.checkpoint(eager=True).toDF(*df.columns)  # new columns, which can be joined with the old
