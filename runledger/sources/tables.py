"""A folder of tables, one Parquet dataset per table name.

Runs are always read with their fixed seven-column schema, never an inferred one, so payloads
stay JSON text and ``start_time`` stays TIMESTAMP_NTZ whatever the files say.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger import config, schemas
from runledger.sources.exports import read_run_lines


def read_runs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Exported runs at ``path`` (Parquet or JSON lines) with the fixed run schema.

    Broken JSON lines are left out; ``plans.maintenance.load_run_export`` sets them aside.
    """
    if fmt == "json":
        return read_run_lines(spark, path).where(F.col("reason").isNull()).select(*schemas.RUN_COLUMNS)
    return spark.read.schema(schemas.runs_schema()).format(fmt).load(path)


@dataclass(frozen=True)
class TableSet:
    """Tables stored as ``{root}/{name}.parquet``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def runs(self) -> DataFrame:
        return read_runs(self.spark, self.path("runs"))

    def evaluations(self) -> DataFrame:
        """Every stored evaluation of every store, tagged by ``store``."""
        return self.table("evaluations")

    def primary_evaluations(self, store: str = config.PRIMARY_STORE) -> DataFrame:
        """The live store: rows of one store, without the row id and store columns."""
        return primary_store(self.evaluations(), store)

    def latest_experiments(self) -> DataFrame:
        return self.table("latest_experiments")

    def ticket_evaluations(self) -> DataFrame:
        return self.table("ticket_evaluations")

    def target_dates(self) -> DataFrame:
        return self.table("target_dates")


def primary_store(evaluations: DataFrame, store: str = config.PRIMARY_STORE) -> DataFrame:
    return evaluations.where(F.col("store") == store).select(*schemas.STORED_EVALUATION_COLUMNS)
