"""Schemas of the raw run log and of the stored tables."""

from __future__ import annotations

from pyspark.sql.types import StructType

# One row per exported copy of a run; payloads stay JSON text until a query reads a field.
RUNS_DDL = (
    "id STRING, project STRING, name STRING, start_time TIMESTAMP_NTZ, "
    "inputs STRING, outputs STRING, metadata STRING"
)
RUN_COLUMNS = ("id", "project", "name", "start_time", "inputs", "outputs", "metadata")

# Columns of an extracted evaluation, before the sync stamps created_at.
EVALUATION_COLUMNS = (
    "date", "ticket_id", "ticket_type", "quality", "comment", "score",
    "experiment_name", "run_id", "start_time", "evaluation_key",
)
EVALUATIONS_DDL = (
    "date DATE, ticket_id BIGINT, ticket_type STRING, quality STRING, comment STRING, "
    "score DOUBLE, experiment_name STRING, run_id STRING, start_time TIMESTAMP_NTZ, "
    "evaluation_key STRING, created_at TIMESTAMP_NTZ"
)
STORED_EVALUATION_COLUMNS = EVALUATION_COLUMNS + ("created_at",)

LATEST_EXPERIMENTS_DDL = (
    "date DATE, experiment_type STRING, experiment_name STRING, start_time TIMESTAMP_NTZ, "
    "run_count BIGINT, updated_at TIMESTAMP_NTZ"
)
LATEST_EXPERIMENT_COLUMNS = (
    "date", "experiment_type", "experiment_name", "start_time", "run_count", "updated_at",
)

# A rebuilt history holds each run once, whatever store it came from.
HISTORY_DDL = (
    "source STRING, date DATE, ticket_id BIGINT, ticket_type STRING, quality STRING, comment STRING, "
    "score DOUBLE, experiment_name STRING, run_id STRING, start_time TIMESTAMP_NTZ"
)

FINDINGS_DDL = (
    "date DATE, total_runs BIGINT, detailed_eval_runs BIGINT, detailed_with_outputs BIGINT, "
    "unique_experiments BIGINT, experiment_names STRING, analysis_time TIMESTAMP_NTZ"
)


def runs_schema() -> StructType:
    return StructType.fromDDL(RUNS_DDL)


def evaluations_schema() -> StructType:
    return StructType.fromDDL(EVALUATIONS_DDL)


def latest_experiments_schema() -> StructType:
    return StructType.fromDDL(LATEST_EXPERIMENTS_DDL)


def findings_schema() -> StructType:
    return StructType.fromDDL(FINDINGS_DDL)


def history_schema() -> StructType:
    return StructType.fromDDL(HISTORY_DDL)
