"""Files exchanged with other tools: evaluations as CSV, and run logs exported as JSON lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger import config, schemas
from runledger.functions import payload
from runledger.functions.names import exclude_experiments
from runledger.operators.reports import filter_date_range

EXPORT_DDL = (
    "id BIGINT, date DATE, ticket_id BIGINT, ticket_type STRING, quality STRING, comment STRING, "
    "score DOUBLE, experiment_name STRING, run_id STRING, start_time TIMESTAMP_NTZ"
)
# Quotes inside a value are doubled. A null is an empty field and an empty text a quoted one.
CSV = {
    "header": True, "escape": '"', "charToEscapeQuoteEscaping": '"', "lineSep": "\n", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "encoding": "UTF-8",
}
#: A file with line breaks inside values is read by one task.
ROWS_PER_FILE = 1_000_000


def select_evaluations(
    evaluations: DataFrame, start_date, end_date, ticket_type: str = config.ALL_TICKET_TYPES, quality: str = config.ALL_TICKET_TYPES
) -> DataFrame:
    """Evaluations of an inclusive date range, ticket type and quality, without excluded experiments.

    Labels compare exactly; ``All`` turns a label's filter off, so that nulls stay.
    """
    rows = filter_date_range(evaluations, start_date, end_date)
    for column, wanted in (("ticket_type", ticket_type), ("quality", quality)):
        if wanted != config.ALL_TICKET_TYPES:
            rows = rows.where(F.col(column) == wanted)
    return exclude_experiments(rows)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write rows as CSV files with a header, so that ``read_csv`` returns every value unchanged."""
    rows.write.options(**CSV, nullValue="", emptyValue='""', maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, ddl: str = EXPORT_DDL) -> DataFrame:
    # While reading, an empty field stands for this text, which no value can hold.
    null = uuid.uuid4().hex
    return spark.read.schema(ddl).options(**CSV, nullValue=null, emptyValue="", multiLine=True, mode="FAILFAST").csv(path)


NOT_JSON, NOT_AN_OBJECT = "not_json", "not_an_object"


def read_run_lines(spark: SparkSession, path: str) -> DataFrame:
    """A row per line of a run log exported as JSON lines.

    A whole line, one JSON object, gives the columns of a run, and null as ``reason`` and ``line``. Of a
    broken one these hold why it can't be read and its full text, and the run's columns are null. Spark's
    own JSON reader would take a cut line for a run of nulls and the members of an array for runs.
    """
    text = ", ".join(f"{c} string" for c in schemas.RUN_COLUMNS)
    run = payload.whole_value("value", f"struct<{text}, {payload.END} string>")
    lines = spark.read.text(path, lineSep="\n").select("value", run.alias("run"))
    broken = F.col("run").isNull()
    columns = [F.col("run")[f.name].try_cast(f.dataType).alias(f.name) for f in schemas.runs_schema()]
    reason = F.when(broken, F.when(payload.is_json("value"), F.lit(NOT_AN_OBJECT)).otherwise(F.lit(NOT_JSON)))
    return lines.select(*columns, reason.alias("reason"), F.when(broken, F.col("value")).alias("line"))
