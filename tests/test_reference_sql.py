"""Each query with reference SQL gives the same rows in Spark as the SQL gives in DuckDB."""

import inspect

import pytest

from runledger import jobs, testing
from runledger.operators import sql as reference_sql

# The dates that the SQL names.
DATES = {"start_date": "2025-03-03", "end_date": "2025-06-29", "month": "2025-04"}
READ_ONLY = [n for n in reference_sql.names() if hasattr(jobs, n)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", READ_ONLY)
def test_matches_reference(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    job = getattr(jobs, name)
    df = job(spark, data_dir, **{k: v for k, v in DATES.items() if k in inspect.signature(job).parameters})
    cols, expected = testing.duckdb_rows(reference_sql.load(name), data_dir)
    assert list(df.columns) == cols
    problem = testing.diff(df.collect(), expected)
    assert not problem, problem
