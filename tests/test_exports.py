"""Files exchanged with other tools return every value; broken lines are set aside."""

import datetime as dt
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st

from runledger import schemas
from runledger.plans.maintenance import load_run_export
from runledger.sources import exports
from runledger.sources.tables import read_runs

ODD_TEXT = st.none() | st.text(st.sampled_from(list('"\\,\n\r \t\'#a0é😀\x00\u2028\ufeff')), max_size=6)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(ODD_TEXT, ODD_TEXT, ODD_TEXT), min_size=50, max_size=300))
def test_csv_returns_every_value(spark, texts):
    start = dt.datetime(2025, 5, 1, 2, 3, 4, 5)
    rows = [(i, start.date(), None, a, b, c, 1 / 3, None, "", start) for i, (a, b, c) in enumerate(texts)]
    path = f"{tempfile.mkdtemp(prefix='run-')}/csv"
    exports.write_csv(spark.createDataFrame(rows, exports.EXPORT_DDL), path)
    assert sorted(map(tuple, exports.read_csv(spark, path).collect())) == rows


def test_selection(spark):
    day = dt.date(2025, 5, 1)
    rows = [(day, "a", "x", None), (day, "A", "x", "e"), (day, None, None, "Zendesk-1"), (day, "a", "y", "zendesk-1"), (dt.date(2025, 5, 2), "a", "x", "e")]
    df = spark.createDataFrame(rows, "date DATE, ticket_type STRING, quality STRING, experiment_name STRING")
    assert exports.select_evaluations(df, day, day).count() == 3
    assert exports.select_evaluations(df, day, "2025-05-02", "a", "x").count() == 2
    assert exports.select_evaluations(df, day, day, "All", "y").count() == 0


def test_broken_lines_are_set_aside(spark, scratch):
    # Made-up lines of an export.
    whole = ['{"id": "1", "project": "p", "name": "n", "start_time": "2025-05-01 02:03:04.000005", "inputs": "{\\"a\\\\n\\": 1}", "outputs": ""}',
             '{"metadata": null, "name": "n", "project": " p ", "id": "2"}', "{}"]
    broken = {'{"id": "3"': "not_json", "": "not_json", '{"id": "4"} {': "not_json", '{"id": "5"}, {"id": "6"}': "not_json",
              '[{"id": "7"}]': "not_an_object", "null": "not_an_object", '"text"': "not_an_object", " 3": "not_an_object"}
    lines = [*whole, whole[1], *broken]
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(f"{scratch}/export")
    rows = load_run_export(spark, f"{scratch}/export", f"{scratch}/broken").collect()
    good = [tuple(r)[:7] for r in rows if r.reason is None and r.line is None]
    start = dt.datetime(2025, 5, 1, 2, 3, 4, 5)
    expected = [("1", "p", "n", start, '{"a\\n": 1}', "", None), *[("2", " p ", "n", None, None, None, None)] * 2, (None,) * 7]
    assert sorted(good, key=str) == sorted(expected, key=str)
    assert {r.line: r.reason for r in rows if r.reason} == broken
    assert {r.line: r.reason for r in spark.read.parquet(f"{scratch}/broken").collect()} == broken
    assert read_runs(spark, f"{scratch}/export", "json").count() == 4
    assert read_runs(spark, f"{scratch}/export", "json").schema.simpleString() == schemas.runs_schema().simpleString()
