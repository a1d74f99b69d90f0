"""Extraction rules for the JSON payloads, on odd rows written for the test."""

import datetime as dt

import pytest

from runledger.operators import ingest
from runledger.operators.analytics import payload_shape_profile
from runledger.operators.validation import split_bad_runs
from tests.runs_fixture import raw_run, runs_df

T = "2025-08-14T09:00:00"
OK_OUT = '{"quality": "high_quality", "score": 0.5}'


def extract_one(spark, inputs=None, outputs=OK_OUT, metadata=None, start=T, name=None):
    kw = {} if name is None else {"name": name}
    df = runs_df(spark, [raw_run("x", start, inputs, outputs, metadata, **kw)])
    return ingest.extract_evaluations(df).collect()


@pytest.mark.parametrize(
    "inputs, ticket_id, ticket_type",
    [
        ('{"ticket": {"id": 1, "type": "homeowner"}}', 1, "homeowner"),
        ('{"ticket_id": 4, "ticket": {"id": 99, "type": "homeowner"}}', 4, None),
        ('{"ticket_id": null, "ticket": {"id": 1, "type": "x"}}', None, None),
        ('{"ticket": "free text"}', None, None),
        ('{"ticket_id": "T-4711"}', None, None),
        ('{"ticket_id": "4711"}', 4711, None),
        ('{"ticket_id": 12.0}', None, None),
        ('{"ticket": {"id": 5}}', 5, None),
        ('{"ticket": {"id": 5, "type": null}}', 5, None),
        ('{"ticket": {"id": 5, "type": ""}}', 5, ""),
        ("{}", None, None),
        ('{"ticket": {"id": 5, "type": "home', None, None),
        ("[1, 2]", None, None),
        (None, None, None),
        # Made-up damage: text after the object, and an object kept as text.
        ('{"ticket_id": 7} junk', None, None),
        ('{"ticket_id": 7}] junk', None, None),
        ('{"ticket": "{\\"id\\": 5}"}', None, None),
        ('{"ticket_id": "12\\n"}', None, None),
        ('{"ticket_id": "-5"}', None, None),
        ('{"ticket_id": -5}', -5, None),
        ('{"ticket": {"id": "-5", "type": "x"}}', None, "x"),
        ('{"ticket_id": 7}, {"ticket_id": 8}', None, None),
        ('{"ticket_id": 99999999999999999999}', None, None),
        ('{"channel": "chat", "conversation": "caf\\u00e9 \\ud83d\\ude00", "ticket_id": 8}', 8, None),
    ],
)
def test_ticket_fields(spark, inputs, ticket_id, ticket_type):
    (row,) = extract_one(spark, inputs=inputs)
    assert (row.ticket_id, row.ticket_type) == (ticket_id, ticket_type)


@pytest.mark.parametrize(
    "outputs, kept, quality, score, comment",
    [
        ('{"other": 1}', True, None, None, None),
        ("{}", False, None, None, None),
        ("[1]", False, None, None, None),
        ('{"quality": "high', False, None, None, None),
        (None, False, None, None, None),
        ('"text"', False, None, None, None),
        ('{"quality": "copy_paste", "score": "0.5"}', True, "high_quality", 0.5, None),
        ('{"quality": " low_quality", "score": "n/a"}', True, " low_quality", None, None),
        ('{"other": 1} junk', False, None, None, None),
        ('{"other": 1}{"b": 2}', False, None, None, None),
        # Made-up damage that would complete an object or array around it.
        ('{"a": 1}, "x": {"b": 2}', False, None, None, None),
        ('{"a": 1}, "_end": true, "x": {"b": 2}', False, None, None, None),
        ('{"a": 1}, {"_end": "1"}], [{"b": 2}', False, None, None, None),
        ("{'other': 1}", False, None, None, None),
        ('{"quality": "x", "score": "1d"}', True, "x", None, None),
        ('{"quality": "x", "score": "0x1p3"}', True, "x", None, None),
        ('{"quality": null, "score": null, "comment": " \\tpadded "}', True, None, None, " \\tpadded "),
        ('{"quality": "High_Quality", "score": 1.25}', True, "High_Quality", 1.25, None),
    ],
)
def test_verdict_fields(spark, outputs, kept, quality, score, comment):
    rows = extract_one(spark, outputs=outputs)
    assert bool(rows) == kept
    if kept:
        r = rows[0]
        assert (r.quality, r.score) == (quality, score)
        if comment is not None:
            assert r.comment == comment.replace("\\t", "\t")


@pytest.mark.parametrize(
    "metadata, kept, name",
    [
        ('{"experiment": "zendesk-evaluation-x"}', False, None),
        ('{"experiment": "Zendesk-x"}', True, "Zendesk-x"),
        ('{"experiment": ""}', True, ""),
        ('{"experiment": null}', True, None),
        ('{"experiment": 42}', True, "42"),
        (None, True, None),
        ('{"experiment": "x"', True, None),
    ],
)
def test_experiment_text(spark, metadata, kept, name):
    rows = extract_one(spark, metadata=metadata)
    assert bool(rows) == kept
    if kept:
        assert rows[0].experiment_name == name


def test_undated_and_other_names_are_dropped(spark):
    assert extract_one(spark, start=None) == []
    assert extract_one(spark, name="Detailed_Similarity_Evaluator") == []
    assert extract_one(spark, name="detailed_similarity_evaluator ") == []


def test_late_second_keeps_its_day(spark):
    (row,) = extract_one(spark, start="2025-08-14T23:59:59.500000")
    assert row.date == dt.date(2025, 8, 14)


def test_shape_profile_and_quarantine(spark):
    rows = [
        raw_run("a", T, '{"b": 1, "a": 2}', "{}", None),
        raw_run("b", T, "[1]", '"s"', "null"),
        raw_run("c", T, '{"a": 1', "3", '{"experiment": "x"}'),
        raw_run("d", None, "{}", "{}", "{}"),
    ]
    df = runs_df(spark, rows)
    shapes = {(r.column_name, r.shape): r.row_count for r in payload_shape_profile(df).collect()}
    assert shapes[("inputs", "a,b")] == 1
    assert shapes[("inputs", "array")] == 1
    assert shapes[("inputs", "invalid")] == 1
    assert shapes[("outputs", "")] == 2
    assert shapes[("outputs", "scalar")] == 2
    assert shapes[("metadata", "null")] == 1
    assert shapes[("metadata", "scalar")] == 1
    clean, bad = split_bad_runs(df)
    reasons = {r.id: r.reason for r in bad.collect()}
    assert reasons == {"b": "bad_inputs", "c": "bad_inputs", "d": "no_start_time"}
    assert [r.id for r in clean.collect()] == ["a"]


def test_iso_text_of_run_time(spark):
    from pyspark.sql import functions as F

    from runledger.functions.times import run_time_fields

    df = spark.createDataFrame(
        [(dt.datetime(2025, 8, 14, 9, 0, 0),), (dt.datetime(2025, 8, 14, 23, 59, 59, 500000),)],
        "t TIMESTAMP_NTZ",
    )
    day, text = run_time_fields(F.col("t"))
    got = [tuple(r) for r in df.select(day, text).collect()]
    assert got == [
        (dt.date(2025, 8, 14), "2025-08-14T09:00:00"),
        (dt.date(2025, 8, 14), "2025-08-14T23:59:59.500000"),
    ]
