"""Hand-written runs with known results, for golden and edge-case tests.

The ids, tickets and experiment names are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from runledger import schemas

EVALUATOR = "detailed_similarity_evaluator"


def _j(v):
    return None if v is None else json.dumps(v)


def run(id, start, inputs=None, outputs=None, metadata=None, name=EVALUATOR, project="evaluators"):
    ts = None if start is None else dt.datetime.fromisoformat(start)
    return (id, project, name, ts, _j(inputs), _j(outputs), _j(metadata))


GOLDEN = [
    run("r01", "2025-08-14T09:00:00", {"ticket": {"id": 1, "type": "management"}},
        {"quality": "copy_paste", "score": 1.0}, {"experiment": "management-pay-evaluation-2025-08-14-aa"}),
    run("r02", "2025-08-14T10:00:00", {"ticket": {"id": 2, "type": "management"}},
        {"quality": "low_quality", "score": 0.25}, {"experiment": "management-pay-evaluation-2025-08-14-bb"}),
    run("r03", "2025-08-14T11:00:00", {"ticket": {"id": 3, "type": "management"}},
        {"quality": "skipped", "score": 0.25}, {"experiment": "management-pay-evaluation-2025-08-14-bb"}),
    run("r04", "2025-08-14T12:00:00", {"ticket_id": 4, "ticket": {"id": 99, "type": "homeowner"}},
        {"quality": "high_quality", "score": 0.75}, {"experiment": "homeowner-pay-evaluation-20250814"}),
    run("r05", "2025-08-14T13:00:00", {"ticket": {"id": 5, "type": "homeowner"}},
        {"quality": "needs_review"}, {"experiment": "pilot-homeowner"}),
    run("r06", "2025-08-14T14:00:00", {"ticket": {"id": 6, "type": "homeowner"}},
        {"quality": "high_quality", "score": 1.0}, {"experiment": "zendesk-evaluation-2025-08-14"}),
    run("r07", "2025-08-14T15:00:00", {"ticket_id": 7}, {}, {"experiment": "homeowner-pay-evaluation-20250814"}),
    run("r08", "2025-08-14T16:00:00", None, {"quality": "high_quality"},
        {"experiment": "implementation-evaluation-2025-08-14"}, name="other_evaluator"),
    run("r09", "2025-08-15T00:30:00", {"ticket": {"id": 9, "type": "management"}},
        {"quality": "unknown", "score": 0.0}, {"experiment": "management-pay-evaluation-2025-08-14-bb"}),
    run("r10", "2025-08-15T08:00:00", {"ticket": {"id": 10, "type": "implementation"}},
        {"comment": "no verdict"}, {"experiment": "management-pay-implementation"}),
    run("r11", "2025-08-16T08:00:00", {"ticket": {"id": 11, "type": "homeowner"}},
        {"quality": "high_quality", "score": 0.125}),
    run("r12", "2025-08-17T08:00:00", {"ticket_id": 12}, None, {"experiment": "homeowner-pay-evaluation-20250814"}),
]

GOLDEN_TARGETS = [dt.date(2025, 8, d) for d in (14, 15, 16, 17, 18)]


def runs_df(spark, rows):
    return spark.createDataFrame(rows, schemas.runs_schema())


def raw_run(id, start, inputs, outputs, metadata, name=EVALUATOR, project="evaluators"):
    """A run whose payloads are given as raw text (to write broken JSON)."""
    ts = None if start is None else dt.datetime.fromisoformat(start)
    return (id, project, name, ts, inputs, outputs, metadata)


def dates_df(spark, dates):
    return spark.createDataFrame([(d,) for d in dates], "date DATE")
