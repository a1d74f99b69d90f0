"""Random payloads: the Spark extraction equals a plain-Python statement of the rules.

The payloads are generated for the test; some are deliberately broken JSON.
"""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from runledger.operators import ingest
from tests.runs_fixture import raw_run, runs_df

scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-5, 10**6),
    st.sampled_from([12.0, 0.5, 1.25, -0.015625]),
    st.text(alphabet="abcT-0123456789 _é", max_size=8),
)
ids = st.one_of(scalars, st.sampled_from(["4711", "T-4711", "0042", " 7"]))
ticket = st.one_of(
    scalars,
    st.fixed_dictionaries({}, optional={"id": ids, "type": st.one_of(scalars, st.sampled_from(["homeowner", "Homeowner", ""]))}),
)
inputs = st.fixed_dictionaries({}, optional={"ticket_id": ids, "ticket": ticket, "channel": st.text(max_size=5)})
outputs = st.fixed_dictionaries(
    {},
    optional={
        "quality": st.one_of(scalars, st.sampled_from(["copy_paste", "high_quality", " low_quality", "good"])),
        "comment": st.one_of(scalars, st.text(max_size=6)),
        "score": st.one_of(scalars, st.sampled_from(["0.5", "n/a", "1e2", 0.890625])),
        "other": st.integers(0, 3),
    },
)
metadata = st.fixed_dictionaries(
    {}, optional={"experiment": st.one_of(scalars, st.sampled_from(["zendesk-x", "Zendesk-x", "", "management-pay-1"]))}
)


def encode(value, broken):
    if value is None:
        return None
    text = json.dumps(value)
    return text[: max(1, len(text) - 3)] if broken else text


def as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v)


def as_id(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and v.isascii() and v.isdigit():
        return int(v)
    return None


def as_score(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    try:
        x = float(v)
    except ValueError:
        return None
    return x if x == x and abs(x) != float("inf") else None


def expected(inp, out, meta):
    def obj(text):
        try:
            v = json.loads(text) if text is not None else None
        except ValueError:
            return None
        return v if isinstance(v, dict) else None

    o = obj(out)
    if not o:
        return None
    i, m = obj(inp), obj(meta)
    tid = ttype = None
    if i is not None:
        if "ticket_id" in i:
            tid = as_id(i["ticket_id"])
        elif isinstance(i.get("ticket"), dict):
            tid, ttype = as_id(i["ticket"].get("id")), as_text(i["ticket"].get("type"))
    q = as_text(o.get("quality"))
    q = "high_quality" if q == "copy_paste" else q
    exp = as_text(m.get("experiment")) if m is not None else None
    if exp is not None and exp.startswith("zendesk"):
        return None
    return (tid, ttype, q, as_text(o.get("comment")), as_score(o.get("score")), exp)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(inputs, outputs, metadata, st.booleans(), st.booleans()), min_size=1, max_size=40))
def test_extraction_matches_rules(spark, batch):
    rows, want = [], {}
    for n, (i, o, m, broken_in, broken_out) in enumerate(batch):
        inp, out, meta = encode(i, broken_in), encode(o, broken_out), encode(m, False)
        rid = f"g{n:03d}"
        rows.append(raw_run(rid, "2025-08-14T09:00:00", inp, out, meta))
        e = expected(inp, out, meta)
        if e is not None:
            want[rid] = e
    got = {
        r.run_id: (r.ticket_id, r.ticket_type, r.quality, r.comment, r.score, r.experiment_name)
        for r in ingest.extract_evaluations(runs_df(spark, rows)).collect()
    }
    assert got == want
