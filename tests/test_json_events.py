"""JSON event jobs against plain-Python JSON handling."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from tablecourier.functions.json_text import json_failure, json_values
from tablecourier.plans import event_jobs as J
from pyspark.sql import functions as F

from .brute import distinct, flatten, log_event, one_object, values
from .helpers import rows


def _canon(v):
    """JSON value in a canonical text: sorted keys, integral floats as integers."""
    def norm(x):
        if isinstance(x, float) and x.is_integer():
            return int(x)
        if isinstance(x, dict):
            return {k: norm(y) for k, y in x.items()}
        if isinstance(x, list):
            return [norm(y) for y in x]
        return x
    return json.dumps(norm(v), sort_keys=True)


def _deep(x):
    if isinstance(x, str):
        try:
            v = json.loads(x)
            if isinstance(v, (dict, list)):
                return json.dumps(v, sort_keys=True)
        except ValueError:
            pass
    return x


def test_strict_json_values(spark):
    # Made-up payloads: valid, trailing junk, several values, non-standard constants.
    cases = {'{"a":1}': 1, ' {"a":1} ': 1, '{"a":1},{"b":2}': 2, '': 0, '  ': 0, '{"a":1': None,
             '{"a":1}]junk': None, '{"a":NaN}': None, "{'a':1}": None, '42': 1, '[1,2]': 1}
    df = spark.createDataFrame([(k,) for k in cases], "p string")
    got = {r.p: r.n for r in df.select("p", F.size(json_values(F.col("p"))).alias("n")).collect()}
    assert got == cases
    fails = {r.p: r.f for r in df.select("p", json_failure(F.col("p")).alias("f")).collect()}
    assert fails['{"a":1}'] is None and fails["42"] == "payload is not a JSON object"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_flatten_explode_and_log_events(spark, request, folder):
    path = request.getfixturevalue(folder)
    msgs = distinct(rows(path, "json_messages"))
    want = {r["message_id"]: {k: _deep(v) for k, v in flatten(one_object(r["payload"])).items()}
            for r in msgs if one_object(r["payload"]) is not None}
    got = {r.message_id: {k: _deep(v) for k, v in json.loads(r.flat).items()}
           for r in J.flatten_json_job(spark, path).collect()}
    assert got == want
    want = Counter((r["message_id"], i, _canon(v)) for r in msgs
                   if values(r["payload"]) is not None for i, v in enumerate(values(r["payload"])))
    got = Counter((r.message_id, r.position, _canon(json.loads(r.element)))
                  for r in J.explode_json_batch_job(spark, path).collect())
    assert got == want
    want = {r["message_id"]: log_event(r["payload"]) for r in msgs}
    for r in J.log_events_job(spark, path).collect():
        ev, t, host, source, index, fields = want[r.message_id]
        assert (json.loads(r.event) if isinstance(ev, dict) else r.event) == ev
        assert (r.time, r.host, r.source, r["index"]) == (t, host, source, index)
        assert (json.loads(r.fields) if r.fields else None) == (json.loads(fields) if fields else None)


def test_udfs_account_for_every_row(spark, sf001):
    all_rows = rows(sf001, "json_messages")
    outcomes = Counter(r.outcome for r in J.failsafe_udf_job(spark, sf001).collect())
    assert sum(outcomes.values()) == len(all_rows)
    kept = J.text_udf_job(spark, sf001).collect()
    assert len(kept) == outcomes["ok"]
    assert all(json.loads(r.payload)["stage"] == "ingested" for r in kept)


def test_script_flat_map_and_quarantine(spark, sf001):
    msgs = distinct(rows(sf001, "json_messages"))
    want = Counter()
    for r in msgs:
        v = values(r["payload"])
        if v is None or any(not isinstance(x, dict) for x in v):
            continue
        for i, x in enumerate(v):
            want[(r["message_id"], i, json.dumps(flatten(x), sort_keys=True))] += 1
    got = Counter((r.message_id, r.position, json.dumps(json.loads(r.line), sort_keys=True))
                  for r in J.script_flat_map_job(spark, sf001).collect())
    assert got == want
    inp = [(r["message_id"], one_object(r["payload"])) for r in rows(sf001, "json_messages")
           if one_object(r["payload"]) is not None]
    keys = Counter(o.get("event_id") for _, o in inp if isinstance(o.get("event_id"), str))
    want = Counter()
    for m, o in inp:
        k = o.get("event_id") if isinstance(o.get("event_id"), str) else None
        want[(m, k, "no_key" if k is None else "repeated_key" if keys[k] > 1 else "ok")] += 1
    got = Counter((r.message_id, r.event_id, r.outcome) for r in J.quarantine_bad_keys_job(spark, sf001).collect())
    assert got == want


def test_combine_windows_hold_every_object(spark, sf001):
    res = J.combine_json_lines_job(spark, sf001).collect()
    n = sum(1 for r in distinct(rows(sf001, "json_messages")) if one_object(r["payload"]) is not None)
    assert sum(r.line_count for r in res) == n
    for r in res:
        assert len(json.loads("[" + r.combined + "]")) == r.line_count


def test_batched_delivery_laws(spark, sf001):
    sent = J.batched_event_delivery_job(spark, sf001).collect()
    total = len(distinct(rows(sf001, "json_messages")))
    assert sum(r.events for r in sent) == total
    assert all(1 <= r.events <= 10 for r in sent)
    assert len({r.batch_id for r in sent}) == len(sent)


def test_failing_script_fails_the_job(spark, tmp_path):
    from tablecourier.operators.udf import script_flat_map

    script = tmp_path / "broken.py"
    script.write_text("import sys\nsys.exit(3)\n")
    df = spark.createDataFrame([("1", '{"a":1}')], "message_id string, payload string")
    with pytest.raises(Exception, match="exited with 3"):
        script_flat_map(df, "payload", str(script), "message_id").collect()


def test_rejected_batches_come_back_with_status(spark, sf0001):
    from tablecourier.operators.delivery import delivery_counts, deliver_batches, rejected_events, render_log_event
    from tablecourier.operators.events import log_events

    def picky(body):
        return 503 if '"probe"' in body else 200

    rendered = render_log_event(log_events(spark.read.parquet(f"{sf0001}/json_messages.parquet")))
    sent = deliver_batches(rendered, 10, 4, picky)
    bad = rejected_events(sent, rendered).collect()
    counts = delivery_counts(sent).first()
    assert counts.batches_failed > 0 and all(r.status == 503 for r in bad)
    assert counts.events_failed == len(bad) and counts.events_sent + counts.events_failed == rendered.count()


def test_signature_counts_cover_single_value_documents(spark, sf0001):
    got = J.signature_counts_job(spark, sf0001).collect()
    want = sum(1 for r in distinct(rows(sf0001, "json_messages"))
               if values(r["payload"]) is not None and len(values(r["payload"])) == 1)
    assert sum(r.documents for r in got) == want
