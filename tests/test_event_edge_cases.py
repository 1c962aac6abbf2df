"""Per-record event helpers on hand-written records covering the JSON edge cases."""

from __future__ import annotations

import json

import pytest

from tidelog.operators import events

# Made-up records for the test: (text, operation, table, image keys kept in the simplified event).
CASES = [
    ('{"op":"c","source":{"table":"t"},"after":{"id":1}}', "c", "t", ["after"]),
    ('{"op":"c","source":{"table":"t"},"before":null,"after":{"id":1}}', "c", "t", ["before", "after"]),
    ('{"op":"d","source":{"table":"t"},"before":{"id":1},"after":null}', "d", "t", ["before", "after"]),
    ('{"op":"x","source":{}}', "x", "unknown", []),
    ("{}", "unknown", "unknown", []),
    ('{"op":null,"source":{"table":null}}', "null", "null", []),
    ('{"op":7,"source":"x"}', "7", "unknown", []),
    ('{"op":{"a":1},"source":{"table":[1]}}', "", "", []),
    ("[1]", "unknown", "unknown", []),
    ("null", "unknown", "unknown", []),
    ('{"schema":{},"payload":{"op":"c"}}', "unknown", "unknown", []),
    ('{"op":"c","op":"d"}', "d", "unknown", []),
    ('{"op":"c"} x', "c", "unknown", []),
    ('  \n{"op":"u","source":{"table":"orders"}}', "u", "orders", []),
    ('{"op":"c"', None, None, None),
    ("{'op':'c'}", None, None, None),
    ("", None, None, None),
    (None, None, None, None),
]


@pytest.fixture(scope="module")
def topic(spark):
    rows = [(0, i, text) for i, (text, *_rest) in enumerate(CASES)]
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, value string")


def test_simplify_follows_the_text_rules(topic):
    out = {r.kafka_offset: r.simplified for r in events.simplify_events(topic, 1704067260000).collect()}
    for i, (text, op, table, images) in enumerate(CASES):
        if op is None:
            assert out[i] is None, text
            continue
        doc = json.loads(out[i])
        assert list(doc)[:3] == ["operation", "table", "timestamp"], text
        assert (doc["operation"], doc["table"], doc["timestamp"]) == (op, table, 1704067260000), text
        assert [k for k in doc if k in ("before", "after")] == images, text


def test_operation_and_table_labels(topic):
    ops = {r.kafka_offset: r.operation for r in events.event_operation(topic).collect()}
    tables = {r.kafka_offset: r.table_name for r in events.event_table(topic).collect()}
    for i, (text, op, table, _) in enumerate(CASES):
        assert ops[i] == (op if op is not None else "unknown"), text
        assert tables[i] == (table if table is not None else "unknown"), text


def test_serialize_round_trips_by_value(topic):
    out = {r.kafka_offset: r.text for r in events.serialize_events(topic).collect()}
    for i, (text, op, _t, _i) in enumerate(CASES):
        if op is None:
            assert out[i] == "null"
        else:
            first, _ = json.JSONDecoder().raw_decode(text.lstrip())
            assert json.loads(out[i]) == first


def test_snapshot_envelope_simplifies(spark):
    # A hand-written snapshot envelope and its simplified form at a fixed clock.
    envelope = (
        '{"before":null,"after":{"id":1,"customer_id":1,"order_date":1704067200000000,"total_amount":"100.50",'
        '"status":"COMPLETED"},"source":{"db":"postgres","schema":"public","table":"orders","lsn":0,'
        '"ts_ms":1704067200000},"op":"r","ts_ms":1704067200000}'
    )
    expected = {
        "operation": "r", "table": "orders", "timestamp": 1704067260000, "before": None,
        "after": {"customer_id": 1, "id": 1, "order_date": 1704067200000000, "status": "COMPLETED",
                  "total_amount": "100.50"},
    }
    topic = spark.createDataFrame([(0, 0, envelope)], "kafka_partition int, kafka_offset bigint, value string")
    (row,) = events.simplify_events(topic, 1704067260000).collect()
    assert json.loads(row.simplified) == expected


def test_no_shuffle_in_per_record_helpers(topic):
    for df in (events.parse_events(topic), events.simplify_events(topic, 0), events.image(topic, "after")):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        assert "Python" not in plan


def test_parse_runs_once_per_record(spark, small):
    from tidelog.operators.captured import captured_events
    from tidelog.sources.topic import read_topic

    df = captured_events(read_topic(spark, small))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1
