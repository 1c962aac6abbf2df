"""Laws and error bounds of the topic jobs that have no exact expected-result SQL."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import topic_model as model
from tests.compare import diff, norm, rows_of
from tests.conftest import data_dir
from tidelog.operators.captured import captured_events
from tidelog.plans import stream_jobs, table_jobs, topic_jobs
from tidelog.sources.tables import LATER_DUMP, read_dump
from tidelog.sources.topic import read_topic


def _as_rows(counter):
    return Counter(tuple(norm(x) for x in row) for row in counter.elements())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_schema_drift_matches_model(spark, scale):
    base = data_dir(scale)
    got = rows_of(topic_jobs.schema_drift_report(spark, base))
    want = _as_rows(model.schema_drift(model.load(base)))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_signups_match_model(spark, scale):
    base = data_dir(scale)
    got = rows_of(topic_jobs.customer_signups_daily(spark, base))
    want = _as_rows(model.signups_daily(model.load(base)))
    assert got == want, diff(got, want)


def test_window_counts_stream_equals_model(spark, small):
    got = rows_of(stream_jobs.change_counts_per_window(spark, small))
    want = _as_rows(model.window_counts(model.load(small)))
    assert got == want, diff(got, want)


def test_approx_distinct_keys_within_five_percent(spark, medium):
    got = {(r.table_name, r.day): (r.events, r.approx_keys) for r in topic_jobs.approx_distinct_changed_keys(spark, medium).collect()}
    ev = captured_events(read_topic(spark, medium), ops=["c", "u", "d"])
    exact = ev.groupBy("table_name", F.date_from_unix_date(F.floor(F.col("commit_ms") / 86400000).cast("int")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("id").alias("keys")
    )
    for r in exact.collect():
        events, approx = got[(r.table_name, r.day)]
        assert events == r.events
        assert abs(approx - r["keys"]) <= 0.05 * r["keys"]
    assert len(got) == exact.count()


def _rank_ok(values, q, answer):
    values = sorted(values)
    n = len(values)
    below = sum(1 for v in values if v < answer)
    upto = sum(1 for v in values if v <= answer)
    target = q * n
    return below - 0.01 * n <= target <= upto + 0.01 * n


def test_amount_quantiles_within_rank_error(spark, medium):
    orders = read_dump(spark, medium, "shop_orders", LATER_DUMP)
    values = {}
    for r in orders.select("status", F.col("total_amount").cast("double").alias("v")).collect():
        values.setdefault(r.status, []).append(r.v)
    for r in table_jobs.approx_amount_quantiles(spark, medium).collect():
        assert r.orders == len(values[r.status])
        for q, answer in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values[r.status], q, answer)


def test_lag_quantiles_within_rank_error(spark, medium):
    rows = model.load(medium)
    lags = {}
    for e in model.captured(rows):
        if e["op"] in ("c", "u", "d") and isinstance(e["commit_ms"], int):
            lags.setdefault(e["table_name"], []).append(int(e["append_ts"].timestamp() * 1000) - e["commit_ms"])
    for r in topic_jobs.replication_lag_quantiles(spark, medium).collect():
        assert r.events == len(lags[r.table_name])
        assert r.max_lag_ms == max(lags[r.table_name])
        for q, answer in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            assert _rank_ok(lags[r.table_name], q, answer)


def test_landed_log_and_demultiplexed_topic_hold_each_event_once(spark, small):
    events = model.distinct(model.captured(model.load(small)))
    keys = Counter((e["table_name"], e["id"], e["lsn"], e["op"]) for e in events)
    landed = Counter((r.table_name, r.id, r.lsn, r.op) for r in topic_jobs.land_parsed_log(spark, small).collect())
    split = Counter((r.table_name, r.id, r.lsn, r.op) for r in topic_jobs.demultiplex_by_table(spark, small).collect())
    assert landed == keys
    assert split == keys


def test_typed_customer_images_keep_text(spark, small):
    got = {(r.id, r.lsn): (r.op, r.name, r.email) for r in topic_jobs.typed_customer_images(spark, small).collect()}
    want = {}
    for e in model.distinct(model.captured(model.load(small))):
        if e["table_name"] == "customers":
            after = e["after"] if isinstance(e["after"], dict) else {}
            want[(e["id"], e["lsn"])] = (e["op"], after.get("name"), after.get("email"))
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_dump_reconcile_matches_model(spark, scale):
    import pyarrow.parquet as pq

    base = data_dir(scale)
    dump = pq.read_table(f"{base}/shop_orders.parquet").to_pylist()
    got = rows_of(topic_jobs.dump_reconcile(spark, base))
    want = _as_rows(model.reconcile(model.load(base), dump))
    assert got == want, diff(got, want)


def test_topic_simplify_keeps_parseable_records_with_their_labels(spark, small):
    import json

    rows = model.load(small)
    want = Counter()
    for r in rows:
        e = model.parse(r["value"])
        if e is model.MISSING:
            continue
        before = model.get(e, "before")
        after = model.get(e, "after")
        want[(r["kafka_partition"], r["kafka_offset"], model.text(model.get(e, "op")),
              model.text(model.get(e, "source", "table")),
              None if before is model.MISSING else model.compact(before),
              None if after is model.MISSING else model.compact(after))] += 1
    got = Counter()
    for r in topic_jobs.topic_simplify(spark, small, 1704067260000).collect():
        assert r.timestamp == 1704067260000
        got[(r.kafka_partition, r.kafka_offset, r.operation, r.table_name,
             None if r.before is None else model.compact(json.loads(r.before)),
             None if r.after is None else model.compact(json.loads(r.after)))] += 1
    assert got == want
