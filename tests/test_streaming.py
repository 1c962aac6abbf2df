"""Streams over several files, stopped and restarted, give the batch result."""

from __future__ import annotations

import json
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import topic_model as model
from tests.compare import diff, norm, rows_of
from tests.conftest import data_dir
from tidelog.sources.topic import TOPIC_SCHEMA, read_topic
from tidelog.streaming import warehouse
from tidelog.streaming.partials import read_partials
from tidelog.streaming.relay import AVAILABLE_NOW, run_until_drained, start_relay


@pytest.fixture(scope="module")
def split_topic(spark, small):
    """The small topic landed as one file per partition, so a stream sees several batches."""
    folder = tempfile.mkdtemp(prefix="topic-")
    topic = read_topic(spark, small)
    topic.repartition(6, "kafka_partition").write.parquet(f"{folder}/cdc_topic")
    return folder, topic


def _records(df):
    return Counter((r.kafka_partition, r.kafka_offset, r.value) for r in df.collect())


def test_relay_survives_stop_and_replayed_batch(spark, split_topic):
    folder, topic = split_topic
    work = tempfile.mkdtemp(prefix="relay-")
    out, ckpt = f"{work}/out", f"{work}/checkpoint"

    def stream():
        s = spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", "1").parquet(f"{folder}/cdc_topic")
        return s.where(F.col("value").isNotNull()).select("kafka_partition", "kafka_offset", "value")

    first = start_relay(stream(), out, ckpt, "1 seconds")
    import time

    deadline = time.time() + 60
    while time.time() < deadline and not (first.lastProgress and first.lastProgress["numInputRows"] > 0):
        time.sleep(0.5)
    first.stop()
    while first.isActive:
        time.sleep(0.2)
    time.sleep(1)
    run_until_drained(start_relay(stream(), out, ckpt, AVAILABLE_NOW))

    # Forget the last commit: the batch is replayed under the same id and must not be written twice.
    import os

    commits = sorted(int(n) for n in os.listdir(f"{ckpt}/commits") if n.isdigit())
    os.remove(f"{ckpt}/commits/{commits[-1]}")
    crc = f"{ckpt}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)
    run_until_drained(start_relay(stream(), out, ckpt, AVAILABLE_NOW))

    expected = _records(topic.where(F.col("value").isNotNull()))
    assert _records(spark.read.parquet(out)) == expected


def test_streaming_upsert_equals_batch_rebuild(spark, small):
    from tidelog.plans import stream_jobs, topic_jobs

    streamed = {r.id: (r.lsn, r.status, r.total_amount) for r in stream_jobs.streaming_upsert_current(spark, small).collect()}
    rebuilt = topic_jobs.rebuilt_orders(read_topic(spark, small))
    batch = topic_jobs.current_tables_from_topic(spark, small).where("table_name = 'orders'")
    lsns = {r.id: r.lsn for r in batch.collect()}
    assert {k: v[0] for k, v in streamed.items()} == lsns
    typed = {r.id: (r.status, r.total_amount) for r in rebuilt.collect()}
    assert {k: v[1:] for k, v in streamed.items()} == typed


def test_late_changes_reach_earlier_orders(spark, tmp_path):
    # Made-up changes of two orders, their items and a customer, in an order no log would have.
    def event(table, lsn, op, row):
        after = "null" if op == "d" else json.dumps(row)
        before = json.dumps({"id": row["id"]}) if op == "d" else "null"
        return f'{{"before":{before},"after":{after},"source":{{"db":"postgres","schema":"public","table":"{table}","lsn":{lsn}}},"op":"{op}"}}'

    order = {"customer_id": 7, "order_date": 0, "total_amount": "9.50", "status": "PENDING"}
    batches = [
        [event("orders", 1, "c", {"id": 1, **order}), event("orders", 2, "c", {"id": 2, **order}), "broken {", ""],
        [event("order_items", 5, "c", {"id": 3, "order_id": 1, "quantity": 2, "price": "1.25"})],
        [event("customers", 4, "u", {"id": 7, "name": "New", "email": "n@x"}), event("order_items", 9, "u", {"id": 3, "order_id": 2, "quantity": 3, "price": "1.25"})],
        [event("customers", 3, "c", {"id": 7, "name": "Old", "email": "o@x"}), event("order_items", 6, "u", {"id": 3, "order_id": 1, "quantity": 9, "price": "1.25"})],
        [event("customers", 8, "u", {"id": 7, "name": "New", "email": "n@x"}), event("orders", 10, "d", {"id": 1})],
    ]
    schema = "kafka_partition int, kafka_offset long, value string"
    seen = []
    for number, values in enumerate(batches):
        records = spark.createDataFrame([(0, 10 * number + i, v) for i, v in enumerate(values)], schema)
        for _ in range(2 if number == 2 else 1):  # the third batch runs twice, as after a stop
            warehouse.update_orders(spark, records, number, str(tmp_path))
        rows = warehouse.read_orders(spark, str(tmp_path)).collect()
        seen.append(sorted((r.order_id, r.customer_name, r.item_count, r.units, str(r.items_total)) for r in rows))
    none = (0, 0, "0.00")
    assert seen == [
        [(1, None, *none), (2, None, *none)],
        [(1, None, 1, 2, "2.50"), (2, None, *none)],
        [(1, "New", *none), (2, "New", 1, 3, "3.75")],
        [(1, "New", *none), (2, "New", 1, 3, "3.75")],
        [(2, "New", 1, 3, "3.75")],
    ]
    # The fourth batch came late and the last only touched the customer: neither writes order 2 again.
    written = {r.order_id for r in read_partials(spark, f"{tmp_path}/orders", first=4).collect()}
    assert written == {1}
    assert sorted(r.value for r in read_partials(spark, f"{tmp_path}/quarantine").collect()) == ["", "broken {"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_order_warehouse_matches_model(spark, scale):
    from tidelog.plans import stream_jobs

    base = data_dir(scale)
    got = rows_of(stream_jobs.order_warehouse(spark, base))
    want = Counter(tuple(norm(v) for v in row) for row in model.order_warehouse(model.load(base)))
    assert got == want, diff(got, want)


def test_cdc_relay_takes_the_snapshot_once(spark, small):
    from tidelog.plans import stream_jobs

    work = tempfile.mkdtemp(prefix="cdc-")
    topic_dir, ckpt = f"{work}/topic", f"{work}/checkpoint"
    for _ in range(2):
        q = stream_jobs.run_cdc_relay(spark, small, topic_dir, ckpt, trigger=AVAILABLE_NOW)
        run_until_drained(q)
    out = stream_jobs.read_relayed_topic(spark, topic_dir, ckpt)
    keys = Counter((r.table_name, r.id, r.lsn) for r in out.collect())
    assert max(keys.values()) == 1
    snap = sum(1 for k in keys if k[2] == stream_jobs.SNAPSHOT_LSN)
    from tidelog.sources.tables import FIRST_DUMP, read_dump

    expected = sum(read_dump(spark, small, t, FIRST_DUMP).count() for t in ("shop_customers", "shop_orders", "shop_order_items"))
    assert snap == expected


def test_stream_topic_reads_the_whole_table(spark, small):
    from tidelog.plans import stream_jobs

    streamed = stream_jobs.change_stream_source(spark, small)
    assert _records(streamed) == _records(read_topic(spark, small))
    timed = stream_jobs.monotonic_watermark(spark, small).select("kafka_partition", "kafka_offset", F.unix_millis("event_time").alias("ms"))
    expected = Counter()
    for r in model.load(small):
        at = model.get(model.parse(r["value"]), "source", "ts_ms")
        expected[r["kafka_partition"], r["kafka_offset"], at if isinstance(at, int) else None] += 1
    assert Counter(tuple(r) for r in timed.collect()) == expected
    assert any(at is None for _, _, at in expected)


def test_sinks_write_every_non_null_record_once(spark, small):
    from tidelog.plans import stream_jobs

    topic = read_topic(spark, small).where(F.col("value").isNotNull())
    assert Counter(r.value for r in stream_jobs.topic_sink(spark, small).collect()) == Counter(
        r.value for r in topic.collect()
    )
    assert _records(stream_jobs.resumable_relay(spark, small)) == _records(topic)


def test_cdc_relay_records_match_the_encoders(spark, small):
    from tidelog.plans import log_jobs, stream_jobs, table_jobs
    from tidelog.sources.tables import read_change_log

    relayed = stream_jobs.cdc_relay(spark, small)

    def body(text):
        doc = json.loads(text)
        doc.pop("ts_ms")  # the relay stamps its own clock here
        return json.dumps(doc, sort_keys=True)

    changes = {(r.id, r.lsn): body(r.value) for r in relayed.where("op != 'r' and table_name = 'orders'").collect()}
    log = read_change_log(spark, small).where(F.col("op").isin("c", "u", "d"))
    encoded = {(r.id, r.lsn): body(r.value) for r in log_jobs.encode_order_changes(log).collect()}
    assert changes == encoded

    snapshot = {(r.table_name, r.id): json.dumps(json.loads(r.value)["after"], sort_keys=True)
                for r in relayed.where("op = 'r'").collect()}
    images = {(r.table_name, r.id): json.dumps(json.loads(r.after), sort_keys=True)
              for r in table_jobs.multiplex_tables(spark, small).collect()}
    assert snapshot == images


@pytest.fixture(scope="module")
def folder_tables(spark, small):
    """The small topic landed as a folder of files, next to a table whose name starts alike."""
    folder = tempfile.mkdtemp(prefix="folders-")
    topic = read_topic(spark, small)
    topic.where("kafka_offset % 2 = 0").repartition(3).write.parquet(f"{folder}/cdc_topic.parquet")
    topic.limit(50).write.parquet(f"{folder}/cdc_topic_backup.parquet")
    return folder, topic


def test_stopped_jobs_go_on_with_new_files(spark, folder_tables, small):
    from tidelog.plans import stream_jobs as jobs

    folder, topic = folder_tables
    names = ["resumable_relay", "topic_sink", "stream_quality_counts", "change_counts_per_window", "streaming_upsert_current", "order_warehouse"]
    work = tempfile.mkdtemp(prefix="jobs-")
    for name in names:
        getattr(jobs, name)(spark, folder, folder=f"{work}/{name}").count()
    topic.where("kafka_offset % 2 = 1").write.mode("append").parquet(f"{folder}/cdc_topic.parquet")
    for name in names:
        resumed = getattr(jobs, name)(spark, folder, folder=f"{work}/{name}")
        assert Counter(resumed.collect()) == Counter(getattr(jobs, name)(spark, small).collect()), name
