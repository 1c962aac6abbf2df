"""Topic jobs compared with the plain-Python model of the topic rules."""

from __future__ import annotations

import datetime as dt
import decimal
import re

import pytest
from pyspark.sql import functions as F

from tests import topic_model as model
from tests.compare import diff, norm, rows_of
from tests.conftest import data_dir
from tidelog.operators.typed import learned_images
from tidelog.plans import topic_jobs

CLOCK = 1704067260000


def _model_rows(counter, json_idx=()):
    import json
    from collections import Counter

    out = []
    for row, n in counter.items():
        row = list(row)
        for i in json_idx:
            if row[i] is not None:
                row[i] = model.compact(json.loads(row[i]))
        out.extend([tuple(norm(x) for x in row)] * n)
    return Counter(out)


CASES = {
    "topic_event_counts": (topic_jobs.topic_event_counts, model.topic_event_counts, ()),
    "event_operation": (topic_jobs.event_operation, model.event_operation, ()),
    "event_table": (topic_jobs.event_table, model.event_table, ()),
    "after_images": (topic_jobs.after_images, model.after_images, ("after",)),
    "before_images": (topic_jobs.before_images, model.before_images, ("before",)),
    "schema_change_passthrough": (topic_jobs.schema_change_passthrough, model.order_shapes, ()),
    "topic_replay": (topic_jobs.topic_replay, model.replay, ()),
    "parse_events": (topic_jobs.parse_events, model.parse_events, ("parsed",)),
    "quarantine_bad_records": (topic_jobs.quarantine_bad_records, model.quarantine, ()),
    "table_filter": (topic_jobs.table_filter, model.table_filter, ()),
    "exactly_once_delivery": (topic_jobs.exactly_once_delivery, model.exactly_once, ()),
    "current_tables_from_topic": (topic_jobs.current_tables_from_topic, model.current_tables, ("row_json",)),
    "topic_compaction": (topic_jobs.topic_compaction, model.topic_compaction, ()),
    "customer_email_history": (topic_jobs.customer_email_history, model.email_history, ()),
    "out_of_order_changes": (topic_jobs.out_of_order_changes, model.out_of_order, ()),
    "hot_keys": (topic_jobs.hot_keys, model.hot_keys, ()),
    "transaction_assembly": (topic_jobs.transaction_assembly, model.transactions, ()),
    "late_records": (topic_jobs.late_records, model.late_records, ()),
    "item_changes_with_order_version": (topic_jobs.item_changes_with_order_version, model.item_versions, ()),
    "event_conflicts": (topic_jobs.event_conflicts, model.conflicts, ()),
    "typed_order_images": (topic_jobs.typed_order_images, model.typed_orders, ()),
    "rebuilt_foreign_key_check": (topic_jobs.rebuilt_foreign_key_check, model.orphans, ()),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_topic_job_matches_model(spark, name, scale):
    base = data_dir(scale)
    job, expected_of, json_cols = CASES[name]
    got = rows_of(job(spark, base), json_cols)
    want = _model_rows(expected_of(model.load(base)))
    if name == "hot_keys":
        got = _round_share(got)
        want = _round_share(want)
    assert got == want, diff(got, want)


def test_new_columns_come_through_typed(spark):
    # Made-up images: the second has a column that the first lacks.
    texts = ['{"id":1,"status":"A"}', '{"id":2,"status":null,"weight":2.5,"tags":["x"]}']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "lsn long, text string").select("lsn", F.parse_json("text").alias("after"))
    got = learned_images(rows, "after")
    assert [tuple(r) for r in got.select("lsn", "id", "status", "weight", "tags").orderBy("lsn").collect()] == [
        (0, 1, "A", None, None),
        (1, 2, None, decimal.Decimal("2.5"), ["x"]),
    ]


def test_learned_order_images_hold_the_listed_columns(spark, small):
    fixed = topic_jobs.schema_change_passthrough(spark, small).select("lsn", "op", "id", "status", "coupon_code")
    learned = topic_jobs.schema_change_passthrough(spark, small, learned=True).select(fixed.columns)
    assert rows_of(fixed) == rows_of(learned)


def test_replay_of_the_landed_log_reads_only_its_folders(spark, small, tmp_path):
    def replay(first, last):
        days = [dt.date(2026, 3, day) for day in (first, last)]
        return topic_jobs.replay_landed_log_by_date(spark, small, "orders", *days, folder=f"{tmp_path}/log")

    week = replay(16, 22)
    plan = week._jdf.queryExecution().executedPlan().toString()
    filters = re.search(r"PartitionFilters: (.*?), PushedFilters", plan)[1]
    assert "table_name" in filters and "commit_date" in filters
    assert rows_of(replay(16, 18)) + rows_of(replay(19, 22)) == rows_of(week)
    log = topic_jobs.land_parsed_log(spark, small).where("table_name = 'orders'").select(week.columns)
    assert rows_of(replay(1, 31)) == rows_of(log)
    assert rows_of(week) == rows_of(log.where("commit_date between '2026-03-16' and '2026-03-22'"))


def _round_share(counter):
    from collections import Counter

    return Counter(tuple(round(x, 6) if isinstance(x, float) else x for x in row) for row in counter.elements())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_simplify_events_matches_model(spark, scale):
    base = data_dir(scale)
    got = rows_of(topic_jobs.simplify_events(spark, base, CLOCK), ("simplified",))
    want = _model_rows(model.simplify_events(model.load(base), CLOCK), (2,))
    assert got == want, diff(got, want)
