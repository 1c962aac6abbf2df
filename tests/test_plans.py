"""Plan shape of every batch job: no pair-producing joins, one parse of the topic, pushed-down dump filters."""

from __future__ import annotations

import inspect

import pytest
from tidelog.plans import log_jobs, table_jobs, topic_jobs

# Jobs that land folders or run streams are checked elsewhere.
SKIP = {"demultiplex_by_table", "land_parsed_log", "quarantine_bad_records", "topic_simplify", "merge_changes_into_table", "replay_landed_log_by_date"}


def _jobs():
    for module in (topic_jobs, log_jobs, table_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in SKIP or name.endswith("_frame"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"]:
                yield name, fn


JOBS = dict(_jobs())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_pair_joins_and_parses_once(spark, small, name):
    plan = _plan(JOBS[name](spark, small))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert plan.count("parseJson") <= 1


def test_dump_filters_reach_the_scan(spark, small):
    plan = _plan(table_jobs.customer_order_summary(spark, small))
    assert "PushedFilters: [IsNotNull(dumped_at), EqualTo(dumped_at" in plan


def test_log_scans_read_only_needed_columns(spark, small):
    plan = _plan(log_jobs.guest_checkout_share(spark, small))
    assert "ReadSchema: struct<lsn:bigint,commit_ts:timestamp_ntz,op:string,id:bigint,customer_id:bigint>" in plan
