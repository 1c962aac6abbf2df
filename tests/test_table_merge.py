"""Merging batches of changes into one target, and decoding and comparing values exactly."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidelog.functions.codec import text_to_decimal
from tidelog.operators.tables import live_rows, merge_changes
from tidelog.plans import table_jobs


def test_repeated_and_older_batches_change_nothing(spark):
    rows = [(1, "a", None, False), (2, "b", 20, False), (3, "c", None, False)]
    target = spark.createDataFrame(rows, "id long, status string, last_lsn long, deleted boolean")
    batch = spark.createDataFrame([(1, 30, "u", "x"), (4, 31, "c", "y"), (3, 32, "d", None)], "id long, lsn long, op string, status string")
    older = spark.createDataFrame([(2, 10, "u", "old"), (1, 5, "d", None)], batch.schema)
    expected = [(1, "x", 30), (2, "b", 20), (4, "y", 31)]
    merged = merge_changes(target, batch, "id", ["status"])
    for again in (merged, merge_changes(merged, batch, "id", ["status"]), merge_changes(merged, older, "id", ["status"])):
        assert sorted(map(tuple, live_rows(again).collect())) == expected


def test_a_deleted_row_stays_deleted_when_its_first_batch_runs_again(spark):
    target = spark.createDataFrame([], "id long, status string, last_lsn long, deleted boolean")
    created = spark.createDataFrame([(1, 10, "c", "x"), (2, 11, "c", "y")], "id long, lsn long, op string, status string")
    deleted = spark.createDataFrame([(1, 20, "d", None)], created.schema)
    merged = target
    for batch in (created, deleted, created, deleted, created):
        merged = merge_changes(merged, batch, "id", ["status"])
    assert [tuple(r) for r in live_rows(merged).collect()] == [(2, "y", 11)]


def test_merging_again_into_the_same_folder_changes_nothing(spark, small, tmp_path):
    first, again = ({tuple(r) for r in table_jobs.merge_changes_into_table(spark, small, folder=f"{tmp_path}/orders").collect()} for _ in range(2))
    assert first == again


def test_decimals_that_do_not_fit_are_null(spark):
    texts = ["1.005", "1.00", "100.50", "-3", "123456789.00", "x", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(text_to_decimal(F.col("t")).cast("string")).collect()
    assert [r[0] for r in rows] == [None, "1.00", "100.50", "-3.00", None, None, None]
