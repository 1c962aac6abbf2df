"""Windows over blocks of a key equal windows over the key, however many blocks there are."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidelog.operators import sequence

# Made-up rows: key 0 is hot; values repeat and may be null.
ROWS = st.lists(
    st.tuples(
        st.one_of(st.just(0), st.integers(1, 4)),
        st.one_of(st.none(), st.integers(-3, 3)),
        st.booleans(),
    ),
    min_size=1,
    max_size=60,
)


def _frame(spark, rows):
    data = [(k, i, v, m) for i, (k, v, m) in enumerate(rows)]
    return spark.createDataFrame(data, "k long, pos long, v long, m boolean")


def _expected(df):
    w = Window.partitionBy("k").orderBy("pos")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return {
        (r.k, r.pos): tuple(r)[4:]
        for r in df.select(
            "k", "pos", "v", "m",
            F.lag("v").over(w).alias("prev_v"),
            F.lead("v").over(w).alias("next_v"),
            F.max("v").over(before).alias("prior_max_v"),
            F.last(F.when(F.col("m"), F.struct("v")), ignorenulls=True).over(before).getField("v").alias("last_v"),
            F.row_number().over(w).alias("n"),
        ).collect()
    }


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, parts=st.integers(1, 7))
def test_steps_match_windows(spark, rows, parts):
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        df = _frame(spark, rows)
        found = sequence.with_prev(df, ["k"], ["pos"], ["v"])
        found = sequence.with_next(found, ["k"], ["pos"], ["v"])
        found = sequence.with_prior_max(found, ["k"], ["pos"], "v")
        found = sequence.with_prior_last(found, ["k"], ["pos"], F.col("m"), ["v"])
        found = sequence.with_row_number(found, ["k"], ["pos"], "n")
        got = {(r.k, r.pos): (r.prev_v, r.next_v, r.prior_max_v, r.last_v, r.n) for r in found.collect()}
        assert got == _expected(df)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_changed_values_keeps_first_and_changes(spark):
    # Made-up history: the guest row (1) is touched often without changing its value.
    rows = [(1, i, "g@x") for i in range(30)] + [(2, 1, "a"), (2, 2, "b"), (2, 3, "b"), (2, 4, None), (2, 5, None)]
    df = spark.createDataFrame(rows, "id long, lsn long, email string")
    got = sorted(tuple(r) for r in sequence.changed_values(df, ["id"], "lsn", "email").collect())
    assert got == [(1, 0, "g@x", 1), (2, 1, "a", 1), (2, 2, "b", 2), (2, 4, None, 3)]


def test_hot_key_is_split_across_tasks(spark):
    # Made-up rows: key 0 holds 90% of them.
    rows = spark.range(0, 9000).select(F.lit(0).cast("long").alias("k"), F.col("id").alias("pos"))
    rest = spark.range(9000, 10000).select((F.col("id") % 50 + 1).alias("k"), F.col("id").alias("pos"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that small partitions stay apart
    try:
        numbered = sequence.with_row_number(rows.unionByName(rest), ["k"], ["pos"], "n")
        hot = numbered.where("k = 0").select(F.spark_partition_id().alias("task"), "n").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    tasks = Counter(r.task for r in hot)
    assert len(tasks) >= 5
    assert max(tasks.values()) <= 0.4 * 9000
    assert sorted(r.n for r in hot) == list(range(1, 9001))


def test_order_by_time_and_rows_without_a_key(spark):
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(None if i % 2 else "a", start + dt.timedelta(minutes=i), i) for i in range(40)]
    df = spark.createDataFrame(rows, "k string, at timestamp, v int")
    got = {r.v: r.prev_v for r in sequence.with_prev(df, ["k"], ["at"], ["v"]).collect()}
    assert got == {i: i - 2 if i >= 2 else None for i in range(40)}


def test_no_python_in_the_plan(spark):
    found = sequence.with_next(_frame(spark, [(1, 2, True)]), ["k"], ["pos"], ["v"])
    assert "Python" not in found._jdf.queryExecution().toString()
    assert "Arrow" not in found._jdf.queryExecution().toString()
