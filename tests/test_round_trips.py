"""Exact round trips: what the engine encodes, it decodes back unchanged."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidelog.plans import log_jobs, topic_jobs
from tidelog.sources.tables import read_change_log
from tidelog.sources.topic import read_topic


def _as_topic(envelopes):
    return envelopes.select(
        F.lit("postgresql_cdc").alias("topic"),
        F.lit(0).alias("kafka_partition"),
        F.monotonically_increasing_id().alias("kafka_offset"),
        F.current_timestamp().alias("append_ts"),
        F.col("value"),
    )


def test_encoded_log_reconciles_with_itself(spark, medium):
    log = read_change_log(spark, medium)
    topic = _as_topic(log_jobs.encode_order_changes(log))
    assert topic_jobs.topic_log_reconcile_frame(topic, log).count() == 0


def test_typed_images_decode_the_encoded_log(spark, medium):
    log = read_change_log(spark, medium)
    topic = _as_topic(log_jobs.encode_order_changes(log))
    decoded = topic_jobs.topic_events(topic, tables=["orders"], columns=["after", "commit_ms", "tx_id"])
    from tidelog.functions.codec import millis_to_ntz
    from tidelog.operators.typed import order_image

    back = decoded.select("id", "lsn", "op", millis_to_ntz(F.col("commit_ms")).alias("commit_ts"),
                          *order_image(F.col("after"))[1:])
    # Images before the column was added carry no coupon_code, so it decodes as null there.
    added = F.col("commit_ts") > F.lit("2026-03-22 00:00:00").cast("timestamp_ntz")
    # Commit times travel as epoch milliseconds.
    from tidelog.functions.codec import ntz_to_millis

    want = log.select("id", "lsn", "op", millis_to_ntz(ntz_to_millis(F.col("commit_ts"))).alias("commit_ts"),
                      "customer_id", "order_date", "total_amount", "status",
                      F.when(added, F.col("coupon_code")).alias("coupon_code"))
    d_rows = want.where(F.col("op") == "d").select("id", "lsn", "op", "commit_ts")
    assert back.where(F.col("op") != "d").exceptAll(want.where(F.col("op") != "d")).count() == 0
    assert want.where(F.col("op") != "d").exceptAll(back.where(F.col("op") != "d")).count() == 0
    assert back.where(F.col("op") == "d").select("id", "lsn", "op", "commit_ts").exceptAll(d_rows).count() == 0


def test_decimal_text_round_trip(spark, small):
    from tidelog.plans import table_jobs

    out = table_jobs.decimal_as_string(spark, small)
    orders = spark.read.parquet(f"{small}/shop_orders.parquet")
    assert out.select("id", "dumped_at", "total_amount_back").exceptAll(
        orders.select("id", "dumped_at", F.col("total_amount").alias("total_amount_back"))
    ).count() == 0
    assert out.where(~F.col("total_amount_text").rlike(r"^-?[0-9]+\.[0-9]{2}$")).count() == 0


def test_topic_reconciles_with_decoded_log(spark, medium):
    topic, log = read_topic(spark, medium), read_change_log(spark, medium)
    assert topic_jobs.topic_log_reconcile_frame(topic, log).collect() == []
    # Made-up faults: one change altered, one lost, one that only the log has.
    altered, lost, added = log.where("op = 'u'").orderBy("lsn").limit(3).collect()
    rows = log.where(F.col("lsn") != lost.lsn).withColumn("status", F.when(F.col("lsn") == altered.lsn, "X").otherwise(F.col("status")))
    rows = rows.union(log.where(F.col("lsn") == added.lsn).withColumn("lsn", F.lit(5).cast("long")))
    issues = {(r.lsn, r.issue) for r in topic_jobs.topic_log_reconcile_frame(topic, rows).collect()}
    assert issues == {(altered.lsn, "different"), (lost.lsn, "missing_in_log"), (5, "missing_in_topic")}
