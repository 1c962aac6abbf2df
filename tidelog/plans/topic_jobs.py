"""Jobs over the landed change topic (``cdc_topic``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog import session
from tidelog.functions.codec import millis_to_instant, millis_to_ntz, utc_date_of_millis
from tidelog.functions.json import compact_json
from tidelog.operators import events as ev_ops
from tidelog.operators import monitoring
from tidelog.operators.capture import compare_versions
from tidelog.operators.captured import FIRST_APPENDED, topic_events
from tidelog.operators.sequence import changed_values, with_prior_last
from tidelog.operators.state import current_state
from tidelog.operators.tables import orphans
from tidelog.operators.typed import customer_image, has_field, is_object, learned_images, order_image
from tidelog.sources.tables import LATER_DUMP, ORDER_IMAGE_COLUMNS, read_change_log, read_dump
from tidelog.sources.topic import read_topic
from tidelog.streaming.folders import exists
from tidelog.streaming.sinks import write_partitioned

# Processing clock used by the simplify jobs when none is given: 2026-03-30 00:00:00 UTC.
DEFAULT_CLOCK_MS = 1774828800000


def _topic(spark: SparkSession, base: str) -> DataFrame:
    session.prepare(spark)
    return read_topic(spark, base)


def topic_event_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct change events per captured table and operation (the relay's manual check)."""
    events = topic_events(_topic(spark, base), columns=[])
    return events.groupBy("table_name", F.col("op").alias("operation")).agg(F.count(F.lit(1)).alias("events"))


def parse_events(spark: SparkSession, base: str) -> DataFrame:
    return ev_ops.parse_events(_topic(spark, base))


def event_operation(spark: SparkSession, base: str) -> DataFrame:
    return ev_ops.event_operation(_topic(spark, base))


def event_table(spark: SparkSession, base: str) -> DataFrame:
    return ev_ops.event_table(_topic(spark, base))


def after_images(spark: SparkSession, base: str) -> DataFrame:
    return ev_ops.image(_topic(spark, base), "after")


def before_images(spark: SparkSession, base: str) -> DataFrame:
    return ev_ops.image(_topic(spark, base), "before")


def simplify_events(spark: SparkSession, base: str, clock_ms: int = DEFAULT_CLOCK_MS) -> DataFrame:
    return ev_ops.simplify_events(_topic(spark, base), clock_ms)


def serialize_events(spark: SparkSession, base: str) -> DataFrame:
    return ev_ops.serialize_events(_topic(spark, base))


def typed_order_images(spark: SparkSession, base: str) -> DataFrame:
    """Order change events decoded into typed rows with position, transaction and commit time."""
    cols = ["tx_id", "commit_ms", "before", "after"]
    events = topic_events(_topic(spark, base), tables=["orders"], columns=cols)
    return events.select(
        "lsn",
        "tx_id",
        "op",
        millis_to_ntz(F.col("commit_ms")).alias("commit_ts"),
        F.try_variant_get("before", "$.id", "bigint").alias("before_id"),
        *order_image(F.col("after")),
    )


def typed_customer_images(spark: SparkSession, base: str) -> DataFrame:
    """Customer change events decoded into typed rows; text is kept exactly as sent."""
    events = topic_events(_topic(spark, base), tables=["customers"], columns=["commit_ms", "after"])
    img = customer_image(F.col("after"))
    return events.select(
        "lsn",
        "op",
        millis_to_ntz(F.col("commit_ms")).alias("commit_ts"),
        F.col("id"),
        *img[1:],
    )


def schema_change_passthrough(spark: SparkSession, base: str, learned: bool = False) -> DataFrame:
    """Order events read into one typed shape, whether or not their image has coupon_code.

    With ``learned`` the shape comes from the images themselves, so columns that
    nobody has listed yet come through typed.
    """
    events = topic_events(_topic(spark, base), tables=["orders"], columns=["after"])
    with_after = events.where(is_object(F.col("after")))
    if learned:
        return learned_images(session.materialize(with_after.select("lsn", "op", "after")), "after")
    return with_after.select(
        "lsn",
        "op",
        *order_image(F.col("after")),
        has_field(F.col("after"), "coupon_code").alias("has_coupon_field"),
    )


def current_tables_from_topic(spark: SparkSession, base: str) -> DataFrame:
    """Current customers, orders and order items rebuilt from the topic, arrival order aside."""
    events = topic_events(_topic(spark, base), columns=["after"])
    rows = events.select("table_name", "id", "lsn", "op", compact_json(F.col("after")).alias("row_json"))
    current = current_state(rows, ["table_name", "id"], columns=["lsn", "row_json"])
    return current.select("table_name", "id", "lsn", "row_json")


def land_parsed_log_frame(topic: DataFrame) -> DataFrame:
    """The parsed, deduplicated change log in its landed layout."""
    events = topic_events(topic, columns=["tx_id", "commit_ms", "before", "after"])
    return events.select(
        "table_name",
        utc_date_of_millis(F.col("commit_ms")).alias("commit_date"),
        "lsn",
        "tx_id",
        "op",
        "id",
        "commit_ms",
        F.when(~F.is_variant_null("before"), compact_json(F.col("before"))).alias("before"),
        F.when(~F.is_variant_null("after"), compact_json(F.col("after"))).alias("after"),
    )


def customer_email_history_frame(topic: DataFrame) -> DataFrame:
    events = topic_events(topic, tables=["customers"], columns=["commit_ms", "after"])
    with_after = events.where(is_object(F.col("after"))).select(
        "id", "lsn", F.try_variant_get("after", "$.email", "string").alias("email"), "commit_ms"
    )
    kept = changed_values(with_after, ["id"], "lsn", "email")
    return kept.select(
        "id",
        "lsn",
        "email",
        millis_to_instant(F.col("commit_ms")).alias("changed_at"),
        F.col("version").cast("int").alias("version"),
    )


def customer_email_history(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's email address changes, in log order, one row per new address."""
    return customer_email_history_frame(_topic(spark, base))


def first_appended_events(topic: DataFrame, columns=("append_ts",)) -> DataFrame:
    return topic_events(topic, keep=FIRST_APPENDED, columns=list(columns))


# --- filters, delivery and replay -------------------------------------------------

def table_filter(spark: SparkSession, base: str) -> DataFrame:
    """Records of postgres.public customers and orders; everything else dropped."""
    return monitoring.table_filter(_topic(spark, base), ["public.customers", "public.orders"])


def exactly_once_delivery(spark: SparkSession, base: str) -> DataFrame:
    """Redelivered copies removed: one record per event identity, the first appended."""
    return monitoring.exactly_once(_topic(spark, base))


def topic_replay(spark: SparkSession, base: str, max_messages: int | None = 1000) -> DataFrame:
    """The topic from the beginning in topic order, capped at ``max_messages`` records."""
    return monitoring.replay(_topic(spark, base), max_messages)


def topic_partition_stats(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.partition_stats(_topic(spark, base))


def late_records(spark: SparkSession, base: str, threshold_ms: int = 3_600_000) -> DataFrame:
    return monitoring.late_records(_topic(spark, base), threshold_ms)


# --- volumes, lag and structure ------------------------------------------------------

def hot_keys(spark: SparkSession, base: str, top: int = 20) -> DataFrame:
    return monitoring.hot_keys(topic_events(_topic(spark, base), columns=[]), top)


def approx_distinct_changed_keys(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.approx_changed_keys(_topic(spark, base))


def replication_lag_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.lag_quantiles(_topic(spark, base))


def transaction_assembly(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.transactions(topic_events(_topic(spark, base), columns=["tx_id", "commit_ms"]))


def schema_drift_report(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.schema_drift(topic_events(_topic(spark, base), columns=["commit_ms", "after"]))


def event_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.conflicts(_topic(spark, base))


def out_of_order_changes(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.out_of_order(first_appended_events(_topic(spark, base), ["append_ts", "kafka_partition", "kafka_offset"]))


def customer_signups_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day: customer sign-ups, profile edits, and touches of the guest account (id 1)."""
    events = topic_events(_topic(spark, base), tables=["customers"], columns=["commit_ms"], ops=["c", "u"])
    day = utc_date_of_millis(F.col("commit_ms"))
    is_update = F.col("op") == F.lit("u")
    guest = F.col("id").eqNullSafe(F.lit(1))
    return events.groupBy(day.alias("day")).agg(
        F.count(F.when(F.col("op") == F.lit("c"), 1)).alias("signups"),
        F.count(F.when(is_update & ~guest, 1)).alias("profile_edits"),
        F.count(F.when(is_update & guest, 1)).alias("guest_touches"),
    )


# --- current state from the topic ------------------------------------------------------

def topic_compaction(spark: SparkSession, base: str) -> DataFrame:
    """The topic as a compacted topic keeps it: latest record per row key, deletes removed."""
    events = topic_events(_topic(spark, base), columns=["kafka_partition", "kafka_offset", "value"])
    current = current_state(events, ["table_name", "id"], columns=["kafka_partition", "kafka_offset", "value"])
    return current.select("table_name", "id", "kafka_partition", "kafka_offset", "value")


def rebuilt_orders(topic: DataFrame) -> DataFrame:
    """Current orders rebuilt from topic events, typed."""
    events = topic_events(topic, tables=["orders"], columns=["after"])
    current = current_state(events, ["table_name", "id"], columns=["lsn", "after"])
    return current.select("id", *order_image(F.col("after"))[1:])


def dump_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Ids where orders rebuilt from the topic disagree with the later dump."""
    rebuilt = rebuilt_orders(_topic(spark, base))
    dump = read_dump(spark, base, "shop_orders", LATER_DUMP).select("id", *ORDER_IMAGE_COLUMNS)
    diff = compare_versions(rebuilt, dump, ["id"], ORDER_IMAGE_COLUMNS)
    issue = (
        F.when(F.col("op") == "c", F.lit("missing_in_topic"))
        .when(F.col("op") == "d", F.lit("missing_in_dump"))
        .otherwise(F.lit("different"))
    )
    return diff.select("id", issue.alias("issue"))


def rebuilt_foreign_key_check(spark: SparkSession, base: str) -> DataFrame:
    """Current order items whose order, and orders whose customer, no longer exist."""
    events = topic_events(_topic(spark, base), columns=["after"])
    current = current_state(events, ["table_name", "id"], columns=["lsn", "after"])
    current = session.materialize(
        current.select(
            "table_name",
            "id",
            F.try_variant_get("after", "$.order_id", "bigint").alias("order_id"),
            F.try_variant_get("after", "$.customer_id", "bigint").alias("customer_id"),
        )
    )

    def check(table: str, ref: str, parent: str, rule: str) -> DataFrame:
        child = current.where((F.col("table_name") == table) & F.col(ref).isNotNull())
        parents = current.where(F.col("table_name") == parent).select(F.col("id").alias(ref))
        missing = orphans(child, ref, parents)
        return missing.select("table_name", "id", F.lit(rule).alias("rule"), F.col(ref).alias("missing_id"))

    items = check("order_items", "order_id", "orders", "foreign_key_order_id")
    orders = check("orders", "customer_id", "customers", "foreign_key_customer_id")
    return items.unionByName(orders)


def item_changes_with_order_version(spark: SparkSession, base: str) -> DataFrame:
    """Each order item change with the version of its order current at that position."""
    events = topic_events(_topic(spark, base), tables=["orders", "order_items"], columns=["after"])
    is_item = F.col("table_name") == F.lit("order_items")
    # One projection gives both kinds of rows, so the topic is parsed once.
    both = events.where(~is_item | F.col("op").isin("r", "c", "u")).select(
        F.when(is_item, F.try_variant_get("after", "$.order_id", "bigint")).otherwise(F.col("id")).alias("order_key"),
        F.col("lsn"),
        F.when(is_item, F.lit(1)).otherwise(F.lit(0)).alias("kind"),
        F.when(is_item, F.col("id")).alias("item_id"),
        F.col("op"),
        F.when(is_item, F.try_variant_get("after", "$.quantity", "int")).alias("quantity"),
        F.when(is_item, F.try_variant_get("after", "$.price", "string").try_cast("decimal(10,2)")).alias("price"),
        F.when(~is_item & (F.col("op") != "d"), F.try_variant_get("after", "$.status", "string")).alias("version_status"),
    )
    # Versions sort before items at an equal position, so "not above" includes them.
    scanned = with_prior_last(
        both, ["order_key"], ["lsn", "kind", "item_id"], F.col("kind") == 0, ["lsn", "version_status"], prefix="order_"
    )
    out = scanned.where(F.col("kind") == 1)
    # Items without an order id have no version.
    has_key = F.col("order_key").isNotNull()
    return out.select(
        "item_id",
        F.col("lsn").alias("item_lsn"),
        "op",
        F.col("order_key").alias("order_id"),
        "quantity",
        "price",
        F.when(has_key, F.col("order_lsn")).alias("order_lsn"),
        F.when(has_key, F.col("order_version_status")).alias("order_status"),
    )


# --- landed outputs ---------------------------------------------------------------------

def demultiplex_by_table(spark: SparkSession, base: str) -> DataFrame:
    """Distinct events split into one folder per source table; returns all folders read back."""
    events = topic_events(_topic(spark, base), columns=["value"])
    path = session.work_folder(spark, "demultiplex")
    write_partitioned(events.select("table_name", "id", "lsn", "op", "value"), path, ["table_name"], ["id", "lsn"])
    back = spark.read.parquet(path)
    return back.select("table_name", "id", "lsn", "op", "value")


def land_parsed_log(spark: SparkSession, base: str) -> DataFrame:
    """Land the parsed, deduplicated log partitioned by table and commit date; returns it read back."""
    log = land_parsed_log_frame(_topic(spark, base))
    path = session.work_folder(spark, "parsed-log")
    write_partitioned(log, path, ["table_name", "commit_date"], ["id", "lsn"])
    back = spark.read.parquet(path)
    return back.select("table_name", "commit_date", "lsn", "tx_id", "op", "id", "commit_ms", "before", "after")


def replay_landed(spark: SparkSession, path: str, table: str, first: dt.date, last: dt.date) -> DataFrame:
    """One table's changes from ``first`` to ``last``, read from those folders of the landed log alone."""
    log = spark.read.parquet(path).where((F.col("table_name") == table) & F.col("commit_date").between(first, last))
    return log.select("commit_date", "lsn", "tx_id", "op", "id", "before", "after")


def replay_landed_log_by_date(
    spark: SparkSession,
    base: str,
    table: str = "orders",
    first: dt.date = dt.date(2026, 3, 16),
    last: dt.date = dt.date(2026, 3, 22),
    folder: str | None = None,
) -> DataFrame:
    """Replay a table's changes of some commit dates from the log landed in ``folder``.

    A folder without a log gets it first; later replays read what is there.
    """
    path = folder or session.work_folder(spark, "parsed-log")
    if not exists(spark, f"{path}/_SUCCESS"):
        write_partitioned(land_parsed_log_frame(_topic(spark, base)), path, ["table_name", "commit_date"], ["id", "lsn"])
    return replay_landed(spark, path, table, first, last)


def quarantine_bad_records(spark: SparkSession, base: str) -> DataFrame:
    """Route records that are not change envelopes to a quarantine table with a reason.

    One pass writes both routes (``route=quarantine`` and ``route=pass``);
    passing records keep their topic columns unchanged.
    """
    checked = ev_ops.with_quarantine_reason(_topic(spark, base))
    route = F.when(F.col("reason").isNull(), F.lit("pass")).otherwise(F.lit("quarantine"))
    out = checked.select("topic", *ev_ops.POSITION, "append_ts", "value", "reason", route.alias("route"))
    path = session.work_folder(spark, "quarantine")
    write_partitioned(out, path, ["route"])
    bad = spark.read.parquet(path).where(F.col("route") == "quarantine")
    return bad.select(*ev_ops.POSITION, "append_ts", "value", "reason")


def topic_simplify(spark: SparkSession, base: str, clock_ms: int = DEFAULT_CLOCK_MS) -> DataFrame:
    """Consume the topic: simplified events to one folder, unparseable records to a quarantine folder."""
    parsed = ev_ops.parse(_topic(spark, base))
    e = F.col("event")
    ok = e.isNotNull()
    rows = parsed.select(
        *ev_ops.POSITION,
        F.when(ok, ev_ops.operation_of(e)).alias("operation"),
        F.when(ok, ev_ops.table_of(e)).alias("table_name"),
        F.when(ok, F.lit(clock_ms).cast("bigint")).alias("timestamp"),
        compact_json(F.try_variant_get(e, "$.before", "variant")).alias("before"),
        compact_json(F.try_variant_get(e, "$.after", "variant")).alias("after"),
        F.when(~ok, F.col("value")).alias("raw"),
        F.when(ok, F.lit("simplified")).otherwise(F.lit("quarantine")).alias("route"),
    )
    path = session.work_folder(spark, "simplified")
    write_partitioned(rows, path, ["route"])
    good = spark.read.parquet(path).where(F.col("route") == "simplified")
    return good.select(*ev_ops.POSITION, "operation", "table_name", "timestamp", "before", "after")


# --- reconciliation of the topic with the decoded log -------------------------------------------

def current_customers_frame(topic: DataFrame) -> DataFrame:
    events = topic_events(topic, tables=["customers"], columns=["after"])
    current = current_state(events, ["table_name", "id"], columns=["lsn", "after"])
    return current.select("id", *customer_image(F.col("after"))[1:], "lsn")


def current_customers_from_topic(spark: SparkSession, base: str) -> DataFrame:
    """Current customers rebuilt from the topic as typed rows, with the position of their latest change."""
    return current_customers_frame(_topic(spark, base))


def topic_log_reconcile_frame(topic: DataFrame, log: DataFrame) -> DataFrame:
    """Order changes on which the topic and a decoded change log disagree.

    Both sides are keyed by (id, lsn, op); ``issue`` is 'missing_in_topic',
    'missing_in_log' or 'different' (some image column differs, null-safe).
    """
    keys = ["id", "lsn", "change_op"]
    events = topic_events(topic, tables=["orders"], columns=["after"])
    from_topic = events.select("id", "lsn", F.col("op").alias("change_op"), *order_image(F.col("after"))[1:])
    from_log = log.select("id", "lsn", F.col("op").alias("change_op"), *ORDER_IMAGE_COLUMNS)
    diff = compare_versions(from_log, from_topic, keys, ORDER_IMAGE_COLUMNS)
    issue = (
        F.when(F.col("op") == "d", F.lit("missing_in_topic"))
        .when(F.col("op") == "c", F.lit("missing_in_log"))
        .otherwise(F.lit("different"))
    )
    return diff.select("id", "lsn", F.col("change_op").alias("op"), issue.alias("issue"))


def topic_log_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Check the relay end to end: order changes of the decoded log against the order events on the topic."""
    return topic_log_reconcile_frame(_topic(spark, base), read_change_log(spark, base, "order_changes"))
