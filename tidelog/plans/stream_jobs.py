"""Streaming jobs over the landed topic and the change log.

Each job starts a Structured Streaming query over the table folder, runs it
until the available input is drained, and returns its output read back through
Spark.  ``folder`` holds a job's output and checkpoint: a job run again on the
same folder goes on where it stopped.  Without one, each run starts afresh.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog import session
from tidelog.functions.codec import millis_to_instant, ntz_to_millis
from tidelog.functions.json import long_at, parse_once
from tidelog.operators.captured import IDENTITY, captured_events
from tidelog.operators.envelope import envelope, image_json
from tidelog.operators.monitoring import quality_counts
from tidelog.operators.state import current_state, latest_per_key
from tidelog.operators.typed import order_image
from tidelog.sources.tables import FIRST_DUMP, ORDER_COLUMNS, read_dump, read_table, stream_path
from tidelog.sources.topic import stream_topic
from tidelog.streaming import warehouse
from tidelog.streaming.folders import committed_children, exists, read_text, write_text
from tidelog.streaming.partials import read_partials, write_partial
from tidelog.streaming.relay import AVAILABLE_NOW, run_until_drained, start_batches, start_relay

POSITION = ["kafka_partition", "kafka_offset"]
SNAPSHOT_LSN = 94489280512
ORDER_TABLE_SCHEMA = (
    "order_id bigint, customer_id bigint, order_date timestamp_ntz, total_amount decimal(10,2), status string, coupon_code string, "
    "customer_name string, customer_email string, item_count bigint, units bigint, items_total decimal(38,2)"
)


def _stream(spark: SparkSession, base: str) -> DataFrame:
    session.prepare(spark)
    return stream_topic(spark, base)


def _relay_and_read(spark: SparkSession, records: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    root = folder or session.work_folder(spark, name)
    query = start_relay(records, f"{root}/out", f"{root}/checkpoint", AVAILABLE_NOW)
    run_until_drained(query)
    return spark.read.parquet(f"{root}/out")


def change_stream_source(spark: SparkSession, base: str) -> DataFrame:
    """The landed topic as an unbounded stream of raw records with their positions."""
    records = _stream(spark, base).select(*POSITION, "append_ts", "value")
    return _relay_and_read(spark, records, "change-stream").select(*POSITION, "append_ts", "value")


def with_event_time(records: DataFrame) -> DataFrame:
    """Add ``event_time`` (numeric source.ts_ms as an instant) and a zero-lateness watermark.

    Nothing downstream holds state, so the watermark drops no record.
    """
    parsed = parse_once(records)
    timed = parsed.select(*records.columns, millis_to_instant(long_at(F.col("event"), "$.source.ts_ms")).alias("event_time"))
    return timed.withWatermark("event_time", "0 seconds")


def monotonic_watermark(spark: SparkSession, base: str) -> DataFrame:
    timed = with_event_time(_stream(spark, base)).select(*POSITION, "value", "event_time")
    return _relay_and_read(spark, timed, "watermark").select(*POSITION, "value", "event_time")


def topic_sink(spark: SparkSession, base: str, topic: str = "postgresql_cdc", folder: str | None = None) -> DataFrame:
    """Every non-null record text appended unchanged and keyless to the topic folder."""
    values = _stream(spark, base).where(F.col("value").isNotNull()).select("value")
    return _relay_and_read(spark, values, f"topic-{topic}", folder).select("value")


def resumable_relay(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Relay topic records to a folder with saved progress; resumes after any stop."""
    records = _stream(spark, base).where(F.col("value").isNotNull()).select(*POSITION, "value")
    return _relay_and_read(spark, records, "relay", folder).select(*POSITION, "value")


def _complete_aggregate(spark: SparkSession, agg: DataFrame, name: str, folder: str | None) -> DataFrame:
    """Run a streaming aggregate in complete mode and return its final result.

    Each micro-batch writes the whole result table to a folder of its own;
    readers take the newest committed one, so nothing is replaced in place.
    """
    root = folder or session.work_folder(spark, name)
    results = f"{root}/result"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{results}/batch={batch_id:012d}-{uuid.uuid4().hex[:12]}")

    run_until_drained(start_batches(agg, publish, f"{root}/checkpoint", AVAILABLE_NOW, "complete"))
    done = committed_children(spark, results, "batch=")
    newest = max(done, key=lambda n: int(n[len("batch="):].split("-", 1)[0]))
    return spark.read.parquet(f"{results}/{newest}")


def change_counts_per_window(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Distinct change events per one-hour event-time window, table and operation.

    Copies are removed by identity in streaming state without a watermark, so
    no event is ever dropped for lateness.
    """
    events = captured_events(_stream(spark, base)).select(*IDENTITY, "commit_ms")
    distinct = events.dropDuplicates(IDENTITY)
    timed = distinct.withColumn("event_time", millis_to_instant(F.col("commit_ms")))
    counts = timed.groupBy(F.window("event_time", "1 hour").alias("w"), "table_name", "op").agg(
        F.count(F.lit(1)).alias("events")
    )
    result = _complete_aggregate(spark, counts, "change-counts", folder)
    return result.select(
        F.col("w.start").alias("window_start"), "table_name", F.col("op").alias("operation"), "events"
    )


def stream_quality_counts(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Records per append hour and health class over the whole stream.

    The counts are additive, so each micro-batch writes its own partial counts
    and the result sums them: no state store, work proportional to the batch.
    """
    root = folder or session.work_folder(spark, "stream-quality")
    records = _stream(spark, base)

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        write_partial(quality_counts(batch), batch_id, f"{root}/partials")

    run_until_drained(start_batches(records, count_batch, f"{root}/checkpoint", AVAILABLE_NOW))
    partials = read_partials(spark, f"{root}/partials")
    if partials is None:
        return spark.createDataFrame([], "hour_start timestamp, record_class string, records bigint")
    return partials.groupBy("hour_start", "record_class").agg(F.sum("records").cast("bigint").alias("records"))


def streaming_upsert_current(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Current orders kept up to date from the topic.

    The latest change of each order lives in the stream's state, so an older
    change arriving late never wins and a deleted order stays deleted.  Each
    micro-batch writes only the orders it changed.
    """
    root = folder or session.work_folder(spark, "orders-current")
    image = [c for c in ORDER_COLUMNS if c != "id"]
    changes = captured_events(_stream(spark, base), tables=["orders"]).select("id", "lsn", "op", *order_image(F.col("after"))[1:])
    latest = latest_per_key(changes, ["id"], ("lsn", "op"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_partial(batch, batch_id, f"{root}/orders")

    run_until_drained(start_batches(latest, publish, f"{root}/checkpoint", AVAILABLE_NOW, "update"))
    versions = read_partials(spark, f"{root}/orders")
    if versions is None:
        versions = read_table(spark, base, "order_changes").limit(0)
    return current_state(versions, ["id"], columns=["lsn", *image]).select("id", "lsn", *image)


def order_warehouse(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The order table with customer and item totals, kept up to date from the topic.

    Records that do not parse go to the quarantine table beside it.
    """
    root = folder or session.work_folder(spark, "order-warehouse")

    def update(batch: DataFrame, batch_id: int) -> None:
        warehouse.update_orders(spark, batch, batch_id, root)

    run_until_drained(start_batches(_stream(spark, base), update, f"{root}/checkpoint", AVAILABLE_NOW))
    columns = ["order_id", *warehouse.ORDER_FIELDS, "customer_name", "customer_email", "item_count", "units", "items_total"]
    orders = warehouse.read_orders(spark, root)
    if orders is None:
        return spark.createDataFrame([], ORDER_TABLE_SCHEMA)
    return orders.select(*columns)


# --- the relay job: snapshot once, then the change log, as envelopes ---------------------------

SNAPSHOT_COLUMNS = {
    "customers": ["id", "name", "email", "created_at", "updated_at"],
    "orders": ["id", "customer_id", "order_date", "total_amount", "status"],
    "order_items": ["id", "order_id", "product_name", "quantity", "price"],
}
DUMP_TABLES = {"customers": "shop_customers", "orders": "shop_orders", "order_items": "shop_order_items"}
COUPON_COLUMN_ADDED = dt.datetime(2026, 3, 22)
CAPTURED = ["public.customers", "public.orders", "public.order_items"]


CHANGE_LOGS = {"customers": "customer_changes", "orders": "order_changes", "order_items": "order_item_changes"}
#: Emit time of a backfill, so that repeated runs write the same records.
BACKFILL_CLOCK_MS = 1774828800000


def _clock(clock_ms: int | None):
    return F.unix_millis(F.current_timestamp()) if clock_ms is None else F.lit(clock_ms).cast("bigint")


def snapshot_envelopes(spark: SparkSession, base: str, tables: list[str], lsn: int, at: dt.datetime, clock_ms: int | None = None) -> DataFrame:
    """Snapshot reads of the listed tables as envelopes (``table_name, op, id, lsn, value``)."""
    commit_ms = F.lit(int(at.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)).cast("bigint")
    parts = []
    for qualified in tables:
        schema, table = qualified.split(".", 1)
        snap = read_dump(spark, base, DUMP_TABLES[table], at)
        value = envelope(
            None, image_json(snap, SNAPSHOT_COLUMNS[table]), "postgres", schema, table,
            F.lit(lsn), commit_ms, F.lit("r"), _clock(clock_ms),
        )
        parts.append(snap.select(F.lit(table).alias("table_name"), F.lit("r").alias("op"), "id",
                                 F.lit(lsn).cast("bigint").alias("lsn"), value.alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def change_envelopes(changes: DataFrame, table: str, clock_ms: int | None = None) -> DataFrame:
    """Changes (c, u, d) of one table as envelopes; orders carry ``coupon_code`` from when the column was added."""
    after = image_json(changes, SNAPSHOT_COLUMNS[table])
    if table == "orders":
        has_coupon = F.col("commit_ts") >= F.lit(COUPON_COLUMN_ADDED).cast("timestamp_ntz")
        after = F.when(has_coupon, image_json(changes, [*SNAPSHOT_COLUMNS[table], "coupon_code"])).otherwise(after)
    is_delete = F.col("op") == F.lit("d")
    value = envelope(
        F.when(is_delete, image_json(changes, ["id"])), F.when(~is_delete, after), "postgres", "public", table,
        F.col("lsn"), ntz_to_millis(F.col("commit_ts")), F.col("op"), _clock(clock_ms),
    )
    return changes.select(F.lit(table).alias("table_name"), "op", "id", "lsn", value.alias("value"))


def run_cdc_relay(
    spark: SparkSession,
    base: str,
    topic_dir: str,
    checkpoint_dir: str,
    tables: list[str] = CAPTURED,
    trigger: str = "60 seconds",
    clock_ms: int | None = None,
):
    """Snapshot the listed tables once, then relay their changes to ``topic_dir`` exactly once.

    The snapshot is written under ``snapshot/`` and a marker in the
    checkpoint folder records that it is complete, so a restart never takes
    it again (an interrupted snapshot is rewritten whole).  Changes stream
    from the tables' change logs into ``changes/`` through the file sink;
    repeated log rows are removed in streaming state.  ``clock_ms`` fixes the emit
    time, by default the clock of each micro-batch.  Returns the running query.
    """
    marker = f"{checkpoint_dir}/snapshot.done"
    if not exists(spark, marker):
        # Each attempt writes its own folder; the marker names the one that completed,
        # so an interrupted attempt is ignored rather than deleted.
        attempt = f"attempt-{uuid.uuid4().hex[:12]}"
        snap = snapshot_envelopes(spark, base, tables, SNAPSHOT_LSN, FIRST_DUMP, clock_ms)
        snap.write.parquet(f"{topic_dir}/snapshot/{attempt}")
        write_text(spark, marker, attempt)
    session.prepare(spark)
    relayed = None
    for table in (qualified.split(".", 1)[1] for qualified in tables):
        log = CHANGE_LOGS[table]
        stream = spark.readStream.schema(read_table(spark, base, log).schema).parquet(stream_path(base, log))
        part = change_envelopes(stream.where(F.col("op").isin("c", "u", "d")), table, clock_ms)
        relayed = part if relayed is None else relayed.unionByName(part)
    changes = relayed.dropDuplicates(["table_name", "id", "lsn", "op"])
    return start_relay(changes, f"{topic_dir}/changes", f"{checkpoint_dir}/changes", trigger)


def read_relayed_topic(spark: SparkSession, topic_dir: str, checkpoint_dir: str) -> DataFrame:
    """The relay's topic: the completed snapshot attempt plus the committed change files."""
    cols = ["table_name", "op", "id", "lsn", "value"]
    attempt = read_text(spark, f"{checkpoint_dir}/snapshot.done")
    snap = spark.read.parquet(f"{topic_dir}/snapshot/{attempt}").select(*cols)
    if exists(spark, f"{topic_dir}/changes"):
        return snap.unionByName(spark.read.parquet(f"{topic_dir}/changes").select(*cols))
    return snap


def cdc_relay(spark: SparkSession, base: str) -> DataFrame:
    """The whole relay job as a backfill: snapshot, then all changes; returns the topic contents."""
    root = session.work_folder(spark, "cdc-relay")
    query = run_cdc_relay(spark, base, f"{root}/topic", f"{root}/checkpoint", trigger=AVAILABLE_NOW, clock_ms=BACKFILL_CLOCK_MS)
    run_until_drained(query)
    return read_relayed_topic(spark, f"{root}/topic", f"{root}/checkpoint")
