"""Per-record event processing over a whole topic, batch or streaming.

Each function takes the topic (``kafka_partition``, ``kafka_offset``,
``value``, ...) and returns one row per input record, so none of them
shuffles: they are narrow projections that fuse into the scan stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.functions.json import compact_json, has_key, is_blank, node, node_text, parse_once

POSITION = ["kafka_partition", "kafka_offset"]


def parse(topic: DataFrame, value_col: str = "value") -> DataFrame:
    """Topic rows plus ``event``: the parsed Variant, null when the text does not parse."""
    return parse_once(topic, value_col, "event")


def parse_events(topic: DataFrame) -> DataFrame:
    """Raw text, compact JSON of the parsed value and a validity flag per record."""
    ev = parse(topic)
    return ev.select(
        *POSITION,
        "value",
        compact_json(F.col("event")).alias("parsed"),
        F.col("event").isNotNull().alias("is_valid"),
    )


def operation_of(event: Column) -> Column:
    """The text of the top-level ``op``; 'unknown' when the event or key is missing."""
    return node_text(node(event, "$.op"))


def table_of(event: Column) -> Column:
    """The text of ``source.table`` (unqualified); 'unknown' when missing."""
    return node_text(node(event, "$.source.table"))


def event_operation(topic: DataFrame) -> DataFrame:
    ev = parse(topic)
    return ev.select(*POSITION, operation_of(F.col("event")).alias("operation"))


def event_table(topic: DataFrame) -> DataFrame:
    ev = parse(topic)
    return ev.select(*POSITION, table_of(F.col("event")).alias("table_name"))


def image(topic: DataFrame, side: str) -> DataFrame:
    """Presence flag and compact JSON of the ``before`` or ``after`` image.

    An explicit JSON null image is present and serialises as 'null'; an absent
    image gives ``has_<side>`` false and a SQL null.
    """
    if side not in ("before", "after"):
        raise ValueError("side must be 'before' or 'after'")
    ev = parse(topic)
    img = node(F.col("event"), f"$.{side}")
    return ev.select(
        *POSITION,
        has_key(F.col("event"), side).alias(f"has_{side}"),
        compact_json(img).alias(side),
    )


def simplified(event: Column, clock_ms: Column) -> Column:
    """The simplified event as JSON text: operation, table, timestamp, then images.

    Images appear only when the event holds the key (explicit null kept);
    a record that does not parse gives SQL null.
    """
    body = F.struct(
        operation_of(event).alias("operation"),
        table_of(event).alias("table"),
        clock_ms.cast("bigint").alias("timestamp"),
        node(event, "$.before").alias("before"),
        node(event, "$.after").alias("after"),
    )
    # to_json leaves out SQL-null fields (absent images) but writes a Variant
    # holding JSON null as null, which is the distinction the helper keeps.
    return F.when(event.isNotNull(), F.to_json(body))


def simplify_events(topic: DataFrame, clock_ms: int) -> DataFrame:
    """One simplified event per record; ``clock_ms`` is the processing time of the run."""
    ev = parse(topic)
    return ev.select(*POSITION, simplified(F.col("event"), F.lit(clock_ms)).alias("simplified"))


def serialize_events(topic: DataFrame) -> DataFrame:
    """Parsed events written back as compact JSON; 'null' for missing events."""
    ev = parse(topic)
    return ev.select(*POSITION, F.coalesce(F.to_json(F.col("event")), F.lit("null")).alias("text"))


def simplified_columns(topic: DataFrame, clock_ms: int) -> DataFrame:
    """Simplified events as columns, for records that parse (the consumer's table)."""
    ev = parse(topic).where(F.col("event").isNotNull())
    e = F.col("event")
    return ev.select(
        *POSITION,
        operation_of(e).alias("operation"),
        table_of(e).alias("table_name"),
        F.lit(clock_ms).cast("bigint").alias("timestamp"),
        compact_json(node(e, "$.before")).alias("before"),
        compact_json(node(e, "$.after")).alias("after"),
    )


# Reasons a record cannot be processed as a change envelope, in check order.
QUARANTINE_REASONS = ["null", "empty", "malformed", "not_envelope"]


def _is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == F.lit("STRING"), F.lit(False))


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def quarantine_reason(value: Column, event: Column) -> Column:
    """The first failing check of a record, or null when it is a usable envelope.

    An envelope is an object with a string ``op`` and an object ``source``
    holding string ``db``, ``schema`` and ``table``.
    """
    source = node(event, "$.source")
    envelope = (
        _is_object(event)
        & _is_string(node(event, "$.op"))
        & _is_object(source)
        & _is_string(node(event, "$.source.db"))
        & _is_string(node(event, "$.source.schema"))
        & _is_string(node(event, "$.source.table"))
    )
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(is_blank(value), F.lit("empty"))
        .when(event.isNull(), F.lit("malformed"))
        .when(~envelope, F.lit("not_envelope"))
    )


def with_quarantine_reason(topic: DataFrame) -> DataFrame:
    """Topic rows plus ``event`` and ``reason`` (null for usable envelopes)."""
    ev = parse(topic)
    return ev.withColumn("reason", quarantine_reason(F.col("value"), F.col("event")))
