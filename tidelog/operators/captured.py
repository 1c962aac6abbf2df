"""Captured change events: the topic records that belong to the captured tables.

A *captured event* is a record whose text parses to an object with
``source.db``, ``source.schema`` and ``source.table`` equal to one of the
captured tables.  Its identity is ``(table, id, source.lsn, op)`` with ``id``
taken from the after image, else the before image.  Redelivered copies share
an identity and count once.

Parsing, extracting and filtering happen before any shuffle, so only the few
extracted columns of captured records cross the network.  Deduplication is a
hash aggregate on the identity, combined map-side, so a group of copies never
gathers in one task however large it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.functions.json import node, parse_once

CAPTURED_DB = "postgres"
CAPTURED_SCHEMA = "public"
CAPTURED_TABLES = ("customers", "orders", "order_items")

IDENTITY = ["table_name", "id", "lsn", "op"]
FIRST_LANDED = ("kafka_partition", "kafka_offset")
FIRST_APPENDED = ("append_ts", "kafka_partition", "kafka_offset")


def envelope_fields(topic: DataFrame) -> DataFrame:
    """Parse every record once and lift the envelope fields into columns.

    Output columns: the topic columns, ``event`` (Variant), ``db``,
    ``schema_name``, ``table_name``, ``op``, ``lsn``, ``tx_id``,
    ``commit_ms`` (``source.ts_ms``), ``id``, ``before`` and ``after``
    (Variant, SQL null when absent).
    """
    ev = parse_once(topic, "value", "event")
    e = F.col("event")
    after_id = F.try_variant_get(e, "$.after.id", "bigint")
    before_id = F.try_variant_get(e, "$.before.id", "bigint")
    return ev.select(
        "*",
        F.try_variant_get(e, "$.source.db", "string").alias("db"),
        F.try_variant_get(e, "$.source.schema", "string").alias("schema_name"),
        F.try_variant_get(e, "$.source.table", "string").alias("table_name"),
        F.try_variant_get(e, "$.op", "string").alias("op"),
        F.try_variant_get(e, "$.source.lsn", "bigint").alias("lsn"),
        F.try_variant_get(e, "$.source.txId", "bigint").alias("tx_id"),
        F.try_variant_get(e, "$.source.ts_ms", "bigint").alias("commit_ms"),
        F.coalesce(after_id, before_id).alias("id"),
        node(e, "$.before").alias("before"),
        node(e, "$.after").alias("after"),
    )


def is_captured(
    db: str = CAPTURED_DB, schema: str = CAPTURED_SCHEMA, tables: Sequence[str] = CAPTURED_TABLES
):
    """Predicate over :func:`envelope_fields` output selecting captured events."""
    return (
        (F.col("db") == F.lit(db))
        & (F.col("schema_name") == F.lit(schema))
        & F.col("table_name").isin(list(tables))
    )


def captured_events(
    topic: DataFrame,
    tables: Sequence[str] = CAPTURED_TABLES,
    db: str = CAPTURED_DB,
    schema: str = CAPTURED_SCHEMA,
    ops: Sequence[str] | None = None,
) -> DataFrame:
    """Records of the captured tables with their envelope fields; copies kept."""
    fields = envelope_fields(topic).where(is_captured(db, schema, tables))
    if ops is not None:
        fields = fields.where(F.col("op").isin(list(ops)))
    return fields


def distinct_events(events: DataFrame, keep: Sequence[str] = FIRST_LANDED, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per event identity, taking the copy that is first by ``keep``.

    ``columns`` limits the carried columns (identity columns always come
    along); the rest of the chosen copy's columns are carried as they are.
    """
    carried = [c for c in (columns if columns is not None else events.columns) if c not in IDENTITY]
    order_by = [c for c in keep if c not in IDENTITY]
    needed = list(dict.fromkeys(carried + order_by))
    chosen = F.min_by(F.struct(*needed), F.struct(*order_by)).alias("_copy")
    grouped = events.groupBy(*IDENTITY).agg(chosen)
    return grouped.select(*IDENTITY, *[F.col(f"_copy.{c}").alias(c) for c in carried])


def topic_events(
    topic: DataFrame,
    tables: Sequence[str] = CAPTURED_TABLES,
    keep: Sequence[str] = FIRST_LANDED,
    columns: Sequence[str] | None = None,
    ops: Sequence[str] | None = None,
) -> DataFrame:
    """Distinct captured events of ``tables`` (the common start of topic queries)."""
    cols = columns
    if cols is not None:
        cols = list(cols)
    return distinct_events(captured_events(topic, tables, ops=ops), keep, cols)
