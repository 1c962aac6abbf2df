"""Encoding typed rows into the JSON change envelope.

Envelope: ``{"before": …, "after": …, "source": {"db", "schema", "table",
"lsn", "ts_ms"}, "op": …, "ts_ms": …}`` with null fields written out.
Decimals travel as exact strings with their scale, source timestamps as epoch
microseconds (the wall clock read as UTC), commit times as epoch
milliseconds.  Everything is built by ``to_json`` on structs, so text escaping
and key order are Spark's and no record leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, TimestampNTZType, TimestampType

from tidelog.functions.codec import decimal_to_text, ntz_to_micros

_WRITE_NULLS = {"ignoreNullFields": "false"}


def image_value(df: DataFrame, name: str) -> Column:
    """A column as it travels in an image: decimals as text, timestamps as epoch micros."""
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, DecimalType):
        return decimal_to_text(col).alias(name)
    if isinstance(dtype, TimestampNTZType):
        return ntz_to_micros(col).alias(name)
    if isinstance(dtype, TimestampType):
        return F.unix_micros(col).alias(name)
    return col.alias(name)


def image_json(df: DataFrame, columns: Sequence[str]) -> Column:
    """The row image of ``columns`` as a JSON object with nulls written."""
    return F.to_json(F.struct(*[image_value(df, c) for c in columns]), _WRITE_NULLS)


def envelope(
    before: Column | None,
    after: Column | None,
    db: str | Column,
    schema: str | Column,
    table: str | Column,
    lsn: Column,
    commit_ms: Column,
    op: Column,
    emit_ms: Column,
) -> Column:
    """Assemble the envelope text from image JSON texts (or SQL null) and the fields."""
    def lit(v):
        return v if isinstance(v, Column) else F.lit(v)

    def text(v):
        return F.lit(None).cast("string") if v is None else v

    tail = F.to_json(
        F.struct(
            F.struct(
                lit(db).alias("db"),
                lit(schema).alias("schema"),
                lit(table).alias("table"),
                lsn.cast("bigint").alias("lsn"),
                commit_ms.cast("bigint").alias("ts_ms"),
            ).alias("source"),
            op.alias("op"),
            emit_ms.cast("bigint").alias("ts_ms"),
        ),
        _WRITE_NULLS,
    )
    return F.concat(
        F.lit('{"before":'),
        F.coalesce(text(before), F.lit("null")),
        F.lit(',"after":'),
        F.coalesce(text(after), F.lit("null")),
        F.lit(","),
        F.substring(tail, 2, 1 << 30),
    )


def key_image(df: DataFrame, keys: Sequence[str]) -> Column:
    """The before image of a delete: only the key columns."""
    return image_json(df, keys)
