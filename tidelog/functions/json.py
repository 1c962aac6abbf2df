"""JSON helpers over Spark's Variant type.

A record *parses* when, after leading white space, it starts with one complete
strict JSON value; trailing text is ignored and the last duplicate key wins.
``try_parse_json`` implements exactly that once
``spark.sql.variant.allowDuplicateKeys`` is on (see :mod:`tidelog.session`).

Variant keeps the difference between an absent key (SQL null from
``variant_get``) and an explicit JSON null (a Variant holding null), which the
change envelope relies on: ``"before": null`` is not the same as no
``before``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_once(df: DataFrame, value_col: str = "value", name: str = "event") -> DataFrame:
    """Add the parsed Variant of ``value_col`` as column ``name``.

    The parse runs inside a one-row generator.  Filters on fields taken from
    the event cannot be pushed below a generator, so Catalyst does not inline
    the parse into each predicate: every record is parsed exactly once.
    """
    parsed = F.struct(F.try_parse_json(F.col(value_col)).alias(name))
    return df.select(*[F.col(c) for c in df.columns], F.inline(F.array(parsed)))


def node(event: Column, path: str) -> Column:
    """The JSON node at ``path`` ('$.a.b') as Variant; SQL null when absent."""
    return F.try_variant_get(event, path, "variant")


def has_key(event: Column, key: str) -> Column:
    """True when ``event`` is an object holding ``key``, even with a JSON null value."""
    return F.coalesce(node(event, f"$.{key}").isNotNull(), F.lit(False))


def is_container(v: Column) -> Column:
    """True when the Variant holds an object or an array."""
    kind = F.schema_of_variant(v)
    return kind.startswith("OBJECT") | kind.startswith("ARRAY")


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def node_text(v: Column, missing: str | None = "unknown") -> Column:
    """Text of a JSON node, following the text rule of the event helpers.

    An absent node gives ``missing``; JSON null gives the four letters 'null';
    an object or array gives ''; a string is itself; other scalars give their
    JSON text.
    """
    return (
        F.when(v.isNull(), F.lit(missing))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(is_container(v), F.lit(""))
        .otherwise(F.try_variant_get(v, "$", "string"))
    )


def compact_json(v: Column) -> Column:
    """Compact JSON text of a Variant ('null' for JSON null, SQL null when absent)."""
    return F.to_json(v)


def string_at(event: Column, path: str) -> Column:
    """A JSON string at ``path`` as text; null when absent, JSON null or not a string."""
    v = node(event, path)
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.try_variant_get(v, "$", "string"))


def long_at(event: Column, path: str) -> Column:
    """A JSON number at ``path`` as bigint; null when absent or not a number."""
    v = node(event, path)
    return F.when(is_number(v), F.try_variant_get(v, "$", "bigint"))


def is_number(v: Column) -> Column:
    """True when the Variant holds a JSON number."""
    kind = F.schema_of_variant(v)
    return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def is_blank(text: Column) -> Column:
    """True when the text is empty or only JSON white space (space, tab, CR, LF)."""
    return F.regexp_replace(text, r"[ \t\n\r]", "") == F.lit("")
