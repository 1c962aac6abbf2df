"""Row changes applied to whole tables, and checks of the source constraints.

Single-row statements of the source database (INSERT with serial ids and
default timestamps, UPDATE with a touch rule, DELETE WHERE) become bulk
transforms that return the new table; the constraint rules become a report
of the rows that break them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.operators.sequence import with_row_number
from tidelog.operators.state import latest_per_key


def dense_positions(rows: DataFrame, order: Sequence[str], name: str = "position") -> DataFrame:
    """Number rows 1, 2, ... in ``order`` without gathering them in one task.

    The whole batch is one key: blocks of rows are numbered apart, and each
    starts after the rows of all earlier ones.  ``order`` must be unique, its
    first column a number or a time.
    """
    numbered = with_row_number(rows.withColumn("_batch", F.lit(0)), ["_batch"], list(order), name)
    return numbered.drop("_batch")


def insert_rows(
    table: DataFrame,
    batch: DataFrame,
    order: Sequence[str],
    last_id: int,
    clock: dt.datetime,
    id_col: str = "id",
    default_ts: Sequence[str] = ("created_at", "updated_at"),
) -> DataFrame:
    """Append ``batch`` with serial ids ``last_id + i`` (i = 1-based position in ``order``).

    Omitted default-timestamp columns get ``clock``.  Existing rows carry
    ``change_op`` null, new rows 'c'.  ``last_id`` is the sequence's last
    value, so ids of deleted rows are never reused.
    """
    numbered = dense_positions(batch, order, "_i")
    new_cols = []
    for field in table.schema.fields:
        c = field.name
        if c == id_col:
            new_cols.append((F.lit(last_id) + F.col("_i")).cast(field.dataType).alias(c))
        elif c in batch.columns:
            new_cols.append(F.col(c).cast(field.dataType).alias(c))
        elif c in default_ts:
            new_cols.append(F.lit(clock).cast(field.dataType).alias(c))
        else:
            new_cols.append(F.lit(None).cast(field.dataType).alias(c))
    new_rows = numbered.select(*new_cols, F.lit("c").alias("change_op"))
    return table.withColumn("change_op", F.lit(None).cast("string")).unionByName(new_rows)


def update_rows(
    table: DataFrame, predicate: Column, values: dict[str, Column], touch: dict[str, Column] | None = None
) -> DataFrame:
    """Rows matching ``predicate`` get ``values`` (and the ``touch`` columns, even when unchanged).

    A null predicate does not match.  Adds ``changed`` (true for updated rows).
    """
    match = F.coalesce(predicate, F.lit(False))
    assigned = {**values, **(touch or {})}
    cols = [F.when(match, assigned[c]).otherwise(F.col(c)).alias(c) if c in assigned else F.col(c) for c in table.columns]
    return table.select(*cols, match.alias("changed"))


def delete_rows(table: DataFrame, predicate: Column) -> DataFrame:
    """Rows remaining after DELETE WHERE ``predicate``; a null predicate keeps the row."""
    return table.where(~F.coalesce(predicate, F.lit(False)))


def merge_changes(target: DataFrame, changes: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Upsert a batch of changes: latest change per key applies; 'd' removes, 'c'/'u' replace.

    ``target`` has ``last_lsn``, the position of the change that made each row
    (null for rows no change has touched), and ``deleted``.  Deleted rows stay as
    markers with the position of their delete, so that a repeated or an older
    batch changes nothing and revives no row; :func:`live_rows` leaves them out.
    """
    latest = latest_per_key(changes, [key], ("lsn", "op"), ["lsn", "op", *columns])
    gone = F.col("op") == "d"
    image = [F.when(~gone, F.col(c)).alias(c) for c in columns]
    old = target.select(key, F.struct(*columns, "last_lsn", "deleted").alias("_old"))
    new = latest.select(key, F.struct(*image, F.col("lsn").alias("last_lsn"), gone.alias("deleted")).alias("_new"))
    newer = F.coalesce(F.col("_new.last_lsn") > F.coalesce("_old.last_lsn", F.lit(-1)), F.lit(False))
    rows = old.join(new, key, "full_outer").select(key, F.when(newer, F.col("_new")).otherwise(F.col("_old")).alias("_row"))
    return rows.select(key, *(F.col(f"_row.{c}").alias(c) for c in (*columns, "last_lsn", "deleted")))


def live_rows(table: DataFrame) -> DataFrame:
    """The rows of a merged table without its delete markers."""
    return table.where(~F.col("deleted")).drop("deleted")


def orphans(child: DataFrame, ref: str, parents: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Rows of ``child`` whose ``ref`` (within ``scope``) matches no row of ``parents``.

    The child side is first reduced to its distinct references, combined
    map-side, so a parent referenced by a large share of the rows (a guest
    account) costs one row per task; only references found missing are joined
    back to pick out their rows, a set adaptive execution broadcasts when small.
    """
    keys = [*scope, ref]
    refs = child.select(*keys).distinct()
    missing = refs.join(parents.select(*keys).distinct(), keys, "left_anti")
    return child.join(missing, keys, "left_semi")


def violations(
    rows: DataFrame,
    table_name: str,
    key: str = "id",
    not_null: Sequence[str] = (),
    unique: Sequence[str] = (),
    max_length: dict[str, int] | None = None,
    foreign_keys: Sequence[tuple[str, DataFrame, str, str]] = (),
    version_col: str = "dumped_at",
) -> DataFrame:
    """Rows of one table that break its constraints, per version (``version_col``).

    Output: table_name, version, rule, key.  Rules: 'primary_key' (the key
    repeats), 'not_null_<c>', 'unique_<c>' (every key holding a repeated
    value), 'length_<c>' (more than n code points), and for each
    ``(column, parent, parent_key, rule)`` the rows whose non-null column
    matches no parent key in the same version.  Repeat checks count per value
    in one hash aggregate for all columns and join back only the repeated values.
    """
    out = []

    def emit(df: DataFrame, rule: str | Column) -> None:
        r = rule if isinstance(rule, Column) else F.lit(rule)
        out.append(df.select(F.lit(table_name).alias("table_name"), version_col, r.alias("rule"), F.col(key).alias("id")))

    # All uniqueness rules in one aggregate: each row lists the values that must be its own.
    own = [F.struct(F.lit("primary_key").alias("rule"), F.col(key).cast("string").alias("value"))]
    own += [F.struct(F.lit(f"unique_{c}").alias("rule"), F.col(c).cast("string").alias("value")) for c in unique]
    values = rows.select(version_col, key, F.inline(F.array(*own))).where("value is not null")
    shared = values.groupBy(version_col, "rule", "value").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    emit(values.join(shared, [version_col, "rule", "value"], "left_semi"), F.col("rule"))
    # Row-level rules in one pass: each row lists the rules it breaks.
    row_rules = [F.when(F.col(c).isNull(), F.lit(f"not_null_{c}")) for c in not_null]
    row_rules += [F.when(F.char_length(c) > n, F.lit(f"length_{c}")) for c, n in (max_length or {}).items()]
    if row_rules:
        broken = rows.select(version_col, key, F.filter(F.array(*row_rules), lambda r: r.isNotNull()).alias("_rules"))
        flagged = broken.where(F.size("_rules") > 0).select(version_col, key, F.explode("_rules").alias("_rule"))
        emit(flagged, F.col("_rule"))
    for c, parent, parent_key, rule in foreign_keys:
        emit(orphans(rows.where(F.col(c).isNotNull()), c, parent.select(version_col, F.col(parent_key).alias(c)),
                     [version_col]), rule)
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result.distinct()
