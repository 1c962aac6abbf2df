"""Table state from a change history.

The state of a key is its change with the largest log position; a key whose
latest change is a delete is absent.  The latest change per key is found with
``max_by`` in a hash aggregate: partial aggregation keeps one candidate per
key per map task, so a key that is updated constantly (a guest account) costs
no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    changes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("lsn",),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the change with the largest ``order`` value.

    ``order`` lists the ordering columns; later ones break ties so the
    choice is deterministic.
    """
    carried = [c for c in (columns if columns is not None else changes.columns) if c not in keys]
    latest = F.max_by(F.struct(*carried), F.struct(*order)).alias("_latest")
    return changes.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in carried])


def current_state(
    changes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("lsn", "op"),
    columns: Sequence[str] | None = None,
    op_col: str = "op",
    delete_op: str = "d",
) -> DataFrame:
    """Rows of the current table: latest change per key, deleted keys removed."""
    cols = list(columns) if columns is not None else None
    if cols is not None and op_col not in cols:
        cols.append(op_col)
    latest = latest_per_key(changes, keys, order, cols)
    return latest.where(~F.col(op_col).eqNullSafe(F.lit(delete_op)))


def state_as_of(
    changes: DataFrame,
    keys: Sequence[str],
    position: int | Column,
    order: Sequence[str] = ("lsn", "op"),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The table as it stood at log ``position`` (changes at or below it)."""
    upto = changes.where(F.col(order[0]) <= (position if isinstance(position, Column) else F.lit(position)))
    return current_state(upto, keys, order, columns)
