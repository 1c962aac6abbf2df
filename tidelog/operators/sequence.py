"""What came before a row, or comes after it, within its key.

These are the per-key steps of change histories: the previous email of a
customer, the next version of an order, the largest position seen so far.

A window partitioned by key would put every row of a key in one task, and one
key (a guest account) can hold a large share of all changes.  So each key is
cut into blocks at quantiles of the ordering column, which are the same for all
keys.  Windows run over (key, block), and one row per block carries what the
blocks before it add up to.  The ordering columns must make rows unique within
a key, and the first of them must be a number or a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog import session

#: Blocks per shuffle partition, so that the blocks of a hot key fill the cluster evenly.
BLOCKS_PER_PARTITION = 2


def _block(rows: DataFrame, by: str) -> Column:
    """The number of the quantile that ``by`` falls into, counted over all rows."""
    blocks = BLOCKS_PER_PARTITION * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    value = F.unix_micros(by) if rows.schema[by].dataType.typeName() == "timestamp" else F.col(by)
    shares = [n / blocks for n in range(1, blocks)]
    bounds = sorted(set(rows.agg(F.percentile_approx(value, shares, 20 * blocks).alias("bounds")).first().bounds or []))
    if not bounds:
        return F.lit(0)
    # The bounds are searched in two steps: which run of them, then where in the run.
    step = isqrt(len(bounds)) + 1
    runs = F.array(*(F.array(*map(F.lit, bounds[at : at + step])) for at in range(0, len(bounds), step)))
    run = F.greatest(F.size(F.filter(runs, lambda r: r[0] < value)), F.lit(1))
    return F.coalesce((run - 1) * step + F.size(F.filter(F.element_at(runs, run), lambda b: b < value)), F.lit(-1))


def _over_earlier(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    total: Callable[[str], Column],
    both: Callable[[Column, Column], Column],
    name: str,
    backwards: bool = False,
) -> DataFrame:
    """Add ``name``: the ``total`` of ``value`` over the rows before each one in its key, null if there are none.

    ``both`` joins the totals of two stretches of rows.  ``backwards`` takes the rows after each one.
    """
    rows = session.materialize(rows)
    turned = (lambda c: F.desc(c)) if backwards else (lambda c: F.asc(c))
    # A struct of keys is never null, so rows without a key stay together.
    placed = rows.withColumns({"_key": F.struct(*keys), "_block": _block(rows, order[0]), "_value": value})
    before = (Window.unboundedPreceding, -1)
    across = Window.partitionBy("_key").orderBy(turned("_block")).rowsBetween(*before)
    carried = placed.groupBy("_key", "_block").agg(total("_value").alias("_total"))
    carried = carried.select("_key", "_block", total("_total").over(across).alias("_carried"))
    inside = Window.partitionBy("_key", "_block").orderBy(*map(turned, order)).rowsBetween(*before)
    found = placed.join(carried, ["_key", "_block"]).withColumn("_inside", total("_value").over(inside))
    return found.select(*rows.columns, both(F.col("_carried"), F.col("_inside")).alias(name))


def _unpacked(found: DataFrame, columns: Sequence[str], prefix: str, flag: str | None = None) -> DataFrame:
    added = {f"{prefix}{c}": F.col(f"_found.row.{c}") for c in columns}
    if flag:
        added[flag] = F.col("_found").isNotNull()
    return found.withColumns(added).drop("_found")


def _row(order: Sequence[str], columns: Sequence[str]) -> Column:
    """Order columns first, so that the largest of several such structs is the last row."""
    return F.struct(F.struct(*order).alias("at"), F.struct(*columns).alias("row"))


def with_prev(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Add ``prev_<c>`` (value on the previous row of the key) and ``has_prev``."""
    found = _over_earlier(df, keys, order, _row(order, cols), F.max, F.greatest, "_found")
    return _unpacked(found, cols, "prev_", "has_prev")


def with_next(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Add ``next_<c>`` (value on the next row of the key) and ``has_next``."""
    found = _over_earlier(df, keys, order, _row(order, cols), F.min, F.least, "_found", backwards=True)
    return _unpacked(found, cols, "next_", "has_next")


def with_prior_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], col: str) -> DataFrame:
    """Add ``prior_max_<col>``: the largest value on earlier rows of the key (null if none)."""
    return _over_earlier(df, keys, order, F.col(col), F.max, F.greatest, f"prior_max_{col}")


def with_prior_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], mask: Column, cols: Sequence[str], prefix: str = "last_"
) -> DataFrame:
    """Add ``<prefix><c>``: values of the last earlier row of the key where ``mask`` holds."""
    found = _over_earlier(df, keys, order, F.when(mask, _row(order, cols)), F.max, F.greatest, "_found")
    return _unpacked(found, cols, prefix)


def with_row_number(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "row_number") -> DataFrame:
    """Add ``name``: 1, 2, ... within each key in ``order``."""

    def added(a: Column, b: Column) -> Column:
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)) + 1

    return _over_earlier(df, keys, order, F.lit(1).cast("long"), F.sum, added, name)


def changed_values(df: DataFrame, keys: Sequence[str], order: str, value_col: str) -> DataFrame:
    """Rows whose ``value_col`` differs (null-safe) from the previous row of the key.

    The first row of each key is always kept; kept rows get ``version`` 1, 2, ... in ``order``.
    """
    prev = with_prev(df, keys, [order], [value_col])
    kept = prev.where(~F.col("has_prev") | ~F.col(f"prev_{value_col}").eqNullSafe(F.col(value_col)))
    return with_row_number(kept.select(*df.columns), keys, [order], "version")
