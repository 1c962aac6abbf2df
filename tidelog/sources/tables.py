"""Batch readers for the source tables.

A folder holds one Parquet dataset per table (``<name>.parquet``).  Dumps of a
table carry a ``dumped_at`` column naming the version; :func:`dump_version`
selects one version with the filter pushed down to the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column lists of the captured source tables, in source order.
CUSTOMER_COLUMNS = ["id", "name", "email", "created_at", "updated_at"]
ORDER_COLUMNS = ["id", "customer_id", "order_date", "total_amount", "status", "coupon_code"]
ORDER_ITEM_COLUMNS = ["id", "order_id", "product_name", "quantity", "price"]
ORDER_IMAGE_COLUMNS = ["customer_id", "order_date", "total_amount", "status", "coupon_code"]

# The two versions the dumps hold: the snapshot and the state after all changes.
FIRST_DUMP = dt.datetime(2026, 3, 2)
LATER_DUMP = dt.datetime(2026, 3, 30)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def stream_path(base: str, name: str) -> str:
    """The table's path as a pattern, which lets a file stream read one file as well as a folder of files."""
    return f"{base.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    from tidelog.session import prepare

    prepare(spark)
    return spark.read.parquet(table_path(base, name))


def dump_version(dumps: DataFrame, at: dt.datetime, distinct: bool = True, columns=None) -> DataFrame:
    """Rows of one dump (``dumped_at == at``); exact repeated rows count once.

    Rows of one dump that share an ``id`` are copies, so deduplicating a
    projection that keeps ``id`` is the same as deduplicating whole rows, and
    the scan then reads only ``columns``.
    """
    rows = dumps.where(F.col("dumped_at") == F.lit(at).cast("timestamp_ntz"))
    if columns is not None:
        rows = rows.select(*dict.fromkeys(["id", *columns]))
    return rows.distinct() if distinct else rows


def read_dump(spark: SparkSession, base: str, name: str, at: dt.datetime, columns=None) -> DataFrame:
    return dump_version(read_table(spark, base, name), at, columns=columns)


def read_change_log(spark: SparkSession, base: str, name: str = "order_changes", columns=None) -> DataFrame:
    """A decoded change log; exact repeated rows count once.

    Rows sharing ``(id, lsn)`` are copies, so with ``columns`` given only those
    columns (plus the key) are read and deduplicated.
    """
    log = read_table(spark, base, name)
    if columns is not None:
        log = log.select(*dict.fromkeys(["id", "lsn", *columns]))
    return log.distinct()
