"""Batch writers for landed outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    order: Sequence[str] = (),
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` as Parquet under ``path``, one folder per value of ``partition_by``.

    With ``order`` given, rows are range-partitioned on the partition columns
    and then ``order``: each task receives a contiguous slice and writes one or
    two files, instead of every task writing a small file into every folder,
    and a large folder (a busy table or day) is split across many tasks rather
    than sent to one, as a hash shuffle on the folder columns would do.
    """
    cols = list(partition_by)
    if order:
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartitionByRange(parts, *cols, *order)
    df.write.mode(mode).partitionBy(*cols).parquet(path)
