"""Reading the text tables, landing intermediates, and joins against sides of a checked size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog import session

#: A join side of at most this many (narrow) rows is sent to every executor; a larger one is shuffled.
BROADCAST_ROWS = 1_000_000
#: Spark's setting that removes a query's shuffle files when it ends, not some time after.
_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Table ``table`` of the folder ``base``."""
    session.prepare(spark)
    return spark.read.parquet(f"{base}/{table}.parquet")


def landed(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return the written table.

    Later steps then read files that every executor can reach, so a lost
executor costs the tasks it ran and nothing upstream.  The shuffle files of
    the write are removed at its end, as nobody reads them again.
    """
    spark = df.sparkSession
    path = session.work_folder(spark, name)
    before = spark.conf.get(_REMOVE_SHUFFLES, None)
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_REMOVE_SHUFFLES)
        else:
            spark.conf.set(_REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, values: Column | None = None) -> DataFrame:
    """A landed table marked for broadcast when it is measured to be small.

    It is measured in rows, or by the sum of ``values``, which says how many values a row holds.
    A larger one is shuffled and hashed, so the other side, often whole texts, is never sorted or spilled.
    """
    size = df.count() if values is None else df.agg(F.sum(values)).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_ROWS else df.hint("shuffle_hash")
