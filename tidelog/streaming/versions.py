"""Tables kept as numbered versions: each write is a new folder, readers take the newest.

A version folder counts once Spark's job commit has written its ``_SUCCESS``
marker, so a half-written version is never read.  Versions are immutable:
writing a version that exists fails instead of replacing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelog.streaming.folders import committed_children

_PREFIX = "version="


def version_path(root: str, version: int) -> str:
    return f"{root}/{_PREFIX}{version:012d}"


def write_version(df: DataFrame, root: str, version: int) -> str:
    path = version_path(root, version)
    df.write.mode("errorifexists").parquet(path)
    return path


def latest_version(spark: SparkSession, root: str) -> int | None:
    names = committed_children(spark, root, _PREFIX)
    return int(names[-1][len(_PREFIX):]) if names else None


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(version_path(root, version))
