"""Change capture between table versions and hand-over from snapshot to log.

Operator 'diff' compares two versions of a table by key with one full outer
join; the join shuffles both sides by key, and the key is unique per side,
so no group can be skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_versions(old: DataFrame, new: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Rows that differ between ``old`` and ``new`` (one row per key each).

    ``op`` is 'c' (only in new), 'd' (only in old) or 'u' (in both with some
    of ``columns`` different, compared null-safely and exactly).  Columns:
    op, keys, ``before_<c>`` and ``after_<c>`` for each of ``columns``.
    """
    o = old.select(*keys, *[F.col(c).alias(f"before_{c}") for c in columns], F.lit(True).alias("_in_old"))
    n = new.select(*keys, *[F.col(c).alias(f"after_{c}") for c in columns], F.lit(True).alias("_in_new"))
    joined = o.join(n, on=list(keys), how="full_outer")
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"before_{c}").eqNullSafe(F.col(f"after_{c}"))
    in_old = F.col("_in_old").isNotNull()
    in_new = F.col("_in_new").isNotNull()
    op = F.when(in_old & in_new, F.when(~same, F.lit("u"))).when(in_new, F.lit("c")).otherwise(F.lit("d"))
    diff = joined.withColumn("op", op).where(F.col("op").isNotNull())
    return diff.select(
        "op", *keys, *[f"before_{c}" for c in columns], *[f"after_{c}" for c in columns]
    )


def snapshot_rows(snapshot: DataFrame, lsn: int, columns: Sequence[str], commit_ts=None) -> DataFrame:
    """Each snapshot row once as a snapshot read ('r') at position ``lsn``."""
    extra = [] if commit_ts is None else [F.lit(commit_ts).cast("timestamp_ntz").alias("commit_ts")]
    return snapshot.select(F.lit("r").alias("op"), F.lit(lsn).cast("bigint").alias("lsn"), *extra, *columns)


def snapshot_then_changes(
    snapshot: DataFrame, changes: DataFrame, lsn: int, columns: Sequence[str], commit_ts
) -> DataFrame:
    """One history: the snapshot as 'r' rows at ``lsn`` plus the changes strictly after it."""
    snap = snapshot_rows(snapshot, lsn, columns, commit_ts)
    later = changes.where(F.col("lsn") > F.lit(lsn)).select("op", "lsn", "commit_ts", *columns)
    return snap.unionByName(later)
