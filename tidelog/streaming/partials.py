"""Additive streaming aggregates without state: one folder of partial results per micro-batch.

Each micro-batch aggregates its own rows and writes the partial result to a
folder of its own (``batch=<n>-<attempt>``).  A replayed batch writes another
attempt with the same rows; readers take one committed attempt per batch and
combine the partials, so every batch counts exactly once.  No state store is
involved, and the work per micro-batch is proportional to the batch.  This
fits aggregates that are sums of per-batch parts (counts, sums, minima);
distinct counts need state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidelog.streaming.folders import committed_children, epoch_of, one_per_epoch

_PREFIX = "batch="


def write_partial(partial: DataFrame, batch_id: int, root: str) -> None:
    partial.write.parquet(f"{root}/{_PREFIX}{batch_id:012d}-{uuid.uuid4().hex[:12]}")


def read_partials(spark: SparkSession, root: str, first: int = 0, last: int | None = None) -> DataFrame | None:
    """The partials of all batches, or of those numbered ``first`` to ``last``; nothing when there are none."""
    chosen = one_per_epoch(committed_children(spark, root, _PREFIX), _PREFIX)
    chosen = [name for name in chosen if first <= epoch_of(name, _PREFIX) and (last is None or epoch_of(name, _PREFIX) <= last)]
    if not chosen:
        return None
    return spark.read.parquet(*[f"{root}/{name}" for name in chosen])
