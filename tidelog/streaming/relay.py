"""Restartable relays: a stream of records to a folder, exactly once.

Spark's file sink writes each micro-batch's files and records them in the
sink's own log (``_spark_metadata``) in the same step that commits the
batch's offsets in the checkpoint.  A stopped query resumes from its
checkpoint; a batch that was written but not committed is written again
under the same batch id and replaces the earlier attempt.  Readers must read
the sink folder through Spark so that only committed files are seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

AVAILABLE_NOW = "available_now"
CHECKPOINT_INTERVAL = "60 seconds"


def _with_trigger(writer, trigger: str):
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_relay(
    records: DataFrame,
    output: str,
    checkpoint: str,
    trigger: str = CHECKPOINT_INTERVAL,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append a streaming DataFrame to ``output``, keeping progress in ``checkpoint``.

    ``trigger`` is a processing-time interval (progress is checkpointed once
    per micro-batch, by default every 60 seconds) or ``AVAILABLE_NOW`` for a
    backfill that stops when the input is drained.
    """
    writer = records.writeStream.format(fmt).option("path", output).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return _with_trigger(writer, trigger).outputMode("append").start()


def start_batches(
    records: DataFrame,
    handler,
    checkpoint: str,
    trigger: str = CHECKPOINT_INTERVAL,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` per micro-batch with saved progress.

    Handlers must be idempotent per ``batch_id``: a batch replayed after a
    stop is handed over again with the same id.
    """
    writer = records.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return _with_trigger(writer, trigger).outputMode(output_mode).start()


def run_until_drained(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish (raises if it failed)."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
