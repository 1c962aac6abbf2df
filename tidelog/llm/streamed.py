"""Joins that keep one side of a group in memory and let the other side pass by in batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Group(Protocol):
    """What a task does with one group."""

    def look(self, passing: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Compare the held rows with some passing ones."""

    def end(self) -> Iterator[pa.RecordBatch]:
        """Give what is left to give when all rows have passed."""


def streamed(
    held: DataFrame, passing: DataFrame, key: str, order: Sequence, start: Callable[[pa.Table], Group], schema: str
) -> DataFrame:
    """For each value of ``key``, hold the rows of ``held`` and let those of ``passing`` go by in ``order``.

    A task needs memory for one group's held rows and one Arrow batch, however
    many rows pass.  Columns that only one side has are null on the other.
    Keys must not be null.  A group that lacks one side gives nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, waiting, group = None, [], None
        for batch in batches:
            keys = batch.column(key).to_numpy()
            passes = batch.column("passes").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((keys[1:] != keys[:-1]) | (passes[1:] != passes[:-1])) + 1
            for first, last in zip([0, *edges], [*edges, len(keys)], strict=True):
                if first == last:
                    continue
                if keys[first] != now:
                    if group is not None:
                        yield from group.end()
                    now, waiting, group = keys[first], [], None
                part = batch.slice(first, last - first)
                if not passes[first]:
                    waiting.append(part)
                elif waiting or group is not None:
                    if group is None:
                        group, waiting = start(pa.Table.from_batches(waiting)), []
                    yield from group.look(part)
        if group is not None:
            yield from group.end()

    both = held.withColumn("passes", F.lit(False)).unionByName(passing.withColumn("passes", F.lit(True)), allowMissingColumns=True)
    return both.repartition(key).sortWithinPartitions(key, "passes", *order).mapInArrow(run, schema)
