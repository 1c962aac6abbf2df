"""Vectors of whole numbers: exact inner products, and the best matches of each query."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Below every inner product; stands for "no product yet".
NONE = -(2**62)
#: Stands for a missing id inside tasks, where it comes after all others.
NO_ID = 2**63 - 1
#: Relative error allowed for in bounds that are worked out in floating point.
SLACK = 1e-9
#: Queries that a task holds at a time.
HELD_ROWS = 16_384
#: Products worked out at a time: this many queries by this many vectors.
ROWS, COLUMNS = 256, 4096


def whole_vectors(table: DataFrame, scale: int) -> DataFrame:
    """``table`` with ``vector``, each component of ``embedding`` times ``scale`` rounded down, and its ``length``.

    Rows whose embedding is null or has a null or non-finite component are left
    out, and so are those whose squared length would not fit a long.  A vector
    shorter than others counts as if zeros followed.  ``vec_id`` may be null.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    scaled = F.transform(x, lambda v: F.floor(v.cast("double") * scale))
    square = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v.cast("double") * v)
    kept = table.where(x.isNotNull() & finite).withColumn("vector", scaled).drop("embedding")
    return kept.withColumn("length", F.sqrt(square)).where(F.col("length") < 2.0**31)


def grid(queries: DataFrame, vectors: DataFrame, key: str = "cell") -> tuple[DataFrame, DataFrame]:
    """Place queries and vectors so that each query meets each vector in exactly one cell.

    A cell has at most about ``HELD_ROWS`` queries.  There are as many cells as
    shuffle partitions, or more, so the vectors are sent once per block of queries.
    """
    blocks = -(-queries.select("vec_id").count() // HELD_ROWS) or 1
    parts = -(-int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")) // blocks)
    spread = F.xxhash64("vec_id", "vector")
    first = F.pmod(spread, F.lit(blocks)) * parts
    part = F.pmod(spread, F.lit(parts))
    return (
        queries.withColumn(key, F.explode(F.sequence(first, first + parts - 1))),
        vectors.withColumn(key, F.explode(F.sequence(part, part + (blocks - 1) * parts, F.lit(parts).cast("long")))),
    )


def ids(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.fill_null(NO_ID).to_numpy()


def matrix(column: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Lists of whole numbers as the rows of a matrix at least ``width`` wide, filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    size = column.value_lengths().to_numpy()
    values = column.flatten().to_numpy()
    width = max(width, int(size.max(initial=0)))
    if (size == width).all():
        return values.reshape(len(size), width)
    out = np.zeros((len(size), width), dtype=np.int64)
    out[np.arange(width) < size[:, None]] = values
    return out


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices with zeros added to the narrower one."""
    width = max(a.shape[1], b.shape[1])
    return tuple(m if m.shape[1] == width else np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))


def workable(a: np.ndarray, b: np.ndarray, longest_a: float, longest_b: float) -> tuple[np.ndarray, np.ndarray]:
    """The matrices in the type whose products and their partial sums are exact.

    No partial sum exceeds the product of the lengths, so doubles are exact up
    to 2**53; longer vectors are multiplied as whole numbers, which is slower.
    """
    kind = np.float64 if longest_a * longest_b < 2**52 else np.int64
    return a.astype(kind), b.astype(kind)


def best(group: np.ndarray, score: np.ndarray, vec_id: np.ndarray, k: int) -> np.ndarray:
    """Places of the first ``k`` entries of each group: highest score first, then smallest id."""
    order = np.lexsort((vec_id, -score, group))
    ordered = group[order]
    rank = np.arange(len(order)) - np.searchsorted(ordered, ordered)
    return order[rank < k]
