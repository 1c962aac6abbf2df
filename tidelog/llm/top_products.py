"""Exact search for the vectors with the largest inner products.

Vectors pass a query from long to short, in buckets of similar length.  The
query's best products so far, divided by its length and that of the bucket's
longest vector, give the cosine that a vector of the bucket must reach.  It
chooses how the bucket is pruned: above 1 the bucket holds nothing, a high
cosine leaves a narrow range for the query's largest coordinate, and a low one
only rules out the vectors that are too short.  What is left is multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.llm import vectors as vec
from tidelog.llm.streamed import streamed
from tidelog.llm.tables import read

#: From this cosine on, the range of one coordinate rules out more vectors than their length does.
SHARP = 0.9


class _Search:
    """The best products of a block of queries while the vectors pass."""

    def __init__(self, held: pa.Table, k: int):
        self.k = k
        self.ids = vec.ids(held.column("vec_id"))
        self.vectors = vec.matrix(held.column("vector"))
        self.length = held.column("length").to_numpy()
        self.least = np.full(len(self.ids), vec.NONE, dtype=np.int64)
        self.found = [(np.zeros(0, dtype=np.int64),) * 3]

    def look(self, passing: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, length = vec.ids(passing.column("vec_id")), passing.column("length").to_numpy()
        own, other = vec.same_width(self.vectors, vec.matrix(passing.column("vector")))
        own, other = vec.workable(own, other, self.length.max(), length[0])
        reach = self.length * length[0]
        needed = np.divide(self.least, reach, out=np.full(len(reach), -np.inf), where=reach > 0)
        sharp = (needed >= SHARP) & (needed <= 1 + vec.SLACK)
        self._by_coordinate(np.flatnonzero(sharp), needed, own, other, ids, length)
        self._by_length(np.flatnonzero(needed < SHARP), own, other, ids, length)
        query, score, vec_id = (np.concatenate(part) for part in zip(*self.found, strict=True))
        kept = vec.best(query, score, vec_id, self.k)
        self.found = [(query[kept], score[kept], vec_id[kept])]
        last = np.flatnonzero(np.bincount(query[kept], minlength=len(self.ids)) == self.k)
        ends = np.searchsorted(query[kept], last, side="right") - 1
        self.least[last] = score[kept][ends]
        return iter(())

    def _by_length(self, queries: np.ndarray, own: np.ndarray, other: np.ndarray, ids: np.ndarray, length: np.ndarray) -> None:
        """Multiply with all vectors long enough for the query's best products so far."""
        shortest = np.divide(self.least[queries], self.length[queries], out=np.full(len(queries), -np.inf), where=self.length[queries] > 0)
        order = np.argsort(-shortest, kind="stable")
        queries, shortest = queries[order], shortest[order] * (1 - vec.SLACK)
        for a in range(0, len(queries), vec.ROWS):
            rows = queries[a : a + vec.ROWS]
            enough = np.searchsorted(-length, -shortest[a : a + vec.ROWS].min(), side="right")
            for b in range(0, enough, vec.COLUMNS):
                cols = slice(b, min(b + vec.COLUMNS, enough))
                self._take(rows, own[rows] @ other[cols].T, ids[cols])

    def _by_coordinate(self, queries: np.ndarray, needed: np.ndarray, own: np.ndarray, other: np.ndarray, ids: np.ndarray, length: np.ndarray) -> None:
        """Multiply with the vectors whose share of the query's largest coordinate fits the needed cosine."""
        if not len(queries):
            return
        axis = np.abs(own[queries]).argmax(axis=1)
        angle = np.arccos(np.clip(own[queries, axis] / self.length[queries], -1, 1))
        wide = np.arccos(np.clip(needed[queries] - vec.SLACK, -1, 1)) + 1e-6
        low, high = np.cos(np.minimum(angle + wide, np.pi)), np.cos(np.maximum(angle - wide, 0))
        for f in np.unique(axis).tolist():
            share = np.divide(other[:, f], length, out=np.zeros(len(length)), where=length > 0)
            order = np.argsort(share)
            here = np.flatnonzero(axis == f)
            first = np.searchsorted(share[order], low[here] - vec.SLACK)
            last = np.searchsorted(share[order], high[here] + vec.SLACK, side="right")
            for i, a, b in zip(queries[here].tolist(), first.tolist(), last.tolist(), strict=True):
                rows = np.array([i])
                for at in range(a, b, vec.COLUMNS):
                    fit = order[at : min(at + vec.COLUMNS, b)]
                    self._take(rows, own[rows] @ other[fit].T, ids[fit])

    def _take(self, rows: np.ndarray, product: np.ndarray, ids: np.ndarray) -> None:
        """Keep products that can still be among the best, and raise the bar to the k-th best of them."""
        product[self.ids[rows][:, None] == ids] = vec.NONE
        if len(ids) > self.k:
            bar = np.partition(product, len(ids) - self.k, axis=1)[:, len(ids) - self.k].astype(np.int64)
            self.least[rows] = np.maximum(self.least[rows], bar)
        row, col = np.nonzero((product >= self.least[rows][:, None]) & (product > vec.NONE))
        self.found.append((rows[row], product[row, col].astype(np.int64), ids[col]))

    def end(self) -> Iterator[pa.RecordBatch]:
        query, score, vec_id = self.found[0]
        yield pa.RecordBatch.from_pydict({"query_id": self.ids[query], "vec_id": vec_id, "score": score})


def top_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner products for each row of ``queries``.

    Both tables have ``vec_id``, ``vector`` and ``length`` as
    :func:`~tidelog.llm.vectors.whole_vectors` gives them; other columns are
    ignored.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``;
    ties go to the smaller id, a null id comes last.  A row never matches a query
    with its own id.  Repeated rows of ``vectors`` are each a match; a repeated
    query counts once, and queries that share an id give one list together.
    With fewer than ``k`` other rows all of them are returned.
    """
    columns = ["vec_id", "vector", "length"]
    held, passing = vec.grid(queries.select(columns).dropDuplicates(["vec_id", "vector"]), vectors.select(columns))
    found = streamed(
        held, passing, "cell", [F.desc("length")], lambda table: _Search(table, k), "query_id long, vec_id long, score long"
    )
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.nullif("vec_id", F.lit(vec.NO_ID)).alias("vec_id"), "score")


def nearest_embeddings(spark: SparkSession, base: str, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """For each embedding whose ``vec_id`` is a multiple of ``every``: the ``k`` others with the largest products."""
    table = vec.whole_vectors(read(spark, base, "embeddings"), scale)
    return top_products(table.where(F.col("vec_id") % every == 0), table, k)
