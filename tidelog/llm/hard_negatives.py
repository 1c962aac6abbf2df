"""Hard negatives: rows of another label that are almost as close to an anchor as its positives.

Both searches, for positives and for negatives, are threshold joins with a
partial index.  Of each vector only the dimensions behind its first ones are
indexed: as many are left out as together stay shorter than the threshold.
Products are summed over the indexed dimensions, pairs that the lengths of the
rest cannot lift over the threshold are dropped, the others are completed.  The
threshold starts high and is lowered until every window has its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm import vectors as vec
from tidelog.llm.streamed import streamed
from tidelog.llm.tables import landed

#: Thresholds as cosines with the longest vector at hand; after the last one, all rows are looked at.
LEVELS = (0.8, 0.5, 0.35, 0.25, 0.1, None)
#: Dimensions that enter or leave the index together.
STEP = 8
#: Pairs completed at a time.
PAIRS = 65_536


class _Index:
    """Vectors with the dimensions that a threshold leaves to index, fewest left out first."""

    def __init__(self, vectors: np.ndarray, prefix: np.ndarray, threshold: float):
        self.skipped = np.zeros(len(vectors), dtype=np.int64)
        if threshold > 0:
            self.skipped = np.maximum((prefix < threshold * (1 - vec.SLACK)).sum(axis=1) - 1, 0)
        self.order = np.argsort(self.skipped, kind="stable")
        self.skipped = self.skipped[self.order]
        self.vectors = vectors[self.order]
        self.rest = prefix[self.order, self.skipped]

    def partial(self, anchors: np.ndarray) -> np.ndarray:
        """Products over the indexed dimensions."""
        out = np.zeros((len(anchors), len(self.vectors)), dtype=anchors.dtype)
        for group, begin in enumerate(range(0, anchors.shape[1], STEP)):
            reach = np.searchsorted(self.skipped, group, side="right")
            dims = slice(begin, begin + STEP)
            out[:, :reach] += anchors[:, dims] @ self.vectors[:reach, dims].T
        return out


def _prefix(vectors: np.ndarray) -> np.ndarray:
    """Lengths of each vector's first 0, STEP, 2 * STEP, ... dimensions."""
    square = np.cumsum(vectors.astype(np.float64) ** 2, axis=1)
    ends = np.minimum(np.arange(STEP, vectors.shape[1] + STEP, STEP), vectors.shape[1]) - 1
    return np.sqrt(np.concatenate([np.zeros((len(vectors), 1)), square[:, ends]], axis=1))


class _Windows:
    """Windows of scores, each with an anchor, that take the best rows passing by."""

    def __init__(self, held: pa.Table, k: int, same_label: bool):
        self.k, self.same_label = k, same_label
        self.ids, self.labels = vec.ids(held.column("vec_id")), held.column("label").to_numpy()
        self.vectors = vec.matrix(held.column("vector"))
        self.length = held.column("length").to_numpy()
        windows = held.column("windows").combine_chunks()
        self.first = np.concatenate([[0], np.cumsum(windows.value_lengths().to_numpy())])
        windows = windows.flatten()
        self.owner = np.repeat(np.arange(len(self.ids)), np.diff(self.first))
        self.names, self.low, self.high = vec.ids(windows.field("name")), *(windows.field(f).to_numpy().copy() for f in ("low", "high"))
        self.full = np.zeros(len(self.low), dtype=bool)
        self.found = (np.zeros(0, dtype=np.int64),) * 3

    def look(self, passing: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        length = passing.column("length").to_numpy().max()
        own, other = vec.same_width(self.vectors, vec.matrix(passing.column("vector")))
        own, other = vec.workable(own, other, self.length.max(), length)
        for at in range(0, len(other), vec.COLUMNS):
            some = slice(at, at + vec.COLUMNS)
            rows = other[some]
            self._join(own, _prefix(own), rows, _prefix(rows), vec.ids(passing.column("vec_id"))[some], passing.column("label").to_numpy()[some])
        return iter(())

    def _join(self, own: np.ndarray, own_prefix: np.ndarray, other: np.ndarray, prefix: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        """Lower the threshold until each window is filled from these rows or has seen all that fit it."""
        done = self.low > self.high
        taken = np.zeros(len(self.low), dtype=np.int64)
        above = np.full(len(self.ids), np.inf)
        for level in LEVELS:
            if done.all():
                break
            lowest = np.full(len(self.ids), np.iinfo(np.int64).max)
            np.minimum.at(lowest, self.owner[~done], self.low[~done])
            threshold = 0.0 if level is None else level * prefix[:, -1].max()
            reached = np.full(len(self.ids), -np.inf) if level is None else threshold * self.length
            bar = np.maximum(lowest, reached)
            # A full window knows its lowest score; its anchor waits for the threshold that reaches it.
            waits = done | (self.full & (self.low < reached[self.owner]))
            anchors = np.unique(self.owner[~waits])
            index = _Index(other, prefix, threshold)
            hits = [self._pairs(anchors[a : a + vec.ROWS], bar, above, own, own_prefix, index, ids, labels) for a in range(0, len(anchors), vec.ROWS)]
            if hits:
                anchor, score, vec_id = (np.concatenate(part) for part in zip(*hits, strict=True))
                taken += self._fill(anchor, score, vec_id, done)
                above[anchors] = bar[anchors]
                seen = np.isin(self.owner, anchors)
                done |= seen & ((taken >= self.k) | (bar[self.owner] <= self.low))
        self._keep_best()

    def _pairs(
        self, rows: np.ndarray, bar: np.ndarray, above: np.ndarray, own: np.ndarray, own_prefix: np.ndarray, index: _Index, ids: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, score and id of pairs from ``bar`` up to, not including, the bar before."""
        part = index.partial(own[rows])
        most = part + own_prefix[rows][:, index.skipped] * index.rest * (1 + vec.SLACK)
        fits = (labels[index.order] == self.labels[rows][:, None]) == self.same_label
        fits &= (most >= bar[rows][:, None]) & (ids[index.order] != self.ids[rows][:, None])
        row, col = np.nonzero(fits)
        score = part[row, col].astype(np.int64)
        open_ends = np.flatnonzero(index.skipped[col])
        for at in range(0, len(open_ends), PAIRS):
            some = open_ends[at : at + PAIRS]
            score[some] = np.einsum("ij,ij->i", own[rows[row[some]]], index.vectors[col[some]])
        kept = (score >= bar[rows[row]]) & (score < above[rows[row]])
        return rows[row[kept]], score[kept], ids[index.order[col[kept]]]

    def _fill(self, anchor: np.ndarray, score: np.ndarray, vec_id: np.ndarray, done: np.ndarray) -> np.ndarray:
        """Put pairs into the unfinished windows they fit; the number that each window took."""
        count = self.first[anchor + 1] - self.first[anchor]
        pair = np.repeat(np.arange(len(anchor)), count)
        window = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count) + self.first[anchor[pair]]
        fits = ~done[window] & (score[pair] >= self.low[window]) & (score[pair] <= self.high[window])
        window, pair = window[fits], pair[fits]
        self.found = tuple(np.concatenate(both) for both in zip(self.found, (window, score[pair], vec_id[pair]), strict=True))
        return np.bincount(window, minlength=len(self.low))

    def _keep_best(self) -> None:
        window, score, vec_id = self.found
        kept = vec.best(window, score, vec_id, self.k)
        self.found = window, score, _ = window[kept], score[kept], vec_id[kept]
        self.full = np.bincount(window, minlength=len(self.low)) >= self.k
        ends = np.searchsorted(window, np.flatnonzero(self.full), side="right") - 1
        self.low[self.full] = score[ends]

    def end(self) -> Iterator[pa.RecordBatch]:
        window, score, vec_id = self.found
        anchor = self.ids[self.owner[window]]
        yield pa.RecordBatch.from_pydict({"anchor_id": anchor, "name": self.names[window], "high": self.high[window], "vec_id": vec_id, "score": score})


def windowed_products(anchors: DataFrame, vectors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows in each window of scores, of the anchor's label or of other labels.

    ``anchors`` has ``windows``, an array of ``(name, low, high)`` with both ends
    included.  Returns ``anchor_id``, ``name``, ``high``, ``rank``, ``vec_id``, ``score``.
    """
    held, passing = vec.grid(anchors, vectors)
    found = streamed(
        held, passing, "cell", [F.desc("length")], lambda table: _Windows(table, k, same_label),
        "anchor_id long, name long, high long, vec_id long, score long",
    )
    place = Window.partitionBy("anchor_id", "name", "high").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
    return ranked.select("anchor_id", "name", "high", "rank", "vec_id", "score")


def hard_negatives(
    embeddings: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its positives, the closest rows of other labels that are no closer.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored.  Anchors are the rows whose ``vec_id`` is a multiple of ``every``.
    Scores are inner products of the vectors times ``scale``, rounded down.  An
    anchor's positives are the best ``positives`` other rows of its label.  A
    negative scores at most as high as the positive and at least ``percent`` of
    that, so a positive below zero has none.  Ties go to the smaller id.

    Rows with a null label or a vector that is null or has null or non-finite
    components take no part.  A repeated row is a match each time; a repeated
    anchor counts once, and anchors that share an id are mined as one.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    table = vec.whole_vectors(embeddings.select("vec_id", "embedding", "label").where("label is not null"), scale)
    table = landed(table, "whole-vectors")
    anchors = table.where(F.col("vec_id") % every == 0).dropDuplicates(["vec_id", "label", "vector"])
    anywhere = F.array(F.struct(F.lit(None).cast("long").alias("name"), F.lit(vec.NONE).alias("low"), F.lit(-vec.NONE).alias("high")))
    close = windowed_products(anchors.withColumn("windows", anywhere), table, positives, same_label=True)
    # Rounded up without leaving the range of a long: low >= high * percent / 100.
    left = F.expr(f"high - (high div 100) * {100 - percent} - ((high % 100) * {100 - percent}) div 100")
    window = close.where("score >= 0").select("anchor_id", F.col("vec_id").alias("name"), F.col("score").alias("high"))
    windows = window.groupBy("anchor_id").agg(F.collect_set(F.struct("name", left.alias("low"), "high")).alias("windows"))
    windows = landed(windows, "windows")
    mined = windowed_products(anchors.join(windows, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), table, negatives, same_label=False)
    return mined.select(
        "anchor_id",
        F.nullif("name", F.lit(vec.NO_ID)).alias("positive_id"),
        "rank",
        F.nullif("vec_id", F.lit(vec.NO_ID)).alias("negative_id"),
        F.col("high").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
