"""Language-model scores: how likely each document is under models learned from the corpus.

Two models are trained on the same documents: unigram word counts as a base, and
a context tree over bytes.  Every tenth document or so is held out of training.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import context_tree, spans
from tidelog.llm.tables import landed, read
from tidelog.llm.tally import Tally

SMOOTHING = 0.1
#: The most frequent words and grams, at most this many, are sent to every task; all others are joined.
SENT_WORDS = 1 << 19
SENT_GRAMS = 1 << 21
#: Grams are weighed in runs of about this many.
RUN_GRAMS = 1 << 18

_END = spans.hashes(np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64))[0]


def lm_scores(docs: DataFrame) -> DataFrame:
    """Score each document's whole text, A-Z in lower case.

    Documents whose ``crc32(doc_id as text) mod 10`` is not 0 train the models;
    a null id counts as empty text and is held out.  Returns one row per input
    row: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10 under the
    word model with add-0.1 smoothing), ``score`` (log10 under the byte model) and
    ``bits_per_byte``.  A null or empty text is only its end.
    """
    ids = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    docs = docs.select("doc_id", "text", (F.crc32(ids) % 10 == 0).alias("held_out"))
    training = docs.where("not held_out").select("text")
    words = landed(_counted(training, _word_keys).groupBy("key").agg(F.sum("count").alias("count")), "word-counts")
    total = words.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    scale = float(np.log10(total.n + SMOOTHING * (total.v + 1)))
    known, count = _most_frequent(words, "count", SENT_WORDS)
    values = gram_values(docs)
    partial = landed(
        docs.mapInArrow(
            _score(_most_frequent(values, "value", SENT_GRAMS), known, np.log10(count + SMOOTHING)),
            f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_bytes long,"
            " n_known long, base double, score double, rare array<struct<key: long, times: long>>, rare_grams array<struct<key: long, times: long>>",
        ),
        "partial-scores",
    )
    rare = (
        partial.select("row", F.inline("rare"))
        .join(words, "key", "left")
        .groupBy("row")
        .agg(
            F.sum(F.col("times") * F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).alias("rare_base"),
            F.sum(F.when(F.col("count") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
        )
    )
    rare_grams = (
        partial.select("row", F.inline("rare_grams"))
        .join(values, "key")
        .groupBy("row")
        .agg(F.sum(F.col("times") * F.col("value")).alias("rare_score"))
    )
    score = F.col("score") + F.coalesce("rare_score", F.lit(0.0))
    return partial.drop("rare", "rare_grams").join(rare, "row", "left").join(rare_grams, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(int(total.n)).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) - F.col("n_tokens") * scale).alias("base_score"),
        score.alias("score"),
        (-score / float(np.log10(2)) / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
    )


def _word_keys(texts: spans.Texts) -> np.ndarray:
    start, end, _ = spans.words(texts)
    return np.concatenate([spans.hashes(texts.data, start, end), np.full(len(texts), _END)])


def _gram_keys(texts: spans.Texts) -> np.ndarray:
    return context_tree.grams(texts)[1]


def _counted(docs: DataFrame, keys) -> DataFrame:
    """``(key, count)`` of what ``keys`` finds in all texts, added up within each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            key, count = tally.take()
            return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(count)], names=["key", "count"])

        tally = Tally()
        for batch in batches:
            for _, _, texts in spans.slices(batch):
                tally.add(keys(texts.lowered()))
                if tally.full():
                    yield rows()
        yield rows()

    return docs.mapInArrow(run, "key long, count long")


def _most_frequent(table: DataFrame, value: str, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and the values of the rows above the lowest count that ``limit`` allows."""
    by_level = table.where("count > 0").groupBy(F.floor(F.log2("count")).alias("level")).count().orderBy(F.desc("level")).collect()
    level, held = 64, 0
    for row in by_level:  # one row per power of two
        held += row["count"]
        if held > limit:
            break
        level = row.level
    sent = table.where(F.col("count") >= F.lit(2.0) ** level).select("key", F.col(value).alias("value")).toArrow()
    key, values = (sent.column(c).to_numpy() for c in ("key", "value"))
    order = np.argsort(key.view(np.uint64))
    return key.view(np.uint64)[order], values[order]


def gram_values(docs: DataFrame) -> DataFrame:
    """``(key, count, value)`` of every gram of the documents: its count in training and its log10 chance under the byte model.

    Contexts that end in the same bytes are weighed in one task, which has at most
    256^3 grams of each such ending.  Of the shorter contexts there are at most
    65,280 nodes, which are combined on the driver.
    """
    held_out = _counted(docs.where("held_out").select("text"), _gram_keys).select("key", F.lit(0).cast("long").alias("count"))
    seen = _counted(docs.where("not held_out").select("text"), _gram_keys).unionAll(held_out)
    grams = landed(seen.groupBy("key").agg(F.sum("count").alias("count")), "gram-counts")
    ending = F.shiftright("key", 8).bitwiseAND(F.lit((1 << (8 * context_tree.SHARED)) - 1))
    placed = grams.withColumn("ending", ending).repartition("ending").sortWithinPartitions("ending")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for gram, count in _whole_endings(batches):
            node, *rest = context_tree.suffix_sums(gram, count)
            yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), *map(pa.array, rest)], names=names)

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for gram, count in _whole_endings(batches):
            value = context_tree.log10_chances(gram, count, short)
            yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(count), pa.array(value)], names=["key", "count", "value"])

    names = ["node", "zeros", "ones", "longer"]
    totals = placed.mapInArrow(sums, "node long, zeros double, ones double, longer double").groupBy("node").agg(*(F.sum(c).alias(c) for c in names[1:]))
    totals = totals.toArrow()
    node, *rest = (totals.column(c).to_numpy() for c in names)
    short = context_tree.short_contexts(node.view(np.uint64), *rest)
    return landed(placed.mapInArrow(values, "key long, count long, value double"), "gram-values")


def _whole_endings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grams and counts in runs that never part grams of one ending; the rows come sorted by ending."""
    held, size, wanted = [], 0, RUN_GRAMS
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= wanted:
            table = pa.Table.from_batches(held).combine_chunks()
            ending = table.column("ending").to_numpy()
            cut = int(np.searchsorted(ending, ending[-1]))
            if cut:
                yield _grams(table.slice(0, cut))
            held, size = table.slice(cut).to_batches(), size - cut
            wanted = max(RUN_GRAMS, 2 * size)
    if size:
        yield _grams(pa.Table.from_batches(held))


def _grams(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table.column("key").to_numpy().view(np.uint64), table.column("count").to_numpy()


def _score(sent: tuple[np.ndarray, np.ndarray], known: np.ndarray, value: np.ndarray):
    """Scores of the grams and words that were sent, and the other grams and words with their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        grams = context_tree.KnownGrams(*sent)
        for batch in batches:
            for first, last, texts in spans.slices(batch):
                texts, count = texts.lowered(), len(texts)
                start, end, text = spans.words(texts)
                key = np.concatenate([spans.hashes(texts.data, start, end), np.full(count, _END)])
                text = np.concatenate([text, np.arange(count)])
                at = np.minimum(np.searchsorted(known, key), max(len(known) - 1, 0))
                common = known[at] == key if len(known) else np.zeros(len(key), dtype=bool)
                of, gram = context_tree.grams(texts)
                chance, found = grams.find(gram)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(row, row + count)),
                        batch.column("doc_id").slice(first, last - first),
                        batch.column("held_out").slice(first, last - first),
                        pa.array(np.bincount(text, minlength=count)),
                        pa.array(np.diff(texts.bounds)),
                        pa.array(np.bincount(text[common], minlength=count)),
                        pa.array(np.bincount(text[common], weights=value[at[common]], minlength=count)),
                        pa.array(np.bincount(of, weights=chance, minlength=count)),
                        _rare(text[~common], key[~common], count),
                        _rare(of[~found], gram[~found], count),
                    ],
                    names=["row", "doc_id", "held_out", "n_tokens", "n_bytes", "n_known", "base", "score", "rare", "rare_grams"],
                )
                row += count

    return run


def _rare(text: np.ndarray, key: np.ndarray, count: int) -> pa.ListArray:
    """Per text the distinct keys and how often each occurs."""
    order = np.lexsort((key, text))
    text, key = text[order], key[order]
    new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (key[1:] != key[:-1])])[: len(text)])
    times = np.diff(np.append(new, len(text)))
    ends = np.concatenate([[0], np.cumsum(np.bincount(text[new], minlength=count))]).astype(np.int32)
    return pa.ListArray.from_arrays(
        ends, pa.StructArray.from_arrays([pa.array(key[new].view(np.int64)), pa.array(times)], names=["key", "times"])
    )


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Base and byte-model scores of all documents."""
    return lm_scores(read(spark, base, "documents"))
