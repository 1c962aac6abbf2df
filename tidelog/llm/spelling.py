"""Spelling variants: rare words grouped under the frequent words they are one edit away from.

Words of one length lie in k-d trees over their letter counts.  A word looks
for its neighbours among words of its own length and of one letter more, in the
boxes its counts can reach; pairs found there are compared letter by letter.
Lengths with many words are divided over tasks by a tree of the same kind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm import letter_tree
from tidelog.llm.streamed import streamed
from tidelog.llm.tables import landed

#: Words that one task holds in its trees, on average.
HELD_WORDS = 25_000
#: About this many words are drawn to fit the trees that divide words over tasks; every word is then placed by them.
SAMPLE = 100_000
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)`` for each longest run of Latin letters in ``text``, with A-Z in lower case."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, UPPER.lower()), F.lit(r"[a-zÀ-ÿ]+"), 0)
    return docs.select("doc_id", F.explode(runs).alias("word"))


class _Routes:
    """Which task holds a word, and which tasks can hold its neighbours."""

    def __init__(self, sizes: dict[int, int], sample: list[str]):
        self.first, self.trees, total = {}, {}, 0
        for length in sorted(sizes):
            tasks = -(-sizes[length] // HELD_WORDS)
            self.first[length] = total
            drawn = [w for w in sample if len(w) == length] if tasks > 1 else []
            if drawn:
                tree = letter_tree.build(letter_tree.letter_counts(letter_tree.codes(drawn)), -(-len(drawn) // tasks), tight=False)
                ends = letter_tree.leaves(tree)
                for place, leaf in enumerate(ends):
                    leaf.rows = np.array([place])
                self.trees[length] = tree
                total += len(ends)
            else:
                total += 1

    def places(self, words: np.ndarray, length: int, within: int) -> Iterator[tuple[int, np.ndarray]]:
        """Tasks that hold words of ``length`` up to ``within`` away, with the rows of ``words`` that reach them."""
        if length in self.trees:
            for leaf, rows in letter_tree.reach(self.trees[length], np.ascontiguousarray(letter_tree.letter_counts(words).T), within):
                yield self.first[length] + int(leaf.rows[0]), rows
        elif length in self.first:
            yield self.first[length], np.arange(len(words))


def _placed(words: DataFrame, routes: _Routes, reaches: tuple[tuple[int, int], ...]) -> DataFrame:
    """Copies of the words for the tasks within reach; ``reaches`` pairs a number of letters more with a distance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, rows, codes in _by_length(batch.column("word").to_pylist()):
                for more, within in reaches:
                    for task, near in routes.places(codes, length + more, within):
                        yield batch.take(pa.array(rows[near])).append_column("task", pa.array(np.full(len(near), task, dtype=np.int64)))

    return words.mapInArrow(run, "word string, n long, task long")


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Lengths with the places and code points of their words."""
    size = np.array([len(w) for w in words])
    for length in np.unique(size).tolist():
        rows = np.flatnonzero(size == length)
        yield length, rows, letter_tree.codes([words[i] for i in rows.tolist()])


class _Near:
    """Pairs of near words between a task's words, all of one length, and those that pass."""

    def __init__(self, held: pa.Table):
        self.words, self.n = held.column("word").combine_chunks(), held.column("n").to_numpy()
        ((self.length, _, codes),) = _by_length(self.words.to_pylist())
        # Replacing a letter leaves the others in place, so halves of words can be counted apart.
        self.same, self.longer = letter_tree.Neighbours(codes, parts=2), letter_tree.Neighbours(codes, parts=1)

    def look(self, passing: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words, n = passing.column("word"), passing.column("n").to_numpy()
        for length, rows, codes in _by_length(words.to_pylist()):
            query, word = self.same.replaced(codes) if length == self.length else self.longer.inserted(codes)
            query = rows[query]
            yield self._pairs(words.take(pa.array(query)), self.words.take(pa.array(word)), self.n[word])
            if length != self.length:
                yield self._pairs(self.words.take(pa.array(word)), words.take(pa.array(query)), n[query])

    def _pairs(self, word: pa.Array, near: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([word, near, pa.array(n)], names=["word", "near", "near_n"])

    def end(self) -> Iterator[pa.RecordBatch]:
        return iter(())


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for all ordered pairs of words that are one edit apart.

    ``words`` has distinct, non-empty words and their counts ``n``.  An edit
    inserts, deletes or replaces one code point.
    """
    sizes = {r.length: r.words for r in words.groupBy(F.char_length("word").alias("length")).agg(F.count(F.lit(1)).alias("words")).collect()}
    sample = []
    if max(sizes.values(), default=0) > HELD_WORDS:
        share = min(1.0, SAMPLE / sum(sizes.values()))
        drawn = F.pmod(F.xxhash64("word"), F.lit(2**40)) < int(share * 2**40)
        sample = [r.word for r in words.select("word").where(drawn).collect()]
    routes = _Routes(sizes, sample)
    held, passing = _placed(words, routes, ((0, 0),)), _placed(words, routes, ((0, 2), (1, 1)))
    return streamed(held, passing, "task", [], _Near, "word string, near string, near_n long")


def roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where each word of ``(word, form)`` ends when forms are followed.

    The way already gone doubles with every round.  Forms must not run in circles.
    """
    found = landed(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = landed(found.join(further, "root", "left").select("word", "root", "further"), "roots")
        if step.where("further is not null").isEmpty():
            return found
        found = step.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(words: DataFrame, letters: int = 5, least: int = 3, ratio: int = 2) -> DataFrame:
    """Group words under more frequent near words.

    ``words`` has one row per occurrence in column ``word``; null words and other
    columns are ignored.  Words of at least ``letters`` code points that occur
    ``least`` times or more take part.  A word's ``form`` is its most frequent
    near word, the first in code-point order among equals, if that occurs at
    least ``ratio`` times as often (``ratio`` above 1), else null.  ``root`` is
    the last word when forms are followed, the word itself without one.

    Returns ``word, form, root, n, n_near, form_n``, one row per word.
    """
    counted = words.where(F.char_length("word") >= letters).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    counted = landed(counted, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(counted).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    common = F.col("best.less") <= -ratio * F.col("n")
    found = landed(
        counted.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, F.col("best.near")).alias("form"),
            F.when(common, -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    ends = roots(found.where("form is not null"))
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
