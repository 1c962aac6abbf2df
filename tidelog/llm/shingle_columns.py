"""Word shingles as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 5
PERCENT = 80


def with_shingles(df: DataFrame, text: str, words: int = WORDS, name: str = "shingles", plain: bool = False) -> DataFrame:
    """Add the distinct hashes of all runs of ``words`` words of column ``text``, in lower case.

    A text with fewer words has its whole word sequence as its only run; null and
    blank texts have an empty array.  ``plain`` texts went through :func:`plain_lines`.
    """
    hashed = with_word_hashes(df, text, plain)
    full = F.slice("_words", 1, F.greatest(F.size("_words") - (words - 1), F.lit(1)))
    runs = F.transform(full, lambda w, i: F.xxhash64(w, *(F.get("_words", i + k) for k in range(1, words))))
    return hashed.withColumn(name, F.array_distinct(runs)).drop("_words")


def shingle_rows(df: DataFrame, text: str, words: int = WORDS, name: str = "shingle") -> DataFrame:
    """A row for each run of up to ``words`` words, without the text; runs cut short by its end are among them."""
    kept = [c for c in df.columns if c != text]
    size = F.greatest(F.size("_words"), F.lit(1))
    windows = F.arrays_zip(*(F.slice("_words", k + 1, size).alias(f"w{k}") for k in range(words)))
    windows = with_word_hashes(df, text).select(*kept, F.inline(windows))
    return windows.select(*kept, F.xxhash64(*(f"w{k}" for k in range(words))).alias(name))


def plain_lines(text: str) -> Column:
    """``text`` in lower case with a space for all white space but line feeds; cheaper for a text than for each line."""
    spaced = F.lower(text)
    for space in "\t\v\f\r":
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    return spaced


def with_word_hashes(df: DataFrame, text: str, plain: bool = False) -> DataFrame:
    """Add ``_words``, a hash per word.

    They pass through a one-row generator, which keeps the optimizer from working
    them out again wherever they are used.
    """
    spaced = F.col(text) if plain else F.replace(plain_lines(text), F.lit("\n"), F.lit(" "))
    words = F.array_remove(F.split(spaced, " "), "")  # a single character is split at without a regular expression
    hashes = F.coalesce(F.transform(words, lambda w: F.xxhash64(w)), F.array().cast("array<bigint>"))
    return df.select("*", F.inline(F.array(F.struct(hashes.alias("_words")))))


def signature_size(size: Column, percent: int = PERCENT) -> Column:
    """How many of a set's elements are sure to include one shared with any set that has ``percent`` of it."""
    return (size - F.ceil(size * percent / 100) + 1).cast("int")


def shared_size(size: Column, percent: int = PERCENT) -> Column:
    """By how many elements a set's list of first ones is longer, plus one, so that similar sets share as many of them.

    Two similar sets share at least what this gives for the smaller one.
    """
    least = F.ceil(size * percent / 100)
    return F.least(F.floor(signature_size(size, percent) * 2 / 5) + 1, least).cast("int")
