"""From raw documents to token ids: clean, remove repeats and benchmark leaks, encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import chunk_bpe, decontamination, line_dedup, line_quality, ngram_join
from tidelog.llm.tables import landed, read


def quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Remove lines and documents that fail the quality rules."""
    return line_quality.clean_documents(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Remove lines that an earlier document or line already has."""
    return line_dedup.clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.one_of_each(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Remove documents that hold an item of the benchmark table."""
    return decontamination.without_items(docs, read(spark, base, "benchmark"))


def encoding(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Encode each document: its ids, their number, and the text they decode to."""
    return chunk_bpe.encode_and_decode(docs, chunk_bpe.word_tokenizer()).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", quality),
    ("line dedup", repeated_lines),
    ("n-gram join", near_duplicates),
    ("decontamination", benchmark_leaks),
    ("encoding", encoding),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``base``; each stage reads what the one before wrote."""
    docs = read(spark, base, "documents")
    for name, stage in STAGES[:-1]:
        docs = landed(stage(spark, docs, base), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base)
