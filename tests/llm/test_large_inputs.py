"""What keeps disk, memory and time in bounds when tables grow."""

from __future__ import annotations

import os
import time
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidelog.llm import chunk_bpe, spans, tables


def test_landed_tables_leave_no_shuffle_files(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    folders = [Path(str(f)) for f in manager.localDirs()]

    def shuffles():
        return {p.name for folder in folders for p in folder.rglob("shuffle_*.data")}

    before = shuffles()
    kept = tables.landed(spark.range(10_000).groupBy((F.col("id") % 1000).alias("k")).count(), "counts")
    until = time.time() + 5
    while (left := shuffles() - before) and time.time() < until:
        time.sleep(0.1)
    assert not left
    assert kept.count() == 1000


def test_large_narrow_sides_are_hashed_and_texts_never_sorted(spark, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 10)
    narrow = spark.range(100)
    texts = spark.range(1000).withColumn("text", F.lit("some words"))
    plan = texts.join(tables.small_side(narrow), "id")._jdf.queryExecution().toString()
    assert "ShuffledHashJoin" in plan
    assert "SortMergeJoin" not in plan


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_new_words_are_encoded_in_few_calls():
    encoder = chunk_bpe.ChunkEncoder(chunk_bpe.byte_bpe.load(chunk_bpe.word_tokenizer()))
    alone = []
    ask = encoder.words._ask
    encoder.words._ask = lambda words: alone.extend(words) or ask(words)
    # Words made up for the test: case, accents in one and two code points, digits, apostrophes, other scripts.
    words = [f"{w}{chr(97 + i % 26)}{i}" for i in range(600) for w in ("Abc", "Été", "it's-", "Жук", "夏", "İ")]
    text = " ".join(words)
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    ids, counts = encoder.words.ids(spans.Texts(data, np.array([0, len(data)])))
    assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert counts.tolist() == [len(ids)]
    assert not alone
