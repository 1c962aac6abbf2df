"""Near duplicates of very different lengths, joined whole and in blocks."""

from __future__ import annotations

import random

import pytest

from tidelog.llm import ngram_join


@pytest.mark.parametrize("block_bytes", [ngram_join.BLOCK_BYTES, 20_000], ids=["whole", "in blocks"])
def test_components_equal_all_pairs(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(ngram_join, "BLOCK_BYTES", block_bytes)
    draw = random.Random(4)
    base = [str(draw.randrange(1000)) for _ in range(200)]
    texts = []
    for _ in range(250):
        words = base[: draw.choice([60, 100, 150, 200])]
        for _ in range(draw.randrange(4)):
            words[draw.randrange(len(words))] = str(draw.randrange(10**6))
        texts.append(words)
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    got = {tuple(r) for r in ngram_join.ngram_components(docs).collect()}
    assert got == {(i, len(s), group[i]) for i, s in enumerate(sets)}
