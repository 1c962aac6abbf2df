"""Which sets are compared at all: every similar pair, and few others."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidelog.llm import line_dedup, ngram_join


def _words(name: str, count: int) -> list[str]:
    return [f"{name}{i}" for i in range(count)]


def _barely_similar() -> list[str]:
    """Pairs of made-up texts whose shingles are alike by 80 percent exactly."""
    texts = []
    for size in range(9, 300, 9):
        own = _words(f"a{size}x", size + 4)
        texts += [" ".join(own), " ".join(own[: len(own) - size // 9] + _words(f"b{size}x", size // 9))]
    return texts


def _one_passage() -> list[str]:
    """Made-up texts that have six words in common, and nothing else."""
    return [" ".join([*_words(f"t{i}x", 100), *_words("shared", 6), *_words(f"u{i}x", 100)]) for i in range(30)]


def test_barely_similar_texts_are_found(spark):
    texts = _barely_similar()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in ngram_join.ngram_components(docs).collect()} == {i: i - i % 2 for i in range(len(texts))}
    lines = spark.createDataFrame([(1, "\n".join(texts))], "doc_id long, text string")
    assert [r.text for r in line_dedup.without_repeated_lines(lines).collect()] == ["\n".join(texts[::2])]


def test_texts_with_one_common_passage_are_not_compared(spark):
    docs = spark.createDataFrame(list(enumerate(_one_passage())), "doc_id long, text string")
    levels = ngram_join.frequency_levels(docs, 5)
    kind = "doc_id long, row long, n_shingles long, node long, needed long, first array<long>"
    index = docs.withColumn("row", F.col("doc_id")).mapInArrow(ngram_join._first_shingles(levels, 5, 80), kind)
    assert ngram_join.sharing(index).count() == 0
    lines = line_dedup._first_shingles(docs.withColumn("_doc", F.col("doc_id")), 5, 80)
    assert line_dedup.shared_shingles(lines).count() == 0


def test_lines_of_several_groups_are_compared_in_the_first(spark):
    groups = spark.createDataFrame([(g, line) for g in range(40) for line in (7, 8)], "group long, line long")
    known = {(r.group, r.line): set(r.known) for r in line_dedup._with_known_groups(groups).collect()}
    assert [g for g in range(40) if not known[g, 7] & known[g, 8]] == [0]
