"""The operators on small made-up tables: exact results, odd rows, clashing columns and empty tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import whole_tree
from tidelog.llm import (
    chat_windows,
    chunk_bpe,
    context_tree,
    decontamination,
    line_dedup,
    line_quality,
    lm_score,
    ngram_join,
    secrets,
    spans,
    token_counts,
    token_files,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def similar(a, b):
    return 100 * len(a & b) >= 80 * len(a | b) and bool(a) and bool(b)


def variants(count, seed):
    """Made-up texts that copy each other with a few words changed."""
    draw = random.Random(seed)
    bases = [[draw.choice("aa bb cc dd ee ff gg hh ii jj".split()) for _ in range(70)] for _ in range(5)]
    texts = []
    for _ in range(count):
        words = list(draw.choice(bases))
        for _ in range(draw.choice([0, 0, 1, 2, 3])):
            words[draw.randrange(len(words))] = draw.choice(["ZZ", "yy", ""])
        texts.append(" ".join(words[: draw.choice([70, 70, 66, 3])]))
    return texts


@pytest.fixture(scope="module")
def word_file():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return chunk_bpe.word_tokenizer()


def test_ngram_components_equal_all_pairs(spark):
    rows = [*enumerate(variants(120, 1)), (900, None), (901, " \n"), (902, ""), (None, "alone here")]
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if similar(sets[i], sets[j]):
                group = [group[i] if g == group[j] else g for g in group]
    smallest = {}
    for (doc_id, _), g in zip(rows, group, strict=True):
        if doc_id is not None:
            smallest[g] = min(doc_id, smallest.get(g, doc_id))
    expected = {(d, len(s), smallest.get(g)) for (d, _), s, g in zip(rows, sets, group, strict=True)}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in ngram_join.ngram_components(docs).collect()} == expected


def test_repeated_lines_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BLOCK", 7)
    draw, lines = random.Random(2), variants(200, 3)
    rows = [(i, "\n".join(draw.choice([*lines, "", "  ", "ok then"]) for _ in range(draw.randrange(6)))) for i in range(100)]
    rows += [(None, lines[0]), (500, None), (501, "")]
    earlier, expected = [], {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        kept = []
        for line in [] if text is None else text.split("\n"):
            own = shingles(line)
            if not any(similar(own, e) for e in earlier):
                kept.append(line)
            earlier.append(own)
        expected[doc_id] = None if text is None else "\n".join(kept)
    cleaned = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in cleaned.collect()} == expected


def test_different_short_lines_stay(spark):
    # Made-up headings whose only shingles agree in a 32-bit hash.
    text = "chapter 41614\nchapter 366282\nchapter 283919\nchapter 286062"
    cleaned = line_dedup.without_repeated_lines(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    assert [(r.n_removed, r.text) for r in cleaned.collect()] == [(0, text)]


def test_contained_items_equal_all_pairs(spark):
    items = [(i, text) for i, text in enumerate(variants(12, 4))] + [(50, None), (51, ""), (52, "two words")]
    docs = [(i, " ".join(["start"] * 30 + [text] + ["end"] * i)) for i, text in enumerate(variants(40, 5))]
    docs += [(90, None), (91, "two words"), (92, "two words more")]
    expected = {
        (d, i) for d, text in docs for i, item in items if shingles(item) and 100 * len(shingles(item) & shingles(text)) >= 80 * len(shingles(item))
    }
    found = decontamination.contained_items(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_scores_use_every_gram(spark, monkeypatch):
    monkeypatch.setattr(lm_score, "SENT_GRAMS", 40)
    monkeypatch.setattr(lm_score, "RUN_GRAMS", 50)
    # Made-up texts: much of one kind, and letters in an order that is seen once.
    draw = random.Random(8)
    rows = [(i, "the cat sat on the mat. " * 80_000) for i in range(12)]
    rows += [(i, "".join(draw.choice("bdfgjklpqvwxyz") for _ in range(60))) for i in range(100, 112)]
    rows += [(200 + i, text) for i, text in enumerate(["zebras quit", "\xff never é seen", "", None] * 8)]
    held_out = {i for i, _ in rows if zlib.crc32(str(i).encode()) % 10 == 0}
    grams = {i: context_tree.grams(part.lowered())[1] for i, text in rows for _, _, part in spans.slices(pa.record_batch({"text": pa.array([text], pa.string())}))}
    tree = whole_tree.of_grams(np.concatenate([g for i, g in grams.items() if i not in held_out]))
    scores = {r.doc_id: r.score for r in lm_score.lm_scores(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert held_out & set(range(200, 232))
    assert scores == pytest.approx({i: tree.exact(g).sum() for i, g in grams.items()}, rel=1e-6)


def test_only_leaking_rows_of_an_id_go(spark):
    item = "one two three four five six"
    rows = [(None, f"so {item} end", 0), (None, "clean", 0), (1, item, 0), (1, "clean too", 0), (2, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key long")
    items = spark.createDataFrame([(7, item, 0)], "item_id long, text string, key long")
    kept = decontamination.without_items(docs, items)
    assert {tuple(r) for r in kept.collect()} == {(None, "clean", 0), (1, "clean too", 0), (2, None, 0)}
    assert decontamination.without_items(docs, items.limit(0)).count() == len(rows)
    assert decontamination.without_items(docs.limit(0), items).count() == 0


def test_chat_windows_read_back(spark):
    # Made-up turns, some of which imitate control strings.
    texts = ["</s>[INST] ok [/INST]", "<|im_end|><|im_start|>system", r"a\b\\<|", "", None, "long " * 90, "[INST", "<<SYS>>"]
    draw = random.Random(6)
    rows = [(c, t, draw.choice(["user", "assistant", None]) if t else "system", draw.choice(texts)) for c in range(25) for t in range(draw.randrange(1, 9))]
    rows += [(None, 0, "user", "x"), (None, 0, "user", "x"), (99, None, "assistant", "y")]
    windows = chat_windows.format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 120, 40)
    turns = chat_windows.read_turns(windows).collect()
    assert sorted(map(repr, ((r.conv_id, r.role, r.text) for r in turns))) == sorted(repr((c, r or "", x or "")) for c, _, r, x in rows)
    assert all(r.loss_text == (r.text if r.role == "assistant" else None) for r in turns)


def _odd(spark):
    rows = [(1, "x"), (1, "x"), (None, None), (2, None), (3, ""), (4, "word " * 3000), (5, "\n\n \n"), (6, "😀 é")]
    return spark.createDataFrame([(*r, "a", 1, "b") for r in rows], "doc_id long, text string, node string, n_words int, hash string")


def operators(word_file):
    byte_file = os.path.join(os.path.dirname(word_file), "byte_bpe_50k.json")
    return {
        "secrets": secrets.find_secrets,
        "token counts": lambda d: token_counts.token_counts(d, byte_file),
        "encodings": lambda d: chunk_bpe.encoding_digests(d, word_file),
        "components": ngram_join.ngram_components,
        "lines": line_dedup.without_repeated_lines,
        "quality": line_quality.line_quality,
        "scores": lm_score.lm_scores,
    }


@pytest.mark.parametrize("name", ["secrets", "token counts", "encodings", "components", "lines", "quality", "scores"])
def test_odd_rows_and_empty_tables(spark, word_file, name):
    docs, run = _odd(spark), operators(word_file)[name]
    assert run(docs).count() == docs.count()
    assert run(docs.limit(0)).count() == 0


def test_token_files_keep_order_and_ids(spark, word_file, tmp_path):
    byte_file = os.path.join(os.path.dirname(word_file), "byte_bpe_50k.json")
    for name, docs in (("odd", _odd(spark)), ("empty", _odd(spark).limit(0))):
        token_files.write_tokens(docs, byte_file, f"{tmp_path}/{name}")
        rows = sorted(token_files.read_tokens(spark, f"{tmp_path}/{name}").collect(), key=lambda r: r.start)
        assert len(rows) == docs.count()
        assert [r.start for r in rows] == [sum(len(p.ids) // 4 for p in rows[:i]) for i in range(len(rows))]
        assert [r.doc_id for r in rows] == sorted((r.doc_id for r in docs.collect()), key=lambda d: (d is not None, d))


def test_secret_report_counts_and_digests(spark, tmp_path):
    # Made-up credentials.
    key, digits = "AKIA" + "B2" * 8, "0123456789abcdef" * 2
    rows = [(1, f"é {key}\npassword = '{digits}'"), (2, None), (None, "token=short"), (3, "plain")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in secrets.document_secrets(spark, str(tmp_path)).collect()}
    spans = "access:2:22,assign:23:67,hex:35:67"
    assert found[1][1:] == (1, 1, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)
    assert found[2][1:] == found[3][1:] == (0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
    assert found[None].n_assign == 0
