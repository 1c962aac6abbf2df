"""The operators' own methods against plain Python on small made-up texts."""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import whole_tree
from tidelog.llm import byte_bpe, chunk_bpe, context_tree, line_quality, packed_ids, secrets, spans
from tidelog.llm.similar_sets import linked

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slices(texts):
    return list(spans.slices(pa.record_batch({"text": pa.array(texts, pa.string())})))


def made_texts(parts, count, length, seed):
    pick = random.Random(seed)
    return ["".join(pick.choice(parts) for _ in range(pick.randrange(length))) for _ in range(count)]


def test_hashes_do_not_depend_on_neighbours():
    draw = random.Random(7)
    for size in (4096, 4097, 10_000):
        word = "".join(draw.choice("abcdef") for _ in range(size))
        found = set()
        for others in ([], ["x" * 6000], ["y" * 9000] * 12, ["z" * 30_000, "short"]):
            (_, _, part), = slices([" ".join([*others, word])])
            start, end, _ = spans.words(part)
            found.add(int(spans.hashes(part.data, start, end)[-1]))
        assert len(found) == 1


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_base_secrets_equal_regular_expressions():
    assign = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")

    def expected(text):
        found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        return sorted(found)

    # Made-up credentials, whole and broken.
    parts = ["token", "secret", "=", " = ", ": ", "'", "abc", "abcdef", "é", "\n", "AKIA", "ABCDEFGH12345678"]
    parts += ["0123456789abcdef", "deadbeef", " ", "APIKEY", "ſecret", "=="]
    scan, exact = secrets._compiled(secrets.RULES)
    rows = scan.rows()
    hits = {id(row) for row, marks in zip(rows, scan.marks, strict=True) if marks}
    for text in made_texts(parts, 3000, 14, 1):
        found = secrets._in_text(text.encode(), rows[scan.start], hits, secrets.RULES, exact)
        base = [(f["start"], secrets.BASE_KINDS.index(f["kind"]), f["end"]) for f in found if f["kind"] in secrets.BASE_KINDS]
        assert base == expected(text), text


ODD_PARTS = [" ", "  ", "\n", "\t", "a", "don", "'t", "'", "é", ".", "!!", "12", "\xa0", "　", "\x85", "日本", "😀", "́", "\r\n", " the"]
ODD_PARTS += ["<|endoftext|>", "<|endof", "text|>", "Σ", "İ"]


@pytest.mark.parametrize(("file", "encoder"), [("byte_bpe_50k.json", byte_bpe.WordEncoder), ("word_bpe_49k.json", chunk_bpe.ChunkEncoder)])
def test_encoders_equal_the_library(tokenizers, file, encoder, monkeypatch):
    monkeypatch.setattr(chunk_bpe, "CUT_BITS", 2)
    tokenizer = byte_bpe.load(os.path.join(tokenizers, file))
    texts = [*made_texts(ODD_PARTS, 2000, 20, 2), "", None]
    got = []
    for _, _, part in slices(texts):
        ids, counts = encoder(tokenizer).ids(part)
        got += [own.tolist() for own in np.split(ids, np.cumsum(counts)[:-1])]
    assert got == [e.ids for e in tokenizer.encode_batch_fast([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("count", [0, 1, 127, 128, 129, 3000])
@pytest.mark.parametrize("largest", [1, 2, 50_000, 2**32])
def test_packed_ids_round_trip(count, largest):
    draw = np.random.default_rng(count)
    ids = (draw.integers(0, largest, count) * (draw.random(count) < 0.9)).astype(np.uint32)
    packed = packed_ids.pack(ids)
    assert (packed_ids.unpack(packed) == ids).all()
    assert (packed_ids.unpack(packed, 1, 2) == ids[128:256]).all()


def test_similar_sets_equal_all_pairs():
    draw = random.Random(5)
    bases = [draw.sample(range(400), 60) for _ in range(3)]
    sets = [set(draw.choice(bases)) - set(draw.sample(range(400), 40)) | set(draw.sample(range(400), draw.randrange(6))) for _ in range(90)]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b):
                group = [group[i] if g == group[j] else g for g in group]
    got = linked([np.array(sorted(s), dtype=np.uint64) for s in sets], 80)
    assert len(set(zip(group, got.tolist(), strict=True))) == len(set(group)) == len(set(got.tolist()))


def test_quality_measures_equal_plain_python():
    def expected(text):
        text = text or ""
        words, seen, repeated = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            if WORD.search(line):
                repeated += line in seen
                seen.add(line)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = collections.Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)

    texts = [*made_texts(["a ", "b ", "é ", "\n", "|", "a b\n", "", "\t", "word. "], 1500, 50, 3), None]
    for first, last, part in slices(texts):
        measures = line_quality.assess(part).measures
        got = list(zip(*(measures[m].tolist() for m in list(measures)[:5]), strict=True))
        assert got == [expected(t) for t in texts[first:last]]


def test_context_tree_chances_sum_to_one_and_learn():
    (_, _, part), = slices(["the cat sat on the mat. " * 50, "", None])
    gram = context_tree.grams(part)[1]
    context = np.uint64(int.from_bytes(b" cat") << 8)
    known, times = np.unique(gram, return_counts=True)
    after = context + np.arange(256, dtype=np.uint64)
    every = np.union1d(known, after)
    count = np.zeros(len(every), dtype=np.int64)
    count[np.searchsorted(every, known)] = times
    value = context_tree.log10_chances(every, count, context_tree.short_contexts(*context_tree.suffix_sums(every, count)))
    assert np.isclose((10 ** value[np.searchsorted(every, after)]).sum(), 1)
    assert np.allclose(value, whole_tree.of_grams(gram).exact(every))
    found, is_known = context_tree.KnownGrams(every, value).find(gram)
    assert is_known.all()
    assert np.allclose(found, value[np.searchsorted(every, gram)], atol=1e-5)
    assert -found.mean() / np.log10(2) < 1
