"""Spelling variants against brute force on small made-up words."""

from __future__ import annotations

import collections
import itertools
import random

import pytest

from tidelog.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def grouped(words, letters=5, least=3, ratio=2):
    count = {w: n for w, n in collections.Counter(words).items() if w is not None and len(w) >= letters and n >= least}
    near = collections.defaultdict(list)
    for a, b in itertools.combinations(count, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-count[o], o))
        if count[best] >= ratio * count[word]:
            form[word] = best
    rows = set()
    for word, n in count.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), count.get(form.get(word))))
    return rows


def made_words(letters, lengths, count, seed):
    draw = random.Random(seed)
    words = []
    for _ in range(count):
        word = "".join(draw.choice(letters) for _ in range(draw.choice(lengths)))
        words += [word] * draw.choice([1, 2, 3, 4, 9, 30])
        for _ in range(3):  # chains of misspellings
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice([draw.choice(letters), "", word[at] * 2]) + word[at + 1 :] or "a"
            words += [word] * draw.choice([1, 3, 5])
    return words


@pytest.mark.parametrize("held", [spelling.HELD_WORDS, 20], ids=["one task a length", "lengths divided"])
def test_groups_equal_brute_force(spark, monkeypatch, held):
    monkeypatch.setattr(spelling, "HELD_WORDS", held)
    words = made_words("abá", range(5, 9), 60, 1) + made_words("abcdefghàÿ", range(4, 12), 80, 2)
    words += ["x" * 400] * 5 + ["x" * 401] * 50 + ["xy" * 200] * 4 + [None, "", None]
    table = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long").repartition(4)
    expected = grouped(words)
    got = spelling.spelling_variants(table).collect()
    assert len(got) == len(expected)
    assert {tuple(r) for r in got} == expected
    assert any(form not in (None, root) for _, form, root, *_ in expected)


def test_runs_of_letters(spark):
    rows = [(1, "Über-ABC des Łukasz: naïve×2 ÀB"), (2, None), (3, ""), (None, "12 x")]
    got = spelling.letter_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(r) for r in got] == [(1, w) for w in ["Über", "abc", "des", "ukasz", "naïve×", "Àb"]] + [(None, "x")]


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).collect() == []
