"""Top products and hard negatives against brute force on small made-up vectors."""

from __future__ import annotations

import math
import random

import pyarrow as pa
import pytest

from tidelog.llm import hard_negatives, top_products, vectors

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def made_rows(count, width, seed, spread=1.0):
    """Random vectors of uneven length with copies, ties, zeros and rows that take no part."""
    draw = random.Random(seed)
    rows = []
    for i in range(count):
        size = draw.choice([0.2, 1.0, spread])
        vector = [draw.gauss(0, 1) * size for _ in range(width)]
        if rows and i % 4 == 0:
            vector = list(draw.choice(rows)[1] or vector)
        rows.append((i, vector, draw.randrange(3), "x"))
    rows += [rows[10], rows[10], rows[0]]  # repeated rows
    rows += [(None, rows[3][1], 1, None), (count, [0.0] * width, 1, "x"), (count + 1, rows[5][1][:2], 1, "x"), (count + 2, [], 0, "x")]
    rows += [(1000, None, 1, "x"), (1050, [None] * width, 1, "x"), (1100, [math.nan] * width, 1, "x"), (1150, [math.inf] * width, 0, "x")]
    rows += [(1200, rows[7][1], None, "x")]
    return rows


def whole(rows, scale):
    """``(vec_id, vector, label)`` of the rows that take part."""
    out = []
    for vec_id, vector, label, _ in rows:
        if vector is not None and all(v is not None and math.isfinite(v) for v in vector):
            out.append((vec_id, [math.floor(scale * v) for v in vector], label))
    return out


def product(a, b):
    return sum(x * y for x, y in zip(a, b, strict=False))


def ranked(found, k):
    return sorted(found, key=lambda f: (-f[1], f[0] is None, f[0] or 0))[:k]


@pytest.fixture(params=[(1.0, 16), (20.0, 16), (1.0, 2**23)], ids=["even", "uneven lengths", "beyond doubles"])
def case(request, spark):
    spread, scale = request.param
    rows = made_rows(150, 11, 5, spread)
    table = spark.createDataFrame(rows, SCHEMA)
    # Components as the table's floats hold them.
    return [tuple(r) for r in table.collect()], table.repartition(5), scale


def test_top_products_equal_brute_force(case):
    rows, table, scale = case
    data = whole(rows, scale)
    expected = set()
    for vec_id in sorted({r[0] for r in data if r[0] is not None and r[0] % 5 == 0}):
        vector = next(r[1] for r in data if r[0] == vec_id)
        found = [(r[0], product(vector, r[1])) for r in data if r[0] != vec_id]
        expected |= {(vec_id, n, other, score) for n, (other, score) in enumerate(ranked(found, 4), 1)}
    ready = vectors.whole_vectors(table, scale)
    got = top_products.top_products(ready.where("vec_id % 5 = 0"), ready, 4).collect()
    assert len(got) == len(expected)
    assert {tuple(r) for r in got} == expected


def test_close_copies_are_found_by_coordinate(spark, monkeypatch):
    draw = random.Random(3)
    rows = []
    for i in range(300):  # six bundles of vectors, all of one length
        vector = [5.0 * (d == i % 6) + draw.gauss(0, 0.4) for d in range(8)]
        rows.append((i, [9 * v / math.hypot(*vector) for v in vector], 0, "x"))
    used = []
    plain = top_products._Search._by_coordinate

    def counted(self, queries, *rest):
        used.append(len(queries))
        return plain(self, queries, *rest)

    table = vectors.whole_vectors(spark.createDataFrame(rows, SCHEMA), 256).toPandas().sort_values("length", ascending=False)
    monkeypatch.setattr(top_products._Search, "_by_coordinate", counted)
    whole_table = pa.Table.from_pandas(table[["vec_id", "vector", "length"]], preserve_index=False)
    search = top_products._Search(whole_table.slice(0, 50), 3)
    for batch in whole_table.to_batches(max_chunksize=60):
        list(search.look(batch))
    (out,) = search.end()
    data = table.to_dict("records")
    for query in data[:50]:
        best = ranked([(r["vec_id"], product(query["vector"], r["vector"])) for r in data if r["vec_id"] != query["vec_id"]], 3)
        mine = [(r["vec_id"], r["score"]) for r in out.to_pylist() if r["query_id"] == query["vec_id"]]
        assert ranked(mine, 3) == best
    assert sum(used) > 0


def test_hard_negatives_equal_brute_force(case):
    rows, table, scale = case
    data = [r for r in whole(rows, scale) if r[2] is not None]
    expected = set()
    for vec_id, vector, label in data:
        if vec_id is None or vec_id % 5:
            continue
        scored = [(other, product(vector, v), kind) for other, v, kind in data if other != vec_id]
        for positive, high in set(ranked([s[:2] for s in scored if s[2] == label], 4)):
            fits = [s[:2] for s in scored if s[2] != label and 80 * high <= 100 * s[1] <= 100 * high]
            expected |= {(vec_id, positive, n, other, high, score) for n, (other, score) in enumerate(ranked(fits, 3), 1)}
    got = hard_negatives.hard_negatives(table, every=5, positives=4, negatives=3, scale=scale).collect()
    assert len(got) == len(expected)
    assert {tuple(r) for r in got} == expected
    assert expected


def test_no_rows(spark):
    table = spark.createDataFrame([], SCHEMA)
    ready = vectors.whole_vectors(table, 256)
    assert top_products.top_products(ready, ready, 5).collect() == []
    assert hard_negatives.hard_negatives(table).collect() == []
