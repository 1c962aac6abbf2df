"""Helpers to compare Spark results with expected rows as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v == v.quantize(decimal.Decimal("0.01")) else str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return bool(v)
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def json_value(text):
    """Parse JSON text for comparison by value (None stays None)."""
    return None if text is None else json.loads(text)


def canon(v):
    return json.dumps(v, sort_keys=True, ensure_ascii=False)


def rows_of(df, json_cols=()):
    out = []
    for r in df.collect():
        d = r.asDict()
        for c in json_cols:
            if d.get(c) is not None:
                d[c] = canon(json.loads(d[c]))
        out.append(tuple(norm(d[c]) for c in df.columns))
    return Counter(out)


def tuples(rows, json_idx=()):
    out = []
    for r in rows:
        r = list(r)
        for i in json_idx:
            if r[i] is not None:
                r[i] = canon(json.loads(r[i]))
        out.append(tuple(norm(x) for x in r))
    return Counter(out)


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in spark: {only_a}\nonly in expected: {only_b}"
