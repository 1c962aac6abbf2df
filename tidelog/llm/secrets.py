"""Credentials in documents: every rule is part of one automaton that reads each byte once."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from operator import getitem
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import spans
from tidelog.llm.automaton import Automaton, compile_patterns
from tidelog.llm.tables import read


class Rule(NamedTuple):
    """A secret of kind ``kind`` is ``head`` followed by ``value``; ``value`` has at least ``least`` bytes.

    A match with a shorter value is dropped but still takes up its text.  Prefer
    ``least`` to counted repeats: those multiply the states of the automaton.  A
    secret of several lines matches by its first one and reaches to the next match
    of the regular expression ``close``, unless another secret of its kind begins
    before that.
    """

    kind: str
    head: str
    value: str
    least: int = 0
    ignore_case: bool = False
    close: bytes = b""


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]+", 6, True),
    Rule("access", "", "AKIA[A-Z0-9]+", 20),
    Rule("hex", "", "[0-9a-f]{24,}"),
    Rule("code_host", "gh[opsur]_", "[A-Za-z0-9]+", 36),
    Rule("chat", "xox[abprs]-", "[A-Za-z0-9-]+", 10),
    Rule("web_token", "", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("private_key", "", "-----BEGIN [A-Z ]*PRIVATE KEY-----", close=b"-----END [A-Z ]*PRIVATE KEY-----"),
    Rule("url_login", r"://[^\x00-\x20/:@]+:", r"[^\x00-\x20/:@]+@", 4),
)
BASE_KINDS = ("assign", "access", "hex")


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All secrets of each document's whole text.

    Returns one row per input row: ``doc_id`` and ``secrets``, an array of
    ``(kind, start, end)`` in code points with ``end`` exclusive, ordered by start,
    then by the rules' order.  Matches of one rule are leftmost and do not
    overlap; those of different rules may.  Null and empty texts have none.
    No rule's ``head`` or ``value`` may match a line feed.
    """
    scan, exact = _compiled(rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = scan.rows()
        begin = rows[scan.start]
        hit = [row for row, marks in zip(rows, scan.marks, strict=True) if marks]
        found_rows = {id(row) for row in hit}
        for batch in batches:
            out = [
                _in_text(texts.text(i), begin, found_rows, rules, exact)
                for _, _, texts in spans.slices(batch)
                for i in range(len(texts))
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, type=_SPANS)], names=["doc_id", "secrets"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, secrets array<struct<kind: string, start: long, end: long>>"
    )


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _compiled(rules: tuple[Rule, ...]) -> tuple[Automaton, list[Automaton]]:
    """The automaton that tells whether a line holds any secret, and one per rule that measures a match."""
    folds = [r.ignore_case for r in rules]
    scan = compile_patterns([[(r.head, None), (r.value, "hit")] for r in rules], folds, search=True)
    if any(scan.table[s][10] not in (scan.start, s) for s in range(len(scan.table))):
        raise ValueError("a rule matches across lines")
    return scan, [compile_patterns([[(r.head, "head"), (r.value, "end")]], [r.ignore_case], search=False) for r in rules]


def _in_text(data: bytes, begin: list, found: set[int], rules: tuple[Rule, ...], exact: list[Automaton]) -> list[dict]:
    """Scan line by line; only lines in which the combined automaton ends in a hit are looked at again."""
    if id(reduce(getitem, data, begin)) not in found:
        return []
    out, offset, counted, characters = [], 0, 0, 0
    opened: dict[int, list[tuple[int, int, int]]] = {k: [] for k, rule in enumerate(rules) if rule.close}
    for line in data.split(b"\n"):
        if id(reduce(getitem, line, begin)) in found:
            matches = sorted(
                (start, kind, end) for kind, rule in enumerate(rules) for start, end in _matches(line, exact[kind], rule.least)
            )
            characters += _code_points(data[counted:offset])
            counted = offset
            count = spans.characters(np.frombuffer(line, dtype=np.uint8))
            for i, (s, k, e) in enumerate(matches, len(out)):
                if k in opened:
                    opened[k].append((i, offset + s, offset + e))
            out += [
                {"kind": rules[k].kind, "start": characters + int(count[s]), "end": characters + int(count[e])} for s, k, e in matches
            ]
        offset += len(line) + 1
    for kind, begun in opened.items():
        for (i, _, end), (_, following, _) in pairwise([*begun, (-1, len(data), 0)]):
            closing = re.compile(rules[kind].close).search(data, end, following)
            if closing:
                out[i]["end"] += _code_points(data[end : closing.end()])
    return out


def _code_points(data: bytes) -> int:
    return int(spans.characters(np.frombuffer(data, dtype=np.uint8))[-1])


def _matches(line: bytes, rule: Automaton, least: int) -> Iterator[tuple[int, int]]:
    """Leftmost matches that do not overlap; each takes the longest end."""
    table, marks, at = rule.table, rule.marks, 0
    first = [table[rule.start][b] for b in range(256)]
    while at < len(line):
        state, value, end = rule.start, at, None
        if first[line[at]]:
            for i in range(at, len(line)):
                state = table[state][line[i]]
                if not state:
                    break
                if "end" in marks[state]:
                    end = i + 1
                elif "head" in marks[state]:
                    value = i + 1
        if end is not None and end - value >= least:
            yield at, end
        at = end or at + 1


def _of_kinds(*kinds: str) -> Column:
    return F.filter("secrets", lambda s: s["kind"].isin(*kinds))


def _written(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of all documents: counts of the three base kinds, a digest of their spans, and all spans.

    A span is written ``kind:start:end``; spans are ordered by start, then kind,
    and joined by commas.
    """
    found = find_secrets(read(spark, base, "documents"))
    base_spans = _of_kinds(*BASE_KINDS)
    counts = [F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(_written(base_spans), 256).alias("base_sha256"), _written(F.col("secrets")).alias("spans")
    )
