"""Quality rules that clean documents line by line before they judge them whole.

Each line is tested for navigation, boilerplate and missing punctuation.  Lines
that fail are removed, and a document that loses too much of its text that way
is rejected, as is one that is too short or mostly repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import spans
from tidelog.llm.tables import read

#: A line with at least one separator or symbol per this many words is navigation or ornament.
WORDS_PER_SEPARATOR = 3
#: Lines of this many words or more must end a sentence, except in scripts that do not mark where one ends.
SENTENCE_WORDS = 12
#: Phrases that mark a line of up to BOILERPLATE_WORDS words as boilerplate, in lower case.
BOILERPLATE = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "privacy policy",
    "terms of use",
    "uses cookies",
    "alle rechte vorbehalten",
    "todos los derechos reservados",
    "todos os direitos reservados",
    "tous droits réservés",
    "tutti i diritti riservati",
    "права защищены",
)
BOILERPLATE_WORDS = 30
#: A document must keep at least this percentage of the characters of its words.
LEAST_KEPT = 50
#: Base limits: fewest words, and the largest percentage of words inside repeated five-word windows.
LEAST_WORDS, MOST_REPEATED = 10, 20
WINDOW = 5

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_SEPARATOR_TEXTS = ("»", "•", "·", "›")
_SENTENCE_END = np.zeros(256, dtype=bool)
_SENTENCE_END[list(b".!?")] = True
_BEHIND_END = np.zeros(256, dtype=bool)
_BEHIND_END[[*spans.SPACES, *b"\"')]"]] = True


def _code_points(pattern: str) -> np.ndarray:
    """Which code points beyond ASCII ``pattern`` matches; those above the second plane, rare ideographs, never do."""
    found = regex.findall(pattern, "".join(map(chr, (*range(128, 0xD800), *range(0xE000, 0x20000)))))
    out = np.zeros(0x110000, dtype=bool)
    out[[ord(c) for c in found]] = True
    return out


#: Characters beyond ASCII that end a sentence, that may close one behind its full stop, and that belong to scripts
#: which leave sentence ends unmarked or mark phrases instead.
_WIDE_ENDS = _code_points(r"[\p{Sentence_Break=STerm}\p{Sentence_Break=ATerm}…]")
_WIDE_CLOSING = _code_points(r"[\p{Pe}\p{Pf}\p{Pi}\p{Zs}]")
_UNMARKED = _code_points(r"[\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]")


class Assessment(NamedTuple):
    """Per text: the measures by name, whether to keep it, and its spans of kept lines if any line goes."""

    measures: dict[str, np.ndarray]
    kept: np.ndarray
    lines: dict[int, list[tuple[int, int]]]


def assess(texts: spans.Texts) -> Assessment:
    """Measure texts and apply the line rules and the document rules."""
    data, count = texts.data, len(texts)
    start, end, text = spans.words(texts)
    characters = spans.characters(data)
    word_chars = characters[end] - characters[start]

    def per_text(of: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(of, weights, minlength=count).astype(np.int64)

    line_start, line_end, line_text = lines(texts)
    first = np.searchsorted(start, line_start)
    words = np.searchsorted(start, line_end) - first
    inked = words > 0
    failed = inked & _line_fails(data, line_start, line_end, words)
    chars_before = np.concatenate([[0], np.cumsum(word_chars)])
    lost = per_text(line_text[failed], (chars_before[first + words] - chars_before[first])[failed])
    n_words, all_chars = per_text(text), per_text(text, word_chars)
    repeated = _words_in_repeats(texts)
    measures = {
        "n_words": n_words,
        "word_chars": all_chars,
        "n_symbols": per_text(spans.owner(texts, np.flatnonzero(_SYMBOLS[data]))),
        "n_dup_lines": per_text(line_text[inked][_seen_before(data, line_start[inked], line_end[inked], line_text[inked])]),
        "n_repeat_words": per_text(text[repeated]),
    }
    base_failed = (n_words < LEAST_WORDS) | (100 * measures["n_repeat_words"] > MOST_REPEATED * n_words)
    measures["base_failed"] = base_failed
    kept = ~base_failed & (100 * (all_chars - lost) >= LEAST_KEPT * all_chars)
    thinned = np.zeros(count, dtype=bool)
    thinned[line_text[failed]] = True
    left: dict[int, list[tuple[int, int]]] = {i: [] for i in np.flatnonzero(thinned & kept).tolist()}
    stay = ~failed & (thinned & kept)[line_text]
    for i, a, b in zip(line_text[stay].tolist(), line_start[stay].tolist(), line_end[stay].tolist(), strict=True):
        left[i].append((a, b))
    return Assessment(measures, kept, left)


def lines(texts: spans.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, end, text index)`` of the line-feed-separated lines of every text, empty ones included."""
    breaks = np.flatnonzero(texts.data == 10)
    of = spans.owner(texts, breaks)
    every = np.arange(len(texts))
    start, end = np.concatenate([texts.bounds[:-1], breaks + 1]), np.concatenate([breaks, texts.bounds[1:]])
    start_text, end_text = np.concatenate([every, of]), np.concatenate([of, every])
    order, order_end = np.lexsort((start, start_text)), np.lexsort((end, end_text))
    return start[order], end[order_end], start_text[order]


def _line_fails(data: np.ndarray, start: np.ndarray, end: np.ndarray, words: np.ndarray) -> np.ndarray:
    def within(at: np.ndarray) -> np.ndarray:
        """How many of the positions lie in each line."""
        return np.searchsorted(at, end) - np.searchsorted(at, start)

    content = data.tobytes()
    separators = within(np.flatnonzero(_SYMBOLS[data]))
    for mark in _SEPARATOR_TEXTS:
        separators = separators + within(_places(content, mark.encode()))
    navigation = (separators > 0) & (separators * WORDS_PER_SEPARATOR >= words)
    lowered = spans.Texts(data, start).lowered().data.tobytes()
    boilerplate = np.zeros(len(start), dtype=bool)
    for phrase in BOILERPLATE:
        boilerplate |= within(_places(lowered, phrase.encode())) > 0
    wide = np.flatnonzero(data >= 0xC0)
    character = _decoded(data, wide)
    stops = np.flatnonzero(_SENTENCE_END[data])
    behind = np.append(data, np.uint8(10))[stops + 1]
    closed = _BEHIND_END[behind] | np.isin(stops + 1, end) | np.isin(stops + 1, wide[_WIDE_CLOSING[character]])
    ended = (within(stops[closed]) > 0) | (within(wide[_WIDE_ENDS[character]]) > 0)
    unmarked = within(wide[_UNMARKED[character]]) >= words
    unended = (words >= SENTENCE_WORDS) & ~ended & ~unmarked
    return navigation | (boilerplate & (words <= BOILERPLATE_WORDS)) | unended


def _decoded(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Code points of the characters beyond ASCII that start at ``at``."""
    padded = np.concatenate([data, np.zeros(3, dtype=np.uint8)])
    lead, *rest = (padded[at + k].astype(np.int64) for k in range(4))
    second, third, fourth = (byte & 0x3F for byte in rest)
    two = (lead & 0x1F) << 6 | second
    three = (lead & 0x0F) << 12 | second << 6 | third
    four = (lead & 0x07) << 18 | second << 12 | third << 6 | fourth
    return np.where(lead < 0xE0, two, np.where(lead < 0xF0, three, np.minimum(four, 0x10FFFF)))


def _places(content: bytes, part: bytes) -> np.ndarray:
    found, at = [], content.find(part)
    while at >= 0:
        found.append(at)
        at = content.find(part, at + 1)
    return np.array(found, dtype=np.int64)


def _seen_before(data: np.ndarray, start: np.ndarray, end: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which lines equal an earlier line of the same text."""
    order = np.lexsort((np.arange(len(start)), key := spans.hashes(data, start, end), text))
    again = np.zeros(len(start), dtype=bool)
    again[order[1:]] = (text[order[1:]] == text[order[:-1]]) & (key[order[1:]] == key[order[:-1]])
    return again


def _words_in_repeats(texts: spans.Texts) -> np.ndarray:
    """Which words lie in a five-word window that occurs twice or more in their text."""
    text, run, length = spans.runs(texts, WINDOW)
    full = np.flatnonzero(length == WINDOW)
    order = full[np.lexsort((run[full], text[full]))]
    same = (text[order[1:]] == text[order[:-1]]) & (run[order[1:]] == run[order[:-1]])
    begins = np.union1d(order[1:][same], order[:-1][same])
    edge = np.zeros(len(text) + 1, dtype=np.int64)
    edge[begins] += 1
    edge[begins + WINDOW] -= 1  # begins are distinct, and so are their ends
    return np.cumsum(edge[:-1]) > 0


def line_quality(docs: DataFrame) -> DataFrame:
    """Measures and verdict for each document's whole text.

    Returns one row per input row: ``doc_id``; ``n_words``; ``word_chars``, the
    characters in words; ``n_symbols``; ``n_dup_lines``, lines equal to an
    earlier one; ``n_repeat_words``, words inside repeated five-word windows;
    ``base_failed``; and ``kept``.  Null, empty and blank texts have no words and
    are not kept.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, texts in spans.slices(batch):
                found = assess(texts)
                columns = {"doc_id": batch.column("doc_id").slice(first, last - first), **found.measures, "kept": found.kept}
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run,
        f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " base_failed boolean, kept boolean",
    )


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their failed lines removed; all columns stay, ``n_chars`` follows the text.

    Each row is judged alone, so repeated rows stay or go alike.  Null, empty and
    blank texts go, and an empty table stays empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, texts in spans.slices(batch):
                found = assess(texts)
                part = batch.slice(first, last - first)
                if found.lines:
                    new = part.column("text").to_pylist()
                    for i, left in found.lines.items():
                        new[i] = b"\n".join(texts.data[a:b].tobytes() for a, b in left).decode()
                    part = part.set_column(part.schema.get_field_index("text"), "text", pa.array(new, part.schema.field("text").type))
                yield part.filter(pa.array(found.kept))

    cleaned = docs.mapInArrow(run, docs.schema)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality measures and verdicts of all documents."""
    return line_quality(read(spark, base, "documents"))
