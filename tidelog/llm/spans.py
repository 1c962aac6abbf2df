"""Spans of text found in whole Arrow batches at once: words, lines and their 64-bit hashes.

The operators of this package that run in Python tasks work on the UTF-8 bytes
of a batch of texts, laid end to end, with one numpy pass instead of a loop per
word.  Spans are byte offsets ``[start, end)`` into that buffer and never cross
from one text into the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about this many bytes, which bounds the arrays a task holds.
SLICE_BYTES = 1 << 20
#: Spans of more bytes than this are hashed one by one.
LONG_SPAN = 4096

# Space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

# Odd multipliers of the multiply-and-shift hash.
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)


class Texts:
    """A slice of texts as one byte buffer; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data = data
        self.bounds = bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lowered(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return Texts(_LOWER[self.data], self.bounds)

    def text(self, i: int) -> bytes:
        return self.data[self.bounds[i] : self.bounds[i + 1]].tobytes()


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[int, int, Texts]]:
    """Yield ``(first, last, texts)`` for runs of the batch's rows; a null text is empty."""
    values = pc.fill_null(batch.column(column).cast(pa.large_string()), "").cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[values.offset : values.offset + len(values) + 1]
    buffer = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(values):
        last = int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(values))
        own = bounds[first : last + 1]
        yield first, last, Texts(buffer[own[0] : own[-1]], own - own[0])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    values = (values ^ (values >> np.uint64(32))) * _M1
    values = (values ^ (values >> np.uint64(29))) * _M2
    return values ^ (values >> np.uint64(32))


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span, eight bytes at a step for all spans at once.

    It depends on the span's bytes alone, so equal spans of different slices have equal hashes.
    """
    length = end - start
    out = mix(length.astype(np.uint64) + _M2)
    for i in np.flatnonzero(length > LONG_SPAN).tolist():
        out[i] = _long_hash(data[start[i] : end[i]], int(out[i]))
    live = np.flatnonzero(length <= LONG_SPAN)
    if not len(live):
        return out
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eight = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    at, left = start[live], length[live]
    while len(live):
        step = eight[at] & _KEEP[np.minimum(left, 8)]
        out[live] = mix(out[live] * _M1 + step)
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    return out


def _long_hash(part: np.ndarray, seed: int) -> np.uint64:
    import xxhash

    return np.uint64(xxhash.xxh3_64_intdigest(part.tobytes(), seed=seed))


def words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, end, text index)`` of every maximal run of bytes other than white space."""
    ink = ~_IS_SPACE[texts.data]
    before = np.empty_like(ink)
    before[:1] = False
    before[1:] = ink[:-1]
    after = np.empty_like(ink)
    after[-1:] = False
    after[:-1] = ink[1:]
    inner = texts.bounds[(texts.bounds > 0) & (texts.bounds < len(ink))]
    before[inner] = False
    after[inner - 1] = False
    start = np.flatnonzero(ink & ~before)
    end = np.flatnonzero(ink & ~after) + 1
    return start, end, owner(texts, start)


def cut_words(texts: Texts, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, end, text index)`` of the words at the cuts and at both ends of each text.

    They come in order, each once.  A cut or text end next to white space gives
    an empty span there.
    """
    at = np.concatenate([texts.bounds[:-1], texts.bounds[1:], cuts])
    text = np.concatenate([np.arange(len(texts)), np.arange(len(texts)), owner(texts, cuts)])
    low, high = texts.bounds[text], texts.bounds[text + 1]
    start, end = space_before(texts.data, at, low), space_after(texts.data, at, high)
    found = np.unique(np.stack([text, start, end], axis=1), axis=0)
    return found[:, 1], found[:, 2], found[:, 0]


def space_before(data: np.ndarray, at: np.ndarray, low: np.ndarray) -> np.ndarray:
    """The nearest position from ``at`` down to ``low`` that has white space before it, else ``low``."""
    spaces = np.concatenate([[-1], np.flatnonzero(_IS_SPACE[data])])
    return np.maximum(spaces[np.searchsorted(spaces, at) - 1] + 1, low)


def space_after(data: np.ndarray, at: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The nearest position from ``at`` up to ``high`` that holds white space, else ``high``."""
    spaces = np.concatenate([np.flatnonzero(_IS_SPACE[data]), [len(data)]])
    return np.minimum(spaces[np.searchsorted(spaces, at)], high)


def owner(texts: Texts, at: np.ndarray) -> np.ndarray:
    """Index of the text that holds each byte position."""
    return np.searchsorted(texts.bounds, at, side="right") - 1


def characters(data: np.ndarray) -> np.ndarray:
    """Running count of code points: the number that start before each byte, and the total last."""
    return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])


def runs(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text index, hash, length)`` of the run of up to ``width`` words that begins at each word."""
    start, end, text = words(texts)
    word = hashes(texts.data, start, end)
    last = np.cumsum(np.bincount(text, minlength=len(texts)))[text]
    step = np.arange(len(word))
    run = np.zeros(len(word), dtype=np.uint64)
    for k in range(width):
        at = np.flatnonzero(step + k < last)
        run[at] = run[at] * _M1 + word[at + k] + np.uint64(k + 1)
    return text, mix(run), np.minimum(last - step, width)


def shingles(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``(text index, hash)`` of every run of ``width`` words, sorted and without repeats.

    A text with fewer words has its whole word sequence as its only run; a text
    without words has none.
    """
    text, run, length = runs(texts, width)
    first = np.ones(len(text), dtype=bool)
    first[1:] = text[1:] != text[:-1]
    keep = (length == width) | first
    return distinct(text[keep], run[keep])


def distinct(text: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs sorted by text, then value, each once."""
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    return text[new], value[new]
