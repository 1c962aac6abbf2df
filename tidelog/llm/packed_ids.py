"""Patched frame-of-reference coding of token ids.

Ids are coded in blocks of 128.  A block stores its smallest id, the distances
from it in as few bits as suit most of them, and apart from that the few ids
whose distance needs more.  The start of every block is kept, so any block can
be read alone.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK = 128
#: A block's width fits one of these shares of its ids, whichever makes it smallest.
SHARES = (0.5, 0.75, 0.9, 0.95, 1.0)
_EXCEPTION_BITS = 8 + 32


class Packed(NamedTuple):
    """Coded ids: per block the smallest id, width, number of exceptions and first 32-bit word of its data."""

    count: int
    low: bytes
    width: bytes
    exceptions: bytes
    starts: bytes
    data: bytes
    places: bytes
    values: bytes


def pack(ids: np.ndarray) -> Packed:
    """Code an array of ids below 2**32; the last block is filled up with its last id."""
    ids = np.asarray(ids, dtype=np.uint32)
    blocks = -(-len(ids) // BLOCK)
    filled = np.concatenate([ids, np.repeat(ids[-1:], blocks * BLOCK - len(ids))]).reshape(blocks, BLOCK)
    low = filled.min(axis=1) if blocks else np.zeros(0, dtype=np.uint32)
    away = filled - low[:, None]
    bits = np.frexp(away.astype(np.float64))[1].astype(np.uint8)
    ranked = np.sort(bits, axis=1)
    widths = np.stack([ranked[:, int(np.ceil(s * BLOCK)) - 1] for s in SHARES])
    over = np.stack([(bits > w[:, None]).sum(axis=1) for w in widths])
    best = np.argmin(widths.astype(np.int64) * BLOCK + over * _EXCEPTION_BITS, axis=0)
    width = widths[best, np.arange(blocks)]
    row, place = np.nonzero(bits > width[:, None])
    words = width.astype(np.int64) * (BLOCK // 32)
    starts = np.cumsum(words) - words
    data = np.zeros(words.sum(), dtype=np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        own = np.flatnonzero(width == w)
        data[starts[own][:, None] + np.arange(w * BLOCK // 32)] = _to_words(away[own], w)
    return Packed(
        len(ids),
        low.tobytes(),
        width.tobytes(),
        np.bincount(row, minlength=blocks).astype(np.uint8).tobytes(),
        starts.astype(np.uint32).tobytes(),
        data.tobytes(),
        place.astype(np.uint8).tobytes(),
        away[row, place].tobytes(),
    )


def unpack(packed: Packed, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of blocks ``first`` to ``last`` (exclusive; all by default)."""
    low = np.frombuffer(packed.low, dtype=np.uint32)[first:last]
    width = np.frombuffer(packed.width, dtype=np.uint8)[first:last]
    starts = np.frombuffer(packed.starts, dtype=np.uint32)[first:last].astype(np.int64)
    data = np.frombuffer(packed.data, dtype=np.uint32)
    away = np.zeros((len(low), BLOCK), dtype=np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        own = np.flatnonzero(width == w)
        away[own] = _from_words(data[starts[own][:, None] + np.arange(w * BLOCK // 32)], w)
    number = np.frombuffer(packed.exceptions, dtype=np.uint8).astype(np.int64)
    begin = int(number[:first].sum())
    number = number[first:last]
    kept = slice(begin, begin + int(number.sum()))
    place = np.frombuffer(packed.places, dtype=np.uint8)[kept]
    away[np.repeat(np.arange(len(low)), number), place] = np.frombuffer(packed.values, dtype=np.uint32)[kept]
    return (away + low[:, None]).reshape(-1)[: packed.count - first * BLOCK]


def _to_words(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 128 numbers as rows of ``4 * width`` words; bits above ``width`` are cut off."""
    values = values.astype(np.uint64) & np.uint64((1 << width) - 1)
    out = np.zeros((len(values), width * BLOCK // 32 + 1), dtype=np.uint64)
    for i in range(BLOCK):
        word, shift = divmod(i * width, 32)
        moved = values[:, i] << np.uint64(shift)
        out[:, word] |= moved & np.uint64(0xFFFFFFFF)
        out[:, word + 1] |= moved >> np.uint64(32)
    return out[:, :-1].astype(np.uint32)


def _from_words(words: np.ndarray, width: int) -> np.ndarray:
    wide = np.concatenate([words, np.zeros((len(words), 1), dtype=np.uint32)], axis=1).astype(np.uint64)
    out = np.empty((len(words), BLOCK), dtype=np.uint32)
    for i in range(BLOCK):
        word, shift = divmod(i * width, 32)
        both = wide[:, word] | (wide[:, word + 1] << np.uint64(32))
        out[:, i] = (both >> np.uint64(shift)) & np.uint64((1 << width) - 1)
    return out
