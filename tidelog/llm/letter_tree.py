"""K-d trees over letter counts, to find words that are one edit apart.

One inserted letter adds one to one count, one replaced letter also takes one
from another: words an edit apart are at most two apart in their counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np

#: Letters are counted by their code point modulo this; letters that share a count only blur distances.
LETTERS = 32
#: Counts stop here, which never moves two words further apart.
MOST = 100
#: Letters of word pairs compared at a time.
COMPARED = 4 << 20


def codes(words: list[str]) -> np.ndarray:
    """Code points of words of one length, one row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").reshape(len(words), -1)


def letter_counts(words: np.ndarray, parts: int = 1) -> np.ndarray:
    """How often each letter occurs in each of ``parts`` equal stretches of words of one length."""
    count, length = words.shape
    column = words.astype(np.int64) % LETTERS + np.arange(length) * parts // length * LETTERS
    width = parts * LETTERS
    out = np.bincount((column + np.arange(count)[:, None] * width).ravel(), minlength=count * width)
    return np.minimum(out, MOST).astype(np.int8).reshape(count, width)


@dataclass
class Node:
    """Points, and on inner nodes the halves into which one coordinate divides them."""

    rows: np.ndarray
    axis: int = -1
    #: Per half: the range of the coordinate here, the range in the half, and the half.
    halves: list[tuple[tuple[int, int], tuple[int, int], Node]] = field(default_factory=list)


def build(points: np.ndarray, leaf: int, tight: bool = True, rows: np.ndarray | None = None, box: dict | None = None) -> Node:
    """A tree over the rows of ``points`` with up to ``leaf`` of them in a leaf, more only if they are equal.

    Boxes end at the points they hold, or with ``tight`` off where the next one
    begins, so that they cover points that are not in the tree.
    """
    rows, box = np.arange(len(points)) if rows is None else rows, box or {}
    node = Node(rows)
    if len(rows) <= leaf:
        return node
    here = points[rows]
    above = here > here.mean(axis=0)
    even = np.minimum(above.sum(axis=0), (~above).sum(axis=0))
    node.axis = int(np.argmax(even))
    if not even[node.axis]:
        return Node(rows)
    value, above = here[:, node.axis], above[:, node.axis]
    old = box.get(node.axis, (0, MOST))
    cut = int(value[~above].max())
    for part, wide in ((~above, (old[0], cut)), (above, (cut + 1, old[1]))):
        new = (int(value[part].min()), int(value[part].max())) if tight else wide
        node.halves.append((old, new, build(points, leaf, tight, rows[part], box | {node.axis: new})))
    return node


def reach(node: Node, columns: np.ndarray, within: int, rows: np.ndarray | None = None, far: np.ndarray | None = None) -> Iterator[tuple[Node, np.ndarray]]:
    """Leaves with the queries whose distance to the leaf's box is at most ``within``.

    ``columns`` holds the queries' counts, one row per letter.
    """
    if rows is None:
        rows, far = np.arange(columns.shape[1]), np.zeros(columns.shape[1], dtype=np.int16)
    if not node.halves:
        yield node, rows
        return
    value = columns[node.axis][rows]
    for old, new, half in node.halves:
        distance = far - _outside(value, old) + _outside(value, new)
        near = distance <= within
        if near.any():
            yield from reach(half, columns, within, rows[near], distance[near])


def _outside(value: np.ndarray, box: tuple[int, int]) -> np.ndarray:
    return np.maximum(np.maximum(box[0] - value, value - box[1]), 0)


def leaves(node: Node) -> list[Node]:
    return [leaf for _, _, half in node.halves for leaf in leaves(half)] if node.halves else [node]


class Neighbours:
    """Words of one length in a tree, asked for those one edit away from others."""

    def __init__(self, words: np.ndarray, parts: int, leaf: int = 64):
        self.words, self.parts = words, parts
        counts = letter_counts(words, parts)
        self.counts = counts.astype(np.float32)
        self.square = (self.counts**2).sum(axis=1)
        self.tree = build(counts, leaf)

    def replaced(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(query, word)`` pairs that differ in one letter."""
        return self._pairs(words, 2, lambda a, b: (a != b).sum(axis=1) == 1)

    def inserted(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(query, word)`` pairs whose word is the query with one letter more."""

        def one_more(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            begin = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
            end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
            return begin + end >= a.shape[1]

        return self._pairs(words, 1, one_more)

    def _pairs(self, words: np.ndarray, within: int, check: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        counts = letter_counts(words, self.parts)
        whole = counts.astype(np.float32)
        square = (whole**2).sum(axis=1)
        found = [(np.zeros(0, dtype=np.int64),) * 2]
        for leaf, rows in reach(self.tree, np.ascontiguousarray(counts.T), within):
            # Counts differ by one where they differ, so the squared distance says how many differ.
            apart = square[rows][:, None] + self.square[leaf.rows] - 2 * (whole[rows] @ self.counts[leaf.rows].T)
            a, b = np.nonzero(apart < within + 0.5)
            a, b = rows[a], leaf.rows[b]
            step = max(1, COMPARED // words.shape[1])
            for at in range(0, len(a), step):
                q, w = a[at : at + step], b[at : at + step]
                fits = check(words[q], self.words[w])
                found.append((q[fits], w[fits]))
        query, word = (np.concatenate(part) for part in zip(*found, strict=True))
        return query, word
