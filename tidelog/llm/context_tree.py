"""Context-tree weighting over bytes, with counts frozen after training.

A byte is eight binary decisions.  Each decision has a node for every context of
zero to ``DEPTH`` preceding bytes; a node estimates the next bit from its counts
(Krichevsky-Trofimov) and weighs that against what its longer contexts say, by
how well either would have coded the training data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tidelog.llm import spans

DEPTH = 4
#: Contexts that end in the same bytes, this many, are weighed together; the few shorter ones come after all of them.
SHARED = 2
_SLOTS = 22


def grams(texts: spans.Texts) -> tuple[np.ndarray, np.ndarray]:
    """``(text index, gram)``: each byte of a text, and its end, behind the ``DEPTH`` bytes before it.

    The end, and what stands before the start, are zero bytes.
    """
    sizes = np.diff(texts.bounds)
    padded = np.zeros(len(texts.data) + DEPTH * (len(texts) + 1), dtype=np.uint8)
    text = np.repeat(np.arange(len(texts)), sizes)
    padded[np.arange(len(text)) + DEPTH * (text + 1)] = texts.data
    at = np.arange(len(text) + len(texts)) + np.repeat(DEPTH + (DEPTH - 1) * np.arange(len(texts)), sizes + 1)
    gram = np.zeros(len(at), dtype=np.uint64)
    for back in range(DEPTH, -1, -1):
        gram = (gram << np.uint64(8)) | padded[at - back]
    return np.repeat(np.arange(len(texts)), sizes + 1), gram


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after moving the argument up by eight."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3)
    return series - sum(np.log(x + i) for i in range(8))


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives to a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def suffix_sums(gram: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(node, zeros, ones, longer)`` of the nodes one byte shorter than ``SHARED``, as far as these grams add to them.

    The distinct grams must include all that share their last ``SHARED`` context
    bytes.  ``longer`` is the log weight of the contexts below a node.
    """
    parts = []
    for bit in range(8):
        for _, node, zeros, ones, weighted, _ in _levels(gram, count, bit):
            pass
        parts.append((node & _mask(SHARED - 1), zeros, ones, weighted))
    node, *values = (np.concatenate(p) for p in zip(*parts, strict=True))
    return _summed(node, *values)


def short_contexts(node: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """``(node, stop, estimate)`` of the contexts shorter than ``SHARED``, longest first, from the sums over all grams."""
    out = []
    for depth in range(SHARED - 1, -1, -1):
        node, zeros, ones, longer = _summed(node & _mask(depth), zeros, ones, longer)
        longer, stop = _weigh(_log_estimate(zeros, ones), longer)
        seen = zeros + ones > 0
        out.append((node[seen], stop[seen], ((ones + 0.5) / (zeros + ones + 1))[seen]))
    return out


def log10_chances(gram: np.ndarray, count: np.ndarray, short: list[tuple[np.ndarray, ...]]) -> np.ndarray:
    """Log10 probability of each gram's last byte behind the others; grams as in ``suffix_sums``, unseen ones with count 0."""
    total = np.zeros(len(gram))
    for bit in range(8):
        chance, known = np.full(len(gram), 0.5), np.zeros(len(gram), dtype=bool)
        steps = [(stop[at], ((ones + 0.5) / (zeros + ones + 1))[at], (zeros + ones > 0)[at]) for at, _, zeros, ones, _, stop in _levels(gram, count, bit)]
        for depth, (node, stop, estimate) in zip(range(SHARED - 1, -1, -1), short, strict=True):
            if len(node):
                wanted = _node(gram & _mask(depth), bit)
                at = np.minimum(np.searchsorted(node, wanted), len(node) - 1)
                steps.append((stop[at], estimate[at], node[at] == wanted))
        for stop, estimate, found in steps:
            share = np.where(known, stop, 1.0)
            chance = np.where(found, share * estimate + (1 - share) * chance, chance)
            known |= found
        total += np.log10(np.where(_is_one(gram, bit), chance, 1 - chance))
    return total


def _levels(gram: np.ndarray, count: np.ndarray, bit: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The decisions about ``bit``, from the longest contexts to those of ``SHARED`` bytes.

    Yields each gram's place among the nodes, then the nodes: key, zeros, ones, log weight, and share of the own estimate.
    """
    one = _is_one(gram, bit)
    below = None
    for depth in range(DEPTH, SHARED - 1, -1):
        node, at = np.unique(_node(gram & _mask(depth), bit), return_inverse=True)
        zeros = np.bincount(at, weights=np.where(one, 0, count), minlength=len(node))
        ones = np.bincount(at, weights=np.where(one, count, 0), minlength=len(node))
        weighted, stop = _log_estimate(zeros, ones), np.ones(len(node))
        if below is not None:
            parent = np.searchsorted(node, below[0] & _mask(depth))
            weighted, stop = _weigh(weighted, np.bincount(parent, weights=below[1], minlength=len(node)))
        below = node, weighted
        yield at, node, zeros, ones, weighted, stop


def _weigh(own: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log weight of nodes, and the share that their own estimates have in it."""
    weighted = np.logaddexp(own, longer) - np.log(2)
    return weighted, np.exp(own - np.log(2) - weighted)


def _summed(node: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    node, at = np.unique(node, return_inverse=True)
    return node, *(np.bincount(at, weights=v, minlength=len(node)) for v in values)


def _mask(depth: int) -> np.uint64:
    """The bits of a gram or node that a context of ``depth`` bytes keeps."""
    return np.uint64((1 << (8 * depth + 8)) - 1)


def _is_one(gram: np.ndarray, bit: int) -> np.ndarray:
    return (gram >> np.uint64(7 - bit)) & np.uint64(1) == 1


class KnownGrams:
    """Values of some grams; most are read from a table with one look-up each."""

    def __init__(self, gram: np.ndarray, value: np.ndarray):
        self.gram, self.value = gram, value  # sorted by gram
        self.slot_gram = np.full(1 << _SLOTS, 2**64 - 1, dtype=np.uint64)
        self.slot_value = np.zeros(1 << _SLOTS)
        slot = _slot(gram)
        self.slot_gram[slot] = gram
        held = self.slot_gram[slot] == gram
        self.slot_value[slot[held]] = value[held]

    def find(self, gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each gram, 0 for those not known, and which are known."""
        slot = _slot(gram)
        known = self.slot_gram[slot] == gram
        value = np.where(known, self.slot_value[slot], 0.0)
        other = np.flatnonzero(~known)
        if len(self.gram) and len(other):
            at = np.minimum(np.searchsorted(self.gram, gram[other]), len(self.gram) - 1)
            found = self.gram[at] == gram[other]
            value[other[found]], known[other[found]] = self.value[at[found]], True
        return value, known


def _slot(gram: np.ndarray) -> np.ndarray:
    return ((gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOTS)).astype(np.int64)


def _node(gram: np.ndarray, bit: int) -> np.ndarray:
    """Key of the decision about ``bit``: the context, and the bits before it behind a leading one."""
    return (gram & ~np.uint64(255)) | np.uint64(1 << bit) | ((gram & np.uint64(255)) >> np.uint64(8 - bit))
