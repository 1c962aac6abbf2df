"""The byte model with its whole tree in memory, to compare the distributed one with."""

from __future__ import annotations

import numpy as np

from tidelog.llm.context_tree import DEPTH, _log_estimate, _node


def of_grams(gram: np.ndarray) -> ContextTree:
    """The tree of all grams, each counted as often as it occurs."""
    return ContextTree([np.unique(gram & np.uint64((1 << (8 * d + 8)) - 1), return_counts=True) for d in range(DEPTH + 1)])


class ContextTree:
    """The weighted tree, built from counted grams of every context length.

    ``counts[d]`` holds ``(gram, count)`` for contexts of ``d`` bytes, the gram
    being the context and the byte behind it.
    """

    def __init__(self, counts: list[tuple[np.ndarray, np.ndarray]]):
        nodes = [_bit_nodes(gram, count) for gram, count in counts]
        self.nodes: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        below = None
        for depth in range(len(nodes) - 1, -1, -1):
            key, zeros, ones = nodes[depth]
            own = _log_estimate(zeros, ones)
            if below is None:
                weighted, stop = own, np.ones(len(key))
            else:
                child_key, child_zeros, child_ones, child_weighted = below
                parent = np.searchsorted(key, child_key & np.uint64((1 << (8 * depth + 8)) - 1))
                in_zeros, in_ones, longer = (
                    np.bincount(parent, weights=w, minlength=len(key)) for w in (child_zeros, child_ones, child_weighted)
                )
                rest = _log_estimate(np.maximum(zeros - in_zeros, 0), np.maximum(ones - in_ones, 0))
                weighted = np.logaddexp(own, longer + rest) - np.log(2)
                stop = np.exp(own - np.log(2) - weighted)
            self.nodes.insert(0, (key, stop, (ones + 0.5) / (zeros + ones + 1)))
            below = key, zeros, ones, weighted

    def exact(self, gram: np.ndarray) -> np.ndarray:
        """The same by walking the tree, bit by bit and from the longest known context up."""
        total = np.zeros(len(gram))
        for bit in range(8):
            one = (gram >> np.uint64(7 - bit)) & np.uint64(1) == 1
            chance = np.full(len(gram), 0.5)
            known = np.zeros(len(gram), dtype=bool)
            for depth in range(len(self.nodes) - 1, -1, -1):
                key, stop, estimate = self.nodes[depth]
                if not len(key):
                    continue
                wanted = _node(gram & np.uint64((1 << (8 * depth + 8)) - 1), bit)
                at = np.minimum(np.searchsorted(key, wanted), len(key) - 1)
                found = key[at] == wanted
                share = np.where(known, stop[at], 1.0)
                chance = np.where(found, share * estimate[at] + (1 - share) * chance, chance)
                known |= found
            total += np.log10(np.where(one, chance, 1 - chance))
        return total


def _bit_nodes(gram: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted node keys with how often a zero and a one followed."""
    keys = np.concatenate([_node(gram, bit) for bit in range(8)])
    ones = np.concatenate([(gram >> np.uint64(7 - bit)) & np.uint64(1) for bit in range(8)]) * np.tile(count, 8)
    key, which = np.unique(keys, return_inverse=True)
    n_ones = np.bincount(which, weights=ones, minlength=len(key))
    return key, np.bincount(which, weights=np.tile(count, 8), minlength=len(key)) - n_ones, n_ones
