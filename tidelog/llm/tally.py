"""Counts of 64-bit keys gathered inside a task before they are shuffled."""

from __future__ import annotations

import numpy as np


class Tally:
    """Adds up counts per key; ``full`` tells when the keys held should be handed on."""

    def __init__(self, limit: int = 4_000_000):
        self.limit = limit
        self.keys = np.zeros(0, dtype=np.uint64)
        self.counts = np.zeros(0, dtype=np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray) -> None:
        """Count every occurrence in ``keys``."""
        self.waiting.append(np.unique(keys, return_counts=True))
        self.size += len(self.waiting[-1][0])
        if self.size > self.limit:
            self._merge()

    def full(self) -> bool:
        return len(self.keys) > self.limit

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct keys and their counts so far; the tally starts again empty."""
        self._merge()
        out = self.keys, self.counts
        self.keys, self.counts = self.keys[:0], self.counts[:0]
        return out

    def _merge(self) -> None:
        keys = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self.waiting)])
        self.keys, which = np.unique(keys, return_inverse=True)
        self.counts = np.bincount(which, weights=counts, minlength=len(self.keys)).astype(np.int64)
        self.waiting, self.size = [], 0
