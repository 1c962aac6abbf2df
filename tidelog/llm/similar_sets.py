"""Links between similar sets, found by reusing the answer of a set much like the one at hand."""

from __future__ import annotations

import numpy as np


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A label per set; sets share one if links of Jaccard ``percent`` or more connect them.

    The sets hold distinct values.  They are taken by size, so the partners a
    set can have lie in one run of positions, and index lists are read from the
    run's start to its end only.  The counts of values shared with other sets are
    kept for one *anchor*; for a set that differs little from it, they are derived
    by reading the lists of the differing values alone.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    order = np.argsort(sizes, kind="stable")
    sizes, total = sizes[order], len(sets)
    holder = np.repeat(np.arange(total), sizes)
    _, value = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    ends = np.cumsum(sizes)
    # Places in the index, by value and then by the position of the set that holds it.
    index = np.sort(value * total + holder)

    def holders(values: np.ndarray, low: int, high: int) -> np.ndarray:
        """Positions from ``low`` to ``high`` of the sets that hold each of ``values``."""
        first = np.searchsorted(index, values * total + low)
        length = np.searchsorted(index, values * total + high) - first
        step = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        return index[np.repeat(first, length) + step] % total

    label = np.arange(total)
    members = {i: [i] for i in range(total)}
    inside = np.zeros(len(value), dtype=bool)
    shared = np.zeros(total, dtype=np.int64)
    anchor = met = np.zeros(0, dtype=np.int64)
    for i in range(total):
        own = value[ends[i] - sizes[i] : ends[i]]
        low = int(np.searchsorted(sizes, -(-percent * sizes[i] // 100)))
        if len(anchor) < 2 * shared[i]:
            inside[anchor] = True
            new = own[~inside[own]]
            inside[anchor] = False
            inside[own] = True
            gone = anchor[~inside[anchor]]
            inside[own] = False
            both = shared[low:i] + np.bincount(holders(new, low, i) - low, minlength=i - low) - np.bincount(holders(gone, low, i) - low, minlength=i - low)
            near = np.arange(low, i)
        else:
            shared[met] = 0
            met = holders(own, low, int(np.searchsorted(sizes, 100 * sizes[i] // percent, side="right")))
            np.add.at(shared, met, 1)
            anchor, near = own, met[met < i]
            both = shared[near]
        partner = near[100 * both >= percent * (sizes[i] + sizes[near] - both)]
        for other in np.unique(label[partner]).tolist():
            one = int(label[i])
            if other != one:
                if len(members[one]) < len(members[other]):
                    one, other = other, one
                label[members[other]] = one
                members[one] += members.pop(other)
    out = np.empty(total, dtype=np.int64)
    out[order] = label
    return out
