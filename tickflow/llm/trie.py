"""Self-join of 64-bit keys within a Hamming distance, on a binary trie.

Sorted keys are the leaves of a trie whose nodes are ranges of positions. The
join walks down pairs of nodes of one depth together, counts the bits in which
their paths differ and drops a pair once the count exceeds the budget.
"""

from __future__ import annotations

import numpy as np

WORD = 64
FRONTIER = 1 << 19


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels after joining the components at both ends of each link; the smallest position wins."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels != (shorter := labels[labels])).any():
            labels = shorter


def one_component(labels: np.ndarray, runs: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Whether all leaves below both nodes of a pair are in one component already."""
    a, a_end, b, b_end = pairs[:4]
    return (labels[a] == labels[b]) & (runs[a] == runs[a_end - 1]) & (runs[b] == runs[b_end - 1])


def children(keys: np.ndarray, pairs: np.ndarray, depth: int, budget: int) -> np.ndarray:
    """The pairs one bit further down that stay within the budget."""
    a, a_end, b, b_end, errors = pairs
    bit = np.uint64(1 << (WORD - 1 - depth))
    above = ~((bit << np.uint64(1)) - np.uint64(1)) if depth else np.uint64(0)
    a_mid = np.searchsorted(keys, (keys[a] & above) | bit)
    b_mid = np.searchsorted(keys, (keys[b] & above) | bit)
    twin = a == b
    found = [
        (a, a_mid, b, b_mid, errors, True),
        (a_mid, a_end, b_mid, b_end, errors, True),
        (a, a_mid, b_mid, b_end, errors + 1, True),
        (a_mid, a_end, b, b_mid, errors + 1, ~twin),
    ]
    kept = []
    for left, left_end, right, right_end, wrong, wanted in found:
        keep = (left < left_end) & (right < right_end) & (wrong <= budget) & wanted
        keep &= (left != right) | (left_end - left > 1)
        kept.append(np.stack([left, left_end, right, right_end, wrong])[:, keep])
    return np.concatenate(kept, axis=1)


def near_components(keys: np.ndarray, budget: int, shared_bits: int = 0) -> np.ndarray:
    """For each of the sorted distinct ``keys``, the first position in its component.

    Keys are linked if they agree in their ``shared_bits`` leading bits and
    differ in at most ``budget`` others. The budget is raised bit by bit, and
    pairs of nodes that lie in one component by then are not walked again, so
    dense groups do not cost a step for each of their pairs.
    """
    labels = np.arange(len(keys))
    if len(keys) < 2:
        return labels
    heads = keys >> np.uint64(WORD - shared_bits) if shared_bits else np.zeros(len(keys), np.uint64)
    starts = np.flatnonzero(np.append(True, heads[1:] != heads[:-1]))
    ends = np.append(starts[1:], len(keys))
    several = ends - starts > 1
    starts, ends = starts[several], ends[several]
    for allowed in range(1, budget + 1):
        runs = np.append(0, np.cumsum(labels[1:] != labels[:-1]))
        waiting = [(shared_bits, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
        while waiting:
            depth, pairs = waiting.pop()
            pairs = pairs[:, ~one_component(labels, runs, pairs)]
            if pairs.shape[1] > FRONTIER:
                half = pairs.shape[1] // 2
                waiting += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
                continue
            leaves = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
            left, right = pairs[0, leaves], pairs[2, leaves]
            near = np.bitwise_count(keys[left] ^ keys[right]) <= allowed
            if near.any():
                labels = merge_labels(labels, left[near], right[near])
                runs = np.append(0, np.cumsum(labels[1:] != labels[:-1]))
            pairs = pairs[:, ~leaves]
            if pairs.shape[1]:
                waiting.append((depth + 1, children(keys, pairs, depth, allowed)))
    return labels
