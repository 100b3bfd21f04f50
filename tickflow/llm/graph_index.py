"""Approximate nearest neighbours on hierarchical navigable small-world graphs.

Nodes are numbered so that those of each layer come first: layer l consists
of nodes 0 to n_l - 1 and is one array of neighbours, a row per node, filled
up with -1. Searches for many vectors take their steps together.
"""

from __future__ import annotations

import numpy as np

LINKS = 16
BREADTH = 64
LAYER_RATIO = 16
FIRST_NODES = 2 * LINKS + 1
VISITED_BYTES = 1 << 26


def level_vectors(vectors: np.ndarray) -> np.ndarray:
    """Adds a component that makes all vectors equally long, so that the largest inner product is the nearest."""
    squares = np.einsum("nd,nd->n", vectors, vectors, dtype=np.float64)
    rest = np.sqrt(np.maximum(squares.max() - squares, 0))
    return np.column_stack([vectors, rest]).astype(np.float32)


def diverse(vectors: np.ndarray, centres: np.ndarray, near: np.ndarray, count: int) -> np.ndarray:
    """Picks up to ``count`` of each row of candidates, nearest first, then fills up.

    A candidate nearer to one already picked than to the centre leads nowhere
    new and is only taken if places remain. -1 marks no candidate.
    """
    points = vectors[near]
    to_centre = np.einsum("bcd,bd->bc", points, vectors[centres])
    to_centre[near < 0] = -np.inf
    order = np.argsort(-to_centre, axis=1, kind="stable")
    near, to_centre = np.take_along_axis(near, order, 1), np.take_along_axis(to_centre, order, 1)
    points = vectors[near]
    between = np.einsum("bcd,bed->bce", points, points)
    picked = np.zeros(near.shape, bool)
    blocked = near < 0
    for at in range(near.shape[1]):
        take = ~blocked[:, at] & (picked.sum(axis=1) < count)
        picked[:, at] = take
        blocked[:, at + 1 :] |= take[:, None] & (between[:, at, at + 1 :] > to_centre[:, at + 1 :])
    first = np.argsort(np.where(picked, 0, np.where(near >= 0, 1, 2)), axis=1, kind="stable")[:, :count]
    return np.take_along_axis(near, first, 1)


def search_layer(
    vectors: np.ndarray, neighbours: np.ndarray, queries: np.ndarray, starts: np.ndarray, breadth: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each query the best nodes met, nearest first, and their inner products.

    Each step opens the nearest node not yet opened; the search of a query
    ends when all of its ``breadth`` best are open.
    """
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(neighbours)), bool)
    best = np.full((len(queries), breadth), -1, np.int64)
    value = np.full(best.shape, -np.inf, np.float32)
    starts = starts[:, :breadth]
    known = starts >= 0
    seen[np.broadcast_to(rows, starts.shape)[known], starts[known]] = True
    scores = np.einsum("bmd,bd->bm", vectors[starts], queries)
    best[:, : starts.shape[1]], value[:, : starts.shape[1]] = starts, np.where(known, scores, -np.inf)
    opened = best < 0
    live = np.arange(len(queries))
    while len(live):
        at = np.where(opened[live], -np.inf, value[live]).argmax(axis=1)
        more = ~opened[live, at]
        live, at = live[more], at[more]
        if not len(live):
            break
        opened[live, at] = True
        found = neighbours[best[live, at]].astype(np.int64)
        fresh = (found >= 0) & ~seen[live[:, None], found]
        seen[np.broadcast_to(live[:, None], found.shape)[fresh], found[fresh]] = True
        scores = np.where(fresh, np.einsum("bmd,bd->bm", vectors[found], queries[live]), -np.inf)
        every = np.concatenate([value[live], scores.astype(np.float32)], axis=1)
        top = np.argpartition(-every, breadth - 1, axis=1)[:, :breadth]
        value[live] = np.take_along_axis(every, top, 1)
        best[live] = np.take_along_axis(np.concatenate([best[live], np.where(fresh, found, -1)], axis=1), top, 1)
        opened[live] = np.take_along_axis(np.concatenate([opened[live], ~fresh], axis=1), top, 1)
    order = np.argsort(-value, axis=1, kind="stable")
    return np.take_along_axis(best, order, 1), np.take_along_axis(value, order, 1)


def descend(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """The start for the next layer below: each query's nearest nodes of the layers given, topmost first."""
    starts = np.zeros((len(queries), 1), np.int64)
    for neighbours in layers:
        starts = search_layer(vectors, neighbours, queries, starts, 8)[0]
    return starts


def add_links(vectors: np.ndarray, neighbours: np.ndarray, new: np.ndarray, chosen: np.ndarray) -> None:
    """Links the new nodes to the chosen ones both ways; a full node keeps a diverse choice."""
    width = neighbours.shape[1]
    neighbours[new, : chosen.shape[1]] = chosen
    target, source = chosen.ravel(), np.repeat(new, chosen.shape[1])
    target, source = target[target >= 0], source[target >= 0]
    order = np.argsort(target, kind="stable")
    target, source = target[order], source[order]
    nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
    for at in range(0, len(nodes), 256):
        part = slice(at, at + 256)
        rank = np.arange(counts[part].sum()) - np.repeat(np.cumsum(counts[part]) - counts[part], counts[part])
        extra = np.full((len(nodes[part]), counts[part].max()), -1, np.int64)
        begin = first[part][0]
        extra[np.repeat(np.arange(len(extra)), counts[part]), rank] = source[begin : begin + len(rank)]
        held = neighbours[nodes[part]].astype(np.int64)
        extra[(extra[:, :, None] == held[:, None, :]).any(axis=2)] = -1
        neighbours[nodes[part]] = diverse(vectors, nodes[part], np.concatenate([held, extra], axis=1), width)


def build_layer(vectors: np.ndarray, above: list[np.ndarray], count: int, links: int, breadth: int) -> np.ndarray:
    """Links the first ``count`` nodes, a batch at a time; each batch is searched for in what is there."""
    neighbours = np.full((count, 2 * links), -1, np.int32)
    done = min(count, FIRST_NODES)
    for node in range(done):
        others = np.delete(np.arange(done), node)
        neighbours[node, : len(others)] = others
    while done < count:
        size = min(count - done, done, 256, max(16, VISITED_BYTES // count))
        new = np.arange(done, done + size)
        ready = [layer for layer in above if len(layer) <= done]
        near = search_layer(vectors, neighbours[:done], vectors[new], descend(vectors, ready, vectors[new]), breadth)[0]
        among = vectors[new] @ vectors[new].T
        np.fill_diagonal(among, -np.inf)
        fellows = new[np.argsort(-among, axis=1)[:, : min(links, size - 1)]]
        add_links(vectors, neighbours, new, diverse(vectors, new, np.concatenate([near, fellows], axis=1), links))
        done += size
    return neighbours


def build_graph(vectors: np.ndarray, links: int = LINKS, breadth: int = BREADTH) -> list[np.ndarray]:
    """The layers over all rows of ``vectors``, topmost first. Rows must come in random order."""
    counts = [len(vectors)]
    while counts[-1] > LAYER_RATIO * FIRST_NODES:
        counts.append(counts[-1] // LAYER_RATIO)
    layers: list[np.ndarray] = []
    for count in reversed(counts):
        layers.append(build_layer(vectors, layers, count, links, breadth))
    return layers


def search_graph(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, breadth: int = BREADTH) -> np.ndarray:
    """For each query up to ``breadth`` of its nearest nodes, filled up with -1."""
    size = max(16, min(512, VISITED_BYTES // len(vectors)))
    parts = [queries[at : at + size] for at in range(0, len(queries), size)]
    return np.concatenate([
        search_layer(vectors, layers[-1], part, descend(vectors, layers[:-1], part), breadth)[0] for part in parts
    ])
