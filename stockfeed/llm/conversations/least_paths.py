"""Find shortest paths in a layered graph, breaking ties lexicographically by arc label.

Dynamic programming computes each node's cost-to-go, which identifies the arcs on shortest paths.
Prefix doubling then ranks the nodes by their smallest label sequence of length 1, 2, 4, ... along
those arcs, without comparing strings. The final ranks select each node's arc, and pointer jumping
reconstructs the paths. A single graph holds a batch of conversations as disjoint subgraphs.
"""

from typing import NamedTuple

import numpy as np

# Each node's first arc is a self-loop with the smallest label. A path may stop where it costs 0.
STOP = 0


class Graph(NamedTuple):
    """A graph with ``width`` nodes per layer. Arcs stay within a layer or advance to the next.

    Attributes:
        costs: Cost by node and arc, infinite for missing arcs. Every cycle except a stop loop has a
            positive cost.
        targets: Target node by node and arc.
        letters: Label of each arc. Arcs with the same label either all advance or all stay.
        layers_left: Distance from each layer to the layer where its paths end.
    """

    costs: np.ndarray
    targets: np.ndarray
    letters: np.ndarray
    layers_left: np.ndarray
    width: int


class Paths(NamedTuple):
    """Path cost (infinite if no path exists) and length per start, plus flattened nodes and arcs."""

    costs: np.ndarray
    lengths: np.ndarray
    nodes: np.ndarray
    arcs: np.ndarray


def find_shortest_paths(graph: Graph, starts: np.ndarray) -> Paths:
    cost_to_go = _costs_to_go(graph)
    is_optimal = graph.costs + cost_to_go[graph.targets] == cost_to_go[:, None]
    labels = np.where(is_optimal, graph.letters, graph.letters.max() + 1)
    ranks = _rank_nodes(labels, graph.targets, graph.width)
    arcs = (labels * len(ranks) + ranks[graph.targets]).argmin(axis=1)
    path_ids, nodes = _trace_paths(
        _select_per_row(graph.targets, arcs), arcs == STOP, starts
    )
    lengths = np.bincount(path_ids, minlength=len(starts))
    return Paths(cost_to_go[starts], lengths, nodes, arcs[nodes])


def _costs_to_go(graph: Graph) -> np.ndarray:
    cost_to_go = graph.costs[:, STOP].copy()
    backward_order = np.argsort(graph.layers_left, kind="stable")
    for layers in np.split(
        backward_order, np.cumsum(np.bincount(graph.layers_left))[:-1]
    ):
        nodes = (layers[:, None] * graph.width + np.arange(graph.width)).ravel()
        costs = graph.costs[nodes].T.copy()
        targets = graph.targets[nodes].T.copy()
        # A shortest path never revisits a node, so ``width`` relaxation passes per layer suffice.
        for _ in range(graph.width):
            cost_to_go[nodes] = (costs + cost_to_go[targets]).min(axis=0)
    return cost_to_go


def _rank_nodes(labels: np.ndarray, targets: np.ndarray, width: int) -> np.ndarray:
    """Rank nodes by their smallest label sequence, doubling the prefix length until all paths stop.

    Several paths may share a node's smallest prefix of a given length. They all end in the same
    layer, so each node stores a pointer to that layer's first node and a bitmask of nodes reached.
    """
    node_offsets = np.arange(width)
    ranks = labels.min(axis=1)
    is_min = labels == ranks[:, None]
    pointers = _select_per_row(targets, is_min.argmax(axis=1)) // width * width
    masks = np.bitwise_or.reduce(is_min << targets % width, axis=1)
    while True:
        next_nodes = pointers[:, None] + node_offsets
        next_ranks = np.where(
            masks[:, None] >> node_offsets & 1, ranks[next_nodes], ranks.max() + 1
        )
        suffix_ranks = next_ranks.min(axis=1)
        _, ranks = np.unique(
            ranks * (ranks.max() + 1) + suffix_ranks, return_inverse=True
        )
        if not suffix_ranks.any():
            return ranks
        is_min = next_ranks == suffix_ranks[:, None]
        pointers = pointers[_select_per_row(next_nodes, is_min.argmax(axis=1))]
        masks = np.bitwise_or.reduce(masks[next_nodes] * is_min, axis=1)


def _trace_paths(
    pointers: np.ndarray, is_terminal: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the path id (an index into ``starts``) and node of every step, in path order."""
    path_ids = np.flatnonzero(~is_terminal[starts])
    nodes = starts[path_ids]
    while (has_next := ~is_terminal[pointers[nodes]]).any():
        path_ids = np.append(path_ids, path_ids[has_next])
        nodes = np.append(nodes, pointers[nodes[has_next]])
        pointers = pointers[pointers]
    order = np.argsort(path_ids, kind="stable")
    return path_ids[order], nodes[order]


def _select_per_row(values: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return values[np.arange(len(values)), columns]
