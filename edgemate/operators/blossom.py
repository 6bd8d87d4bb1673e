"""Executor-side step of the exact solver: Edmonds' blossom algorithm on a batch of small graphs.

Odd cycles are contracted with a union-find structure, and paths are augmented using Gabow's labels
(1976), so a search touches only the vertices that it reaches.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from edgemate.plans.tasks import number_vertices, register_modules_by_value

FREE = -1
INNER = -2
UNREACHED = -3


def solve_batch(edges: pa.Table, by: Sequence[str]) -> pa.Table:
    """Return the edges of a maximum matching for each graph in the batch.

    A component's matching is independent of row order and of the rest of the batch.
    """
    endpoints, ids = number_vertices(edges, by)
    mate, _ = _solve(endpoints, len(ids))
    return edges.filter(pa.array(mate[endpoints[0]] == endpoints[1]))


def certify_batch(edges: pa.Table, by: Sequence[str]) -> pa.Table:
    """Return ``(id, role, piece, matched)`` for every vertex of each graph in the batch.

    The alternating trees of failed searches give the Gallai-Edmonds decomposition: their blossoms
    are the components (``piece``) of optional vertices, and their other vertices are bottlenecks.
    """
    endpoints, ids = number_vertices(edges, by)
    mate, pruned = _solve(endpoints, len(ids))
    base = np.full(len(ids), UNREACHED)
    base[list(pruned)] = list(pruned.values())
    # Vertices are indexed in id order, so a blossom's first vertex has its smallest id.
    _, first_vertex, blossom_index = np.unique(
        base, return_index=True, return_inverse=True
    )
    incident_edge = np.unique(endpoints, return_index=True)[1] % len(edges)
    return pa.table(
        {
            **{name: edges[name].take(incident_edge) for name in by},
            "id": ids,
            "role": np.select(
                [base >= 0, base == INNER], ["optional", "bottleneck"], "settled"
            ),
            "piece": pa.array(ids[first_vertex][blossom_index], mask=base < 0),
            "matched": mate != FREE,
        }
    )


def _solve(
    endpoints: np.ndarray, num_vertices: int
) -> tuple[np.ndarray, dict[int, int]]:
    """Return each vertex's mate and the vertices pruned by failed searches."""
    tails = endpoints.ravel()
    heads = endpoints[::-1].ravel()
    degree = np.bincount(tails, minlength=num_vertices)
    sorted_heads = heads[np.lexsort((heads, degree[heads], tails))].tolist()
    end_offsets = np.cumsum(degree).tolist()
    neighbors = [
        sorted_heads[start:stop] for start, stop in zip([0, *end_offsets], end_offsets)
    ]

    # Greedily matching low-degree vertices first leaves few free vertices to search from.
    mate = [FREE] * num_vertices
    vertices_by_degree = np.argsort(degree, kind="stable").tolist()
    for x in vertices_by_degree:
        if mate[x] == FREE:
            y = next((y for y in neighbors[x] if mate[y] == FREE), FREE)
            if y != FREE:
                mate[x], mate[y] = y, x

    pruned: dict[int, int] = {}
    for x in vertices_by_degree:
        if mate[x] == FREE:
            _search_and_augment(x, neighbors, mate, pruned)
    return np.array(mate), pruned


def _search_and_augment(
    root: int, neighbors: list[list[int]], mate: list[int], pruned: dict[int, int]
) -> None:
    """Grow an alternating tree from a free vertex and apply the first augmenting path found.

    If there is none, no later augmenting path can use the tree, so its vertices are added to
    ``pruned``: outer vertices map to the base of their blossom, and the rest to ``INNER``.
    """
    blossom_parent = {root: root}
    depth = {root: 0}
    predecessor: dict[int, int] = {}
    bridge: dict[int, tuple[int, int]] = {}

    def find_base(vertex: int) -> int:
        while blossom_parent[vertex] != vertex:
            blossom_parent[vertex] = blossom_parent[blossom_parent[vertex]]
            vertex = blossom_parent[vertex]
        return vertex

    outer_vertices = [root]
    for x in outer_vertices:
        for y in neighbors[x]:
            if y in blossom_parent:
                base, other_base = find_base(x), find_base(y)
                while base != other_base:
                    if depth[base] < depth[other_base]:
                        base, other_base = other_base, base
                    inner_vertex = mate[base]
                    parent_base = find_base(predecessor[inner_vertex])
                    blossom_parent[base] = blossom_parent[inner_vertex] = parent_base
                    bridge[inner_vertex] = (x, y)
                    outer_vertices.append(inner_vertex)
                    base = parent_base
            elif y in predecessor or y in pruned:
                continue
            elif mate[y] == FREE:
                _augment_path(x, y, mate, predecessor, bridge)
                return
            else:
                predecessor[y] = x
                blossom_parent[mate[y]] = mate[y]
                depth[mate[y]] = depth[find_base(x)] + 1
                outer_vertices.append(mate[y])
    pruned.update(dict.fromkeys(predecessor, INNER))
    pruned.update((vertex, find_base(vertex)) for vertex in outer_vertices)


def _augment_path(
    outer_vertex: int,
    free_vertex: int,
    mate: list[int],
    predecessor: dict[int, int],
    bridge: dict[int, tuple[int, int]],
) -> None:
    """Match ``outer_vertex`` to ``free_vertex`` and flip the alternating path back to the root."""
    mate[free_vertex] = outer_vertex
    stack = [(outer_vertex, free_vertex)]
    while stack:
        vertex, new_mate = stack.pop()
        old_mate, mate[vertex] = mate[vertex], new_mate
        if old_mate == FREE or mate[old_mate] != vertex:
            continue
        if vertex in bridge:
            stack += [bridge[vertex], bridge[vertex][::-1]]
        else:
            mate[old_mate] = predecessor[old_mate]
            stack.append((predecessor[old_mate], old_mate))


register_modules_by_value(__name__)
