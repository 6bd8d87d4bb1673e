"""Brute-force reference implementations of the library's algorithms, and test graph generators."""

import hashlib
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import xxhash

PRIME = 2**31 - 1


def simple_edges(rows):
    return {(min(a, b), max(a, b)) for a, b in rows if None not in (a, b) and a != b}


def endpoints(pairs):
    return [vertex for pair in pairs for vertex in pair]


def neighbors(graph):
    adjacency = defaultdict(set)
    for u, v in graph:
        adjacency[u].add(v)
        adjacency[v].add(u)
    return adjacency


def path_graph(*ids):
    return simple_edges(itertools.pairwise(ids))


def random_graph(seed, num_vertices, num_edges, first_id=0):
    rng = random.Random(seed)
    ids = range(first_id, first_id + num_vertices)
    return simple_edges((rng.choice(ids), rng.choice(ids)) for _ in range(num_edges))


def portable_hash(*parts):
    return int(hashlib.md5(":".join(map(str, parts)).encode()).hexdigest()[:15], 16)


def portable_coin(seed, round_number, vertex):
    return portable_hash(seed, "b", round_number, vertex) % 2


def fast_coin(seed, round_number, vertex):
    """Return the low bit of Spark's xxhash64, which chains argument hashes from seed 42."""
    state = xxhash.xxh64_intdigest(f"{seed}:{round_number}".encode(), 42)
    return xxhash.xxh64_intdigest(vertex.to_bytes(8, "little", signed=True), state) & 1


def filter_valid_pairs(graph, candidate_pairs):
    edges = simple_edges(candidate_pairs) & graph
    degree = Counter(endpoints(edges))
    return {(u, v) for u, v in edges if degree[u] == degree[v] == 1}


def open_edges(graph, pairs):
    matched = set(endpoints(pairs))
    return {edge for edge in graph if matched.isdisjoint(edge)}


def run_greedy_matcher(graph, seed=42):
    matched, pairs = set(), set()
    for edge in sorted(graph, key=lambda edge: (portable_hash(seed, "e", *edge), edge)):
        if matched.isdisjoint(edge):
            matched.update(edge)
            pairs.add(edge)
    return pairs


def select_local_minima(items, rank):
    seen, minima = set(), set()
    for item in sorted(items, key=lambda item: (rank(item), item)):
        if seen.isdisjoint(item):
            minima.add(item)
        seen.update(item)
    return minima


def simulate_rounds(graph, fallback_after, seed=42):
    """Simulate a full run with portable hashing and return its ``(u, v, phase, round)`` rows."""
    active, rows, rounds, empty_streak = set(graph), set(), Counter(), 0
    while active:
        phase = (
            "greedy" if rounds["greedy"] or empty_streak == fallback_after else "random"
        )
        rounds[phase] += 1
        proposed = [
            e
            for e in active
            if phase == "greedy" or is_edge_proposed(e, rounds[phase], seed)
        ]
        selected = select_local_minima(
            proposed, lambda edge: portable_hash(seed, "e", *edge)
        )
        rows |= {(*edge, phase, rounds[phase]) for edge in selected}
        active, empty_streak = open_edges(active, selected), (
            0 if selected else empty_streak + 1
        )
    return rows


def is_edge_proposed(edge, round_number, seed=42):
    return [portable_coin(seed, round_number, vertex) for vertex in edge] == [0, 1]


def find_short_augmenting_paths(graph, pairs):
    adjacency = neighbors(graph)
    matched = set(endpoints(pairs))
    return {
        (a, m, n, b)
        for m, n in pairs
        for a in adjacency[m] - matched
        for b in adjacency[n] - matched
        if a != b
    }


def has_augmenting_path(graph, pairs, max_length):
    adjacency = neighbors(graph)
    mate = {**dict(pairs), **{v: u for u, v in pairs}}

    def can_augment(path):
        candidates = adjacency[path[-1]].difference(path)
        if any(vertex not in mate for vertex in candidates):
            return True
        return len(path) + 2 <= max_length and any(
            can_augment([*path, x, mate[x]]) for x in candidates
        )

    return any(
        can_augment([vertex]) for vertex in list(adjacency) if vertex not in mate
    )


def components(graph):
    adjacency, labels = neighbors(graph), {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            vertex = stack.pop()
            if vertex not in labels:
                labels[vertex] = start
                stack += adjacency[vertex]
    return labels


def optimum(graph):
    """Return the maximum matching size, computed as half the rank of a random Tutte matrix.

    This method is independent of the algorithm used by the library's solver.
    """
    # Eliminating low-degree vertices first keeps the matrix sparse.
    degree = Counter(endpoints(graph))
    index = {vertex: i for i, vertex in enumerate(sorted(degree, key=degree.get))}
    matrix = np.zeros((len(index), len(index)), dtype=np.int64)
    rng = random.Random(0)
    for u, v in graph:
        matrix[index[u], index[v]] = rng.randrange(1, PRIME)
    matrix, rank = (matrix - matrix.T) % PRIME, 0
    for column in range(len(index)):
        rows = np.flatnonzero(matrix[:, column])
        if len(rows):
            pivot = (
                matrix[rows[0]] * pow(int(matrix[rows[0], column]), -1, PRIME) % PRIME
            )
            matrix[rows] = (
                matrix[rows] - np.outer(matrix[rows, column], pivot)
            ) % PRIME
            rank += 1
    return rank // 2


def classify_vertices(graph):
    """Return the Gallai-Edmonds decomposition as ``{id: (role, component)}``.

    Recomputes the maximum matching size with each vertex removed in turn.
    """
    adjacency = neighbors(graph)
    max_size = optimum(graph)
    optional = {
        x
        for x in adjacency
        if optimum({edge for edge in graph if x not in edge}) == max_size
    }
    labels = components({edge for edge in graph if optional.issuperset(edge)})
    roles = {
        x: ("bottleneck" if adjacency[x] & optional else "settled", None)
        for x in adjacency
    }
    return roles | {x: ("optional", labels.get(x, x)) for x in optional}


def apply_augmenting_paths(graph, pairs, paths):
    """Return the matching after augmenting along ``paths``.

    Asserts that the paths are vertex-disjoint and cover every component that has a length-3
    augmenting path.
    """
    labels = components(graph)
    candidates = find_short_augmenting_paths(graph, pairs)
    assert set(paths) <= candidates and len(set(endpoints(paths))) == 4 * len(paths)
    assert {labels[path[0]] for path in paths} == {
        labels[path[0]] for path in candidates
    }
    added = simple_edges(pair for a, m, n, b in paths for pair in ((a, m), (n, b)))
    return set(pairs) - {path[1:3] for path in paths} | added


def assert_fills_capacities(graph, capacity, selected):
    degree = Counter(endpoints(selected))
    assert set(selected) <= graph and len(set(selected)) == len(selected)
    assert all(
        degree[x] <= capacity[x] for x in degree
    ), "a vertex is over its capacity"
    assert all(
        any(degree[x] == capacity[x] for x in edge) for edge in graph - set(selected)
    )


def assert_schedule(graph, rows):
    degree = Counter(endpoints(graph))
    assert sorted(row[:2] for row in rows) == sorted(graph)
    assert all(1 <= slot < degree[u] + degree[v] for u, v, slot in rows)
    assert len({(x, slot) for *edge, slot in rows for x in edge}) == 2 * len(rows)


def assert_matching(graph, pairs):
    assert set(pairs) <= graph, "a pair is not an edge"
    assert len(set(endpoints(pairs))) == 2 * len(pairs), "a vertex is used twice"


def assert_maximal(graph, pairs):
    assert_matching(graph, pairs)
    assert not open_edges(graph, pairs), "an edge has two free ends"


def assert_augmented_from(graph, initial_pairs, pairs):
    """Assert that ``pairs`` could result from ``initial_pairs`` by augmentation alone."""
    assert_matching(graph, pairs)
    assert set(endpoints(initial_pairs)) <= set(endpoints(pairs)), "a vertex was freed"
    labels = components(graph)
    assert {labels[u] for u, _ in pairs} == {labels[u] for u, _ in initial_pairs}


def pairs_from_partners(partner):
    assert all(
        partner[other] == vertex
        for vertex, other in partner.items()
        if other is not None
    )
    return simple_edges(partner.items())


def core(graph):
    """Run Karp-Sipser leaf removal and return the matched pair count and the remaining edges."""
    adjacency, num_pairs = neighbors(graph), 0
    stack = list(adjacency)
    while stack:
        if len(adjacency[leaf := stack.pop()]) == 1:
            (partner,), num_pairs = adjacency[leaf], num_pairs + 1
            for neighbor in adjacency.pop(partner):
                adjacency[neighbor].remove(partner)
                stack.append(neighbor)
    return num_pairs, {(u, v) for u, v in graph if v in adjacency[u]}


def assert_reduction(graph, pairs, remaining):
    """Assert that some leaf removal order yields ``pairs`` and that ``remaining`` is the core."""
    assert (len(pairs), set(remaining)) == core(graph) and len(set(remaining)) == len(
        remaining
    )
    assert_matching(graph, pairs)
    adjacency = neighbors(graph)
    mate = {**dict(pairs), **{v: u for u, v in pairs}}
    stack = list(mate)
    while stack:
        leaf = stack.pop()
        if leaf in mate and adjacency[leaf] == {mate[leaf]}:
            del mate[partner := mate.pop(leaf)]
            for neighbor in adjacency.pop(partner):
                adjacency[neighbor].remove(partner)
                stack.append(neighbor)
    assert not mate, "a pair was made where there was no leaf"


def assert_disjoint_augmenting_paths(graph, saved_pairs, rows):
    """Assert that the rows form disjoint augmenting paths that yield a maximum matching.

    Each row is ``(u, v, status, path_id)``.
    """
    assert len({row[:2] for row in rows}) == len(rows)
    assert {row[:2] for row in rows if row[2] != "added"} == set(saved_pairs)
    matching = [row[:2] for row in rows if row[2] != "dropped"]
    assert_matching(graph, matching)
    num_leaf_pairs, core_edges = core(graph)
    assert len(matching) == num_leaf_pairs + optimum(core_edges)
    labels = components({row[:2] for row in rows if row[2] != "kept"})
    gains = Counter()
    for u, _, status, path_id in rows:
        assert path_id == labels.get(u)
        gains[path_id] += {"added": 1, "dropped": -1, "kept": 0}[status]
    assert all(gain == 1 for path_id, gain in gains.items() if path_id is not None)


def max_assignment_value(weights):
    """Return the maximum total weight of a bipartite matching over ``{(left, right): weight}``.

    Uses the Hungarian algorithm, with one dummy column per row so that rows can stay unassigned.
    """
    left_index, right_index = (
        {x: n for n, x in enumerate({edge[s] for edge in weights})} for s in (0, 1)
    )
    cost = np.zeros((len(left_index), len(right_index) + len(left_index)))
    for (left, right), weight in weights.items():
        cost[left_index[left], right_index[right]] = -weight
    row_potential = np.zeros(len(cost))
    column_potential = np.zeros(cost.shape[1])
    assigned_row = np.full(cost.shape[1], -1)
    for start in range(len(cost)):
        distance = np.full(len(assigned_row), np.inf)
        parent = np.full(len(assigned_row), -1)
        visited, row, column, path_cost = (
            np.zeros(len(assigned_row), bool),
            start,
            -1,
            0.0,
        )
        while row >= 0:
            new_distance = path_cost + cost[row] - row_potential[row] - column_potential
            improved = (new_distance < distance) & ~visited
            distance[improved], parent[improved] = new_distance[improved], column
            column = np.where(visited, np.inf, distance).argmin()
            visited[column], row, path_cost = (
                True,
                assigned_row[column],
                distance[column],
            )
        visited[column] = False
        row_potential[start] += path_cost
        row_potential[assigned_row[visited]] += path_cost - distance[visited]
        column_potential[visited] -= path_cost - distance[visited]
        while column >= 0:
            assigned_row[column] = (
                assigned_row[parent[column]] if parent[column] >= 0 else start
            )
            column = parent[column]
    return -sum(
        cost[row, column] for column, row in enumerate(assigned_row) if row >= 0
    )


def max_bipartite_matching_size(adjacency):
    """Return the maximum bipartite matching size, given the right ids adjacent to each left id."""
    left_by_right = {}

    def try_augment(left, seen):
        candidates = sorted(
            set(adjacency[left]) - seen, key=lambda right: right in left_by_right
        )
        for right in (right for right in candidates if right not in seen):
            seen.add(right)
            if right not in left_by_right or try_augment(left_by_right[right], seen):
                left_by_right[right] = left
                return True
        return False

    return sum(try_augment(left, set()) for left in adjacency)
