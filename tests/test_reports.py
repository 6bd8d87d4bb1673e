"""Check report and comparison queries against pure Python reference implementations."""

from collections import Counter

from edgemate.queries import candidates, matchers, reports
from tests import brute_force as bf
from tests.frames import as_multiset, group_by_first_column

NETWORKS = ("friend", "follow")


def degrees(graph):
    return Counter(bf.endpoints(graph))


def normalize_edges(rows):
    return [tuple(sorted(row)) for row in rows if None not in row]


def test_verify_candidate_matchings(data):
    edges = set(normalize_edges(data.sql("SELECT src, dst FROM friend_edges")))
    results = []
    for candidate_id, rows in data.claims().items():
        pairs = normalize_edges(rows)
        violations = {
            "null_id": len(pairs) < len(rows),
            "duplicate": len(set(pairs)) < len(pairs),
            "not_subset": not edges.issuperset(pairs),
            "shared_vertex": len(degrees(pairs)) < 2 * len(pairs),
        }
        failure = next(
            (name for name, violated in violations.items() if violated), None
        )
        results.append(
            (
                candidate_id,
                failure,
                len(pairs),
                len(bf.open_edges(bf.simple_edges(edges), pairs)),
            )
        )
    valid_sizes = [size for _, failure, size, _ in results if not failure]
    ranks = {
        size: 1 + sum(other > size for other in valid_sizes) for size in valid_sizes
    }
    assert as_multiset(data.run(candidates.verify_candidate_matchings)) == as_multiset(
        (
            candidate_id,
            not failure,
            failure,
            size,
            open_count,
            not open_count,
            None if failure else ranks[size],
        )
        for candidate_id, failure, size, open_count in results
    )


def test_compare_candidates_with_saved(data):
    saved = bf.simple_edges(data.sql("SELECT u, v FROM friend_matching"))

    def count_differences(candidate):
        before = set(bf.endpoints(saved))
        after = set(bf.endpoints(candidate))
        return map(
            len,
            (
                candidate & saved,
                candidate - saved,
                saved - candidate,
                after - before,
                before - after,
            ),
        )

    expected = (
        (candidate_id, *count_differences(bf.simple_edges(rows)))
        for candidate_id, rows in data.claims().items()
    )
    assert as_multiset(
        data.run(candidates.compare_candidates_with_saved)
    ) == as_multiset(expected)


def test_fallback_threshold_comparison(data):
    def simulate_run(threshold):
        rows = bf.simulate_rounds(data.graph("friend"), threshold)
        random_rounds, greedy_rounds = (
            max((row[3] for row in rows if row[2] == phase), default=0)
            for phase in ("random", "greedy")
        )
        return (
            random_rounds + threshold if greedy_rounds else random_rounds,
            greedy_rounds,
            len(rows),
        )

    expected = [
        ("never", *simulate_run(None)),
        *((str(n), *simulate_run(n)) for n in (0, 1, 3)),
    ]
    assert as_multiset(data.run(matchers.fallback_threshold_comparison)) == as_multiset(
        expected
    )


def test_best_seed_matching(data):
    runs = {
        seed: bf.run_greedy_matcher(data.graph("friend"), seed)
        for seed in range(42, 47)
    }
    best_seed = max(runs, key=lambda seed: len(runs[seed]))
    assert as_multiset(data.run(matchers.best_seed_matching)) == as_multiset(
        (*pair, best_seed) for pair in runs[best_seed]
    )


def test_graph_profile(data):
    def compute_profile(network):
        rows = data.sql(f"SELECT src, dst FROM {network}_edges")
        graph = data.graph(network)
        non_null_edges = normalize_edges(rows)
        degree = degrees(graph)
        self_loops = sum(u == v for u, v in non_null_edges)
        dropped_counts = (
            len(rows) - len(non_null_edges),
            self_loops,
            len(non_null_edges) - self_loops - len(graph),
        )
        degree_stats = (
            (max(degree.values()), degree.total() / len(degree))
            if graph
            else (None, None)
        )
        return (
            f"{network}_edges",
            len(rows),
            *dropped_counts,
            len(graph),
            len(degree),
            *degree_stats,
        )

    assert as_multiset(data.run(reports.graph_profile)) == as_multiset(
        map(compute_profile, NETWORKS)
    )


def test_degree_distribution(data):
    assert as_multiset(data.run(reports.degree_distribution)) == as_multiset(
        (
            f"{network}_edges",
            degree,
            count,
            sum(d for d in vertex_degrees if d >= degree) / sum(vertex_degrees),
        )
        for network in NETWORKS
        for vertex_degrees in [degrees(data.graph(network)).values()]
        for degree, count in Counter(vertex_degrees).items()
    )


def test_match_rate_by_degree(data):
    degree_bin = {
        x: 2 ** (n.bit_length() - 1) for x, n in degrees(data.graph("follow")).items()
    }
    matched = Counter(degree_bin[x] for x in bf.endpoints(data.saved("follow")))
    bin_sizes = Counter(degree_bin.values())
    expected = (
        (min_degree, n, matched[min_degree], matched[min_degree] / n)
        for min_degree, n in bin_sizes.items()
    )
    assert as_multiset(data.run(reports.match_rate_by_degree)) == as_multiset(expected)


def test_component_headroom(data):
    graph = data.graph("friend")
    component_ids = bf.components(graph)
    saved_sizes = Counter(component_ids[u] for u, _ in data.saved("friend"))

    def compute_bounds(component_id, edges):
        adjacency = bf.neighbors(edges)
        excess_leaves = sum(
            max(sum(len(adjacency[x]) == 1 for x in neighbors) - 1, 0)
            for neighbors in adjacency.values()
        )
        return (
            component_id,
            len(adjacency),
            len(edges),
            saved_sizes[component_id],
            excess_leaves,
            (len(adjacency) - excess_leaves) // 2,
        )

    expected = (
        compute_bounds(*component)
        for component in group_by_first_column(
            (component_ids[u], u, v) for u, v in graph
        ).items()
    )
    assert as_multiset(data.run(reports.component_headroom)) == as_multiset(expected)
