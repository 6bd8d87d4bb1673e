"""Brute-force checks of the invariants of queries that have multiple valid results."""

from collections import Counter
from itertools import combinations
from math import isqrt
from statistics import mean

import pytest

from edgemate import maximum_matching
from edgemate.queries import (
    candidates,
    changes,
    estimates,
    files,
    improvement,
    optima,
    pairing,
    reports,
    streams,
)
from edgemate.queries.inputs import data_lines_sql
from tests import brute_force as bf
from tests.frames import group_by_first_column, collect_rows, table

NETWORKS = ("friend", "follow")


def pairs(rows):
    return [row[:2] for row in rows]


def filter_edges_by_flag(rows, value=True):
    return {(u, v) for u, v, flag in rows if flag == value}


def get_current_edges(data):
    return set(pairs(data.sql(changes.MERGE_EDGE_CHANGES_SQL)))


def assert_greedy_matching(edge_cost, matching):
    """Assert that every edge is matched or adjacent to a matched edge of equal or lower cost."""
    bf.assert_maximal(set(edge_cost), matching)
    matched_cost = {vertex: edge_cost[pair] for pair in matching for vertex in pair}
    assert all(
        any(x in matched_cost and matched_cost[x] <= edge_cost[edge] for x in edge)
        for edge in edge_cost
    )


def test_match_graph_files(data):
    rows = data.run(files.match_graph_files)
    bf.assert_maximal(data.file_pairs("graph_lines"), pairs(rows))
    for u, v, phase, round_num in rows:
        assert phase == "greedy" or [
            bf.fast_coin(42, round_num, vertex) for vertex in (u, v)
        ] == [0, 1]
    greedy_rounds = {round_num for *_, phase, round_num in rows if phase == "greedy"}
    assert greedy_rounds == set(range(1, len(greedy_rounds) + 1))


def test_resume_stopped_matcher(data):
    graph = data.file_pairs("graph_lines")
    rows = data.run(files.resume_stopped_matcher)
    committed_sql = "SELECT folder FROM round_lines WHERE file_name = '_SUCCESS'"
    committed_pairs = data.file_pairs(
        f"(FROM {data_lines_sql('round_lines')} WHERE folder IN ({committed_sql}))"
    )
    bf.assert_maximal(graph, pairs(rows))
    assert filter_edges_by_flag(rows) == bf.filter_valid_pairs(graph, committed_pairs)


def test_improve_matching_files(data):
    graph = data.file_pairs("graph_lines")
    rows = data.run(files.improve_matching_files)
    bf.assert_augmented_from(
        graph, bf.filter_valid_pairs(graph, data.file_pairs("matching_lines")), rows
    )
    assert not bf.find_short_augmenting_paths(graph, rows)


def test_resume_capped_improver(data):
    graph = data.file_pairs("graph_lines")
    initial = bf.filter_valid_pairs(graph, data.file_pairs("matching_lines"))
    pairs_by_run = group_by_first_column(data.run(files.resume_capped_improver))
    capped = pairs_by_run.get(1, [])
    resumed = pairs_by_run.get(2, [])
    bf.assert_augmented_from(graph, initial, capped)
    bf.assert_augmented_from(graph, capped, resumed)
    assert not bf.find_short_augmenting_paths(graph, resumed)

    component_ids = bf.components(graph)
    partners = {**dict(capped), **{v: u for u, v in capped}}
    flipped_paths = {(partners[m], m, n, partners[n]) for m, n in initial - set(capped)}
    candidate_paths = bf.find_short_augmenting_paths(graph, initial)
    assert flipped_paths <= candidate_paths and len(capped) == len(initial) + len(
        flipped_paths
    )
    assert {component_ids[path[0]] for path in flipped_paths} == {
        component_ids[path[0]] for path in candidate_paths
    }


def test_match_verify_improve_files(data):
    graph = data.file_pairs("graph_lines")
    stages = group_by_first_column(data.run(files.match_verify_improve_files))
    initial = stages.get("initial", [])
    improved = stages.get("improved", [])
    bf.assert_maximal(graph, initial)
    bf.assert_augmented_from(graph, initial, improved)
    assert not bf.find_short_augmenting_paths(graph, improved)


def test_complete_saved_matching(data):
    rows = data.run(pairing.complete_saved_matching)
    bf.assert_maximal(data.graph("follow"), pairs(rows))
    assert filter_edges_by_flag(rows) == data.saved("follow")


def test_low_degree_first_matching(data):
    graph = data.graph("friend")
    rows = data.run(pairing.low_degree_first_matching)
    degree = Counter(bf.endpoints(graph))
    assert_greedy_matching(
        {(u, v): degree[u] + degree[v] for u, v in graph}, pairs(rows)
    )
    assert all(degree_sum == degree[u] + degree[v] for u, v, degree_sum in rows)


def test_strongest_ties_matching(data):
    rows = data.run(pairing.strongest_ties_matching)
    raw_edges = data.sql("SELECT src, dst FROM friend_edges WHERE src <> dst")
    weights = Counter(tuple(sorted(row)) for row in raw_edges)
    assert_greedy_matching(
        {edge: -weight for edge, weight in weights.items()}, pairs(rows)
    )
    assert all(weight == weights[u, v] for u, v, weight in rows)


def test_match_active_vertices(data):
    active_ids = {
        vertex for (vertex,) in data.sql("FROM active_vertices WHERE id IS NOT NULL")
    }
    rows = data.run(pairing.match_active_vertices)
    assert sorted(vertex for vertex, _ in rows) == sorted(active_ids)
    induced_edges = {
        edge for edge in data.graph("friend") if active_ids.issuperset(edge)
    }
    bf.assert_maximal(induced_edges, bf.pairs_from_partners(dict(rows)))


def test_match_with_capacities(data):
    graph = data.graph("follow")
    rows = data.run(pairing.match_with_capacities)
    capacity = {
        vertex: isqrt(degree) for vertex, degree in Counter(bf.endpoints(graph)).items()
    }
    bf.assert_fills_capacities(graph, capacity, pairs(rows))
    assert all([capacity[u], capacity[v]] == actual for u, v, *actual in rows)


def test_schedule_edges_in_slots(data):
    bf.assert_schedule(data.graph("friend"), data.run(pairing.schedule_edges_in_slots))


def test_coarsen_graph_levels(data):
    graph, levels = data.graph("friend"), group_by_first_column(
        data.run(pairing.coarsen_graph_levels)
    )
    prev_cluster = {vertex: vertex for vertex in bf.endpoints(graph)}
    assert sorted(levels) == ([1, 2, 3] if graph else [])
    for _, rows in sorted(levels.items()):
        cluster = dict(pairs(rows))
        assert sorted(row[0] for row in rows) == sorted(prev_cluster)
        assert all(cluster[x] == cluster[prev_cluster[x]] <= x for x in prev_cluster)
        bf.assert_maximal(
            graph, bf.simple_edges((cluster[x], prev_cluster[x]) for x in prev_cluster)
        )
        graph, prev_cluster = (
            bf.simple_edges((cluster[u], cluster[v]) for u, v in graph),
            cluster,
        )
        sizes, degree = Counter(cluster.values()), Counter(bf.endpoints(graph))
        assert all(
            [sizes[cluster_id], degree[cluster_id]] == actual
            for _, cluster_id, *actual in rows
        )


def test_co_ordered_part_pairs(data):
    line_items = data.sql("SELECT l_orderkey, l_partkey, l_linenumber FROM lineitem")
    graph = bf.simple_edges(
        (part, other_part)
        for order in group_by_first_column(
            line for line in line_items if None not in line
        ).values()
        for (part, line_num), (other_part, other_line_num) in combinations(order, 2)
        if line_num != other_line_num
    )
    bf.assert_maximal(graph, data.run(pairing.co_ordered_part_pairs))


def test_part_supplier_assignment(data):
    line_items = data.sql("SELECT l_suppkey, l_partkey FROM lineitem")
    edges = {row for row in line_items if None not in row}
    rows = data.run(pairing.part_supplier_assignment)
    assignments = {supplier: part for supplier, part in rows if part is not None}
    assigned_parts = set(assignments.values())
    assert sorted(supplier for supplier, _ in rows) == sorted(dict(edges))
    assert set(assignments.items()) <= edges and len(assigned_parts) == len(assignments)
    assert all(
        supplier in assignments or part in assigned_parts for supplier, part in edges
    )


def test_improve_skewed_matching(data):
    graph = data.graph("follow")
    rows = data.run(improvement.improve_skewed_matching)
    bf.assert_augmented_from(graph, data.saved("follow"), rows)
    assert not bf.find_short_augmenting_paths(graph, rows)


def test_skewed_disjoint_paths(data):
    paths = data.run(improvement.skewed_disjoint_paths)
    bf.apply_augmenting_paths(data.graph("follow"), data.saved("follow"), paths)


def test_improver_flip_journal_and_skewed_improvement_stats(data):
    graph = data.graph("follow")
    matching = data.saved("follow")
    stats = []
    for iteration, rows in sorted(
        group_by_first_column(data.run(improvement.improver_flip_journal)).items()
    ):
        stats.append(
            (len(stats) + 1, len(rows), len(matching), len(matching) + len(rows))
        )
        assert {(iteration, len(rows), *row[4:]) for row in rows} == {stats[-1]}
        matching = bf.apply_augmenting_paths(graph, matching, [row[:4] for row in rows])
    assert not bf.find_short_augmenting_paths(graph, matching)
    final_stats = len(stats) + 1, 0, len(matching), len(matching)
    assert data.run(improvement.skewed_improvement_stats) == [*stats, final_stats]


def test_improve_longer_paths(data):
    graph = data.graph("friend")
    rows = data.run(improvement.improve_longer_paths)
    bf.assert_maximal(graph, rows)
    assert set(bf.endpoints(data.saved("friend"))) <= set(bf.endpoints(rows))
    assert not bf.has_augmenting_path(graph, rows, 5)


def test_repair_candidate_matchings(data):
    graph = data.graph("friend")
    candidate_pairs = data.claims()
    repaired = group_by_first_column(data.run(candidates.repair_candidate_matchings))
    assert repaired.keys() == candidate_pairs.keys()
    for candidate_id, rows in repaired.items():
        valid_edges = bf.simple_edges(candidate_pairs[candidate_id]) & graph
        bf.assert_maximal(graph, pairs(rows))
        bf.assert_maximal(valid_edges, filter_edges_by_flag(rows))
        assert not valid_edges & filter_edges_by_flag(rows, False)


def test_combine_candidates_with_saved(data):
    graph = data.graph("friend")
    saved = data.saved("friend")
    candidate_pairs = data.claims()
    combined = group_by_first_column(data.run(candidates.combine_candidates_with_saved))
    assert combined.keys() == candidate_pairs.keys()
    for candidate_id, rows in combined.items():
        union_edges = saved | bf.filter_valid_pairs(
            graph, candidate_pairs[candidate_id]
        )
        bf.assert_matching(union_edges, rows)
        # Each component of the union is a path or even cycle, so n vertices yield n // 2 pairs.
        assert len(rows) == sum(
            n // 2 for n in Counter(bf.components(union_edges).values()).values()
        )


def test_matching_results_report(data):
    report = {
        name: metrics for name, *metrics in data.run(reports.matching_results_report)
    }
    for network in NETWORKS:
        graph, (edge_count, initial_size, improved_size, gain_pct) = (
            data.graph(network),
            report[f"{network}_edges"],
        )
        greedy_size = len(bf.run_greedy_matcher(graph))
        assert edge_count == len(graph)
        assert greedy_size / 2 <= initial_size <= improved_size <= 2 * greedy_size
        optimal_pairs = collect_rows(maximum_matching(table(data.spark, graph)))
        bf.assert_matching(graph, optimal_pairs)
        assert 2 * len(optimal_pairs) / 3 <= improved_size <= len(optimal_pairs)
        assert improved_size > initial_size or network == "follow" or not graph
        assert gain_pct == (
            pytest.approx(100 * (improved_size / initial_size - 1)) if graph else None
        )


def test_maximum_matching_per_graph(data):
    graphs = data.small_graphs()
    solutions = group_by_first_column(data.run(optima.maximum_matching_per_graph))
    assert solutions.keys() == graphs.keys()
    for graph_id, rows in solutions.items():
        matching = bf.pairs_from_partners(dict(pairs(rows)))
        bf.assert_matching(graphs[graph_id], matching)
        assert sorted(row[0] for row in rows) == sorted(
            set(bf.endpoints(graphs[graph_id]))
        )
        assert (
            {size for *_, size in rows}
            == {len(matching)}
            == {bf.optimum(graphs[graph_id])}
        )


def test_solve_graph_files(data):
    graph = data.file_pairs("island_lines")
    rows = data.run(files.solve_graph_files)
    component_ids = bf.components(graph)
    bf.assert_matching(graph, rows)
    assert len(rows) == sum(
        map(
            bf.optimum,
            group_by_first_column((component_ids[u], u, v) for u, v in graph).values(),
        )
    )


def test_certify_optimum_per_graph(data):
    graphs = data.small_graphs()
    certificates = group_by_first_column(data.run(optima.certify_optimum_per_graph))
    assert certificates.keys() == graphs.keys()
    for graph_id, rows in certificates.items():
        optimum_size = bf.optimum(graphs[graph_id])
        component_sizes = Counter(
            component_id for _, role, component_id, _ in rows if role == "optional"
        )
        bottleneck_count = sum(role == "bottleneck" for _, role, _, _ in rows)
        assert {row[3] for row in rows} == {optimum_size} and all(
            size % 2 for size in component_sizes.values()
        )
        assert 2 * optimum_size == len(rows) + bottleneck_count - len(component_sizes)
        if len(rows) <= 80:
            assert {row[0]: row[1:3] for row in rows} == bf.classify_vertices(
                graphs[graph_id]
            )


def test_best_matching_by_component(data):
    graph = data.graph("friend")
    rows = data.run(optima.best_matching_by_component)
    component_ids = bf.components(graph)
    component_edges = group_by_first_column((component_ids[u], u, v) for u, v in graph)
    matching = bf.pairs_from_partners({row[0]: row[3] for row in rows})
    assert sorted(pairs(rows)) == sorted(component_ids.items())
    assert all(
        is_exact == (len(component_edges[component_id]) <= 1000)
        for _, component_id, is_exact, _ in rows
    )
    bf.assert_maximal(graph, matching)
    assert not bf.find_short_augmenting_paths(graph, matching)
    matching_sizes = Counter(component_ids[u] for u, _ in matching)
    for component_id, edges in component_edges.items():
        assert len(edges) > 1000 or matching_sizes[component_id] == bf.optimum(edges)


def test_optimality_gap_per_graph(data):
    graphs = data.small_graphs()
    rows = data.run(optima.optimality_gap_per_graph)
    assert sorted(row[0] for row in rows) == sorted(graphs)
    for graph_id, greedy_size, improved_size, optimum_size in rows:
        greedy_pairs = bf.run_greedy_matcher(graphs[graph_id])
        assert (greedy_size, optimum_size) == (
            len(greedy_pairs),
            bf.optimum(graphs[graph_id]),
        )
        assert 2 * optimum_size / 3 <= improved_size <= optimum_size
        assert (improved_size > greedy_size) == bool(
            bf.find_short_augmenting_paths(graphs[graph_id], greedy_pairs)
        )


def test_predict_optimum_size(data):
    graphs = data.small_graphs()
    rows = data.run(optima.predict_optimum_size)
    assert sorted(row[:4] for row in rows) == [
        (graph_id, graph_id % 5 == 0, len(set(bf.endpoints(graph))), len(graph))
        for graph_id, graph in sorted(graphs.items())
    ]
    assert all(
        1 <= predicted <= vertex_count / 2 for _, _, vertex_count, _, predicted in rows
    )
    holdout = [
        (bf.optimum(graphs[row[0]]), row[2] // 2, row[4]) for row in rows if row[1]
    ]
    if len(holdout) >= 50:
        model_error = mean(
            abs(predicted - optimum) / optimum for optimum, _, predicted in holdout
        )
        assert model_error <= 2 / 3 * mean(
            (baseline - optimum) / optimum for optimum, baseline, _ in holdout
        )


def test_learned_priority_matching(data):
    graphs = data.small_graphs()
    scored_edges = group_by_first_column(data.run(optima.learned_priority_matching))
    assert scored_edges.keys() == graphs.keys()
    approximation_ratios = []
    for graph_id, rows in scored_edges.items():
        matching = [(u, v) for u, v, *_, matched in rows if matched]
        assert sorted(row[:3] for row in rows) == sorted(
            (*e, graph_id % 5 == 0) for e in graphs[graph_id]
        )
        assert_greedy_matching({(u, v): -score for u, v, _, score, _ in rows}, matching)
        if graph_id % 5 == 0:
            approximation_ratios.append(len(matching) / bf.optimum(graphs[graph_id]))
    assert len(approximation_ratios) < 50 or mean(approximation_ratios) >= 0.94


def test_refresh_saved_matching(data):
    graph = get_current_edges(data)
    saved = data.saved("friend")
    rows = data.run(changes.refresh_saved_matching)
    assert (
        filter_edges_by_flag(rows, "kept"),
        filter_edges_by_flag(rows, "dropped"),
    ) == (saved & graph, saved - graph)
    bf.assert_maximal(
        graph, [(u, v) for u, v, status in rows if status in ("kept", "added")]
    )


def test_stream_online_matching(data):
    bf.assert_maximal(data.graph("follow"), data.run(streams.stream_online_matching))


def test_stream_maintain_matching(data):
    rows = data.run(streams.stream_maintain_matching)
    removal_filter = "change_type = 'remove' AND changed_at IS NOT NULL"
    removed_edges = bf.simple_edges(
        data.sql(f"SELECT src, dst FROM edge_changes WHERE {removal_filter}")
    )
    bf.assert_maximal(get_current_edges(data), rows)
    assert data.saved("friend") - removed_edges <= set(rows)


def test_approx_graph_size(data):
    sizes = {name: counts for name, *counts in data.run(estimates.approx_graph_size)}
    for network in NETWORKS:
        graph = data.graph(network)
        expected = [len(set(bf.endpoints(graph))), len(graph)]
        assert sizes[f"{network}_edges"] == pytest.approx(expected, rel=0.05, abs=2)


def test_approx_degree_quantiles(data):
    quantiles = group_by_first_column(data.run(estimates.approx_degree_quantiles))
    for network in NETWORKS:
        degrees = sorted(Counter(bf.endpoints(data.graph(network))).values())
        levels = estimates.DEGREE_PER_MILLE if degrees else ()
        expected = [
            (level, degrees[(len(degrees) * level - 1) // 1000]) for level in levels
        ]
        assert sorted(quantiles.get(f"{network}_edges", [])) == expected


def test_approx_hub_vertices(data):
    rows = data.sql("SELECT src, dst FROM follow_edges WHERE src <> dst")
    hubs = [
        item
        for item in Counter(bf.endpoints(rows)).items()
        if 200 * item[1] >= len(rows)
    ]
    assert sorted(data.run(estimates.approx_hub_vertices)) == sorted(hubs)


def test_approx_matching_size(data):
    sizes = dict(data.run(estimates.approx_matching_size))
    expected = {
        f"{network}_edges": len(bf.run_greedy_matcher(data.graph(network)))
        for network in NETWORKS
    }
    assert sizes == pytest.approx(expected, rel=0.05, abs=1)


def test_nearly_maximal_matching(data):
    graph = data.graph("friend")
    rows = data.run(estimates.nearly_maximal_matching)
    bf.assert_matching(graph, rows)
    assert len(bf.open_edges(graph, rows)) <= 0.02 * len(rows)


def test_approx_vertex_cover(data):
    graph = data.graph("follow")
    ids = [vertex for (vertex,) in data.run(estimates.approx_vertex_cover)]
    cover = set(ids)
    assert len(cover) == len(ids) and not any(cover.isdisjoint(edge) for edge in graph)
    # Any matching's size is a lower bound on the minimum cover, so this proves a 2-approximation.
    optimal_pairs = collect_rows(maximum_matching(table(data.spark, graph)))
    bf.assert_matching(graph, optimal_pairs)
    assert len(cover) <= 2 * len(optimal_pairs)


def test_reduce_graph_to_core(data):
    reductions = group_by_first_column(data.run(optima.reduce_graph_to_core))
    for network in ("friend", "follow"):
        edges_by_kind = group_by_first_column(
            (kind, u, v) for u, v, kind in reductions.pop(f"{network}_edges", [])
        )
        bf.assert_reduction(
            data.graph(network),
            edges_by_kind.pop("pair", []),
            edges_by_kind.pop("core", []),
        )
        assert not edges_by_kind
    assert not reductions


def test_grow_saved_to_optimum(data):
    rows = data.run(optima.grow_saved_to_optimum)
    bf.assert_disjoint_augmenting_paths(
        data.graph("friend"), data.saved("friend"), rows
    )


def test_highest_value_assignment(data):
    weighted_edges = data.sql(
        "SELECT o_custkey, l_partkey, sum(l_extendedprice) FROM lineitem"
        " JOIN orders ON o_orderkey = l_orderkey WHERE o_custkey IS NOT NULL"
        " AND l_partkey IS NOT NULL AND l_extendedprice > 0 AND isfinite(l_extendedprice)"
        " GROUP BY ALL"
    )
    weights = {row[:2]: row[2] for row in weighted_edges}
    rows = data.run(pairing.highest_value_assignment)
    assert all(len({row[side] for row in rows}) == len(rows) for side in (0, 1))
    assert all(
        row[2] == pytest.approx(weights[row[:2]], rel=1e-12, abs=0) for row in rows
    )
    assert sum(row[2] for row in rows) >= 0.999 * bf.max_assignment_value(weights)


def test_match_cases_to_controls(data):
    customers = group_by_first_column(
        data.sql("SELECT c_mktsegment, c_custkey, c_nationkey FROM customer")
    )
    case_nations = dict(customers.get("AUTOMOBILE", []))
    eligible_pairs = data.sql(
        "SELECT a.c_custkey, b.c_custkey FROM customer a JOIN customer b USING (c_nationkey)"
        " WHERE a.c_mktsegment = 'AUTOMOBILE' AND b.c_mktsegment = 'BUILDING'"
        " AND isfinite(a.c_acctbal) AND isfinite(b.c_acctbal)"
        " AND abs(round(100 * a.c_acctbal) - round(100 * b.c_acctbal)) <= 50000"
    )
    rows = data.run(pairing.match_cases_to_controls)
    assert sorted(row[:2] for row in rows) == sorted(case_nations.items())
    matching = {(case, control) for case, _, control, _ in rows if control is not None}
    assert matching <= set(eligible_pairs) and len(
        {control for _, control in matching}
    ) == len(matching)
    assert len(matching) == bf.max_bipartite_matching_size(
        {
            case: bf.endpoints(controls)
            for case, controls in group_by_first_column(eligible_pairs).items()
        }
    )
    matches_by_nation = Counter(case_nations[case] for case, _ in matching)
    assert all(count == matches_by_nation[nation] for _, nation, _, count in rows)
