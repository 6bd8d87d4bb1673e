"""Compare queries that have a unique correct result against their reference SQL in DuckDB."""

import pytest

from edgemate.queries import (
    candidates,
    changes,
    files,
    graphs,
    improvement,
    matchers,
    optima,
    reports,
    streams,
)
from tests.frames import as_multiset

CASES = [
    (files.read_edge_files, files.READ_EDGE_FILES_SQL),
    (files.bad_edge_lines, files.BAD_EDGE_LINES_SQL),
    (files.write_edge_files, files.WRITE_EDGE_FILES_SQL),
    (files.merge_round_files, files.MERGE_ROUND_FILES_SQL),
    (files.load_round_folders, files.LOAD_ROUND_FOLDERS_SQL),
    (files.round_stats, files.ROUND_STATS_SQL),
    (files.verify_matching_files, files.VERIFY_MATCHING_FILES_SQL),
    (graphs.canonical_edges, graphs.CANONICAL_EDGES_SQL),
    (graphs.distinct_edges, graphs.DISTINCT_EDGES_SQL),
    (graphs.graph_vertices, graphs.GRAPH_VERTICES_SQL),
    (graphs.vertex_degrees, graphs.VERTEX_DEGREES_SQL),
    (graphs.vertex_partners, graphs.VERTEX_PARTNERS_SQL),
    (graphs.free_vertices, graphs.FREE_VERTICES_SQL),
    (graphs.induced_edges, graphs.INDUCED_EDGES_SQL),
    (graphs.residual_edges, graphs.RESIDUAL_EDGES_SQL),
    (graphs.connected_components, graphs.CONNECTED_COMPONENTS_SQL),
    (matchers.vertex_bits, matchers.VERTEX_BITS_SQL),
    (matchers.proposed_edges, matchers.PROPOSED_EDGES_SQL),
    (matchers.mutual_choice_edges, matchers.MUTUAL_CHOICE_EDGES_SQL),
    (matchers.random_rounds_matching, matchers.RANDOM_ROUNDS_MATCHING_SQL),
    (matchers.greedy_matching, matchers.GREEDY_MATCHING_SQL),
    (matchers.hybrid_matching_skewed, matchers.HYBRID_MATCHING_SKEWED_SQL),
    (
        matchers.fallback_threshold_comparison,
        matchers.FALLBACK_THRESHOLD_COMPARISON_SQL,
    ),
    (matchers.best_seed_matching, matchers.BEST_SEED_MATCHING_SQL),
    (matchers.matcher_convergence, matchers.MATCHER_CONVERGENCE_SQL),
    (improvement.free_neighbors, improvement.FREE_NEIGHBORS_SQL),
    (improvement.augmenting_paths, improvement.AUGMENTING_PATHS_SQL),
    (improvement.augmenting_path_counts, improvement.AUGMENTING_PATH_COUNTS_SQL),
    (improvement.disjoint_augmenting_paths, improvement.DISJOINT_AUGMENTING_PATHS_SQL),
    (improvement.flip_augmenting_paths, improvement.FLIP_AUGMENTING_PATHS_SQL),
    (improvement.improvement_stats, improvement.IMPROVEMENT_STATS_SQL),
    (candidates.duplicate_pairs, candidates.DUPLICATE_PAIRS_SQL),
    (candidates.foreign_pairs, candidates.FOREIGN_PAIRS_SQL),
    (candidates.shared_vertices, candidates.SHARED_VERTICES_SQL),
    (candidates.verify_candidate_matchings, candidates.VERIFY_CANDIDATE_MATCHINGS_SQL),
    (
        candidates.compare_candidates_with_saved,
        candidates.COMPARE_CANDIDATES_WITH_SAVED_SQL,
    ),
    (reports.graph_profile, reports.GRAPH_PROFILE_SQL),
    (reports.degree_distribution, reports.DEGREE_DISTRIBUTION_SQL),
    (reports.match_rate_by_degree, reports.MATCH_RATE_BY_DEGREE_SQL),
    (reports.component_headroom, reports.COMPONENT_HEADROOM_SQL),
    (optima.safe_leaf_pairs, optima.SAFE_LEAF_PAIRS_SQL),
    (changes.merge_edge_changes, changes.MERGE_EDGE_CHANGES_SQL),
    (streams.stream_edge_files, streams.STREAM_EDGE_FILES_SQL),
    (streams.stream_round_conflicts, streams.STREAM_ROUND_CONFLICTS_SQL),
    (streams.stream_broken_pairs, streams.STREAM_BROKEN_PAIRS_SQL),
    (streams.stream_vertex_degrees, streams.STREAM_VERTEX_DEGREES_SQL),
    (streams.stream_daily_churn, streams.STREAM_DAILY_CHURN_SQL),
]


@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(data, query, sql):
    result_df = query(data.spark, data.folder)
    expected = data.duckdb.sql(sql)
    assert result_df.columns == expected.columns
    assert as_multiset(result_df.collect()) == as_multiset(expected.fetchall())
