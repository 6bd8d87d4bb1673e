import pytest

from edgemate import settings
from edgemate.operators import paths
from edgemate.operators.improve import Iteration, improve_matching
from edgemate.operators.long_paths import improve_up_to
from edgemate.plans.checkpoints import store
from tests import brute_force as bf
from tests.frames import collect_pairs, collect_rows, table

DISJOINT_GRAPH_EDGES = set().union(
    *(bf.random_graph(n, 14, 10 + n % 15, first_id=100 * n) for n in range(150))
)


def run_improve_matching(spark, edges, initial, *args, **kwargs):
    return improve_matching(table(spark, edges), table(spark, initial), *args, **kwargs)


@pytest.mark.parametrize(
    ("edges", "start", "size"),
    [
        pytest.param(bf.path_graph(1, 2, 3, 1), [(1, 2)], 1, id="triangle"),
        pytest.param(bf.path_graph(*range(1, 8)), [(2, 3), (5, 6)], 3, id="conflict"),
        pytest.param(
            bf.path_graph(*range(1, 7)), [(2, 3), (4, 5)], 2, id="only a longer path"
        ),
        pytest.param({(1, 2), (3, 4)}, [(1, 2)], 1, id="open edge is not added"),
        pytest.param(
            bf.path_graph(0, 1, 2, 3, 4) | {(2, 5)},
            [(2, 3)],
            3,
            id="new pair flips again",
        ),
    ],
)
def test_improve_matching_on_small_graphs(spark, edges, start, size):
    result = run_improve_matching(spark, edges, start)
    pairs = collect_pairs(result.pairs)
    bf.assert_augmented_from(edges, start, pairs)
    assert result.converged and result.size == len(pairs) == size


@pytest.mark.parametrize(
    ("cap", "pairs", "log"),
    [
        (-1, [(2, 3)], ()),
        (0, [(2, 3)], ()),
        (1, [(1, 2), (3, 4)], (Iteration(1, 1, 1, 2),)),
        (9, [(1, 2), (3, 4)], (Iteration(1, 1, 1, 2), Iteration(2, 0, 2, 2))),
    ],
)
def test_respects_iteration_limit(spark, cap, pairs, log):
    result = run_improve_matching(spark, bf.path_graph(1, 2, 3, 4), [(2, 3)], cap)
    assert (collect_pairs(result.pairs), result.iterations, result.converged) == (
        pairs,
        log,
        cap == 9,
    )


def test_finds_augmenting_path_despite_shared_neighbor(spark):
    """Each pair has one shared unmatched neighbor, plus another whose side alternates by pair."""
    base_ids = range(0, 1000, 10)
    edges = {
        e
        for n in base_ids
        for e in bf.path_graph(n, n + 1, n + 2, n) | {(n + n // 10 % 2, n + 3)}
    }
    assert run_improve_matching(
        spark, edges, [(n, n + 1) for n in base_ids], 1
    ).size == 2 * len(base_ids)


def test_handles_two_matched_hubs_with_ten_billion_paths(spark):
    hub_pair_df = table(spark, [(0, 1)])
    edges_df = (
        spark.range(2, 200_002).selectExpr("id % 2 AS u", "id AS v").union(hub_pair_df)
    )
    assert collect_rows(paths.count_paths_per_pair(edges_df, hub_pair_df)) == [
        (0, 1, 100_000, 100_000, 10**10)
    ]
    result = improve_matching(edges_df, hub_pair_df)
    assert result.iterations == (Iteration(1, 1, 1, 2), Iteration(2, 0, 2, 2))
    assert collect_rows(result.journal.selectExpr("a % 2", "m", "n", "b % 2")) == [
        (0, 0, 1, 1)
    ]


def test_result_is_independent_of_query_plan_and_row_order(spark, request):
    edges = DISJOINT_GRAPH_EDGES | {(0, 10**6 + n) for n in range(900)}
    initial = bf.run_greedy_matcher(edges)
    pairs = collect_pairs(run_improve_matching(spark, sorted(edges), initial).pairs)
    bf.assert_augmented_from(edges, initial, pairs)
    assert not bf.find_short_augmenting_paths(edges, pairs)

    request.getfixturevalue("large_plans")
    assert (
        collect_pairs(
            run_improve_matching(spark, sorted(edges, reverse=True), initial).pairs
        )
        == pairs
    )


def test_tiling_enumerates_each_path_exactly_once(spark, configure):
    configure(settings.TILE_SIDE, 3)
    edges = bf.random_graph(3, 60, 500) | bf.path_graph(100, 101, 102, 103)
    initial = [*sorted(bf.run_greedy_matcher(edges))[:8], (101, 102)]
    free_neighbors = store(
        paths.find_free_neighbors(table(spark, edges), table(spark, initial))
    )
    paths_df = paths.list_paths(free_neighbors)
    expected = bf.find_short_augmenting_paths(edges, initial)
    assert sorted(collect_rows(paths_df)) == sorted(expected)

    local_minima = sorted(
        bf.select_local_minima(
            expected, lambda path: bf.portable_hash(5, "p", 2, *path)
        )
    )
    assert (
        sorted(collect_rows(paths.select_disjoint_paths(paths_df, 5, 2)))
        == local_minima
    )
    assert (
        sorted(
            collect_rows(
                paths.filter_winners(paths.elect_among_all(free_neighbors, 5, 2))
            )
        )
        == local_minima
    )


@pytest.mark.parametrize("max_length", [1, 3, 5, 9])
def test_no_augmenting_path_remains_up_to_max_length(spark, max_length):
    initial = bf.run_greedy_matcher(DISJOINT_GRAPH_EDGES)
    pairs = collect_pairs(
        improve_up_to(
            table(spark, DISJOINT_GRAPH_EDGES), table(spark, initial), max_length
        )
    )
    bf.assert_augmented_from(DISJOINT_GRAPH_EDGES, initial, pairs)
    assert not bf.has_augmenting_path(DISJOINT_GRAPH_EDGES, pairs, max_length)
    assert max_length == 9 or bf.has_augmenting_path(
        DISJOINT_GRAPH_EDGES, pairs, max_length + 2
    )


def test_finds_long_augmenting_path_when_most_candidates_share_endpoint(spark):
    """40 alternating paths reach each end of a pair; all but one start at the same unmatched vertex."""
    edges, initial = {(1, 2)}, [(1, 2)]
    for n in range(10, 170, 2):
        edges |= bf.path_graph(-1 if n == 50 else 0, n, n + 1, 1 + n // 2 % 2)
        initial.append((n, n + 1))
    assert not bf.has_augmenting_path(edges, initial, 5)
    assert (
        improve_up_to(table(spark, edges), table(spark, initial), 7).count()
        == len(initial) + 1
    )
