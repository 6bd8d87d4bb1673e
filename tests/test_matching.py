from collections import Counter
from itertools import combinations

import pytest

from edgemate import capacitated_matching, schedule_in_slots
from edgemate.functions import hashing
from edgemate.operators import active_edges, co_occurrence, look_ahead, matching
from edgemate.operators.matching import (
    greedy_matching,
    maximal_matching,
    select_mutual_choice_edges,
    random_matching,
)
from edgemate.operators.priorities import ranked_matching
from edgemate.operators.progress import Progress
from edgemate.plans.checkpoints import store
from edgemate.sources.tables import read_table
from tests import brute_force as bf
from tests.frames import (
    LARGEST_ID,
    SMALLEST_ID,
    group_by_first_column,
    collect_pairs,
    collect_rows,
    table,
)

GRAPH = bf.random_graph(5, 300, 500, first_id=-150) | {(SMALLEST_ID, LARGEST_ID)}


def test_portable_priority_matches_documented_value(spark):
    edge_df = table(spark, [(1, 2)])
    assert (
        edge_df.selectExpr(hashing.portable_edge_priority()).first()[0]
        == 854834060216508455
    )


@pytest.mark.parametrize("portable", [False, True])
def test_coin_flips_are_unbiased_and_match_reference(spark, portable):
    coin_expr = hashing.portable_coin if portable else hashing.fast_coin
    ids = [SMALLEST_ID, *range(-200, 200), LARGEST_ID]
    bits_df = table(spark, zip(ids), "id bigint").selectExpr(
        "id", coin_expr(-7, 12, "id")
    )
    expected_bits = [
        (bf.portable_coin if portable else bf.fast_coin)(-7, 12, x) for x in ids
    ]
    assert sorted(collect_rows(bits_df)) == list(zip(ids, expected_bits, strict=True))
    assert 160 < sum(expected_bits) < 240


def test_match_resets_empty_round_count_and_fallback_is_permanent():
    progress, rounds = Progress(fallback_after=2), []
    for matched in (0, 1, 0, 0, 5, 1):
        rounds.append(progress.next_round)
        progress = progress.after(matched)
    assert rounds == [
        *(("random", n) for n in (1, 2, 3, 4)),
        ("greedy", 1),
        ("greedy", 2),
    ]


@pytest.mark.parametrize("fallback_after", [0, 1, None])
def test_rounds_match_reference(spark, fallback_after):
    run = maximal_matching(table(spark, GRAPH), fallback_after, seed=9, portable=True)
    expected = bf.simulate_rounds(GRAPH, fallback_after, seed=9)
    assert sorted(collect_rows(run.pairs)) == sorted(expected)
    assert (run.size, run.open_edges) == (len(expected), 0)
    assert bool(run.greedy_rounds) == (fallback_after is not None)
    round_sizes = Counter(
        {(stats.phase, stats.number): stats.matched for stats in run.rounds}
    )
    assert round_sizes == Counter(row[2:] for row in expected)


def track_store_calls(monkeypatch, module):
    checkpoints = []

    def store_spy(df, **options):
        checkpoints.append(store(df, **options))
        return checkpoints[-1]

    monkeypatch.setattr(module, "store", store_spy)
    return checkpoints


@pytest.mark.parametrize("horizon", [3, look_ahead.HORIZON])
def test_look_ahead_preserves_pairs_and_rounds_on_dense_graph(
    spark, monkeypatch, horizon
):
    monkeypatch.setattr(matching, "SINGLE_ROUNDS", 0)
    monkeypatch.setattr(look_ahead, "HORIZON", horizon)
    edges = bf.random_graph(8, 4000, 7000) | bf.path_graph(*range(5000, 5400))
    run = random_matching(table(spark, edges), portable=True, max_rounds=7)
    expected = {row for row in bf.simulate_rounds(edges, None) if row[3] <= 7}
    assert sorted(collect_rows(run.pairs)) == sorted(expected)
    assert run.open_edges == len(bf.open_edges(edges, [row[:2] for row in expected]))


def test_rounds_on_isolated_edges_need_no_extra_checkpoints(spark, monkeypatch):
    checkpoints = track_store_calls(monkeypatch, matching)
    edges = {(2 * n, 2 * n + 1) for n in range(3000)}
    run = random_matching(store(table(spark, edges)))
    for u, v, _, round_num in collect_rows(run.pairs):
        proposed = [
            bf.fast_coin(42, n + 1, u) < bf.fast_coin(42, n + 1, v)
            for n in range(round_num)
        ]
        assert proposed == [False] * (round_num - 1) + [True]
    assert run.size == len(edges) and len(run.rounds) > 20
    assert len(checkpoints) == matching.SINGLE_ROUNDS + 1


def test_empty_round_does_not_rewrite_edges(spark, monkeypatch):
    monkeypatch.setattr(active_edges, "FEW_EDGES", 0)
    rewrites = track_store_calls(monkeypatch, active_edges)
    candidates = ((2 * n, 2 * n + 1) for n in range(200))
    late_edges = {
        edge
        for edge in candidates
        if not any(bf.is_edge_proposed(edge, n) for n in range(1, 7))
    }
    run = random_matching(store(table(spark, late_edges)), portable=True)
    assert [stats.matched for stats in run.rounds[:6]] == [0] * 6
    assert (run.size, run.open_edges, rewrites) == (len(late_edges), 0, [])


@pytest.mark.usefixtures("large_plans")
def test_bucketed_and_salted_rounds_match_reference(spark):
    hub_edges = bf.simple_edges((5000, leaf) for leaf in range(4700, 5300))
    edges = bf.random_graph(4, 400, 600, first_id=4600) | hub_edges
    run = maximal_matching(table(spark, edges), 1, portable=True)
    assert sorted(collect_rows(run.pairs)) == sorted(bf.simulate_rounds(edges, 1))
    assert run.random_rounds > matching.SINGLE_ROUNDS + 1 and run.greedy_rounds


def test_greedy_round_proposes_all_edges_of_large_graph(spark):
    edges = store(
        spark.range(150_000).selectExpr("id DIV 3 AS u", "id DIV 3 + 1 + id % 3 AS v")
    )
    assert (
        greedy_matching(edges, max_rounds=1).size
        == select_mutual_choice_edges(edges.df).count()
    )


@pytest.mark.parametrize("given", [lambda df: df, store])
def test_self_loops_and_nulls_do_not_prevent_termination(spark, given):
    run = maximal_matching(
        given(table(spark, [(1, 1), (2, 3), (4, None)])), max_rounds=8
    )
    assert (collect_pairs(run.pairs), run.open_edges) == ([(2, 3)], 0)
    assert run.rounds[-1].matched == 1


def test_matching_is_independent_of_row_order_and_partitioning(spark):
    ascending_run = greedy_matching(table(spark, sorted(GRAPH)))
    reordered_run = greedy_matching(
        table(spark, sorted(GRAPH, reverse=True)).repartition(5)
    )
    assert collect_pairs(ascending_run.pairs) == collect_pairs(reordered_run.pairs)


@pytest.mark.usefixtures("large_plans")
def test_greedy_matching_on_skewed_graph_matches_reference(spark):
    edges = bf.random_graph(2, 200, 1600) | {(0, leaf) for leaf in range(1000, 1800)}
    run = greedy_matching(table(spark, edges), portable=True)
    assert collect_pairs(run.pairs) == sorted(bf.run_greedy_matcher(edges))


def test_grouped_graphs_are_matched_independently(spark):
    graphs = {key: bf.random_graph(key, 12, 3 + key) for key in range(40)}
    rows = [(key, *edge) for key, edges in graphs.items() for edge in edges]
    run = greedy_matching(
        table(spark, rows, "g int, u bigint, v bigint"), by=["g"], portable=True
    )
    pairs_by_graph = group_by_first_column(collect_rows(run.matching.df))
    assert {key: set(pairs) for key, pairs in pairs_by_graph.items()} == {
        key: bf.run_greedy_matcher(edges) for key, edges in graphs.items()
    }


def test_max_rounds_returns_valid_partial_matching(spark):
    run = random_matching(table(spark, GRAPH), portable=True, max_rounds=2)
    expected = sorted(row[:2] for row in bf.simulate_rounds(GRAPH, None) if row[3] <= 2)
    assert collect_pairs(run.pairs) == expected
    assert run.open_edges == len(bf.open_edges(GRAPH, expected)) > 0


def test_initial_matching_is_preserved_and_labelled(spark):
    run = greedy_matching(
        table(spark, bf.path_graph(1, 2, 3, 4, 5)), initial=table(spark, [(2, 3)])
    )
    assert sorted(collect_rows(run.pairs)) == [
        (2, 3, "initial", 0),
        (4, 5, "greedy", 1),
    ]


def test_priority_ties_are_broken_by_id(spark):
    selected_df = select_mutual_choice_edges(table(spark, GRAPH), priority="0")
    assert collect_pairs(selected_df) == sorted(
        bf.select_local_minima(GRAPH, lambda edge: 0)
    )


def test_tied_ranks_on_path_do_not_need_one_round_per_edge(spark):
    path_edges = bf.path_graph(*range(2000))
    bf.assert_maximal(
        path_edges, collect_pairs(ranked_matching(table(spark, path_edges), "0").df)
    )


def test_large_basket_is_matched_without_enumerating_pairs(spark):
    basket_df = spark.range(20_000).selectExpr(
        "0 AS basket", "id AS item", "if(id < 7, 2, 1) AS line"
    )
    pairs = collect_pairs(
        co_occurrence.match_co_occurring(basket_df, "basket", "item", "line")
    )
    assert [u for u, _ in pairs] == list(range(7))
    assert len({v for _, v in pairs if v >= 7}) == 7


def test_duplicate_rows_do_not_change_item_pairs(spark, data_root):
    lineitem_df = read_table(spark, str(data_root / "sf0.01"), "lineitem")
    baseline_pairs, replicated_input_pairs = (
        collect_pairs(
            co_occurrence.match_co_occurring(
                df, "l_orderkey", "l_partkey", "l_linenumber"
            )
        )
        for df in (lineitem_df, lineitem_df.selectExpr("*", "explode(sequence(1, 10))"))
    )
    assert baseline_pairs == replicated_input_pairs


@pytest.mark.usefixtures("large_plans")
def test_capacitated_matching_respects_per_vertex_capacity(spark):
    edges = bf.random_graph(3, 60, 300) | {(0, leaf) for leaf in range(100, 400)}
    capacity = Counter({x: x % 4 for x in range(350)} | {0: 150})
    capacity_rows = [*capacity.items(), (0, 2), (1, None), (None, 5), (360, -1)]
    matched_df = capacitated_matching(
        table(spark, edges), table(spark, capacity_rows, "id long, capacity int")
    )
    bf.assert_fills_capacities(edges, capacity, collect_pairs(matched_df))


def test_schedule_is_valid_when_slot_bound_is_tight(spark):
    star = {(0, leaf) for leaf in range(1, 1001)}
    edges = star | set(combinations(range(2000, 2040), 2)) | {(SMALLEST_ID, LARGEST_ID)}
    bf.assert_schedule(edges, collect_rows(schedule_in_slots(table(spark, edges))))
