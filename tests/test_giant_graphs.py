"""Test exact matching on components too large for one task: leaf reduction and alternating forest."""

import json

import pytest

from edgemate import (
    maximum_matching,
    merge_outputs,
    reduce_files,
    reduce_to_core,
    settings,
    solve_files,
)
from edgemate.cli import main
from edgemate.jobs.grower import grow_matching, read_changes
from edgemate.operators import core
from edgemate.operators.forest import augment_to_maximum
from tests import brute_force as bf
from tests.folders import read_pairs, write_pairs
from tests.frames import (
    LARGEST_ID,
    SMALLEST_ID,
    group_by_first_column,
    collect_pairs,
    collect_rows,
    table,
)


def make_keyed_edges(spark, graphs):
    rows = [(key, *edge) for key, edges in graphs.items() for edge in edges]
    return table(spark, rows, "g bigint, u bigint, v bigint")


def collect_pairs_by_graph(pairs_df):
    return group_by_first_column(collect_rows(pairs_df.select("g", "u", "v")))


def test_long_chains_are_reduced_in_few_rounds(spark, monkeypatch):
    monkeypatch.setattr(core, "ROUNDS_PER_STAGE", 2)
    triangle = bf.path_graph(-1, -2, -3, -1)
    graphs = {
        0: bf.path_graph(SMALLEST_ID, *range(300), LARGEST_ID),
        1: bf.path_graph(*range(301)),
        2: triangle | bf.path_graph(*range(-1, 200)),
        3: triangle | bf.path_graph(*range(-1, 201)),
        4: triangle
        | bf.path_graph(-1, *range(101))
        | bf.path_graph(-1, *range(200, 251)),
        5: bf.path_graph(*range(40), 0),
        **{seed: bf.random_graph(seed, 30, 32) for seed in range(10, 40)},
    }
    reduced = reduce_to_core(make_keyed_edges(spark, graphs), ["g"])
    pairs = collect_pairs_by_graph(reduced.pairs.df)
    cores = collect_pairs_by_graph(reduced.core.df)
    for key, edges in graphs.items():
        bf.assert_reduction(edges, pairs.get(key, []), cores.get(key, []))
    assert reduced.rounds < 12


@pytest.mark.usefixtures("large_plans")
def test_salted_hub_can_become_leaf(spark, monkeypatch):
    monkeypatch.setattr(core, "EDGES_PER_BUCKET", 300)
    spokes = {edge for n in range(1, 600) for edge in bf.path_graph(0, n, n + 1000)}
    edges = spokes | bf.path_graph(0, -1, -2, -3, -4, -1, -3) | {(-4, -2)}
    reduced = reduce_to_core(table(spark, edges))
    bf.assert_reduction(
        edges, collect_pairs(reduced.pairs.df), collect_pairs(reduced.core.df)
    )
    assert (-1, 0) in collect_pairs(reduced.pairs.df) and reduced.core.rows == 3


def test_forest_finds_maximum_matching_with_nested_blossoms(spark):
    graphs = {
        seed: bf.random_graph(seed, 8 + seed % 17, 12 + seed % 31)
        for seed in range(600)
    }
    initial = {
        key: sorted(bf.run_greedy_matcher(edges, key))[1:]
        for key, edges in graphs.items()
    }
    actual = collect_pairs_by_graph(
        augment_to_maximum(
            make_keyed_edges(spark, graphs), ["g"], make_keyed_edges(spark, initial)
        ).df
    )
    for key, edges in graphs.items():
        bf.assert_matching(edges, actual[key])
        assert len(actual[key]) == bf.optimum(edges)
        assert set(bf.endpoints(initial[key])) <= set(bf.endpoints(actual[key]))


@pytest.mark.usefixtures("large_plans")
def test_forest_finds_augmenting_path_through_two_blossoms(spark):
    # Each unmatched vertex first reaches the bridge edge via the non-alternating side of its cycle.
    edges = (
        bf.path_graph(0, 1, 2, 3, 4, 0)
        | bf.path_graph(10, 11, 12, 13, 14, 10)
        | {(1, 11)}
    )
    initial_df = table(spark, [(1, 2), (3, 4), (11, 12), (13, 14)])
    result = augment_to_maximum(table(spark, edges), initial=initial_df)
    assert collect_pairs(result.df) == [(0, 4), (1, 11), (2, 3), (10, 14), (12, 13)]


def test_component_exceeding_task_limit_is_solved_exactly(spark):
    tails = bf.path_graph(0, 100, 101, 102, 103) | bf.path_graph(
        100, 200, 201, 202, 200
    )
    edges = bf.random_graph(3, 60, 170) | tails | bf.path_graph(300, 301, 302, 300)
    assert len(bf.core(edges)[1]) > 100
    pairs = collect_pairs(maximum_matching(table(spark, edges), task_edges=10))
    bf.assert_matching(edges, pairs)
    assert len(pairs) == bf.optimum(edges)


def test_merging_solved_core_with_reduction_pairs_is_optimal(spark, tmp_path):
    edges = bf.random_graph(6, 40, 75)
    write_pairs(tmp_path / "graph.csv", edges)
    report = reduce_files(spark, f"{tmp_path}/graph.csv", f"{tmp_path}/out")
    assert report.edges == len(edges) and 0 < report.core_edges == len(
        bf.core(edges)[1]
    )
    solve_files(spark, f"{tmp_path}/out/core", f"{tmp_path}/out/pairs/core")
    merge_outputs(spark, f"{tmp_path}/out/pairs", f"{tmp_path}/merged")
    bf.assert_matching(edges, read_pairs(tmp_path / "merged"))
    assert len(read_pairs(tmp_path / "merged")) == bf.optimum(edges)


def test_grow_command_writes_matching_and_changes(spark, tmp_path, capsys):
    edges = (
        bf.path_graph(*range(8))
        | bf.path_graph(10, 11, 12, 13, 10)
        | bf.path_graph(20, 21, 22)
        | {(30, 31)}
    )
    initial = [(1, 2), (3, 4), (5, 6), (11, 12), (10, 13), (21, 22)]
    write_pairs(tmp_path / "graph.csv", edges)
    write_pairs(tmp_path / "saved.csv", [*initial, (0, 7)])
    paths = (f"{tmp_path}/{name}" for name in ("graph.csv", "saved.csv", "out"))
    assert main(["grow", *paths]) == 0
    report = json.loads(capsys.readouterr().out)
    assert (report["vertices"], report["size_before"], report["size_after"]) == (
        17,
        6,
        8,
    )
    changes = collect_rows(read_changes(spark, f"{tmp_path}/out"))
    bf.assert_disjoint_augmenting_paths(edges, initial, changes)
    expected_pairs = sorted(row[:2] for row in changes if row[2] != "dropped")
    assert read_pairs(tmp_path / "out" / "pairs") == expected_pairs


def test_grow_matching_avoids_large_broadcasts(spark, tmp_path, watch_broadcasts):
    edges = bf.path_graph(*range(6)) | bf.path_graph(10, 11, 12, 10)
    initial = [(1, 2), (3, 4)]
    broadcast_sizes = watch_broadcasts(loop_rows=1)
    grow_matching(table(spark, edges), table(spark, initial), f"{tmp_path}/out")
    bf.assert_disjoint_augmenting_paths(
        edges, initial, collect_rows(read_changes(spark, f"{tmp_path}/out"))
    )
    assert max(broadcast_sizes, default=0) <= 1


def test_forest_avoids_large_broadcasts(spark, watch_broadcasts):
    broadcast_sizes = watch_broadcasts(loop_rows=2)
    result = augment_to_maximum(
        table(spark, bf.path_graph(*range(4))), initial=table(spark, [(1, 2)])
    )
    assert collect_pairs(result.df) == [(0, 1), (2, 3)]
    assert max(broadcast_sizes, default=0) <= 2


@pytest.mark.parametrize("hot_key_rows", [1, 10**9])
def test_leaf_reduction_is_unchanged_without_large_broadcasts(
    spark, configure, monkeypatch, watch_broadcasts, hot_key_rows
):
    configure(settings.HOT_KEY_ROWS, hot_key_rows)
    monkeypatch.setattr(core, "EDGES_PER_BUCKET", 300)
    monkeypatch.setattr(core, "EDGES_PER_DEGREE_BUCKET", 400, raising=False)
    # Hub -1 is matched to the tail in round 2. The spokes then reduce, which makes hub 0 a leaf.
    spokes = {edge for n in range(1, 300) for edge in bf.path_graph(0, n, n + 1000, -1)}
    tail = bf.path_graph(SMALLEST_ID, 5000, LARGEST_ID, -1)
    edges = spokes | tail | bf.path_graph(0, -2, -3, -4, -5, -3) | {(-4, -2)}
    expected = collect_pairs(reduce_to_core(table(spark, edges)).pairs.df)
    broadcast_sizes = watch_broadcasts(loop_rows=2)
    reduced = reduce_to_core(table(spark, edges))
    assert collect_pairs(reduced.pairs.df) == expected and (-2, 0) in expected
    bf.assert_reduction(edges, expected, collect_pairs(reduced.core.df))
    assert max(broadcast_sizes) == 2
