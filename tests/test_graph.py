import logging

import pytest
from pyspark.errors import PySparkException

from edgemate.operators import graph, profile
from edgemate.operators.components import connected_components
from edgemate.operators.verify import verify_matching
from tests import brute_force as bf
from tests.frames import LARGEST_ID, SMALLEST_ID, collect_pairs, collect_rows, table

RAW_EDGE_SCHEMA = "src bigint, dst bigint"


def test_null_endpoint_does_not_create_self_loop(spark):
    raw_df = table(
        spark, [(2, 1), (1, None), (3, 3), (LARGEST_ID, SMALLEST_ID)], RAW_EDGE_SCHEMA
    )
    assert collect_pairs(graph.canonical_edges(raw_df)) == [
        (SMALLEST_ID, LARGEST_ID),
        (1, 2),
        (3, 3),
    ]


def test_strict_mode_rejects_null_id(spark):
    raw_df = table(spark, [(2, 1), (1, None)], RAW_EDGE_SCHEMA)
    with pytest.raises(PySparkException, match="null vertex id"):
        graph.canonical_edges(raw_df, strict=True).collect()


def test_id_columns_accept_any_name_and_integer_type(spark):
    raw_df = table(spark, [(2, 1), (1, 2)], "`from id` int, `to id` smallint")
    edges_df = graph.simple_graph(raw_df, "from id", "to id")
    assert (edges_df.dtypes, collect_rows(edges_df)) == (
        [("u", "bigint"), ("v", "bigint")],
        [(1, 2)],
    )


def test_pair_missing_from_graph_does_not_invalidate_adjacent_pair(spark):
    edges_df = table(spark, bf.path_graph(*range(1, 8)))
    pairs_df = table(spark, [(1, 2), (2, 7), (4, 5), (5, 6)])
    assert collect_pairs(graph.clean_matching(edges_df, pairs_df).df) == [(1, 2)]


@pytest.mark.parametrize(
    ("claimed", "verdict"),
    [
        ([(2, 1), (3, 4)], (True, None, 2, 0, True)),
        ([(1, 2)], (True, None, 1, 1, False)),
        ([], (True, None, 0, 3, False)),
        ([(1, 2), (2, 1)], (False, "duplicate", 2, 1, False)),
        ([(1, 4)], (False, "not_subset", 1, 1, False)),
        ([(1, 4), (4, 1)], (False, "duplicate", 2, 1, False)),
        ([(1, 2), (2, 3)], (False, "shared_vertex", 2, 0, True)),
        ([(1, 1)], (False, "shared_vertex", 1, 2, False)),
        ([(1, 2), (1, 2), (3, None)], (False, "null_id", 2, 1, False)),
    ],
)
def test_verifier_reports_first_violation(spark, claimed, verdict):
    edges_df = table(spark, [(1, 1), (1, 2), (2, 3), (3, 4), (3, 4)])
    assert collect_rows(verify_matching(edges_df, table(spark, claimed))) == [verdict]


def test_components_handle_long_chain(spark):
    edges = bf.path_graph(*range(3000, 0, -1)) | bf.random_graph(
        1, 400, 220, first_id=-500
    )
    assert dict(
        collect_rows(connected_components(table(spark, edges)).df)
    ) == bf.components(edges)


@pytest.mark.parametrize(
    ("edges", "most_steps"),
    [
        ({(leaf, 5000) for leaf in range(2000)}, 1),
        ({(2 * n, 2 * n + 1) for n in range(500)}, 1),
        (bf.path_graph(*range(1024)), 7),
    ],
    ids=["star", "pairs", "chain"],
)
def test_components_converge_in_few_steps(spark, caplog, edges, most_steps):
    with caplog.at_level(logging.INFO, connected_components.__module__):
        labels = connected_components(table(spark, edges))
    assert dict(collect_rows(labels.df)) == bf.components(edges)
    assert 1 <= len(caplog.records) <= most_steps


def test_components_handle_self_loops_duplicates_and_extreme_ids(spark):
    rows = [
        (7, 7),
        (1, 1),
        (1, 2),
        (1, 2),
        (2, 2),
        (SMALLEST_ID, LARGEST_ID),
        (0, LARGEST_ID),
    ]
    extreme_id_labels = dict.fromkeys([SMALLEST_ID, 0, LARGEST_ID], SMALLEST_ID)
    labels = connected_components(table(spark, rows))
    assert dict(collect_rows(labels.df)) == {7: 7, 1: 1, 2: 1, **extreme_id_labels}
    assert labels.rows == 6
    assert connected_components(table(spark, [])).df.isEmpty()


def test_components_are_computed_per_graph_when_ids_overlap(spark):
    graphs = {name: bf.random_graph(name, 150, 130) for name in ("a", "b")}
    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    labels = connected_components(
        table(spark, rows, "name string, u bigint, v bigint"), ["name"]
    )
    assert sorted(collect_rows(labels.df)) == sorted(
        (name, *item)
        for name, edges in graphs.items()
        for item in bf.components(edges).items()
    )


@pytest.mark.usefixtures("large_plans")
def test_components_with_large_input_plans(spark):
    edges = (
        {(0, leaf) for leaf in range(1, 900)}
        | bf.path_graph(*range(-9, 1))
        | {(1000, 1001)}
    )
    assert dict(
        collect_rows(connected_components(table(spark, edges)).df)
    ) == bf.components(edges)


def test_round_stats_fill_in_empty_rounds(spark):
    rows = [
        (1, 2, "random", 1),
        (3, 4, "random", 1),
        (5, 6, "random", 4),
        (7, 8, "greedy", 1),
    ]
    pairs_df = table(spark, rows, "u bigint, v bigint, phase string, round int")
    assert collect_rows(profile.compute_round_stats(pairs_df)) == [
        ("random", 1, 2, 2, 0),
        ("random", 2, 0, 2, 1),
        ("random", 3, 0, 2, 2),
        ("random", 4, 1, 3, 0),
        ("greedy", 1, 1, 4, 0),
    ]
