from statistics import mean

import pytest

from edgemate import GraphTooLargeError
from edgemate.learning.edge_priority import learned_matching
from edgemate.learning.optimum_size import predict_optimum
from tests import brute_force as bf
from tests.frames import group_by_first_column, collect_rows, table

HOLDOUT_FILTER = "g % 5 = 0"

# Sparse random graphs, each with a star of varying size at one vertex.
GRAPHS = {
    key: bf.random_graph(key, 10 + key % 23, 14 + key % 31)
    | {(0, 100 + n) for n in range(key % 9)}
    for key in range(300)
}


def create_keyed_edges_df(spark, graphs):
    rows = [(key, *edge) for key, edges in graphs.items() for edge in edges]
    return table(spark, rows, "g bigint, u bigint, v bigint")


def test_size_prediction_outperforms_baseline_on_holdout(spark):
    prediction = predict_optimum(
        create_keyed_edges_df(spark, GRAPHS), ["g"], HOLDOUT_FILTER
    )
    predicted_sizes = collect_rows(
        prediction.graphs.filter("held_out").select("g", "predicted_size")
    )
    mean_relative_error = mean(
        abs(size / bf.optimum(GRAPHS[key]) - 1) for key, size in predicted_sizes
    )
    assert prediction.held_out_error == pytest.approx(mean_relative_error)
    assert mean_relative_error < prediction.baseline_error / 2


def test_learned_priority_outperforms_random_without_holdout_leakage(spark):
    result = learned_matching(
        create_keyed_edges_df(spark, GRAPHS), ["g"], HOLDOUT_FILTER
    )
    pairs_by_graph = group_by_first_column(
        collect_rows(result.edges.filter("held_out AND matched").select("g", "u", "v"))
    )
    approx_ratio = mean(
        len(pairs) / bf.optimum(GRAPHS[key]) for key, pairs in pairs_by_graph.items()
    )
    assert result.held_out_share == pytest.approx(approx_ratio)
    assert (
        approx_ratio
        > 0.94
        > mean(
            len(bf.run_greedy_matcher(GRAPHS[k])) / bf.optimum(GRAPHS[k])
            for k in pairs_by_graph
        )
    )

    train_graphs = {key: edges for key, edges in GRAPHS.items() if key % 5}
    train_only_result = learned_matching(
        create_keyed_edges_df(spark, train_graphs), ["g"], HOLDOUT_FILTER
    )
    assert sorted(collect_rows(train_only_result.edges)) == sorted(
        collect_rows(result.edges.filter("NOT held_out"))
    )


def test_large_holdout_graph_is_included_in_metrics(spark):
    """The training graphs are identical, so this also covers constant features and labels."""
    triangles = {
        edge for n in range(0, 90, 3) for edge in bf.path_graph(n, n + 1, n + 2, n)
    }
    edges_df = create_keyed_edges_df(
        spark, {0: triangles, **{key: {(1, 2)} for key in range(20) if key % 5}}
    )

    prediction = predict_optimum(edges_df, ["g"], HOLDOUT_FILTER, max_edges=50)
    assert collect_rows(
        prediction.graphs.filter("held_out").select("predicted_size")
    ) == [(45,)]
    assert prediction.held_out_error == pytest.approx((45 - 30) / 30)
    assert (
        learned_matching(edges_df, ["g"], HOLDOUT_FILTER, max_edges=50).held_out_share
        == 1
    )


@pytest.mark.parametrize("learn", [predict_optimum, learned_matching])
def test_raises_when_graph_is_too_large_to_solve(spark, learn):
    with pytest.raises(GraphTooLargeError):
        learn(
            create_keyed_edges_df(spark, {0: bf.random_graph(0, 40, 200)}),
            ["g"],
            HOLDOUT_FILTER,
            max_edges=50,
        )
