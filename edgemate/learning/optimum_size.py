"""Predict a graph's maximum matching size to decide whether a matching is worth improving."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from edgemate.learning.features import fit_linear, vertex_statistics
from edgemate.operators.exact import DEFAULT_MAX_EDGES, maximum_matching
from edgemate.plans.checkpoints import FrameLike, as_counted_frame, store

logger = logging.getLogger(__name__)

# Each feature estimates the fraction of vertices left unmatched by one structural constraint.
FEATURES = {
    "spare_share": "spare_leaves / vertices",
    "crowding": "excess_demand / vertices",
    "heavy_crowding": "heavy_demand / vertices",
    "slack": "1 - fill / vertices",
    "leaf_share": "leaves / vertices",
    "sparseness": "vertices / (vertices + edges)",
    "odd_one_out": "(vertices - spare_leaves) % 2 / vertices",
}
UPPER_BOUND = "((vertices - spare_leaves) DIV 2)"
IS_TRAINING = "NOT held_out"


@dataclass(frozen=True)
class SizePrediction:
    """Predicted matching sizes and their evaluation metrics.

    ``graphs`` has the columns ``held_out``, ``vertices``, ``edges`` and ``predicted_size``. Both
    errors are mean relative errors on the held-out graphs. The baseline predicts half the vertex
    count.
    """

    graphs: DataFrame
    held_out_error: float | None
    baseline_error: float | None


def predict_optimum(
    edges: FrameLike,
    by: Sequence[str],
    held_out: str,
    max_edges: int = DEFAULT_MAX_EDGES,
) -> SizePrediction:
    """Predict each graph's maximum matching size by fitting the fraction of matched vertices.

    ``held_out`` is a SQL predicate on the ``by`` columns that selects graphs used only for
    evaluation. Every graph is solved exactly, so the job fails if ``maximum_matching`` cannot solve
    one within ``max_edges``.
    """
    graphs = as_counted_frame(edges)
    matching_df = maximum_matching(graphs, by, max_edges)
    optimum_df = matching_df.groupBy(*by).agg(expr("count(1) AS optimum"))
    labeled_df = _graph_statistics(graphs.df, by).join(optimum_df, list(by))
    dataset = store(
        labeled_df.selectExpr("*", f"{held_out} AS held_out"),
        training=f"count_if({IS_TRAINING})",
    )

    estimate_sql = UPPER_BOUND
    if dataset.totals["training"] > len(FEATURES):
        coverage_sql = fit_linear(
            dataset.df.filter(IS_TRAINING), FEATURES, "2 * optimum / vertices"
        )
        estimate_sql = f"round(vertices / 2 * ({coverage_sql}))"

    clamped_sql = (
        f"double(greatest(1, least({estimate_sql}, {UPPER_BOUND}))) AS predicted_size"
    )
    predictions_df = dataset.df.selectExpr("*", clamped_sql)
    errors_df = predictions_df.filter("held_out").selectExpr(
        "avg(abs(predicted_size - optimum) / optimum)",
        "avg((vertices DIV 2 - optimum) / optimum)",
    )
    held_out_error, baseline_error = errors_df.first()
    logger.info(
        "held-out relative error %s, baseline %s", held_out_error, baseline_error
    )
    columns = [*by, "held_out", "vertices", "edges", "predicted_size"]
    return SizePrediction(
        predictions_df.select(*columns), held_out_error, baseline_error
    )


def _graph_statistics(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        vertex_statistics(edges, by)
        .groupBy(*by)
        .agg(
            expr("count(1) AS vertices"),
            expr("sum(degree) DIV 2 AS edges"),
            expr("sum(leaves) AS leaves"),
            expr("sum(greatest(leaves - 1, 0)) AS spare_leaves"),
            expr("sum(greatest(demand - 1, 0)) AS excess_demand"),
            expr("sum(greatest(demand - 2, 0)) AS heavy_demand"),
            expr("sum(fill) AS fill"),
        )
    )
