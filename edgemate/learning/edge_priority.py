"""Learn edge priorities so that greedy matching closely approximates a maximum matching."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from edgemate.learning.features import fit_linear, vertex_statistics
from edgemate.operators.exact import DEFAULT_MAX_EDGES, maximum_matching
from edgemate.operators.priorities import ranked_matching
from edgemate.plans.checkpoints import CountedFrame, FrameLike, as_counted_frame, store
from edgemate.plans.joins import flag_members, join_endpoints, union_all

logger = logging.getLogger(__name__)

# Each endpoint's share of the total demand for the opposite endpoint (the *_claim features).
DEMAND_SHARES_SQL = "1 / u_degree / (v_demand + 1e-9), 1 / v_degree / (u_demand + 1e-9)"
FEATURES = {
    "urgency": "1 / least(u_degree, v_degree)",
    "exclusiveness": "1 / greatest(u_degree, v_degree)",
    "isolation": "1 / u_degree / v_degree",
    "stronger_claim": f"greatest({DEMAND_SHARES_SQL})",
    "weaker_claim": f"least({DEMAND_SHARES_SQL})",
    "strands_leaves": "int(least(u_degree, v_degree) > 1) * (sign(u_leaves) + sign(v_leaves))",
    "rival_demand": "ln(1 + greatest(u_demand + v_demand - 1 / u_degree - 1 / v_degree, 0))",
}


@dataclass(frozen=True)
class LearnedMatching:
    """Scored edges and the holdout evaluation metric.

    ``edges`` contains ``held_out``, ``score`` and ``matched`` for every edge. ``held_out_share``
    is the mean approximation ratio (matching size / optimal size) over the held-out graphs.
    """

    edges: DataFrame
    held_out_share: float | None


def learned_matching(
    edges: FrameLike,
    by: Sequence[str],
    held_out: str,
    max_edges: int = DEFAULT_MAX_EDGES,
) -> LearnedMatching:
    """Score each edge's likelihood of being in a maximum matching, then match greedily by score.

    ``held_out`` is a SQL predicate on the ``by`` columns that selects the graphs whose exact
    solutions are used only for evaluation. Every graph is solved exactly, and the job fails if
    ``maximum_matching`` cannot solve one within ``max_edges``.
    """
    graphs = as_counted_frame(edges)
    optimal_pairs = maximum_matching(graphs, by, max_edges)
    optimum = store(optimal_pairs, training=f"count_if(NOT ({held_out}))")
    edge_features = join_endpoints(
        graphs.df, store(vertex_statistics(graphs.df, by)), "inner", by
    )
    edge_features = store(flag_members(edge_features, optimum, "optimal"))

    score_expr = FEATURES["urgency"]
    if optimum.totals["training"]:
        train_df = edge_features.df.filter(f"NOT ({held_out})")
        score_expr = fit_linear(train_df, FEATURES, "int(optimal)")

    scored_df = edge_features.df.selectExpr(
        *by, "u", "v", f"double({score_expr}) AS score"
    )
    pairs = ranked_matching(
        CountedFrame(scored_df, edge_features.rows), "-score", by=by
    )
    pairs = CountedFrame(pairs.df.drop("score"), pairs.rows)
    ratio = _mean_approximation_ratio(
        pairs.df.filter(held_out), optimum.df.filter(held_out), by
    )
    logger.info("held-out graphs reach %s of their optimum", ratio)

    columns = [*by, "u", "v", f"{held_out} AS held_out", "score", "matched"]
    return LearnedMatching(
        flag_members(scored_df, pairs, "matched").selectExpr(*columns), ratio
    )


def _mean_approximation_ratio(
    pairs: DataFrame, optimum: DataFrame, by: Sequence[str]
) -> float | None:
    tagged_dfs = [
        pairs.selectExpr(*by, "1 AS found"),
        optimum.selectExpr(*by, "1 AS possible"),
    ]
    ratio = expr("count(found) / count(possible) AS share")
    return (
        union_all(tagged_dfs, pad=True)
        .groupBy(*by)
        .agg(ratio)
        .agg(avg("share"))
        .first()[0]
    )
