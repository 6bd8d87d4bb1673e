"""Greedy matchings with custom edge priorities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode, lit

from edgemate.functions.hashing import DEFAULT_SEED, fast_edge_priority
from edgemate.operators.graph import degrees
from edgemate.operators.matching import greedy_matching
from edgemate.plans.checkpoints import CountedFrame, FrameLike, as_counted_frame, store
from edgemate.plans.joins import join_endpoints


def ranked_matching(
    edges: FrameLike, rank_sql: str, seed: int = DEFAULT_SEED, by: Sequence[str] = ()
) -> CountedFrame:
    """Compute a maximal matching by selecting edges in ascending order of ``rank_sql``.

    Ties are broken by hash rather than by id: on a chain of equally ranked edges, id order would
    match only one edge per round.
    """
    priority_sql = f"struct({rank_sql}, {fast_edge_priority(seed)})"
    return greedy_matching(edges, priority=priority_sql, by=by).matching


def heaviest_first_matching(edges: FrameLike, weight_col: str = "weight") -> DataFrame:
    """Compute a maximal matching with at least half the weight of a maximum-weight matching."""
    return ranked_matching(edges, f"-{weight_col}").df


def low_degree_first_matching(edges: FrameLike) -> DataFrame:
    """Match low-degree vertices first to improve the match rate. Return ``(u, v, degree_sum)``."""
    graph = as_counted_frame(edges).df
    ranked_edges = join_endpoints(graph, store(degrees(graph)), "inner")
    ranked_edges = ranked_edges.selectExpr(
        "u", "v", "u_degree + v_degree AS degree_sum"
    )
    return ranked_matching(ranked_edges, "degree_sum").df


def best_seed_matching(edges: FrameLike, seeds: Sequence[int]) -> DataFrame:
    """Return the largest portable greedy matching across ``seeds`` as ``(u, v, seed)``.

    Ties are broken by the smallest seed. All seeds are processed together in the same rounds.
    """
    if not seeds:
        raise ValueError("give at least one seed")
    graph = as_counted_frame(edges)
    distinct_seeds = sorted({int(seed) for seed in seeds})
    seeded_edges = graph.df.select("u", "v", explode(lit(distinct_seeds)).alias("seed"))
    counted_edges = CountedFrame(seeded_edges, graph.rows * len(distinct_seeds))
    pairs = greedy_matching(
        counted_edges, seed="seed", portable=True, by=["seed"]
    ).matching.df
    best_run = pairs.groupBy("seed").count().orderBy(desc("count"), "seed").first()
    return pairs.filter(f"seed = {best_run.seed}") if best_run else pairs
