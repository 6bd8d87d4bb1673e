"""Low-cost approximations with known error, for sizing a job before running it."""

import logging
import math

from pyspark.sql import DataFrame

from edgemate.functions.hashing import DEFAULT_SEED
from edgemate.operators.graph import explode_endpoints
from edgemate.operators.matching import MatcherResult, greedy_matching
from edgemate.plans.checkpoints import CountedFrame, FrameLike
from edgemate.plans.joins import lookup

logger = logging.getLogger(__name__)

# 2^15 registers give a standard error of about 0.6%.
SKETCH_BITS = 15


def estimate_graph_size(edges: DataFrame) -> DataFrame:
    """Estimate the distinct ``(vertices, edges)`` counts in one scan using HyperLogLog sketches.

    The input edges must be canonical and may contain duplicates.
    """

    def build_sketch_sql(expr: str) -> str:
        return f"hll_sketch_agg({expr}, {SKETCH_BITS})"

    return edges.filter("u < v").selectExpr(
        f"hll_sketch_estimate(hll_union({build_sketch_sql('u')}, {build_sketch_sql('v')})) AS vertices",
        f"hll_sketch_estimate({build_sketch_sql('xxhash64(u, v)')}) AS edges",
    )


def hub_vertices(edges: DataFrame, min_fraction: float) -> DataFrame:
    """Return ``(id, load_estimate)`` for vertices in at least ``min_fraction`` of non-loop rows.

    A frequent-items pass, which has no false negatives, yields a bounded set of candidates. A
    second scan counts only those, which avoids shuffling the full vertex set.
    """
    endpoints = explode_endpoints(edges.filter("u <> v"))
    support = min_fraction / 4
    candidates = endpoints.freqItems(["id"], support).selectExpr(
        "explode(id_freqItems) AS id"
    )
    candidates = CountedFrame(
        candidates.selectExpr("id", "id AS suspect"), math.ceil(1 / support)
    )
    return (
        lookup(endpoints, candidates, ["id"], "left")
        .groupBy("suspect")
        .count()
        .selectExpr(
            "suspect AS id", "count AS load_estimate", "sum(count) OVER () / 2 AS total"
        )
        .filter(f"id IS NOT NULL AND load_estimate >= {float(min_fraction)} * total")
        .drop("total")
    )


def estimate_greedy_size(
    edges: FrameLike, relative_error: float, seed: int = DEFAULT_SEED
) -> int:
    """Estimate the size of the portable greedy matching, guaranteed within ``relative_error``.

    The early rounds find a subset of that matching, and each remaining active edge can add at most
    one pair. The run stops as soon as the midpoint of this range is close enough to both bounds.
    Duplicate canonical edges do not affect any vote, so no deduplication shuffle is needed.
    """
    result = greedy_matching(
        edges, seed=seed, portable=True, tolerance=2 * relative_error
    )
    return result.size + result.open_edges // 2


def nearly_maximal_matching(edges: FrameLike, tolerance: float) -> MatcherResult:
    """Return a valid matching that leaves at most ``tolerance`` open edges per matched pair."""
    result = greedy_matching(edges, tolerance=tolerance)
    logger.info(
        "%d pairs; %d edges still have two unmatched ends",
        result.size,
        result.open_edges,
    )
    return result


def vertex_cover(edges: FrameLike) -> DataFrame:
    """Return a 2-approximate minimum vertex cover: the endpoints of a maximal matching."""
    return explode_endpoints(greedy_matching(edges).pairs)
