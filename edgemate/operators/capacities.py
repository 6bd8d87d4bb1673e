"""Capacitated matching (b-matching), in which a vertex may have several partners.

A vertex with remaining capacity ``r`` hashes its active edges into ``r`` slots, and each slot
votes like a vertex in a regular greedy round. A hub therefore fills most of its capacity in one
round, and its edges are never sorted in a single partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from edgemate.functions.hashing import DEFAULT_SEED, fast_draw, fast_edge_priority
from edgemate.operators.graph import degrees, mutual_pairs
from edgemate.plans.checkpoints import FrameLike, as_dataframe, store
from edgemate.plans.joins import HotKeys, join_endpoints, with_join_hint, union_all


def capacitated_matching(
    edges: FrameLike, capacities: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a maximal capacitated matching as ``(u, v, u_capacity, v_capacity)``.

    The result has at least half as many edges as the optimum. ``capacities`` has the columns
    ``id`` and ``capacity``. A vertex without a positive capacity stays unmatched. If a vertex has
    several capacities, the largest is used.
    """
    max_capacities = capacities.groupBy("id").agg(
        expr("bigint(max(capacity)) AS capacity")
    )
    limits = store(max_capacities.filter("capacity > 0"))
    hubs = HotKeys()
    valid_edges = join_endpoints(
        as_dataframe(edges).filter("u <> v"), limits, "inner", hubs=hubs
    )
    active = store(
        valid_edges.selectExpr("u", "v", "u_capacity AS u_room", "v_capacity AS v_room")
    )
    pair_dfs = [as_dataframe(edges).select("u", "v").filter("false")]
    while active.rows:
        new_pairs = store(_select_winning_pairs(active.df, seed, len(pair_dfs)))
        pair_dfs.append(new_pairs.df)
        unmatched = active.df.join(with_join_hint(new_pairs), ["u", "v"], "left_anti")
        used_capacity = store(degrees(new_pairs.df))
        capacity_exprs = [
            f"{end}_room - coalesce({end}_degree, 0) AS {end}_room"
            for end in ("u", "v")
        ]
        remaining = join_endpoints(
            unmatched, used_capacity, "left", hubs=hubs
        ).selectExpr("u", "v", *capacity_exprs)
        previous = active
        active = store(remaining.filter("u_room > 0 AND v_room > 0"))
        previous.release()
        used_capacity.release()
    active.release()
    return join_endpoints(union_all(pair_dfs), limits, "inner").select(
        "u", "v", "u_capacity", "v_capacity"
    )


def _select_winning_pairs(active: DataFrame, seed: int, round_number: int) -> DataFrame:
    arcs_expr = "stack(2, u, v, u_room, v, u, v_room) AS (id, partner, room)"
    slot = expr(f"pmod({fast_draw(seed, round_number, 'id', 'partner')}, room)")
    votes = (
        active.selectExpr(f"{fast_edge_priority(seed)} AS priority", arcs_expr)
        .groupBy("id", slot)
        .agg(expr("min_by(partner, priority) AS partner"))
    )
    return mutual_pairs(votes)
