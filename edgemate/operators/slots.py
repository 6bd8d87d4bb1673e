"""Split a graph into matchings using randomized edge colouring (based on Luby, 1993).

An edge is adjacent to ``degree(u) + degree(v) - 2`` others, so allowing one more slot than that
guarantees a free one. In each round, every unassigned edge picks a slot that is free at both
endpoints. It is assigned that slot if it ranks first among the adjacent edges that also picked it.

Each vertex's used slots are stored as bitmaps of ``SLOTS_PER_BLOCK`` slots each, so a high-degree
vertex is spread over many small rows with different join and aggregation keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from edgemate.functions.hashing import DEFAULT_SEED, fast_draw, fast_edge_priority
from edgemate.operators.graph import degrees, explode_endpoints, mutual_pairs, vertices
from edgemate.plans.checkpoints import CountedFrame, FrameLike, as_counted_frame, store
from edgemate.plans.joins import join_endpoints, with_join_hint, lookup, union_all

# Leave two bits of the 64-bit word unused so that bitmap arithmetic cannot overflow.
SLOTS_PER_BLOCK = 62


def schedule_in_slots(edges: FrameLike, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return ``(u, v, slot)`` for every edge, such that edges in the same slot share no vertex.

    Slots are numbered from 1, and an edge's slot is less than the sum of its endpoint degrees. The
    highest slot is therefore less than twice the minimum number of slots required.
    """
    graph = as_counted_frame(edges)
    vertex_degrees = store(degrees(graph.df))
    choices_sql = "u_degree + v_degree - 1 AS choices"
    pending_edges = store(
        join_endpoints(graph.df, vertex_degrees, "inner").selectExpr(
            "u", "v", choices_sql
        )
    )
    used_slots = CountedFrame(
        vertex_degrees.df.selectExpr("0L AS block", "id", "0L AS used").filter("false"),
        0,
    )
    assignments = [graph.df.selectExpr("u", "v", "0L AS slot").filter("false")]
    while pending_edges.rows:
        assigned_edges = store(
            _resolve_slot_conflicts(
                _pick_free_slots(pending_edges.df, used_slots, seed, len(assignments)),
                seed,
            )
        )
        assignments.append(
            assigned_edges.df.selectExpr(
                "u", "v", f"block * {SLOTS_PER_BLOCK} + bit + 1 AS slot"
            )
        )
        stale_checkpoints = pending_edges, used_slots
        pending_edges = store(
            pending_edges.df.join(
                with_join_hint(assigned_edges), ["u", "v"], "left_anti"
            )
        )
        if pending_edges.rows:
            used_slots = store(
                _update_used_slots(used_slots.df, assigned_edges.df, pending_edges)
            )
        for checkpoint in stale_checkpoints:
            checkpoint.release()
    pending_edges.release()
    return union_all(assignments)


def _pick_free_slots(
    pending_edges: DataFrame, used_slots: CountedFrame, seed: int, round_number: int
) -> DataFrame:
    """Return ``(u, v, block, bit)`` with a random free slot for each edge where one is found.

    Within a block, the first free bit from a random offset is selected. Blocks with free slots
    become scarce at a high-degree vertex as its edges are assigned, so the number of blocks probed
    doubles each round.
    """
    block_count_sql = f"((choices - 1) DIV {SLOTS_PER_BLOCK} + 1)"
    max_probes = 2 ** min(round_number - 1, SLOTS_PER_BLOCK)
    random_sql = fast_draw(seed, round_number, "u", "v")
    probes = pending_edges.selectExpr(
        "*",
        f"{random_sql} AS draw",
        f"explode(sequence(0L, least({block_count_sql}, {max_probes}L) - 1)) AS attempt",
    ).selectExpr(
        "*", f"(pmod(draw, {block_count_sql}) + attempt) % {block_count_sql} AS block"
    )

    width_sql = f"int(least(choices - block * {SLOTS_PER_BLOCK}, {SLOTS_PER_BLOCK}))"
    free_mask_sql = f"(shiftleft(1L, {width_sql}) - 1) & ~(coalesce(u_used, 0) | coalesce(v_used, 0))"
    upper_mask_sql = f"free & shiftleft(-1L, pmod(hash(draw), {width_sql}))"
    return (
        join_endpoints(probes, used_slots, "left", ["block"])
        .selectExpr("*", f"{free_mask_sql} AS free")
        .filter("free <> 0")
        .selectExpr(
            "u",
            "v",
            "attempt",
            "block",
            f"if(({upper_mask_sql}) = 0, free, {upper_mask_sql}) AS free",
        )
        .groupBy("u", "v")
        .agg(
            expr("min_by(block, attempt) AS block"),
            expr("min_by(bit_count(~free & (free - 1)), attempt) AS bit"),
        )
    )


def _resolve_slot_conflicts(candidate_slots: DataFrame, seed: int) -> DataFrame:
    arcs_sql = "stack(2, u, v, v, u) AS (id, partner)"
    votes = (
        candidate_slots.selectExpr(
            "block", "bit", f"{fast_edge_priority(seed)} AS priority", arcs_sql
        )
        .groupBy("block", "bit", "id")
        .agg(expr("min_by(partner, priority) AS partner"))
    )
    return mutual_pairs(votes, ["block", "bit"])


def _update_used_slots(
    used_slots: DataFrame, assigned_edges: DataFrame, pending_edges: CountedFrame
) -> DataFrame:
    """Return updated ``(block, id, used)`` bitmaps for vertices that still have pending edges."""
    new_slots = explode_endpoints(
        assigned_edges, ["block", "shiftleft(1L, bit) AS used"]
    )
    pending_vertices = CountedFrame(vertices(pending_edges.df), 2 * pending_edges.rows)
    return (
        lookup(used_slots.unionByName(new_slots), pending_vertices, ["id"], "left_semi")
        .groupBy("block", "id")
        .agg(expr("bit_or(used) AS used"))
    )
