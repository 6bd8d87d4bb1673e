"""Compare, repair and combine multiple candidate matchings of one graph.

Candidates are given as raw ``(u, v)`` rows, and the ``by`` columns identify each row's candidate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from edgemate.operators.components import connected_components
from edgemate.operators.graph import (
    arcs,
    canonical_edges,
    filter_existing_edges,
    matched_vertices,
    open_edges,
    partners,
    simple_graph,
    unmatched_edges,
    vertices,
    drop_conflicting_pairs,
)
from edgemate.operators.matching import greedy_matching
from edgemate.plans.checkpoints import CountedFrame, FrameLike, as_counted_frame, store
from edgemate.plans.joins import (
    replicate_per_group,
    flag_members,
    join_endpoints,
    lookup,
    union_all,
)


def compare_with_saved(
    candidates: DataFrame, saved: FrameLike, by: Sequence[str]
) -> DataFrame:
    """Count the pairs kept, added and dropped and the vertices gained and lost per candidate.

    ``saved`` holds distinct canonical pairs. Neither input has to be a valid matching.
    """
    saved_pairs = as_counted_frame(saved)
    saved_ids = store(vertices(saved_pairs.df))
    pairs = simple_graph(candidates, "u", "v", by)

    def flag_saved(df: DataFrame, reference: CountedFrame, kind: str) -> DataFrame:
        return flag_members(df, reference, "saved").selectExpr(
            *by, f"'{kind}' AS kind", "saved"
        )

    flagged_dfs = [
        flag_saved(pairs, saved_pairs, "pair"),
        flag_saved(vertices(pairs, by), saved_ids, "vertex"),
        candidates.selectExpr(*by, "'claim' AS kind", "false AS saved"),
    ]
    return (
        union_all(flagged_dfs)
        .groupBy(*by)
        .agg(
            expr("count_if(kind = 'pair' AND saved) AS pairs_kept"),
            expr("count_if(kind = 'pair' AND NOT saved) AS pairs_added"),
            expr(
                f"{saved_pairs.rows} - count_if(kind = 'pair' AND saved) AS pairs_dropped"
            ),
            expr("count_if(kind = 'vertex' AND NOT saved) AS vertices_gained"),
            expr(
                f"{saved_ids.rows} - count_if(kind = 'vertex' AND saved) AS vertices_lost"
            ),
        )
    )


def repair_candidates(
    edges: FrameLike, candidates: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return a maximal matching ``(u, v, kept)`` per candidate, preferring its own edges.

    The full graph is matched only once. Each candidate reuses the pairs of that shared matching
    that do not conflict with its own, so further rounds are needed only around vertices whose
    shared partner the candidate has already matched.
    """
    graph = as_counted_frame(edges)
    valid_edges = filter_existing_edges(
        graph.df, simple_graph(candidates, "u", "v", by)
    ).select(*by, "u", "v")
    kept = greedy_matching(valid_edges, by=by).matching
    shared = greedy_matching(graph).matching

    replicated = replicate_per_group(
        shared.df, store(candidates.select(*by).distinct())
    )
    joined = store(join_endpoints(replicated, partners(kept, by), "left", by))
    reused_pairs = joined.df.filter("u_partner IS NULL AND v_partner IS NULL").select(
        *by, "u", "v"
    )
    orphaned_ids = joined.df.filter(
        "(u_partner IS NULL) <> (v_partner IS NULL)"
    ).selectExpr(*by, "if(u_partner IS NULL, u, v) AS id")
    partial_matching = CountedFrame(
        kept.df.unionByName(reused_pairs), kept.rows + joined.rows
    )
    orphan_arcs = lookup(
        arcs(graph.df), CountedFrame(orphaned_ids, joined.rows), ["id"]
    )
    orphan_arcs = join_endpoints(
        orphan_arcs,
        matched_vertices(partial_matching, by),
        "left_anti",
        by,
        ends=("partner",),
    )
    rematched = greedy_matching(
        simple_graph(orphan_arcs, "id", "partner", by), by=by
    ).matching

    added = reused_pairs.unionByName(rematched.df).selectExpr("*", "false AS kept")
    return kept.df.selectExpr("*", "true AS kept").unionByName(added)


def combine_with_saved(
    edges: DataFrame, candidates: DataFrame, saved: FrameLike, by: Sequence[str]
) -> DataFrame:
    """Return a maximum matching over each candidate's valid pairs and a valid saved matching.

    The symmetric difference of two matchings consists of alternating paths and cycles. The
    candidate has more pairs than the saved matching only on augmenting paths, which end in two
    unmatched vertices, so saved pairs are replaced only on those paths.
    """
    saved_pairs = as_counted_frame(saved)
    valid_pairs = drop_conflicting_pairs(
        filter_existing_edges(edges, simple_graph(candidates, "u", "v", by)), by
    )
    # Contract each saved pair to its smaller id, so each path or cycle becomes one component.
    contracted = store(
        unmatched_edges(valid_pairs, saved_pairs).selectExpr(
            *by,
            "u",
            "v",
            "least(u, u_partner) AS id",
            "least(v, v_partner) AS other_id",
            "int(u_partner IS NULL) + int(v_partner IS NULL) AS free_ends",
        )
    )
    components = connected_components(
        canonical_edges(contracted.df, "id", "other_id", by), by
    )
    labelled = lookup(contracted.df, components, [*by, "id"])
    free_end_counts = labelled.groupBy(*by, "component").agg(
        expr("sum(free_ends) AS ends")
    )
    augmenting_pairs = lookup(
        labelled,
        store(free_end_counts.filter("ends = 2")),
        [*by, "component"],
        "left_semi",
    )
    augmenting_pairs = store(augmenting_pairs.select(*by, "u", "v"))

    replicated = replicate_per_group(
        saved_pairs.df, store(candidates.select(*by).distinct())
    )
    return augmenting_pairs.df.unionByName(open_edges(replicated, augmenting_pairs, by))
