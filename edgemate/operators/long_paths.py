"""Enlarge a matching along augmenting paths up to a given length.

A matching without augmenting paths of up to ``2k - 1`` edges is at least ``k / (k + 1)`` of the
maximum size. Lengths are processed in ascending order. Flipping a shortest path creates no shorter
one, and no equally short one through its own vertices (Hopcroft and Karp, 1973), so each length
needs only a maximal set of disjoint paths for the matching it starts from.

Each path is built from two *half paths* joined by a middle edge. A half path is an array of
vertices that starts at a free vertex and ends, after a matched edge, at its *tip*. Many half paths
may share a tip, so only a few representatives are kept, chosen so that if any half path is
compatible with the rest of a path, a representative is too. No path is missed, and the work stays
linear in the number of edges.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from edgemate.functions.hashing import DEFAULT_SEED, fast_draw
from edgemate.operators.graph import open_edges, unmatched_edges
from edgemate.operators.improve import improve_matching
from edgemate.operators.matching import greedy_matching
from edgemate.plans.checkpoints import CountedFrame, FrameLike, as_counted_frame, store
from edgemate.plans.joins import join_endpoints, lookup, union_all

# Builds the SQL expression for one iteration's random priority from the given columns.
PriorityFunction = Callable[..., str]


def improve_up_to(
    edges: FrameLike, matching: FrameLike, max_length: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Augment a valid matching until no augmenting path of at most ``max_length`` edges remains.

    Returns ``(u, v)`` pairs. Matched vertices stay matched. The cost per edge rises steeply with
    the path length.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    graph = as_counted_frame(edges).df
    pairs = greedy_matching(graph, initial=matching, seed=seed).matching
    if max_length >= 3:
        pairs = store(improve_matching(graph, pairs, seed=seed).pairs)
    for length in range(5, max_length + 1, 2):
        pairs = _augment_paths_of_length(graph, pairs, length // 2, seed)
    return pairs.df


def _augment_paths_of_length(
    graph: DataFrame, matching: CountedFrame, num_inner_pairs: int, seed: int
) -> CountedFrame:
    """Flip a maximal set of disjoint augmenting paths with ``num_inner_pairs`` matched pairs."""
    non_matching_edges = unmatched_edges(graph, matching)
    middle_edges = non_matching_edges.filter(
        "u_partner IS NOT NULL AND v_partner IS NOT NULL"
    ).select("u", "v")
    if num_inner_pairs % 2:
        # The half paths differ in length, and the longer one may attach to either endpoint.
        middle_edges = middle_edges.selectExpr("stack(2, u, v, v, u) AS (u, v)")
    # A step is an unmatched edge from ``start`` to ``entry``, then the matched edge to ``tip``.
    steps = non_matching_edges.selectExpr(
        "stack(2, u, u_partner IS NULL, v, v_partner, v, v_partner IS NULL, u, u_partner)"
        " AS (start, from_free, entry, tip)"
    ).filter("tip IS NOT NULL")
    steps = store(steps if num_inner_pairs > 2 else steps.filter("from_free"))

    path_dfs, num_new_pairs, iteration = [], 0, 0
    while steps.rows:
        iteration += 1
        candidates = _offers(
            middle_edges, steps.df, num_inner_pairs, partial(fast_draw, seed, iteration)
        )
        flagged_paths = store(_flag_winning_paths(candidates), won="count_if(won)")
        winning_paths = flagged_paths.df.filter("won")
        path_dfs.append(winning_paths.select("path"))
        num_new_pairs += flagged_paths.totals["won"] * (num_inner_pairs + 1)
        if flagged_paths.totals["won"] == flagged_paths.rows:
            break
        middle_edges = flagged_paths.df.filter("NOT won").select("u", "v")
        used_ids = winning_paths.selectExpr("explode(path) AS id")
        used_ids = CountedFrame(
            used_ids, flagged_paths.totals["won"] * 2 * (num_inner_pairs + 1)
        )
        previous_steps = steps
        steps = store(
            join_endpoints(steps.df, used_ids, "left_anti", ends=("start", "tip"))
        )
        previous_steps.release()
    steps.release()

    if not num_new_pairs:
        return matching
    new_pairs = (
        union_all(path_dfs)
        .selectExpr("path", f"explode(sequence(0, {2 * num_inner_pairs}, 2)) AS i")
        .selectExpr(
            "least(path[i], path[i + 1]) AS u", "greatest(path[i], path[i + 1]) AS v"
        )
    )
    return store(
        open_edges(matching.df, CountedFrame(new_pairs, num_new_pairs)).unionByName(
            new_pairs
        )
    )


def _offers(
    middle_edges: DataFrame,
    steps: DataFrame,
    num_inner_pairs: int,
    priority_fn: PriorityFunction,
) -> DataFrame:
    """Return ``(u, v, path, priority)``: one random candidate path per middle edge, if any."""
    half_paths = [_store_half_paths(_shortest_half_paths(steps, priority_fn))]
    while 2 * len(half_paths) < num_inner_pairs:
        extended = _extend_half_paths(half_paths[-1], steps)
        half_paths.append(
            _store_half_paths(
                _select_representatives(
                    extended, num_inner_pairs - len(half_paths), priority_fn
                )
            )
        )

    joined = join_endpoints(middle_edges, half_paths[-1], "inner", ends=("u",))
    joined = join_endpoints(
        joined, half_paths[num_inner_pairs // 2 - 1], "inner", ends=("v",)
    )
    disjoint_expr = "filter(v_halves, right -> NOT arrays_overlap(left, right))"
    concat_expr = f"transform({disjoint_expr}, right -> concat(left, reverse(right)))"
    paths_expr = f"flatten(transform(u_halves, left -> {concat_expr}))"
    return joined.selectExpr(
        "u",
        "v",
        f"explode(slice({paths_expr}, 1, 1)) AS path",
        f"{priority_fn('u', 'v')} AS priority",
    )


def _store_half_paths(half_paths: DataFrame) -> CountedFrame:
    """Materialize the half paths, sized by total vertex count to reflect join memory."""
    stored = store(half_paths, ids="coalesce(sum(size(flatten(halves))), 0)")
    return replace(stored, rows=stored.totals["ids"])


def _shortest_half_paths(steps: DataFrame, priority_fn: PriorityFunction) -> DataFrame:
    """Return up to two single-step half paths per tip.

    Two are enough, since the rest of a path contains only one free vertex.
    """
    priority_expr = priority_fn("tip", "start")
    return (
        steps.filter("from_free")
        .groupBy("entry", "tip")
        .agg(
            expr(f"min_by(start, {priority_expr}) AS one"),
            expr(f"max_by(start, {priority_expr}) AS other"),
        )
        .selectExpr(
            "tip AS id",
            "transform(array_distinct(array(one, other)), x -> array(x, entry, tip)) AS halves",
        )
    )


def _extend_half_paths(half_paths: CountedFrame, steps: DataFrame) -> CountedFrame:
    """Return ``(id, half)`` for every extension of the half paths by one matched pair."""
    return store(
        join_endpoints(
            steps.filter("NOT from_free"), half_paths, "inner", ends=("start",)
        )
        .selectExpr("entry", "tip", "explode(start_halves) AS half")
        .filter("NOT array_contains(half, tip)")
        .selectExpr("tip AS id", "concat(half, array(entry, tip)) AS half")
    )


def _select_representatives(
    half_paths: CountedFrame, max_exclusions: int, priority_fn: PriorityFunction
) -> DataFrame:
    """Select a bounded representative family of half paths for each tip.

    If any half path avoids a given set of up to ``max_exclusions`` pairs or free vertices, a
    representative does too. Uses a bounded search tree (Monien, 1985): keep one half path, then
    for each of its pairs and its free vertex keep one that avoids it, for ``max_exclusions`` levels.
    """
    representative_dfs = []
    candidates = half_paths.df.selectExpr(
        "id", "half", "cast(array() AS array<bigint>) AS avoid"
    )
    for _ in range(max_exclusions + 1):
        selected = store(
            candidates.filter("NOT arrays_overlap(half, avoid)")
            .groupBy("id", "avoid")
            .agg(expr(f"min(struct({priority_fn('half')}, half)).half AS half"))
        )
        representative_dfs.append(selected.df.select("id", "half"))
        if not selected.rows or len(representative_dfs) > max_exclusions:
            break
        branches = (
            selected.df.selectExpr("*", "explode(sequence(0, size(half) - 3, 2)) AS i")
            .selectExpr("id", "array_sort(array_append(avoid, half[i])) AS avoid")
            .distinct()
        )
        candidates = lookup(half_paths.df, store(branches), ["id"])
    half_paths.release()
    return (
        union_all(representative_dfs)
        .groupBy("id")
        .agg(expr("array_sort(collect_set(half)) AS halves"))
    )


def _flag_winning_paths(candidates: DataFrame) -> DataFrame:
    """Flag each candidate path as ``won`` if it ranks first at all of its vertices."""
    votes = (
        candidates.selectExpr("explode(path) AS id", "priority", "u", "v")
        .groupBy("id")
        .agg(expr("min(struct(priority, u, v)) AS vote"))
        .selectExpr("vote.u", "vote.v")
    )
    return (
        candidates.drop("priority")
        .unionByName(votes, allowMissingColumns=True)
        .groupBy("u", "v")
        .agg(expr("max(path) AS path"), expr("count_if(path IS NULL) AS votes"))
        .selectExpr("u", "v", "path", "votes = size(path) AS won")
    )
