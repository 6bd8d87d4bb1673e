"""Find and apply augmenting paths of length three.

A path ``a - m = n - b`` has a matched pair ``m < n`` and two distinct free vertices ``a`` and
``b``. Flipping it replaces ``m = n`` with ``a = m`` and ``n = b``, growing the matching by one.

Paths are built from ``arms``, rows of ``(id, partner, free_id)`` that hold a matched vertex, its
partner and one of its free neighbours. A pair whose endpoints have ``p`` and ``q`` free neighbours
has about ``p * q`` paths. That can reach billions for two high-degree vertices, so only
``list_paths`` explodes them all into rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from edgemate.functions.hashing import (
    DEFAULT_SEED,
    fast_draw,
    portable_path_priority,
    portable_path_prefix,
)
from edgemate.operators.graph import unmatched_edges
from edgemate.plans.checkpoints import CountedFrame, FrameLike, as_counted_frame, store
from edgemate.plans.joins import lookup
from edgemate.settings import TILE_SIDE, shuffle_partitions

PATH_COLUMNS = ("a", "m", "n", "b")


def find_arcs_to_free_vertices(
    edges: DataFrame, matching: FrameLike, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(id, partner, free_id)`` per neighbour ``id`` of each free vertex ``free_id``."""
    arcs_sql = "stack(2, u, u_partner, v, v_partner, v, v_partner, u, u_partner)"
    return (
        unmatched_edges(edges, matching, by)
        .selectExpr(*by, f"{arcs_sql} AS (id, partner, free_id, taken_by)")
        .filter("taken_by IS NULL")
        .drop("taken_by")
    )


def find_free_neighbors(
    edges: DataFrame, matching: FrameLike, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(id, partner, free_id)`` for each edge with exactly one matched endpoint.

    The matching must be valid.
    """
    return find_arcs_to_free_vertices(edges, matching, by).filter("partner IS NOT NULL")


def find_augmenting_paths(
    edges: DataFrame, matching: FrameLike, by: Sequence[str] = ()
) -> DataFrame:
    """Return all augmenting paths ``(a, m, n, b)`` of a valid matching.

    Use ``count_paths_per_pair`` to check the output size in advance.
    """
    return list_paths(store(find_free_neighbors(edges, matching, by)), by)


def list_paths(arms: CountedFrame, by: Sequence[str] = ()) -> DataFrame:
    """Enumerate all augmenting paths that can be built from ``arms``."""
    return (
        _build_tiles(arms, by)
        .selectExpr(*by, "explode(m_side) AS a", "m", "n", "n_side")
        .selectExpr(*by, "a", "m", "n", "explode(n_side) AS b")
        .filter("a <> b")
    )


def count_paths_per_pair(edges: DataFrame, matching: FrameLike) -> DataFrame:
    """Return ``(u, v, u_free, v_free, paths)`` per matched pair without enumerating the paths."""
    pairs = as_counted_frame(matching)
    neighbors = (
        _key_by_pair(find_free_neighbors(edges, pairs), ())
        .groupBy("m", "n", "free_id")
        .agg(expr("count_if(at_m) AS at_u"), expr("count_if(NOT at_m) AS at_v"))
        .selectExpr("m AS u", "n AS v", "at_u", "at_v")
    )
    return (
        neighbors.unionByName(pairs.df.selectExpr("u", "v", "0L AS at_u", "0L AS at_v"))
        .groupBy("u", "v")
        .agg(
            expr("sum(at_u) AS u_free"),
            expr("sum(at_v) AS v_free"),
            expr("sum(at_u) * sum(at_v) - sum(at_u * at_v) AS paths"),
        )
    )


def select_disjoint_paths(
    paths: DataFrame,
    seed: int = DEFAULT_SEED,
    iteration: int = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the paths that rank first by portable priority at all four of their vertices."""
    return filter_winners(_flag_winners_by_priority(paths, seed, iteration, by))


def elect_among_all(
    arms: CountedFrame, seed: int, iteration: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top-ranked path of each pair with a ``won`` flag.

    ``won`` marks the paths that ``select_disjoint_paths`` would select from all paths. The result
    is reproducible on any engine but costs one hash per path. A path can only receive a vote if it
    ranks first in its row or column of a tile, so each tile emits only those paths.
    """
    prefixes_sql = f"transform(m_side, a -> {portable_path_prefix(seed, iteration)})"
    priority_sql = f"if(a = b, NULL, {portable_path_priority('stem')})"
    grid_sql = f"zip_with(m_side, {prefixes_sql}, (a, stem) -> transform(n_side, b -> {priority_sql})) AS grid"
    transposed_sql = "transform(n_side, (b, j) -> transform(grid, line -> line[j]))"
    argmin_sql = "array_position(line, array_min(line)) - 1"
    row_best_sql = (
        f"zip_with(m_side, grid, (a, line) -> array(a, n_side[{argmin_sql}]))"
    )
    column_best_sql = f"zip_with(n_side, {transposed_sql}, (b, line) -> array(m_side[{argmin_sql}], b))"
    candidates = (
        _build_tiles(arms, by)
        .selectExpr("*", grid_sql)
        .selectExpr(
            *by, "m", "n", f"explode(concat({row_best_sql}, {column_best_sql})) AS ends"
        )
        .selectExpr(*by, "ends[0] AS a", "m", "n", "ends[1] AS b")
        .filter("a <> b")
    )
    return _flag_winners_by_priority(candidates, seed, iteration, by)


def elect_one_per_pair(
    arms: CountedFrame, seed: int, iteration: int, by: Sequence[str] = ()
) -> DataFrame:
    """Sample one path per pair, setting ``won`` if it ranks first at both of its free endpoints.

    Each side of a pair takes its first and last free neighbour in a random order. These differ
    whenever there are at least two, so a path is found if and only if the pair has one. The cost
    is linear in the size of ``arms``, and unselected pairs are resampled in the next iteration.
    """
    random_sql = fast_draw(seed, iteration, "m", "at_m", "free_id")
    candidates = (
        _key_by_pair(arms.df, by)
        .selectExpr("*", f"{random_sql} AS draw")
        .groupBy(*by, "m", "n")
        .agg(
            expr("min_by(free_id, if(at_m, draw, NULL)) AS a1"),
            expr("max_by(free_id, if(at_m, draw, NULL)) AS a2"),
            expr("min_by(free_id, if(at_m, NULL, draw)) AS b1"),
            expr("max_by(free_id, if(at_m, NULL, draw)) AS b2"),
        )
        .selectExpr(
            *by,
            "if(a1 = b1 AND a1 = b2, a2, a1) AS a",
            "m",
            "n",
            "if(a1 = b1, b2, b1) AS b",
            f"{fast_draw(seed, iteration, 'm')} AS priority",
        )
        .filter("a <> b")
    )
    best_path_aggs = [
        expr(f"min_by({name}, priority) AS {name}") for name in PATH_COLUMNS
    ]
    return _tally_path_votes(
        _group_paths_by_vertex(candidates, by).agg(*best_path_aggs), by
    )


def filter_winners(flagged_paths: DataFrame) -> DataFrame:
    return flagged_paths.filter("won").drop("won")


def flip_paths(
    matching: DataFrame, paths: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Apply the augmenting paths and return the updated matching as ``(u, v, added)``.

    ``paths`` must be one vertex-disjoint set, or a union of such sets where each was found after
    applying the previous one.
    """
    changes_sql = (
        "stack(3, m, n, -1, least(a, m), greatest(a, m), 1, least(n, b), greatest(n, b), 1)"
        " AS (u, v, change)"
    )
    return (
        matching.selectExpr(*by, "u", "v", "0 AS change")
        .unionByName(paths.selectExpr(*by, changes_sql))
        .groupBy(*by, "u", "v")
        .agg(expr("min(change) AS change"))
        .filter("change >= 0")
        .selectExpr(*by, "u", "v", "change > 0 AS added")
    )


def _key_by_pair(arms: DataFrame, by: Sequence[str]) -> DataFrame:
    pair_key_exprs = ("least(id, partner) AS m", "greatest(id, partner) AS n")
    return arms.selectExpr(*by, *pair_key_exprs, "id < partner AS at_m", "free_id")


def _build_tiles(arms: CountedFrame, by: Sequence[str]) -> DataFrame:
    """Return ``(m, n, m_side, n_side)`` tiles holding short sorted arrays of free neighbours.

    Each path belongs to exactly one tile. To limit skew, a pair with many neighbours is split
    into a grid of tiles that are repartitioned across the cluster.
    """
    spark = arms.df.sparkSession
    tile_size = TILE_SIDE.get(spark)
    pair_keys = [*by, "m", "n"]
    neighbors = _key_by_pair(arms.df, by)
    tile_keys = pair_keys
    if arms.rows > tile_size:
        skewed_pairs = store(
            neighbors.groupBy(*pair_keys)
            .agg(
                expr(f"ceil(count_if(at_m) / {tile_size}) AS height"),
                expr(f"ceil(count_if(NOT at_m) / {tile_size}) AS width"),
            )
            .filter("height > 1 OR width > 1")
        )
        if skewed_pairs.rows:
            tile_keys = [*pair_keys, "tile_row", "tile_column"]
            neighbors = (
                lookup(neighbors, skewed_pairs, pair_keys, "left")
                .fillna(1, ["height", "width"])
                .filter("height > 0 AND width > 0")
                .selectExpr(
                    "*",
                    "pmod(xxhash64(free_id), if(at_m, height, width)) AS own",
                    "explode(sequence(0, if(at_m, width, height) - 1)) AS across",
                )
                .selectExpr(
                    *pair_keys,
                    "at_m",
                    "free_id",
                    "if(at_m, own, across) AS tile_row",
                    "if(at_m, across, own) AS tile_column",
                )
                .repartition(shuffle_partitions(spark), *tile_keys)
            )
    return (
        neighbors.groupBy(*tile_keys)
        .agg(
            expr("sort_array(collect_list(if(at_m, free_id, NULL))) AS m_side"),
            expr("sort_array(collect_list(if(at_m, NULL, free_id))) AS n_side"),
        )
        .filter("size(m_side) > 0 AND size(n_side) > 0")
    )


def _group_paths_by_vertex(paths: DataFrame, by: Sequence[str]) -> GroupedData:
    """Group paths by vertex. ``n`` is on the same paths as ``m``, so ``m`` votes for both."""
    return paths.selectExpr("*", "stack(3, a, m, b) AS id").groupBy(*by, "id")


def _flag_winners_by_priority(
    paths: DataFrame, seed: int, iteration: int, by: Sequence[str]
) -> DataFrame:
    priority_sql = portable_path_priority(portable_path_prefix(seed, iteration))
    ranked_paths = paths.selectExpr("*", f"{priority_sql} AS priority")
    votes = _group_paths_by_vertex(ranked_paths, by).agg(
        expr("min(struct(priority, a, m, n, b)) AS vote")
    )
    return _tally_path_votes(votes.selectExpr(*by, "id", "vote.*"), by)


def _tally_path_votes(votes: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        votes.groupBy(*by, *PATH_COLUMNS)
        .agg(expr("count(1) = 3 AS won"), expr("bool_or(id = m) AS is_first"))
        .filter("is_first")
        .drop("is_first")
    )
