"""Build graphs from raw edge lists and derive vertex and edge sets from a matching."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from edgemate.plans.checkpoints import CountedFrame, FrameLike, as_counted_frame, store
from edgemate.plans.joins import HotKeys, intersect, join_endpoints


def canonical_edges(
    raw_edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    by: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Return edges as ``(u, v)`` with the smaller id first, keeping duplicates and self-loops.

    Rows with a null endpoint are dropped, or fail the job if ``strict`` is set.
    """
    endpoints_sql = f"bigint(`{src}`), bigint(`{dst}`)"
    not_null_expr = f"`{src}` IS NOT NULL AND `{dst}` IS NOT NULL"
    if strict:
        not_null_expr = (
            f"if({not_null_expr}, true, raise_error('an edge has a null vertex id'))"
        )
    return raw_edges.filter(not_null_expr).selectExpr(
        *by, f"least({endpoints_sql}) AS u", f"greatest({endpoints_sql}) AS v"
    )


def simple_graph(
    raw_edges: DataFrame, src: str = "src", dst: str = "dst", by: Sequence[str] = ()
) -> DataFrame:
    """Return deduplicated undirected edges, dropping nulls and self-loops."""
    return canonical_edges(raw_edges, src, dst, by).filter("u < v").distinct()


def count_edge_copies(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each canonical edge, returning ``(u, v, copies)``."""
    return edges.groupBy(*by, "u", "v").agg(expr("count(1) AS copies"))


def ordered_pairs(raw_pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Put the smaller id first in each raw ``(u, v)`` row. If either is null, both become null."""
    not_null_expr = "u IS NOT NULL AND v IS NOT NULL"
    endpoint_exprs = (
        f"if({not_null_expr}, least(u, v), NULL) AS u",
        f"if({not_null_expr}, greatest(u, v), NULL) AS v",
    )
    return raw_pairs.selectExpr(*by, *endpoint_exprs)


def count_pairs(raw_pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``ordered_pairs`` into ``(u, v, copies)``, counting every input row."""
    return count_edge_copies(ordered_pairs(raw_pairs, by), by)


def explode_endpoints(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one ``id`` row for each endpoint of every edge."""
    return edges.selectExpr(*by, "stack(2, u, v) AS id")


def vertices(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct vertex ids in the edge list."""
    return explode_endpoints(edges, by).distinct()


def degrees(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(id, degree)`` for each vertex. A self-loop counts twice."""
    return (
        explode_endpoints(edges, by).groupBy(*by, "id").agg(expr("count(1) AS degree"))
    )


def degrees_and_neighbors(edges: DataFrame) -> DataFrame:
    """Return ``(id, degree, neighbors)`` for each vertex of the canonical edges.

    ``degree`` includes duplicates and self-loops; ``neighbors`` counts distinct other vertices.
    """
    return (
        count_edge_copies(edges)
        .selectExpr("stack(2, u, v) AS id", "copies", "u < v AS is_link")
        .groupBy("id")
        .agg(expr("sum(copies) AS degree"), expr("count_if(is_link) AS neighbors"))
    )


def arcs(
    edges: DataFrame, by: Sequence[str] = (), neighbor_col: str = "partner"
) -> DataFrame:
    """Return each edge in both directions, as ``id`` and the column named by ``neighbor_col``."""
    return edges.selectExpr(*by, f"stack(2, u, v, v, u) AS (id, {neighbor_col})")


def matched_vertices(matching: FrameLike, by: Sequence[str] = ()) -> CountedFrame:
    """Return a lookup table with the ``id`` of every matched vertex."""
    pairs = as_counted_frame(matching)
    return CountedFrame(explode_endpoints(pairs.df, by), 2 * pairs.rows)


def partners(matching: FrameLike, by: Sequence[str] = ()) -> CountedFrame:
    """Return a lookup table with ``(id, partner)`` for every matched vertex."""
    pairs = as_counted_frame(matching)
    return CountedFrame(arcs(pairs.df, by), 2 * pairs.rows)


def with_partners(
    ids: DataFrame, matching: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return one ``(id, partner)`` row per id, with a null partner for free vertices.

    ``ids`` may contain duplicates and must include all matched vertices.
    """
    partner_rows = ids.selectExpr(*by, "id", "bigint(NULL) AS partner").unionByName(
        arcs(matching, by)
    )
    return partner_rows.groupBy(*by, "id").agg(expr("max(partner) AS partner"))


def free_vertices(
    edges: DataFrame, matching: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the unmatched vertices of the graph."""
    all_vertices = with_partners(explode_endpoints(edges, by), matching, by)
    return all_vertices.filter("partner IS NULL").drop("partner")


def induced_edges(
    edges: DataFrame, ids: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return edges with both endpoints in ``ids``, ignoring null, duplicate and unknown ids."""
    distinct_ids = store(ids.select(*by, "id").filter("id IS NOT NULL").distinct())
    return join_endpoints(edges, distinct_ids, "left_semi", by).select(*edges.columns)


def open_edges(
    edges: DataFrame,
    matching: FrameLike,
    by: Sequence[str] = (),
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return edges whose endpoints are both free. A matching is maximal when there are none."""
    matched_ids = matched_vertices(matching, by)
    return join_endpoints(
        edges, matched_ids, "left_anti", by, hubs=hot_keys
    ).selectExpr(*edges.columns)


def unmatched_edges(
    edges: DataFrame, matching: FrameLike, by: Sequence[str] = ()
) -> DataFrame:
    """Return edges not in a valid matching, with ``u_partner`` and ``v_partner`` (null if free)."""
    return join_endpoints(edges, partners(matching, by), "left", by).filter(
        "NOT u_partner <=> v"
    )


def residual_edges(
    edges: DataFrame, matching: FrameLike, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(u, v, free_ends)`` for the edges not in a valid matching."""
    free_ends_expr = "int(u_partner IS NULL) + int(v_partner IS NULL) AS free_ends"
    return unmatched_edges(edges, matching, by).selectExpr(
        *by, "u", "v", free_ends_expr
    )


def drop_conflicting_pairs(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct pairs that share no vertex with a different pair."""
    unique_partners = (
        arcs(pairs, by)
        .groupBy(*by, "id")
        .agg(expr("min(partner) AS partner"), expr("max(partner) AS last_partner"))
        .filter("partner = last_partner")
    )
    return mutual_pairs(unique_partners, by)


def mutual_pairs(choices: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the reciprocal pairs ``(u, v)``, given one ``(id, partner)`` row per vertex."""
    pairs = choices.selectExpr(
        *by, "least(id, partner) AS u", "greatest(id, partner) AS v"
    )
    return pairs.groupBy(*by, "u", "v").count().filter("count = 2").drop("count")


def filter_existing_edges(edges: DataFrame, candidate_pairs: FrameLike) -> DataFrame:
    """Return the ``candidate_pairs`` (distinct and canonical) that exist in the canonical edges."""
    return intersect(
        edges.selectExpr("u", "v"), as_counted_frame(candidate_pairs), "inner"
    )


def clean_matching(edges: DataFrame, candidate_pairs: FrameLike) -> CountedFrame:
    """Return the valid subset of a saved matching: pairs that are graph edges and share no vertex.

    ``candidate_pairs`` must be distinct and canonical; ``edges`` may contain duplicates.
    Conflicting pairs are all dropped, since there is no way to tell which is correct.
    """
    pairs = as_counted_frame(candidate_pairs)
    cleaned = store(
        drop_conflicting_pairs(filter_existing_edges(edges.filter("u < v"), pairs))
    )
    pairs.release()
    return cleaned
