"""Validate candidate matchings against a graph.

Inputs are canonical edges with duplicates and self-loops retained, since those are among the
violations to detect. The ``by`` columns identify each candidate; all candidates are validated
against the same graph.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from edgemate.operators.graph import (
    degrees,
    count_edge_copies,
    explode_endpoints,
    open_edges,
    count_pairs,
)
from edgemate.plans.checkpoints import (
    CountedFrame,
    FrameLike,
    as_counted_frame,
    as_dataframe,
    store,
)
from edgemate.plans.joins import intersect, join_endpoints, lookup, union_all

# Violation types, in order of reporting precedence.
VIOLATION_TYPES = ("null_id", "duplicate", "not_subset", "shared_vertex")


def find_duplicate_pairs(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(u, v, copies)`` for pairs that appear more than once in a candidate matching."""
    return count_edge_copies(pairs, by).filter("copies > 1")


def find_non_edge_pairs(
    edges: DataFrame, pairs: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct pairs of a candidate matching that are not edges of the graph."""
    return _anti_join_edges(edges, store(pairs.select(*by, "u", "v").distinct()), by)


def find_shared_vertices(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(id, degree)`` for vertices that appear more than once in a candidate matching."""
    return degrees(pairs, by).filter("degree > 1")


def verify_matching(edges: DataFrame, candidate_pairs: DataFrame) -> DataFrame:
    """Validate a candidate matching and return a one-row summary.

    The columns are ``is_valid``, ``failure``, ``matching_size``, ``open_edges`` and ``is_maximal``.
    ``failure`` is the first of ``VIOLATION_TYPES`` that applies. An empty matching is valid.
    Maximality is reported whether or not the candidate is valid.
    """
    return verify_tally(edges.select("u", "v").distinct(), count_pairs(candidate_pairs))


def verify_tally(graph: FrameLike, pair_counts: FrameLike) -> DataFrame:
    """Run the ``verify_matching`` checks on the output of ``count_pairs``.

    ``graph`` is not deduplicated, so every copy of an open edge is counted.
    """
    edges = as_dataframe(graph)
    candidate_pairs = as_counted_frame(pair_counts)
    uncovered_edges = open_edges(edges.filter("u < v"), candidate_pairs)
    return _summarize_validation(
        [
            *_find_violations(edges, candidate_pairs, ()),
            _to_metric_rows(uncovered_edges, (), "open"),
        ],
        (),
        0,
    )


def verify_candidates(
    edges: DataFrame, candidate_pairs: DataFrame, key_col: str
) -> DataFrame:
    """Return each candidate's ``verify_matching`` row and its ``size_rank`` among valid candidates.

    ``key_col`` is the integer column that identifies each candidate. Open edges are counted as
    total edges minus the edges a candidate covers, so the graph is never replicated per candidate.
    """
    graph = store(edges.select("u", "v").distinct(), links="count_if(u < v)")
    pair_counts = store(count_pairs(candidate_pairs, [key_col]))
    covered_counts = _count_covered_edges(
        graph.df.filter("u < v"), pair_counts.df, key_col
    )
    metrics = [
        *_find_violations(graph.df, pair_counts, [key_col]),
        _to_metric_rows(covered_counts, [key_col], "open", "-edges"),
    ]
    return _with_size_rank(
        store(_summarize_validation(metrics, [key_col], graph.totals["links"]))
    )


def _count_covered_edges(
    graph: DataFrame, candidate_pairs: DataFrame, key_col: str
) -> DataFrame:
    """Return partial ``edges`` counts that sum to the number of edges each candidate covers.

    The total is the degree sum of the candidate's vertices minus the edges with both endpoints in
    it. Membership is stored as a bitmask per vertex, so one pass handles 64 consecutive candidates.
    """
    masks = store(
        explode_endpoints(candidate_pairs.filter("u IS NOT NULL"), [key_col])
        .groupBy(expr(f"shiftright({key_col}, 6) AS block"), "id")
        .agg(expr(f"bit_or(shiftleft(1L, int({key_col} & 63))) AS mask"))
    )
    with_u_mask = join_endpoints(graph, masks, "inner", ends=("u",)).withColumnRenamed(
        "u_block", "block"
    )
    with_both_masks = join_endpoints(
        with_u_mask, masks, "inner", ["block"], ends=("v",)
    )
    candidate_id_sql = f"shiftleft(block, 6) + bit AS {key_col}"
    return (
        lookup(degrees(graph), masks, ["id"])
        .selectExpr("block", "mask", "degree AS edges")
        .unionByName(
            with_both_masks.selectExpr(
                "block", "u_mask & v_mask AS mask", "-1L AS edges"
            )
        )
        .groupBy("block", "mask")
        .agg(expr("sum(edges) AS edges"))
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("getbit(mask, bit) = 1")
        .selectExpr(candidate_id_sql, "edges")
    )


def _anti_join_edges(
    edges: DataFrame, pairs: CountedFrame, by: Sequence[str]
) -> DataFrame:
    """Return the pairs that are not in ``edges``.

    The graph is filtered to the candidate pairs first, so small candidates never shuffle it.
    """
    existing_edges = store(intersect(edges.select("u", "v"), pairs))
    return lookup(pairs.df, existing_edges, ["u", "v"], "left_anti").select(
        *by, "u", "v"
    )


def _to_metric_rows(
    df: DataFrame, by: Sequence[str], metric_name: str, value_sql: str = "1"
) -> DataFrame:
    return df.selectExpr(
        *by, f"'{metric_name}' AS kind", f"bigint({value_sql}) AS amount"
    )


def _find_violations(
    edges: DataFrame, pair_counts: CountedFrame, by: Sequence[str]
) -> list[DataFrame]:
    pairs = pair_counts.df.filter("u IS NOT NULL")
    shared_vertices = (
        pairs.selectExpr(*by, "stack(2, u, v) AS id", "copies")
        .groupBy(*by, "id")
        .agg(expr("sum(copies) AS degree"))
        .filter("degree > 1")
    )
    return [
        _to_metric_rows(pairs, by, "pairs", "copies"),
        _to_metric_rows(pair_counts.df.filter("u IS NULL"), by, "null_id"),
        _to_metric_rows(pairs.filter("copies > 1"), by, "duplicate"),
        _to_metric_rows(
            _anti_join_edges(edges, CountedFrame(pairs, pair_counts.rows), by),
            by,
            "not_subset",
        ),
        _to_metric_rows(shared_vertices, by, "shared_vertex"),
    ]


def _summarize_validation(
    metrics: list[DataFrame], by: Sequence[str], open_edge_offset: int
) -> DataFrame:
    metric_aggs = [
        expr(
            f"coalesce(sum(amount) FILTER (WHERE kind = '{metric_name}'), 0) AS {metric_name}"
        )
        for metric_name in ("pairs", "open", *VIOLATION_TYPES)
    ]
    failure_sql = f"CASE {' '.join(f'WHEN {violation} > 0 THEN {violation!r}' for violation in VIOLATION_TYPES)} END"
    return (
        union_all(metrics)
        .groupBy(*by)
        .agg(*metric_aggs)
        .selectExpr(
            *by,
            f"{failure_sql} IS NULL AS is_valid",
            f"{failure_sql} AS failure",
            "pairs AS matching_size",
            f"open + {open_edge_offset} AS open_edges",
            f"open + {open_edge_offset} = 0 AS is_maximal",
        )
    )


def _with_size_rank(results: CountedFrame) -> DataFrame:
    """Add ``size_rank``, which ranks valid candidates by descending matching size.

    The window runs only over distinct sizes: at most ``sqrt(2 n)`` for ``n`` candidate pairs.
    """
    larger_count_sql = "sum(count) OVER (ORDER BY matching_size DESC) - count"
    ranks = (
        results.df.filter("is_valid")
        .groupBy("is_valid", "matching_size")
        .count()
        .selectExpr(
            "is_valid", "matching_size", f"int({larger_count_sql} + 1) AS size_rank"
        )
    )
    join_keys = ["is_valid", "matching_size"]
    ranked_results = lookup(
        results.df, CountedFrame(ranks, results.rows), join_keys, "left"
    )
    return ranked_results.select(*results.df.columns, "size_rank")
