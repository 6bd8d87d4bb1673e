"""Exact statistics for graphs and matchings.

Window functions in this module run only over distinct degrees (at most ``2 * sqrt(e)`` for a graph
with ``e`` edges) or over the rounds of a run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from edgemate.operators.components import connected_components
from edgemate.operators.graph import arcs, degrees, explode_endpoints, count_pairs
from edgemate.operators.progress import GREEDY
from edgemate.plans.checkpoints import FrameLike, as_counted_frame
from edgemate.plans.joins import union_all
from edgemate.plans.literals import create_report_table


def graph_profile(rows: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Compute one row of size, data quality and skew metrics for a raw edge list in one scan."""
    vertex_stats = (
        count_pairs(rows.selectExpr(f"{src} AS u", f"{dst} AS v"))
        .selectExpr("stack(2, u, copies, v, 0L) AS (id, copies)", "u < v AS is_link")
        .groupBy("id")
        .agg(
            expr("count_if(is_link) AS degree"),
            expr("sum(copies) AS raw"),
            expr("sum(if(NOT is_link, copies, 0)) AS loops"),
        )
    )
    return vertex_stats.selectExpr(
        "coalesce(sum(raw), 0) AS raw_rows",
        "coalesce(sum(raw) FILTER (WHERE id IS NULL), 0) AS null_rows",
        "coalesce(sum(loops), 0) AS loop_rows",
        "coalesce(sum(degree), 0) DIV 2 AS edges",
        "count_if(degree > 0) AS vertices",
        "nullif(max(degree), 0) AS max_degree",
    ).selectExpr(
        "raw_rows",
        "null_rows",
        "loop_rows",
        "raw_rows - null_rows - loop_rows - edges AS repeat_rows",
        "edges",
        "vertices",
        "max_degree",
        "try_divide(2 * edges, vertices) AS mean_degree",
    )


def compute_degree_histogram(edges: DataFrame) -> DataFrame:
    return degrees(edges).groupBy("degree").agg(expr("count(1) AS vertices"))


def compute_degree_distribution(edges: DataFrame) -> DataFrame:
    """Return ``(degree, vertices, end_share)`` for each distinct degree.

    ``end_share`` is the fraction of edge endpoints at vertices of this degree or higher.
    """
    endpoint_count_sql = "sum(degree * vertices)"
    return compute_degree_histogram(edges).selectExpr(
        "*",
        f"{endpoint_count_sql} OVER (ORDER BY degree DESC) / {endpoint_count_sql} OVER () AS end_share",
    )


def compute_degree_quantiles(edges: DataFrame, per_mille: Sequence[int]) -> DataFrame:
    """Return exact degree quantiles as ``(per_mille, degree)``.

    The degree histogram is as compact as a quantile sketch, so no approximation is needed.
    """
    quantiles_sql = ", ".join(str(int(quantile)) for quantile in per_mille)
    return (
        compute_degree_histogram(edges)
        .selectExpr(
            "degree",
            "sum(vertices) OVER (ORDER BY degree) AS up_to",
            "sum(vertices) OVER () AS total",
        )
        .selectExpr("*", f"explode(array({quantiles_sql})) AS per_mille")
        .filter("1000 * up_to >= per_mille * total")
        .groupBy("per_mille")
        .agg(expr("min(degree) AS degree"))
    )


def compute_match_rate_by_degree(edges: DataFrame, matching: DataFrame) -> DataFrame:
    """Return ``vertices``, ``matched`` and ``match_rate`` for each power-of-two degree bucket."""
    endpoints = explode_endpoints(edges).selectExpr("id", "false AS matched")
    return (
        endpoints.unionByName(
            explode_endpoints(matching).selectExpr("id", "true AS matched")
        )
        .groupBy("id")
        .agg(
            expr("count_if(NOT matched) AS degree"), expr("bool_or(matched) AS matched")
        )
        .groupBy(expr("shiftleft(1L, length(bin(degree)) - 1) AS degree_from"))
        .agg(expr("count(1) AS vertices"), expr("count_if(matched) AS matched"))
        .selectExpr("*", "matched / vertices AS match_rate")
    )


def count_degrees_and_leaves(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(id, degree, leaves)``, where ``leaves`` counts the neighbours of degree 1."""
    return (
        arcs(edges, by)
        .groupBy(*by, "id")
        .agg(
            expr("count(1) AS degree"),
            expr("if(count(1) = 1, min(partner), NULL) AS stem"),
        )
        .selectExpr(*by, "stack(2, id, degree, 0, stem, 0L, 1) AS (id, degree, leaves)")
        .filter("id IS NOT NULL")
        .groupBy(*by, "id")
        .agg(expr("sum(degree) AS degree"), expr("sum(leaves) AS leaves"))
    )


def compute_component_bounds(edges: FrameLike, matching: DataFrame) -> DataFrame:
    """Return each component's size, ``saved_pairs`` count and ``upper_bound`` on matching size.

    Only one leaf adjacent to a given vertex can be matched; the rest count as ``spare_leaves``.
    """
    graph = as_counted_frame(edges)
    vertex_attributes = [
        connected_components(graph).df,
        count_degrees_and_leaves(graph.df),
        matching.selectExpr("u AS id", "1 AS pairs"),
    ]
    return (
        union_all(vertex_attributes, pad=True)
        .groupBy("id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("component", "degree", "leaves", "pairs")
            )
        )
        .groupBy("component")
        .agg(
            expr("count(1) AS vertices"),
            expr("sum(degree) DIV 2 AS edges"),
            expr("count(pairs) AS saved_pairs"),
            expr("sum(greatest(leaves - 1, 0)) AS spare_leaves"),
        )
        .selectExpr("*", "(vertices - spare_leaves) DIV 2 AS upper_bound")
    )


def compute_round_stats(
    pairs: DataFrame, rounds: Sequence[tuple[str, int]] | None = None
) -> DataFrame:
    """Return ``(phase, round, matched, total, empty_streak)`` for each round of a run.

    ``matched`` counts a round's distinct pairs excluding self-loops, ``total`` is its running sum,
    and ``empty_streak`` counts the consecutive empty rounds ending at this one. ``rounds`` lists
    the ``(phase, round)`` values to report and defaults to all rounds up to the last non-empty one
    in each phase.
    """
    if rounds is None:
        last_rounds = pairs.groupBy("phase").agg(expr("max(round) AS last"))
        report_rounds = last_rounds.selectExpr(
            "phase", "explode(sequence(least(last, 1), last)) AS round"
        )
    else:
        report_rounds = create_report_table(
            pairs.sparkSession, rounds, "phase string, round int"
        )
    window_sql = f"OVER (ORDER BY phase = '{GREEDY}', round)"
    distinct_pairs = pairs.filter("u < v").select("phase", "round", "u", "v").distinct()
    return (
        union_all([report_rounds, distinct_pairs], pad=True)
        .groupBy("phase", "round")
        .agg(expr("count(u) AS matched"))
        .selectExpr(
            "*",
            f"sum(matched) {window_sql} AS total",
            f"row_number() {window_sql} AS place",
        )
        .selectExpr(
            "phase",
            "round",
            "matched",
            "total",
            f"place - max(if(matched > 0, place, 0)) {window_sql} AS empty_streak",
        )
    )
