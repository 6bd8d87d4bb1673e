"""Exact maximum matching for one graph or many independent graphs.

Leaves are matched with their neighbours first, which preserves optimality and eliminates stars and
hubs. The rest is split into subgraphs of known size, which tasks solve in batches. A small graph
is solved whole and a large one is split into its connected components, with the same result. A
subgraph that is too large for one task is reduced to its core, and anything still too large falls
back to a distributed search. No step is approximate.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from edgemate.errors import GraphTooLargeError
from edgemate.operators.blossom import certify_batch, solve_batch
from edgemate.operators.components import connected_components, with_components
from edgemate.operators.core import reduce_to_core
from edgemate.operators.forest import augment_to_maximum
from edgemate.operators.graph import arcs, open_edges, simple_graph
from edgemate.operators.improve import improve_matching
from edgemate.operators.matching import greedy_matching
from edgemate.plans.checkpoints import (
    CountedFrame,
    FrameLike,
    as_counted_frame,
    as_dataframe,
    store,
)
from edgemate.plans.joins import flag_members, iterative, lookup, union_all
from edgemate.settings import BATCH_EDGES
from edgemate.sources.tables import PAIR_SCHEMA

# A task needs about 300 bytes of memory per edge.
DEFAULT_TASK_EDGES = 1_000_000
DEFAULT_MAX_EDGES = 10_000_000
BATCHES_PER_TASK = 100
_MAX_COUNT_SQL = "coalesce(max(count), 0)"

Kernel = Callable[[pa.Table, Sequence[str]], pa.Table]


def maximum_matching(
    edges: FrameLike,
    by: Sequence[str] = (),
    max_edges: int | None = None,
    task_edges: int = DEFAULT_TASK_EDGES,
) -> DataFrame:
    """Return a maximum matching ``(u, v)`` of each graph.

    Args:
        max_edges: raise ``GraphTooLargeError`` instead of starting a long search if a connected
            component has more edges than this after the leaves are matched.
        task_edges: maximum number of edges that one task holds. It may affect which maximum
            matching is returned, but not its size.
    """
    graphs = as_counted_frame(edges).df.select(*by, "u", "v")
    task_edges = task_edges if max_edges is None else min(task_edges, max_edges)
    leaf_matching = store(leaf_pairs(graphs, by))
    subgraphs = _pieces(store(open_edges(graphs, leaf_matching, by)), by, task_edges)
    if max_edges is not None:
        check_edge_limit(
            subgraphs.sizes.totals["largest"], max_edges, "a connected piece"
        )

    pairs, large_edges = _solve_small_subgraphs(subgraphs, task_edges)
    pair_dfs = [leaf_matching.df, pairs]
    if (
        large_edges is not None
        and (reduced := reduce_to_core(large_edges, by)).pairs.rows
    ):
        pairs, large_edges = _solve_small_subgraphs(
            _pieces(reduced.core, by, task_edges), task_edges
        )
        pair_dfs += [reduced.pairs.df, pairs]
    if large_edges is not None:
        pair_dfs.append(augment_to_maximum(large_edges, by).df)
    return union_all(pair_dfs)


@iterative()
def grow_to_optimum(
    edges: FrameLike, saved: FrameLike, task_edges: int = DEFAULT_TASK_EDGES
) -> DataFrame:
    """Return the changes ``(u, v, status, path_id)`` that make a valid matching maximum.

    Each saved pair is ``kept`` or ``dropped``, and new pairs are ``added``. The changes form
    disjoint augmenting paths, each identified by its smallest vertex, so each path can be applied
    independently and adds one pair.

    The symmetric difference of the saved matching and a maximum matching consists of alternating
    paths and cycles. Only the augmenting paths are flipped.
    """
    reduced = reduce_to_core(edges)
    optimal_pairs = reduced.pairs.df.union(
        maximum_matching(reduced.core, task_edges=task_edges)
    )
    edge_gains = optimal_pairs.selectExpr("u", "v", "1 AS gain").union(
        as_dataframe(saved).selectExpr("u", "v", "-1")
    )
    edge_gains = store(edge_gains.groupBy("u", "v").agg(expr("sum(gain) AS gain")))
    symmetric_diff = edge_gains.df.filter("gain <> 0")
    labelled = store(
        with_components(
            symmetric_diff, connected_components(symmetric_diff.drop("gain"))
        )
    ).df
    component_gains = labelled.groupBy("component").agg(expr("sum(gain) AS gain"))
    flagged = flag_members(
        labelled, store(component_gains.filter("gain > 0").select("component")), "flips"
    )
    changes = flagged.filter("flips OR gain < 0").selectExpr(
        "u",
        "v",
        "CASE WHEN NOT flips THEN 'kept' WHEN gain > 0 THEN 'added' ELSE 'dropped' END AS status",
        "if(flips, component, NULL) AS path_id",
    )
    return changes.union(
        edge_gains.df.filter("gain = 0").selectExpr("u", "v", "'kept'", "NULL")
    )


def certify_optimum(
    edges: FrameLike, by: Sequence[str], max_edges: int = DEFAULT_MAX_EDGES
) -> DataFrame:
    """Return each graph's optimality certificate as ``(id, role, piece, optimum_size)`` per vertex.

    This is the Gallai-Edmonds decomposition. A vertex is ``optional`` if some maximum matching
    leaves it unmatched, a ``bottleneck`` if it is not optional but has an optional neighbour, and
    ``settled`` otherwise. The optional vertices form odd-sized components (pieces), identified by
    their smallest id. Fully matching a piece requires a bottleneck, so no matching has more than
    ``(vertices + bottlenecks - pieces) / 2`` pairs.

    A component with more than ``max_edges`` edges raises ``GraphTooLargeError``.
    """
    schema = "id bigint, role string, piece bigint, matched boolean"
    subgraphs = _pieces(as_counted_frame(edges), by, max_edges)
    roles = store(
        _apply_kernel_in_batches(subgraphs, certify_batch, schema, max_edges)
    ).df
    sizes = store(
        roles.groupBy(*by).agg(expr("count_if(matched) DIV 2 AS optimum_size"))
    )
    return lookup(roles, sizes, by).select(*by, "id", "role", "piece", "optimum_size")


def leaf_pairs(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Match each neighbour of a leaf to its smallest leaf.

    Some maximum matching contains all of these pairs.
    """
    pairs = (
        arcs(edges, by)
        .groupBy(*by, "id")
        .agg(expr("count(1) AS degree"), expr("min(partner) AS partner"))
        .filter("degree = 1")
        .groupBy(*by, "partner")
        .agg(expr("min(id) AS id"))
    )
    return simple_graph(pairs, "id", "partner", by)


def match_by_component(edges: FrameLike, max_exact_edges: int) -> DataFrame:
    """Match each component and return ``(id, component, is_exact, partner)`` for every vertex.

    Components with at most ``max_exact_edges`` edges are solved exactly. Larger ones get a maximal
    matching without short augmenting paths, which is at least two thirds of their optimum.
    """
    graph = as_counted_frame(edges)
    components = connected_components(graph)
    labelled = store(with_components(graph.df, components))
    sizes = store(labelled.df.groupBy("component").count())
    is_large = col("count") > max_exact_edges
    large_components = store(sizes.df.filter(is_large))

    small_subgraphs = _Subgraphs(
        labelled,
        store(sizes.df.filter(~is_large), largest=_MAX_COUNT_SQL),
        ["component"],
    )
    exact_pairs = _apply_kernel_in_batches(
        small_subgraphs, solve_batch, PAIR_SCHEMA, max_exact_edges
    ).select("u", "v")
    large_edges = store(
        lookup(labelled.df, large_components, ["component"], "left_semi").select(
            "u", "v"
        )
    )
    approx_pairs = improve_matching(
        large_edges.df, greedy_matching(large_edges).matching
    ).pairs

    return (
        lookup(components.df, large_components, ["component"], "left")
        .join(arcs(exact_pairs.unionByName(approx_pairs)), "id", "left")
        .selectExpr("id", "component", "count IS NULL AS is_exact", "partner")
    )


def check_edge_limit(edges: int, limit: int, description: str) -> None:
    if edges > limit:
        raise GraphTooLargeError(
            f"{description} has {edges} edges, and the limit is {limit}"
        )


@dataclass(frozen=True)
class _Subgraphs:
    """Edges and the edge ``count`` of each subgraph to solve, keyed by the ``keys`` columns."""

    edges: CountedFrame
    sizes: CountedFrame
    keys: list[str]


def _pieces(edges: CountedFrame, by: Sequence[str], max_edges: int) -> _Subgraphs:
    """Split graphs larger than a batch into components. The rest stay whole as ``component`` 0."""
    edges_df = edges.df.select(*by, "u", "v")
    keys = [*by, "component"]
    if by:
        is_large = f"count > {min(BATCH_EDGES.get(edges_df.sparkSession), max_edges)}"
        sizes = store(
            edges_df.groupBy(*by).count(),
            largest=_MAX_COUNT_SQL,
            large=f"count_if({is_large})",
        )
        if not sizes.totals["large"]:
            return _Subgraphs(CountedFrame(edges_df, edges.rows), sizes, list(by))
        large_graphs = CountedFrame(sizes.df.filter(is_large), sizes.totals["large"])
        small_edges = lookup(edges_df, large_graphs, by, "left_anti")
        large_edges = store(lookup(edges_df, large_graphs, by, "left_semi"))
    else:
        small_edges = edges_df.filter("false")
        large_edges = CountedFrame(edges_df, edges.rows)
    labelled = with_components(
        large_edges.df, connected_components(large_edges, by), by
    )
    labelled = store(
        labelled.unionByName(small_edges.selectExpr("*", "0L AS component"))
    )
    return _Subgraphs(
        labelled,
        store(labelled.df.groupBy(*keys).count(), largest=_MAX_COUNT_SQL),
        keys,
    )


def _solve_small_subgraphs(
    subgraphs: _Subgraphs, task_edges: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the matchings of subgraphs that fit in one task, and the edges of the rest, if any."""
    large_edges = None
    if subgraphs.sizes.totals["largest"] > task_edges:
        fits_task = col("count") <= task_edges
        large_edges = lookup(
            subgraphs.edges.df,
            store(subgraphs.sizes.df.filter(~fits_task)),
            subgraphs.keys,
        )
        large_edges = large_edges.drop("component", "count")
        subgraphs = replace(
            subgraphs,
            sizes=store(subgraphs.sizes.df.filter(fits_task), largest=_MAX_COUNT_SQL),
        )
    return (
        _apply_kernel_in_batches(subgraphs, solve_batch, PAIR_SCHEMA, task_edges).drop(
            "component"
        ),
        large_edges,
    )


def _apply_kernel_in_batches(
    subgraphs: _Subgraphs, kernel: Kernel, output_ddl: str, max_edges: int
) -> DataFrame:
    """Apply ``kernel`` to the subgraphs, returning their keys and then the ``output_ddl`` columns.

    Subgraphs are hash-partitioned across tasks. Within a task, small subgraphs are sorted and
    packed into batches by cumulative edge count, and each large one gets its own batch.
    """
    check_edge_limit(subgraphs.sizes.totals["largest"], max_edges, "a connected piece")
    edges = subgraphs.edges.df
    keys = subgraphs.keys
    spark = subgraphs.edges.df.sparkSession
    # A batch can reach nearly twice this size, as its last subgraph may start just below it.
    batch_size = max(min(BATCH_EDGES.get(spark), max_edges // 2), 1)
    num_batches = subgraphs.edges.rows // batch_size + 1
    num_tasks = max(
        min(num_batches, spark.sparkContext.defaultParallelism),
        num_batches // BATCHES_PER_TASK,
    )

    task_window = f"OVER (PARTITION BY _task ORDER BY count, {', '.join(keys)})"
    offset_expr = f"sum(count) {task_window} - count"
    batch_expr = f"if(count > {batch_size}, -row_number() {task_window}, ({offset_expr}) DIV {batch_size})"
    task_assignments = subgraphs.sizes.df.withColumn(
        "_task", pmod(xxhash64(*keys), lit(num_tasks)).cast("int")
    )
    batch_assignments = CountedFrame(
        task_assignments.selectExpr(*keys, "_task", f"{batch_expr} AS _batch"),
        subgraphs.sizes.rows,
    )

    def apply_kernel(batch: pa.Table) -> pa.Table:
        return kernel(batch.select([*keys, "u", "v"]), keys)

    schema = StructType([*edges.select(*keys).schema, *StructType.fromDDL(output_ddl)])
    return (
        lookup(edges, batch_assignments, keys)
        .repartitionById(num_tasks, "_task")
        .groupBy("_task", "_batch")
        .applyInArrow(apply_kernel, schema)
    )
