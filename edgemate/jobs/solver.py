"""Compute exact maximum matchings for a table of graphs or a single graph in edge files."""

import logging
import time
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.functions import expr

from edgemate.operators.exact import maximum_matching, check_edge_limit
from edgemate.operators.graph import degrees, simple_graph, vertices
from edgemate.plans import files
from edgemate.plans.checkpoints import CountedFrame, checkpoint_scope, store
from edgemate.sources.edge_files import load_pairs, write_edges

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SolverReport:
    graphs: int
    vertices: int
    edges: int
    bad_lines: int
    matching_size: int
    seconds: float


def solve_graphs(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    key: str = "graph_id",
    max_edges: int | None = None,
) -> SolverReport:
    """Find a maximum matching of each graph in a Parquet table of ``(key, src, dst)`` rows.

    Writes two tables under ``output_path``: ``pairs`` with ``(key, u, v)``, and ``graphs`` with
    each graph's ``vertices``, ``edges`` and ``matching_size``. The report contains their totals.

    Raises ``GraphTooLargeError`` if a graph has more than ``max_edges`` edges. By default there
    is no limit on graph or component size.
    """
    start_time = time.monotonic()
    files.require_absent(spark, output_path)
    with checkpoint_scope():
        graphs = store(simple_graph(spark.read.parquet(input_path), by=[key]))
        sizes = store(
            degrees(graphs.df, [key])
            .groupBy(key)
            .agg(expr("count(1) AS vertices"), expr("sum(degree) DIV 2 AS edges")),
            vertices="coalesce(sum(vertices), 0)",
            largest="coalesce(max(edges), 0)",
        )
        pairs = _solve(graphs, [key], sizes.totals["largest"], max_edges)
        pairs.df.write.parquet(f"{output_path}/pairs")
        matching_sizes = pairs.df.groupBy(key).agg(expr("count(1) AS matching_size"))
        sizes.df.join(matching_sizes, key).write.parquet(f"{output_path}/graphs")
    return _build_report(
        start_time, sizes.rows, sizes.totals["vertices"], graphs.rows, 0, pairs.rows
    )


def solve_files(
    spark: SparkSession,
    graph_path: str,
    output_path: str,
    *,
    max_edges: int | None = None,
    strict: bool = False,
    single_file: bool = False,
) -> SolverReport:
    """Read a graph from edge files and write a maximum matching, sorted by ``u`` ascending.

    Components are solved independently. See ``solve_graphs`` for ``max_edges``.
    """
    start_time = time.monotonic()
    files.require_absent(spark, output_path)
    with checkpoint_scope():
        source = load_pairs(spark, graph_path, strict)
        pairs = _solve(source.graph, [], source.links, max_edges)
        write_edges(pairs.df, output_path, single_file, ordered=True)
        vertex_count = vertices(source.graph.df).count()
    return _build_report(
        start_time, 1, vertex_count, source.links, source.bad_lines, pairs.rows
    )


def _solve(
    graphs: CountedFrame, by: list[str], largest_size: int, max_edges: int | None
) -> CountedFrame:
    if max_edges is not None:
        check_edge_limit(largest_size, max_edges, "a graph")
    return store(maximum_matching(graphs, by, max_edges))


def _build_report(start_time: float, *counts: int) -> SolverReport:
    report = SolverReport(*counts, time.monotonic() - start_time)
    logger.info("%s", report)
    return report
