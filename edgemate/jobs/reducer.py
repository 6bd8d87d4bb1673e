"""Reduce a graph to pairs that are safe to match and a residual core that remains to be solved."""

import logging
import time
from dataclasses import dataclass

from pyspark.sql import SparkSession

from edgemate.operators.core import reduce_to_core
from edgemate.plans import files
from edgemate.plans.checkpoints import FrameLike, checkpoint_scope, as_counted_frame
from edgemate.sources.edge_files import load_pairs, write_edges

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReducerReport:
    edges: int
    pairs: int
    core_edges: int
    rounds: int
    seconds: float


def reduce_graph(edges: FrameLike, output_path: str) -> ReducerReport:
    """Match leaf vertices, and write ``pairs`` and ``core`` under ``output_path`` as edge files.

    The union of these pairs and a maximum matching of the core is a maximum matching of the graph.
    """
    start_time = time.monotonic()
    with checkpoint_scope():
        graph = as_counted_frame(edges)
        files.require_absent(graph.df.sparkSession, output_path)
        reduced = reduce_to_core(graph)
        write_edges(reduced.pairs.df, f"{output_path}/pairs")
        write_edges(reduced.core.df, f"{output_path}/core")
    counts = graph.rows, reduced.pairs.rows, reduced.core.rows, reduced.rounds
    report = ReducerReport(*counts, time.monotonic() - start_time)
    logger.info("%s", report)
    return report


def reduce_files(
    spark: SparkSession, graph_path: str, output_path: str, *, strict: bool = False
) -> ReducerReport:
    """Read a graph from edge files, match its leaf vertices, and write the pairs and the core."""
    files.require_absent(spark, output_path)
    with checkpoint_scope():
        return reduce_graph(load_pairs(spark, graph_path, strict).graph, output_path)
