"""Augment a saved matching to a maximum matching, and record the changes."""

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from edgemate.operators.exact import DEFAULT_TASK_EDGES, grow_to_optimum
from edgemate.operators.graph import clean_matching, vertices
from edgemate.plans import files
from edgemate.plans.checkpoints import (
    FrameLike,
    checkpoint_scope,
    as_counted_frame,
    as_dataframe,
    store,
)
from edgemate.plans.joins import iterative
from edgemate.sources.edge_files import load_pairs, write_edges

logger = logging.getLogger(__name__)

CHANGE_SCHEMA = "u bigint, v bigint, status string, path_id bigint"


@dataclass(frozen=True)
class GrowerReport:
    vertices: int
    edges: int
    size_before: int
    size_after: int
    seconds: float


@iterative()
def grow_matching(
    edges: FrameLike,
    claimed: FrameLike,
    output_path: str,
    task_edges: int = DEFAULT_TASK_EDGES,
) -> GrowerReport:
    """Augment the valid pairs in ``claimed`` to a maximum matching.

    ``claimed`` must be deduplicated and canonical. Writes ``pairs`` (the matching, as edge files)
    and ``changes`` (the output of ``grow_to_optimum``) under ``output_path``. See
    ``maximum_matching`` for ``task_edges``.
    """
    start_time = time.monotonic()
    files.require_absent(as_dataframe(edges).sparkSession, output_path)
    with checkpoint_scope():
        graph = as_counted_frame(edges)
        initial = clean_matching(graph.df, claimed)
        is_matched = "status <> 'dropped'"
        changes = store(
            grow_to_optimum(graph, initial, task_edges), size=f"count_if({is_matched})"
        )
        changes.df.write.parquet(f"{output_path}/changes")
        write_edges(changes.df.filter(is_matched), f"{output_path}/pairs")
        counts = (
            vertices(graph.df).count(),
            graph.rows,
            initial.rows,
            changes.totals["size"],
        )
    report = GrowerReport(*counts, time.monotonic() - start_time)
    logger.info("%s", report)
    return report


def grow_files(
    spark: SparkSession,
    graph_path: str,
    matching_path: str,
    output_path: str,
    *,
    task_edges: int = DEFAULT_TASK_EDGES,
    strict: bool = False,
) -> GrowerReport:
    """Grow a matching in edge files to maximum size, adding one pair per augmenting path."""
    files.require_absent(spark, output_path)
    with checkpoint_scope():
        graph, matching = (
            load_pairs(spark, path, strict) for path in (graph_path, matching_path)
        )
        return grow_matching(graph.graph, matching.graph, output_path, task_edges)


def read_changes(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.schema(CHANGE_SCHEMA).parquet(f"{output_path}/changes")
