"""Improve a saved matching with augmenting paths, and write the result."""

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from edgemate.functions.hashing import DEFAULT_SEED
from edgemate.operators.graph import clean_matching
from edgemate.operators.improve import Iteration, improve_matching
from edgemate.plans import files
from edgemate.plans.checkpoints import FrameLike, checkpoint_scope
from edgemate.sources.edge_files import PairTally, load_pairs, write_edges

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ImproverReport:
    bad_lines: int
    dropped_pairs: int
    size_before: int
    size_after: int
    total_paths: int
    converged: bool
    iterations: tuple[Iteration, ...]
    seconds: float


def improve_files(
    spark: SparkSession,
    graph_path: str | PairTally,
    matching_path: str | PairTally,
    output_path: str,
    max_iterations: int | None = None,
    *,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
    single_file: bool = False,
) -> ImproverReport:
    """Apply augmenting paths until none remain or ``max_iterations`` is reached.

    Input pairs that are not graph edges or that share a vertex are dropped first. A run that hits
    the iteration limit still writes a complete matching file, which a later run can resume from.
    """
    start_time = time.monotonic()
    files.require_absent(spark, output_path)
    with checkpoint_scope():
        source = load_pairs(spark, graph_path, strict, distinct=False)
        matching = load_pairs(spark, matching_path, strict)
        initial = clean_matching(source.graph.df, matching.graph)
        result = improve_matching(source.graph.df, initial, max_iterations, seed=seed)
        write_edges(result.pairs, output_path, single_file)
    report = ImproverReport(
        bad_lines=source.bad_lines + matching.bad_lines,
        dropped_pairs=matching.links - initial.rows,
        size_before=initial.rows,
        size_after=result.size,
        total_paths=result.size - initial.rows,
        converged=result.converged,
        iterations=result.iterations,
        seconds=time.monotonic() - start_time,
    )
    logger.info("%s", report)
    return report


def improve_with_journal(
    edges: DataFrame,
    matching: FrameLike,
    output_path: str,
    max_iterations: int | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> tuple[Iteration, ...]:
    """Improve a valid matching with an audit trail, and return the iteration history.

    Writes two Parquet tables under ``output_path``: the final ``pairs``, and a ``journal`` of
    every augmenting path applied.
    """
    files.require_absent(edges.sparkSession, output_path)
    with checkpoint_scope():
        result = improve_matching(edges, matching, max_iterations, seed=seed)
        result.journal.write.parquet(f"{output_path}/journal")
        result.pairs.write.parquet(f"{output_path}/pairs")
    return result.iterations
