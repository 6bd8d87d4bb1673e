"""End-to-end pipeline: match, verify, improve and verify again."""

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from edgemate.errors import InvalidMatchingError
from edgemate.functions.hashing import DEFAULT_SEED
from edgemate.jobs.improver import improve_files
from edgemate.jobs.matcher import match_files
from edgemate.jobs.verifier import verify_files
from edgemate.operators.graph import count_pairs
from edgemate.operators.improve import improve_matching
from edgemate.operators.matching import greedy_matching
from edgemate.operators.verify import verify_tally
from edgemate.plans import files
from edgemate.plans.checkpoints import (
    CountedFrame,
    FrameLike,
    checkpoint_scope,
    as_counted_frame,
)
from edgemate.sources.edge_files import load_pairs
from edgemate.sources.tables import PAIR_SCHEMA

logger = logging.getLogger(__name__)

STAGES = ("initial", "improved")


@dataclass(frozen=True)
class ProcedureReport:
    edges: int
    bad_lines: int
    initial_size: int
    improved_size: int
    gain_percent: float | None
    rounds: int
    iterations: int
    seconds: float


def match_verify_improve(
    spark: SparkSession,
    graph_path: str,
    output_folder: str,
    *,
    max_iterations: int | None = None,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
    single_file: bool = False,
) -> ProcedureReport:
    """Read a graph from edge files and write its ``initial`` and ``improved`` matchings.

    The graph is parsed once, and each stage reads the previous stage's output file. Raises
    ``InvalidMatchingError`` if a matching fails verification.
    """
    start_time = time.monotonic()
    initial_path, improved_path = (f"{output_folder}/{stage}" for stage in STAGES)
    files.require_absent(spark, initial_path, improved_path)
    with checkpoint_scope():
        graph = load_pairs(spark, graph_path, strict)
        match_report = match_files(
            spark, graph, initial_path, seed=seed, single_file=single_file
        )
        initial = load_pairs(spark, initial_path, strict=True)
        verify_files(spark, graph, initial).require_valid()
        improve_report = improve_files(
            spark,
            graph,
            initial,
            improved_path,
            max_iterations,
            seed=seed,
            single_file=single_file,
        )
        verify_files(spark, graph, improved_path, strict=True).require_valid()
    report = ProcedureReport(
        edges=graph.links,
        bad_lines=graph.bad_lines,
        initial_size=match_report.matching_size,
        improved_size=improve_report.size_after,
        gain_percent=_gain_percent(
            match_report.matching_size, improve_report.size_after
        ),
        rounds=match_report.random_rounds + match_report.greedy_rounds,
        iterations=len(improve_report.iterations),
        seconds=time.monotonic() - start_time,
    )
    logger.info("%s", report)
    return report


def match_verify_improve_table(
    edges: FrameLike, output_folder: str, *, seed: int = DEFAULT_SEED
) -> ProcedureReport:
    """Match, verify and improve an edge table, using greedy rounds and Parquet output."""
    start_time = time.monotonic()
    initial_path, improved_path = (f"{output_folder}/{stage}" for stage in STAGES)
    with checkpoint_scope():
        graph = as_counted_frame(edges)
        files.require_absent(graph.df.sparkSession, initial_path, improved_path)
        match_result = greedy_matching(graph, seed=seed)
        initial = _write_verified(graph, match_result.matching.df, initial_path)
        improve_result = improve_matching(graph.df, initial, seed=seed)
        improved = _write_verified(graph, improve_result.pairs, improved_path)
    report = ProcedureReport(
        edges=graph.rows,
        bad_lines=0,
        initial_size=initial.rows,
        improved_size=improved.rows,
        gain_percent=_gain_percent(initial.rows, improved.rows),
        rounds=len(match_result.rounds),
        iterations=len(improve_result.iterations),
        seconds=time.monotonic() - start_time,
    )
    logger.info("%s: %s", output_folder, report)
    return report


def _write_verified(graph: CountedFrame, pairs: DataFrame, path: str) -> CountedFrame:
    pairs.write.parquet(path)
    output_df = pairs.sparkSession.read.schema(PAIR_SCHEMA).parquet(path)
    result = verify_tally(graph, count_pairs(output_df)).first()
    if not (result.is_valid and result.is_maximal):
        raise InvalidMatchingError(f"{path}: {result.failure or 'not maximal'}")
    return CountedFrame(output_df, result.matching_size)


def _gain_percent(before: int, after: int) -> float | None:
    return 100 * (after - before) / before if before else None
