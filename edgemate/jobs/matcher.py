"""Compute a maximal matching from edge files, or resume an interrupted run."""

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from edgemate.functions.hashing import DEFAULT_SEED
from edgemate.jobs.merger import merge_outputs
from edgemate.operators.graph import clean_matching
from edgemate.operators.matching import (
    MatcherResult,
    maximal_matching,
    run_matching_rounds,
)
from edgemate.operators.progress import DEFAULT_FALLBACK_AFTER, GREEDY, RANDOM, Progress
from edgemate.plans import files
from edgemate.plans.checkpoints import CountedFrame, checkpoint_scope, store
from edgemate.sources.edge_files import PairTally, load_pairs, write_edges
from edgemate.sources.round_folders import (
    RoundFolders,
    list_finished_folders,
    read_rounds,
    round_of,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class MatcherReport:
    edges: int
    bad_lines: int
    matching_size: int
    random_rounds: int
    greedy_rounds: int
    rounds_folder: str
    seconds: float


def match_files(
    spark: SparkSession,
    graph_path: str | PairTally,
    output_path: str,
    *,
    seed: int = DEFAULT_SEED,
    fallback_after: int | None = DEFAULT_FALLBACK_AFTER,
    strict: bool = False,
    single_file: bool = False,
) -> MatcherReport:
    """Compute a maximal matching using randomized rounds with a greedy fallback.

    Each round is written to its own folder under ``<output_path>_rounds`` as the run progresses.
    The rounds are then merged into ``output_path``.
    """
    start_time = time.monotonic()
    rounds_folder = f"{output_path.rstrip('/')}_rounds"
    files.require_absent(spark, output_path, rounds_folder)
    with checkpoint_scope():
        source = load_pairs(spark, graph_path, strict)
        rounds = RoundFolders(spark, rounds_folder)
        result = maximal_matching(
            source.graph, fallback_after, seed=seed, on_rounds=rounds.save
        )
    merge_outputs(spark, rounds_folder, output_path, single_file)
    return _build_report(source, result, rounds_folder, start_time)


def resume_matcher(
    spark: SparkSession,
    graph_path: str | PairTally,
    stopped_folder: str,
    output_path: str,
    *,
    seed: int = DEFAULT_SEED,
    fallback_after: int | None = DEFAULT_FALLBACK_AFTER,
    strict: bool = False,
    single_file: bool = False,
) -> MatcherReport:
    """Resume an interrupted run from its completed round folders.

    ``stopped_folder`` is never modified. Its pairs are kept if they are graph edges and share no
    vertex. The remaining rounds, starting with the incomplete one, are written to
    ``<output_path>_resumed``. A repeated call resumes from both folders, and is idempotent once
    the result is written. The report counts only the rounds run by this call.
    """
    start_time = time.monotonic()
    resumed_folder = f"{output_path.rstrip('/')}_resumed"
    if not files.exists(spark, stopped_folder):
        raise FileNotFoundError(stopped_folder)
    if not files.exists(spark, resumed_folder):
        files.require_absent(spark, output_path)

    with checkpoint_scope():
        source = load_pairs(spark, graph_path, strict)
        rounds = RoundFolders(spark, resumed_folder)
        folders = (stopped_folder, resumed_folder)
        initial, progress = _load_completed_rounds(
            source.graph.df, folders, fallback_after
        )
        result = run_matching_rounds(
            source.graph, progress, seed=seed, initial=initial, on_rounds=rounds.save
        )
        if result.rounds or not files.exists(spark, output_path):
            with files.staging(spark, resumed_folder) as staging_path:
                write_edges(result.pairs, staging_path, single_file)
                files.publish(spark, staging_path, output_path)
    return _build_report(source, result, resumed_folder, start_time)


def _load_completed_rounds(
    graph: DataFrame, run_folders: Sequence[str], fallback_after: int | None
) -> tuple[CountedFrame | None, Progress]:
    """Return the valid pairs from all completed rounds and the progress state to resume from.

    Folders are cleaned in order, since a later one may reuse the vertices of a dropped pair.
    """
    spark = graph.sparkSession
    matching = None
    last_round = {RANDOM: 0, GREEDY: 0}
    last_nonempty_round = 0
    for folder in run_folders:
        if not (names := list_finished_folders(spark, folder)):
            continue
        last_nonempty_expr = f"max(if(phase = '{RANDOM}' AND u < v, round, 0))"
        round_pairs = store(
            read_rounds(spark, folder, names), productive=last_nonempty_expr
        )
        pairs = round_pairs.df.select("u", "v")
        matching = clean_matching(
            graph, (pairs.union(matching.df) if matching else pairs).distinct()
        )

        last_nonempty_round = max(
            last_nonempty_round, round_pairs.totals["productive"] or 0
        )
        for phase, round_number in filter(None, map(round_of, names)):
            last_round[phase] = max(last_round[phase], round_number)
    empty_streak = last_round[RANDOM] - last_nonempty_round
    return matching, Progress(
        fallback_after, last_round[RANDOM], last_round[GREEDY], empty_streak
    )


def _build_report(
    source: PairTally, result: MatcherResult, folder: str, start_time: float
) -> MatcherReport:
    report = MatcherReport(
        edges=source.links,
        bad_lines=source.bad_lines,
        matching_size=result.size,
        random_rounds=result.random_rounds,
        greedy_rounds=result.greedy_rounds,
        rounds_folder=folder,
        seconds=time.monotonic() - start_time,
    )
    logger.info("%s", report)
    return report
