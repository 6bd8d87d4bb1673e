"""Benchmark the matching algorithms against each other and against the optimum."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from edgemate.functions.hashing import DEFAULT_SEED
from edgemate.operators.exact import maximum_matching
from edgemate.operators.graph import open_edges
from edgemate.operators.improve import improve_matching
from edgemate.operators.matching import (
    greedy_matching,
    maximal_matching,
    random_matching,
)
from edgemate.operators.progress import RANDOM, Progress, Round
from edgemate.plans.checkpoints import CountedFrame, FrameLike, as_counted_frame
from edgemate.plans.joins import union_all
from edgemate.plans.literals import create_report_table

FALLBACK_SCHEMA = (
    "fallback_after string, random_rounds int, greedy_rounds int, matching_size bigint"
)


def compare_fallbacks(
    edges: FrameLike, thresholds: Sequence[int | None], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return round counts and matching size for each fallback threshold.

    A threshold of ``None`` is reported as ``never``. All runs use the same random draws, so each
    is identical to the no-fallback baseline until it switches to greedy matching. The baseline is
    computed once, and the greedy phases of the other runs are computed in one batch.
    """
    graph = as_counted_frame(edges)
    baseline = random_matching(graph, seed=seed, portable=True)

    random_phase_rows, remaining_dfs = [], []
    for threshold in dict.fromkeys(thresholds):
        label = "never" if threshold is None else str(threshold)
        random_rounds = _rounds_before_fallback(baseline.rounds, threshold)
        size = sum(round_stats.matched for round_stats in random_rounds)
        random_phase_rows.append((label, len(random_rounds), 0, size))
        if len(random_rounds) < len(baseline.rounds):
            partial_matching = CountedFrame(
                baseline.pairs.filter(f"round <= {len(random_rounds)}"), size
            )
            remaining_edges = open_edges(graph.df, partial_matching)
            remaining_dfs.append(
                remaining_edges.selectExpr("*", f"'{label}' AS fallback_after")
            )

    report_dfs = [
        create_report_table(graph.df.sparkSession, random_phase_rows, FALLBACK_SCHEMA)
    ]
    if remaining_dfs:
        by = ["fallback_after"]
        greedy_run = maximal_matching(
            union_all(remaining_dfs), 0, seed=seed, portable=True, by=by
        )
        metric_exprs = (
            "0 AS random_rounds",
            "round AS greedy_rounds",
            "1L AS matching_size",
        )
        report_dfs.append(greedy_run.pairs.selectExpr("fallback_after", *metric_exprs))
    return (
        union_all(report_dfs)
        .groupBy("fallback_after")
        .agg(
            expr("max(random_rounds) AS random_rounds"),
            expr("max(greedy_rounds) AS greedy_rounds"),
            expr("sum(matching_size) AS matching_size"),
        )
    )


def optimality_gap(
    edges: FrameLike, by: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``greedy_size``, ``improved_size`` and ``optimum_size`` for each graph."""
    graphs = as_counted_frame(edges)
    greedy = greedy_matching(graphs, seed=seed, portable=True, by=by).matching
    stages = {
        "greedy": greedy.df,
        "improved": improve_matching(graphs.df, greedy, seed=seed, by=by).pairs,
        "optimum": maximum_matching(graphs, by),
    }
    return (
        union_all(
            pairs.selectExpr(*by, f"'{name}' AS stage")
            for name, pairs in stages.items()
        )
        .groupBy(*by)
        .agg(*(expr(f"count_if(stage = '{name}') AS {name}_size") for name in stages))
    )


def _rounds_before_fallback(
    rounds: Sequence[Round], threshold: int | None
) -> Sequence[Round]:
    progress = Progress(threshold)
    for round_stats in rounds:
        if progress.next_round[0] != RANDOM:
            break
        progress = progress.after(round_stats.matched)
    return rounds[: progress.random_rounds]
