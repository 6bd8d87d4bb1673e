"""Enlarge a matching by flipping augmenting paths of length three until none remain.

A maximal matching without such paths is at least two thirds the size of a maximum matching
(Hopcroft and Karp, 1973).

Augmentation never unmatches a vertex. Edges between two matched vertices, and pairs without an
augmenting path, can therefore be pruned permanently. After one pass over the graph, the loop
processes only the arcs into free vertices that could still be part of a path.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from edgemate.functions.hashing import DEFAULT_SEED
from edgemate.operators.paths import (
    PATH_COLUMNS,
    find_arcs_to_free_vertices,
    elect_one_per_pair,
    flip_paths,
    filter_winners,
)
from edgemate.plans.checkpoints import (
    CountedFrame,
    FrameLike,
    as_counted_frame,
    as_dataframe,
    store,
)
from edgemate.plans.joins import HotKeys, join_endpoints, union_all

logger = logging.getLogger(__name__)

Election = Callable[[CountedFrame, int, int, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class Iteration:
    iteration: int
    paths: int
    size_before: int
    size_after: int


@dataclass(frozen=True)
class ImproverRun:
    """Result of ``improve_matching``.

    ``journal`` records every flipped path with its ``iteration`` and the matching size before and
    after. Replaying it on the initial matching reproduces ``pairs``.
    """

    pairs: DataFrame
    size: int
    iterations: tuple[Iteration, ...]
    journal: DataFrame

    @property
    def matching(self) -> CountedFrame:
        """The pairs as a ``CountedFrame``, so downstream operators need not recount them."""
        return CountedFrame(self.pairs, self.size)

    @property
    def converged(self) -> bool:
        """Whether the run stopped because no paths remained, rather than at the iteration limit."""
        return bool(self.iterations) and self.iterations[-1].paths == 0


def improve_matching(
    edges: FrameLike,
    matching: FrameLike,
    max_iterations: int | None = None,
    *,
    seed: int = DEFAULT_SEED,
    by: Sequence[str] = (),
    elect: Election = elect_one_per_pair,
) -> ImproverRun:
    """Iteratively augment a valid matching along vertex-disjoint paths of length three.

    No other changes are made: edges between two free vertices are not added. The run stops at the
    first iteration that finds no path, or after ``max_iterations``; zero or less is a no-op.
    ``elect`` is the path selection strategy: ``elect_one_per_pair``, or ``elect_among_all`` for
    results that other engines can reproduce.
    """
    initial = as_counted_frame(matching)
    pairs = initial.df.select(*by, "u", "v")
    size = initial.rows
    empty_paths = pairs.selectExpr(
        *by, *(f"u AS {name}" for name in PATH_COLUMNS)
    ).filter("false")
    journal_dfs = [_to_journal_rows(empty_paths, Iteration(0, 0, size, size))]
    if max_iterations is not None and max_iterations <= 0:
        return ImproverRun(pairs, size, (), journal_dfs[0])

    active_arcs = store(
        find_arcs_to_free_vertices(as_dataframe(edges), initial, by),
        arms="count(partner)",
    )
    history: list[Iteration] = []
    hot_keys = HotKeys()
    while True:
        iteration, num_paths = len(history) + 1, 0
        if active_arcs.totals["arms"] > 1:
            arcs_from_matched = CountedFrame(
                active_arcs.df.filter("partner IS NOT NULL"), active_arcs.totals["arms"]
            )
            flagged_paths = store(
                elect(arcs_from_matched, seed, iteration, by), won="count_if(won)"
            )
            num_paths = flagged_paths.totals["won"]
        history.append(Iteration(iteration, num_paths, size, size + num_paths))
        logger.info("%s", history[-1])
        if not num_paths:
            break
        size += num_paths
        journal_dfs.append(
            _to_journal_rows(filter_winners(flagged_paths.df), history[-1])
        )
        if iteration == max_iterations:
            break
        previous_arcs = active_arcs
        active_arcs = store(
            _prune_arcs_after_augmentation(active_arcs.df, flagged_paths, by, hot_keys),
            arms="count(partner)",
        )
        previous_arcs.release()

    active_arcs.release()
    journal = union_all(journal_dfs)
    if size > initial.rows:
        pairs = flip_paths(pairs, journal, by).drop("added")
    return ImproverRun(pairs, size, tuple(history), journal)


def _to_journal_rows(paths: DataFrame, stats: Iteration) -> DataFrame:
    size_exprs = (
        f"{stats.size_before}L AS size_before",
        f"{stats.size_after}L AS size_after",
    )
    return paths.selectExpr(f"{stats.iteration} AS iteration", "*", *size_exprs)


def _prune_arcs_after_augmentation(
    active_arcs: DataFrame,
    flagged_paths: CountedFrame,
    by: Sequence[str],
    hot_keys: HotKeys,
) -> DataFrame:
    """Keep arcs into a still-free vertex from a free vertex or a pair that had a candidate path."""
    new_partners = flagged_paths.df.selectExpr(
        *by,
        "stack(4, m, if(won, a, n), n, if(won, b, m), if(won, a, NULL), m, if(won, b, NULL), n)"
        " AS (id, now)",
    ).filter("id IS NOT NULL")
    partner_lookup = CountedFrame(
        new_partners, 2 * (flagged_paths.rows + flagged_paths.totals["won"])
    )
    return (
        join_endpoints(
            active_arcs,
            partner_lookup,
            "left",
            by,
            ends=("id", "free_id"),
            hubs=hot_keys,
        )
        .filter("free_id_now IS NULL AND (id_now IS NOT NULL OR partner IS NULL)")
        .selectExpr(*by, "id", "id_now AS partner", "free_id")
    )
