"""Compute a maximal matching with iterative vertex voting.

An edge is *active* while both endpoints are unmatched. In each round, every vertex votes for its
top-ranked proposed edge, and an edge that receives both votes is matched. A *random* round
proposes the active edges whose smaller endpoint has random bit 0 and whose larger endpoint has
random bit 1 (based on Israeli and Itai, 1986). A *greedy* round proposes all active edges;
repeated greedy rounds produce the same pairs as one sequential pass in priority order (Blelloch,
Fineman and Shun, 2012).

Votes use partial aggregation, so a high-degree vertex costs one row per task, and the checkpointed
edge set shrinks as the run progresses. Once the first rounds have made the graph sparser, each
step also computes the pairs of later rounds that are already determined, so a run needs far fewer
steps than rounds.
"""

import logging
import math
import operator
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from edgemate.functions.hashing import (
    DEFAULT_SEED,
    fast_coin,
    fast_edge_priority,
    portable_coin,
    portable_edge_priority,
)
from edgemate.operators.active_edges import ActiveEdges
from edgemate.operators.graph import open_edges
from edgemate.operators.look_ahead import HORIZON, tally_look_ahead_votes
from edgemate.operators.progress import (
    DEFAULT_FALLBACK_AFTER,
    GREEDY,
    INITIAL,
    RANDOM,
    Progress,
    Round,
)
from edgemate.operators.voting import (
    EdgePartitioning,
    tally_colocated_votes,
    tally_votes,
)
from edgemate.plans.checkpoints import (
    CountedFrame,
    FrameLike,
    as_counted_frame,
    as_dataframe,
    store,
    union_checkpoints,
)
from edgemate.plans.joins import HotKeys
from edgemate.plans.threads import map_concurrently

logger = logging.getLogger(__name__)

# Number of initial random rounds that run without look-ahead, each on a quarter of the edges.
# Look-ahead processes all edges and determines little beyond the next round in a dense graph.
SINGLE_ROUNDS = 3
# Steps between checkpoints of the active edges. Greedy rounds deactivate more edges per step.
STEPS_PER_REWRITE = {RANDOM: 2, GREEDY: 1}

# Callback that receives completed rounds, in order and exactly once, with their
# ``(u, v, phase, round)`` pairs.
RoundSink = Callable[[Sequence[Round], DataFrame], None]


@dataclass(frozen=True)
class MatcherResult:
    """Result of a matching run. ``pairs`` has the edge columns plus ``phase`` and ``round``."""

    pairs: DataFrame
    size: int
    rounds: tuple[Round, ...]
    open_edges: int

    @property
    def matching(self) -> CountedFrame:
        """The pairs without round metadata, with their row count to avoid recounting downstream."""
        return CountedFrame(self.pairs.drop("phase", "round"), self.size)

    @property
    def random_rounds(self) -> int:
        return sum(round_info.phase == RANDOM for round_info in self.rounds)

    @property
    def greedy_rounds(self) -> int:
        return sum(round_info.phase == GREEDY for round_info in self.rounds)


def compute_vertex_bits(
    ids: DataFrame, rounds: Sequence[int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``(id, round, bit)`` with the portable random bit for each vertex and given round."""
    rounds_sql = ", ".join(str(int(round_number)) for round_number in rounds)
    vertex_rounds = ids.selectExpr(
        "id", f"explode(cast(array({rounds_sql}) AS array<int>)) AS round"
    )
    return vertex_rounds.selectExpr("*", f"{portable_coin(seed, 'round', 'id')} AS bit")


def propose_edges(
    edges: DataFrame,
    round_number: int,
    seed: int = DEFAULT_SEED,
    portable: bool = False,
) -> DataFrame:
    """Return the edges whose random bit is 0 for ``u`` and 1 for ``v``.

    The bits are derived from hashes, so no join is needed.
    """
    return edges.filter(_is_proposed_sql(round_number, seed, portable))


def select_mutual_choice_edges(
    edges: DataFrame,
    priority: str | None = None,
    seed: int = DEFAULT_SEED,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the edges that rank first at both endpoints, by ascending ``(priority, u, v)``.

    ``priority`` is a SQL expression over the edge columns; the default is a fast seeded hash.
    """
    attribute_cols = [name for name in edges.columns if name not in (*by, "u", "v")]
    vote_counts = tally_votes(edges, priority, seed, by, attribute_cols)
    return vote_counts.filter("votes = 2").selectExpr(*edges.columns)


def run_matching_rounds(
    edges: FrameLike,
    progress: Progress,
    *,
    seed: int | str = DEFAULT_SEED,
    portable: bool = False,
    priority: str | None = None,
    by: Sequence[str] = (),
    initial: FrameLike | None = None,
    max_rounds: int | None = None,
    tolerance: float = 0.0,
    on_rounds: RoundSink | None = None,
) -> MatcherResult:
    """Run matching rounds, resuming from ``progress``, until no active edges remain.

    Args:
        seed: integer seed. For portable greedy rounds, this may instead name a seed column.
        portable: use slower random bits and priorities that any engine can reproduce.
        priority: SQL expression that ranks the edges, lowest first, instead of a random order.
        initial: a valid matching to extend. Its pairs get phase ``initial`` and round 0.
        max_rounds: stop after this many rounds, even if edges are still active.
        tolerance: stop once the active edge count is at most this fraction of the matching size.
        on_rounds: callback that receives completed rounds while the next step runs.
    """
    graph = as_dataframe(edges).filter("u <> v")
    initial_matching = (
        CountedFrame(graph.filter("false"), 0)
        if initial is None
        else as_counted_frame(initial)
    )
    hot_keys = HotKeys()
    if initial_matching.rows:
        active_edges = store(open_edges(graph, initial_matching, by, hot_keys))
    else:
        active_edges = (
            CountedFrame(graph, edges.rows)
            if isinstance(edges, CountedFrame)
            else store(graph)
        )
    if priority is None and portable:
        priority = portable_edge_priority(seed)
    attribute_cols = [name for name in graph.columns if name not in (*by, "u", "v")]
    config = _MatcherConfig(seed, portable, priority, by, attribute_cols)
    initial_pairs = initial_matching.df.selectExpr(
        *graph.columns, f"'{INITIAL}' AS phase", "0 AS round"
    )
    runner = _RoundRunner(
        ActiveEdges(active_edges, by, hot_keys),
        progress,
        config,
        initial_pairs.filter("false"),
        on_rounds,
    )
    matching_size = initial_matching.rows
    round_limit = math.inf if max_rounds is None else max_rounds

    while (
        runner.active.at_most > tolerance * matching_size
        and len(runner.rounds) < round_limit
    ):
        matching_size += runner.play_round(counting=tolerance > 0)
    open_edge_count = runner.finish(
        is_counted=tolerance > 0 and matching_size > initial_matching.rows
    )
    return MatcherResult(
        initial_pairs.union(runner.pairs_since(progress)),
        matching_size,
        tuple(runner.rounds),
        open_edge_count,
    )


def maximal_matching(
    edges: FrameLike, fallback_after: int | None = DEFAULT_FALLBACK_AFTER, **options
) -> MatcherResult:
    """Compute a maximal matching using random rounds with a greedy fallback.

    The fallback starts after ``fallback_after`` consecutive rounds without a match. The result is
    at least half the size of a maximum matching. See ``run_matching_rounds`` for options.
    """
    return run_matching_rounds(edges, Progress(fallback_after), **options)


def random_matching(edges: FrameLike, **options) -> MatcherResult:
    """Compute a maximal matching using only random rounds.

    See ``run_matching_rounds`` for options.
    """
    return maximal_matching(edges, fallback_after=None, **options)


def greedy_matching(edges: FrameLike, **options) -> MatcherResult:
    """Compute a maximal matching by selecting edges in priority order.

    See ``run_matching_rounds`` for options.
    """
    return maximal_matching(edges, fallback_after=0, **options)


def _is_proposed_sql(round_number: int | str, seed: int, portable: bool) -> str:
    random_bit = portable_coin if portable else fast_coin
    # Use a single predicate: separate ones would be pushed into the joins on each endpoint,
    # preventing those joins from reusing the same input.
    return f"if({random_bit(seed, round_number, 'u')} = 0, {random_bit(seed, round_number, 'v')}, 0) = 1"


@dataclass(frozen=True)
class _MatcherConfig:
    """Randomization and priority settings, plus the edge columns other than ``u`` and ``v``."""

    seed: int | str
    portable: bool
    priority: str | None
    by: Sequence[str]
    attributes: Sequence[str]

    def vote(self, edges: DataFrame, round_number: int) -> DataFrame:
        vote_counts = tally_votes(
            edges, self.priority, self.seed, self.by, self.attributes
        )
        return vote_counts.selectExpr("*", f"{round_number} AS round")

    def vote_on_proposals(
        self, edges: DataFrame, round_number: int, partitioning: EdgePartitioning | None
    ) -> DataFrame:
        proposals = propose_edges(edges, round_number, self.seed, self.portable)
        if partitioning is None:
            return self.vote(proposals, round_number).drop("ends")
        priority_args = self.priority, self.seed
        vote_counts = tally_colocated_votes(
            proposals, partitioning, *priority_args, self.by, self.attributes
        )
        return vote_counts.selectExpr("*", f"{round_number} AS round")

    def vote_ahead(self, edges: DataFrame, round_number: int) -> DataFrame:
        is_proposed = partial(_is_proposed_sql, seed=self.seed, portable=self.portable)
        priority = self.priority or fast_edge_priority(self.seed)
        return tally_look_ahead_votes(
            edges, round_number, is_proposed, priority, self.by, self.attributes
        )


class _RoundRunner:
    """Execute matching rounds and track the state of a run.

    Each step is one job that checkpoints its matched pairs and counts the edges it processed.
    """

    def __init__(
        self,
        active: ActiveEdges,
        progress: Progress,
        config: _MatcherConfig,
        empty_pairs: DataFrame,
        sink: RoundSink | None,
    ):
        self.active, self.rounds = active, []
        self._progress = progress
        self._rules = config
        self._no_pairs = empty_pairs
        self._sink = sink
        self._delivered = 0
        self._delivered_until = progress
        self._stored_pairs: list[CountedFrame] = []
        self._pairs_to_come: Counter[int] = Counter()
        self._all_decided = False

    def play_round(self, counting: bool) -> int:
        """Run the next round and return the number of pairs it matched.

        If ``counting`` is set, the exact active edge count is available afterwards.
        """
        phase, round_number = self._progress.next_round
        if not self._all_decided:
            jobs = [partial(self._step, phase, round_number), *self._deliveries()]
            map_concurrently(self._no_pairs.sparkSession, operator.call, jobs)
        matched_count = self._pairs_to_come.pop(round_number, 0)
        self.rounds.append(Round(phase, round_number, matched_count))
        logger.info("%s", self.rounds[-1])

        self._progress = self._progress.after(matched_count)
        if self._all_decided and not self._pairs_to_come:
            self.active.at_most = 0
        elif self._progress.next_round[0] != phase:
            self.active.forget_from(round_number + 1)
            self._pairs_to_come, self._all_decided = Counter(), False
        elif counting and matched_count:
            self.active.rewrite(round_number + 1)
        return matched_count

    def finish(self, is_counted: bool) -> int:
        """Flush the remaining rounds to the sink and return the number of edges still active."""
        open_edge_count = self.active.at_most
        if open_edge_count and not is_counted:
            open_edge_count = self.active.at(self._progress.next_round[1]).count()
        # A step that finds no active edges does not count as a round.
        while not open_edge_count and self.rounds and not self.rounds[-1].matched:
            self.rounds.pop()
        for callback in self._deliveries(with_empty_tail=True):
            callback()
        self.active.release()
        return open_edge_count

    def pairs_since(self, start: Progress) -> DataFrame:
        """Return the pairs matched in the rounds completed after ``start``."""
        if not self._stored_pairs:
            return self._no_pairs
        random_filter = f"round BETWEEN {start.random_rounds + 1} AND {self._progress.random_rounds}"
        greedy_filter = f"round > {start.greedy_rounds}"
        pairs = union_checkpoints(self._stored_pairs).filter(
            f"if(phase = '{RANDOM}', {random_filter}, {greedy_filter})"
        )
        return pairs.selectExpr(*self._no_pairs.columns)

    def _step(self, phase: str, round_number: int) -> None:
        if self.active.is_due(STEPS_PER_REWRITE[phase]):
            self.active.rewrite(round_number)
        if not self.active.at_most:
            self._all_decided = True
            return
        metrics = {"undecided": "coalesce(sum(ends), 0) DIV 2"}
        if phase == GREEDY:
            vote_counts = self._rules.vote(self.active.at(round_number), round_number)
        elif len(self.rounds) < SINGLE_ROUNDS:
            partitioning, metrics = self.active.arrange(), {}
            vote_counts = self._rules.vote_on_proposals(
                self.active.at(round_number), round_number, partitioning
            )
        else:
            self.active.look_ahead()
            vote_counts = self._rules.vote_ahead(
                self.active.at(round_number), round_number
            )
            # One bin per round makes the histogram exact.
            metrics["bins"] = (
                f"histogram_numeric(if(votes = 2, double(round), NULL), {HORIZON})"
            )

        matched_pairs = store(
            vote_counts.selectExpr("*", f"'{phase}' AS phase"),
            only="votes = 2",
            **metrics,
        )
        self._all_decided = matched_pairs.rows == matched_pairs.totals.get("undecided")
        if not matched_pairs.rows:
            matched_pairs.release()
            return
        for match_round, pair_count in matched_pairs.totals.get(
            "bins", [(round_number, matched_pairs.rows)]
        ):
            self._pairs_to_come[round(match_round)] += round(pair_count)
        self._stored_pairs.append(matched_pairs)
        self.active.retire(matched_pairs)

    def _deliveries(self, with_empty_tail: bool = False) -> list[Callable[[], None]]:
        """Return at most one callback that sends the newly completed rounds to the sink.

        Unless ``with_empty_tail`` is set, trailing empty rounds are deferred until a later match
        confirms that they had active edges.
        """
        pending_rounds = self.rounds[self._delivered :]
        while pending_rounds and not pending_rounds[-1].matched and not with_empty_tail:
            pending_rounds.pop()
        if self._sink is None or not pending_rounds:
            return []
        pairs = self.pairs_since(self._delivered_until)
        self._delivered, self._delivered_until = (
            self._delivered + len(pending_rounds),
            self._progress,
        )
        return [partial(self._sink, pending_rounds, pairs)]
