"""Reduce a graph to its core by leaf removal, preserving optimality (Karp and Sipser, 1981).

For any leaf, some maximum matching pairs it with its neighbour. Removing both may create new
leaves, and the graph that remains once there are none is the *core*. It does not depend on the
removal order.

Every edge is stored in both directions, bucketed by vertex. A round therefore computes degrees
within each partition, and shuffles only the leaves and the partial counts of hubs. Once there are
too many matched vertices to broadcast, the degrees are checkpointed too, and each round updates
them incrementally by subtracting the edges removed by the latest pairs.

A chain yields only one pair per round, so all chains that end in a leaf are periodically matched
at once by pointer doubling. A cascade in which each step exposes just one new leaf at a branch
vertex still takes one round per step.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from edgemate.operators.graph import arcs, matched_vertices, simple_graph
from edgemate.plans.checkpoints import (
    BucketSpec,
    CountedFrame,
    FrameLike,
    as_counted_frame,
    store,
    union_checkpoints,
)
from edgemate.plans.joins import (
    SALT_COLUMN,
    BucketedFrame,
    HotKeys,
    fits_broadcast,
    fits_executor,
    is_hot_key_sql,
    iterative,
    join_endpoints,
    with_shuffle_hint,
)
from edgemate.settings import shuffle_partitions

# After this many rounds, checkpoint the remaining edges and match the chains in full.
ROUNDS_PER_STAGE = 16
EDGES_PER_BUCKET = 50_000
EDGES_PER_DEGREE_BUCKET = 250_000


@dataclass(frozen=True)
class Reduction:
    """Result of leaf removal. ``pairs`` plus any maximum matching of ``core`` is optimal."""

    pairs: CountedFrame
    core: CountedFrame
    rounds: int


@iterative()
def reduce_to_core(edges: FrameLike, by: Sequence[str] = ()) -> Reduction:
    """Match and remove leaves until every remaining vertex has degree two or more.

    A vertex with several leaves is matched to the smallest, so row order never affects the result.
    """
    core = as_counted_frame(edges)
    empty_pairs = core.df.select(*by, "u", "v").filter("false")
    hubs = HotKeys()
    pairs_by_round: list[CountedFrame] = []
    has_leaves, follow_chains = bool(core.rows), False
    while has_leaves:
        stage = _Stage(core, by, hubs)
        core.release()
        has_leaves = stage.pair_chains() if follow_chains else stage.pair_leaves()
        while has_leaves and not stage.is_full():
            has_leaves = stage.pair_leaves()
        follow_chains = len(stage.pairs) >= ROUNDS_PER_STAGE
        pairs_by_round += stage.pairs
        core = stage.finish()
    if not pairs_by_round:
        return Reduction(CountedFrame(empty_pairs, 0), core, 0)
    pairs = store(simple_graph(union_checkpoints(pairs_by_round), "u", "v", by))
    for checkpoint in pairs_by_round:
        checkpoint.release()
    return Reduction(pairs, core, len(pairs_by_round))


class _Stage:
    """Leaf-removal rounds that share one checkpoint of the edges.

    A pair of two leaves is recorded in both directions.
    """

    def __init__(self, edges: CountedFrame, by: Sequence[str], hubs: HotKeys):
        self.pairs: list[CountedFrame] = []
        self._by = by
        self._hubs = hubs
        self._key = [*by, "id"]
        arcs_df = arcs(edges.df, by)
        max_buckets = shuffle_partitions(arcs_df.sparkSession)
        self._arcs = BucketedFrame(
            arcs_df,
            self._key,
            hubs,
            min(edges.rows // EDGES_PER_BUCKET + 1, max_buckets),
        )
        self._is_hub = is_hot_key_sql(arcs_df, self._key, self._arcs.hot)
        agg_exprs = map(expr, ("count(1) degree", "bit_xor(partner) neighbors"))
        self._degrees = CountedFrame(
            self._arcs.df.groupBy(*self._key).agg(*agg_exprs), 2 * edges.rows
        )
        self._degree_buckets = min(
            edges.rows // EDGES_PER_DEGREE_BUCKET + 1, max_buckets
        )
        self._subtracted = 0

    def pair_leaves(self) -> bool:
        """Match each neighbour of a leaf to one of its leaves. Return False if there is no leaf."""
        if self.pairs and not fits_broadcast(self._paired()):
            self._subtract_latest_pairs()
            leaves = self._degrees.df.filter("degree = 1").withColumnRenamed(
                "neighbors", "first"
            )
        else:
            leaves = self._with_at_most(1)
        return self._settle(leaves.selectExpr(*self._by, "id AS u", "first AS v"))

    def pair_chains(self) -> bool:
        """Like ``pair_leaves``, but continue along each chain up to its first branch vertex."""
        steps = self._steps_from_leaves()
        # A path with leaves at both ends is matched starting from the smaller leaf id.
        min_leaf_step = expr("min(struct(leaf, distance, u, v)) AS step")
        proposals = (
            steps.df.filter("leaf IS NOT NULL")
            .groupBy(*self._by, least("u", "v"), greatest("u", "v"))
            .agg(min_leaf_step)
            .filter("step.distance % 2 = 0")
        )
        has_new_pairs = self._settle(
            proposals.selectExpr(*self._by, "step.u", "step.v")
        )
        steps.release()
        return has_new_pairs

    def is_full(self) -> bool:
        return len(self.pairs) >= ROUNDS_PER_STAGE or not fits_executor(self._paired())

    def finish(self) -> CountedFrame:
        """Checkpoint and return the remaining edges, releasing the stage's arcs and degrees."""
        forward_arcs = self._remaining().filter("id < partner")
        edges = store(forward_arcs.selectExpr(*self._by, "id AS u", "partner AS v"))
        self._arcs.release()
        self._degrees.release()
        return edges

    def _paired(self, since: int = 0) -> CountedFrame:
        checkpoints = self.pairs[since:]
        pairs = CountedFrame(
            union_checkpoints(checkpoints),
            sum(checkpoint.rows for checkpoint in checkpoints),
        )
        return matched_vertices(pairs, self._by)

    def _remaining(self) -> DataFrame:
        if not self.pairs:
            return self._arcs.df
        matched_ids = self._paired()
        arcs_from_unmatched = self._arcs.lookup(matched_ids, "left_anti")
        if not fits_broadcast(matched_ids):
            # The shuffle join on the other endpoint needs its own salt.
            arcs_from_unmatched = arcs_from_unmatched.drop(SALT_COLUMN)
        return join_endpoints(
            arcs_from_unmatched,
            matched_ids,
            "left_anti",
            self._by,
            ("partner",),
            self._hubs,
        )

    def _subtract_latest_pairs(self) -> None:
        """Update ``(id, degree, neighbors)`` for the remaining vertices, shuffling only the deltas.

        ``neighbors`` is the XOR of the remaining neighbour ids, so for a leaf it is the id of its
        only neighbour.
        """
        previous = self._degrees
        matched_ids = self._paired(self._subtracted)
        num_buckets = self._degree_buckets
        deltas = (
            self._arcs.lookup(matched_ids, "left_semi")
            .selectExpr(*self._by, "partner AS id", "id AS gone")
            .unionByName(matched_ids.df, allowMissingColumns=True)
            .groupBy(*self._key)
            .agg(
                *map(
                    expr,
                    ("count(1) lost", "bit_xor(gone) gone", "any(gone IS NULL) paired"),
                )
            )
            .repartition(num_buckets, *self._key)
        )
        remaining = (
            previous.df.join(
                with_shuffle_hint(CountedFrame(deltas, previous.rows)),
                self._key,
                "left",
            )
            .filter("lost IS NULL OR (lost < degree AND NOT paired)")
            .selectExpr(
                *self._key,
                "degree - coalesce(lost, 0) AS degree",
                "coalesce(neighbors ^ gone, neighbors) AS neighbors",
            )
            .repartition(num_buckets, *self._key)
        )
        self._degrees = store(
            remaining,
            buckets=BucketSpec(num_buckets, self._key) if num_buckets > 1 else None,
        )
        self._subtracted = len(self.pairs)
        previous.release()

    def _with_at_most(self, max_degree: int) -> DataFrame:
        """Return ``(id, degree, first, last)`` for vertices of degree at most ``max_degree``.

        ``first`` and ``last`` are the smallest and largest neighbour ids.
        """
        return (
            self._remaining()
            .groupBy(*self._key, SALT_COLUMN)
            .agg(
                *map(
                    expr, ("count(1) degree", "min(partner) first", "max(partner) last")
                )
            )
            .filter(f"degree <= {max_degree} OR {self._is_hub}")
            .groupBy(*self._key)
            .agg(
                *map(expr, ("sum(degree) degree", "min(first) first", "max(last) last"))
            )
            .filter(f"degree <= {max_degree}")
        )

    def _settle(self, proposals: DataFrame) -> bool:
        """Match each ``v`` to its smallest proposing ``u``. Return whether any pair was added."""
        pairs = store(proposals.groupBy(*self._by, "v").agg(expr("min(u) AS u")))
        if pairs.rows:
            self.pairs.append(pairs)
        else:
            pairs.release()
        return bool(pairs.rows)

    def _steps_from_leaves(self) -> CountedFrame:
        """Return each step ``(u, v)`` along a chain, with its ``distance`` from a ``leaf``.

        ``back`` points to an earlier step and jumps twice as far in each pass. A step is dropped
        if that pointer reaches a branch vertex. Steps in a cycle keep a null ``leaf``.
        """
        steps = self._with_at_most(2).selectExpr(
            *self._by,
            "id AS u",
            "if(first = last, id, NULL) AS leaf",
            "bigint(first <> last) AS distance",
            "inline(array_distinct(array("
            "struct(first AS v, struct(last AS u, id AS v) AS back), "
            "struct(last AS v, struct(first AS u, id AS v) AS back))))",
        )
        steps = store(steps, reached="count(leaf)")
        num_resolved = 0
        while num_resolved < steps.totals["reached"] < steps.rows:
            predecessors = steps.df.selectExpr(
                *self._by,
                "struct(u, v) AS back",
                "struct(leaf, distance, back) AS earlier",
            )
            advanced = (
                steps.df.filter("leaf IS NULL")
                .join(
                    with_shuffle_hint(CountedFrame(predecessors, steps.rows)),
                    [*self._by, "back"],
                )
                .selectExpr(
                    *self._by,
                    "u",
                    "v",
                    "earlier.leaf",
                    "distance + earlier.distance AS distance",
                    "earlier.back",
                )
            )
            previous = steps
            num_resolved = steps.totals["reached"]
            resolved = steps.df.filter("leaf IS NOT NULL")
            steps = store(advanced.unionByName(resolved), reached="count(leaf)")
            previous.release()
        return steps
