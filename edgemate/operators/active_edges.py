"""Iteration state for matching algorithms: the edges whose endpoints are both unmatched.

Joins filter matched vertices out of the checkpointed edges, and a new checkpoint is written only
when it is worth the cost. While the matched pairs can be broadcast, the edges are never shuffled. A
larger graph is bucketed by one endpoint. Voting and joining on that endpoint are partition-local,
so only the remaining edges are shuffled, and only once. They are then checkpointed with their new
partitioning, bucketed by the other endpoint, and the endpoints swap roles.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from edgemate.operators.voting import EdgePartitioning
from edgemate.plans.checkpoints import (
    BucketSpec,
    CountedFrame,
    store,
    union_checkpoints,
)
from edgemate.plans.joins import (
    SALT_COLUMN,
    HotKeys,
    fits_broadcast,
    is_hot_key_sql,
    with_join_hint,
    salt_rows,
    replicate_for_salts,
)
from edgemate.settings import shuffle_partitions

# Up to this many edges, rescanning is cheaper than running a checkpoint job.
FEW_EDGES = 50_000
# Approximate number of edges per vertex matched in the first random round on a sparse graph.
EDGES_PER_MATCHED_VERTEX = 12


class ActiveEdges:
    """The last checkpointed edges, excluding those incident to a pair matched since then.

    ``at_most`` is an upper bound on the edge count. After ``look_ahead``, a pair may be retired
    ahead of its round. Its edges stay active until that round, recorded in ``u_round`` or
    ``v_round``.
    """

    def __init__(self, edges: CountedFrame, by: Sequence[str], hubs: HotKeys):
        self.at_most = edges.rows
        self._stored = edges
        self._edges = edges.df
        self._columns = edges.df.columns
        self._by, self._hubs = by, hubs
        self._retired: list[CountedFrame] = []
        self._bucketed_end: str | None = None
        self._looks_ahead = False

    def at(self, round_number: int) -> DataFrame:
        """Return the edges that are active at the start of the given round."""
        return self._joined(round_number)[0]

    def arrange(self) -> EdgePartitioning | None:
        """Return the partitioning of the edges from ``at``, or None if they are not bucketed.

        If the first join is expected to shuffle, repartition now so voting can reuse that shuffle.
        """
        estimated_matches = CountedFrame(
            self._edges, self.at_most // EDGES_PER_MATCHED_VERTEX
        )
        if not (
            self._bucketed_end or self._retired or fits_broadcast(estimated_matches)
        ):
            edges = self._edges
            if self._hot():
                edges = salt_rows(edges, [*self._by, "u"], self._hot())
            bucket_spec = self._buckets(edges, "u")
            self._replace(
                edges.repartition(bucket_spec.count, *bucket_spec.columns), "u"
            )
        if (endpoint := self._bucketed_end) is None:
            return None
        is_hot_key = (
            is_hot_key_sql(self._edges, [*self._by, endpoint], self._hot())
            if self._hot()
            else None
        )
        return EdgePartitioning(
            endpoint, self._buckets(self._edges, endpoint).columns, is_hot_key
        )

    def retire(self, pairs: CountedFrame) -> None:
        """Mark checkpointed ``(u, v, round)`` pairs as matched, deactivating their edges."""
        self._retired.append(pairs)

    def look_ahead(self) -> None:
        """Enable lookahead, so that ``retire`` accepts pairs from future rounds."""
        if not self._looks_ahead:
            self._edges = self._edges.selectExpr(
                "*", "int(NULL) u_round", "int(NULL) v_round"
            )
            self._looks_ahead = True

    def forget_from(self, round_number: int) -> None:
        """Disable lookahead and roll back the matches from ``round_number`` onward."""
        if self._looks_ahead:
            self._edges = self.at(round_number).selectExpr(*self._columns)
            self._retired, self._bucketed_end, self._looks_ahead = [], None, False

    def is_due(self, interval: int) -> bool:
        """Return whether to checkpoint: after ``interval`` steps, or to avoid a repeat shuffle."""
        if not self._retired:
            return False
        if not fits_broadcast(CountedFrame(self._edges, self._taken_count())):
            return True
        return len(self._retired) >= interval and self._stored.rows > FEW_EDGES

    def rewrite(self, round_number: int) -> None:
        """Checkpoint the edges returned by ``at``, which makes ``at_most`` exact."""
        self._replace(*self._joined(round_number))

    def release(self) -> None:
        self._stored.release()

    def _replace(self, edges: DataFrame, endpoint: str | None) -> None:
        if endpoint is None:
            checkpoint = store(edges.drop(SALT_COLUMN))
        else:
            checkpoint = store(edges, buckets=self._buckets(edges, endpoint))
        self.release()
        self._stored, self._edges, self.at_most = (
            checkpoint,
            checkpoint.df,
            checkpoint.rows,
        )
        self._retired, self._bucketed_end = [], endpoint

    def _joined(self, round_number: int) -> tuple[DataFrame, str | None]:
        """Return the active edges and the endpoint they were last shuffled by, if any."""
        edges, shuffle_key = self._edges, None
        if self._retired:
            pairs = CountedFrame(union_checkpoints(self._retired), self._taken_count())
            endpoints = ("v", "u") if self._bucketed_end == "v" else ("u", "v")
            for endpoint in endpoints:
                edges = self._join_end(edges, pairs, endpoint)
            shuffle_key = None if fits_broadcast(pairs) else endpoints[-1]
        if not self._looks_ahead:
            return edges, shuffle_key
        if self._retired:
            salt_cols = [SALT_COLUMN] if SALT_COLUMN in edges.columns else []
            round_exprs = (
                f"coalesce({col}_round, {col}_new) AS {col}_round" for col in "uv"
            )
            edges = edges.selectExpr(*self._columns, *salt_cols, *round_exprs)
        is_unmatched = (
            f"least({col}_round, {round_number}) = {round_number}" for col in "uv"
        )
        return edges.filter(" AND ".join(is_unmatched)), shuffle_key

    def _join_end(
        self, edges: DataFrame, pairs: CountedFrame, endpoint: str
    ) -> DataFrame:
        ids = pairs.df.selectExpr(
            *self._by, f"stack(2, u, v) AS {endpoint}", f"round AS {endpoint}_new"
        )
        matched = CountedFrame(ids, pairs.rows)
        join_keys = [*self._by, endpoint]
        if not fits_broadcast(matched) and (hot_keys := self._hot()):
            if endpoint != self._bucketed_end:
                edges = salt_rows(edges.drop(SALT_COLUMN), join_keys, hot_keys)
            matched = replicate_for_salts(matched, edges, join_keys, hot_keys)
            join_keys = [*join_keys, SALT_COLUMN]
        return edges.join(
            with_join_hint(matched),
            join_keys,
            "left" if self._looks_ahead else "left_anti",
        )

    def _hot(self) -> list[int]:
        return self._hubs.among(self._edges, [[*self._by, "u"], [*self._by, "v"]])

    def _buckets(self, edges: DataFrame, endpoint: str) -> BucketSpec:
        bucket_cols = [
            name for name in (*self._by, endpoint, SALT_COLUMN) if name in edges.columns
        ]
        return BucketSpec(shuffle_partitions(edges.sparkSession), bucket_cols)

    def _taken_count(self) -> int:
        return 2 * sum(pairs.rows for pairs in self._retired)
