"""Multilevel graph coarsening by contracting matched pairs (Karypis and Kumar, 1998)."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from edgemate.functions.hashing import DEFAULT_SEED
from edgemate.operators.graph import canonical_edges, explode_endpoints, vertices
from edgemate.operators.priorities import ranked_matching
from edgemate.plans.checkpoints import CountedFrame, FrameLike, as_counted_frame, store
from edgemate.plans.joins import join_endpoints, lookup


@dataclass(frozen=True)
class Level:
    """A coarsened graph. Each vertex is a *cluster*, identified by its smallest original id.

    ``edges`` has ``(u, v, weight)``, where the weight counts the original edges between the two
    clusters, and ``members`` maps each original ``id`` to its ``cluster``.
    """

    edges: CountedFrame
    members: CountedFrame

    def described_members(self) -> DataFrame:
        """Return ``(id, cluster, members, neighbors)``, with each cluster's size and degree."""
        member_rows = self.members.df.selectExpr("cluster", "true AS is_member")
        neighbor_rows = explode_endpoints(self.edges.df).selectExpr(
            "id AS cluster", "false AS is_member"
        )
        count_exprs = (
            "count_if(is_member) AS members",
            "count_if(NOT is_member) AS neighbors",
        )
        cluster_stats = store(
            member_rows.union(neighbor_rows)
            .groupBy("cluster")
            .agg(*map(expr, count_exprs))
        )
        enriched = lookup(self.members.df, cluster_stats, ["cluster"])
        return enriched.select("id", "cluster", "members", "neighbors")


def iter_coarsening_levels(
    edges: FrameLike, seed: int = DEFAULT_SEED
) -> Iterator[Level]:
    """Yield levels, each contracting a maximal heavy-edge matching of the previous level."""
    graph = as_counted_frame(edges)
    level = Level(
        CountedFrame(graph.df.selectExpr("u", "v", "1L AS weight"), graph.rows),
        store(vertices(graph.df).selectExpr("id", "id AS cluster")),
    )
    while True:
        pairs = ranked_matching(level.edges, "-weight", seed)
        id_mapping = CountedFrame(
            pairs.df.selectExpr("v AS id", "u AS target"), pairs.rows
        )
        relabelled = join_endpoints(level.edges.df, id_mapping, "left").selectExpr(
            "coalesce(u_target, u) AS src", "coalesce(v_target, v) AS dst", "weight"
        )
        grouped_edges = (
            canonical_edges(relabelled, by=["weight"]).filter("u < v").groupBy("u", "v")
        )
        members = join_endpoints(
            level.members.df, id_mapping, "left", ends=("cluster",)
        )
        level = Level(
            store(grouped_edges.agg(expr("sum(weight) AS weight"))),
            store(
                members.selectExpr("id", "coalesce(cluster_target, cluster) AS cluster")
            ),
        )
        yield level
