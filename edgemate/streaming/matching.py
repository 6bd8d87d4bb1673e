"""Streaming jobs that maintain a maximal matching as the graph changes."""

from pyspark.sql import DataFrame, SparkSession

from edgemate.operators.changes import get_valid_changes
from edgemate.operators.graph import (
    canonical_edges,
    matched_vertices,
    open_edges,
    vertices,
)
from edgemate.operators.matching import greedy_matching
from edgemate.plans.checkpoints import FrameLike, checkpoint_scope, store
from edgemate.sources.graph_tables import ENDPOINT_COLUMNS, EdgeTable, PairTable
from edgemate.sources.tables import PAIR_SCHEMA
from edgemate.sources.versioned import VersionedTable
from edgemate.streaming.job import StreamJob


class OnlineMatcher(StreamJob):
    """Build an append-only matching from a stream of ``(src, dst)`` edges.

    After each batch, the matching is maximal over all edges seen so far. It is the only state.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.pairs = VersionedTable(
            spark, f"{folder}/pairs", PAIR_SCHEMA, indexes=ENDPOINT_COLUMNS
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return canonical_edges(source).filter("u < v")

    def apply(self, batch_df: DataFrame, version: int) -> None:
        if not self.pairs.has(version):
            incident_pairs = self.pairs.read_at(store(vertices(batch_df)))
            self.pairs.write(
                greedy_matching(open_edges(batch_df, incident_pairs).distinct()).pairs,
                version,
            )

    def result(self) -> DataFrame:
        return self.pairs.read()


class MatchingMaintainer(StreamJob):
    """Maintain a valid, maximal matching from a change feed, given an initial graph and matching.

    A pair is broken only when its edge is removed. Each batch runs matching rounds only on new
    edges and edges incident to newly unmatched vertices, since no other edge can have become open.
    It looks up only the pairs adjacent to those edges and writes only inserted or deleted pairs.
    """

    def __init__(
        self, spark: SparkSession, folder: str, graph: DataFrame, saved_pairs: FrameLike
    ):
        super().__init__(spark, folder)
        self.edges = EdgeTable(spark, f"{folder}/edges")
        self.matching = PairTable(spark, f"{folder}/matching")
        self.edges.create(graph)
        if not self.matching.has(0):
            initial_edges = self.edges.written_in(0).select("u", "v")
            with checkpoint_scope():
                self.matching.create(
                    greedy_matching(initial_edges, initial=saved_pairs).pairs
                )

    def prepare(self, source: DataFrame) -> DataFrame:
        return get_valid_changes(source)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        edge_deltas = self.edges.merge(batch_df, version)
        if self.matching.has(version):
            return
        removed_edges = store(edge_deltas.filter("delta < 0").select("u", "v"))
        broken_pairs = store(self.matching.pairs(only=removed_edges))
        candidate_edges = edge_deltas.filter("delta > 0").select("u", "v")
        if broken_pairs.rows:
            freed_vertex_edges = self.edges.pairs_at(matched_vertices(broken_pairs))
            candidate_edges = store(
                candidate_edges.union(freed_vertex_edges).distinct()
            ).df
        incident_pairs = self.matching.pairs_at(store(vertices(candidate_edges)))
        intact_pairs = incident_pairs.join(broken_pairs.df, ["u", "v"], "left_anti")
        self.matching.update(
            greedy_matching(open_edges(candidate_edges, intact_pairs)).pairs,
            broken_pairs.df,
            version,
        )

    def result(self) -> DataFrame:
        return self.matching.pairs()
