"""Queries that compute maximum matchings and use them for evaluation and model training."""

from pyspark.sql import DataFrame, SparkSession

from edgemate.jobs.grower import grow_matching, read_changes
from edgemate.jobs.reducer import reduce_graph
from edgemate.jobs.solver import solve_graphs
from edgemate.learning.edge_priority import learned_matching
from edgemate.learning.optimum_size import predict_optimum
from edgemate.operators import exact, experiments
from edgemate.operators.graph import (
    canonical_edges,
    explode_endpoints,
    simple_graph,
    with_partners,
)
from edgemate.plans.checkpoints import CountedFrame
from edgemate.plans.files import new_work_path
from edgemate.plans.joins import lookup, union_all
from edgemate.plans.threads import map_concurrently
from edgemate.queries.inputs import (
    EDGE_TABLES,
    network_sql,
    read_graph,
    read_listed_pairs,
)
from edgemate.sources.edge_files import read_edges
from edgemate.sources.tables import PAIR_SCHEMA, read_table, table_path

BY_GRAPH = ("graph_id",)
HOLDOUT_FILTER = "graph_id % 5 = 0"
EXACT_COMPONENT_EDGES = 1000


def _read_small_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    return simple_graph(read_table(spark, data_dir, "small_graphs"), by=BY_GRAPH)


def maximum_matching_per_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every vertex of the small graphs with its partner in a maximum matching."""
    output_dir = new_work_path(spark, "solved")
    report = solve_graphs(spark, table_path(data_dir, "small_graphs"), output_dir)
    pairs = spark.read.schema(f"graph_id bigint, {PAIR_SCHEMA}").parquet(
        f"{output_dir}/pairs"
    )
    edges = canonical_edges(read_table(spark, data_dir, "small_graphs"), by=BY_GRAPH)
    sizes = spark.read.schema("graph_id bigint, matching_size bigint").parquet(
        f"{output_dir}/graphs"
    )
    vertex_partners = with_partners(
        explode_endpoints(edges.filter("u < v"), BY_GRAPH), pairs, BY_GRAPH
    )
    return lookup(vertex_partners, CountedFrame(sizes, report.graphs), BY_GRAPH)


def certify_optimum_per_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an optimality certificate for each small graph's maximum matching.

    It identifies the vertices that may remain unmatched and the neighbors they compete for.
    """
    return exact.certify_optimum(_read_small_graphs(spark, data_dir), BY_GRAPH)


def best_matching_by_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the friend graph by connected component, solving small components exactly."""
    return exact.match_by_component(
        read_graph(spark, data_dir, "friend"), EXACT_COMPONENT_EDGES
    )


def grow_saved_to_optimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disjoint augmentations that make the saved friend matching maximum.

    Each augmentation increases the matching size by one.
    """
    output_dir = new_work_path(spark, "grown")
    graph, saved_pairs = (
        reader(spark, data_dir, "friend") for reader in (read_graph, read_listed_pairs)
    )
    grow_matching(graph, saved_pairs, output_dir)
    return read_changes(spark, output_dir)


def reduce_graph_to_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs fixed by leaf reduction and the remaining core edges for each network."""

    def reduce_table(table_name: str) -> DataFrame:
        output_dir = new_work_path(spark, "reduced")
        reduce_graph(simple_graph(read_table(spark, data_dir, table_name)), output_dir)
        return union_all(
            read_edges(spark, f"{output_dir}/{subdir}").selectExpr(
                f"'{table_name}' AS graph_name",
                "src AS u",
                "dst AS v",
                f"'{kind}' AS kind",
            )
            for subdir, kind in (("pairs", "pair"), ("core", "core"))
        )

    return union_all(map_concurrently(spark, reduce_table, EDGE_TABLES))


SAFE_LEAF_PAIRS_SQL = f"""
WITH {network_sql("follow")},
leaves AS (FROM arcs QUALIFY count(*) OVER (PARTITION BY id) = 1)
SELECT DISTINCT least(min(id), other) AS u, greatest(min(id), other) AS v FROM leaves GROUP BY other
"""


def safe_leaf_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return follow leaf pairs that can be fixed without reducing the maximum matching size."""
    return exact.leaf_pairs(read_graph(spark, data_dir, "follow"))


def optimality_gap_per_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the greedy, improved and maximum matching sizes of each small graph."""
    return experiments.optimality_gap(_read_small_graphs(spark, data_dir), BY_GRAPH)


def predict_optimum_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each small graph's maximum matching size from its degrees.

    Every fifth graph is held out from training.
    """
    return predict_optimum(
        _read_small_graphs(spark, data_dir), BY_GRAPH, HOLDOUT_FILTER
    ).graphs


def learned_priority_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute greedy matchings of the small graphs using learned edge priorities.

    Every fifth graph is held out from training.
    """
    return learned_matching(
        _read_small_graphs(spark, data_dir), BY_GRAPH, HOLDOUT_FILTER
    ).edges
