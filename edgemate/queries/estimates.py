"""Approximate queries over the friend and follow graphs."""

from pyspark.sql import DataFrame, SparkSession

from edgemate.operators import estimates, profile
from edgemate.operators.graph import canonical_edges, simple_graph
from edgemate.plans.literals import create_report_table
from edgemate.plans.threads import map_concurrently
from edgemate.queries.inputs import EDGE_TABLES, for_each_edge_table, read_graph
from edgemate.sources.tables import read_table

DEGREE_PER_MILLE = (500, 900, 990, 999)
HUB_SHARE = 0.005
SIZE_ERROR = 0.05
OPEN_EDGE_TOLERANCE = 0.02


def approx_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vertex and distinct edge counts of each graph using sketches."""
    return for_each_edge_table(
        spark, data_dir, lambda df: estimates.estimate_graph_size(canonical_edges(df))
    )


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the degree percentiles of each graph to detect skew."""
    return for_each_edge_table(
        spark,
        data_dir,
        lambda df: profile.compute_degree_quantiles(simple_graph(df), DEGREE_PER_MILLE),
    )


def approx_hub_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts that appear in at least 0.5% of the raw follow rows."""
    edges = canonical_edges(read_table(spark, data_dir, "follow_edges"))
    return estimates.hub_vertices(edges, HUB_SHARE)


def approx_matching_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each graph's deterministic greedy matching size within 5% from its first rounds."""

    def estimate_size(table_name: str) -> tuple[str, int]:
        edges = canonical_edges(read_table(spark, data_dir, table_name))
        return table_name, estimates.estimate_greedy_size(edges, SIZE_ERROR)

    sizes = map_concurrently(spark, estimate_size, EDGE_TABLES)
    return create_report_table(spark, sizes, "graph_name string, size_estimate bigint")


def nearly_maximal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a matching of the friend graph, stopping early once it is within 2% of maximal."""
    edges = read_graph(spark, data_dir, "friend")
    return estimates.nearly_maximal_matching(edges, OPEN_EDGE_TOLERANCE).matching.df


def approx_vertex_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2-approximation of the follow graph's minimum vertex cover."""
    return estimates.vertex_cover(read_graph(spark, data_dir, "follow"))
