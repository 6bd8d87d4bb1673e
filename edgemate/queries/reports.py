"""Queries that report exact statistics on the graphs and their matchings."""

from pyspark.sql import DataFrame, SparkSession

from edgemate.jobs.procedure import match_verify_improve_table
from edgemate.operators import profile
from edgemate.operators.graph import simple_graph
from edgemate.plans.files import new_work_path
from edgemate.plans.literals import create_report_table
from edgemate.plans.threads import map_concurrently
from edgemate.queries.graphs import COMPONENT_LABELS_SQL
from edgemate.queries.inputs import (
    EDGE_TABLES,
    for_each_edge_table,
    graph_sql,
    network_sql,
    read_graph_and_saved,
)
from edgemate.sources.tables import read_table

RESULTS_SCHEMA = (
    "graph_name string, edges bigint,"
    " initial_size bigint, improved_size bigint, gain_percent double"
)


def _degrees_sql(table: str) -> str:
    endpoints_sql = f"SELECT unnest([u, v]) AS id FROM {graph_sql(table)}"
    return f"(SELECT id, count(*) AS degree FROM ({endpoints_sql}) GROUP BY id)"


GRAPH_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS graph_name, raw_rows, null_rows, loop_rows,
           raw_rows - null_rows - loop_rows - edges AS repeat_rows,
           edges, vertices, max_degree, mean_degree
    FROM (SELECT count(*) AS raw_rows, count(*) FILTER (src IS NULL OR dst IS NULL) AS null_rows,
                 count(*) FILTER (src = dst) AS loop_rows FROM {table})
    POSITIONAL JOIN (
        SELECT (coalesce(sum(degree), 0) // 2)::bigint AS edges, count(*) AS vertices,
               max(degree) AS max_degree, avg(degree) AS mean_degree FROM {_degrees_sql(table)})"""
    for table in EDGE_TABLES
)


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size, data quality and skew of each edge table before matching."""
    return for_each_edge_table(spark, data_dir, profile.graph_profile)


DEGREE_DISTRIBUTION_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS graph_name, degree, count(*) AS vertices,
           sum(sum(degree)) OVER (ORDER BY degree DESC) / sum(sum(degree)) OVER () AS end_share
    FROM {_degrees_sql(table)} GROUP BY degree""" for table in EDGE_TABLES)


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each graph's degree histogram and the share of endpoints at or above each degree."""
    return for_each_edge_table(
        spark,
        data_dir,
        lambda df: profile.compute_degree_distribution(simple_graph(df)),
    )


MATCH_RATE_BY_DEGREE_SQL = f"""
WITH {network_sql("follow")}
SELECT 1::bigint << (length(bin(degree)) - 1) AS degree_from, count(*) AS vertices,
       count(m.id) AS matched, count(m.id) / count(*) AS match_rate
FROM {_degrees_sql("follow_edges")} LEFT JOIN matched m USING (id) GROUP BY 1
"""


def match_rate_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of matched follow graph vertices in each degree bucket."""
    edges, saved = read_graph_and_saved(spark, data_dir, "follow")
    return profile.compute_match_rate_by_degree(edges, saved.df)


COMPONENT_HEADROOM_SQL = f"""
WITH RECURSIVE {network_sql("friend")}, {COMPONENT_LABELS_SQL},
degrees AS {_degrees_sql("friend_edges")},
stems AS (
    SELECT other AS id, count(*) - 1 AS spare FROM arcs JOIN degrees USING (id)
    WHERE degree = 1 GROUP BY other)
SELECT component, count(*) AS vertices, (sum(degree) // 2)::bigint AS edges,
       count(*) FILTER (id IN (FROM matched)) // 2 AS saved_pairs,
       coalesce(sum(spare), 0)::bigint AS spare_leaves,
       (vertices - spare_leaves) // 2 AS upper_bound
FROM labels JOIN degrees USING (id) LEFT JOIN stems USING (id) GROUP BY component
"""


def component_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved friend pair count and an upper bound on matching size per component."""
    edges, saved = read_graph_and_saved(spark, data_dir, "friend")
    return profile.compute_component_bounds(edges, saved.df)


def matching_results_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and verify each graph's initial and improved matchings, and report sizes and gain."""
    output_dir = new_work_path(spark, "results")

    def compute_report_row(table_name: str) -> tuple:
        edges = simple_graph(read_table(spark, data_dir, table_name))
        report = match_verify_improve_table(edges, f"{output_dir}/{table_name}")
        return (
            table_name,
            report.edges,
            report.initial_size,
            report.improved_size,
            report.gain_percent,
        )

    return create_report_table(
        spark, map_concurrently(spark, compute_report_row, EDGE_TABLES), RESULTS_SCHEMA
    )
