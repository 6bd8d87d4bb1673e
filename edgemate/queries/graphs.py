"""Queries that prepare graphs and filter them against a saved matching."""

from pyspark.sql import DataFrame, SparkSession

from edgemate.operators import components, graph
from edgemate.queries.inputs import (
    graph_sql,
    network_sql,
    pairs_sql,
    read_graph,
    read_graph_and_saved,
    read_network_edges,
    read_listed_pairs,
)
from edgemate.sources.tables import read_table

CANONICAL_EDGES_SQL = f"SELECT u, v FROM {pairs_sql('friend_edges')}"


def canonical_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return friend edges with the smaller id first, so that both directions compare equal."""
    return graph.canonical_edges(read_table(spark, data_dir, "friend_edges"))


DISTINCT_EDGES_SQL = f"""
SELECT u, v, count(*) AS copies FROM {pairs_sql("follow_edges")} WHERE u < v GROUP BY u, v
"""


def distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated follow edges with their occurrence counts."""
    return graph.count_edge_copies(read_network_edges(spark, data_dir, "follow"))


GRAPH_VERTICES_SQL = (
    f"SELECT DISTINCT unnest([u, v]) AS id FROM {pairs_sql('follow_edges')}"
)


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct vertices of follow edges with no null endpoint, including self-loops."""
    return graph.vertices(
        graph.canonical_edges(read_table(spark, data_dir, "follow_edges"))
    )


VERTEX_DEGREES_SQL = f"""
SELECT id, count(*) AS degree, count(DISTINCT other) FILTER (other <> id) AS neighbors
FROM (SELECT unnest([u, v]) AS id, unnest([v, u]) AS other FROM {pairs_sql("follow_edges")})
GROUP BY id
"""


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the endpoint occurrences and distinct neighbors of each follow graph vertex."""
    edges = graph.canonical_edges(read_table(spark, data_dir, "follow_edges"))
    return graph.degrees_and_neighbors(edges)


VERTEX_PARTNERS_SQL = f"""
SELECT unnest([u, v]) AS id, unnest([v, u]) AS partner FROM {graph_sql("friend_matching", "u", "v")}
"""


def vertex_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved friend pairs as a bidirectional vertex-to-partner lookup table."""
    return graph.arcs(read_listed_pairs(spark, data_dir, "friend"))


FREE_VERTICES_SQL = (
    f"WITH {network_sql('friend')} SELECT id FROM arcs EXCEPT FROM matched"
)


def free_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the friend graph vertices that are unmatched in the saved matching."""
    _, saved = read_graph_and_saved(spark, data_dir, "friend")
    return graph.free_vertices(read_network_edges(spark, data_dir, "friend"), saved.df)


INDUCED_EDGES_SQL = f"""
SELECT u, v FROM {graph_sql("friend_edges")}
WHERE u IN (SELECT id FROM active_vertices) AND v IN (SELECT id FROM active_vertices)
"""


def induced_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the friend edges whose endpoints are both active (eligible for matching)."""
    active_vertices = read_table(spark, data_dir, "active_vertices")
    return graph.induced_edges(read_graph(spark, data_dir, "friend"), active_vertices)


RESIDUAL_EDGES_SQL = f"""
WITH {network_sql("friend")}
SELECT u, v, (u NOT IN (FROM matched))::int + (v NOT IN (FROM matched))::int AS free_ends
FROM (FROM graph EXCEPT FROM saved)
"""


def residual_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the friend edges not in the saved matching, with their free endpoint counts.

    An edge with two free endpoints could be added to the matching.
    """
    return graph.residual_edges(*read_graph_and_saved(spark, data_dir, "friend"))


COMPONENT_LABELS_SQL = """
labels(id, component) USING KEY (id) AS (
    SELECT DISTINCT id, id FROM arcs
    UNION ALL
    SELECT arcs.other, min(changed.component)
    FROM labels AS changed
    JOIN arcs ON arcs.id = changed.id
    JOIN recurring.labels AS known ON known.id = arcs.other
    WHERE changed.component < known.component
    GROUP BY arcs.other)"""

CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE {network_sql("friend")}, {COMPONENT_LABELS_SQL} SELECT id, component FROM labels
"""


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each friend graph vertex with the smallest id in its connected component."""
    return components.connected_components(read_graph(spark, data_dir, "friend")).df
