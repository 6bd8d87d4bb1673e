"""Queries that apply the change feed to the friend graph and its matching in a single batch."""

from pyspark.sql import DataFrame, SparkSession

from edgemate.jobs.updates import merge_changes, refresh_matching
from edgemate.operators.changes import apply_changes, get_valid_changes
from edgemate.plans.files import new_work_path
from edgemate.plans.joins import flag_members
from edgemate.queries.inputs import network_sql, read_graph, read_graph_and_saved
from edgemate.sources.graph_tables import ChangeQuarantine, EdgeTable, PairTable
from edgemate.sources.tables import read_table

CHANGED_GRAPH_SQL = f"""
{network_sql("friend")},
changes AS (
    SELECT least(src, dst) AS u, greatest(src, dst) AS v, change_type, changed_at, change_id
    FROM edge_changes
    WHERE change_type IN ('add', 'remove') AND src <> dst AND changed_at IS NOT NULL),
deciding AS (
    FROM changes QUALIFY row_number() OVER (
        PARTITION BY u, v ORDER BY changed_at DESC, change_id DESC, change_type DESC) = 1),
current_graph AS (
    SELECT u, v, change_id AS last_change_id FROM graph FULL JOIN deciding USING (u, v)
    WHERE change_type IS DISTINCT FROM 'remove')"""

MERGE_EDGE_CHANGES_SQL = (
    f"WITH {CHANGED_GRAPH_SQL} SELECT u, v, last_change_id FROM current_graph"
)


def merge_edge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the friend graph and return each edge with its latest change id."""
    work_dir = new_work_path(spark, "friend_graph")
    edge_table = EdgeTable(spark, f"{work_dir}/edges")
    edge_table.create(read_graph(spark, data_dir, "friend"))
    change_feed = read_table(spark, data_dir, "edge_changes")
    merge_changes(
        edge_table, change_feed, ChangeQuarantine(spark, f"{work_dir}/quarantine")
    )
    return (
        edge_table.read()
        .filter("present")
        .selectExpr("u", "v", "change_id AS last_change_id")
    )


def refresh_saved_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the saved matching after the changes and label each pair kept, dropped or added."""
    edges, saved_pairs = read_graph_and_saved(spark, data_dir, "friend")
    pair_table = PairTable(spark, new_work_path(spark, "friend_matching"))
    pair_table.create(saved_pairs.df)
    changes = get_valid_changes(read_table(spark, data_dir, "edge_changes"))
    refresh_matching(pair_table, apply_changes(edges, changes))
    status_expr = (
        "CASE WHEN NOT present THEN 'dropped' WHEN saved THEN 'kept' ELSE 'added' END"
    )
    return flag_members(pair_table.read(), saved_pairs, "saved").selectExpr(
        "u", "v", f"{status_expr} AS status"
    )
