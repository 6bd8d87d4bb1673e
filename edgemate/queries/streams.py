"""Queries that backfill the streaming jobs from stored tables over several micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from edgemate.plans.files import new_work_path
from edgemate.queries.changes import CHANGED_GRAPH_SQL
from edgemate.queries.files import GRAPH_FILE_LINES_SQL, ROUND_FILE_LINES_SQL
from edgemate.queries.inputs import (
    graph_sql,
    read_graph,
    read_graph_and_saved,
    read_listed_pairs,
)
from edgemate.sources.tables import read_table
from edgemate.streaming.change_feed import (
    BrokenPairMonitor,
    DailyChurnTracker,
    DegreeTracker,
)
from edgemate.streaming.edge_files import ConflictMonitor, EdgeIngest
from edgemate.streaming.job import StreamJob
from edgemate.streaming.matching import MatchingMaintainer, OnlineMatcher
from edgemate.streaming.replay import replay_archive, replay_table


def _replay_feed(job: StreamJob, data_dir: str) -> DataFrame:
    change_feed = read_table(job.spark, data_dir, "edge_changes")
    return replay_table(job, change_feed, f"{job.folder}/inbox", arrival="received_at")


STREAM_EDGE_FILES_SQL = f"SELECT u, v FROM {graph_sql(GRAPH_FILE_LINES_SQL)}"


def stream_edge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the graph's text files as a stream and return the cleaned edge table."""
    job = EdgeIngest(spark, new_work_path(spark, "ingest"))
    return replay_archive(
        job, read_table(spark, data_dir, "graph_lines"), f"{job.folder}/inbox"
    )


STREAM_ROUND_CONFLICTS_SQL = f"""
SELECT id, count(*) AS partners
FROM (SELECT unnest([u, v]) AS id FROM {graph_sql(ROUND_FILE_LINES_SQL)})
GROUP BY id HAVING count(*) > 1
"""


def stream_round_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a run's round files and return the vertices matched to more than one partner."""
    job = ConflictMonitor(spark, new_work_path(spark, "conflicts"))
    return replay_archive(
        job, read_table(spark, data_dir, "round_lines"), f"{job.folder}/inbox"
    )


def stream_online_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the follow edges and return the emitted pairs, which form a maximal matching."""
    job = OnlineMatcher(spark, new_work_path(spark, "online"))
    return replay_table(
        job, read_table(spark, data_dir, "follow_edges"), f"{job.folder}/inbox"
    )


def stream_maintain_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full change feed to the friend matching, keeping it valid and maximal."""
    edges, saved = read_graph_and_saved(spark, data_dir, "friend")
    job = MatchingMaintainer(spark, new_work_path(spark, "maintained"), edges, saved)
    return _replay_feed(job, data_dir)


STREAM_BROKEN_PAIRS_SQL = f"""
WITH {CHANGED_GRAPH_SQL}
SELECT u, v, change_id FROM saved JOIN deciding USING (u, v) WHERE change_type = 'remove'
"""


def stream_broken_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved friend pairs whose edge was removed by the change feed."""
    _, saved = read_graph_and_saved(spark, data_dir, "friend")
    return _replay_feed(
        BrokenPairMonitor(spark, new_work_path(spark, "broken"), saved), data_dir
    )


STREAM_VERTEX_DEGREES_SQL = f"""
WITH {CHANGED_GRAPH_SQL}
SELECT id, count(*) AS degree FROM (SELECT unnest([u, v]) AS id FROM current_graph) GROUP BY id
"""


def stream_vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return friend graph vertex degrees, updated incrementally from the full change feed."""
    job = DegreeTracker(
        spark, new_work_path(spark, "degrees"), read_graph(spark, data_dir, "friend")
    )
    return _replay_feed(job, data_dir)


STREAM_DAILY_CHURN_SQL = f"""
WITH {CHANGED_GRAPH_SQL}
SELECT changed_at::date AS change_date,
       count(DISTINCT change_id) FILTER (change_type = 'add') AS adds,
       count(DISTINCT change_id) FILTER (change_type = 'remove') AS removes,
       count(DISTINCT change_id) FILTER (change_type = 'remove' AND pairs.u IS NOT NULL)
       AS saved_removes
FROM changes LEFT JOIN {graph_sql("friend_matching", "u", "v")} pairs USING (u, v) GROUP BY 1
"""


def stream_daily_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily edge changes and saved pair removals, to help decide when to rerun matching."""
    saved_pairs = read_listed_pairs(spark, data_dir, "friend")
    return _replay_feed(
        DailyChurnTracker(spark, new_work_path(spark, "churn"), saved_pairs), data_dir
    )
