"""Queries that find augmenting paths and flip them to improve the saved matchings."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from edgemate.functions.hashing import DEFAULT_SEED
from edgemate.jobs.improver import improve_with_journal
from edgemate.operators import paths
from edgemate.operators.improve import ImproverRun, improve_matching
from edgemate.operators.long_paths import improve_up_to
from edgemate.plans.checkpoints import CountedFrame, store
from edgemate.plans.files import new_work_path
from edgemate.plans.literals import create_report_table
from edgemate.queries.inputs import hash_sql, network_sql, read_graph_and_saved

LOGGED_ITERATIONS = 10
ITERATION_SCHEMA = "iteration int, paths bigint, size_before bigint, size_after bigint"


def _build_iteration_sql(iteration: int, matching_cte: str) -> str:
    """Build the ``paths_N``, ``winners_N`` and ``after_N`` CTEs for one iteration."""
    priority = hash_sql(DEFAULT_SEED, "'p'", iteration, "a", "m", "n", "b")
    return f"""
    arms_{iteration} AS MATERIALIZED (
        FROM arcs WHERE other NOT IN (SELECT unnest([u, v]) FROM {matching_cte})),
    paths_{iteration} AS (
        SELECT x.other AS a, u AS m, v AS n, y.other AS b FROM {matching_cte}
        JOIN arms_{iteration} x ON x.id = u JOIN arms_{iteration} y ON y.id = v WHERE x.other <> y.other),
    winners_{iteration} AS MATERIALIZED (
        SELECT a, m, n, b FROM (
            FROM (SELECT *, unnest([a, m, n, b]) AS id FROM paths_{iteration})
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY {priority}, a, m, n, b) = 1)
        GROUP BY a, m, n, b HAVING count(*) = 4),
    after_{iteration} AS MATERIALIZED (
        SELECT u, v, false AS added FROM {matching_cte} WHERE u NOT IN (SELECT m FROM winners_{iteration})
        UNION ALL SELECT least(a, m), greatest(a, m), true FROM winners_{iteration}
        UNION ALL SELECT least(n, b), greatest(n, b), true FROM winners_{iteration})"""


_FIRST_ITERATION_SQL = (
    f"WITH {network_sql('friend')}, {_build_iteration_sql(1, 'saved')}"
)

FREE_NEIGHBORS_SQL = f"""
WITH {network_sql("follow")}
SELECT id, other AS free_id FROM arcs WHERE id IN (FROM matched) AND other NOT IN (FROM matched)
"""


def free_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmatched neighbors of each matched vertex in the follow graph."""
    return paths.find_free_neighbors(
        *read_graph_and_saved(spark, data_dir, "follow")
    ).drop("partner")


AUGMENTING_PATHS_SQL = f"{_FIRST_ITERATION_SQL} SELECT a, m, n, b FROM paths_1"


def augmenting_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all length-3 augmenting paths of the saved friend matching."""
    return paths.find_augmenting_paths(*read_graph_and_saved(spark, data_dir, "friend"))


AUGMENTING_PATH_COUNTS_SQL = f"""
WITH {network_sql("follow")},
free AS (SELECT id, list(other) AS ids FROM arcs WHERE other NOT IN (FROM matched) GROUP BY id)
SELECT u, v, coalesce(len(x.ids), 0) AS u_free, coalesce(len(y.ids), 0) AS v_free,
       u_free * v_free - coalesce(len(list_intersect(x.ids, y.ids)), 0) AS paths
FROM saved LEFT JOIN free x ON x.id = u LEFT JOIN free y ON y.id = v
"""


def augmenting_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact length-3 augmenting path count per saved follow pair, including hubs."""
    return paths.count_paths_per_pair(*read_graph_and_saved(spark, data_dir, "follow"))


def _select_first_iteration_paths(edges: DataFrame, saved: CountedFrame) -> DataFrame:
    unmatched_neighbors = store(paths.find_free_neighbors(edges, saved))
    return paths.filter_winners(
        paths.elect_among_all(unmatched_neighbors, DEFAULT_SEED, iteration=1)
    )


DISJOINT_AUGMENTING_PATHS_SQL = (
    f"{_FIRST_ITERATION_SQL} SELECT a, m, n, b FROM winners_1"
)


def disjoint_augmenting_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select vertex-disjoint augmenting paths of the saved friend matching to flip in parallel."""
    return _select_first_iteration_paths(
        *read_graph_and_saved(spark, data_dir, "friend")
    )


FLIP_AUGMENTING_PATHS_SQL = f"{_FIRST_ITERATION_SQL} SELECT u, v, added FROM after_1"


def flip_augmenting_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved friend matching after one deterministic improver iteration."""
    edges, saved = read_graph_and_saved(spark, data_dir, "friend")
    return paths.flip_paths(saved.df, _select_first_iteration_paths(edges, saved))


_LATER_ITERATIONS_SQL = ", ".join(
    _build_iteration_sql(iteration, f"after_{iteration - 1}")
    for iteration in range(2, LOGGED_ITERATIONS + 1)
)
_ITERATION_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT {iteration} AS iteration, count(*) FILTER (added) // 2 AS paths, count(*) AS size_after"
    f" FROM after_{iteration}"
    for iteration in range(1, LOGGED_ITERATIONS + 1)
)
IMPROVEMENT_STATS_SQL = f"""
{_FIRST_ITERATION_SQL}, {_LATER_ITERATIONS_SQL}, counts AS ({_ITERATION_COUNTS_SQL})
SELECT iteration, paths, size_after - paths AS size_before, size_after FROM counts
QUALIFY lag(paths, 1, 1) OVER (ORDER BY iteration) > 0
"""


def improvement_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic improver iteration log for the friend graph, to show convergence."""
    edges, saved = read_graph_and_saved(spark, data_dir, "friend")
    run = improve_matching(edges, saved, LOGGED_ITERATIONS, elect=paths.elect_among_all)
    return _build_iteration_log(spark, run)


def _build_iteration_log(spark: SparkSession, run: ImproverRun) -> DataFrame:
    return create_report_table(
        spark, [astuple(entry) for entry in run.iterations], ITERATION_SCHEMA
    )


def skewed_disjoint_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select vertex-disjoint augmenting paths of the saved follow matching in linear work."""
    unmatched_neighbors = store(
        paths.find_free_neighbors(*read_graph_and_saved(spark, data_dir, "follow"))
    )
    return paths.filter_winners(
        paths.elect_one_per_pair(unmatched_neighbors, DEFAULT_SEED, iteration=1)
    )


def skewed_improvement_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the improver log for the follow graph, through the first iteration with no paths."""
    return _build_iteration_log(
        spark, improve_matching(*read_graph_and_saved(spark, data_dir, "follow"))
    )


def improver_flip_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every path flipped while improving the saved follow matching, for audit or replay."""
    output_dir = new_work_path(spark, "audit")
    improve_with_journal(*read_graph_and_saved(spark, data_dir, "follow"), output_dir)
    return spark.read.parquet(f"{output_dir}/journal")


def improve_skewed_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augment the saved follow matching until no length-3 path remains, even between hubs."""
    return improve_matching(*read_graph_and_saved(spark, data_dir, "follow")).pairs


def improve_longer_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augment the saved friend matching to at least 3/4 of the maximum matching size."""
    return improve_up_to(*read_graph_and_saved(spark, data_dir, "friend"), max_length=5)
