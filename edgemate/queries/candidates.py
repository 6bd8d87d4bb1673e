"""Queries that validate, compare and repair candidate matchings of the friend graph."""

from pyspark.sql import DataFrame, SparkSession

from edgemate.operators import candidates, verify
from edgemate.operators.graph import canonical_edges
from edgemate.queries.inputs import (
    graph_sql,
    pairs_sql,
    read_graph,
    read_graph_and_saved,
    read_listed_pairs,
)
from edgemate.sources.tables import read_table

BY_CANDIDATE = ("candidate_id",)

_CLAIMED_PAIRS_SQL = pairs_sql("candidate_matchings", "u", "v", "candidate_id,")


def _read_candidate_matchings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candidate_matchings")


def _read_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return canonical_edges(
        _read_candidate_matchings(spark, data_dir), "u", "v", BY_CANDIDATE
    )


DUPLICATE_PAIRS_SQL = f"""
SELECT candidate_id, u, v, count(*) AS copies FROM {_CLAIMED_PAIRS_SQL}
GROUP BY ALL HAVING count(*) > 1
"""


def duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate pairs within each candidate."""
    return verify.find_duplicate_pairs(
        _read_candidate_pairs(spark, data_dir), BY_CANDIDATE
    )


FOREIGN_PAIRS_SQL = f"""
SELECT DISTINCT candidate_id, u, v
FROM {_CLAIMED_PAIRS_SQL} ANTI JOIN {pairs_sql("friend_edges")} USING (u, v)
"""


def foreign_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's pairs that are not edges of the friend graph."""
    edges = canonical_edges(read_table(spark, data_dir, "friend_edges"))
    return verify.find_non_edge_pairs(
        edges, _read_candidate_pairs(spark, data_dir), BY_CANDIDATE
    )


SHARED_VERTICES_SQL = f"""
SELECT candidate_id, id, count(*) AS degree
FROM (SELECT candidate_id, unnest([u, v]) AS id FROM {_CLAIMED_PAIRS_SQL})
GROUP BY ALL HAVING count(*) > 1
"""


def shared_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that appear more than once within a candidate."""
    return verify.find_shared_vertices(
        _read_candidate_pairs(spark, data_dir), BY_CANDIDATE
    )


VERIFY_CANDIDATE_MATCHINGS_SQL = f"""
WITH members AS (SELECT candidate_id, unnest([u, v]) AS id FROM {_CLAIMED_PAIRS_SQL}),
verdicts AS (
    SELECT candidate_id,
           CASE WHEN bool_or(u IS NULL OR v IS NULL) THEN 'null_id'
                WHEN candidate_id IN (SELECT candidate_id FROM ({DUPLICATE_PAIRS_SQL}))
                THEN 'duplicate'
                WHEN candidate_id IN (SELECT candidate_id FROM ({FOREIGN_PAIRS_SQL}))
                THEN 'not_subset'
                WHEN candidate_id IN (SELECT candidate_id FROM ({SHARED_VERTICES_SQL}))
                THEN 'shared_vertex' END AS failure,
           count(*) FILTER (u IS NOT NULL AND v IS NOT NULL) AS matching_size,
           (SELECT count(*) FROM {graph_sql("friend_edges")} e
            WHERE e.u NOT IN (SELECT id FROM members m WHERE m.candidate_id = c.candidate_id)
              AND e.v NOT IN (SELECT id FROM members m WHERE m.candidate_id = c.candidate_id)
           ) AS open_edges
    FROM candidate_matchings c GROUP BY candidate_id)
SELECT candidate_id, failure IS NULL AS is_valid, failure, matching_size, open_edges,
       open_edges = 0 AS is_maximal,
       if(failure IS NULL, rank() OVER (PARTITION BY failure ORDER BY matching_size DESC),
          NULL)::int AS size_rank
FROM verdicts
"""


def verify_candidate_matchings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all candidates in one run and rank the valid ones by size."""
    edges = canonical_edges(read_table(spark, data_dir, "friend_edges"))
    return verify.verify_candidates(
        edges, _read_candidate_matchings(spark, data_dir), "candidate_id"
    )


COMPARE_CANDIDATES_WITH_SAVED_SQL = f"""
WITH saved AS {graph_sql("friend_matching", "u", "v")},
saved_ids AS (SELECT DISTINCT unnest([u, v]) AS id FROM saved),
pairs AS {graph_sql("candidate_matchings", "u", "v", "candidate_id AS claim,")},
ids AS (SELECT DISTINCT claim, unnest([u, v]) AS id FROM pairs),
counts AS (
    SELECT candidate_id,
        (SELECT count(*) FROM pairs WHERE claim = candidate_id) AS own_pairs,
        (SELECT count(*) FROM pairs JOIN saved USING (u, v) WHERE claim = candidate_id) AS kept,
        (SELECT count(*) FROM ids WHERE claim = candidate_id) AS own_ids,
        (SELECT count(*) FROM ids JOIN saved_ids USING (id) WHERE claim = candidate_id) AS kept_ids
    FROM (SELECT DISTINCT candidate_id FROM candidate_matchings))
SELECT candidate_id, kept AS pairs_kept, own_pairs - kept AS pairs_added,
       (SELECT count(*) FROM saved) - kept AS pairs_dropped, own_ids - kept_ids AS vertices_gained,
       (SELECT count(*) FROM saved_ids) - kept_ids AS vertices_lost
FROM counts
"""


def compare_candidates_with_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the differences between each candidate and the saved matching."""
    saved_pairs = read_listed_pairs(spark, data_dir, "friend")
    return candidates.compare_with_saved(
        _read_candidate_matchings(spark, data_dir), saved_pairs, BY_CANDIDATE
    )


def repair_candidate_matchings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn each candidate, valid or not, into a maximal matching, prioritizing its own pairs."""
    edges = read_graph(spark, data_dir, "friend")
    return candidates.repair_candidates(
        edges, _read_candidate_matchings(spark, data_dir), BY_CANDIDATE
    )


def combine_candidates_with_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each candidate, find the largest matching in the union of its pairs and the saved ones."""
    edges, saved_pairs = read_graph_and_saved(spark, data_dir, "friend")
    return candidates.combine_with_saved(
        edges, _read_candidate_matchings(spark, data_dir), saved_pairs, BY_CANDIDATE
    )
