"""Queries for the matchers and their steps, using portable hashes that any engine can reproduce."""

from pyspark.sql import DataFrame, SparkSession

from edgemate.functions.hashing import DEFAULT_SEED, portable_edge_priority
from edgemate.operators import experiments, graph, matching, priorities, profile
from edgemate.queries.inputs import (
    graph_sql,
    hash_sql,
    read_graph,
    read_network_edges,
    round_stats_sql,
)

SEEDS = range(DEFAULT_SEED, DEFAULT_SEED + 5)
FALLBACK_THRESHOLDS = (0, 1, 3, None)


def _bit_sql(round_number: object, vertex_col: str, seed: int = DEFAULT_SEED) -> str:
    return hash_sql(seed, "'b'", round_number, vertex_col) + " % 2"


def _priority_sql(seed: int = DEFAULT_SEED) -> str:
    return hash_sql(seed, "'e'", "u", "v")


def _mutual_choice_sql(edges: str, seed: int = DEFAULT_SEED) -> str:
    return f"""
    SELECT u, v FROM (
        SELECT u, v FROM (SELECT u, v, unnest([u, v]) AS id FROM {edges})
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_priority_sql(seed)}, u, v) = 1)
    GROUP BY u, v HAVING count(*) = 2"""


def _run_sql(table: str, fallback_after: int | None, seed: int = DEFAULT_SEED) -> str:
    """Build a recursive query for a full matcher run.

    Each recursion step emits the edges matched in that round and the edges that remain active.
    """
    fallback_condition = (
        "false" if fallback_after is None else f"streak >= {fallback_after}"
    )
    return f"""(
    WITH RECURSIVE run(u, v, greedy, round, streak, won) AS (
        SELECT u, v, false, 0, 0, false FROM {graph_sql(table)}
        UNION ALL (
            WITH active AS (
                SELECT u, v, greedy OR {fallback_condition} AS now_greedy, streak,
                       if(now_greedy = greedy, round + 1, 1) AS number
                FROM run WHERE NOT won),
            proposed AS (
                FROM active WHERE now_greedy
                OR ({_bit_sql("number", "u", seed)} = 0 AND {_bit_sql("number", "v", seed)} = 1)),
            winners AS ({_mutual_choice_sql("proposed", seed)}),
            taken AS (SELECT unnest([u, v]) AS id FROM winners)
            SELECT u, v, now_greedy, number, if(EXISTS (FROM winners), 0, streak + 1),
                   winners.u IS NOT NULL
            FROM active LEFT JOIN winners USING (u, v)
            WHERE winners.u IS NOT NULL OR (u NOT IN (FROM taken) AND v NOT IN (FROM taken))))
    SELECT u, v, if(greedy, 'greedy', 'random') AS phase, round FROM run WHERE won)"""


VERTEX_BITS_SQL = f"""
SELECT id, round, ({_bit_sql("round", "id")})::int AS bit
FROM (SELECT id, unnest([1, 2, 3]) AS round
      FROM (SELECT DISTINCT unnest([u, v]) AS id FROM {graph_sql("friend_edges")}))
"""


def vertex_bits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each friend graph vertex's random bit for the first three random rounds."""
    vertex_ids = graph.vertices(read_network_edges(spark, data_dir, "friend"))
    return matching.compute_vertex_bits(vertex_ids, rounds=(1, 2, 3))


PROPOSED_EDGES_SQL = f"""
SELECT u, v FROM {graph_sql("friend_edges")} WHERE {_bit_sql(1, "u")} = 0 AND {_bit_sql(1, "v")} = 1
"""


def proposed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the friend edges proposed in the first random round, about a quarter of the total."""
    edges = read_graph(spark, data_dir, "friend")
    return matching.propose_edges(edges, round_number=1, portable=True)


MUTUAL_CHOICE_EDGES_SQL = _mutual_choice_sql(graph_sql("follow_edges"))


def mutual_choice_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges ranked first by both endpoints in one round on the full follow graph."""
    return matching.select_mutual_choice_edges(
        read_network_edges(spark, data_dir, "follow"), portable_edge_priority()
    )


RANDOM_ROUNDS_MATCHING_SQL = f"SELECT u, v, round FROM {_run_sql('friend_edges', None)}"


def random_rounds_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a maximal matching of the friend graph using only random rounds."""
    edges = read_graph(spark, data_dir, "friend")
    return matching.random_matching(edges, portable=True).pairs.drop("phase")


GREEDY_MATCHING_SQL = f"SELECT u, v FROM {_run_sql('friend_edges', 0)}"


def greedy_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a greedy matching of the friend graph using a seeded random edge order."""
    edges = read_graph(spark, data_dir, "friend")
    return matching.greedy_matching(edges, portable=True).matching.df


HYBRID_MATCHING_SKEWED_SQL = (
    f"SELECT u, v, phase, round FROM {_run_sql('follow_edges', 3)}"
)


def hybrid_matching_skewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the skewed follow graph using random rounds with a greedy fallback.

    The fallback starts after three consecutive rounds with no matches.
    """
    edges = read_graph(spark, data_dir, "follow")
    return matching.maximal_matching(edges, portable=True).pairs


MATCHER_CONVERGENCE_SQL = f"""
WITH pairs AS MATERIALIZED {_run_sql("friend_edges", 3)},
lengths AS (
    SELECT coalesce(max(round) FILTER (phase = 'greedy'), 0) AS greedy_rounds,
           coalesce(max(round) FILTER (phase = 'random'), 0) + 3 * sign(greedy_rounds)
           AS random_rounds
    FROM pairs),
rounds AS (
    SELECT 'random' AS phase, unnest(generate_series(1, random_rounds))::int AS round FROM lengths
    UNION ALL SELECT 'greedy', unnest(generate_series(1, greedy_rounds))::int FROM lengths)
{round_stats_sql("rounds LEFT JOIN pairs USING (phase, round)")}
"""


def matcher_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-round statistics for a new run on the friend graph, including empty rounds."""
    run = matching.maximal_matching(
        read_graph(spark, data_dir, "friend"), portable=True
    )
    return profile.compute_round_stats(
        run.pairs, [(round_.phase, round_.number) for round_ in run.rounds]
    )


FALLBACK_THRESHOLD_COMPARISON_SQL = " UNION ALL ".join(
    f"""
    SELECT '{"never" if threshold is None else threshold}' AS fallback_after,
           (last_random + if(greedy_rounds > 0, {threshold or 0}, 0))::int AS random_rounds,
           greedy_rounds, matching_size
    FROM (SELECT coalesce(max(round) FILTER (phase = 'random'), 0) AS last_random,
                 coalesce(max(round) FILTER (phase = 'greedy'), 0) AS greedy_rounds,
                 count(*) AS matching_size
          FROM {_run_sql("friend_edges", threshold)})"""
    for threshold in FALLBACK_THRESHOLDS
)


def fallback_threshold_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare round counts and matching size per greedy fallback threshold on the friend graph."""
    return experiments.compare_fallbacks(
        read_graph(spark, data_dir, "friend"), FALLBACK_THRESHOLDS
    )


_SEEDED_RUNS_SQL = " UNION ALL ".join(
    f"SELECT u, v, {seed} AS seed FROM {_run_sql('friend_edges', 0, seed)}"
    for seed in SEEDS
)
BEST_SEED_MATCHING_SQL = f"""
WITH runs AS ({_SEEDED_RUNS_SQL})
SELECT u, v, seed FROM runs
WHERE seed = (SELECT seed FROM runs GROUP BY seed ORDER BY count(*) DESC, seed LIMIT 1)
"""


def best_seed_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest of five greedy matchings of the friend graph, along with its seed."""
    return priorities.best_seed_matching(read_graph(spark, data_dir, "friend"), SEEDS)
